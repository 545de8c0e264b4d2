"""Score the raw payment stream every micro-batch and route the results.

Per micro-batch: decode the fixed 15-field schema, set aside records that
cannot be scored (to a quarantine table), add the ten-minute features over
the rows of this micro-batch, apply the trained model, flag above the
threshold, and write every scored row to the payments sink and flagged
rows to the alert sink (two-topic), or every row to the alert sink
(single-topic). Empty micro-batches are skipped. The model is loaded once
when the job starts.
"""

from __future__ import annotations

import argparse

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskstream.config import TWO_TOPIC, SINGLE_TOPIC, ScoringConfig
from riskstream.operators import messages as M
from riskstream.operators import model as ML
from riskstream.operators import scored as S
from riskstream.operators.features import rolling_features
from riskstream.sources.tables import append_partitioned
from riskstream.sources.versions import Versions
from riskstream.streaming.sources import (
    RAW_LOG_SCHEMA,
    Endpoint,
    adapt_batch_session,
    commit,
    is_committed,
    read_stream,
    stream_id,
    write_messages,
)


def score_batch(batch: DataFrame, model: PipelineModel, config: ScoringConfig) -> tuple[DataFrame, DataFrame]:
    """(scored rows, quarantined records) of one micro-batch of raw messages."""
    return score_decoded(M.decode_records(batch), model, config)


def score_decoded(decoded: DataFrame, model: PipelineModel, config: ScoringConfig) -> tuple[DataFrame, DataFrame]:
    """(scored rows, quarantined records) of decoded records."""
    bad = M.quarantine(decoded)
    # Records that can't be scored still count in their user's features.
    feats = rolling_features(
        decoded.filter(F.col("is_json")),
        user="User_ID",
        event_second=F.unix_seconds(F.col("event_time")),
        amount="Transaction_Amount",
        risk="Risk_Score",
        risk_threshold=config.risk_threshold,
        frame=config.frame_seconds,
    )
    scored = ML.flag_fraud(ML.fraud_score(model, M.scorable(feats)), config.flag_threshold)
    out = scored.select(
        "msg_offset",
        "topic_partition",
        F.col("Transaction_ID").alias("transaction_id"),
        F.col("User_ID").alias("user_id"),
        F.col("Transaction_Amount").alias("transaction_amount"),
        "event_time",
        "avg_amount_10m",
        "risky_count_10m",
        "fraud_score",
        "fraud_flag",
        "arrival_ts",
        F.col("Transaction_Type").alias("transaction_type"),
        F.col("Account_Balance").alias("account_balance"),
        F.col("Device_Type").alias("device_type"),
        F.col("Location").alias("location"),
        F.col("Merchant_Category").alias("merchant_category"),
        F.col("Risk_Score").alias("risk_score"),
    )
    return out, bad


def set_late_aside(spark: SparkSession, decoded: DataFrame, state: str, batch_id: int, late_seconds: int) -> DataFrame:
    """(msg_offset, topic_partition) of a micro-batch's late records.

    The latest event time is kept from batch to batch in the folder `state`,
    with that from before the last batch, from which a replay of it starts.
    """
    latest = decoded.agg(F.unix_micros(F.max("event_time"))).first()[0]

    def advance(now: dict | None) -> dict:
        now = now or {"batch": -1, "before": None, "latest": None}
        before = now["before"] if now["batch"] == batch_id else now["latest"]
        return {"batch": batch_id, "before": before, "latest": max((t for t in (before, latest) if t is not None), default=None)}

    before = Versions(spark, state).update(advance)["before"]
    return M.late_rows(decoded, late_seconds, before).select("msg_offset", "topic_partition")


def start_scoring(
    spark: SparkSession,
    source: Endpoint,
    model_path: str,
    alerts: Endpoint,
    checkpoint: str,
    payments: Endpoint | None = None,
    quarantine_path: str | None = None,
    config: ScoringConfig = TWO_TOPIC,
    available_now: bool = False,
    commits: str | None = None,
) -> StreamingQuery:
    """Start the scoring stream.

    source: raw payment messages; model_path: the saved pipeline; alerts and
    payments: the two sinks (payments unused by the single-topic job);
    checkpoint: offsets and progress; quarantine_path: side table of
    records that cannot be scored and of late ones that are dropped, with the
    reason, by batch_id; commits: a folder where each batch is named
    once both sinks, which have to be folders, hold it. Consumers that read by
    it see a flagged payment in both or in neither. Without it, as with topics,
    alerts are written first, so a stopped job loses none of them.
    """
    if config.two_topic and payments is None:
        raise ValueError("the two-topic job needs a payments sink")
    model = ML.load_model(model_path)
    stream = read_stream(spark, source, RAW_LOG_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        adapt_batch_session(batch)
        if commits and is_committed(spark, commits, batch_id):
            return
        # The decoded batch feeds the quarantine, both sides of the feature
        # join and the routing, so it is parsed once and kept for the batch.
        decoded = M.decode_records(batch).persist()
        if decoded.count() == 0:
            decoded.unpersist()
            return
        late = None
        if config.late_rows == "drop":
            late = set_late_aside(spark, decoded, f"{checkpoint}/latest_event", batch_id, config.late_seconds).persist()
        scored, bad = score_decoded(decoded if late is None else decoded.join(late, list(M.RECORD_KEY), "left_anti"), model, config)
        if late is not None:
            bad = bad.union(late.withColumn("reason", F.lit("late")))
        if config.two_topic:
            scored = scored.persist()  # read for both sinks
        try:
            if quarantine_path:
                append_partitioned(bad.withColumn("stream", F.lit(stream_id(spark))), quarantine_path, batch_id, ("stream",))
            if config.two_topic:
                flagged = ML.flagged_only(scored)
                if commits or not flagged.isEmpty():
                    write_messages(S.to_messages(flagged, S.ALERTS_TOPIC), alerts, batch_id)
                write_messages(S.to_messages(scored, S.PAYMENTS_TOPIC), payments, batch_id)
            else:
                write_messages(S.to_messages(scored, S.ALERTS_TOPIC), alerts, batch_id)
            if commits:
                commit(spark, commits, batch_id)
        finally:
            scored.unpersist()
            decoded.unpersist()
            if late is not None:
                late.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{config.trigger_seconds} seconds"
    )
    return writer.start()


def _endpoint(spec: str | None) -> Endpoint | None:
    """'kafka:<topic>' or a folder path."""
    if spec is None:
        return None
    if spec.startswith("kafka:"):
        return Endpoint("kafka", spec[len("kafka:") :])
    return Endpoint("files", spec)


def main(argv: list[str] | None = None) -> None:
    """Command line: score a payment stream with a saved model."""
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--source", required=True, help="kafka:<topic> or a folder of message files")
    p.add_argument("--model", required=True)
    p.add_argument("--alerts", required=True, help="kafka:<topic> or a folder")
    p.add_argument("--payments", help="kafka:<topic> or a folder (two-topic job)")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--quarantine")
    p.add_argument("--commits", help="a folder that names the batches which both sinks hold (folder sinks)")
    p.add_argument("--bootstrap-servers")
    p.add_argument("--single-topic", action="store_true")
    p.add_argument("--late-rows", choices=["keep", "drop"], default="keep")
    p.add_argument("--available-now", action="store_true")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("riskstream-scoring").config("spark.ui.enabled", "false").getOrCreate()
    kafka_opts = {"kafka.bootstrap.servers": a.bootstrap_servers} if a.bootstrap_servers else {}

    def ep(spec):
        e = _endpoint(spec)
        return None if e is None else Endpoint(e.kind, e.name, kafka_opts if e.kind == "kafka" else {})

    q = start_scoring(
        spark,
        ep(a.source),
        a.model,
        ep(a.alerts),
        a.checkpoint,
        payments=ep(a.payments),
        quarantine_path=a.quarantine,
        config=replace(SINGLE_TOPIC if a.single_topic else TWO_TOPIC, late_rows=a.late_rows),
        available_now=a.available_now,
        commits=a.commits,
    )
    q.awaitTermination()


if __name__ == "__main__":
    main()
