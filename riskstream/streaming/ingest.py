"""Consume a scored topic and store each transaction id once.

Per micro-batch: parse and validate (rejected records go to a log with
their reason), keep the first valid record per transaction id in arrival
order, skip ids already in the table, append the new rows as one change (a
replayed batch finds its rows there and adds nothing), and record every handled
message with its outcome and handling time in the processing log. After
the batch, optional refresh callbacks rebuild report snapshots.
"""

from __future__ import annotations

import argparse
import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskstream.operators import ingest as I
from riskstream.operators import scored as S
from riskstream.sources.store import StoreTable
from riskstream.sources.tables import append_partitioned
from riskstream.streaming.sources import SCORED_LOG_SCHEMA, Endpoint, adapt_batch_session, messages, read_stream, stream_id


def ingest_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    topic: str,
    store: StoreTable,
    created_at: str,
    fallback: str,
    reject_log: str | None,
    processing_log: str | None,
    on_stored: Callable[[SparkSession, int, DataFrame | None], None] | None = None,
    consumer: str = "direct",
) -> int:
    """Store one micro-batch; returns the number of rows stored.

    `consumer` names who counts the batch ids: consumers that share a table or
    a log, or one that starts anew from batch 0, never replace each other's rows.

    on_stored(spark, batch_id, new_records) runs after the rows are written,
    with the stored records (arrival columns included), or None when the
    batch stored nothing.
    """
    owned = lambda rows: rows.withColumn("consumer", F.lit(consumer))
    started = time.monotonic()
    parsed = S.parse_scored(batch.filter(F.col("topic") == topic), fallback).persist()
    try:
        n = parsed.count()
        if n == 0:
            return 0
        first = I.stamp_ingest(I.first_per_transaction(S.accepted(parsed)), created_at).persist()
        known = first.join(store.stored_ids(spark, first), "transaction_id", "left")
        # When a stored batch comes again, its new records are those it stored.
        again = store.holds_batch(spark, consumer, batch_id)
        new = F.col("stored_id") == F.col("id") if again else F.col("stored_id").isNull()
        fresh = known.where(new).drop("stored_id").persist()
        rows = I.to_table_rows(fresh, store.table)
        stored = fresh.count()
        if stored:
            store.append(spark, rows, batch_id, consumer)
        if reject_log:
            rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(*S.SCORED_KEY, "reject_reason")
            append_partitioned(owned(rejected), reject_log, batch_id, ("consumer",))
        if processing_log:
            elapsed = int((time.monotonic() - started) * 1000)
            saved_keys = rows.select(
                F.lit(topic).alias("topic"), F.col("id").alias("_id")
            )
            log = parsed.select(*S.SCORED_KEY, "reject_reason", "transaction_id").withColumn(
                "_id",
                I.record_id(F.col("topic_partition"), F.col("msg_offset")),
            )
            log = log.join(saved_keys.select("_id", F.lit(True).alias("_saved")), "_id", "left")
            outcome = (
                F.when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
                .when(F.col("_saved"), F.lit("saved"))
                .otherwise(F.lit("duplicate"))
            )
            entries = log.select(
                F.xxhash64("topic", "topic_partition", "msg_offset").alias("log_id"),
                "topic",
                "msg_offset",
                outcome.alias("outcome"),
                F.lit(elapsed // max(n, 1)).cast("long").alias("elapsed_ms"),
                F.current_timestamp().alias("recorded_at"),
            )
            append_partitioned(owned(entries), processing_log, batch_id, ("consumer",))
        if on_stored is not None:
            on_stored(spark, batch_id, fresh if stored else None)
        fresh.unpersist()
        first.unpersist()
        return stored
    finally:
        parsed.unpersist()


def start_ingest(
    spark: SparkSession,
    source: Endpoint,
    topic: str,
    store: StoreTable,
    checkpoint: str,
    created_at: str | None = None,
    fallback: str | None = None,
    reject_log: str | None = None,
    processing_log: str | None = None,
    on_stored: Callable[[SparkSession, int, DataFrame | None], None] | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the consumer of one scored topic.

    created_at and fallback are the insert time and the time of payments whose
    own can't be read; by default both are the time of the micro-batch.
    on_stored(spark, batch_id, new_records) runs after every non-empty
    micro-batch, for snapshot refreshes.
    """
    stream = read_stream(spark, source, SCORED_LOG_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        adapt_batch_session(batch)
        received = messages(spark, source, batch, SCORED_LOG_SCHEMA)
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        ingest_batch(
            spark, received, batch_id, topic, store, created_at or now, fallback or now, reject_log, processing_log, on_stored, stream_id(spark)
        )

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def main(argv: list[str] | None = None) -> None:
    """Command line: store the messages of one scored topic."""
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--source", required=True, help="kafka:<topic> or the folder that the scoring job writes")
    p.add_argument("--table", required=True, choices=["payments", "alerts"])
    p.add_argument("--store", required=True, help="folder of the stored table")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--commits", help="the scoring job's commits folder: read complete batches only")
    p.add_argument("--rejected", help="folder for rejected messages and their reasons")
    p.add_argument("--processing-log")
    p.add_argument("--bootstrap-servers")
    p.add_argument("--available-now", action="store_true")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"riskstream-{a.table}").config("spark.ui.enabled", "false").getOrCreate()
    if a.source.startswith("kafka:"):
        source = Endpoint("kafka", a.source.removeprefix("kafka:"), {"kafka.bootstrap.servers": a.bootstrap_servers})
    else:
        source = Endpoint("files", a.source, {"commits": a.commits}) if a.commits else Endpoint("files", f"{a.source}/*")
    start_ingest(
        spark,
        source,
        S.PAYMENTS_TOPIC if a.table == "payments" else S.ALERTS_TOPIC,
        StoreTable(a.table, a.store),
        a.checkpoint,
        reject_log=a.rejected,
        processing_log=a.processing_log,
        available_now=a.available_now,
    ).awaitTermination()


if __name__ == "__main__":
    main()
