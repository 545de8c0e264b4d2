"""Live dashboard figures kept current while scored payments stream in.

Each refresher is a callback for the ingest consumer: after a micro-batch
that stores rows, it recomputes its report from the stored table with an
explicit `as_of` (a sliding window cannot be maintained as a running
total, since rows leave it with time) and replaces a snapshot folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskstream.operators import reports as R
from riskstream.sources.store import StoreTable
from riskstream.sources.versions import Versions
from riskstream.streaming.sources import Endpoint, batch_name, shuffle_partitions
from riskstream.schemas import PROCESSING_LOG

Refresher = Callable[[SparkSession, int, DataFrame | None], None]


def publish(df: DataFrame, path: str, batch_id: int) -> None:
    """Make `df` the snapshot under `path`.

    A reader sees the one before until the new one is complete. Each also names
    the snapshot before its batch, from which a replay of the batch starts.
    """
    spark, folder = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{path}/snapshots/{folder}")
    batch = batch_name(spark, batch_id)

    def replace(now: dict | None) -> dict:
        before = None if now is None else now["before"] if now["batch"] == batch else now["folder"]
        return {"folder": folder, "batch": batch, "before": before}

    Versions(spark, f"{path}/versions").update(replace)


def latest(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The current snapshot under `path`, or that from before a batch."""
    state = Versions(spark, f"{path}/versions").read()[1]
    if state is None:
        raise ValueError(f"no snapshot in {path}")
    replayed = before is not None and state["batch"] == batch_name(spark, before)
    return spark.read.parquet(f"{path}/snapshots/{state['before' if replayed else 'folder']}")


def lookback_start(as_of: str, hours: int) -> dt.datetime:
    """Where a report over the last hours starts; earlier dates needn't be read."""
    return dt.datetime.fromisoformat(as_of) - dt.timedelta(hours=hours)


def kpis_refresher(store: StoreTable, path: str, as_of: str, hours: int = 24) -> Refresher:
    """Replace the one-row KPI snapshot after each batch that stores rows."""

    def refresh(spark: SparkSession, batch_id: int, new: DataFrame | None) -> None:
        if new is not None:
            publish(R.kpis(store.current(spark, lookback_start(as_of, hours)), as_of, hours), path, batch_id)

    return refresh


def hourly_refresher(payments: StoreTable, path: str, as_of: str, hours: int = 12) -> Refresher:
    """Replace the hourly payment series after each batch that stores an alert."""

    def refresh(spark: SparkSession, batch_id: int, new: DataFrame | None) -> None:
        if new is not None:
            publish(R.hourly_series(payments.current(spark, lookback_start(as_of, hours)), as_of, hours), path, batch_id)

    return refresh


def hourly_alerts_refresher(alerts: StoreTable, path: str, as_of: str, hours: int = 12) -> Refresher:
    """Replace the hourly alert series after each batch that stores an alert."""

    def refresh(spark: SparkSession, batch_id: int, new: DataFrame | None) -> None:
        if new is not None:
            stored = alerts.current(spark, lookback_start(as_of, hours))
            publish(R.hourly_series(stored, as_of, hours, "total_alerts", "flagged_alerts"), path, batch_id)

    return refresh


def high_risk_refresher(alerts: StoreTable, path: str, as_of: str, hours: int = 24, k: int = 10) -> Refresher:
    """Replace the top-users snapshot after each batch that stores an alert."""

    def refresh(spark: SparkSession, batch_id: int, new: DataFrame | None) -> None:
        if new is not None:
            publish(R.high_risk_users(alerts.current(spark, lookback_start(as_of, hours)), as_of, hours, k), path, batch_id)

    return refresh


FEED_COLUMNS = ("pos", "id", "transaction_id", "user_id", "fraud_flag", "fraud_score", "location")


def initial_feed(alerts: DataFrame, n: int = 50) -> DataFrame:
    """The feed on load: the latest n flagged alerts, front first."""
    return R.recent_rows(alerts, n, flagged_only=True).withColumnRenamed("rank", "pos").select(*FEED_COLUMNS)


def push_to_feed(feed: DataFrame, new: DataFrame, keep: int = 20) -> DataFrame:
    """Push newly stored alerts to the front in arrival order and keep `keep` rows.

    The last record to arrive ends up first. Only the `keep` latest new
    rows can survive, so the new rows pass through a distributed top-k and
    the result never exceeds `keep` rows.
    """
    order = [F.desc("arrival_ts"), F.desc("topic_partition"), F.desc("msg_offset")]
    pushed = new.orderBy(*order).limit(keep)
    pushed = pushed.withColumn("pos", F.row_number().over(Window.orderBy(*order))).select(*FEED_COLUMNS)
    m = new.select(F.count(F.lit(1))).scalar()
    shifted = feed.withColumn("pos", F.col("pos") + m)
    return pushed.unionByName(shifted).filter(F.col("pos") <= keep)


def feed_refresher(path: str, shares_path: str, keep: int = 20) -> Refresher:
    """Maintain the live alert feed and publish its location shares.

    The feed is at most `keep` rows, so each batch collects it to the driver
    and republishes it as a small table, which also cuts its lineage.
    """

    def refresh(spark: SparkSession, batch_id: int, new: DataFrame | None) -> None:
        if new is None:
            return
        feed = latest(spark, path, before=batch_id)
        rows = push_to_feed(feed, new, keep).collect()
        current = spark.createDataFrame(rows, feed.schema)
        publish(current, path, batch_id)
        publish(R.location_share(current), shares_path, batch_id)

    return refresh


def start_processing_stats(
    spark: SparkSession,
    source: Endpoint,
    snapshot: str,
    checkpoint: str,
    delay: str | None = None,
    available_now: bool = False,
    warn_ms: int = 100,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running count of stored messages and their mean handling time.

    An entry counts once however often its log_id comes, also when a replayed
    consumer batch has written it anew. With a `delay`, such as "1 hour", ids
    are remembered for that time only, which bounds the state.
    The running count and sum are one streaming aggregate whose state lives
    in the checkpoint, so a restart keeps the figures. Each micro-batch
    publishes the figures to `snapshot`.
    """
    opts = dict(source.options)
    fmt = opts.pop("format", "parquet")
    log = spark.readStream.format(fmt).schema(PROCESSING_LOG).options(**opts).load(source.name)
    saved = log.filter(F.col("outcome") == "saved")
    if delay:
        saved = saved.withWatermark("recorded_at", delay).dropDuplicatesWithinWatermark(["log_id"])
    else:
        saved = saved.dropDuplicates(["log_id"])
    running = saved.agg(
        F.count(F.lit(1)).alias("messages_processed"),
        F.coalesce(F.sum("elapsed_ms"), F.lit(0)).alias("elapsed_total"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        n = F.col("messages_processed")
        ms = F.when(n == 0, F.lit(0).cast("long")).otherwise(
            F.expr("cast(elapsed_total as bigint) div messages_processed")
        )
        out = batch.select(n, ms.alias("processing_time_ms")).withColumn(
            "warning", F.col("processing_time_ms") > warn_ms
        )
        publish(out, snapshot, batch_id)

    writer = (
        running.writeStream.outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    with shuffle_partitions(spark, state_partitions):
        return writer.start()
