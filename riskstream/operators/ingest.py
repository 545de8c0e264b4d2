"""Store scored payments and alerts once per transaction id.

The report consumer keeps one row per transaction id: the first valid
record in arrival order (arrival_ts, topic_partition, msg_offset) wins,
and ids already stored are skipped, across micro-batches and runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskstream.schemas import ALERT_STORE_COLUMNS, TXN_STORE_COLUMNS

ARRIVAL_ORDER = ("arrival_ts", "topic_partition", "msg_offset")

# Ids of ingested rows hold the record's offset in the low bits and its topic
# partition, counted from 1, above them. So they never meet each other, nor the
# surrogate ids of rows that were stored before (numbered from 1).
OFFSET_BITS = 43


def record_id(topic_partition: Column, msg_offset: Column) -> Column:
    """The stored id of a record, from its position in the topic."""
    return F.shiftleft(topic_partition.cast("long") + 1, OFFSET_BITS) + msg_offset


def first_per_transaction(valid: DataFrame) -> DataFrame:
    """The earliest record per transaction_id in arrival order.

    A window per id: ids are near-unique, so no partition is hot.
    """
    order = Window.partitionBy("transaction_id").orderBy(*ARRIVAL_ORDER)
    return valid.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") == 1).drop("_n")


def not_stored(
    candidates: DataFrame, stored_ids: DataFrame, broadcast_limit: int = 1_000_000, size_bound: int | None = None
) -> DataFrame:
    """Candidates whose transaction_id is not among `stored_ids`.

    The micro-batch is small and the stored table large, so the stored ids
    are first narrowed to those present in the batch with a semi join that
    broadcasts the batch's ids (only when their count is under
    `broadcast_limit`; otherwise both sides are shuffled). The narrowed set
    is then anti-joined with the batch. `size_bound`, when known (such as the
    micro-batch's row count), stands in for counting the ids.
    """
    ids = candidates.select("transaction_id").distinct()
    n = size_bound if size_bound is not None else ids.count()
    probe = F.broadcast(ids) if n <= broadcast_limit else ids
    seen = stored_ids.select("transaction_id").join(probe, "transaction_id", "left_semi").distinct()
    seen = F.broadcast(seen) if n <= broadcast_limit else seen
    return candidates.join(seen, "transaction_id", "left_anti")


def stamp_ingest(rows: DataFrame, created_at: str) -> DataFrame:
    """Add a reproducible surrogate id and the insert time.

    The id is derived from the record's (topic_partition, msg_offset), so a
    replay or rerun that stores the same first record gives the same id.
    """
    return rows.withColumn("id", record_id(F.col("topic_partition"), F.col("msg_offset"))).withColumn(
        "created_at", F.lit(created_at).cast("timestamp_ntz")
    )


def to_table_rows(rows: DataFrame, table: str) -> DataFrame:
    """Select the stored table's columns: 'payments' (16) or 'alerts' (10)."""
    cols = TXN_STORE_COLUMNS if table == "payments" else ALERT_STORE_COLUMNS
    return rows.select(*cols)


def new_records(valid: DataFrame, stored_ids: DataFrame, created_at: str, size_bound: int | None = None) -> DataFrame:
    """First valid records of ids not stored yet, stamped with id and created_at.

    The arrival columns are kept so callers can order what they push.
    """
    first = first_per_transaction(valid)
    return stamp_ingest(not_stored(first, stored_ids, size_bound=size_bound), created_at)


def new_rows(valid: DataFrame, stored_ids: DataFrame, table: str, created_at: str) -> DataFrame:
    """Rows to append for one batch of valid parsed records."""
    return to_table_rows(new_records(valid, stored_ids, created_at), table)


# Repaired alerts are numbered from here on by their payment's id, above the
# ids of every stored and ingested row.
REPAIRED_IDS = 1 << 62


def missing_alerts(payments: DataFrame, alerts: DataFrame, created_at: str) -> DataFrame:
    """Alert rows for flagged stored payments whose transaction id has none.

    A missing type or location becomes 'UNKNOWN', as the alerts consumer stores
    it; ids follow from the payments', so a rerun gives the same.
    """
    lost = payments.filter(F.col("fraud_flag") == 1).join(alerts.select("transaction_id"), "transaction_id", "left_anti")
    unknown = {name: F.coalesce(name, F.lit("UNKNOWN")) for name in ("transaction_type", "location")}
    stamped = {"id": F.col("id") + F.lit(REPAIRED_IDS), "created_at": F.lit(created_at).cast("timestamp_ntz")}
    return to_table_rows(lost.withColumns(unknown | stamped), "alerts")
