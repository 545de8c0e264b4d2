"""Dashboard and service reports over the stored payments and alerts tables.

Every report takes an explicit `as_of` wall-clock time (text
'yyyy-MM-dd HH:mm:ss') instead of reading the clock, so results are
reproducible. Windows are `since = as_of - hours` with no upper bound:
rows stamped after `as_of` still count. The payment count uses
`event_time > since` while flagged counts and means use `>=`, exactly as
the dashboard service queries do, so a row exactly at `since` can push the
fraud rate above 100.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskstream.functions.numeric import round_half_up
from riskstream.functions.timeparse import hour_of

RECENT_COLUMNS = (
    "id",
    "transaction_id",
    "user_id",
    "transaction_amount",
    "event_time",
    "fraud_flag",
    "fraud_score",
    "location",
)


def since_literal(as_of: str, hours: int) -> Column:
    """The window start `as_of - hours` as a TIMESTAMP_NTZ literal.

    Computed once on the driver and bound as a constant, so Catalyst can
    push the comparison into the Parquet scan.
    """
    start = datetime.fromisoformat(as_of) - timedelta(hours=hours)
    return F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")


def lookback(df: DataFrame, as_of: str, hours: int = 24, inclusive: bool = True) -> DataFrame:
    """Rows with event_time >= since (or > since when not inclusive)."""
    since = since_literal(as_of, hours)
    return df.filter(F.col("event_time") >= since if inclusive else F.col("event_time") > since)


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First n rows in `order` with rank 1..n.

    The limit runs as a distributed top-n (each task keeps its n best rows),
    so only n rows per task reach the final merge; the rank is numbered on
    those n rows alone.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def transaction_count(txns: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """Rows with event_time strictly after since (one row, `count`)."""
    return lookback(txns, as_of, hours, inclusive=False).agg(F.count(F.lit(1)).alias("count"))


def fraud_count(txns: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """Flagged rows with event_time at or after since (one row, `count`)."""
    flagged = lookback(txns, as_of, hours).filter(F.col("fraud_flag") == 1)
    return flagged.agg(F.count(F.lit(1)).alias("count"))


def average_score(txns: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """Mean fraud_score of all rows at or after since, flagged or not (null when none)."""
    return lookback(txns, as_of, hours).agg(F.avg("fraud_score").alias("average_score"))


def flagged_alert_count(alerts: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """Flagged alerts at or after since."""
    return fraud_count(alerts, as_of, hours)


def alert_count(alerts: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """All alert rows strictly after since."""
    return transaction_count(alerts, as_of, hours)


def average_alert_score(alerts: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """Mean score of flagged alerts at or after since (null when none)."""
    flagged = lookback(alerts, as_of, hours).filter(F.col("fraud_flag") == 1)
    return flagged.agg(F.avg("fraud_score").alias("average_score"))


def kpis(txns: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """Headline figures: payments, flagged payments, fraud rate and mean score.

    One conditional aggregate over one scan. Zeros on empty input.
    """
    since = since_literal(as_of, hours)
    t = F.col("event_time")
    window = txns.filter(t >= since)
    agg = window.agg(
        F.count_if(t > since).alias("total_transactions"),
        F.count_if(F.col("fraud_flag") == 1).alias("fraud_detected"),
        F.avg("fraud_score").alias("mean_score"),
    )
    total = F.col("total_transactions")
    rate = F.when(total == 0, F.lit(0.0)).otherwise(
        round_half_up(F.lit(100.0) * F.col("fraud_detected") / total, 2)
    )
    return agg.select(
        total,
        F.col("fraud_detected"),
        rate.alias("fraud_rate"),
        F.coalesce(round_half_up(F.col("mean_score"), 3), F.lit(0.0)).alias("average_fraud_score"),
        F.lit(hours).cast("int").alias("time_range_hours"),
    )


def hourly_series(
    df: DataFrame,
    as_of: str,
    hours: int = 24,
    total_name: str = "total_transactions",
    flagged_name: str = "fraud_count",
) -> DataFrame:
    """Counts of rows and flagged rows per clock hour since `as_of - hours`.

    Hours without rows are absent; the first hour may be partial.
    """
    hour = hour_of(F.col("event_time")).alias("hour")
    return (
        lookback(df, as_of, hours)
        .groupBy(hour)
        .agg(
            F.count(F.lit(1)).alias(total_name),
            F.count_if(F.col("fraud_flag") == 1).alias(flagged_name),
        )
        .orderBy("hour")
    )


def fraud_count_by_user(alerts: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """Flagged alerts per user since `as_of - hours`, most first.

    The count is partially aggregated in each task before the shuffle, so a
    user who owns a large share of alerts sends one row per task, not one
    per alert.
    """
    flagged = lookback(alerts, as_of, hours).filter(F.col("fraud_flag") == 1)
    counts = flagged.groupBy("user_id").agg(F.count(F.lit(1)).alias("fraud_count"))
    return counts.orderBy(F.desc("fraud_count"), F.asc("user_id"))


def high_risk_users(alerts: DataFrame, as_of: str, hours: int = 24, k: int = 10) -> DataFrame:
    """The k users with the most flagged alerts, ties by user_id, ranked 1..k."""
    flagged = lookback(alerts, as_of, hours).filter(F.col("fraud_flag") == 1)
    counts = flagged.groupBy("user_id").agg(F.count(F.lit(1)).alias("fraud_count"))
    return _ranked(counts, [F.desc("fraud_count"), F.asc("user_id")], k)


def recent_rows(df: DataFrame, n: int = 100, flagged_only: bool = False) -> DataFrame:
    """Latest n rows by event time (ties by id), ranked 1..n.

    Rows stamped in the future still count as latest.
    """
    if flagged_only:
        df = df.filter(F.col("fraud_flag") == 1)
    return _ranked(df.select(*RECENT_COLUMNS), [F.desc("event_time"), F.asc("id")], n)


def location_label(location: Column) -> Column:
    """Chart label of a location: null or empty becomes 'Unknown', others stay exact."""
    return F.when(location.isNull() | (location == ""), F.lit("Unknown")).otherwise(location)


def location_share(rows: DataFrame, k: int = 5) -> DataFrame:
    """Count and percent of `rows` per location label, top k.

    The denominator is every input row, taken before the top-k cut, so the
    percentages of the kept labels need not add up to 100.
    """
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(location_label(F.col("location")).alias("name")).agg(
        F.count(F.lit(1)).alias("value")
    )
    shares = counts.withColumn(
        "percentage", round_half_up(F.lit(100.0) * F.col("value") / total, 1)
    )
    return _ranked(shares, [F.desc("value"), F.asc("name")], k).select(
        "name", "value", "percentage", "rank"
    )


def alert_location_share(alerts: DataFrame, last_n: int | None = 50, k: int = 5) -> DataFrame:
    """Location shares over the latest `last_n` flagged alerts (all when None)."""
    if last_n is None:
        taken = alerts.filter(F.col("fraud_flag") == 1).select("location")
    else:
        taken = recent_rows(alerts, last_n, flagged_only=True).select("location")
    return location_share(taken, k)


def health_summary(txns: DataFrame, alerts: DataFrame, as_of: str, cap: int = 50) -> DataFrame:
    """Payments in the 24 hours before `as_of` (no upper bound) and the
    recent alert count: flagged alerts over all time, capped at `cap`."""
    since = since_literal(as_of, 24)
    # Only whether `cap` flagged alerts exist matters, so each task stops
    # reading once it has found `cap` of them.
    flagged = alerts.filter(F.col("fraud_flag") == 1).select(F.lit(1).alias("one")).limit(cap)
    flagged = flagged.select(F.count(F.lit(1))).scalar()
    return txns.filter(F.col("event_time") > since).agg(
        F.count(F.lit(1)).alias("total_transactions_24h"),
    ).select(
        "total_transactions_24h",
        F.least(F.lit(cap).cast("bigint"), flagged).alias("recent_alert_count"),
    )


def processing_stats(log: DataFrame, warn_ms: int = 100) -> DataFrame:
    """Stored messages and their mean handling time from the processing log.

    Entries written twice share a log_id and are counted once; only
    outcome 'saved' counts, from both topics. The mean is the truncated
    integer quotient, 0 when nothing was stored.
    """
    saved = log.filter(F.col("outcome") == "saved").dropDuplicates(["log_id"])
    agg = saved.agg(
        F.count(F.lit(1)).alias("messages_processed"),
        F.coalesce(F.sum("elapsed_ms"), F.lit(0)).alias("elapsed_total"),
    )
    n = F.col("messages_processed")
    ms = F.when(n == 0, F.lit(0).cast("long")).otherwise(F.expr("cast(elapsed_total as bigint) div messages_processed"))
    return agg.select(n, ms.alias("processing_time_ms")).withColumn(
        "warning", F.col("processing_time_ms") > warn_ms
    )


def alert_window_summary(alerts: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """All alerts (time > since), flagged alerts (time >= since) and the
    unrounded mean score of those flagged alerts (null when none)."""
    since = since_literal(as_of, hours)
    t = F.col("event_time")
    flagged = F.col("fraud_flag") == 1
    return alerts.filter(t >= since).agg(
        F.count_if(t > since).alias("alert_count"),
        F.count_if(flagged).alias("flagged_alert_count"),
        F.avg(F.when(flagged, F.col("fraud_score"))).alias("average_alert_score"),
    )


def with_severity(alerts: DataFrame, high: float = 0.9) -> DataFrame:
    """Flagged alerts graded 'high' when fraud_score > high, else 'medium'."""
    return alerts.filter(F.col("fraud_flag") == 1).select(
        "id",
        "transaction_id",
        "user_id",
        "fraud_score",
        F.when(F.col("fraud_score") > high, F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
    )


def flag_mismatches(txns: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Stored payments whose flag disagrees with fraud_score > threshold."""
    expected = F.when(F.col("fraud_score") > threshold, F.lit(1)).otherwise(F.lit(0))
    return (
        txns.select("id", "transaction_id", "event_time", "fraud_score", "fraud_flag")
        .withColumn("expected_flag", expected.cast("int"))
        .filter(~F.col("fraud_flag").eqNullSafe(F.col("expected_flag")))
    )


def alert_store_audit(alerts: DataFrame, txns: DataFrame) -> DataFrame:
    """Alerts without a payment row, with a different amount, or unflagged.

    A left join on transaction_id (unique on both sides, so no key is hot);
    the planner picks broadcast or sort-merge from the measured sizes.
    """
    payments = txns.select(
        F.col("transaction_id").alias("p_id"), F.col("transaction_amount").alias("p_amount")
    )
    joined = alerts.select("id", "transaction_id", "transaction_amount", "fraud_flag").join(
        payments, F.col("transaction_id") == F.col("p_id"), "left"
    )
    out = joined.select(
        "id",
        "transaction_id",
        F.col("p_id").isNull().alias("no_payment"),
        (F.col("p_id").isNotNull() & ~F.col("p_amount").eqNullSafe(F.col("transaction_amount"))).alias(
            "amount_differs"
        ),
        (~F.col("fraud_flag").eqNullSafe(F.lit(1))).alias("unflagged"),
    )
    return out.filter(F.col("no_payment") | F.col("amount_differs") | F.col("unflagged"))
