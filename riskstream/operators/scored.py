"""Scored payment messages: parse, validate, re-encode and audit.

A scored message log row is (msg_offset, topic, topic_partition,
arrival_ts, value); `topic` is `all_transactions` (every scored payment)
or `fraud_alerts`. Rows with the same (topic, topic_partition, msg_offset)
are copies of one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskstream.config import BATCH_SECONDS, FALLBACK_EVENT_TIME
from riskstream.functions.timeparse import consumer_event_time, micros_of_second, utc_wall_clock, wall_clock_text
from riskstream.operators.messages import parse_payload
from riskstream.schemas import SCORED_FIELDS, SCORED_MESSAGE, SCORED_REQUIRED

SCORED_KEY = ("topic", "topic_partition", "msg_offset")
PAYMENTS_TOPIC = "all_transactions"
ALERTS_TOPIC = "fraud_alerts"

# Optional fields that the consumer stores as 'UNKNOWN' when absent.
DEFAULT_UNKNOWN = ("transaction_type", "location")


def micro_batch_start(arrival: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Start of the `seconds`-wide arrival interval [k*s, k*s + s) since the epoch."""
    micros = F.unix_micros(arrival)
    return F.timestamp_seconds(F.floor(micros / F.lit(seconds * 1_000_000)) * F.lit(seconds))


def parse_scored(
    scored: DataFrame, fallback: str = FALLBACK_EVENT_TIME, dedup: bool = True, flag_fallback: bool = False
) -> DataFrame:
    """Type and validate scored messages into stored-row shape.

    One row per distinct record with reject_reason 'not_json', 'missing_field'
    (an id, user, amount, event_time, flag or score is absent or mistyped) or
    null. Valid rows carry the snake-case columns, with 'UNKNOWN' for a
    missing type or location; rejected rows carry nulls. event_time follows
    the consumer's accepted shapes, else `fallback`.

    dedup: drop copies of a record (off for streams, which deduplicate
    with a watermark instead). flag_fallback: add used_fallback.
    """
    parsed = parse_payload(scored, SCORED_KEY, SCORED_MESSAGE)
    if dedup:
        parsed = parsed.dropDuplicates(list(SCORED_KEY))
    missing = None
    for w in SCORED_REQUIRED:
        cond = F.col(w).isNull()
        missing = cond if missing is None else (missing | cond)
    reason = F.when(~F.col("is_json"), F.lit("not_json")).when(missing, F.lit("missing_field"))
    parsed = parsed.withColumn("reject_reason", reason)
    valid = F.col("reject_reason").isNull()
    event_time, used_fallback = consumer_event_time(F.col("event_time"), fallback)
    out = []
    for wire, column, _ in SCORED_FIELDS:
        value = event_time if wire == "event_time" else F.col(wire)
        if column in DEFAULT_UNKNOWN:
            value = F.coalesce(value, F.lit("UNKNOWN"))
        out.append(F.when(valid, value).alias(column))
    extra = [F.when(valid, used_fallback).alias("used_fallback")] if flag_fallback else []
    return parsed.select(*SCORED_KEY, "arrival_ts", "reject_reason", *out, *extra)


def accepted(parsed: DataFrame, topic: str | None = None) -> DataFrame:
    """Valid parsed records, optionally of one topic."""
    df = parsed.filter(F.col("reject_reason").isNull())
    return df if topic is None else df.filter(F.col("topic") == topic)


def normalize_event_times(scored: DataFrame, fallback: str = FALLBACK_EVENT_TIME) -> DataFrame:
    """Event time of every distinct record whose value carries an event_time string."""
    parsed = parse_payload(scored, SCORED_KEY, T.StructType([T.StructField("event_time", T.StringType())]))
    rows = (
        parsed.select(*SCORED_KEY, F.col("event_time").alias("raw_event_time"))
        .filter(F.col("raw_event_time").isNotNull())
        .dropDuplicates(list(SCORED_KEY))
    )
    event_time, used_fallback = consumer_event_time(F.col("raw_event_time"), fallback)
    return rows.select(
        *SCORED_KEY, "raw_event_time", event_time.alias("event_time"), used_fallback.alias("used_fallback")
    )


def event_time_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' plus '.fraction' without trailing zeros when non-zero.

    Built from the wall clock's fields, so the text does not depend on the
    session time zone.
    """
    frac = F.regexp_replace(F.format_string("%06d", micros_of_second(ts)), "0+$", "")
    base = wall_clock_text(ts)
    return F.when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))


def encode_scored(rows: DataFrame) -> DataFrame:
    """Stored payments back into the scored-message wire format.

    Fields follow the wire order; null columns are left out of the object.
    """
    return rows.select("id", _wire_value(event_time_text(F.col("event_time"))).alias("value"))


def _wire_value(event_time: Column) -> Column:
    fields = [(event_time if wire == "event_time" else F.col(column)).alias(wire) for wire, column, _ in SCORED_FIELDS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def to_messages(scored: DataFrame, topic: str) -> DataFrame:
    """Newly scored payments as the message log of a scored topic.

    The value has the wire fields, with the event time in UTC to the second; a
    payment without an event time has none. Position and arrival are those of
    the raw record. event_instant keeps the exact time beside the value.
    """
    stored_names = {"avg_amount_10m": "avg_transaction_amount_10m", "risky_count_10m": "failed_transaction_count_10m"}
    event_time = F.substring_index(utc_wall_clock(F.col("event_time")).cast("string"), ".", 1)
    return scored.withColumnsRenamed(stored_names).select(
        "msg_offset",
        F.lit(topic).alias("topic"),
        "topic_partition",
        "arrival_ts",
        _wire_value(event_time).alias("value"),
        F.col("event_time").alias("event_instant"),
    )


def from_messages(log: DataFrame) -> DataFrame:
    """Scored payments of a log that to_messages made, one row per message."""
    rows = log.select("msg_offset", "topic_partition", "event_instant", F.from_json("value", SCORED_MESSAGE).alias("r"))
    return rows.select(
        "msg_offset",
        "topic_partition",
        F.col("r.Transaction_ID").alias("transaction_id"),
        F.col("r.User_ID").alias("user_id"),
        F.col("r.Transaction_Amount").alias("transaction_amount"),
        F.col("event_instant").alias("event_time"),
        F.col("r.Avg_Transaction_Amount_10m").alias("avg_amount_10m"),
        F.col("r.Failed_Transaction_Count_10m").alias("risky_count_10m"),
        F.col("r.fraud_score").alias("fraud_score"),
        F.col("r.fraud_flag").alias("fraud_flag"),
    )


def sink_consistency(parsed: DataFrame) -> DataFrame:
    """Payments whose two scored outputs disagree.

    'alert_missing': a flagged payments-topic record without any alert
    record for its id; 'payment_missing': an alert record without any
    payments-topic record. One balanced aggregate keyed by transaction id.
    """
    payments = F.col("topic") == PAYMENTS_TOPIC
    alerts = F.col("topic") == ALERTS_TOPIC
    per_id = (
        accepted(parsed)
        .groupBy("transaction_id")
        .agg(
            F.bool_or(payments & (F.col("fraud_flag") == 1)).alias("flagged_payment"),
            F.bool_or(payments).alias("has_payment"),
            F.bool_or(alerts).alias("has_alert"),
        )
    )
    problem = F.when(F.col("flagged_payment") & ~F.col("has_alert"), F.lit("alert_missing")).when(
        F.col("has_alert") & ~F.col("has_payment"), F.lit("payment_missing")
    )
    return per_id.select("transaction_id", problem.alias("problem")).filter(F.col("problem").isNotNull())


def batch_stats(scored_rows: DataFrame, by: Column | None = None) -> DataFrame:
    """Total, flagged and legitimate counts, overall or per `by` (as batch_start)."""
    aggs = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("fraud_flag") == 1).alias("flagged"),
    ]
    grouped = scored_rows.groupBy(by.alias("batch_start")) if by is not None else scored_rows
    return grouped.agg(*aggs).withColumn("legitimate", F.col("total") - F.col("flagged"))


def micro_batch_stats(parsed: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Counts per five-second arrival interval of accepted payments-topic records."""
    rows = accepted(parsed, PAYMENTS_TOPIC)
    return batch_stats(rows, micro_batch_start(F.col("arrival_ts"), seconds))


def duplicate_delivery_summary(scored: DataFrame) -> DataFrame:
    """Per topic: rows, distinct records, redeliveries, distinct ids and ids
    carried by two or more records."""
    rows = scored.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))
    ids = parse_payload(scored, SCORED_KEY, T.StructType([T.StructField("Transaction_ID", T.StringType())]))
    records = ids.select(*SCORED_KEY, F.col("Transaction_ID").alias("tid")).dropDuplicates(list(SCORED_KEY))
    rec_counts = records.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
    per_id = records.filter(F.col("tid").isNotNull()).groupBy("topic", "tid").agg(F.count(F.lit(1)).alias("n"))
    id_counts = per_id.groupBy("topic").agg(
        F.count(F.lit(1)).alias("transaction_ids"), F.count_if(F.col("n") >= 2).alias("repeated_ids")
    )
    return (
        rows.join(rec_counts, "topic", "left")
        .join(id_counts, "topic", "left")
        .select(
            "topic",
            "rows",
            "records",
            (F.col("rows") - F.col("records")).alias("redelivered"),
            F.coalesce("transaction_ids", F.lit(0).cast("bigint")).alias("transaction_ids"),
            F.coalesce("repeated_ids", F.lit(0).cast("bigint")).alias("repeated_ids"),
        )
    )
