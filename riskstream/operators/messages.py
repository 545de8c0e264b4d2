"""Raw payment messages: decode, deduplicate, quarantine and audit.

A message log row is (msg_offset, topic_partition, arrival_ts, value).
Rows with the same (topic_partition, msg_offset) are copies of one record
delivered twice; producer resends carry the same text at a new offset and
are separate records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskstream.config import SCORING_REQUIRED
from riskstream.functions.jsonfields import is_object, parse_object
from riskstream.functions.timeparse import parse_payment_time
from riskstream.schemas import RAW_FIELD_NAMES, RAW_PAYMENT

RECORD_KEY = ("topic_partition", "msg_offset")


def decode_records(
    messages: DataFrame, key: tuple[str, ...] = RECORD_KEY, dedup: bool = True, strict_text: bool = True
) -> DataFrame:
    """One row per distinct record: key, arrival_ts, is_json, the 15 raw
    fields and the parsed event_time (UTC instant).

    The JSON text is parsed before the de-duplicating shuffle so the
    exchange carries typed fields instead of raw text (and never the long
    free-text notes some messages carry).
    """
    parsed = parse_payload(messages, key, RAW_PAYMENT, strict_text)
    # De-duplicating on the key (rather than the whole row) lets callers'
    # column pruning reach through it, and keeps their filters above it so
    # the optimizer never re-parses the text inside a pushed-down filter.
    distinct = parsed.dropDuplicates(list(key)) if dedup else parsed
    return distinct.withColumn("event_time", parse_payment_time(F.col("Timestamp")))


def parse_payload(messages: DataFrame, key: tuple[str, ...], schema, strict_text: bool = True) -> DataFrame:
    """key, arrival_ts, is_json and the schema's fields of every row.

    The text is parsed once into a struct column; the fields are read from
    that column in a second projection, so the optimizer cannot turn one
    parse into one parse per field.

    A number field needs a JSON number and a text field a JSON string; else
    the field is null. For that, text fields are parsed as VARIANT in the same
    pass. Without strict_text they take numbers as their text, at about half
    the cost.
    """
    text = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)} if strict_text else set()
    parse_schema = T.StructType(
        [T.StructField(f.name, T.VariantType()) if f.name in text else f for f in schema.fields]
    )
    parsed = messages.select(*key, "arrival_ts", parse_object(F.col("value"), parse_schema).alias("_parsed"))
    is_json = is_object(F.col("_parsed"))

    def field(name: str) -> Column:
        c = F.when(is_json, F.get("_parsed", F.lit(0))[name])
        if name in text:
            return F.when(F.schema_of_variant(c) == "STRING", F.variant_get(c, "$", "string"))
        return c

    return parsed.select(*key, "arrival_ts", is_json.alias("is_json"), *(field(f.name).alias(f.name) for f in schema.fields))


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Typed payments with a parsed event time, one row per distinct record."""
    return decode_records(messages).select(
        "msg_offset", "topic_partition", "arrival_ts", *RAW_FIELD_NAMES, "event_time"
    )


def bad_record_reason(required: tuple[str, ...] = SCORING_REQUIRED) -> Column:
    """Why a decoded record cannot be scored, or null when it can.

    'not_json' when the text is not a JSON object; 'missing_feature' when a
    numeric model input read from the message is null (absent, null or of
    the wrong type). Unparsable times, missing ids and unseen categories are
    not reasons: such records are still scored.
    """
    missing = None
    for c in required:
        cond = F.col(c).isNull()
        missing = cond if missing is None else (missing | cond)
    return F.when(~F.col("is_json"), F.lit("not_json")).when(missing, F.lit("missing_feature"))


def quarantine(decoded: DataFrame) -> DataFrame:
    """Records that cannot be scored, with the reason."""
    return (
        decoded.withColumn("reason", bad_record_reason())
        .filter(F.col("reason").isNotNull())
        .select("msg_offset", "topic_partition", "reason")
    )


def scorable(decoded: DataFrame) -> DataFrame:
    """Records that pass the quarantine checks."""
    return decoded.filter(bad_record_reason().isNull())


def transaction_id_collisions(decoded: DataFrame) -> DataFrame:
    """Transaction ids carried by two or more distinct payments.

    A payment's content is (User_ID, Transaction_Amount, Timestamp) with
    nulls equal; a resend of the same text is the same content. Grouping
    by id is balanced (ids are near-unique), and the distinct count runs as
    a two-level aggregate.
    """
    content = F.struct("User_ID", "Transaction_Amount", "Timestamp")
    return (
        decoded.filter(F.col("Transaction_ID").isNotNull())
        .groupBy(F.col("Transaction_ID").alias("transaction_id"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(content).alias("variants"),
        )
        .filter(F.col("variants") >= 2)
    )


def late_rows(decoded: DataFrame, delay_seconds: int = 600, seen: int | None = None) -> DataFrame:
    """Records whose event time is before the watermark in arrival order.

    Records are ordered by (arrival_ts, topic_partition, msg_offset); a
    record's watermark is the latest event time among all earlier records
    minus `delay_seconds`; `seen` is the latest event time from before the
    first of them, in microseconds since 1970. Records without an event time are ignored.

    The running maximum is put together from three levels, so no task sees the
    whole stream: hours of arrival, seconds of an hour and records of a second.
    """
    rows = decoded.filter(F.col("event_time").isNotNull()).select(
        "msg_offset",
        "topic_partition",
        F.col("User_ID").alias("user_id"),
        "event_time",
        "arrival_ts",
        F.unix_seconds("arrival_ts").alias("second"),
        F.floor(F.unix_seconds("arrival_ts") / 3600).alias("hour"),
    )
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    seconds = rows.groupBy("hour", "second").agg(F.max("event_time").alias("latest"))
    hours = seconds.groupBy("hour").agg(F.max("latest").alias("latest"))
    # One row per hour of the log: the only window without a partition.
    hours = hours.select("hour", F.max("latest").over(before(Window.orderBy("hour"))).alias("before_hour"))
    seconds = seconds.select(
        "hour", "second", F.max("latest").over(before(Window.partitionBy("hour").orderBy("second"))).alias("before_second")
    )
    within = Window.partitionBy("hour", "second").orderBy("arrival_ts", "topic_partition", "msg_offset")
    rows = rows.withColumn("before_record", F.max("event_time").over(before(within)))
    high = F.greatest(F.timestamp_micros(F.lit(seen).cast("long")), "before_hour", "before_second", "before_record")
    return (
        rows.join(seconds, ["hour", "second"])
        .join(hours, "hour")
        .withColumn("watermark", high - F.make_dt_interval(secs=F.lit(delay_seconds)))
        .filter(F.col("event_time") < F.col("watermark"))
        .select("msg_offset", "topic_partition", "user_id", "event_time", "watermark")
    )
