"""Decoding, quarantine and time rules of raw and scored payment messages,
on small rows built here (including malformed ones)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from riskstream.operators import messages as M
from riskstream.operators import scored as S
from riskstream.schemas import STORED_PAYMENT

MSG_SCHEMA = "msg_offset bigint, topic_partition int, arrival_ts timestamp, value string"
SCORED_SCHEMA = "msg_offset bigint, topic string, topic_partition int, arrival_ts timestamp, value string"
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _payment(**fields):
    # Made-up payment message for the test.
    base = {
        "Transaction_ID": "TXN_1",
        "User_ID": "USER_1",
        "Transaction_Amount": 10.5,
        "Transaction_Type": "POS",
        "Timestamp": "2026-03-01 10:00:00",
        "Account_Balance": 100.0,
        "Device_Type": "Mobile",
        "Location": "Tokyo",
        "Merchant_Category": "Travel",
        "Card_Type": "Visa",
        "Card_Age": 12,
        "Transaction_Distance": 1.5,
        "Authentication_Method": "PIN",
        "Risk_Score": 0.5,
        "Is_Weekend": 0,
    }
    base.update(fields)
    import json

    return json.dumps({k: v for k, v in base.items() if v is not ...})


def test_decode_types_and_duplicates(spark):
    rows = [
        (1, 0, T0, _payment()),
        (1, 0, T0, _payment()),  # delivered twice: same offset, same row
        (2, 0, T0, _payment(Transaction_Amount="12.5", Card_Age="7")),  # mistyped
        (3, 0, T0, "PING"),
        (4, 0, T0, ""),
        (5, 0, T0, None),
        (6, 0, T0, '{"Transaction_ID": "TXN_6", "User_ID": "U'),  # truncated
        (7, 0, T0, _payment(Location="Montréal", Risk_Score=None)),
        (8, 1, T0, '{"transaction_id": "TXN_8", "user_id": "USER_8"}'),  # lower-case keys
        (9, 1, T0, "[1, 2]"),
    ]
    df = spark.createDataFrame(rows, MSG_SCHEMA)
    out = {(r.topic_partition, r.msg_offset): r for r in M.decode_transactions(df).collect()}
    assert len(out) == 9
    assert out[(0, 1)].Transaction_Amount == 10.5 and out[(0, 1)].Card_Age == 12
    assert out[(0, 2)].Transaction_Amount is None and out[(0, 2)].Card_Age is None
    assert out[(0, 2)].Account_Balance == 100.0
    for k in [(0, 3), (0, 4), (0, 5), (0, 6), (1, 9)]:
        assert out[k].Transaction_ID is None and out[k].Account_Balance is None
    assert out[(0, 7)].Location == "Montréal" and out[(0, 7)].Risk_Score is None
    assert out[(1, 8)].Transaction_ID is None
    reasons = {(r.topic_partition, r.msg_offset): r.reason for r in M.quarantine(M.decode_records(df)).collect()}
    assert reasons == {
        (0, 2): "missing_feature",
        (0, 3): "not_json",
        (0, 4): "not_json",
        (0, 5): "not_json",
        (0, 6): "not_json",
        (0, 7): "missing_feature",
        (1, 8): "missing_feature",
        (1, 9): "not_json",
    }


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-01 10:00:00", dt.datetime(2026, 3, 1, 10, 0, 0)),
        ("  2026-03-01 10:00:00 ", dt.datetime(2026, 3, 1, 10, 0, 0)),
        ("2026-03-01T10:00:00", dt.datetime(2026, 3, 1, 10, 0, 0)),
        ("2026-03-01T10:00:00.123456", dt.datetime(2026, 3, 1, 10, 0, 0, 123456)),
        ("2026-03-01 10:00:00.78", dt.datetime(2026, 3, 1, 10, 0, 0, 780000)),
        ("2026-03-01T10:00:00.990+01:00", dt.datetime(2026, 3, 1, 9, 0, 0, 990000)),
        ("2026-03-01T10:00:00.990-02:00", dt.datetime(2026, 3, 1, 12, 0, 0, 990000)),
        ("2026-03-01T10:00:00Z", dt.datetime(2026, 3, 1, 10, 0, 0)),
        ("2026-03-01T10:00", dt.datetime(2026, 3, 1, 10, 0, 0)),
        ("2026-03-15", dt.datetime(2026, 3, 15, 0, 0, 0)),
        ("11/03/2026 15:15:58", None),
        ("2026-02-30 10:00:00", None),
        ("2026-03-01 24:00:00", None),
        ("", None),
        ("2026-03-01T10:00:00.1234567", None),
    ],
)
def test_payment_time_rules(spark, text, expected):
    df = spark.createDataFrame([(1, 0, T0, _payment(Timestamp=text))], MSG_SCHEMA)
    assert M.decode_transactions(df).first().event_time == expected


@pytest.mark.parametrize(
    "text,expected,fallback",
    [
        ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10), False),
        ("2024-01-01T10:00:00", dt.datetime(2024, 1, 1, 10), False),
        ("2024-01-01T10:00:00.000+02:00", dt.datetime(2024, 1, 1, 10), False),
        ("2024-01-01T10:00:00.123Z", dt.datetime(2024, 1, 1, 10, 0, 0, 123000), False),
        ("2024-01-01T10:00:00.123456", dt.datetime(2024, 1, 1, 10, 0, 0, 123456), False),
        ("2024-01-01T10:00:00.123456789", dt.datetime(2024, 1, 1, 10, 0, 0, 123456), False),
        ("2024-01-01T10:00", dt.datetime(2024, 1, 1, 10), False),
        (" 2024-01-01 10:00:00\t", dt.datetime(2024, 1, 1, 10), False),
        ("2024-01-01 10:00:00.12", None, True),
        ("2024-01-01T10:00:00Z", None, True),
        ("2024-01-01", None, True),
        ("2024-02-30 10:00:00", None, True),
        ("junk", None, True),
    ],
)
def test_consumer_time_rules(spark, text, expected, fallback):
    import json

    value = json.dumps({"Transaction_ID": "T", "event_time": text})
    df = spark.createDataFrame([(1, "all_transactions", 0, T0, value)], SCORED_SCHEMA)
    row = S.normalize_event_times(df, "2026-03-29 00:00:00").first()
    assert row.used_fallback is fallback
    assert row.event_time == (dt.datetime(2026, 3, 29) if fallback else expected)


def test_parse_scored_defaults_and_rejects(spark):
    import json

    # Made-up scored messages for the test.
    full = {
        "Transaction_ID": "T1",
        "User_ID": "U1",
        "Transaction_Amount": 5.0,
        "event_time": "2026-03-20 10:00:00",
        "fraud_flag": 1,
        "fraud_score": 0.7,
    }
    no_score = {k: v for k, v in full.items() if k != "fraud_score"}
    rows = [
        (1, "all_transactions", 0, T0, json.dumps(full)),
        (1, "all_transactions", 0, T0, json.dumps(full)),
        (2, "all_transactions", 0, T0, json.dumps(no_score)),
        (3, "fraud_alerts", 0, T0, "not json"),
        (1, "fraud_alerts", 0, T0, json.dumps(dict(full, Location="Lisbon", fraud_flag="1"))),
    ]
    out = {(r.topic, r.msg_offset): r for r in S.parse_scored(spark.createDataFrame(rows, SCORED_SCHEMA)).collect()}
    assert len(out) == 4
    ok = out[("all_transactions", 1)]
    assert ok.reject_reason is None and ok.transaction_type == "UNKNOWN" and ok.location == "UNKNOWN"
    assert ok.device_type is None and ok.event_time == dt.datetime(2026, 3, 20, 10)
    assert out[("all_transactions", 2)].reject_reason == "missing_field"
    assert out[("all_transactions", 2)].transaction_id is None
    assert out[("fraud_alerts", 3)].reject_reason == "not_json"
    assert out[("fraud_alerts", 1)].reject_reason == "missing_field"


def test_encode_round_trip(spark, sf001):
    """Encoding stored payments and parsing them back gives the same columns,
    except that a time with a fraction takes the fallback."""
    from riskstream.sources.tables import read_table

    store = read_table(spark, sf001, "txn_store")
    enc = S.encode_scored(store)
    msgs = enc.select(
        F.col("id").alias("msg_offset"),
        F.lit("all_transactions").alias("topic"),
        F.lit(0).alias("topic_partition"),
        F.current_timestamp().alias("arrival_ts"),
        "value",
    )
    back = S.parse_scored(msgs, "2026-03-29 00:00:00").withColumnRenamed("msg_offset", "id")
    cols = [
        "transaction_id", "user_id", "transaction_amount", "fraud_flag", "fraud_score",
        "avg_transaction_amount_10m", "failed_transaction_count_10m", "account_balance",
        "device_type", "merchant_category", "risk_score",
    ]
    joined = store.alias("s").join(back.alias("b"), "id")
    diffs = joined.filter(
        " OR ".join(f"NOT (s.{c} <=> b.{c})" for c in cols)
        + " OR NOT (coalesce(s.transaction_type, 'UNKNOWN') <=> b.transaction_type)"
        + " OR NOT (coalesce(s.location, 'UNKNOWN') <=> b.location)"
        + " OR NOT (CASE WHEN date_format(s.event_time, 'SSSSSS') = '000000' THEN s.event_time"
        + " ELSE TIMESTAMP_NTZ'2026-03-29 00:00:00' END <=> b.event_time)"
    )
    assert joined.count() == store.count()
    assert diffs.count() == 0


def test_late_rows_brute_force(spark, sf001):
    """The two-level running maximum equals a direct scan in arrival order."""
    from riskstream.sources.tables import read_table

    decoded = M.decode_records(read_table(spark, sf001, "txn_messages"))
    got = {(r.topic_partition, r.msg_offset): r.watermark for r in M.late_rows(decoded).collect()}
    recs = sorted(
        (r.arrival_ts, r.topic_partition, r.msg_offset, r.event_time)
        for r in decoded.filter("event_time is not null").collect()
    )
    expected, high = {}, None
    for arrival, part, off, et in recs:
        if high is not None and et < high - dt.timedelta(minutes=10):
            expected[(part, off)] = high - dt.timedelta(minutes=10)
        high = et if high is None else max(high, et)
    assert got == expected
    assert expected


def test_strict_text_rejects_numbers_in_text_fields(spark):
    import json

    # Made-up payment with a number where text belongs, for the test.
    value = json.dumps({"Transaction_ID": 123, "User_ID": "Ué", "Transaction_Amount": 5.0, "Location": None})
    df = spark.createDataFrame([(1, 0, T0, value), (2, 0, T0, "PING")], MSG_SCHEMA)
    lax = {r.msg_offset: r for r in M.decode_records(df, strict_text=False).collect()}
    strict = {r.msg_offset: r for r in M.decode_records(df).collect()}
    assert lax[1].Transaction_ID == "123" and strict[1].Transaction_ID is None
    assert strict[1].User_ID == "Ué" and strict[1].Transaction_Amount == 5.0 and strict[1].Location is None
    assert strict[1].is_json and not strict[2].is_json and strict[2].User_ID is None


def test_fields_of_the_wrong_json_type_are_absent(spark):
    # Made-up malformed messages for the test.
    values = [
        '{"User_ID": "a", "Transaction_Amount": "NaN", "Risk_Score": "Infinity", "Account_Balance": 2}',
        '{"User_ID": {"id": 1}, "Location": true, "Transaction_Amount": NaN}',
        "{'User_ID': 'a'}",
    ]
    df = spark.createDataFrame([(i, 0, T0, v) for i, v in enumerate(values)], MSG_SCHEMA)
    got = {r.msg_offset: r for r in M.decode_records(df).collect()}
    assert got[0].User_ID == "a" and got[0].Account_Balance == 2.0
    assert got[0].Transaction_Amount is None and got[0].Risk_Score is None
    assert got[1].User_ID is None and got[1].Location is None and got[1].Transaction_Amount is None
    assert got[2].User_ID is None and not got[2].is_json
    # The same rules hold for scored messages: a text amount leaves the field missing.
    scored = '{"Transaction_ID": "T", "User_ID": "U", "Transaction_Amount": "NaN", "event_time": "x", "fraud_flag": 1, "fraud_score": 1}'
    rows = spark.createDataFrame([(1, "fraud_alerts", 0, T0, scored)], SCORED_SCHEMA)
    assert S.parse_scored(rows).first().reject_reason == "missing_field"


def test_only_one_whole_object_is_a_message(spark):
    """Text after the object, or a value of another type, is not accepted (made-up messages)."""
    good = ['{"Transaction_ID":"a","event_time":"2026-03-20 10:00:00"}', ' {"Transaction_ID":"b","event_time":"x","n":{"m":[1]}} \n']
    bad = [good[0] + rest for rest in (" xyz", " {}", "}", ",", "]", "] x")] + ["[" + good[0] + "]", '{"Transaction_ID":"a"', "", "5", None]
    typed = ['{"Transaction_ID":5,"event_time":5}', "{}"]
    rows = [(i, "fraud_alerts", 0, None, value) for i, value in enumerate([*good, *bad, *typed])]
    log = spark.createDataFrame(rows, "msg_offset long, topic string, topic_partition int, arrival_ts timestamp, value string")
    decoded = M.decode_records(log)
    assert {r.msg_offset for r in decoded.where("is_json").collect()} == {0, 1, 13, 14}
    assert {r.Transaction_ID for r in decoded.collect()} == {"a", "b", None}
    assert {r.msg_offset for r in S.normalize_event_times(log, "2026-03-29 00:00:00").collect()} == {0, 1}
    assert S.duplicate_delivery_summary(log).first().transaction_ids == 2


def test_message_times_are_utc_seconds_from_one_cast(spark):
    texts = ["2026-03-08 02:30:05.999999", "1969-12-31 23:59:59.5", "2026-03-08 12:00:00", None]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "msg_offset long, text string")
    event_time = F.concat("text", F.lit("Z")).cast("timestamp")
    scored = rows.select("msg_offset", F.lit(0).alias("topic_partition"), event_time.alias("event_time"), event_time.alias("arrival_ts"))
    absent = {f.name: f.dataType for f in STORED_PAYMENT if f.name not in ("id", "created_at", "event_time")}
    log = S.to_messages(scored.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in absent.items())), "x")
    got = [json.loads(row.value).get("event_time") for row in log.orderBy("msg_offset").collect()]
    assert got == ["2026-03-08 02:30:05", "1969-12-31 23:59:59", "2026-03-08 12:00:00", None]
    # Formatting a time field by field took most of the time of writing messages.
    assert "format_string" not in log._jdf.queryExecution().optimizedPlan().toString()
