"""Report boundary rules on six hand-built rows: the payment count uses
time > since while flagged counts and means use >=, future rows count,
hours without rows are absent, and empty input gives zeros."""

import datetime as dt

import pytest

from riskstream.operators import reports as R

AS_OF = "2024-01-02 12:30:00"
SCHEMA = (
    "id long, transaction_id string, user_id string, transaction_amount double, event_time timestamp_ntz, "
    "fraud_flag int, fraud_score double, location string"
)
# Made-up stored payments for the test.
ROWS = [
    (1, "A", "U1", 1.0, dt.datetime(2024, 1, 1, 12, 29, 59), 1, 0.99, "Tokyo"),
    (2, "B", "U1", 1.0, dt.datetime(2024, 1, 1, 12, 30, 0), 1, 0.90, "Tokyo"),
    (3, "C", "U2", 1.0, dt.datetime(2024, 1, 1, 12, 45, 0), 0, 0.10, "London"),
    (4, "D", "U2", 1.0, dt.datetime(2024, 1, 2, 9, 0, 0), 1, 0.70, None),
    (5, "E", "U1", 1.0, dt.datetime(2024, 1, 2, 9, 59, 59), 1, 0.95, "London"),
    (6, "F", "U3", 1.0, dt.datetime(2024, 1, 2, 13, 0, 0), 0, 0.60, "Mumbai"),
]


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_kpis_boundaries(spark, rows):
    assert tuple(R.kpis(rows, AS_OF).first()) == (4, 3, 75.0, 0.65, 24)
    assert tuple(R.kpis(rows.limit(0), AS_OF).first()) == (0, 0, 0.0, 0.0, 24)


def test_hourly_series(rows):
    got = [tuple(r) for r in R.hourly_series(rows, AS_OF).collect()]
    assert got == [
        (dt.datetime(2024, 1, 1, 12), 2, 1),
        (dt.datetime(2024, 1, 2, 9), 2, 2),
        (dt.datetime(2024, 1, 2, 13), 1, 0),
    ]


def test_users_severity_and_alert_figures(rows):
    assert [tuple(r) for r in R.high_risk_users(rows, AS_OF).collect()] == [("U1", 2, 1), ("U2", 1, 2)]
    assert [tuple(r) for r in R.fraud_count_by_user(rows, AS_OF).collect()] == [("U1", 2), ("U2", 1)]
    sev = {r.transaction_id: r.severity for r in R.with_severity(rows).collect()}
    assert sev == {"A": "high", "B": "medium", "D": "medium", "E": "high"}
    summary = R.alert_window_summary(rows, AS_OF).first()
    assert (summary.alert_count, summary.flagged_alert_count) == (4, 3)
    assert summary.average_alert_score == pytest.approx(0.85)


def test_location_share_and_health(rows):
    flagged_after = rows.filter("event_time >= '2024-01-01 12:30:00' and fraud_flag = 1")
    got = {r.name: (r.value, r.percentage, r.rank) for r in R.location_share(flagged_after).collect()}
    assert got == {"Tokyo": (1, 33.3, 2), "London": (1, 33.3, 1), "Unknown": (1, 33.3, 3)}
    got = {r.name: (r.value, r.percentage) for r in R.alert_location_share(rows, last_n=4).collect()}
    assert got == {"Tokyo": (2, 50.0), "London": (1, 25.0), "Unknown": (1, 25.0)}
    assert tuple(R.health_summary(rows, rows, AS_OF).first()) == (4, 4)
    assert tuple(R.health_summary(rows, rows, AS_OF, cap=2).first()) == (4, 2)


def test_recent_rows_order_and_rank(rows):
    got = [(r.transaction_id, r.rank) for r in R.recent_rows(rows, 3).collect()]
    assert got == [("F", 1), ("E", 2), ("D", 3)]
    got = [(r.transaction_id, r.rank) for r in R.recent_rows(rows, 10, flagged_only=True).collect()]
    assert got == [("E", 1), ("D", 2), ("B", 3), ("A", 4)]


def test_half_up_rounding(spark):
    from pyspark.sql import functions as F

    from riskstream.functions.numeric import round_half_up

    df = spark.createDataFrame([(1.005,), (2.675,), (0.125,), (-0.5,)], "x double")
    got = [r[0] for r in df.select(round_half_up(F.col("x"), 2)).collect()]
    assert got == [1.0, 2.68, 0.13, -0.5]


def test_processing_stats(spark):
    log = spark.createDataFrame(
        [(1, "a", "saved", 100), (1, "a", "saved", 100), (2, "b", "saved", 51), (3, "a", "rejected", 5000)],
        "log_id long, topic string, outcome string, elapsed_ms long",
    )
    assert tuple(R.processing_stats(log).first()) == (2, 75, False)
    assert tuple(R.processing_stats(log.limit(0)).first()) == (0, 0, False)
