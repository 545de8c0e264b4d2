"""Threshold sweep, input drift and alert repair against direct counts."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from riskstream.operators.evaluation import threshold_tradeoff
from riskstream.operators.ingest import missing_alerts
from riskstream.schemas import STORED_ALERT, STORED_PAYMENT


def test_every_threshold_equals_a_direct_count(spark):
    rng = random.Random(2)
    scores = [rng.choice([0.05, 0.1, 0.15, 0.3, 0.35, 0.6, 0.95, rng.random()]) for _ in range(400)] + [None, 0.0, 1.0]
    rows = [(s, rng.choice([0, 0, 1])) for s in scores]
    found = {r.threshold_pct: r for r in threshold_tradeoff(spark.createDataFrame(rows, "fraud_score double, Fraud_Label int")).collect()}
    assert sorted(found) == list(range(5, 100, 5))
    frauds = sum(y for _, y in rows)
    for pct, row in found.items():
        alerts = [y for s, y in rows if s is not None and s > pct / 100]
        assert (row.test_rows, row.frauds, row.alerts, row.caught) == (len(rows), frauds, len(alerts), sum(alerts))
        assert row.precision == (sum(alerts) / len(alerts) if alerts else None) and row.recall == sum(alerts) / frauds
    empty = threshold_tradeoff(spark.createDataFrame([], "fraud_score double, Fraud_Label int")).collect()
    assert len(empty) == 19 and all(r.test_rows == 0 and r.precision is None and r.recall is None for r in empty)


def test_missing_alerts_are_made_once(spark):
    at = dt.datetime(2026, 3, 1)
    payment = lambda i, flag, kind="POS", place="Lima": (i, f"T{i}", "u", 1.5, kind, at, flag, 0.9, *[None] * 4, place, None, None, at)
    payments = spark.createDataFrame([payment(1, 1), payment(2, 1, None, None), payment(3, 0), payment(4, 1, "", " Lima")], STORED_PAYMENT)
    alerts = spark.createDataFrame([(2, "T1", "other", None, 9.0, at, 0, 0.1, None, at)], STORED_ALERT)
    new = missing_alerts(payments, alerts, "2026-03-29 00:00:00")
    assert new.schema.names == alerts.schema.names
    assert {(r.transaction_id, r.transaction_type, r.location) for r in new.collect()} == {("T2", "UNKNOWN", "UNKNOWN"), ("T4", "", " Lima")}
    repaired = alerts.union(new)
    assert repaired.select(F.countDistinct("id")).first()[0] == 3
    assert missing_alerts(payments, repaired, "2026-03-30 00:00:00").collect() == []
