"""Dashboard and service report jobs over the stored payments and alerts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskstream.config import REPORT_AS_OF
from riskstream.operators import reports as R
from riskstream.operators.ingest import missing_alerts
from riskstream.sources.store import StoreTable
from riskstream.sources.tables import read_table, shared_dir


def dashboard_kpis(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF, hours: int = 24) -> DataFrame:
    """Payments, flagged payments, fraud rate and mean score for the last `hours`."""
    return R.kpis(read_table(spark, data_dir, "txn_store"), as_of, hours)


def hourly_transaction_series(
    spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF, hours: int = 24
) -> DataFrame:
    """Hourly payment and flagged-payment counts for the dashboard trend chart."""
    return R.hourly_series(read_table(spark, data_dir, "txn_store"), as_of, hours)


def hourly_alert_series(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF, hours: int = 24) -> DataFrame:
    """Hourly stored-alert and flagged-alert counts."""
    return R.hourly_series(
        read_table(spark, data_dir, "alert_store"), as_of, hours, "total_alerts", "flagged_alerts"
    )


def high_risk_users(
    spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF, hours: int = 24, k: int = 10
) -> DataFrame:
    """Top k users by flagged alerts in the last `hours`."""
    return R.high_risk_users(read_table(spark, data_dir, "alert_store"), as_of, hours, k)


def fraud_count_by_user(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF, hours: int = 24) -> DataFrame:
    """Flagged alerts per user in the last `hours`, all users, most first."""
    return R.fraud_count_by_user(read_table(spark, data_dir, "alert_store"), as_of, hours)


def recent_transactions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Latest n stored payments by event time."""
    return R.recent_rows(read_table(spark, data_dir, "txn_store"), n)


def recent_alerts(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Latest n stored alerts by event time, flagged or not."""
    return R.recent_rows(read_table(spark, data_dir, "alert_store"), n)


def recent_flagged_alerts(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Latest n flagged stored alerts by event time."""
    return R.recent_rows(read_table(spark, data_dir, "alert_store"), n, flagged_only=True)


def alert_location_share(spark: SparkSession, data_dir: str, last_n: int | None = 50) -> DataFrame:
    """Location shares of the latest flagged alerts, top five."""
    return R.alert_location_share(read_table(spark, data_dir, "alert_store"), last_n)


def health_summary(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Payments in the last 24 hours and the capped recent alert count."""
    return R.health_summary(
        read_table(spark, data_dir, "txn_store"), read_table(spark, data_dir, "alert_store"), as_of
    )


def processing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages and mean handling time, with a warning above 100 ms."""
    return R.processing_stats(read_table(spark, data_dir, "processing_log"))


def alert_window_summary(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF, hours: int = 24) -> DataFrame:
    """Alerts, flagged alerts and mean flagged score for the last `hours`."""
    return R.alert_window_summary(read_table(spark, data_dir, "alert_store"), as_of, hours)


def alert_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity grade of every flagged stored alert."""
    return R.with_severity(read_table(spark, data_dir, "alert_store"))


def flag_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """Stored payments whose flag disagrees with their score at `threshold`."""
    return R.flag_mismatches(read_table(spark, data_dir, "txn_store"), threshold)


def alert_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts lacking a payment row, with another amount, or unflagged."""
    return R.alert_store_audit(
        read_table(spark, data_dir, "alert_store"), read_table(spark, data_dir, "txn_store")
    )


def repair_alert_store(spark: SparkSession, data_dir: str, store: StoreTable | None = None) -> DataFrame:
    """Append an alert for every flagged stored payment that has none, and
    return the repaired table; `store` is where the alerts are kept."""
    if store is None:
        store = StoreTable("alerts", shared_dir(spark, "repaired-alerts"), read_table(spark, data_dir, "alert_store"))
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    lost = missing_alerts(read_table(spark, data_dir, "txn_store"), store.current(spark), now)
    store.append(spark, lost, 0, f"repair-{uuid.uuid4().hex}")
    return store.current(spark)
