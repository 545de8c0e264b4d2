"""The whole payment service in one call: score, publish, store, report."""

from __future__ import annotations

from pyspark.sql import SparkSession

from riskstream.config import TWO_TOPIC, ScoringConfig
from riskstream.operators import scored as S
from riskstream.sources.store import StoreTable
from riskstream.streaming.ingest import start_ingest
from riskstream.streaming.live import kpis_refresher
from riskstream.streaming.scoring import start_scoring
from riskstream.streaming.sources import Endpoint


def score_and_store(
    spark: SparkSession,
    source: Endpoint,
    model_path: str,
    folder: str,
    created_at: str,
    fallback: str,
    as_of: str,
    config: ScoringConfig = TWO_TOPIC,
) -> tuple[StoreTable, StoreTable]:
    """Handle everything that `source` holds and return the payments and the
    alerts table, which lie in `folder` with the messages, the quarantine, the
    rejected messages, the processing log and the dashboard figures (`kpis`).

    A later call with the same folder goes on where this one ended, also after
    a stop at any point. To run without an end, start the scoring job and the
    two consumers by their own commands instead.
    """
    sinks = {topic: Endpoint("files", f"{folder}/messages/{topic}", {"commits": f"{folder}/commits"}) for topic in (S.PAYMENTS_TOPIC, S.ALERTS_TOPIC)}
    start_scoring(
        spark,
        source,
        model_path,
        sinks[S.ALERTS_TOPIC],
        f"{folder}/checkpoints/scoring",
        payments=sinks[S.PAYMENTS_TOPIC],
        quarantine_path=f"{folder}/quarantine",
        config=config,
        available_now=True,
        commits=f"{folder}/commits",
    ).awaitTermination()
    payments, alerts = StoreTable("payments", f"{folder}/payments"), StoreTable("alerts", f"{folder}/alerts")
    consumers = [
        start_ingest(
            spark,
            sinks[topic],
            topic,
            table,
            f"{folder}/checkpoints/{table.table}",
            created_at,
            fallback,
            reject_log=f"{folder}/rejected/{table.table}",
            processing_log=f"{folder}/processing_log/{table.table}",
            on_stored=kpis_refresher(payments, f"{folder}/kpis", as_of) if table is payments else None,
            available_now=True,
        )
        for topic, table in ((S.PAYMENTS_TOPIC, payments), (S.ALERTS_TOPIC, alerts))
    ]
    for consumer in consumers:
        consumer.awaitTermination()
    return payments, alerts
