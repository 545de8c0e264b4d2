"""Stored rows, features and exports keep what an earlier run or another reader wrote."""

import json
import os

from pyspark.sql import functions as F

from riskstream.operators.ingest import record_id
from riskstream.sources.tables import read_training_csv
from riskstream.streaming import live
from riskstream.streaming.ingest import StoreTable, start_ingest
from riskstream.streaming.sources import Endpoint


def test_record_ids_differ_for_all_partitions(spark):
    rows = spark.createDataFrame([(0, 2), (1024, 1), (1, 2), (0, 1 << 42), (70_000, 0)], "p int, o long")
    assert rows.select(record_id(F.col("p"), F.col("o")).alias("id")).distinct().count() == 5


def test_new_checkpoints_keep_stored_rows_and_log_entries(spark, scratch_dir):
    """Two runs with their own checkpoints, each from batch 0 (made-up payments)."""

    def run(name):
        value = json.dumps({
            "Transaction_ID": name, "User_ID": "u", "Transaction_Amount": 1.5, "event_time": "2026-03-20 10:00:00",
            "fraud_flag": 0, "fraud_score": 0.1,
        })
        rows = spark.createDataFrame([(1, "all_transactions", 0, value)], "msg_offset long, topic string, topic_partition int, value string")
        rows.withColumn("arrival_ts", F.lit("2026-03-20 10:00:01").cast("timestamp")).select(
            "msg_offset", "topic", "topic_partition", "arrival_ts", "value"
        ).write.parquet(f"{scratch_dir}/{name}")
        start_ingest(
            spark, Endpoint("files", f"{scratch_dir}/{name}"), "all_transactions", store, f"{scratch_dir}/checkpoint-{name}",
            "2026-03-21 00:00:00", "2026-03-21 00:00:00", processing_log=f"{scratch_dir}/log", available_now=True,
        ).awaitTermination()

    store = StoreTable("payments", f"{scratch_dir}/store")
    run("A")
    run("B")
    assert {r.transaction_id for r in store.current(spark).collect()} == {"A", "B"}
    assert spark.read.parquet(f"{scratch_dir}/log").where("outcome = 'saved'").count() == 2


def test_training_csv_is_read_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w") as f:
        f.write("Fraud_Label,extra,User_ID,Account_Balance,Card_Age\n1,x,u1,46454.01,old\n")
    row = read_training_csv(spark, path).first()
    assert (row.Fraud_Label, row.User_ID, row.Account_Balance, row.Card_Age, row.Transaction_ID) == (1, "u1", 46454.01, None, None)


def test_snapshots_of_a_new_stream_replace_older_ones(spark, scratch_dir):
    at = lambda n: spark.createDataFrame([(n,)], "n int")
    for batch in range(3):
        live.publish(at(batch), scratch_dir, batch)
    live.publish(at(20), scratch_dir, 2)  # the batch comes again
    assert live.latest(spark, scratch_dir).first().n == 20 and live.latest(spark, scratch_dir, before=2).first().n == 1
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "another")
    try:
        live.publish(at(30), scratch_dir, 0)
        assert live.latest(spark, scratch_dir, before=0).first().n == 20
        live.publish(at(40).limit(0), scratch_dir, 1)
    finally:
        spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)
    assert live.latest(spark, scratch_dir).collect() == []
