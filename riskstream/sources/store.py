"""Stored payments and alerts: one row per transaction id, kept by event date.

Every append and every merge writes new folders and then a new state that
names the folders in use (see `versions`). So a reader sees each payment once,
whatever happens meanwhile, and a stopped job changes nothing. Reports read
only the dates they need. Whether an id is stored is looked up in an index of
ids dealt into buckets, and in the rows that were appended since the last merge.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskstream.schemas import STORED_ALERT, STORED_PAYMENT
from riskstream.sources.versions import Versions

ROWS_PER_FILE = 1_000_000  # of a merged date
IDS_PER_BUCKET = 1_000_000
MOST_INDEXES = 8  # written by merges before one merge puts them together
NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null date

EMPTY = {"dates": {}, "indexes": [], "unindexed": [], "batches": {}}


def _bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("transaction_id"), F.lit(n_buckets)).cast("int")


@dataclass(frozen=True)
class StoreTable:
    """The 'payments' or the 'alerts' table in the folder `path`.

    `existing` are rows from before this table was kept here; the first append
    takes them over. One consumer at a time may append to a table; merges may
    run beside it. Replaced folders stay until someone deletes them.
    """

    table: str
    path: str
    existing: DataFrame | None = None
    ids_per_bucket: int = IDS_PER_BUCKET

    @property
    def schema(self) -> T.StructType:
        return STORED_PAYMENT if self.table == "payments" else STORED_ALERT

    def _versions(self, spark: SparkSession) -> Versions:
        return Versions(spark, f"{self.path}/versions")

    def state(self, spark: SparkSession) -> dict:
        """The folders in use, after taking over the earlier rows."""
        state = self._versions(spark).read()[1]
        if state is None and self.existing is not None:
            part, dates = self._write(self.existing)
            index = self._index(spark, [part], [])
            first = EMPTY | {"dates": {date: [part] for date in dates}, "indexes": [index]}
            state = self._versions(spark).update(lambda now: now or first)
        return state or EMPTY

    def _write(self, rows: DataFrame, *deal: Column) -> tuple[str, list[str]]:
        """Write rows by event date; returns the new folder's name and its dates."""
        part = uuid.uuid4().hex
        path = f"{self.path}/rows/part={part}"
        rows = rows.withColumn("event_date", F.to_date("event_time"))
        dealt = rows.repartition("event_date", *deal) if deal else rows.hint("rebalance", "event_date")
        columns = (F.col(field.name).cast(field.dataType) for field in self.schema)
        dealt.select(*columns, "event_date").write.partitionBy("event_date").parquet(path)
        written = rows.sparkSession.read.schema("event_date string").option("basePath", path).parquet(path)
        return part, [row.event_date or NO_DATE for row in written.distinct().collect()]

    def _read(self, spark: SparkSession, dates: dict[str, list[str]]) -> DataFrame:
        """The rows of some dates, with event_date."""
        paths = [f"{self.path}/rows/part={part}/event_date={date}" for date, parts in dates.items() for part in parts]
        schema = T.StructType([*self.schema.fields, T.StructField("event_date", T.DateType())])
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", f"{self.path}/rows").parquet(*paths).drop("part")

    def current(self, spark: SparkSession, since: dt.datetime | str | None = None) -> DataFrame:
        """Every stored row; with `since`, only of dates from its date on."""
        dates = self.state(spark)["dates"]
        if since is not None:
            dates = {date: parts for date, parts in dates.items() if date >= str(since)[:10]}
        return self._read(spark, dates).drop("event_date")

    def stored_ids(self, spark: SparkSession, wanted: DataFrame) -> DataFrame:
        """(transaction_id, stored_id) of the wanted transaction ids that the
        table holds. Only their buckets of the index are read."""
        state = self.state(spark)
        found = self._ids_of(spark, state["unindexed"])
        for index in state["indexes"]:
            bucket = _bucket(index["buckets"])
            buckets = [row[0] for row in wanted.select(bucket).distinct().collect()]
            found = found.union(self._index_rows(spark, index).where(F.col("bucket").isin(buckets)).drop("bucket"))
        return found.join(wanted.select("transaction_id").distinct(), "transaction_id", "left_semi")

    def _ids_of(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        ids = "transaction_id string, id long"
        if not parts:
            return spark.createDataFrame([], "transaction_id string, stored_id long")
        rows = spark.read.schema(ids).option("basePath", f"{self.path}/rows").parquet(*(f"{self.path}/rows/part={part}" for part in parts))
        return rows.select("transaction_id", F.col("id").alias("stored_id"))

    def _index_rows(self, spark: SparkSession, index: dict) -> DataFrame:
        return spark.read.schema("transaction_id string, stored_id long, bucket int").parquet(f"{self.path}/ids/{index['part']}")

    def _index(self, spark: SparkSession, parts: list[str], indexes: list[dict]) -> dict:
        """Write one index of the ids in some row folders and older indexes."""
        ids = self._ids_of(spark, parts)
        for index in indexes:
            ids = ids.union(self._index_rows(spark, index).drop("bucket"))
        made = {"part": uuid.uuid4().hex, "buckets": ids.count() // self.ids_per_bucket + 1}
        ids = ids.withColumn("bucket", _bucket(made["buckets"])).repartition("bucket")
        ids.write.partitionBy("bucket").parquet(f"{self.path}/ids/{made['part']}")
        return made

    def holds_batch(self, spark: SparkSession, consumer: str, batch_id: int) -> bool:
        """Whether a consumer's batch has been appended; its ids ascend."""
        return self.state(spark)["batches"].get(consumer, -1) >= batch_id

    def append(self, spark: SparkSession, rows: DataFrame, batch_id: int, consumer: str) -> None:
        """Add a batch's rows, whose transaction ids must not be stored yet. A
        batch that was appended before is not appended again."""
        if self.holds_batch(spark, consumer, batch_id):
            return
        part, dates = self._write(rows)

        def add(state: dict | None) -> dict:
            state = state or EMPTY
            return {
                "dates": state["dates"] | {date: [*state["dates"].get(date, []), part] for date in dates},
                "indexes": state["indexes"],
                "unindexed": [*state["unindexed"], part],
                "batches": state["batches"] | {consumer: batch_id},
            }

        self._versions(spark).update(add)

    def files(self, spark: SparkSession) -> dict[str, int]:
        """Number of data files that a reader sees, by event date."""
        state = self.state(spark)
        files = self._read(spark, state["dates"]).inputFiles() if state["dates"] else []
        return dict(Counter(file.rsplit("/event_date=", 1)[1].split("/")[0] for file in files))

    def merge(self, spark: SparkSession, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Merge the files of every date that has more than its rows need, and
        index the ids appended since the last merge."""
        state, files = self.state(spark), self.files(spark)
        rows = self._read(spark, state["dates"])
        sizes = {str(row.event_date or NO_DATE): row["count"] for row in rows.groupBy("event_date").count().collect()}
        needed = {date: 1 + sizes.get(date, 0) // rows_per_file for date in state["dates"]}
        many = {date: parts for date, parts in state["dates"].items() if files.get(date, 0) > needed[date]}
        merged = ""
        if many:
            shares = spark.createDataFrame([(date, needed[date]) for date in many], "date string, share long")
            old = self._read(spark, many).withColumn("date", F.coalesce(F.col("event_date").cast("string"), F.lit(NO_DATE)))
            old = old.join(F.broadcast(shares), "date")  # a row per date
            merged, _ = self._write(old, F.pmod(F.xxhash64("id"), F.col("share")))
        new, older = state["unindexed"], state["indexes"]
        together = older if len(older) >= MOST_INDEXES else []
        index = self._index(spark, new, together) if new else None

        def replace(now: dict) -> dict:
            keep = lambda date, parts: [part for part in parts if part not in many.get(date, [])]
            return {
                "dates": {date: [merged] * (date in many) + keep(date, parts) for date, parts in now["dates"].items()},
                "indexes": [*(i for i in now["indexes"] if i not in together), index] if index else now["indexes"],
                "unindexed": [part for part in now["unindexed"] if part not in new],
                "batches": now["batches"],
            }

        if many or index:
            self._versions(spark).update(replace)
