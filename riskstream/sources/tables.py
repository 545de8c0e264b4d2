"""Batch tables: Parquet inputs, the training export and partitioned outputs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskstream.schemas import RAW_PAYMENT


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored as `<data_dir>/<name>.parquet`.

    Catalyst prunes columns and pushes filters into this scan, so callers
    select and filter on the returned frame rather than here.
    """
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


# Labelled training export: the raw payment fields plus the label.
TRAINING_SCHEMA = T.StructType(
    list(RAW_PAYMENT.fields) + [T.StructField("Fraud_Label", T.IntegerType())]
)


def read_training_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a header CSV of labelled payments with fixed columns and types.

    Columns are found by their name in the header, in any order; others are
    left out, and a missing one is null, as is a value of another type.
    """
    rows = spark.read.csv(path, header=True)
    fields = (schema or TRAINING_SCHEMA).fields
    return rows.select(
        *((F.col(f"`{f.name}`") if f.name in rows.columns else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in fields)
    )


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from the session setting spark.checkpoint.dir (or the
    context's checkpoint directory), which every executor can reach; a
    machine-local temporary folder would be lost with its executor.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        # A local session has a single machine, so a scratch folder is shared.
        base = tempfile.mkdtemp(prefix="riskstream-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return os.path.join(base, *parts, uuid.uuid4().hex)


def write_partitioned(df: DataFrame, path: str, partition_by: tuple[str, ...], mode: str = "overwrite") -> None:
    """Write Parquet partitioned by the given columns.

    Overwrite mode replaces only the partitions present in `df`
    (dynamic partition overwrite), so a retried batch rewrites its own
    partitions and leaves the rest untouched.
    """
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_partitioned(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows idempotently under batch_id=<n>.

    Replaying the same batch id overwrites that batch's partition instead
    of appending a second copy.
    """
    out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    write_partitioned(out, path, tuple(partition_by) + ("batch_id",))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table over JDBC (the driver jar must be on
    the classpath). Each task writes its own partition in one transaction."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


class Scratch:
    """Intermediate tables of one job, in a fresh folder of the shared one.

    A written table is read back from storage, so it cuts the lineage: a lost
    executor costs a re-read, not a recomputation. `drop` removes tables that
    this object wrote and that no later step reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = shared_dir(spark, "tables", name)
        self._tables: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.path, f"{name}-{len(self._tables)}")
        df.write.parquet(path)
        self._tables[path] = name
        return self.spark.read.schema(df.schema).parquet(path)

    def rename(self, old: str, new: str) -> None:
        """Call a written table `new` from now on; its files stay in place."""
        self._tables = {path: new if name == old else name for path, name in self._tables.items()}

    def drop(self, *names: str) -> None:
        jvm = self.spark._jvm
        for path in [p for p, name in self._tables.items() if name in names]:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._tables[path] = ""


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a fresh folder of the shared one and read it back,
    where several passes would otherwise recompute the same upstream work."""
    return Scratch(spark, name).write(df, name)
