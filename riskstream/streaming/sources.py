"""Message stream sources and sinks.

A source or sink is either a Kafka topic or a folder. Folders make replays
and tests possible without a broker; Kafka is what production runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskstream.sources.versions import add_file, exists

# Layout of a raw payment message log: the columns a Kafka source yields
# after the value is cast to text, plus the partition and offset.
RAW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

SCORED_LOG_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Endpoint:
    """A Kafka topic (kind='kafka', name=topic) or a folder (kind='files', name=path).

    options: extra reader or writer options (bootstrap servers, file format,
    maxFilesPerTrigger, maxOffsetsPerTrigger, ...). For a folder that a scoring
    job writes, the option commits names the folder of its commits: only
    batches whose messages are complete in all sinks are then read.
    """

    kind: str
    name: str
    options: dict = field(default_factory=dict)


def read_stream(spark: SparkSession, source: Endpoint, schema: T.StructType) -> DataFrame:
    """A streaming frame with the message-log columns of `schema`.

    Kafka records map to msg_offset, topic_partition, arrival_ts (broker
    time), topic and the value as text. Folder sources hold files with those
    columns already; the option maxFilesPerTrigger caps a micro-batch. With the
    option commits the frame has the names of complete batches, for `messages`.
    """
    if source.kind == "kafka":
        opts = {"startingOffsets": "latest", **source.options, "subscribe": source.name}
        raw = spark.readStream.format("kafka").options(**opts).load()
        cols = {
            "msg_offset": F.col("offset"),
            "topic_partition": F.col("partition"),
            "arrival_ts": F.col("timestamp"),
            "topic": F.col("topic"),
            "value": F.col("value").cast("string"),
        }
        return raw.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    opts = dict(source.options)
    fmt, commits = opts.pop("format", "parquet"), opts.pop("commits", None)
    if commits:
        return spark.readStream.options(**opts).text(commits)
    return spark.readStream.format(fmt).schema(schema).options(**opts).load(source.name)


def messages(spark: SparkSession, source: Endpoint, batch: DataFrame, schema: T.StructType) -> DataFrame:
    """The messages of one micro-batch of `read_stream`."""
    if "commits" not in source.options:
        return batch
    names = [row.value for row in batch.collect()]  # a few per trigger
    return spark.read.schema(schema).parquet(*(f"{source.name}/batch={name}" for name in names))


def commit(spark: SparkSession, commits: str, batch_id: int) -> None:
    """Make a batch visible to readers of the commits, in all sinks at once."""
    name = batch_name(spark, batch_id)
    add_file(spark, f"{commits}/{name}", name)


def is_committed(spark: SparkSession, commits: str, batch_id: int) -> bool:
    return exists(spark, f"{commits}/{batch_name(spark, batch_id)}")


def stream_id(spark: SparkSession) -> str:
    """Who counts the current batch's id. A stream's id is kept in its
    checkpoint: a restart goes on under it, a new checkpoint gets another."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"


def batch_name(spark: SparkSession, batch_id: int) -> str:
    return f"{stream_id(spark)}-{int(batch_id)}"


def read_transaction_stream(spark: SparkSession, source: Endpoint) -> DataFrame:
    """The raw payment topic as a stream of (msg_offset, topic_partition, arrival_ts, value)."""
    return read_stream(spark, source, RAW_LOG_SCHEMA)


def read_scored_stream(spark: SparkSession, source: Endpoint) -> DataFrame:
    """The scored topics as a stream of (msg_offset, topic, topic_partition, arrival_ts, value)."""
    return read_stream(spark, source, SCORED_LOG_SCHEMA)


def with_lateness(stream: DataFrame, event_time: str = "event_time", delay: str = "10 minutes") -> DataFrame:
    """Declare an event-time watermark `delay` behind the latest event seen.

    Stateful operators downstream (de-duplication, windowed aggregates,
    state with an event-time timeout) use it to drop late rows and evict
    state; without one they keep every row.
    """
    return stream.withWatermark(event_time, delay)


def write_messages(log: DataFrame, sink: Endpoint, batch_id: int) -> None:
    """Send the values of a message log to a topic, or the log to a folder.

    Consumers read such a folder as Endpoint("files", "<folder>/*"). Each batch
    of each stream has a folder of its own there, so a replayed batch replaces
    its output, and a new checkpoint leaves earlier messages alone. Kafka writes
    are at-least-once; consumers deduplicate.
    """
    if sink.kind == "kafka":
        log.select("value").write.format("kafka").options(**sink.options).option("topic", sink.name).save()
        return
    log.write.mode("overwrite").parquet(f"{sink.name}/batch={batch_name(log.sparkSession, batch_id)}")


def adapt_batch_session(batch: DataFrame) -> None:
    """Let adaptive execution size the shuffles of a micro-batch, cached ones
    included, and keep cached rows uncompressed, as they are read a few times only.

    foreachBatch hands each micro-batch over on the stream's own copy of the
    session, so this changes nothing outside the query. Without it a batch
    kept with persist() keeps the full shuffle-partition count and every
    later action over it runs that many tasks.
    """
    batch.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    batch.sparkSession.conf.set("spark.sql.inMemoryColumnarStorage.compressed", "false")


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start a stateful stream with `n` state partitions.

    A stateful query fixes its partition count from the session setting at
    its first start and keeps it in the checkpoint; the caller's setting is
    restored as soon as the query has started.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(int(n)))
    try:
        yield
    finally:
        spark.conf.set(key, old)
