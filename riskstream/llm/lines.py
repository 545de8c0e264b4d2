"""Removal of lines that many documents share, kept current as documents come
and go.

The index holds an exact table of references (which document holds which line)
and, per shard, cuckoo filters of the shared lines: those that enough documents
hold. A line that the filters don't know stays without a look at the exact
table. Both take insertions and deletions, so taking a document out again
restores the lines that only its presence had removed.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.cuckoo import CuckooFilter
from riskstream.sources.tables import Scratch

_SPACE = b" \t\n\r\x0b\x0c"
_KEYS = "doc_id long, k1 long, k2 long"
_FILTERS = "shard int, slots binary"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Key of one line: white space at both ends and the case of A-Z don't
    count. None for keys of fewer than `min_chars` characters."""
    line = line.strip(_SPACE).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


class LineIndex:
    """Lines of the documents added so far, stored under `path`.

    A line is shared when its key has at least `min_chars` characters and at
    least `min_docs` documents hold it. `clean` leaves a shared line only in
    the largest doc_id that holds it. Documents are (doc_id long, text string)
    with unique ids; null texts count as empty. Add an id once, and remove it
    before adding a changed text.
    """

    def __init__(self, spark: SparkSession, path: str, min_docs: int = 3, min_chars: int = 20, shards: int = 512):
        self.spark, self.path = spark, path
        self.min_docs, self.min_chars, self.shards = min_docs, min_chars, shards
        self.version = 0

    def _keys(self, docs: DataFrame) -> DataFrame:
        """(doc_id, k1, k2), once for each different line of a document."""
        min_chars = self.min_chars

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, found = [], []
                for i, text in zip(*(c.to_pylist() for c in (batch.column(0), batch.column(1).cast(pa.binary()))), strict=True):
                    own = {line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                    ids += [i] * len(own)
                    found += own
                pair = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(pair[:, 0]), pa.array(pair[:, 1])], names=["doc_id", "k1", "k2"]
                )

        return docs.select("doc_id", "text").mapInArrow(keys, _KEYS)

    def _references(self) -> DataFrame | None:
        """All (doc_id, k1, k2) now held; removals cancel additions."""
        if not self.version:
            return None
        log = self.spark.read.schema(_KEYS + ", change int").parquet(
            *(os.path.join(self.path, "references", f"v{v}") for v in range(1, self.version + 1))
        )
        if self.version == 1:
            return log.drop("change")
        return log.groupBy("doc_id", "k1", "k2").agg(F.sum("change").alias("n")).where("n > 0").drop("n")

    def _filters(self) -> DataFrame:
        if not self.version:
            return self.spark.createDataFrame([], _FILTERS)
        return self.spark.read.schema(_FILTERS).parquet(os.path.join(self.path, "filters", f"v{self.version}"))

    def _shard(self):
        return F.pmod("k2", F.lit(self.shards)).cast("int").alias("shard")

    def _apply(self, changes: DataFrame, sign: int) -> None:
        """Log the references that come (1) or go (-1), then update the filters
        with the lines that became shared or are no longer."""
        target = os.path.join(self.path, "references", f"v{self.version + 1}")
        changes.select("doc_id", "k1", "k2", F.lit(sign).cast("int").alias("change")).write.parquet(target)
        counts = self.spark.read.schema(_KEYS).parquet(target).groupBy("k1", "k2").agg(F.count("*").alias("n"))
        held = self._references()
        if held is None:
            counts = counts.withColumn("before", F.lit(0))
        else:
            before = held.join(counts.select("k1", "k2"), ["k1", "k2"], "left_semi").groupBy("k1", "k2").agg(F.count("*").alias("before"))
            counts = counts.join(before, ["k1", "k2"], "left").fillna(0, ["before"])
        was, now = F.col("before") >= self.min_docs, F.col("before") + sign * F.col("n") >= self.min_docs
        crossed = counts.where(was != now).select(self._shard(), "k1")

        def update(key: tuple, lines: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
            filters = [CuckooFilter.from_bytes(s) for s in stored["slots"]]
            hashes = lines["k1"].to_numpy(np.int64)
            if sign < 0:
                for f in filters:
                    found = f.contains(hashes)
                    f.delete(hashes[found])
                    hashes = hashes[~found]
            elif len(hashes) and not (filters and filters[-1].add(hashes)):
                room = len(hashes)
                filters.append(CuckooFilter.sized(room))
                while not filters[-1].add(hashes):
                    room *= 2
                    filters[-1] = CuckooFilter.sized(room)
            return pd.DataFrame({"shard": [key[0]] * len(filters), "slots": [f.to_bytes() for f in filters]})

        filters = crossed.groupBy("shard").cogroup(self._filters().groupBy("shard")).applyInPandas(update, _FILTERS)
        filters.write.parquet(os.path.join(self.path, "filters", f"v{self.version + 1}"))
        self.version += 1

    def add(self, docs: DataFrame) -> None:
        self._apply(self._keys(docs), 1)

    def remove(self, ids: DataFrame) -> None:
        """Take out the documents whose doc_id is in `ids`."""
        held = self._references()
        if held is not None:
            self._apply(held.join(ids.select("doc_id").distinct(), "doc_id", "left_semi"), -1)

    def _shared(self, keys: DataFrame) -> DataFrame:
        """(k1, k2, owner) of the shared lines among `keys`."""

        def probe(key: tuple, lines: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
            known = np.zeros(len(lines), bool)
            for slots in stored["slots"]:
                known |= CuckooFilter.from_bytes(slots).contains(lines["k1"].to_numpy(np.int64))
            return lines.loc[known, ["k1", "k2"]]

        lines = keys.select("k1", "k2").distinct().select(self._shard(), "k1", "k2")
        maybe = lines.groupBy("shard").cogroup(self._filters().groupBy("shard")).applyInPandas(probe, "k1 long, k2 long")
        return (
            self._references().join(maybe, ["k1", "k2"], "left_semi")
            .groupBy("k1", "k2").agg(F.count("*").alias("n"), F.max("doc_id").alias("owner"))
            .where(F.col("n") >= self.min_docs).drop("n")
        )

    def clean(self, docs: DataFrame, scratch: Scratch) -> DataFrame:
        """`docs` with shared lines removed, and (n_lines long, n_dropped long).

        Kept lines stay as they are, joined by line ends. Null and empty texts
        have one empty line. All other columns are passed on, except two of
        those names. The documents must be in the index.
        """
        keys = self._keys(docs) if self.version != 1 else self._references()
        shared = scratch.write(self._shared(keys), "shared")
        drops = (
            keys.join(shared, ["k1", "k2"]).where("doc_id <> owner")
            .groupBy("doc_id").agg(F.collect_list(F.struct("k1", "k2")).alias("_drops"))
        )
        docs = docs.drop("n_lines", "n_dropped")
        rest = [c for c in docs.columns if c != "text"]
        joined = docs.join(drops, "doc_id", "left").select(*rest, "text", "_drops")
        schema = docs.select(*rest, "text").schema.add("n_lines", "long").add("n_dropped", "long")
        min_chars = self.min_chars

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, lines, dropped = [], [], []
                found = batch.column(batch.num_columns - 1)
                for text, gone in zip(batch.column(batch.num_columns - 2).cast(pa.binary()).to_pylist(), found, strict=True):
                    own = (text or b"").split(b"\n")
                    lines.append(len(own))
                    if gone.is_valid:
                        pairs = gone.values.flatten()
                        gone = {np.array(k, np.int64).tobytes() for k in zip(*(p.to_pylist() for p in pairs), strict=True)}
                        own = [line for line in own if line_key(line, min_chars) not in gone]
                        text = b"\n".join(own)
                    texts.append(text or b"")
                    dropped.append(lines[-1] - len(own))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-2], pa.array(texts, pa.binary()).view(pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                    names=[f.name for f in schema],
                )

        return joined.mapInArrow(keep, schema)
