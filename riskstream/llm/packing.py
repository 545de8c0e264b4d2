"""Packing of tokenized documents into sequences of bounded length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.tokens import slices, word_encoder
from riskstream.sources.tables import Scratch

END = 1  # id after each document
OPEN = 128  # sequences that a task keeps open


class OpenBins:
    """Online best fit with a bounded number of open bins.

    Bit f of `free` is set when an open bin has f places left. An item goes to
    the bin that it fills best; when one bin too many would be open, the
    fullest closes.
    """

    def __init__(self, capacity: int, most: int, first: int):
        self.capacity, self.most, self.next = capacity, most, first
        self.free, self.bins, self.count = 0, [[] for _ in range(capacity + 1)], 0

    def _take(self, free: int) -> int:
        number = self.bins[free].pop()
        self.count -= 1
        if not self.bins[free]:
            self.free ^= 1 << free
        return number

    def place(self, length: int) -> tuple[int, int]:
        """(bin, offset in it) for an item of 1 to `capacity` tokens."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.next
            self.next += 1
        left = free - length
        if left:
            if self.count == self.most:
                fullest = (self.free & -self.free).bit_length() - 1
                if fullest >= left:
                    return number, self.capacity - free
                self._take(fullest)
            self.bins[left].append(number)
            self.free |= 1 << left
            self.count += 1
        return number, self.capacity - free

    def open(self) -> Iterator[tuple[int, int]]:
        """(bin, places used) of the bins still open."""
        return ((b, self.capacity - free) for free, bins in enumerate(self.bins) for b in bins)


_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def _first_bin() -> int:
    return TaskContext.get().partitionId() << 36


def pack_documents(
    spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = 4096, open_bins: int = OPEN, with_ids: bool = False
) -> DataFrame:
    """Pack documents (doc_id long, text string) into sequences of at most
    `capacity` tokens.

    A document is its token ids and then END; a null or empty text is END
    alone. Only longer documents are cut, into pieces of `capacity`. Returns
    per piece (doc_id, piece, start, length, ids_crc32, sequence_id, offset),
    and its ids where `with_ids` is set. Repeated doc_ids are packed once per
    row. Other columns are ignored. `tokenizer` is a tokenizer file that each
    executor can open.

    Each task packs the documents it reads. The sequences it leaves open are
    then packed together as wholes, so few stay half empty.
    """
    fields = _PLACED + (", ids array<int>" if with_ids else "")
    names = [f.split()[0] for f in fields.split(", ")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = word_encoder(tokenizer), OpenBins(capacity, open_bins, _first_bin())

        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.list_(pa.int32())]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names=names)

        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").fill_null("")
            for part in slices(pc.binary_length(texts).to_pylist()):
                own_texts = texts.slice(part.start, part.stop - part.start).to_pylist()
                rows = []
                for doc, raw in zip(ids[part], encoder.encode(own_texts), strict=True):
                    raw += END.to_bytes(4, "little")
                    for piece, at in enumerate(range(0, len(raw), 4 * capacity)):
                        own = raw[at : at + 4 * capacity]
                        row = (doc, piece, at // 4, len(own) // 4, zlib.crc32(own), *bins.place(len(own) // 4))
                        rows.append((*row, np.frombuffer(own, "<i4")) if with_ids else row)
                yield out(rows)
            pa.default_memory_pool().release_unused()  # other work on the machine needs it
        yield out([(None, None, None, used, None, b, None, None)[: len(names)] for b, used in bins.open()])

    scratch = Scratch(spark, "packing")
    placed = scratch.write(docs.select("doc_id", "text").mapInArrow(place, fields), "placed")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, capacity, _first_bin() + (1 << 35))
        for batch in batches:
            old = batch.column("sequence_id")
            new = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [old, *(pa.array([x[i] for x in new], pa.int64()) for i in (0, 1))], names=["sequence_id", "joined", "base"]
            )

    left = placed.where("doc_id is null and piece is null").select("sequence_id", "length")
    moves = (
        left.repartition(1 + left.count() // 100_000)
        .sortWithinPartitions(F.desc("length"), "sequence_id")
        .mapInArrow(join, "sequence_id long, joined long, base long")
    )
    return (
        placed.where("piece is not null").join(moves, "sequence_id", "left")
        .withColumn("offset", F.col("offset") + F.coalesce("base", F.lit(0)))
        .withColumn("sequence_id", F.coalesce("joined", "sequence_id"))
        .select(*names)
    )
