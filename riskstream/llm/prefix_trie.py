"""The tree of common beginnings of conversations, with figures per node.

Conversations are sorted by their turns and cut into shards at splitters. A
beginning that no splitter shares lies within one shard, so the task that reads
the shard finishes its node. The splitters' own beginnings form a small
skeleton, known to every task; shards only add their parts to its nodes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.sources.tables import Scratch

SHARD_TURNS = 1_000_000  # turns of a shard, which bounds what its task holds open
_SAMPLED = 8  # conversations looked at per splitter
_IDS = 1000  # ids of one block on their way to a skeleton node's digest
_TURN = 16  # bytes of a turn's digest in a path

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def conversation_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns array<struct<digest string, n_bytes int>>) of the rows
    (conv_id, turn, role, text), in order of turn, null first.

    Null role or text counts as empty. Turns of equal number are ordered by
    role, the first 64 characters of the text and its digest; repeated rows are
    repeated turns. Rows without conv_id are left out. Texts stay where they
    are: only digests of (role, text) are brought together.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn",
        role.alias("role"),
        F.substring(text, 1, 64).alias("start"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.octet_length(text).alias("n_bytes"),
    )
    grouped = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t.digest.alias("digest"), t.n_bytes.alias("n_bytes"))).alias("turns"))


def common(a: bytes, b: bytes) -> int:
    """Number of turns that two paths share at their start."""
    low, high = 0, min(len(a), len(b)) // _TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * _TURN : middle * _TURN] == b[low * _TURN : middle * _TURN]:
            low = middle
        else:
            high = middle - 1
    return low


class Skeleton:
    """The tree of the splitters' paths. Node 0 is the root; a node comes after
    its parent. `nodes` lists each splitter's nodes by depth."""

    def __init__(self, splitters: list[tuple[bytes, int, list[int]]]):
        self.keys = [(path, conv_id) for path, conv_id, _ in splitters]
        self.parents, self.depths, self.sizes = [None], [0], [0]
        self.nodes: list[list[int]] = []
        before, along = b"", [0]
        for path, _, sizes in splitters:
            along = along[: common(before, path) + 1]
            for depth in range(len(along), len(path) // _TURN + 1):
                self.parents.append(along[-1])
                self.depths.append(depth)
                self.sizes.append(sizes[depth - 1])
                along.append(len(self.parents) - 1)
            self.nodes.append(along)
            before = path

    def place(self, path: bytes, conv_id: int) -> tuple[int, int]:
        """(shard, deepest skeleton node) of a conversation."""
        shard = bisect_right(self.keys, (path, conv_id))
        sides = [self.nodes[i][common(path, self.keys[i][0])] for i in (shard - 1, shard) if 0 <= i < len(self.keys)]
        return shard, max(sides, key=self.depths.__getitem__, default=0)


@dataclass(slots=True)
class _Open:
    """A node whose conversations are still being read."""

    conv_id: int
    size: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: str | None = None
    done: list[tuple] = field(default_factory=list)  # children that wait for this node's smallest id


_NO_ENDS = hashlib.sha256(b"").hexdigest()


class ShardReader:
    """Finishes a shard's own nodes from its conversations in sorted order and
    gathers what its skeleton nodes get from it."""

    def __init__(self, skeleton: Skeleton, smallest: dict[int, int]):
        self.skeleton, self.smallest = skeleton, smallest
        self.open: list[_Open] = []
        self.path, self.node = b"", 0
        self.ready: list[tuple] = []
        self.parts: dict[int, list[int]] = {}  # node: children, leaves, saved

    def _close(self, depth: int) -> None:
        """Finish the open nodes below a depth."""
        base = self.skeleton.depths[self.node]
        while self.open and base + len(self.open) > depth:
            at, top = base + len(self.open), self.open.pop()
            top.saved += (top.n_convs - 1) * top.size
            top.n_leaves = top.n_leaves or 1
            self.ready += [(*row[:2], top.conv_id, *row[3:]) for row in top.done]
            row = (top.conv_id, at, None, top.n_convs, top.n_children, top.n_leaves, top.saved, top.ends or _NO_ENDS)
            if self.open:
                parent = self.open[-1]
                parent.done.append(row)
                parent.conv_id = min(parent.conv_id, top.conv_id)
                parent.n_convs += top.n_convs
                parent.n_children += 1
                parent.n_leaves += top.n_leaves
                parent.saved += top.saved
            else:
                self.ready.append((*row[:2], self.smallest[self.node], *row[3:]))
                part = self.parts.setdefault(self.node, [0, 0, 0])
                part[0] += 1
                part[1] += top.n_leaves
                part[2] += top.saved

    def read(self, path: bytes, node: int, sizes: list[int], ids: Iterator[int]) -> None:
        """All conversations of one path, their ids ascending."""
        self._close(common(self.path, path) if node == self.node else 0)
        self.path, self.node = path, node
        for depth in range(self.skeleton.depths[node] + len(self.open), len(sizes)):
            self.open.append(_Open(1 << 63, sizes[depth]))
        top, digest = self.open[-1], hashlib.sha256()
        for conv_id in ids:
            digest.update((b"," if top.n_convs else b"") + b"%d" % conv_id)
            top.conv_id = min(top.conv_id, conv_id)
            top.n_convs += 1
        top.ends = digest.hexdigest()

    def finish(self) -> None:
        self._close(0)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema)
            part = []
    if part:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema)


def _splitters(paths: DataFrame, n_shards: int, n_paths: int) -> list[tuple]:
    """Conversations that cut the sorted ones into about equal shards."""
    sample = paths.sample(min(1.0, _SAMPLED * n_shards / n_paths), seed=1).select("path", "conv_id", "sizes").collect()
    sample = sorted((bytes(path), conv_id, sizes) for path, conv_id, sizes in sample)
    step = max(1, len(sample) // n_shards)
    return sample[step - 1 :: step]


def _read_shards(placed: DataFrame, shared) -> DataFrame:
    """Finished nodes, and with `node` set what skeleton nodes get: counts to
    add up, or ids of conversations that end there as text in `ends_sha256`."""
    names = [*(part.split()[0] for part in NODE.split(", ")), "node"]
    schema = pa.schema([(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in names])

    def blocks(node: int, ids: Iterator[int]) -> Iterator[tuple]:
        for _, part in groupby(enumerate(ids), lambda x: x[0] // _IDS):
            part = [conv_id for _, conv_id in part]
            yield (part[0], *[None] * 6, ",".join(map(str, part)), node)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skeleton, smallest = shared.value
        reader = ShardReader(skeleton, smallest)

        def rows() -> Iterator[tuple]:
            for (path, node), group in groupby(_rows(batches), lambda row: row[:2]):
                first = next(group)
                ids = (row[-1] for row in chain([first], group))
                if len(path) // _TURN == skeleton.depths[node]:
                    yield from blocks(node, ids)
                    continue
                reader.read(path, node, first[2], ids)
                yield from ((*row, None) for row in reader.ready)
                reader.ready = []
            reader.finish()
            yield from ((*row, None) for row in reader.ready)
            yield from ((None, None, None, None, *part, None, node) for node, part in reader.parts.items())

        yield from _batches(rows(), schema)

    ordered = placed.repartitionByRange("shard").sortWithinPartitions("path", "conv_id")
    return ordered.select("path", "node", "sizes", "conv_id").mapInArrow(run, f"{NODE}, node long")


def _digests(blocks: DataFrame) -> DataFrame:
    """(node, ends_sha256) of id blocks. A node's ids are hashed in one stream,
    as the digest of a text can't be put together from parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for node, group in groupby(_rows(batches), lambda row: row[0]):
                digest = hashlib.sha256()
                for i, (_, text) in enumerate(group):
                    digest.update((b"," if i else b"") + text.encode())
                yield node, digest.hexdigest()

        yield from _batches(rows(), pa.schema([("node", pa.int64()), ("ends_sha256", pa.string())]))

    ordered = blocks.repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.select("node", "ends_sha256").mapInArrow(run, "node long, ends_sha256 string")


def prefix_trie(spark: SparkSession, conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per different beginning of the conversations (conv_id long, turns
    array<struct<digest, n_bytes>> as `conversation_turns` gives them): conv_id,
    the smallest one that starts so; depth, its turns; parent_conv_id, that of
    the beginning a turn shorter; n_convs, conversations that start so;
    n_children, next longer beginnings; n_leaves, longest ones in its subtree;
    saved_tokens, text bytes that storing the subtree's turns once saves;
    ends_sha256, of the ids of conversations that end here, joined by commas.

    Other columns are not read. An empty table gives no rows; a conversation
    without turns ends at the root. A repeated conv_id counts each time. A
    conversation has to fit a row as 16 bytes and a number per turn. The driver
    holds one path per shard, of which there is one per `shard_turns` turns, or
    one per shuffle partition if that is more.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<digest:string,n_bytes:int>>"))
    paths = conversations.select("conv_id", turns.alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.n_bytes").alias("sizes")
    )
    scratch = Scratch(spark, "prefix-trie")
    paths = scratch.write(paths, "paths")
    n_paths, n_turns = paths.agg(F.count("*"), F.sum(F.size("sizes"))).first()
    if not n_paths:
        return spark.createDataFrame([], NODE)
    n_shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_turns // shard_turns + 1)
    skeleton = Skeleton(_splitters(paths, n_shards, n_paths))
    splitters = spark.sparkContext.broadcast(skeleton)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = splitters.value.place
        for batch in batches:
            places = [find(*row) for row in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True)]
            columns = [pa.array(column, pa.int64()) for column in zip(*places)] or [pa.array([], pa.int64())] * 2
            yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, "shard", "node"])

    placed = paths.mapInArrow(place, "conv_id long, path binary, sizes array<int>, shard long, node long")

    size = len(skeleton.parents)
    n_convs, smallest = [0] * size, [1 << 63] * size
    for node, n, conv_id in placed.groupBy("node").agg(F.count("*"), F.min("conv_id")).collect():
        n_convs[node], smallest[node] = n, conv_id
    upwards = [(node, skeleton.parents[node]) for node in range(size - 1, 0, -1)]
    for node, parent in upwards:
        n_convs[parent] += n_convs[node]
        smallest[parent] = min(smallest[parent], smallest[node])

    found = scratch.write(_read_shards(placed, spark.sparkContext.broadcast((skeleton, smallest))), "nodes")
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    parts = found.where("node is not null and ends_sha256 is null").groupBy("node").agg(F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"))
    for node, *sums in parts.collect():
        children[node], leaves[node], saved[node] = sums
    ends = dict(map(tuple, _digests(found.where("node is not null and ends_sha256 is not null")).collect()))
    for node, parent in [*upwards, (0, None)]:
        leaves[node] = leaves[node] or 1
        saved[node] += (n_convs[node] - 1) * skeleton.sizes[node]
        if parent is not None:
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    above = [None if parent is None else smallest[parent] for parent in skeleton.parents]
    rows = zip(smallest, skeleton.depths, above, n_convs, children, leaves, saved, (ends.get(i, _NO_ENDS) for i in range(size)), strict=True)
    return found.where("node is null").drop("node").union(spark.createDataFrame(list(rows), NODE))
