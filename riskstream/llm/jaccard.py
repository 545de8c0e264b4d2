"""Similarity join of documents on word shingles (Jaccard), as linked groups.

Two documents are similar when 100 * |A & B| >= percent * |A | B| for their
sets A and B of distinct word shingles. Every set is put in one global order
(shingles that many documents share last); similar sets must then share a
token among their first few. A document whose prefix tokens have long lists
takes a longer prefix and must share correspondingly more tokens before a pair
is verified on the full sets (adaptive multi-match prefixes). A document that
has fewer prefix tokens in common with all others together is in no pair.

Each set also has a parity sketch: every shingle flips one of SKETCH bits. Two
sets differ in at least as many shingles as their sketches differ in bits, so
pairs that are too far apart are never made, and no similar pair is lost.

Equal sets count once. Groups of near copies are first tied together by one
link per prefix list; after that only pairs of different groups are searched,
so the work stays near the number of rows, and no link that joins two groups
is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskstream.llm.components import connected_components
from riskstream.llm.hashing import mix, shingle_sets
from riskstream.sources.tables import Scratch

LEVELS = 16  # largest number of shared prefix tokens that is ever required
SLICE = 1024  # documents whose shingles are worked on at once
SKETCH = 256  # bits of a parity sketch
COMMON_SHARE = 0.001  # a shingle in this share of the documents counts as common
COMMON_MOST = 1 << 20  # common shingles that are ordered by count; others by hash


def _texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, which bounds the memory of a worker."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _sketches(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The parity sketch of each set, as a struct of 64-bit words."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    flips = np.bincount(owner * SKETCH + (values % np.uint64(SKETCH)).astype(np.int64), minlength=len(sizes) * SKETCH)
    words = np.packbits((flips & 1).astype(bool)).view(np.int64).reshape(len(sizes), SKETCH // 64)
    return pa.StructArray.from_arrays([pa.array(w) for w in words.T.copy()], names=[f"w{i}" for i in range(SKETCH // 64)])


def _near(x: str, y: str, percent: int) -> Column:
    """Whether the rows x and y (n, sketch) can be similar: for sets that
    differ in d shingles, similarity is (n + m - d) / (n + m + d)."""
    bits = sum(F.bit_count(F.col(f"{x}.sketch.w{i}").bitwiseXOR(F.col(f"{y}.sketch.w{i}"))) for i in range(SKETCH // 64))
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    return (100 + percent) * F.greatest(bits.cast("long"), F.abs(n - m)) <= (100 - percent) * (n + m)


def _common_shingles(docs: DataFrame, width: int) -> DataFrame:
    """(token, n): shingles that at least COMMON_SHARE of all documents hold.

    Each batch reports the shingles above that share of its own documents; no
    shingle above the share overall can miss every batch. The table has at
    most (mean set size / COMMON_SHARE) rows, however large the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_sets(_texts(part), width)[0] for part in _slices([batch])]
            values, n = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]), return_counts=True)
            keep = n >= max(4, COMMON_SHARE * batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[keep].view(np.int64)), pa.array(n[keep])], names=["token", "n"]
            )

    least = COMMON_SHARE * docs.count()
    counts = docs.select("text").mapInArrow(count, "token long, n long")
    return counts.groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _profiles(docs: DataFrame, width: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """One row per document: set size, two sums that identify the set, and the
    first tokens of the set in the global order."""
    known, frequency = common

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            values, sizes = shingle_sets(_texts(batch), width)
            spread = mix(values ^ np.uint64(0x5851F42D4C957F2D))
            at = np.searchsorted(known, values)
            at[at == len(known)] = 0
            often = np.where(known[at] == values, frequency[at], 0) if len(known) else np.zeros(len(values), np.int64)
            sums, prefixes, lengths, start = np.zeros((2, len(sizes)), np.uint64), [], [], 0
            for i, n in enumerate(sizes.tolist()):
                own, rank = values[start : start + n], often[start : start + n]
                sums[0, i], sums[1, i] = own.sum(), spread[start : start + n].sum()
                start += n
                overlap = -(-percent * n // 100)
                take = n - overlap + min(LEVELS, overlap)
                if rank.any():
                    own = own[np.argsort(rank, kind="stable")]
                prefixes.append(own[:take])
                lengths.append(take)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    _lists(np.concatenate(prefixes) if prefixes else np.zeros(0, np.uint64), np.array(lengths, int)),
                    _sketches(values, sizes),
                ],
                names=["doc_id", "n_shingles", "sum_a", "sum_b", "prefix", "sketch"],
            )

    words = ", ".join(f"w{i}: long" for i in range(SKETCH // 64))
    schema = f"doc_id long, n_shingles long, sum_a long, sum_b long, prefix array<long>, sketch struct<{words}>"
    return docs.select("doc_id", "text").mapInArrow(profile, schema)


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, leads, shingles) with the whole set of each document."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            values, sizes = shingle_sets(_texts(batch), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("leads"), _lists(values, sizes)], names=["doc_id", "leads", "shingles"]
            )

    return docs.select("doc_id", "leads", "text").mapInArrow(build, "doc_id long, leads boolean, shingles array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    pairs = scratch.write(pairs.select("a", "b"), "pairs")
    # Many pairs share their first document, so few sets are needed on that side.
    ends = pairs.select(F.col("a").alias("doc_id"), F.lit(True).alias("leads")).union(pairs.select("b", F.lit(False)))
    wanted = ends.groupBy("doc_id").agg(F.max("leads").alias("leads"))
    sets = scratch.write(_sets(docs.join(wanted, "doc_id"), width), "sets")
    left = sets.where("leads").select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(left, "a").join(right, "b")
        .withColumn("shared", shared)
        .where(100 * F.col("shared") >= percent * (F.size("left") + F.size("right") - F.col("shared")))
        .select("a", "b")
    )


def _postings(profiles: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Prefix tokens that several different sets hold: (id, token, n, pos,
    level, matches, misses). `matches` is the number of shared tokens
    that the document asks for, from the candidates its one-match prefix would
    bring; `level` says from which number of matches on the token belongs to
    the prefix; `misses` counts the prefix tokens that no other set holds."""
    firsts = profiles.where("n_shingles > 0").groupBy("n_shingles", "sum_a", "sum_b").agg(F.min("doc_id").alias("doc_id"))
    tokens = scratch.write(
        profiles.join(firsts.select("doc_id"), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("pos", "token")),
        "tokens",
    )
    lists = tokens.groupBy("token").agg(F.count("*").alias("size")).where("size > 1")
    overlap = F.ceil(F.lit(percent) * F.col("n") / 100)
    own = Window.partitionBy("id")
    return (
        tokens.join(lists, "token")
        .withColumn("level", F.greatest(F.lit(1), F.col("pos") - (F.col("n") - overlap) + 1).cast("int"))
        .withColumn("cost", F.coalesce(F.sum(F.when(F.col("level") == 1, F.col("size") - 1)).over(own), F.lit(0)))
        .withColumn("matches", F.least(F.lit(LEVELS), overlap, 1 + F.col("cost")).cast("int"))
        .withColumn("found", F.sum(F.when(F.col("level") <= F.col("matches"), 1)).over(own))
        .where("found >= matches")
        .withColumn("misses", F.col("n") - overlap + F.col("matches") - F.col("found"))
        .select("id", "token", "n", "pos", "level", "matches", "misses")
    )


def similar_groups(
    spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents (doc_id long, text) that are linked by similarity.

    Returns (doc_id, n_shingles, component_id); the component is the smallest
    doc_id reachable over links. A document with fewer than `width` words has
    its whole word sequence as one shingle; null and empty texts have none and
    are linked with nothing. Other columns of `docs` are ignored. doc_id must
    be unique and not null.
    """
    scratch = Scratch(spark, "similar-groups")
    docs = docs.select("doc_id", "text")
    table = _common_shingles(docs, width).orderBy(F.desc("n"), "token").limit(COMMON_MOST).toPandas()
    known = table["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    common = (known[order], table["n"].to_numpy(np.int64)[order])
    profiles = scratch.write(_profiles(docs, width, percent, common), "profiles")
    postings = scratch.write(_postings(profiles, percent, scratch), "postings")
    scratch.drop("tokens")

    # One link per list: each member with the one that has the fewest tokens of
    # its own, which is the likeliest to be near all others.
    leaders = postings.groupBy("token").agg(F.min(F.struct("misses", "id")).alias("leader"))
    sketches = profiles.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch")
    stars = (
        postings.join(leaders, "token")
        .where(F.col("leader.id") != F.col("id"))
        .groupBy(F.col("leader.id").alias("a"), F.col("id").alias("b"))
        .agg(F.count("*").alias("m"), F.first("matches").alias("matches"))
        .where("m >= least(matches, 2)")
        .join(sketches.alias("x"), F.col("a") == F.col("x.id"))
        .join(sketches.alias("y"), F.col("b") == F.col("y.id"))
        .where(_near("x", "y", percent))
    )
    links = scratch.write(_verified(stars, docs, width, percent, scratch), "links")
    groups = connected_components(links, scratch)
    scratch.drop("sets", "pairs")

    # The rest: in each list, pairs of different groups. All of them involve a
    # member outside the list's largest group.
    grouped = scratch.write(
        postings.drop("misses").join(groups, "id", "left").join(sketches.drop("n"), "id")
        .withColumn("component", F.coalesce("component", "id")),
        "grouped",
    )
    main = (
        grouped.groupBy("token", "component").agg(F.count("*").alias("size"))
        .groupBy("token").agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1").select("token", F.col("main.component").alias("main"))
    )
    outside = scratch.write(grouped.join(main, "token").where("component <> main"), "outside")
    x, y = outside.alias("x"), grouped.alias("y")
    matches = F.greatest("x.matches", "y.matches")
    cross = (
        x.join(y, F.col("x.token") == F.col("y.token"))
        .where(
            (F.col("x.component") != F.col("y.component"))
            & ((F.col("y.component") == F.col("x.main")) | (F.col("x.id") < F.col("y.id")))
            & (F.greatest("x.level", "y.level") <= matches)
            & _near("x", "y", percent)
        )
        .groupBy(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .agg(
            F.count("*").alias("m"),
            F.first(matches).alias("matches"),
            F.first(F.col("x.n") + F.col("y.n")).alias("sizes"),
            # Shared tokens come in the same order in both sets, so none can
            # lie before the first one.
            F.max(F.least(F.col("x.n") - F.col("x.pos"), F.col("y.n") - F.col("y.pos"))).alias("most"),
        )
        .where((F.col("m") >= F.col("matches")) & (100 * F.col("most") >= percent * (F.col("sizes") - F.col("most"))))
    )
    more = _verified(cross, docs, width, percent, scratch)
    groups = connected_components(links.union(more), scratch)

    classes = scratch.write(
        profiles.where("n_shingles > 0")
        .groupBy("n_shingles", "sum_a", "sum_b").agg(F.min("doc_id").alias("id"))
        .join(groups, "id", "left")
        .select("n_shingles", "sum_a", "sum_b", F.coalesce("component", "id").alias("component")),
        "classes",
    )
    result = (
        profiles.drop("prefix").join(classes, ["n_shingles", "sum_a", "sum_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
    scratch.drop("postings", "grouped", "outside", "sets", "pairs", "links", "labels")
    return result
