"""Near-duplicate embeddings by passes of random hashes.

Each pass gives a vector one or more random hashes (the axis it is nearest to
after a random rotation) and compares all vectors whose hashes are equal; the
similar pairs of all passes are united. How often two vectors share a hash
depends on their cosine alone, so the number of passes follows from the recall
wanted, whatever the size and density of the table. More hashes a pass leave
fewer pairs to compare but take more passes; the cheaper is chosen from measured
group sizes. Within the groups found, every pair is then compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.components import connected_components
from riskstream.llm.vectors import matrix, unit, usable_vectors
from riskstream.sources.tables import Scratch

AXES = 64  # directions of a rotation; with signs, a hash has twice as many values
HASHES = 4  # most hashes in a row that make one key
MISSED = 1e-4  # share of lone pairs at the least cosine that no pass may bring together
ROW_COST = 10_000  # moving and hashing a vector costs about as much as comparing so many pairs
BLOCK = 1024
SLICE = 2048  # vectors with equal keys are compared in slices of about this size


def _sort_keys(x: np.ndarray, number: int, hashes: int) -> np.ndarray:
    """Concatenated hashes of pass `number`: nearest signed axis after each of
    several random rotations."""
    rng, key, size = np.random.default_rng([11, number]), np.zeros(len(x), np.int64), x.shape[1]
    for _ in range(hashes):
        turned = x @ rng.standard_normal((size, AXES))
        axis = np.abs(turned).argmax(1)
        key = key * (2 * AXES) + 2 * axis + (turned[np.arange(len(x)), axis] > 0)
    return key


def _passes(least: float, hashes: int) -> int:
    """Passes after which a pair with cosine `least` has shared all hashes of
    some pass, but for a share of MISSED."""
    rng = np.random.default_rng(5)
    a, other = rng.standard_normal((2, 50_000, AXES))
    b = least * a + math.sqrt(max(0.0, 1 - least * least)) * other
    i, j, rows = np.abs(a).argmax(1), np.abs(b).argmax(1), np.arange(len(a))
    agree = np.mean((i == j) & (a[rows, i] * b[rows, j] > 0))
    return math.ceil(math.log(MISSED) / math.log1p(-min(max(agree, 1e-4) ** hashes, 1 - MISSED)))


def _cheapest(vectors: DataFrame, least: float) -> tuple[int, int]:
    """(hashes, passes) with the least work, from the group sizes of one pass."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array(_sort_keys(matrix(batch.column(0)), 0, HASHES))], names=["key"])

    counts = vectors.select("embedding").mapInArrow(keys, "key long").groupBy("key").agg(F.count("*").alias("n"))
    cuts = F.explode(F.array(*(F.struct(F.lit(h).alias("hashes"), F.floor(F.col("key") / (2 * AXES) ** (HASHES - h)).alias("start")) for h in range(1, HASHES + 1))))
    sizes = counts.select("n", cuts.alias("cut")).groupBy("cut").agg(F.sum("n").cast("double").alias("n"))
    work = F.sum(F.col("n") * F.ceil(F.col("n") / SLICE) * ROW_COST + F.col("n") * F.col("n") / 2)
    found = sizes.groupBy("cut.hashes").agg(work.alias("work")).collect()
    plans = [(r["work"] * _passes(least, r["hashes"]), r["hashes"]) for r in found]
    hashes = min(plans)[1] if plans else 1
    return hashes, _passes(least, hashes)


def _forest(ids: np.ndarray, x: np.ndarray, least: float) -> np.ndarray:
    """Similar pairs that join all vectors which chains of similar pairs join."""
    near = x @ x.T >= least
    np.fill_diagonal(near, False)
    new, links = near.any(1), [np.zeros((0, 2), np.int64)]
    for first in np.flatnonzero(new):
        reached = [first] if new[first] else []
        new[first] = False
        while reached:
            i = reached.pop()
            found = np.flatnonzero(near[i] & new)
            new[found] = False
            reached.extend(found)
            links.append(np.stack([np.full(len(found), ids[i]), ids[found]], 1))
    return np.concatenate(links)


def _runs(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, unit vectors) of each run of rows that are equal in `names`."""
    last, parts = None, []
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(name).to_numpy() for name in names], 1)
        ids, x = batch.column("id").to_numpy(), unit(matrix(batch.column("embedding")))
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(keys)]):
            if parts and (keys[start] != last).any():
                yield tuple(map(np.concatenate, zip(*parts, strict=True)))
                parts = []
            last = keys[start]
            parts.append((ids[start:end], x[start:end]))
    if parts:
        yield tuple(map(np.concatenate, zip(*parts, strict=True)))


def _pass_links(vectors: DataFrame, least: float) -> DataFrame:
    """(a, b): similar pairs that join the groups of (id, embedding)."""
    hashes, passes = _cheapest(vectors, least)
    kind = vectors.schema["embedding"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("embedding"))
            for number in range(passes if len(x) else 0):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), number, np.int32)), pa.array(_sort_keys(x, number, hashes)), *batch.columns],
                    names=["pass", "key", *batch.schema.names],
                )

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in keys(batches):
            yield batch.select(["pass", "key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _runs(batches, group):
            links = _forest(ids, x, least) if len(ids) > 1 else ()
            if len(links):
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    group = ["pass", "key", "low", "high"]
    large = (
        vectors.select("embedding").mapInArrow(sizes, "pass int, key long").groupBy("pass", "key").count()
        .where(F.col("count") > SLICE).select("pass", "key", F.ceil(F.col("count") / SLICE).alias("slices"))
    )
    slices = F.coalesce("slices", F.lit(1).cast("long"))
    return (
        vectors.select("id", "embedding").mapInArrow(keys, f"pass int, key long, id long, embedding {kind}")
        # At most one key in SLICE rows is large. Every two slices of it meet.
        .join(F.broadcast(large), ["pass", "key"], "left")
        .withColumn("own", F.pmod(F.xxhash64("id"), slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))
        .select("pass", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "embedding")
        .repartition(*group).sortWithinPartitions(*group)
        .mapInArrow(compare, "a long, b long")
    )


def _link_counts(members: DataFrame, least: float) -> DataFrame:
    """(id, links): for each vector of (id, component, copies, embedding), the
    copies of the other vectors of its group that are similar to it."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    buckets = 1 + members.count() // (16 * BLOCK)
    dealt = (
        members.join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        # Large groups are compared block by block, small ones many at a time.
        .withColumn("bucket", F.when(F.col("blocks") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(buckets))))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .select("bucket", "low", "high", "component", "block", "id", "copies", "embedding")
    )

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, own in rows.groupby("component", sort=False):
            x, copies = unit(matrix(own["embedding"])), own["copies"].to_numpy(float)
            near = x @ x.T >= least
            np.fill_diagonal(near, False)
            if key[1] != key[2]:  # pairs inside a block are counted elsewhere
                side = own["block"].to_numpy() == key[1]
                near &= side[:, None] != side[None, :]
            out.append(pd.DataFrame({"id": own["id"], "links": (near @ copies).astype(np.int64)}))
        return pd.concat(out)

    counted = dealt.groupBy("bucket", "low", "high").applyInPandas(count, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of (vec_id long,
    embedding array of numbers).

    Vectors with a cosine of at least `least` (above 0) are linked; of pairs
    that nothing else joins, at most one in 10,000 is missed. The component is the
    smallest vec_id reachable; its vector is the one to keep. Vectors that are
    null, zero, of another length than most, or hold null or non-finite
    components are linked with nothing. vec_id must be unique and not null;
    other columns are ignored.
    """
    scratch = Scratch(spark, "near-vectors")
    digest = [F.xxhash64("embedding").alias("d1"), F.xxhash64("embedding", F.lit(1)).alias("d2")]
    rows = scratch.write(usable_vectors(vectors).select("vec_id", "embedding", *digest), "rows")
    # Equal vectors count once from here on.
    classes = scratch.write(rows.groupBy("d1", "d2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")
    different = scratch.write(
        rows.join(classes.drop("d1", "d2"), rows.vec_id == classes.id).select("id", "copies", "embedding"), "different"
    )
    # The passes move each vector many times, so in no wider type than it came in.
    kind = vectors.schema["embedding"].dataType.simpleString()
    narrow = F.col("embedding").cast(kind if kind == "array<float>" else "array<double>")
    links = _pass_links(different.select("id", narrow.alias("embedding")), least)
    groups = connected_components(links, scratch)
    counts = _link_counts(different.join(groups, "id"), least)
    known = scratch.write(
        classes.join(groups, "id", "left").join(counts, "id", "left")
        .select(
            "d1", "d2",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "known",
    )
    found = rows.drop("embedding").join(known, ["d1", "d2"]).select("vec_id", "n_links", "component_id")
    result = vectors.select("vec_id").join(found, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
