"""Nearest neighbours by inner product, over stable projections in a kd-tree.

Vectors are projected to a few dimensions with normal random numbers, where
squared distances are the true ones times a chi-square value. A kd-tree over
the projections gives a query its candidates from near to far. One is measured
on the original vectors only while a vector as near as the k-th best may, with
the asked confidence, project so far away, which the chi-square distribution
tells; beyond that distance the search stops.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskstream.llm.vectors import matrix, usable_vectors

PROJECTED = 32  # dimensions of the projection; even, see chi_square_quantile
LEAF = 64


def chi_square_quantile(confidence: float, degrees: int = PROJECTED) -> float:
    """Value that a chi-square variable with an even number of degrees of
    freedom stays below with this probability."""
    above = lambda x: math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))
    low, high = 0.0, 1e4
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) > 1 - confidence else (low, middle)
    return high


class ProjectionTree:
    """kd-tree over the projections of one block of vectors."""

    def __init__(self, points: np.ndarray):
        self.points = points
        parts, leaves = [np.arange(len(points))], []
        while parts:
            part = parts.pop()
            if len(part) <= LEAF:
                leaves.append(part)
                continue
            own = points[part]
            order = np.argsort(own[:, np.argmax(np.ptp(own, axis=0))], kind="stable")
            parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        self.members = leaves
        self.low = np.stack([points[p].min(0) for p in leaves])
        self.high = np.stack([points[p].max(0) for p in leaves])

    def by_distance(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves from near to far, and their squared distances."""
        gap = np.maximum(0, np.maximum(self.low - point, point - self.high))
        squared = (gap * gap).sum(1)
        order = np.argsort(squared, kind="stable")
        return order, squared[order]


class Searcher:
    """Searches one block of vectors, none longer than `longest`. `measured`
    counts the vectors that were compared with a query as they are."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, limit: float):
        self.ids, self.vectors, self.longest, self.limit, self.measured = ids, vectors, longest, limit, 0
        # One more component makes all vectors equally long, so that the largest
        # inner product is the smallest distance.
        room = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(1)))
        self.normal = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, PROJECTED))
        self.tree = ProjectionTree(np.column_stack([vectors, room]) @ self.normal)
        self.squares = (self.tree.points**2).sum(1)
        self.leaf = np.empty(len(vectors), np.int64)
        for leaf, members in enumerate(self.tree.members):
            self.leaf[members] = leaf

    def nearest(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k nearest found, best first."""
        # The query's length doesn't matter to the order, but to the distances.
        stretch, slack = self.longest / math.sqrt(query @ query), 1e-9 * self.longest * math.sqrt(query @ query)
        point = (query * stretch) @ self.normal[:-1]
        order, far = self.tree.by_distance(point)
        turn = np.empty(len(order), np.int64)
        turn[order] = np.arange(len(order))
        turn = turn[self.leaf]  # when each vector's leaf comes up
        gap = self.squares - 2 * (self.tree.points @ point) + point @ point
        best, scores, at, until, reach = np.zeros(0, np.int64), np.zeros(0), 0, 4, math.inf
        while at < len(order) and far[at] <= reach:
            some = np.flatnonzero((turn >= at) & (turn < until) & (gap <= reach) & (self.ids != own))
            at, until = until, 8 * until
            self.measured += len(some)
            rough = self.vectors[some] @ query
            least = scores[-1] if len(best) == k else np.partition(rough, -k)[-k] if len(some) > k else -math.inf
            some = some[rough >= least - slack]
            # Summed row by row in one order: equal vectors get equal scores.
            best, scores = np.append(best, some), np.append(scores, (self.vectors[some] * query).sum(1))
            nearest = np.lexsort((self.ids[best], -scores))[:k]
            best, scores = best[nearest], scores[nearest]
            if len(best) == k:
                reach = self.limit * max(0.0, 2 * self.longest**2 - 2 * scores[-1] * stretch) + 1e-6 * self.longest**2
        return self.ids[best], scores


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, confidence: float = 0.9, block: int = 16_384
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products found for
    each query among all `vectors` but its own; ties go to the smaller vec_id.

    Both tables are (vec_id long, embedding array of numbers) with unique ids;
    other columns are ignored. Vectors that are null, zero, of another length
    than most, or hold null or non-finite components take no part. With fewer
    than k candidates, all are returned.

    Vectors and queries are dealt into blocks, and each pair of blocks is one
    unit of work of bounded size.
    """
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    facts = vectors.agg(
        F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    ).first()
    blocks, groups = 1 + facts[0] // block, 1 + queries.count() // block
    longest, limit = math.sqrt(facts[1] or 0.0), chi_square_quantile(confidence)

    def deal(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return rows.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias(other),
            "vec_id", "embedding",
        )

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        searcher = Searcher(own["vec_id"].to_numpy(), matrix(own["embedding"]), longest, limit)
        found = []
        for query_id, query in zip(asked["vec_id"], matrix(asked["embedding"]), strict=True):
            ids, scores = searcher.nearest(query_id, query, k)
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found)

    near = (
        deal(vectors, "block", blocks, "part", groups).groupBy("block", "part")
        .cogroup(deal(queries, "part", groups, "block", blocks).groupBy("block", "part"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
