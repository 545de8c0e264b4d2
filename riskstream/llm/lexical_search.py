"""The best documents for each query text by weighted common terms.

Documents and queries are sparse vectors whose inner product is the score. A
first pass over the documents keeps what they share with the queries' terms;
their vectors are then ordered by length. The longest ones are searched first
and give every query a score to beat. After that a bucket of vectors is read
for a query only if its longest vector could beat that score, and a vector is
scored only if the terms that matter most to the query, with a bound on the
rest, leave it a chance. Scores themselves are exact integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskstream.sources.tables import Scratch

BLOCK_BYTES = 8_000_000  # query text handled in one pass over the documents
LONGEST = 1 / 64  # share of the vectors that set the scores to beat
_SLACK = 1 + 1e-9  # bounds are doubles, so they are widened by more than their error

#: Terms are runs of ASCII letters and digits and of all other characters from
#: U+0080 on; A-Z count as a-z. In UTF-8 this is a rule on single bytes.
_FOLD = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class Query(NamedTuple):
    """A query's terms, the heaviest first: numbers, score per unit of impact,
    and the length of the query's vector from each term on."""

    terms: np.ndarray
    weights: np.ndarray
    rests: np.ndarray


def _query(counts: Counter, weights: np.ndarray) -> Query:
    numbers = np.array(sorted(counts), np.int64)
    repeats = np.array([counts[i] for i in numbers.tolist()], np.int64)
    # Half of a term's weight, as a root, goes to each side of the product.
    squares = repeats.astype(float) ** 2 * weights[numbers]
    order = np.argsort(-squares, kind="stable")
    rests = np.sqrt(np.append(np.cumsum(squares[order][::-1])[::-1], 0.0))
    return Query(numbers[order], (repeats * weights[numbers])[order], rests)


class Bucket:
    """Vectors of similar length, readable by row and by term."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int, weights: np.ndarray):
        self.ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        self.lengths = batch["length"].to_numpy(zero_copy_only=False)
        self.starts = np.append(0, np.cumsum(batch["terms"].value_lengths().to_numpy(zero_copy_only=False)))
        self.terms = batch["terms"].flatten().to_numpy(zero_copy_only=False)
        self.impacts = batch["impacts"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.argsort(self.terms, kind="stable")
        self.first = np.searchsorted(self.terms[order], np.arange(n_terms + 1))
        self.rows = np.repeat(np.arange(len(self.ids)), np.diff(self.starts))[order]
        self.by_term, self.weights = self.impacts[order], weights

    def candidates(self, query: Query, least: int) -> np.ndarray:
        """Rows that may score `least` or more."""
        reach = query.rests * self.lengths.max(initial=0.0) * _SLACK
        if reach[0] < least:
            return np.zeros(0, np.int64)
        # A row without any of the leading terms has only the rest to gain from.
        leading = max(int(np.searchsorted(-reach, -least, side="right")), 1) if least > 0 else len(query.terms)
        leading = min(leading, len(query.terms))
        gained, used = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        touched = np.zeros(len(self.ids), bool)
        for term, weight in zip(query.terms[:leading].tolist(), query.weights[:leading].tolist(), strict=True):
            part = slice(self.first[term], self.first[term + 1])
            rows, impacts = self.rows[part], self.by_term[part].astype(float)
            gained[rows] += weight * impacts
            used[rows] += self.weights[term] * impacts**2
            touched[rows] = True
        rest = query.rests[leading] * np.sqrt(np.maximum(self.lengths**2 * _SLACK - used, 0))
        return np.flatnonzero(touched & ((gained + rest) * _SLACK >= least))

    def scores(self, query: Query, rows: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """Exact scores of some rows; `scale` is a zeroed array of all terms."""
        scale[query.terms] = query.weights
        sizes = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[rows] - (ends - sizes), sizes)
        found = np.add.reduceat(scale[self.terms[places]] * self.impacts[places], ends - sizes) if len(rows) else np.zeros(0, np.int64)
        scale[query.terms] = 0
        return found


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(vectors: DataFrame, queries, weights, least: np.ndarray, k: int) -> DataFrame:
    """(query, doc_id, score): each task's best k rows per query that reach the
    query's `least` score. `queries` and `weights` are broadcast variables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight = queries.value, weights.value
        scale = np.zeros(len(weight), np.int64)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        to_beat = np.maximum(least, 1)
        for batch in batches:
            bucket = Bucket(batch, len(weight), weight)
            for i, query in enumerate(wanted):
                if not len(query.terms):
                    continue
                rows = bucket.candidates(query, to_beat[i])
                scores = bucket.scores(query, rows, scale)
                good = scores >= to_beat[i]
                if good.any():
                    ids, found = best[i]
                    best[i] = _best(np.append(ids, bucket.ids[rows[good]]), np.append(found, scores[good]), k)
                    if len(best[i][0]) == k:
                        to_beat[i] = max(to_beat[i], best[i][1][-1])
        sizes = [len(ids) for ids, _ in best]
        yield pa.record_batch(
            [np.repeat(np.arange(len(best)), sizes), np.concatenate([b[0] for b in best]), np.concatenate([b[1] for b in best])],
            ["query", "doc_id", "score"],
        )

    return vectors.mapInArrow(run, "query long, doc_id long, score long")


def _shared_terms(docs: DataFrame, vocabulary) -> DataFrame:
    """(doc_id, n, terms, counts): per document with terms their number, and
    which of the broadcast vocabulary it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                counts = Counter(map(number, words))
                counts.pop(None, None)
                sizes.append(len(words))
                found.append(list(counts))
                times.append(list(counts.values()))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                ["doc_id", "n", "terms", "counts"],
            )

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")


def _impacts(shared: DataFrame, weights, n_docs: int, n_terms: int) -> DataFrame:
    """(doc_id, terms, impacts, length): impacts grow with a term's count, less
    and less, and are lower in longer documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["n"].to_numpy(zero_copy_only=False)
            sizes = batch["terms"].value_lengths().to_numpy(zero_copy_only=False)
            damping = np.repeat(75 + (25 * size * n_docs) // n_terms, sizes)
            times = batch["counts"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            impacts = (1_000_000_000 * times) // (1000 * times + 12 * damping)
            squares = weights.value[batch["terms"].flatten().to_numpy(zero_copy_only=False)] * impacts.astype(float) ** 2
            lengths = np.sqrt(np.add.reduceat(squares, np.cumsum(sizes) - sizes)) if len(sizes) else np.zeros(0)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(impacts, pa.int32()))
            yield pa.record_batch([batch["doc_id"], batch["terms"], lists, lengths], ["doc_id", "terms", "impacts", "length"])

    return shared.where("size(terms) > 0").mapInArrow(run, "doc_id long, terms array<int>, impacts array<int>, length double")


def _search_block(spark: SparkSession, docs: DataFrame, items: list, scratch: Scratch, k: int) -> DataFrame | None:
    counts = [Counter(terms(row.text)) for row in items]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(term for c in counts for term in c))}
    share = spark.sparkContext.broadcast
    shared = scratch.write(_shared_terms(docs, share(vocabulary)), "shared-terms")
    n_docs, n_terms = shared.agg(F.count("*"), F.sum("n")).first()
    if not n_docs or not vocabulary:
        return None
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in shared.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    weights = share(weight)
    queries = share([_query(Counter({vocabulary[term]: n for term, n in c.items()}), weight) for c in counts])

    vectors = _impacts(shared, weights, n_docs, n_terms)
    ordered = vectors.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"), "doc_id")
    ordered = scratch.write(ordered, "vectors")
    long = ordered.agg(F.percentile_approx("length", 1 - LONGEST, 1000)).first()[0] or 0.0
    # The longest vectors lie in few files, and without a score to beat they
    # are the slowest to search, so they are dealt over all cores.
    longest = ordered.where(F.col("length") >= long).repartition(spark.sparkContext.defaultParallelism)
    first = scratch.write(_search(longest, queries, weights, np.zeros(len(items), np.int64), k), "longest")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    least = np.zeros(len(items), np.int64)
    for query, score in first.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k).select("query", "score").collect():
        least[query] = score
    rest = _search(ordered.where(F.col("length") < long), queries, weights, least, k)
    best = first.union(rest).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(items)], "query long, item_id long")
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents of highest score above 0
    for every row of `items` (item_id long, text), from rank 1 on; equal scores
    are ranked by doc_id.

    `docs` needs doc_id (long) and text; other columns are not read. Null and
    empty texts hold no terms, so they are neither counted nor found, and such
    items find nothing. Documents without an id take no part. Repeated rows
    count and are listed each; each repeated item row gets its own list.
    Items are read in blocks of about `block_bytes` of text; each block is one
    pass over the documents.
    """
    scratch = Scratch(spark, "lexical-search")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        result = _search_block(spark, docs, rows, scratch, k) if rows else None
        found = found.union(result) if result is not None else found
    return found
