"""Ranked search against scores computed one by one."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskstream.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, k):
    docs = [(i, split(t)) for i, t, *_ in docs if i is not None]
    docs = [(i, t) for i, t in docs if t]
    n_docs, total = len(docs), sum(len(t) for _, t in docs)
    holding = Counter(term for _, t in docs for term in set(t))
    found = []
    for item, text, *_ in items:
        scored = []
        for doc, words in docs:
            counts, m = Counter(words), 100 - 25 + (25 * len(words) * n_docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * ((10**9 * counts[t]) // (1000 * counts[t] + 12 * m))
                for t in split(text)
                if t in counts
            )
            if score > 0:
                scored.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block_bytes", [10**6, 600])
def test_equals_scores_one_by_one(spark, block_bytes):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Größe", "É", "12", "don't", "x-y", "ΑΣ"]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(rng.choice([1, 3, 20, 90])), "clash") for i in range(1500)]
    docs += [(2000 + i, docs[7][1].upper(), None) for i in range(40)]  # copies, equal scores
    docs += [(3000, None, None), (3001, "", None), (3002, " .,- ", None), (None, "w1 w2", None), (3003, text(20_000), None), (7, docs[7][1], None)]
    items = [(i, text(rng.choice([1, 6, 30])), "clash") for i in range(25)] + [(30, None, ""), (31, "?", ""), (32, "unseen", ""), (33, docs[7][1], "")]
    found = search(
        spark,
        spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(7),
        spark.createDataFrame(items, "item_id long, text string, rank string"),
        k=20,
        block_bytes=block_bytes,
    )
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, items, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert search(spark, docs.limit(0), items).collect() == []
    assert search(spark, docs, items.limit(0)).collect() == []
    assert search(spark, docs.withColumn("text", F.lit(None).cast("string")), items).collect() == []

