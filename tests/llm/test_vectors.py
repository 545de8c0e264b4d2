"""Neighbour search and near-duplicate vectors against brute force."""

import numpy as np

from riskstream.llm.near_vectors import near_duplicate_vectors
from riskstream.llm.neighbours import PROJECTED, Searcher, chi_square_quantile, nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, component string, score int"
ODD = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]


def made_up(n=1500, size=24, seed=2):
    """Random vectors of different lengths with groups of near and exact copies."""
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, size)) * rng.uniform(0.5, 2, (n, 1))
    for start, members in ((0, 2), (10, 3), (20, 60), (100, 200)):
        x[start : start + members] = x[start] + 0.15 * rng.standard_normal((members, size))
    x[400:520] = x[400]
    return x


def frame(spark, x):
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(x)] + [(len(x) + i, v, None, None) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA)


def test_quantile():
    assert abs(chi_square_quantile(0.95, 8) - 15.507) < 0.001


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    x = made_up()
    vectors = frame(spark, x)
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10, block=400).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, len(x), 20))
    hits = 0
    for q, ranks in found.items():
        assert sorted(ranks) == list(range(1, 11))
        scores = x @ x[q]
        assert all(abs(scores[v] - s) < 1e-9 for v, s in ranks.values()) and q not in {v for v, _ in ranks.values()}
        got = [ranks[k] for k in range(1, 11)]
        assert got == sorted(got, key=lambda p: (-p[1], p[0]))
        scores[q] = -np.inf
        least = np.sort(scores)[-10]
        hits += sum(s >= least - 1e-9 for _, s in got)
    assert hits >= 0.9 * 10 * len(found)


def test_copies_are_ranked_by_id(spark):
    """Equal vectors have equal scores, wherever they lie in a block."""
    rng = np.random.default_rng(9)
    x = np.repeat(rng.standard_normal((12, 33)), 50, axis=0)[rng.permutation(600)]
    vectors = frame(spark, x)
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 15 = 0"), k=20, block=150).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    for q, ranks in found.items():
        copies = [i for i in range(600) if i != q and (x[i] == x[q]).all()]
        assert [ranks[k] for k in range(1, 21)] == copies[:20]


def test_most_vectors_are_never_measured():
    x = np.random.default_rng(3).standard_normal((8000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    searcher, hits = Searcher(np.arange(8000), x, 1.0, chi_square_quantile(0.9, PROJECTED)), 0
    for q in range(50):
        scores = (x * x[q]).sum(1)
        scores[q] = -1
        hits += len(np.intersect1d(np.argsort(-scores)[:20], searcher.nearest(q, x[q], 20)[0]))
    assert hits >= 0.9 * 50 * 20 and searcher.measured < 0.6 * 50 * 8000


def test_few_candidates(spark):
    vectors = frame(spark, made_up()[:4])
    assert nearest_neighbours(vectors, vectors, k=10).count() == 12
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark):
    x = made_up()
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(spark, frame(spark, x)).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(x))
    while True:
        lower = np.minimum(group, np.where(near, group[None, :], len(x)).min(1))
        if (lower == group).all():
            break
        group = lower
    for i in range(len(x)):
        assert found[i] == (near[i].sum(), group[i], i == group[i]), i
    for i in range(len(x), len(x) + len(ODD)):
        assert found[i] == (0, i, True)


def test_near_duplicates_in_a_dense_topic(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((6000, 64)) / 8
    x = 0.89 * x[0] / np.linalg.norm(x[0]) + 0.45 * x  # cosines near 0.8
    x[3000:3300] = x[:300] + 0.38 * rng.standard_normal((300, 64)) / 8
    found = {r.vec_id: r.component_id for r in near_duplicate_vectors(spark, frame(spark, x)).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    pairs = np.argwhere(np.triu(u @ u.T >= 0.9, 1)).tolist()
    assert len(pairs) > 300 and [(a, b) for a, b in pairs if found[a] != found[b]] == []


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicate_vectors(spark, frame(spark, made_up()[:4]).limit(0)).collect() == []
