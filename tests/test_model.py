"""Split, encoding, fitting and evaluation of the fraud classifier."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskstream.operators import evaluation as E
from riskstream.operators import model as ML
from riskstream.plans import training as P


def _scores(spark):
    # Made-up labels and scores for the test.
    rows = [(1, 0.9), (1, 0.7), (1, 0.4), (0, 0.6), (0, 0.55), (0, 0.4), (0, 0.2), (0, 0.1), (None, 0.99)]
    return spark.createDataFrame(rows, "Fraud_Label int, fraud_score double")


def test_metrics_worked_example(spark):
    scored = E.with_prediction(_scores(spark))
    cm = {(r.Fraud_Label, r.prediction): r["count"] for r in E.confusion_matrix(scored).collect()}
    assert cm == {(1, 1): 2, (1, 0): 1, (0, 1): 2, (0, 0): 3}
    pr = E.weighted_precision_recall(scored).first()
    assert pr.weighted_precision == pytest.approx(0.65625)
    assert pr.weighted_recall == pytest.approx(0.625)
    assert E.roc_auc_exact(scored).first().auc == pytest.approx(0.8333333333)
    assert E.roc_auc_binned(spark, scored).first().auc == pytest.approx(0.8333333333, abs=0.005)


def test_auc_brute_force_and_swap(spark):
    rng = np.random.default_rng(7)
    n = 3000
    labels = rng.integers(0, 2, n)
    scores = np.round(rng.random(n) * 0.6 + labels * 0.3, 3)  # rounding makes ties
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(labels, scores)], "Fraud_Label int, fraud_score double")
    pos, neg = scores[labels == 1], scores[labels == 0]
    expected = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    for b in (1, 8, 256):
        assert E.roc_auc_exact(df, buckets=b).first().auc == pytest.approx(expected, abs=1e-12)
    swapped = df.withColumn("Fraud_Label", 1 - F.col("Fraud_Label"))
    assert E.roc_auc_exact(swapped).first().auc == pytest.approx(1 - expected, abs=1e-12)
    assert E.roc_auc_binned(spark, df).first().auc == pytest.approx(expected, abs=0.005)
    one_class = df.filter("Fraud_Label = 1")
    assert E.roc_auc_exact(one_class).first().auc is None


def test_split_is_a_function_of_contents(spark, sf001):
    a = P.train_test_split(spark, sf001)
    b = P.train_test_split(spark, sf001).repartition(3)
    ka = sorted(map(tuple, a.collect()))
    kb = sorted(map(tuple, b.collect()))
    assert ka == kb
    rows = spark.createDataFrame([("T", 1.0)] * 5 + [(f"T{i}", float(i)) for i in range(20000)], "Transaction_ID string, x double")
    parts = ML.assign_split(rows).groupBy("part").count().collect()
    share = {r.part: r["count"] for r in parts}
    assert abs(share["train"] / rows.count() - 0.8) < 0.01
    same = ML.assign_split(rows).filter("Transaction_ID = 'T'").select("part").distinct().count()
    assert same == 1


def test_category_indexes_ties_and_slot(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "Location string")
    out = {(r.category, r.frequency, r.category_index) for r in ML.category_indexes(df, ["Location"]).collect()}
    assert out == {("c", 2, 0), ("a", 1, 1), ("b", 1, 2), (None, 0, 3)}


def test_one_hot_unseen_and_null_are_zero(spark):
    train = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("c", 3.0), ("c", 4.0), (None, 5.0)], "Location string, x double")
    stages = ML.feature_pipeline(["x"], ["Location"])
    idx = stages[0].fit(train)
    enc = stages[1].fit(idx.transform(train))
    test = spark.createDataFrame([("c", 1.0), ("a", 1.0), ("zzz", 1.0), (None, 1.0)], "Location string, x double")
    from pyspark.ml.functions import vector_to_array

    out = stages[2].transform(enc.transform(idx.transform(test))).select("Location", vector_to_array("features").alias("f"))
    got = {r.Location: r.f for r in out.collect()}
    assert got == {"c": [1.0, 1.0, 0.0, 0.0], "a": [1.0, 0.0, 1.0, 0.0], "zzz": [1.0, 0.0, 0.0, 0.0], None: [1.0, 0.0, 0.0, 0.0]}


def _newton_probabilities(x, y, iters=100):
    x = np.hstack([np.ones((x.shape[0], 1)), x])
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(x @ w)))
        g = x.T @ (y - p)
        h = (x * (p * (1 - p))[:, None]).T @ x + 1e-9 * np.eye(x.shape[1])
        step = np.linalg.lstsq(h, g, rcond=None)[0]
        w += step
        if np.max(np.abs(step)) < 1e-10:
            break
    return 1 / (1 + np.exp(-(x @ w)))


def test_fitted_probabilities_match_newton(spark, sf001):
    vecs = P.feature_vectors(spark, sf001).filter("Fraud_Label is not null").collect()
    x = np.array([r.features for r in vecs])
    y = np.array([r.Fraud_Label for r in vecs], dtype=float)
    reference = _newton_probabilities(x, y)
    got = np.array([r.probability for r in P.fit_logistic_probabilities(spark, sf001).collect()])
    assert len(got) == len(reference)
    # At the maximum-likelihood fit with an intercept the mean probability
    # equals the share of label 1.
    assert abs(got.mean() - y.mean()) <= 0.01 * y.mean()

    def nll(p):
        p = np.clip(p, 1e-300, 1 - 1e-16)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    # Rare categories separate the labels, so the likelihood has no finite
    # maximiser; the fit must be at least as good as an independent Newton
    # solve with a vanishing ridge.
    assert nll(got) <= nll(reference) + 1e-9


def test_roundtrip_scores_identical(spark, sf001):
    rows = P.model_roundtrip_scores(spark, sf001).collect()
    assert rows
    assert all(r.score_before == r.score_after and 0 <= r.score_before <= 1 for r in rows)


def test_laws_with_ten_thousand_rows(spark, data_root):
    import os

    d = os.path.join(data_root, "sf0.1")
    parts = {r.part: r["count"] for r in P.train_test_split(spark, d).groupBy("part").count().collect()}
    assert sum(parts.values()) >= 10_000
    assert abs(parts["train"] / sum(parts.values()) - 0.8) <= 0.01
    full = P.train_fraud_model(spark, d).first()
    assert full.auc >= 0.70 and full.train_rows + full.test_rows > 10_000
    base = P.train_fraud_model_base(spark, d).first()
    assert base.auc > 0.60
    fit = P.fit_logistic_probabilities(spark, d).agg(F.avg("probability"), F.avg("Fraud_Label")).first()
    assert abs(fit[0] - fit[1]) <= 0.01 * fit[1]
