"""Classifier quality figures as DataFrame aggregates.

Everything here is one or two distributed passes; nothing is collected
except, for the exact AUC, a bounded list of score quantiles used to
spread the running sums over many tasks.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskstream.sources.tables import materialize


def with_prediction(df: DataFrame, score: str = "fraud_score", cut: float = 0.5) -> DataFrame:
    """prediction = 1 when the score is above the classifier's own 0.5 cut."""
    return df.withColumn("prediction", F.when(F.col(score) > cut, 1).otherwise(0).cast("int"))


def confusion_matrix(df: DataFrame, label: str = "Fraud_Label", prediction: str = "prediction") -> DataFrame:
    """Counts per (label, prediction) pair that occurs; null labels are ignored."""
    return (
        df.filter(F.col(label).isNotNull())
        .groupBy(label, prediction)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def weighted_precision_recall(df: DataFrame, label: str = "Fraud_Label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision and recall weighted by class size (recall = accuracy)."""
    rows = df.filter(F.col(label).isNotNull())
    y, p = F.col(label), F.col(prediction)
    agg = rows.agg(
        *[F.count_if(y == c).alias(f"n{c}") for c in (0, 1)],
        *[F.count_if(p == c).alias(f"p{c}") for c in (0, 1)],
        *[F.count_if((y == c) & (p == c)).alias(f"tp{c}") for c in (0, 1)],
    )
    total = F.col("n0") + F.col("n1")

    def part(c: int, denom: str) -> "F.Column":
        ratio = F.when(F.col(denom) > 0, F.col(f"tp{c}") / F.col(denom)).otherwise(F.lit(0.0))
        return F.col(f"n{c}") / total * ratio

    return agg.select(
        F.when(total > 0, part(0, "p0") + part(1, "p1")).alias("weighted_precision"),
        F.when(total > 0, part(0, "n0") + part(1, "n1")).alias("weighted_recall"),
    )


def roc_auc_exact(df: DataFrame, label: str = "Fraud_Label", score: str = "fraud_score", buckets: int = 256) -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative) pairs
    ordered correctly by score, ties counting one half. Null when a class is
    empty.

    Scores are first counted per distinct value. The running count of
    negatives below each score is then built in two levels: score-quantile
    buckets (a bounded table of at most `buckets` rows) give the negatives
    before each bucket, and a window inside each bucket adds the rest, so
    the ordered pass is spread over many tasks.
    """
    rows = df.filter(F.col(label).isNotNull() & F.col(score).isNotNull()).select(
        F.col(label).alias("y"), F.col(score).cast("double").alias("s")
    )
    per_score = rows.groupBy("s").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") != 1).alias("neg")
    )
    # Read three times below, so what led to the scores isn't done again.
    per_score = materialize(df.sparkSession, per_score, "score-counts")
    qs = [i / buckets for i in range(1, buckets)]
    edges = sorted(set(per_score.approxQuantile("s", qs, 1.0 / (4 * buckets)))) if buckets > 1 else []
    inner = [e for e in edges if e not in (float("-inf"), float("inf"))]
    if inner:
        per_score = (
            Bucketizer(splits=[float("-inf"), *inner, float("inf")], inputCol="s", outputCol="_b")
            .transform(per_score)
            .withColumn("b", F.col("_b").cast("int"))
            .drop("_b")
        )
    else:
        per_score = per_score.withColumn("b", F.lit(0))
    per_bucket = per_score.groupBy("b").agg(F.sum("neg").alias("bneg"))
    before = per_bucket.select(
        "b",
        F.coalesce(
            F.sum("bneg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("neg_before_bucket"),
    )
    within = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("neg_before_in", F.coalesce(F.sum("neg").over(within), F.lit(0))).join(
        F.broadcast(before), "b"
    )
    below = F.col("neg_before_bucket") + F.col("neg_before_in")
    contrib = F.col("pos").cast("double") * (below.cast("double") + F.lit(0.5) * F.col("neg"))
    agg = ranked.agg(F.sum(contrib).alias("num"), F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("num") / (F.col("P").cast("double") * F.col("N"))).alias(
            "auc"
        )
    )


def roc_auc_binned(
    spark: SparkSession, df: DataFrame, label: str = "Fraud_Label", score: str = "fraud_score", bins: int = 1000
) -> DataFrame:
    """AUC as Spark's binary evaluator reports it, from at most about `bins`
    score thresholds (the training job's default). Null when a class is empty."""
    rows = df.filter(F.col(label).isNotNull() & F.col(score).isNotNull()).select(
        F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("raw")
    )
    counts = rows.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("n")).first()
    auc = None
    if counts["p"] and counts["n"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="raw", labelCol="label", metricName="areaUnderROC", numBins=bins
        )
        auc = float(evaluator.evaluate(rows))
    return spark.createDataFrame([(auc,)], "auc double")


def threshold_tradeoff(df: DataFrame, label: str = "Fraud_Label", score: str = "fraud_score", step: int = 5) -> DataFrame:
    """What each alert threshold would catch: one row per threshold_pct (5, 10,
    to 95) with test_rows, frauds, alerts, caught, precision and recall.

    A row raises an alert when its score is strictly above the threshold. Each
    row is counted once, by the number of thresholds it is above; running sums
    over those counts give every threshold. A null score raises no alert.
    Precision is null without alerts, recall without frauds.
    """
    cuts = list(range(step, 100, step))
    above = F.size(F.filter(F.array(*(F.lit(pct / 100) for pct in cuts)), lambda cut: cut < F.col(score)))
    counts = df.groupBy(F.when(F.col(score).isNull(), 0).otherwise(above).alias("above")).agg(
        F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("fraud")
    )
    levels = df.sparkSession.createDataFrame([(i, pct) for i, pct in enumerate([0, *cuts])], "above int, threshold_pct int")
    table = levels.join(counts, "above", "left").fillna(0, ["n", "fraud"])
    higher, whole = Window.orderBy(F.desc("above")), Window.partitionBy()  # a row per threshold
    sums = table.select(
        "threshold_pct",
        F.sum("n").over(whole).alias("test_rows"),
        F.sum("fraud").over(whole).alias("frauds"),
        F.sum("n").over(higher).alias("alerts"),
        F.sum("fraud").over(higher).alias("caught"),
    )
    return sums.where("threshold_pct > 0").withColumns(
        {"precision": F.try_divide("caught", "alerts"), "recall": F.try_divide("caught", "frauds")}
    )
