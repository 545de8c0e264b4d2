"""Training data preparation, the fraud classifier pipeline and scoring.

The classifier is Spark ML's logistic regression behind a pipeline that
indexes the six categorical fields by frequency, one-hot encodes them
(unseen and null values get all zeros) and assembles the numeric features
followed by the one-hot blocks. Fitting is distributed: the indexers run
one aggregation pass and each optimizer iteration is a tree aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskstream.config import (
    CATEGORICAL_COLUMNS,
    LABEL_COLUMN,
    MAX_ITER,
    NUMERIC_FEATURES,
    SPLIT_SEED,
    TRAIN_SHARE,
)
from riskstream.functions.timeparse import parse_training_time
from riskstream.operators.features import rolling_features


def split_unit(columns: Sequence[str], seed: int = SPLIT_SEED) -> Column:
    """A uniform number in [0, 1) fixed by the row's contents and the seed.

    Unlike randomSplit, the value does not depend on partitioning or row
    order, so identical rows always land in the same part.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def assign_split(df: DataFrame, share: float = TRAIN_SHARE, seed: int = SPLIT_SEED, columns: Sequence[str] | None = None) -> DataFrame:
    """Add part = 'train' for about `share` of the rows, else 'test'."""
    cols = list(columns) if columns is not None else df.columns
    return df.withColumn("part", F.when(split_unit(cols, seed) < share, F.lit("train")).otherwise(F.lit("test")))


def category_indexes(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Frequency index of every distinct non-null value of each categorical.

    Index 0 is the most frequent value, ties by value in binary order; one
    extra row per column (category null, frequency 0) holds the index of the
    slot for unseen and null values. Counting is one partially aggregated
    pass over all six columns at once.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in columns])
    long = df.select(F.explode(pairs).alias("kv")).select("kv.*").filter(F.col("category").isNotNull())
    counts = long.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("frequency"))
    order = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("category"))
    indexed = counts.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))
    slots = counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("category_index")).select(
        "column_name",
        F.lit(None).cast("string").alias("category"),
        F.lit(0).cast("bigint").alias("frequency"),
        "category_index",
    )
    return indexed.unionByName(slots)


def with_training_features(rows: DataFrame, risk_threshold: float = 0.75) -> DataFrame:
    """Labelled rows plus avg_amount_10m and risky_count_10m over the whole table,
    by User_ID as stored and Timestamp read as yyyy-MM-dd HH:mm:ss."""
    return rolling_features(
        rows,
        user="User_ID",
        event_second=F.unix_seconds(parse_training_time(F.col("Timestamp"))),
        amount="Transaction_Amount",
        risk="Risk_Score",
        risk_threshold=risk_threshold,
    )


def drop_identifiers(df: DataFrame) -> DataFrame:
    """Drop the two ids and the two time columns before training."""
    return df.drop("Transaction_ID", "User_ID", "Timestamp", "event_time")


def complete_rows(df: DataFrame, numeric: Sequence[str], label: str | None = LABEL_COLUMN) -> DataFrame:
    """Rows with every numeric feature (and the label, when given) present."""
    cond = F.lit(True)
    for c in list(numeric) + ([label] if label else []):
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def feature_pipeline(numeric: Sequence[str], categorical: Sequence[str] = CATEGORICAL_COLUMNS) -> list:
    """Indexers, encoders and assembler that turn payments into `features`."""
    idx = [f"{c}_idx" for c in categorical]
    vec = [f"{c}_vec" for c in categorical]
    return [
        StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep", stringOrderType="frequencyDesc"),
        # The indexer already maps unseen and null values to index k, its
        # extra bucket; dropping the encoder's last slot turns that bucket
        # into all zeros, leaving one slot per category seen in fitting.
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=list(numeric) + vec, outputCol="features", handleInvalid="error"),
    ]


def classifier(max_iter: int = MAX_ITER, tol: float = 1e-6) -> LogisticRegression:
    """Unpenalised logistic regression on Fraud_Label with an intercept."""
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        tol=tol,
        fitIntercept=True,
        standardization=True,
    )


def with_label(df: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def fit(train: DataFrame, numeric: Sequence[str], max_iter: int = MAX_ITER, tol: float = 1e-6) -> PipelineModel:
    """Fit indexers, encoders and the classifier on the training rows only."""
    pipeline = Pipeline(stages=feature_pipeline(numeric) + [classifier(max_iter, tol)])
    return pipeline.fit(with_label(train))


def fraud_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add fraud_score, the model's probability of label 1, and prediction.

    The probability vector is read with vector_to_array on the JVM side,
    keeping the projection inside generated code.
    """
    scored = model.transform(df)
    return scored.withColumn("fraud_score", vector_to_array(F.col("probability"))[1])


def logistic_score(df: DataFrame, intercept: float, weights: dict[str, float]) -> DataFrame:
    """fraud_score = 1 / (1 + e^-z), z = intercept + sum(weight * column).

    Applies a logistic model given by its coefficients as one generated
    projection, for models fitted elsewhere or fixed by hand.
    """
    z = F.lit(float(intercept))
    for column, w in weights.items():
        z = z + F.lit(float(w)) * F.col(column)
    return df.withColumn("fraud_score", F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))


def flag_fraud(df: DataFrame, threshold: float = 0.6) -> DataFrame:
    """fraud_flag = 1 when fraud_score is strictly above the threshold."""
    return df.withColumn("fraud_flag", F.when(F.col("fraud_score") > threshold, 1).otherwise(0).cast("int"))


def flagged_only(df: DataFrame) -> DataFrame:
    """Flagged payments, as the review listing shows them."""
    return df.filter(F.col("fraud_flag") == 1)


def save_model(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, replacing any previous model at `path`."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def numeric_features(preset: str) -> tuple[str, ...]:
    return NUMERIC_FEATURES[preset]
