"""Training, evaluation and batch scoring jobs over the labelled history."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskstream.config import CATEGORICAL_COLUMNS, LABEL_COLUMN, NUMERIC_FEATURES
from riskstream.functions.timeparse import parse_training_time
from riskstream.operators import evaluation as E
from riskstream.operators import messages as M
from riskstream.operators import model as ML
from riskstream.operators import scored as S
from riskstream.operators.drift import input_drift
from riskstream.operators.features import rolling_features_known
from riskstream.plans.messages import history_features
from riskstream.sources.tables import materialize, read_table, shared_dir, write_partitioned


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 assignment of every labelled row."""
    rows = read_table(spark, data_dir, "training_rows")
    return ML.assign_split(rows).select("Transaction_ID", "part")


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indexes of the six categorical fields over all rows."""
    return ML.category_indexes(read_table(spark, data_dir, "training_rows"))


def _prepared(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    return prepare(read_table(spark, data_dir, "training_rows"), preset)


def prepare(rows: DataFrame, preset: str) -> DataFrame:
    """Add the ten-minute features when the feature set uses them."""
    if "avg_amount_10m" in NUMERIC_FEATURES[preset]:
        rows = ML.with_training_features(rows)
    return rows


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input of each labelled payment: numerics then one-hot blocks,
    with categories indexed over the whole table."""
    numeric = NUMERIC_FEATURES["full"]
    table = read_table(spark, data_dir, "training_rows")
    rows = ML.complete_rows(prepare(table, "full"), numeric, label=None)
    stages = ML.feature_pipeline(numeric)
    # Categories are indexed over every stored row, as category_indexes counts them.
    indexer = stages[0].fit(table)
    indexed = indexer.transform(rows)
    assembled = stages[2].transform(stages[1].fit(indexed).transform(indexed))
    return assembled.select("Transaction_ID", LABEL_COLUMN, vector_to_array("features").alias("features"))


def fit_logistic_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted fraud probability of every labelled feature vector (fit on all of them)."""
    numeric = NUMERIC_FEATURES["full"]
    rows = materialize(spark, ML.complete_rows(_prepared(spark, data_dir, "full"), numeric), "labelled_features")
    model = ML.fit(rows, numeric, max_iter=500, tol=1e-12)
    return ML.fraud_score(model, ML.with_label(rows)).select(
        "Transaction_ID", LABEL_COLUMN, F.col("fraud_score").alias("probability")
    )


def split_and_fit(
    spark: SparkSession, data_dir: str, preset: str = "full"
) -> tuple[DataFrame, DataFrame, PipelineModel, DataFrame]:
    """Features, set-aside rules, keyed 80/20 split and a fitted model.

    Returns (train, test, model, parts); `parts` is the cached split table
    behind train and test, to unpersist when done.
    """
    return split_rows_and_fit(read_table(spark, data_dir, "training_rows"), preset)


def split_rows_and_fit(raw: DataFrame, preset: str = "full") -> tuple[DataFrame, DataFrame, PipelineModel, DataFrame]:
    """split_and_fit over a labelled payments frame."""
    numeric = NUMERIC_FEATURES[preset]
    rows = ML.complete_rows(prepare(raw, preset), numeric)
    split_cols = ["Transaction_ID", "User_ID", "Timestamp", "Transaction_Amount", *CATEGORICAL_COLUMNS, LABEL_COLUMN]
    # The split rows feed the indexer pass, the optimizer's iterations and
    # the evaluation, so the feature work above runs once and is kept.
    parts = ML.assign_split(rows, columns=split_cols).persist()
    train = parts.filter(F.col("part") == "train")
    test = parts.filter(F.col("part") == "test")
    return train, test, ML.fit(train, numeric), parts


def train_fraud_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None, preset: str = "full", verbose: bool = True
) -> DataFrame:
    """Train on the labelled history, report hold-out quality, save the model.

    Returns one row: train_rows, test_rows, auc, weighted_precision and
    weighted_recall on the test part.
    """
    path = model_path or shared_dir(spark, "models", f"fraud_{preset}")
    return fit_and_report(spark, read_table(spark, data_dir, "training_rows"), path, preset, verbose)


def report(spark: SparkSession, train: DataFrame, test: DataFrame, model: PipelineModel, verbose: bool = False) -> DataFrame:
    """One-row hold-out report: sizes, AUC and weighted precision/recall."""
    scored = E.with_prediction(ML.fraud_score(model, ML.with_label(test))).persist()
    cm = E.confusion_matrix(scored)
    auc = E.roc_auc_exact(scored).first()["auc"]
    pr = E.weighted_precision_recall(scored).first()
    row = (train.count(), test.count(), auc, pr["weighted_precision"], pr["weighted_recall"])
    if verbose:
        cm.orderBy(LABEL_COLUMN, "prediction").show()
        print(f"AUC = {auc}\nWeighted precision = {row[3]}\nWeighted recall = {row[4]}")
    scored.unpersist()
    return spark.createDataFrame(
        [row],
        "train_rows bigint, test_rows bigint, auc double, weighted_precision double, weighted_recall double",
    )


def fit_and_report(
    spark: SparkSession, raw: DataFrame, model_path: str, preset: str = "full", verbose: bool = False
) -> DataFrame:
    """Train on a labelled payments frame, save the model, return the report row."""
    train, test, model, parts = split_rows_and_fit(raw, preset)
    ML.save_model(model, model_path)
    out = report(spark, train, test, model, verbose)
    parts.unpersist()
    return out


def alert_threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds and false alarms of each alert threshold on hold-out payments."""
    _, test, model, parts = split_and_fit(spark, data_dir)
    scored = ML.fraud_score(model, test).select(LABEL_COLUMN, "fraud_score")
    out = E.threshold_tradeoff(materialize(spark, scored, "holdout-scores"))
    parts.unpersist()
    return out


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input of the live payments has moved from the
    labelled ones, with features as the scoring job computes them."""
    # The features read the decoded records twice.
    decoded = materialize(spark, M.decode_records(read_table(spark, data_dir, "txn_messages")), "decoded")
    live = history_features(decoded.withColumn("batch_start", S.micro_batch_start(F.col("arrival_ts"))), scope=("batch_start",))
    labelled = ML.with_training_features(read_table(spark, data_dir, "training_rows"))
    sides = [rows.withColumn("avg_amount_10m", F.round("avg_amount_10m", 6)) for rows in (labelled, live)]
    return input_drift(spark, *sides, NUMERIC_FEATURES["full"], CATEGORICAL_COLUMNS)


def late_rows_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scorable payment scored under both policies for late rows: kept, or
    dropped behind a ten-minute watermark; with the dropped of its micro-batch.

    Features are those known when a payment's micro-batch was scored. A dropped
    payment has none and counts in nobody else's.
    """
    _, _, model, parts = split_and_fit(spark, data_dir)
    parts.unpersist()
    key = list(M.RECORD_KEY)
    decoded = M.decode_records(read_table(spark, data_dir, "txn_messages")).filter("is_json")
    decoded = materialize(spark, decoded.withColumn("batch_start", S.micro_batch_start(F.col("arrival_ts"))), "decoded")
    late = M.late_rows(decoded).select(*key, F.lit(True).alias("late"))
    rows = materialize(spark, decoded.join(late, key, "left").fillna(False, ["late"]), "with-late")

    def scored(part: DataFrame, policy: str) -> DataFrame:
        features = rolling_features_known(
            part, "batch_start", "User_ID", F.unix_seconds("event_time"), "Transaction_Amount", "Risk_Score"
        )
        names = {"avg_amount_10m": f"avg_{policy}", "risky_count_10m": f"risky_{policy}", "fraud_score": f"score_{policy}"}
        return ML.fraud_score(model, M.scorable(features)).select(*key, "batch_start", "late", *(F.col(a).alias(b) for a, b in names.items()))

    keep = scored(rows, "keep")
    drop = scored(rows.filter(~F.col("late")), "drop").drop("batch_start", "late")
    dropped = F.count_if("late").over(Window.partitionBy("batch_start"))  # five seconds of arrivals
    return keep.join(drop, key, "left").select(
        "msg_offset", "topic_partition", "batch_start", "late", "avg_keep", "risky_keep", "score_keep",
        "avg_drop", "risky_drop", "score_drop", dropped.alias("dropped"),
    )


def choose_fraud_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None, cutoff: str = "2026-02-17 00:00:00"
) -> DataFrame:
    """Train on each feature set, compare on the payments from `cutoff` on and
    save the model of the highest AUC, of equal ones the smallest set."""
    rows = prepare(read_table(spark, data_dir, "training_rows"), "full")
    rows = rows.withColumn("event_time", parse_training_time(F.col("Timestamp")))
    needed = [name for name in NUMERIC_FEATURES["full"] if name in rows.columns]
    rows = materialize(spark, ML.complete_rows(rows, [*needed, "event_time"]), "labelled-features")
    is_test = F.col("event_time") >= F.lit(f"{cutoff}Z").cast("timestamp")
    train, test = rows.filter(~is_test), rows.filter(is_test)
    found = []
    for name in ("base", "saved", "full"):
        model = ML.fit(train, NUMERIC_FEATURES[name])
        print(f"Feature set {name}:")
        found.append((name, model, report(spark, train, test, model, verbose=True).first()))
    best = max(found, key=lambda x: -1.0 if x[2]["auc"] is None else x[2]["auc"])
    ML.save_model(best[1], model_path or shared_dir(spark, "models", "fraud"))
    return spark.createDataFrame(
        [(name, *figures, name == best[0]) for name, _, figures in found],
        "feature_set string, train_rows long, test_rows long, auc double, weighted_precision double, weighted_recall double, selected boolean",
    )


def saved_model_scores(spark: SparkSession, data_dir: str, model_path: str | None = None, flag_threshold: float = 0.6) -> DataFrame:
    """Stored payments scored without ten-minute features, by the model at
    `model_path` or by one that is trained and saved now.

    Fields that the payments table lacks come from the first payment_details
    row of the transaction id. Payments without one, or lacking a numeric
    feature, are left out.
    """
    if model_path is None:
        model_path = shared_dir(spark, "models", "fraud_saved")
        _, _, model, parts = split_and_fit(spark, data_dir, "saved")
        ML.save_model(model, model_path)
        parts.unpersist()
    details = read_table(spark, data_dir, "payment_details")
    fields = F.struct("card_type", "card_age", "transaction_distance", "authentication_method", "is_weekend")
    details = details.groupBy("transaction_id").agg(F.min_by(fields, "detail_id").alias("d")).select("transaction_id", "d.*")
    rows = read_table(spark, data_dir, "txn_store").drop("fraud_score", "fraud_flag").join(details, "transaction_id")
    names = {name.lower(): name for name in (*NUMERIC_FEATURES["saved"], *CATEGORICAL_COLUMNS)}
    rows = ML.complete_rows(rows.withColumnsRenamed(names), NUMERIC_FEATURES["saved"], label=None)
    scored = ML.flag_fraud(ML.fraud_score(ML.load_model(model_path), rows), flag_threshold)
    return scored.select("id", "transaction_id", "event_time", "fraud_score", "fraud_flag")


def train_fraud_model_base(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The second training script: no risk score and no ten-minute features."""
    return train_fraud_model(spark, data_dir, model_path, preset="base")


def model_roundtrip_scores(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Scores of the hold-out rows before saving and after reloading the model."""
    _, test, model, parts = split_and_fit(spark, data_dir)
    test = materialize(spark, test, "holdout")
    parts.unpersist()
    path = model_path or shared_dir(spark, "models", "roundtrip")
    ML.save_model(model, path)
    loaded = ML.load_model(path)
    # Both models score the same rows of one plan: the loaded model is applied
    # to the output of the fitted one, so rows are paired without a join.
    before = ML.fraud_score(model, test).select(*test.columns, F.col("fraud_score").alias("score_before"))
    after = ML.fraud_score(loaded, before)
    return after.select("Transaction_ID", LABEL_COLUMN, "score_before", F.col("fraud_score").alias("score_after"))


def backfill_scores(
    spark: SparkSession,
    data_dir: str,
    model: PipelineModel | None = None,
    output: str | None = None,
    risk_threshold: float = 0.75,
    flag_threshold: float = 0.6,
) -> DataFrame:
    """Rescore every scorable raw payment with full-history ten-minute features.

    Scored rows are written to a table partitioned by event date and read
    back from it, which also cuts the lineage of the result.
    """
    if model is None:
        _, _, model, parts = split_and_fit(spark, data_dir)
        parts.unpersist()
    decoded = M.decode_records(read_table(spark, data_dir, "txn_messages"))
    # Records that can't be scored still count in their user's features.
    feats = M.scorable(history_features(decoded, risk_threshold))
    scored = ML.flag_fraud(ML.fraud_score(model, feats), flag_threshold).select(
        "msg_offset",
        "topic_partition",
        F.col("Transaction_ID").alias("transaction_id"),
        F.col("User_ID").alias("user_id"),
        F.col("Transaction_Amount").alias("transaction_amount"),
        "event_time",
        "avg_amount_10m",
        "risky_count_10m",
        "fraud_score",
        "fraud_flag",
    )
    path = output or shared_dir(spark, "backfill")
    write_partitioned(scored.withColumn("event_date", F.to_date("event_time")), path, ("event_date",))
    return spark.read.parquet(path).drop("event_date")
