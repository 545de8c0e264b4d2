"""Train the fraud classifier from a labelled payments table and save it.

Reads the table with its fixed schema (Parquet, or a header CSV), adds the
ten-minute features over the whole table before splitting, sets aside rows
without a label or a numeric feature, splits 80/20 with seed 42, fits the
pipeline, prints the confusion matrix and the hold-out AUC and weighted
precision/recall, and saves the model (overwriting).
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskstream.config import NUMERIC_FEATURES
from riskstream.plans.training import fit_and_report
from riskstream.sources.tables import TRAINING_SCHEMA, read_training_csv


def load(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return read_training_csv(spark, path, TRAINING_SCHEMA)
    return spark.read.schema(TRAINING_SCHEMA).parquet(path)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--input", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--features", choices=sorted(NUMERIC_FEATURES), default="full")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("riskstream-train").config("spark.ui.enabled", "false").getOrCreate()
    fit_and_report(spark, load(spark, a.input), a.model, a.features, verbose=True).show()


if __name__ == "__main__":
    main()
