"""Embedding columns as matrices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(value) > 0) & finite & F.exists(value, lambda x: x != 0), F.lit(False))


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, embedding array<double>) of the rows that can be compared:
    usable vectors of the length that most of them have."""
    rows = rows.where(F.col("vec_id").isNotNull() & usable()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length["n"] if length else 0))


def matrix(column) -> np.ndarray:
    """An Arrow list column, or a pandas one, of equally long vectors."""
    if hasattr(column, "flatten"):
        flat = column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False)
        return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))
    return np.stack(column.to_numpy()).astype(float) if len(column) else np.zeros((0, 1))


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; first by their largest component, so that
    neither very large nor very small ones overflow."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)
