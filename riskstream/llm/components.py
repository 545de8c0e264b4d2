"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.sources.tables import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component) for every id in `links` (a long, b long); the component
    is the smallest id reachable. Repeated and reversed links are allowed.

    Each pass gives an id the smallest label among its neighbours and then the
    label of that label, so distances about halve from pass to pass. Labels
    are written between passes; a task holds rows, never a whole component.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = scratch.write(both.where("a <> b").distinct(), "links")
    labels = scratch.write(
        links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m")).select("id", F.least("id", "m").alias("component")),
        "labels",
    )
    total = None
    while True:
        state = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if state == total:
            return labels
        total = state
        near = (
            links.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy("a").agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, labels.id == near.a).select("id", F.least("component", "near").alias("component"))
        lower = scratch.write(lower, "lower")
        root = lower.select(F.col("id").alias("component"), F.col("component").alias("root"))
        after = scratch.write(
            lower.join(root, "component", "left").select("id", F.coalesce("root", "component").alias("component")), "next"
        )
        scratch.drop("labels", "lower")
        scratch.rename("next", "labels")
        labels = after
