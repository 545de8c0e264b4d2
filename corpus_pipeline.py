"""From raw documents to packed training sequences.

Stages take the documents that the stage before has kept, and all but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.jaccard import similar_groups
from riskstream.llm.lines import LineIndex
from riskstream.llm.mixing import mixing_rates
from riskstream.llm.packing import pack_documents
from riskstream.llm.queries import CUT, LANGUAGE_TARGETS, token_file
from riskstream.llm.toxicity import toxicity_scores
from riskstream.sources.tables import Scratch, read_table, shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that read as toxic, learning from all labels."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    toxic = toxicity_scores(docs, labels).where(F.col("score") >= CUT).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep a line that three or more documents share only in one of them. A
    document that had text and loses all of it goes."""
    index = LineIndex(spark, shared_dir(spark, "lines"))
    index.add(docs)
    cleaned = index.clean(docs, Scratch(spark, "shared-lines"))
    cleaned = cleaned.where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most runs of five words."""
    copies = similar_groups(spark, docs, width=5, percent=80).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of languages that are below their share of the tokens;
    every document stays at least once."""
    rates = mixing_rates(spark, docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_TARGETS)
    more = rates.where("copies > 1").select("doc_id", "copies")
    uses = F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))
    return docs.join(more, "doc_id", "left").withColumn("copies", uses).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(spark, docs, token_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("shared lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("language mix", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the
    shared folder and read again, so that no stage is computed twice."""
    docs, scratch = read_table(spark, data_dir, "documents"), Scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
