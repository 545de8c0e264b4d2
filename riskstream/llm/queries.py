"""Jobs over a folder of corpus tables: documents, labels, embeddings, pages."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.jaccard import similar_groups
from riskstream.llm.lexical_search import search
from riskstream.llm.lines import LineIndex
from riskstream.llm.main_text import extract_main_text
from riskstream.llm.mixing import mixing_rates
from riskstream.llm.near_vectors import near_duplicate_vectors
from riskstream.llm.neighbours import nearest_neighbours
from riskstream.llm.packing import pack_documents
from riskstream.llm.quality import quality_scores
from riskstream.llm.token_counts import token_counts
from riskstream.llm.toxicity import toxicity_scores
from riskstream.sources.tables import Scratch, read_table, shared_dir

#: Shares of all tokens that the training mix should have by language.
LANGUAGE_TARGETS = {"en": 0.50, "fr": 0.18, "de": 0.18, "es": 0.14}
CUT = 0.7  # score from which a label is predicted
CONTEXT = 1024  # tokens that a training context holds


def token_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    held_out = _fold(3) == 1
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return _judged(toxicity_scores(read_table(spark, data_dir, "documents"), labels.where(~held_out)), held_out)


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document for the wanted mix of languages."""
    docs = read_table(spark, data_dir, "documents")
    return mixing_rates(spark, docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_TARGETS)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest vectors of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing lines that documents share leaves of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    index = LineIndex(spark, shared_dir(spark, "lines"))
    index.add(docs)
    cleaned = index.clean(docs, Scratch(spark, "shared-lines"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    return similar_groups(spark, read_table(spark, data_dir, "documents"), width=3, percent=90)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out."""
    held_out = _fold(4) == 2
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    return _judged(quality_scores(read_table(spark, data_dir, "documents"), labels.where(~held_out)), held_out)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings and the one to keep of each."""
    return near_duplicate_vectors(spark, read_table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, packed from all documents."""
    return pack_documents(spark, read_table(spark, data_dir, "documents"), token_file())


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context."""
    counts = token_counts(read_table(spark, data_dir, "documents"), token_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that best match the words of each benchmark item."""
    return search(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=20)
