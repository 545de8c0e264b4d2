"""Mixing documents so that domains reach target shares of the tokens.

A classifier learned from a labelled table gives each document a probability
for every domain, so a document of mixed content counts towards several. Rates
per document are then fitted by projected gradient steps on the squared gap
between expected and wanted tokens of each domain. Everything is a DataFrame
expression; the driver sees one sum per domain and step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.sources.tables import Scratch

VOCABULARY = 500  # words that tell domains apart, by frequency
EVIDENCE = 25  # a document counts for no more than so many known words


def _words(text: str = "text") -> Column:
    """Words between blanks and line ends, and at least one empty string."""
    blanks = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("\n"), F.lit(" "))
    return F.split(F.concat(blanks, F.lit(" ")), " ")


def _word_weights(docs: DataFrame, labelled: DataFrame, domains: list[str], most_labelled: int) -> DataFrame:
    """(word, w0, w1, ...): log probability of frequent words in each domain.
    The empty string, which every document has, weighs nothing."""
    rows = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    words = docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("domain", F.explode(_words()).alias("word"))
    counts = (
        words.where("word <> ''").groupBy("word", "domain").count()
        .groupBy("word").pivot("domain", domains).agg(F.sum("count")).fillna(0)
        .toDF("word", *(f"c{k}" for k in range(len(domains))))
    )
    frequent = counts.orderBy(F.desc(sum((F.col(f"c{k}") for k in range(len(domains))), F.lit(0))), "word").limit(VOCABULARY)
    totals = frequent.agg(*(F.sum(f"c{k}").alias(f"t{k}") for k in range(len(domains))))
    weights = frequent.join(F.broadcast(totals)).select(
        "word", *(F.log((F.col(f"c{k}") + 1) / (F.coalesce(f"t{k}", F.lit(0)) + VOCABULARY)).alias(f"w{k}") for k in range(len(domains)))
    )
    return weights.union(docs.sparkSession.range(1).select(F.lit(""), *(F.lit(0.0) for _ in domains)))


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], scratch: Scratch, most_labelled: int = 5_000) -> DataFrame:
    """(doc_id, tokens, p): number of words, and the probability of each of
    `domains`, in that order. Documents without a known word are undecided."""
    weights = scratch.write(_word_weights(docs, labelled, domains, most_labelled), "weights")
    k = range(len(domains))
    words = docs.select("doc_id", F.explode(_words()).alias("word"))
    filled = F.col("word") != ""
    sums = words.join(F.broadcast(weights), "word", "left").groupBy("doc_id").agg(
        F.count(F.when(filled, 1)).alias("tokens"), F.count(F.when(filled, F.col("w0"))).alias("known"), *(F.sum(f"w{i}").alias(f"s{i}") for i in k)
    )
    share = F.least(F.col("known"), F.lit(EVIDENCE)) / F.greatest(F.col("known"), F.lit(1))
    scores = [F.col(f"s{i}") * share for i in k]
    top = F.greatest(*scores, F.lit(-1e300))
    odds = F.array(*(F.exp(s - top) for s in scores))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    return sums.select("doc_id", "tokens", odds.alias("odds")).select("doc_id", "tokens", F.transform("odds", lambda x: x / total).alias("p"))


def fit_rates(
    posteriors: DataFrame, targets: list[float], least_rate: float = 1.0, tolerance: float = 0.002, most_steps: int = 40
) -> Column:
    """Rate of each document as an expression over `p`, so that the expected
    tokens of the domains come close to shares `targets`.

    Rates start at 1 and never fall below `least_rate` (0 allows leaving
    documents out). The total is the smallest that reaches all targets without
    lowering any domain. Domains without tokens are left out of the targets.
    """
    k = range(len(targets))

    def totals(rate: Column) -> list[float]:
        row = posteriors.agg(*(F.sum(F.col("tokens") * rate * F.col("p")[i]) for i in k)).first()
        return [x or 0.0 for x in row]

    rate = F.lit(1.0)
    start = now = totals(rate)
    used = [i for i in k if start[i] > 0 and targets[i] > 0]
    if not used:
        return rate
    budget = max(start[i] / targets[i] for i in used)
    wanted = [budget * targets[i] if i in used else start[i] for i in k]
    for _ in range(most_steps):
        if all(abs(now[i] - wanted[i]) <= tolerance * wanted[i] for i in used):
            break
        # The gradient over each domain's tokens, which makes a unit step safe.
        step = [(now[i] - wanted[i]) / start[i] if start[i] else 0.0 for i in k]
        rate = F.greatest(F.lit(float(least_rate)), rate - sum((F.col("p")[i] * step[i] for i in k), F.lit(0.0)))
        now = totals(rate)
    return rate


def mixing_rates(
    spark: SparkSession, docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least_rate: float = 1.0
) -> DataFrame:
    """(doc_id, tokens, posteriors, rate, copies) for documents (doc_id long,
    text string), given (doc_id, domain string) for some of them.

    `targets` maps domains to shares of all tokens. `posteriors` maps domains to
    probabilities. `copies` is the rate as a whole number of uses: its fraction
    is the chance, fixed by a hash of doc_id, of one more. Null and empty texts
    have no tokens. doc_id must be unique; other columns are ignored.
    """
    scratch = Scratch(spark, "mixing")
    domains = sorted(targets)
    posteriors = scratch.write(domain_posteriors(docs.select("doc_id", "text"), labelled, domains, scratch), "posteriors")
    share = sum(targets.values())
    rate = fit_rates(posteriors, [targets[d] / share for d in domains], least_rate)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    names = F.array(*(F.lit(d) for d in domains))
    return posteriors.withColumn("rate", rate).select(
        "doc_id", "tokens", F.map_from_arrays(names, "p").alias("posteriors"), "rate",
        (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int").alias("copies"),
    )
