"""Toxicity of documents, scored clause by clause with a pattern grammar.

Words are put into classes (insult, violence, target, speaker, negation,
report). Composed transducers read each clause that holds an insult or a word
of violence and say what it is: a plain insult, one aimed at somebody, a
denied or a reported one, or a threat. Labelled documents add insults to the
given ones, weigh them, and weigh the kinds of clauses.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.hashing import word_hashes
from riskstream.llm.transducers import Transducer, compose

# Word classes in English, French, German and Spanish.
INSULTS = """idiot moron stupid scum trash worthless pathetic loser clown disgusting imbecile vermin filth
    connard abruti crétin ordure idiotin trottel abschaum widerlich arschloch imbécil basura escoria estúpido""".split()
VIOLENCE = "kill murder shoot stab strangle tuer tuerai égorger umbringen erschießen töten matar mataré".split()
CLASSES = {
    "target": "you your he she they them him her these those tu vous toi du ihr dich euch tú usted ustedes".split(),
    "speaker": "i we je nous ich wir yo nosotros".split(),
    "negation": "not never no isn't aren't pas jamais nicht kein keine nie nunca".split(),
    "report": "said says called wrote claims dit écrit sagte schrieb dijo escribió".split(),
}
KINDS = ["insult", "aimed", "denied", "reported", "threat"]
PRIOR = np.array([-4.0, 5.0, 5.0, 2.0, 2.0, 5.0])  # intercept, then KINDS
_SYMBOLS = [*CLASSES, *KINDS, "violence", "word"]

_NEGATION = Transducer(
    {(s, "negation"): (3, "=") for s in range(4)}
    | {(s, "*"): (max(0, s - 1), "=") for s in range(4)}
    | {(s, "insult"): (s - 1, "denied") for s in (1, 2, 3)}
    | {(s, "violence"): (s - 1, "word") for s in (1, 2, 3)}
)
_REPORT = Transducer({(0, "report"): (1, "="), (1, "insult"): (1, "reported"), (1, "violence"): (1, "word")})
_TARGET = Transducer(
    {(s, "target"): (4, "=") for s in range(5)}
    | {(s, "*"): (max(0, s - 1), "=") for s in range(5)}
    | {(s, "insult"): (s - 1, "aimed") for s in (1, 2, 3, 4)}
)
_THREAT = Transducer({(0, "speaker"): (1, "="), (1, "violence"): (2, "word"), (2, "target"): (0, "threat")})
GRAMMAR = reduce(lambda a, b: compose(a, b, _SYMBOLS), (_NEGATION, _REPORT, _TARGET, _THREAT))

_WORD = re.compile(r"[^\W\d_]+(?:'t)?")
_CLAUSE = re.compile(r"[^.!?;\n]+")
_CLASS_OF = {word: kind for kind, words in CLASSES.items() for word in words}
PREFIXES = (4, 5, 6, 7)  # lengths of word beginnings that may mark an insult


def _automaton(lexicon: dict[str, float]) -> ahocorasick.Automaton:
    """Finds lexicon entries in text; "abc*" stands for words beginning so."""
    machine = ahocorasick.Automaton()
    for word in VIOLENCE:
        machine.add_word(word, (word, False, 0.0))
    for entry, weight in lexicon.items():
        machine.add_word(entry.rstrip("*"), (entry.rstrip("*"), entry[-1] == "*", weight))
    machine.make_automaton()
    return machine


def clause_kinds(text: str, machine: ahocorasick.Automaton) -> np.ndarray:
    """Summed word weights for each of KINDS over all clauses of a text."""
    text, found, total = text.lower(), {}, np.zeros(len(KINDS))
    for end, (word, begins, weight) in machine.iter(text):
        start = end + 1 - len(word)
        if (start and text[start - 1].isalpha()) or (not begins and text[end + 1 : end + 2].isalpha()):
            continue
        found[start] = max(found.get(start, 0.0), weight)
    if not found:
        return total
    hits = sorted(found)
    k = 0
    for clause in _CLAUSE.finditer(text):
        if k == len(hits):
            break
        if hits[k] >= clause.end():
            continue
        words = list(_WORD.finditer(text, *clause.span()))
        weights = [found.get(w.start()) for w in words]
        symbols = [
            _CLASS_OF.get(w[0], "word") if x is None else "insult" if x else "violence" for w, x in zip(words, weights, strict=True)
        ]
        for kind, x in zip(GRAMMAR.run(symbols), weights, strict=True):
            if kind in KINDS:
                total[KINDS.index(kind)] += x or 1.0
        while k < len(hits) and hits[k] < clause.end():
            k += 1
    return total


def _terms(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return {w for w in words if len(w) > 3} | {f"{w[:n]}*" for w in words for n in PREFIXES if len(w) > n}


def _family(texts: pd.Series) -> np.ndarray:
    """A number that copies of a text mostly share: its smallest word hash."""
    hashes, counts = word_hashes([t.encode() for t in texts])
    starts = np.cumsum(counts) - counts
    return np.array([hashes[s : s + n].min() if n else 0 for s, n in zip(starts, counts, strict=True)], np.uint64).view(np.int64)


def learn_lexicon(labelled: DataFrame, support: int = 3, ratio: float = 15.0, most: int = 20_000) -> dict[str, float]:
    """Insults with weights: the given ones, and words or word beginnings that
    are `ratio` times as frequent in toxic documents (text string, toxic int).

    Copies of one document count once, so that its other words aren't learned.
    At most `most` entries are weighed.
    """

    def toxic_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(t, f) for text, f in zip(frame["text"], _family(frame["text"]), strict=True) for t in _terms(text)]
            yield pd.DataFrame(rows, columns=["term", "family"])

    toxic, clean = labelled.where("toxic = 1").select("text"), labelled.where("toxic = 0").select("text")
    often = (
        toxic.mapInPandas(toxic_terms, "term string, family long").distinct()
        .groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") >= support)
        .orderBy(F.desc("n"), "term").limit(most).toPandas()
    )
    wanted = set(often["term"])

    def clean_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            terms = pd.Series([t for text in frame["text"] for t in wanted & _terms(text)], dtype="object")
            counts = terms.value_counts()
            yield pd.DataFrame({"term": counts.index.astype(object), "n": counts.to_numpy()})

    seen = clean.mapInPandas(clean_terms, "term string, n long").groupBy("term").agg(F.sum("n").alias("clean")).toPandas()
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    table = often.merge(seen, on="term", how="left").fillna({"clean": 0})
    odds = np.log((table["n"] + 0.5) / (totals.get(1, 0) + 1)) - np.log((table["clean"] + 0.5) / (totals.get(0, 0) + 1))
    learned = {t: float(w) for t, w in zip(table["term"], odds, strict=True) if w >= math.log(ratio)}
    return dict.fromkeys(INSULTS, 4.0) | learned


def _features(kinds: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(kinds), 1)), np.log1p(kinds)])


def fit_weights(kinds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic weights of the kinds of clauses, held near PRIOR where the
    labelled documents say little (Newton steps)."""
    x, weights = _features(kinds), PRIOR.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (toxic - p) - 0.5 * (weights - PRIOR)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(weights)), gradient)
        weights = weights + np.clip(step, -2, 2)
    return weights


def _kinds(docs: DataFrame, lexicon: dict[str, float], columns: str) -> DataFrame:
    names = [c.split()[0] for c in columns.split(", ")]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = _automaton(lexicon)
        for frame in frames:
            out = frame[names].copy()
            out["kinds"] = [clause_kinds(text or "", machine).tolist() for text in frame["text"]]
            yield out

    return docs.select(*names, "text").mapInPandas(read, f"{columns}, kinds array<double>")


def toxicity_scores(docs: DataFrame, labelled: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """(doc_id, score) for documents (doc_id long, text string).

    `labelled` is (doc_id, toxic 0 or 1) for the documents to learn from; rows
    with a null are left out, an id labelled both ways counts as 1, and of more than `most_labelled` documents that
    many are taken by a hash of doc_id. The score is the probability of label
    1; a null text counts as empty. No other column is read.
    """
    rows = labelled.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = rows.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    learn = docs.join(F.broadcast(rows), "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic").persist()
    lexicon = learn_lexicon(learn)
    known = _kinds(learn, lexicon, "doc_id long, toxic int").toPandas()
    learn.unpersist()
    weights = PRIOR
    if len(known):
        weights = fit_weights(np.stack(known["kinds"]), known["toxic"].to_numpy(float))
    terms = F.transform("kinds", F.log1p)
    total = sum((terms[k] * float(w) for k, w in enumerate(weights[1:])), F.lit(float(weights[0])))
    return _kinds(docs, lexicon, "doc_id long").select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
