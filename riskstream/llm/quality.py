"""Text quality by the vote of the most similar labelled documents.

A document is a bag of terms that say how it is written, in any language:
short runs of character classes, and words that repeat. Labelled documents
span a latent space of those terms; every document is compared with all of
them there, and the labels of the nearest are weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.hashing import word_hashes

_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!?", "|/\\<>{}[]"]
_CLASS = np.full(256, len(_GROUPS), np.int64)  # any other sign
for _k, _signs in enumerate(_GROUPS):
    _CLASS[[ord(c) for c in _signs]] = _k
_CLASS[128:] = 0  # letters beyond ASCII
_N = len(_GROUPS) + 1
SHAPES = _N**3
TERMS = SHAPES + 4  # and: word same as the last, other word; word met before, new word
_CHUNK = 400


def term_shares(texts: list[bytes]) -> np.ndarray:
    """Square roots of the shares of each term, one row for each text. Runs of
    character classes and words are shares of their own; no term: zeros."""
    rows = np.zeros((len(texts), TERMS))
    for i, text in enumerate(texts):
        if len(text) > 2:
            c = _CLASS[np.frombuffer(text, np.uint8)]
            rows[i, :SHAPES] = np.bincount((c[:-2] * _N + c[1:-1]) * _N + c[2:], minlength=SHAPES) / (len(text) - 2)
    hashes, counts = word_hashes(texts)
    end = 0
    for i, n in enumerate(counts.tolist()):
        own = hashes[end : end + n]
        end += n
        if n > 1:
            same, new = np.count_nonzero(own[1:] == own[:-1]), len(np.unique(own))
            rows[i, SHAPES:] = np.array([same, n - 1 - same, n - new, new]) / n
    return np.sqrt(rows)


@dataclass(frozen=True)
class LatentVoters:
    """Labelled documents as unit vectors in the latent space."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, shares: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int) -> LatentVoters:
        centre = shares.mean(0)
        values, axes = np.linalg.eigh((shares - centre).T @ (shares - centre))
        axes = axes[:, np.argsort(-values)[:dimensions]]
        return cls(centre, axes, _unit((shares - centre) @ axes).astype(np.float32), labels, neighbours)

    def vote(self, shares: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest voters, weighted by cosine."""
        cosines = _unit((shares - self.centre) @ self.axes).astype(np.float32) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, near, 1), 1e-6).astype(float)
        return (weight * self.labels[near]).sum(1) / weight.sum(1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def quality_scores(
    docs: DataFrame, labelled: DataFrame, most_labelled: int = 6_000, dimensions: int = 32, neighbours: int = 11
) -> DataFrame:
    """(doc_id, score) for documents (doc_id long, text string).

    `labelled` is (doc_id, quality 0 or 1) for the documents to learn from;
    rows with a null are left out, an id labelled both ways counts as 0, and
    of more than `most_labelled` documents that many are taken by a hash of
    doc_id. They are sent to every task as vectors, so the bound also bounds
    the broadcast. The score is near 1 where label 1 is likely; 0.5 without any
    labelled document. A null text counts as empty. No other column is read.
    """
    rows = labelled.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)

    def shares(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = term_shares([(t or "").encode() for t in frame["text"]]).astype(np.float32)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "label": frame["label"], "terms": [x.tobytes() for x in found]})

    known = (
        docs.join(F.broadcast(rows), "doc_id").select("doc_id", "label", "text")
        .mapInPandas(shares, "doc_id long, label int, terms binary").toPandas().sort_values("doc_id")
    )
    voters = None
    if len(known):
        matrix = np.stack([np.frombuffer(x, np.float32) for x in known["terms"]]).astype(float)
        voters = LatentVoters.fit(matrix, known["label"].to_numpy(float), dimensions, neighbours)
    sent = docs.sparkSession.sparkContext.broadcast(voters)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k in range(0, len(frame), _CHUNK):
                part = frame.iloc[k : k + _CHUNK]
                found = term_shares([(t or "").encode() for t in part["text"]])
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": sent.value.vote(found) if sent.value else 0.5})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
