"""Packing: exact round trip of ids, gapless sequences, few sequences."""

import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskstream.llm.packing import OpenBins, pack_documents
from riskstream.llm.tokens import WordEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PLAIN, ENCODER = Tokenizer.from_file(PATH), WordEncoder(PATH)
# Made-up texts that are hard to cut: marks, case changes, joined punctuation.
ODD = ["", " ", "don't 'tis 's", "İstanbul ǅ ΑΣ", "éa ́b", "a b c\x85d\x1ce", "x<|endoftext|>y", "日本語。ﬁ½", "the.the,the", "a_b 12,5%", "é***", "𝒳𝒴 ß SS", "ª º²"]


def ids(text):
    return PLAIN.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n'.,aAé́İß\x1c\x85")), max_size=40))
def test_words_give_the_ids_of_the_text(text):
    assert np.frombuffer(ENCODER.encode([text])[0], "<u4").tolist() == ids(text)


def test_odd_texts_give_the_ids_of_the_text():
    for text, raw in zip(ODD, ENCODER.encode(ODD), strict=True):
        assert np.frombuffer(raw, "<u4").tolist() == ids(text), text


def test_best_fit_and_closing():
    bins = OpenBins(10, 2, 0)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    bins = OpenBins(10, 2, 0)
    assert [bins.place(n)[0] for n in (6, 7, 8, 3, 4)] == [0, 1, 2, 1, 0]  # bin 2 was the fullest


def test_pack_round_trip(spark):
    rng = random.Random(1)
    texts = [None, *ODD, *(" ".join(rng.choice(["red", "blue.", "Größe", "x1"]) for _ in range(rng.randint(0, 90))) for _ in range(400))]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(3, texts[3], "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string").repartition(5)
    found = pack_documents(spark, docs, PATH, capacity=50, open_bins=8, with_ids=True).collect()
    whole = {i: [*ids(t or ""), 1] for i, t, _ in rows}
    places, seen = {}, {}
    for r in found:
        assert r.ids == whole[r.doc_id][r.start : r.start + r.length] and r.length <= 50 and r.start == 50 * r.piece
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        seen[r.doc_id] = seen.get(r.doc_id, 0) + r.length
    assert seen == {i: len(v) * (1 + (i == 3)) for i, v in whole.items()}
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 50
    assert len(places) <= 1.1 * sum(seen.values()) / 50 + 1


def test_empty_table(spark):
    assert pack_documents(spark, spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
