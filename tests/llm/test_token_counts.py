"""Token counts against the tokenizer library itself."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskstream.llm.token_counts import counter, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PLAIN = Tokenizer.from_file(PATH)
# Made-up texts that are hard to cut: white space, contractions, special text.
ODD = [None, "", " ", "  a", "a\n\n b", "don't 'tis 's 're'll 'LL", "x<|endoftext|>  y<|endoftext|>", "<|endoftext", "aaaaaaaaaaaaaaaaaaaaa", "日本語。ﬁ½ ١٢", "\x1c\x1d\x85 　 a", "é" * 50, "👩‍👩‍👧 𝒳𝒴", "\x00\x00a"]


def expected(text):
    return len(PLAIN.encode(text or "", add_special_tokens=False).ids)


characters = st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t'.,aeinrstTlvdm09ÉＡ\x1c\x85 "))


@settings(max_examples=400, deadline=None)
@given(st.text(characters, max_size=60))
def test_counts_are_those_of_the_library(text):
    assert counter(PATH).count(text) == expected(text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(characters, min_size=1, max_size=8), min_size=1, max_size=9))
def test_chunks_add_up_wherever_they_are_cut(chunks):
    assert counter(PATH).total([counter(PATH).chunk_map(c) for c in chunks]) == expected("".join(chunks))


def test_every_character_is_cut_as_the_library_cuts_it():
    points = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    for at in range(0, len(points), 4096):
        text = "".join(f"a{c}1{c}!{c} " for c in points[at : at + 4096])
        assert counter(PATH).count(text) == expected(text), hex(at)


def test_table_with_long_odd_and_repeated_texts(spark):
    texts = [*ODD, "word " * 300, "x" * 999, " " * 500 + "don't<|endoftext|>" * 40]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(2, " ", "clash"), (None, "a b", None), (16, texts[16], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(4)
    found = sorted(map(tuple, token_counts(docs, PATH, chunk=64).collect()), key=str)
    assert found == sorted(((i, len((t or "").encode()), expected(t)) for i, t, _ in rows), key=str)
    assert token_counts(docs.limit(0), PATH).collect() == []
