"""Line index: shared lines against a plain recount, before and after removal."""

import random

import numpy as np

from riskstream.llm.cuckoo import CuckooFilter
from riskstream.llm.lines import LineIndex
from riskstream.sources.tables import Scratch, shared_dir


def test_filter_adds_finds_and_deletes():
    rng = np.random.default_rng(1)
    hashes = rng.integers(-(1 << 63), 1 << 63, 50_000)
    f = CuckooFilter.sized(len(hashes))
    assert f.add(hashes) and f.contains(hashes).all()
    f = CuckooFilter.from_bytes(f.to_bytes())
    f.delete(hashes[:20_000])
    assert f.contains(hashes[20_000:]).all()
    assert f.contains(hashes[:20_000]).mean() < 0.01
    small = CuckooFilter.sized(10)
    assert not small.add(hashes) and not small.contains(hashes).any()


def expected(rows, min_docs=3):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\r\x0b\x0c"))
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < min_docs or i == max(holders[key(x)])]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def made_up_rows():
    rng = random.Random(3)
    lines = ["Accept all cookies to go on", "ééééééééééééééééééé", "éééééééééééééééééééé", "short", "", "Terms of use, edition 2020"]
    lines += [f"A line of text with number {k:06d}" for k in range(150)]
    rows = []
    for i in range(200):
        own = [rng.choice(lines) for _ in range(rng.randint(0, 12))]
        rows.append((i, "\n".join(f" {x.upper()}\t" if rng.random() < 0.2 else x for x in own)))
    return rows + [(200, None), (201, ""), (202, "\n\n"), (203, lines[0]), (204, (lines[0] + "\n") * 50)]


def test_add_clean_and_remove(spark):
    rows = made_up_rows()
    frame = lambda part: spark.createDataFrame([(i, t, 7, None) for i, t in part], "doc_id long, text string, n_lines int, k1 string")
    index = LineIndex(spark, shared_dir(spark, "lines"), shards=8)
    scratch = Scratch(spark, "lines")
    read = lambda df: {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in df.collect()}
    index.add(frame(rows[:120]))
    assert read(index.clean(frame(rows[:120]), scratch)) == expected(rows[:120])
    index.add(frame(rows[120:]))
    assert read(index.clean(frame(rows), scratch)) == expected(rows)
    index.remove(frame(rows[90:]))
    assert read(index.clean(frame(rows[:90]), scratch)) == expected(rows[:90])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = LineIndex(spark, shared_dir(spark, "lines"), shards=8)
    index.add(docs)
    assert index.clean(docs, Scratch(spark, "lines")).collect() == []
