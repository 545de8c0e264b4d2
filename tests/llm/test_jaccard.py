"""Similarity groups against a brute-force comparison of all pairs."""

import random
import re

from riskstream.llm.jaccard import similar_groups

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[k : k + width]) for k in range(len(words) - width + 1)] or [tuple(words)] * bool(words)
        sets[i] = set(runs)
    group = {i: i for i in sets}
    changed = True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {(i, len(sets[i]), group[i]) for i in sets}


def made_up_rows():
    """Random words, with exact copies, near copies, chains, shared passages
    and odd texts; all invented for the test."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéxyz") for _ in range(rng.randint(1, 5)))
    passage = " ".join(word() for _ in range(40))
    rows, i = [], 0
    for _ in range(60):
        words = [word() for _ in range(rng.choice([1, 2, 3, 5, 12, 60, 200]))]
        for copy in range(rng.choice([1, 1, 2, 9])):
            rows.append((i, " ".join(words).upper() if copy % 3 == 2 else "\t".join(words)))
            i += 1
            if copy and len(words) > 10:
                words[rng.randrange(len(words))] = word()
    rows += [(i + k, passage + " " + " ".join(word() for _ in range(k % 7))) for k in range(50)]
    i += 50
    return rows + [(i, None), (i + 1, ""), (i + 2, " \n\x0b"), (i + 3, "one"), (i + 4, "ONE "), (i + 5, "a b"), (i + 6, "a  b")]


def test_matches_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component string, n long")
    for width, percent in ((3, 90), (5, 80)):
        found = {tuple(r) for r in similar_groups(spark, docs, width, percent).collect()}
        assert found == brute(rows, width, percent)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(spark, docs).collect() == []
