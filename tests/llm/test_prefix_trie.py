"""The tree of common beginnings against one built in memory."""

import hashlib
import random

import pytest

from riskstream.llm.prefix_trie import conversation_turns, prefix_trie


def plain(conversations):
    members = {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv_id, len(turns) == depth))
    smallest = {node: min(m)[0] for node, m in members.items()}
    below = {node: [0, 0, 0] for node in members}  # children, leaves, saved
    for node in sorted(members, key=len, reverse=True):
        own = below[node]
        own[1] = own[1] or 1
        own[2] += (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        if node:
            up = below[node[:-1]]
            up[0], up[1], up[2] = up[0] + 1, up[1] + own[1], up[2] + own[2]
    ends = {node: ",".join(str(i) for i, end in sorted(m) if end) for node, m in members.items()}
    return sorted(
        ((smallest[n], len(n), smallest[n[:-1]] if n else None, len(m), *below[n], hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items()),
        key=str,
    )


@pytest.mark.parametrize("shard_turns", [40, 10**6])
def test_equals_a_tree_in_memory(spark, shard_turns):
    rng = random.Random(3)
    # Made-up chat turns: few different ones, so that many beginnings are shared.
    some = [(role, text) for role in ("user", "assistant") for text in ("hi", "Größe", "", "a b")]
    conversations = {i: tuple(rng.choice(some) for _ in range(rng.choice([1, 2, 3, 5, 7]))) for i in range(500)}
    conversations |= {1000 + i: conversations[4] for i in range(1500)} | {5000: tuple(rng.choice(some) for _ in range(400))}
    rows = [(c, k, *turn, "x") for c, turns in conversations.items() for k, turn in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(6)
    turns = conversation_turns(table)
    turns = turns.union(spark.createDataFrame([(-7, []), (9000, None)], "conv_id long, turns array<struct<digest:string,n_bytes:int>>"))
    expected = plain([*conversations.items(), (-7, ()), (9000, ())])
    assert sorted(map(tuple, prefix_trie(spark, turns, shard_turns).collect()), key=str) == expected


def test_order_of_turns_with_nulls_and_repeats(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, None), (1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (None, 1, "user", "z")]
    found = conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    expected = [("", ""), ("user", "a"), ("user", "a"), ("assistant", "b"), ("user", "c")]
    assert [(r.conv_id, [t.digest for t in r.turns]) for r in found] == [
        (1, [hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest() for role, text in expected])
    ]


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(spark, conversation_turns(table)).collect() == []
