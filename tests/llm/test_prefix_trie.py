"""The trie of conversation openings against one built in plain Python. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tradejot.llm.prefix_trie import NodeTable, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, owner string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        out.add((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children), len(leaves),
            saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("block", [3, 40, 1 << 19])
def test_equals_a_plain_trie(spark, block):
    draw = random.Random(3)
    conversations = {
        i * 40_000: [(draw.choice(["user", "assistant"]), draw.choice(["a", "bb", "ü😀", ""])) for _ in range(draw.randint(0, 6))]
        for i in range(120)
    }
    conversations |= {i: conversations[0][:2] + [("user", "same")] * 30 for i in (1, 2, 3)}
    rows = [(c, t, r or None, x or None, 1, "x") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie(table, ids, block).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)


def test_order_nulls_and_no_rows(spark):
    rows = [(5, None, "user", "first"), (5, 1, "user", "second"), (7, 0, "user", "first"), (None, 0, "user", "nobody's"), (8, 2, None, None), (8, 2, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = plain_trie({5: [("user", "first"), ("user", "second")], 7: [("user", "first")], 8: [("", ""), ("", "")]})
    assert {tuple(r) for r in prefix_trie(table).collect()} == want
    assert prefix_trie(table.limit(0)).count() == 0


def test_node_table_is_minimal_and_checks_digests():
    lanes = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    table = NodeTable(lanes)
    assert sorted(table.slots(lanes)) == list(range(5000))
    assert (table.slots(lanes + np.uint64(1)) == -1).all()
    assert len(NodeTable(lanes[:0]).slots(lanes[:0])) == 0
