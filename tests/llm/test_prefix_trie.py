"""Subtree totals and the prefix trie against plain recursive versions, on made-up turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from concord.llm import prefix_trie
from concord.llm.prefix_trie import number_turns
from concord.llm.tree_totals import subtree_totals

TURNS = "conv_id long, turn long, role string, text string"


def _plain_totals(parents: dict, values: dict) -> dict:
    totals = dict.fromkeys(parents, 0)
    for node in parents:
        up = node
        while up is not None:
            totals[up] += values[node]
            up = parents[up]
    return totals


@pytest.mark.parametrize("shape", ["chain", "star", "random", "forest", "empty"])
def test_totals_equal_plain_sums(spark, shape):
    draw = random.Random(7)
    parents = {"chain": {i: i - 1 if i else None for i in range(60)},
               "star": {i: 0 if i else None for i in range(40)},
               "random": {i: draw.randrange(max(0, i - 9), i) if i else None for i in range(150)},
               "forest": {i: i - 3 if i > 2 else None for i in range(30)}, "empty": {}}[shape]
    parents = {i * 7919: None if p is None else p * 7919 for i, p in parents.items()}
    values = {i: draw.randrange(100) for i in parents}
    nodes = spark.createDataFrame([(i, p, values[i]) for i, p in parents.items()],
                                  "id long, parent long, size long")
    assert dict(map(tuple, subtree_totals(nodes, ["size"]).collect())) == _plain_totals(
        parents, values)


def _plain_trie(conversations: dict) -> list:
    members, ends = {(): []}, {}
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(str(c))
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        kids = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                     len(kids), len(leaves), saved,
                     hashlib.sha256(",".join(ends.get(node, [])).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", 3)  # so that short conversations span blocks
    draw = random.Random(3)
    conversations = {c: [(draw.choice("ua"), draw.choice(["é", "bb", ""])) for _ in
                         range(draw.randrange(9))] for c in range(0, 90, 3)}
    rows = [(c, t, role, text) for c, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    # Null role and text are empty, an unnumbered turn comes first, others are ignored.
    rows += [(200, None, None, None), (200, 5, "u", "bb"), (None, 1, "u", "lost")]
    conversations |= {200: [("", ""), ("u", "bb")], 201: []}
    everyone = spark.createDataFrame([(c,) for c in [*conversations, 201, None]], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), everyone)
    assert sorted(map(tuple, got.collect()), key=str) == _plain_trie(conversations)


def test_repeated_turns_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, 0, "u", "x"), (1, 0, "u", "x"), (2, 0, "u", "x")], TURNS)
    got = {r["depth"]: (r["n_convs"], r["saved_tokens"]) for r in
           prefix_trie.prefix_trie(rows).collect()}
    assert got == {0: (2, 1), 1: (2, 1), 2: (1, 0)}
    assert prefix_trie.prefix_trie(rows.limit(0)).count() == 0


def test_turns_are_numbered_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", 10)
    turns = [None, -5, 0, 7, 31, 32, 95]
    rows = spark.createDataFrame([(1, t, "", "") for t in turns], TURNS)
    got = {r["turn"]: r["place"] for r in number_turns(rows, []).collect()}
    assert got == {t: i for i, t in enumerate(turns, 1)}
