"""Repeated lines against a plain version, and the hash index, on made-up texts."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest

from concord.llm import line_dedup
from concord.llm.hash_index import HashIndex
from concord.llm.line_dedup import drop_repeated_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_index_finds_its_keys_and_turns_others_away():
    draw = np.random.default_rng(5)
    a, b = draw.integers(0, 1 << 63, (2, 20_000)).astype(np.uint64)
    a[:5_000] = a[0]  # halves alone need not differ
    n, owner = np.arange(20_000), np.arange(20_000) - 7
    index = HashIndex.from_bytes(HashIndex.build(a, b, n, owner).to_bytes())
    assert sorted(index.find(a, b)) == list(range(20_000))
    known, found = index.owned_by(a, b)
    assert known.all() and (found == owner).all()
    assert (index.counts[index.find(a, b)] == n).all()
    assert not index.owned_by(a, b + np.uint64(1))[0].any()
    with pytest.raises(ValueError, match="distinct"):
        HashIndex.build(a[[1, 1]], b[[1, 1]], n[:2], n[:2])
    nothing = np.empty(0, np.uint64)
    assert not HashIndex.build(nothing, nothing, nothing, nothing).owned_by(a, b)[0].any()


def _plain(rows: list) -> list:
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    last = 1 << 62
    held: dict = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(last if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or len(held[key(line)]) < 2
                or min(held[key(line)]) == (last if i is None else i)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_lines", [1 << 21, 10, 3])
def test_texts_equal_plain_ones(spark, monkeypatch, shard_lines):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", shard_lines)
    draw = random.Random(1)
    pool = ["All rights reserved", "  all RIGHTS reserved\t", "ÄÄÄÄÄÄÄÄÄÄ", "ääääääääää", "short",
            "ÄÄÄÄÄÄÄÄÄ", "", " no ascii space", "no ascii space", "0123456789", "x\r",
            *(f"line number {k}" for k in range(30))]
    rows = [(i, "\n".join(draw.choices(pool, k=draw.randrange(12)))) for i in range(60)]
    rows += [(61, None), (None, pool[0]), (None, "only without an id"), (3, pool[0]),
             (-4, "only without an id" + "\n" + "a long line that stands alone " * 5000), rows[9]]
    docs = spark.createDataFrame([(i, text, "mine", 1) for i, text in rows],
                                 "doc_id long, text string, packed string, n_lines int")
    got = sorted(map(tuple, drop_repeated_lines(docs).collect()), key=str)
    assert got == _plain(rows)


def test_an_empty_table_and_one_without_repeats(spark):
    docs = spark.createDataFrame([(1, "a line of its own")], "doc_id long, text string")
    assert drop_repeated_lines(docs.limit(0)).count() == 0
    assert list(map(tuple, drop_repeated_lines(docs).collect())) == [(1, "a line of its own", 1, 0)]
