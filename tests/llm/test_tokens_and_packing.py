"""Token counts and packing against direct encoding and one-by-one best fit."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from concord.llm.packing import OpenBins, pack_documents, plan_packing
from concord.llm.token_counts import count_tokens
from concord.llm.word_tokens import WordTokens, split_at_space

# Made-up texts with odd white space, marks, digits and special strings.
TEXTS = [
    None, "", " \n\t ", "It's 2024, isn't it?", "A b c\u0085d\x1ce\x1ff",
    "café ́x 각", "<|endoftext|> a<|startoftext|>b 0 00 1020",
    "\U0001f600\U0001f600 İstanbul ẞ", "word " * 5000, "x" * 30000,
    "It's 2024, isn't it?", "你好 привет <| |>",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, length int")


def expected_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_counts_equal_direct_encoding(docs, path):
    got = {r["doc_id"]: r for r in count_tokens(docs, path).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert got[i]["n_tokens"] == len(expected_ids(path, text)), text
        assert got[i]["n_bytes"] == len((text or "").encode())
        assert got[i]["over_limit"] == (got[i]["n_tokens"] > 2048)


def test_a_tokenizer_that_joins_words_is_refused():
    with pytest.raises(ValueError, match="white space"):
        WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_a_small_cache_gives_the_same_ids(path):
    small = WordTokens(path, cache_bytes=500)
    text = b"one two three four five one two 0 three"
    assert b"".join(ids for _, ids in small.encode([text, text])) == np.array(
        expected_ids(path, text.decode()) * 2, dtype="<u4").tobytes()


def test_long_texts_are_cut_at_white_space():
    parts = list(split_at_space(b"aaa bbb ccccccccc d", 5))
    assert parts == [b"aaa bbb", b"ccccccccc", b"d"]


def test_packing_fills_sequences_without_gaps(docs, path):
    rows = pack_documents(docs, path, capacity=512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(TEXTS):
        ids = [*expected_ids(path, text), 1]
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == list(range(0, len(ids), 512))
        for r in pieces:
            part = np.array(ids[r["start"]:r["start"] + 512], dtype="<u4")
            assert (r["length"], r["ids_crc32"]) == (len(part), zlib.crc32(part.tobytes()))
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 512


def one_by_one(lengths, capacity):
    """Best-fit decreasing with a plain search: remaining room of each bin."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(20))
def test_plan_equals_best_fit_decreasing_one_by_one(seed):
    chance = random.Random(seed)
    capacity = chance.choice([7, 64, 100])
    lengths = [chance.randint(1, capacity) for _ in range(chance.randint(1, 300))]
    counts = Counter(lengths)
    plan, rooms = plan_packing(counts, capacity), defaultdict(lambda: capacity)
    for length, steps in plan.groupby("length"):
        ends = [*steps["first_rank"].tolist()[1:], counts[length]]
        for step, end in zip(steps.itertuples(), ends):
            for nth in range(end - step.first_rank):
                rooms[step.first_bin + nth // step.per_bin] -= length
    assert sorted(rooms.values()) == one_by_one(lengths, capacity)


def test_tightest_bin():
    bins = OpenBins(10)
    for room in (3, 7, 10):
        bins.add(room, room, 1)
    assert [bins.tightest(n) for n in (1, 3, 4, 7, 8, 10)] == [3, 3, 7, 7, 10, 10]
    bins.take(10)
    assert bins.tightest(8) is None


def test_empty_table(spark, path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(none, path).count() == 0
    assert pack_documents(none, path).count() == 0
