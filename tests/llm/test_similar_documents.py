"""The similarity join against all pairs, and components of small graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from concord.llm import ngram_join
from concord.llm.components import components
from concord.llm.ngram_join import link_documents


def ngrams(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def least_linked(texts):
    """Least id that links reach, from every pair of documents."""
    sets, root = {i: ngrams(t) for i, t in texts}, {i: i for i, _ in texts}
    changed = True
    pairs = [(i, j) for i in sets for j in sets if i < j and sets[i]
             and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in pairs:
            least = min(root[i], root[j])
            changed |= root[i] != root[j]
            root[i] = root[j] = least
    return {i: (len(sets[i]), root[i]) for i in sets}


def edited_texts(seed):
    """Made-up chains of copies with more and more edits, around a common passage."""
    chance = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = chance.choices(words, k=30)
    texts = [None, "", "  ", "One", "one", "one two", "A b c d e", "a b c d e"]
    for _ in range(25):
        text = passage + chance.choices(words, k=chance.choice([5, 20, 80]))
        for _ in range(chance.choice([1, 2, 12])):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(chance.choice([0, 1, 2])):
                text[chance.randrange(len(text))] = chance.choice(words)
    chance.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_sets", [2048, 7])
def test_join_equals_all_pairs(spark, monkeypatch, block_sets):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(ngram_join, "BROADCAST_SETS", 20 * block_sets)
    texts = edited_texts(block_sets)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, set int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(docs).collect()}
    assert got == least_linked(texts)


def test_common_passage_does_not_connect_texts(spark, monkeypatch):
    """Made-up short texts, nearly half of each a common passage: none needs comparing."""
    kept = {}

    def keep(df, purpose, staged=ngram_join.staged):
        kept[purpose] = staged(df, purpose)
        return kept[purpose]

    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 20)
    monkeypatch.setattr(ngram_join, "staged", keep)
    passage = " ".join(f"p{i}" for i in range(25))
    texts = [(i, passage + "".join(f" w{i}x{k}" for k in range(30))) for i in range(200)]
    texts += [(i + 200, text + " end") for i, text in texts[:5]]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in link_documents(docs).collect()}
    assert got == {i: i % 200 for i in range(205)}
    assert kept["members"].agg({"blocks": "sum"}).first()[0] == 10


def test_many_sets_find_their_texts_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BROADCAST_SETS", 30)
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    sets = spark.range(0, 200, 2).select(F.col("id").alias("doc_id"), F.col("id").alias("set"))
    found = ngram_join.join_texts(docs, sets, "doc_id")
    assert sorted(r["set"] for r in found.collect()) == list(range(0, 200, 2))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_groups_are_split_by_size(spark, monkeypatch):
    """Sets of made-up sizes in one group: similar ones meet, most others don't."""
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 20)
    sizes = list(range(1, 1000))
    distinct = spark.createDataFrame([(n, n) for n in sizes], "set long, n_shingles long")
    members = distinct.select("set", F.lit(0).cast("long").alias("group"))
    groups = {}
    for r in ngram_join.split_by_size(members, distinct, 75).collect():
        groups.setdefault(r["set"], set()).add(r["group"])
    assert all(groups[a] & groups[b] for b in sizes for a in range(ngram_join.least_overlap(b, 75), b))
    assert not groups[10] & groups[20] and all(len(own) <= 2 for own in groups.values())
    alike = distinct.withColumn("n_shingles", F.lit(100).cast("long"))
    assert ngram_join.split_by_size(members, alike, 75).count() == len(sizes)
    small = members.limit(20)
    assert ngram_join.split_by_size(small, distinct, 75).select("group").distinct().count() == 1


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a b")], "doc_id long, text string")
    assert sorted(map(tuple, link_documents(docs).collect())) == [(1, 1, 1), (1, 1, 1), (2, 1, 1)]
    assert link_documents(docs.limit(0)).count() == 0


def test_similar_sets_share_indexed_ngrams():
    for a in range(1, 200):
        for b in range(ngram_join.least_overlap(a, 75), a + 1):
            assert ngram_join.spare(b, 75) <= ngram_join.spare(a, 75)
            assert ngram_join.least_overlap(a, 75) >= ngram_join.spare(a, 75)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    got = components(spark.createDataFrame(chain + star + [(500, 500)], "a long, b long"))
    assert dict(map(tuple, got.collect())) == {
        **{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def test_linked_rows_of_one_set():
    assert ngram_join.linked_rows([np.array([1, 2], dtype=np.uint64)], 75).tolist() == [0]
