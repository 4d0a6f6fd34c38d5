"""Language model scores and BM25 results against plain computations."""

from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from concord.llm import class_model
from concord.llm.class_model import exchange, score_documents


def made_up_texts(n, seed=1):
    """Texts in two invented languages whose words follow a fixed pattern."""
    chance = random.Random(seed)
    texts = [None, "", " \n", "Only ONCE", "a a a b"]
    while len(texts) < n:
        tongue = chance.choice("xy")
        texts.append(" ".join(f"{tongue}{'nv'[i % 2]}{chance.randrange(9)}"
                              for i in range(chance.randrange(1, 60))))
    return texts


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "a") for i, t in enumerate(made_up_texts(300))],
                                 "doc_id long, text string, score string")


@pytest.mark.parametrize("known", [1_000_000, 20, 0])
def test_scores(docs, monkeypatch, known):
    models = []
    cluster = class_model.cluster
    monkeypatch.setattr(class_model, "KNOWN_WORDS", known)
    monkeypatch.setattr(class_model, "PORTION", 50)
    monkeypatch.setattr(class_model, "cluster",
                        lambda *args: models.append(cluster(*args)) or models[-1])
    texts = {r["doc_id"]: (r["text"] or "").lower().split() for r in docs.collect()}
    learned = [words for i, words in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1]
    train = Counter(word for words in learned for word in [*words, None])
    total, kinds = sum(train.values()), len(train)
    rows = score_documents(docs).collect()
    assert len(rows) == len(texts)

    model = models[0]
    own = dict(zip(model.known.tolist(), model.own[1:].tolist()))
    own |= {r["word"]: r["class"] for r in model.rare.collect() if r["class"] is not None}

    def class_of(word):
        if word is None:
            return 0
        key = class_model.word_key(word.encode())
        return own.get(key, model.unseen[class_model.ending(key)])

    steps = Counter((class_of(a), class_of(b)) for words in learned
                    for a, b in zip([None, *words], [*words, None]))
    into, out = Counter(), Counter()
    for (a, b), n in steps.items():
        out[a] += n
        into[b] += n
    members = Counter(class_of(word) for word in train)

    def log_probability(a, b):
        a, c = class_of(a), class_of(b)
        step = (steps[a, c] + 0.5) / (out[a] + 0.5 * model.size)
        within = (train[b] + 0.5) / (into[c] + 0.5 * (members[c] + 1)) if b else 1
        return math.log10(step * within)

    for r in rows:
        tokens = [*texts[r["doc_id"]], None]
        base = sum(math.log10((train[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] == pytest.approx(sum(map(log_probability, [None, *tokens], tokens)))
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(tokens), sum(train[t] > 0 for t in tokens), total)
    if known:
        held = [r for r in rows if r["held_out"]]
        assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_scores_of_repeated_rows_and_of_none(docs):
    assert score_documents(docs.limit(0)).count() == 0
    scores = [r["score"] for r in score_documents(docs.union(docs)).where("doc_id = 3").collect()]
    assert len(scores) == 2 and scores[0] == scores[1]


def test_exchange_finds_words_that_alternate():
    pairs = np.zeros((9, 9))
    for a in (1, 2, 3, 4):
        for b in (5, 6, 7, 8):
            pairs[a, b] = pairs[b, a] = 10 + a
    own = exchange(pairs, classes=3)
    assert own[0] == 0 and len(set(own[1:5])) == len(set(own[5:])) == 1 and own[1] != own[5]
