"""Token alignments against a token-by-token version, on made-up texts."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from concord.llm.alignment import TokenizerPair, align_tokens
from concord.llm.byte_bpe import byte_letters
from concord.llm.tables import tokenizer_file
from concord.llm.worker_cache import RecentWords

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def files():
    return tuple(map(tokenizer_file, FILES))


def _tokens(text: str, a: Tokenizer, b: sentencepiece.SentencePieceProcessor) -> list | None:
    """``(id, bytes)`` per token of each side, or None if they don't spell the text."""
    letters, sides = byte_letters(), []
    sides.append([(i, bytes(letters[c] for c in a.id_to_token(i)))
                  for i in a.encode(" " + text, add_special_tokens=False).ids])
    sides.append([(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                  for i in b.encode(text) for p in [b.id_to_piece(i)]])
    spelled = all(b"".join(t for _, t in side) == (" " + text).encode() for side in sides)
    return sides if text and spelled else None


def _plain(rows: list, files: tuple) -> list:
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    counts, best, found = collections.Counter(), collections.Counter(), []
    for i, text in rows:
        sides = _tokens(text or "", a, b)
        if sides is None:
            found.append((i, None))
            continue
        spans = []
        for side in sides:
            at, placed = 0, []
            for token, spelled in side:
                placed.append((token, at, at + len(spelled)))
                at += len(spelled)
            spans.append(placed)
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(t) for t, _, e in side if start < e <= end)
                           for side in spans) for start, end in zip([0, *ends], ends)]
        links = [(x, y) for x, s, e in spans[0] for y, u, v in spans[1] if s < v and u < e]
        counts.update(set(links))
        found.append((i, (len(spans[0]), len(spans[1]), len(groups), links, ";".join(groups))))
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return sorted([(i, 0, 0, 0, 0, 0, 0, "") if r is None else
                   (i, *r[:3], len(r[3]), sum(counts[p] == best[p[0]] for p in r[3]),
                    sum(counts[p] for p in r[3]), hashlib.sha256(r[4].encode()).hexdigest())
                   for i, r in found], key=str)


PARTS = ["the", "Übermut", " ", "  ", "\n", "\r\n", "\t", " a", "don't", "'s", "'", "日本語の文章", "。", "Привет",
         "x1y22", "aGVsbG8gd29ybGQ=", "<|endoftext|>", "<s>", "</s>", "\x1c", " ", "　", "🙂", "é",
         "...", "();\r", "{", "0000000000", "aaaaaaaaaaaa", "ﬁ", "\x00", "\x85"]


@pytest.mark.parametrize("chunk", [1 << 16, 40, 7])
def test_alignments_equal_plain_ones(spark, files, chunk):
    draw = random.Random(chunk)
    rows = [(i, "".join(draw.choices(PARTS, k=draw.randrange(1, 30)))) for i in range(150)]
    rows += [(200, None), (201, ""), (None, "no id"), rows[0], rows[0], (202, "a ▁ mark"),
             (203, "日本語の文章を書く" * 30), (204, "aGVsbG8gd29ybGQ" * 40), (205, " ")]
    docs = spark.createDataFrame([(i, text, b"other") for i, text in rows],
                                 "doc_id long, text string, pairs binary")
    got = align_tokens(docs, *files, chunk=chunk)
    assert sorted(map(tuple, got.collect()), key=str) == _plain(rows, files)


def test_composing_fragments_is_associative(files):
    pair = TokenizerPair.load(*files)
    text = " " + "日本語aGVsbG8の文章 don'tx1y22。" * 6

    def pieces(cut, encode):
        places = sorted({0, len(text), *(cut(text, at) for at in range(5, len(text), 9))})
        return [encode(text[x:y], len(text[:x].encode())) for x, y in zip(places, places[1:])]

    a, b = pieces(pair.cut_a, pair.encode_a), pieces(pair.cut_b, pair.encode_b)
    n = min(len(a), len(b)) - 1
    fragments = [pair.split(x, y) for x, y in zip(a[:n], b[:n])]
    assert any(len(f.right[0]) or len(f.right[1]) for f in fragments)

    def shown(f):
        return (f.cut, *(x.tolist() for x in (*f.left, *f.right)), b"".join(f.closed.pairs),
                ";".join(f.closed.groups), f.closed.n_a, f.closed.n_b, f.closed.n_groups)

    for x, y, z in zip(fragments, fragments[1:], fragments[2:]):
        assert shown(pair.compose(pair.compose(x, y), z)) == shown(
            pair.compose(x, pair.compose(y, z)))


def test_an_empty_table_has_no_alignments(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs, *files).count() == 0


def test_frequent_words_stay_known():
    made = []
    words = RecentWords(10, lambda item: 1)
    for k in range(100):
        words.learn(["often", f"rare {k}"], lambda new: made.extend(new) or [w.upper() for w in new])
        assert words["often"] == "OFTEN" and words[f"rare {k}"] == f"RARE {k}"
    assert made.count("often") == 1 and len(words) + len(words.older) < 30
