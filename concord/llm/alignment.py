"""Alignment of two tokenizers' tokens over the same bytes.

Tokens of both are cut into groups where both have a boundary, and linked where
their bytes overlap. Neither tokenizer joins text across the space before a word,
so a word is aligned once and looked up after that.

A very long text is cut into chunks that are aligned in different tasks. Each
tokenizer has its own places where a cut changes no token, so the first and last
tokens of a chunk may belong to groups that a neighbour completes. A chunk's
fragment is an open start, closed groups and an open end. Composing neighbours is
associative, so a tree of joins puts the fragments of a text together.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.byte_bpe import byte_letters
from concord.llm.tables import documents, staged, tokenizer_file
from concord.llm.worker_cache import RecentWords

# A word with the white space before it. Units start only at a space or line end after a
# character that is no white space, where neither tokenizer joins anything.
UNITS = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
# Characters of a chunk, fragments joined by one task, and bytes of words kept per worker.
CHUNK = 1 << 16
FAN_IN = 8
CACHE_BYTES = 200_000_000
# Longer words are aligned anew each time.
LONGEST_CACHED = 100
NONE = np.empty((0, 2), np.int64)


def links_of(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of linked tokens, in order, and the ends that both sides share.

    ``a`` and ``b`` have a row ``(id, end)`` per token. Between two neighbouring
    ends lies one token of each side, and no pair lies between two of them.
    """
    ends = np.union1d(a[:, 1], b[:, 1])
    return (np.searchsorted(a[:, 1], ends), np.searchsorted(b[:, 1], ends),
            np.intersect1d(a[:, 1], b[:, 1], assume_unique=True))


def group_text(a: np.ndarray, b: np.ndarray, shared: np.ndarray) -> tuple[str, np.ndarray]:
    """The groups as ``a1,a2|b1;a3|b2``, and where each token's text starts in it."""
    of_a, of_b = np.searchsorted(shared, a[:, 1]), np.searchsorted(shared, b[:, 1])
    groups = np.arange(len(shared) + 1)
    before_a, before_b = np.searchsorted(of_a, groups), np.searchsorted(of_b, groups)
    ids = np.empty(len(a) + len(b), np.int64)
    place_a, place_b = np.arange(len(a)) + before_b[of_a], np.arange(len(b)) + before_a[of_b + 1]
    ids[place_a], ids[place_b] = a[:, 0], b[:, 0]
    marks = np.full(len(ids), ",")
    marks[place_a[before_a[1:] - 1]] = "|"
    marks[place_b[before_b[1:] - 1]] = ";"
    sizes = 2 + sum((ids >= 10 ** k).astype(np.int64) for k in range(1, 10))
    text = "".join(chain.from_iterable(zip(map(str, ids.tolist()), marks.tolist())))
    return text[:-1], np.r_[0, np.cumsum(sizes)]


# Tokens of ``a``, linked pairs and the groups of a word.
Word = tuple[int, bytes, str]
UNSPELLED: Word = (-1 << 40, b"", "")


@dataclass
class Closed:
    """Complete groups: counts, linked pairs and the ids as text."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    pairs: list[bytes] = field(default_factory=list)
    groups: list[str] = field(default_factory=list)

    def add(self, other: Closed) -> None:
        self.n_a += other.n_a
        self.n_b += other.n_b
        self.n_groups += other.n_groups
        self.pairs += other.pairs
        self.groups += other.groups


@dataclass
class Fragment:
    """Aligned tokens of a stretch of text.

    ``left`` reaches to the first end that both sides share and ``right`` starts
    after the last one. Without any, all tokens are in ``left`` and ``cut`` is False.
    """

    cut: bool
    left: tuple[np.ndarray, np.ndarray]
    closed: Closed
    right: tuple[np.ndarray, np.ndarray]


class TokenizerPair:
    """A byte-level BPE tokenizer ``a`` and a sentence-piece one ``b`` with byte fallback."""

    _loaded: dict[tuple[str, str], TokenizerPair] = {}

    def __init__(self, path_a: str, path_b: str, cache_bytes: int = CACHE_BYTES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        letters = byte_letters()
        with open(path_a, encoding="utf-8") as file:
            vocab = json.load(file)["model"]["vocab"]
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in vocab.items():
            self.bytes_a[i] = bytes(letters.get(c, 63) for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else
                        p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in side]) for side in
                                      (self.bytes_a, self.bytes_b))
        # Neighbours within a token; a cut between any others changes no token.
        self.inside_a = {t[k:k + 2] for t in self.bytes_a for k in range(len(t) - 1)}
        self.inside_b = {p[k:k + 2] for i, p in enumerate(pieces) if not self.b.is_byte(i)
                         for k in range(len(p) - 1)}
        if any(p[1] in "▁\n" and not (p[0].isspace() or p[0] == "▁")
               for p in self.inside_b) or any("\n" in p for p in self.inside_b):
            raise ValueError(f"{path_b} joins text across words")
        self.base = len(pieces)
        self.words = RecentWords(cache_bytes, lambda item: 300 + 8 * len(item[0]))

    @classmethod
    def load(cls, path_a: str, path_b: str) -> TokenizerPair:
        if (path_a, path_b) not in cls._loaded:
            cls._loaded[path_a, path_b] = cls(path_a, path_b)
        return cls._loaded[path_a, path_b]

    def encode_a(self, text: str, start: int = 0) -> np.ndarray | None:
        """``(id, end)`` per token, or None if the tokens don't spell the text."""
        ids = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return self._placed(ids, self.bytes_a, self.sizes_a, text, start)

    def encode_b(self, text: str, start: int = 0) -> np.ndarray | None:
        """The same for ``b``; the text stands after a line end, so it starts a token of its own."""
        ids = self.b.encode("\n" + text)[2:]
        return self._placed(ids, self.bytes_b, self.sizes_b, text, start)

    @staticmethod
    def _placed(ids: list[int], spelled: list[bytes], sizes: np.ndarray, text: str,
                start: int) -> np.ndarray | None:
        if b"".join(map(spelled.__getitem__, ids)) != text.encode():
            return None
        ids = np.array(ids, np.int64)
        return np.column_stack([ids, start + np.cumsum(sizes[ids])])

    def closed(self, a: np.ndarray, b: np.ndarray) -> Closed:
        """Tokens that end together as complete groups."""
        if not len(a):
            return Closed()
        at_a, at_b, shared = links_of(a, b)
        pairs = (a[at_a, 0] * self.base + b[at_b, 0]).astype("<u4").tobytes()
        return Closed(len(a), len(b), len(shared), [pairs], [group_text(a, b, shared)[0]])

    def _align_alone(self, unit: str) -> Word:
        a, b = self.encode_a(unit), self.encode_b(unit)
        if a is None or b is None:
            return UNSPELLED
        found = self.closed(a, b)
        return found.n_a, found.pairs[0], found.groups[0]

    def _align_new(self, units: list[str]) -> list[Word]:
        """Alignments of words, encoded in one call where they can follow each other."""
        units.sort(key=lambda u: u[0] in " \n" and not u[-1].isspace(), reverse=True)
        n = sum(u[0] in " \n" and not u[-1].isspace() for u in units)
        text = "".join(units[:n])
        a, b = self.encode_a(text), self.encode_b(text)
        if a is None or b is None:
            return list(map(self._align_alone, units))
        out = []
        if n:
            ends = np.cumsum([len(u.encode()) for u in units[:n]])
            at_a, at_b, shared = links_of(a, b)
            pairs = (a[at_a, 0] * self.base + b[at_b, 0]).astype("<u4").tobytes()
            groups, places = group_text(a, b, shared)
            of_a, of_b, of_both = (np.r_[0, np.searchsorted(x, ends, "right")]
                                   for x in (a[:, 1], b[:, 1], np.union1d(a[:, 1], b[:, 1])))
            p, c = (4 * of_both).tolist(), places[of_a + of_b].tolist()
            out = [(k, pairs[p0:p1], groups[c0:c1 - 1]) for k, p0, p1, c0, c1 in
                   zip(np.diff(of_a).tolist(), p, p[1:], c, c[1:])]
        return out + list(map(self._align_alone, units[n:]))

    def align(self, texts: list[str]) -> Iterator[Closed | None]:
        """The alignment of each text after a space; None where tokens don't spell it."""
        split = [UNITS.findall(" " + text) if text else [] for text in texts]
        self.words.learn({u for units in split for u in units if len(u) <= LONGEST_CACHED},
                         self._align_new)
        known = self.words.get
        for text, units in zip(texts, split):
            if not units or "▁" in text:
                yield None
                continue
            n_a, pairs, groups = zip(*[known(u) or self._align_alone(u) for u in units])
            n, linked, listed = sum(n_a), b"".join(pairs), ";".join(groups)
            if n < 0:
                yield None
                continue
            # Each group has one link less than tokens.
            n_groups = listed.count("|")
            yield Closed(n, len(linked) // 4 + n_groups - n, n_groups, [linked], [listed])

    def cut_a(self, text: str, at: int) -> int:
        """The first place from ``at`` on where a cut changes no token of ``a``."""
        for i in range(at, len(text)):
            x, y = text[i - 1], text[i]
            if y in " \n" and not x.isspace():
                return i
            if x.isalpha() and y.isalpha():
                if x.encode()[-1:] + y.encode()[:1] not in self.inside_a:
                    return i
            elif x.isalpha() and y.isascii() and not y.isspace():
                return i
        return len(text)

    def cut_b(self, text: str, at: int) -> int:
        """The same for ``b``."""
        for i in range(at, len(text)):
            if text[i - 1:i + 1].replace(" ", "▁") not in self.inside_b:
                return i
        return len(text)

    def split(self, a: np.ndarray, b: np.ndarray) -> Fragment:
        """Neighbouring tokens of both sides as a fragment."""
        shared = np.intersect1d(a[:, 1], b[:, 1], assume_unique=True)
        if not len(shared):
            return Fragment(False, (a, b), Closed(), (NONE, NONE))
        (a0, a1), (b0, b1) = (np.searchsorted(x[:, 1], shared[[0, -1]], "right") for x in (a, b))
        return Fragment(True, (a[:a0], b[:b0]), self.closed(a[a0:a1], b[b0:b1]), (a[a1:], b[b1:]))

    def compose(self, x: Fragment, y: Fragment) -> Fragment:
        """The fragment of two neighbouring stretches of text."""
        middle = self.split(*[np.concatenate(side) for side in
                              zip(x.right if x.cut else x.left, y.left)])
        closed = Closed()
        closed.add(x.closed)
        if not middle.cut:
            return Fragment(x.cut, x.left if x.cut else middle.left, closed,
                            middle.left if x.cut else (NONE, NONE))
        if x.cut:
            closed.add(self.closed(*middle.left))
        closed.add(middle.closed)
        closed.add(y.closed)
        return Fragment(True, x.left if x.cut else middle.left, closed,
                        y.right if y.cut else middle.right)


RESULT = ("id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "pairs binary, times binary")


def _result(ids: list, alignments: list[Closed | None]) -> pa.RecordBatch:
    """One row per text, with its distinct pairs and how often it links them."""
    rows = []
    for found in alignments:
        if found is None:
            rows.append((0, 0, 0, 0, "", b"", b""))
            continue
        links = np.frombuffer(b"".join(found.pairs), "<u4")
        pairs, times = np.unique(links, return_counts=True)
        text = ";".join(found.groups)
        rows.append((found.n_a, found.n_b, found.n_groups, len(links),
                     hashlib.sha256(text.encode()).hexdigest(), pairs.tobytes(),
                     times.astype("<u4").tobytes()))
    columns = zip(*rows) if rows else [()] * 7
    kinds = [pa.int64()] * 4 + [pa.string()] + [pa.binary()] * 2
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
        [field.split()[0] for field in RESULT.split(", ")])


FRAGMENT = ("key string, id long, part int, spelled boolean, cut boolean, n_a long, n_b long, "
            "n_groups long, pairs binary, groups string, left_a binary, left_b binary, "
            "right_a binary, right_b binary")


def _to_row(key: str, i: int | None, part: int, fragment: Fragment | None) -> dict:
    f = fragment or Fragment(False, (NONE, NONE), Closed(), (NONE, NONE))
    return {"key": key, "id": i, "part": part, "spelled": fragment is not None, "cut": f.cut,
            "n_a": f.closed.n_a, "n_b": f.closed.n_b, "n_groups": f.closed.n_groups,
            "pairs": b"".join(f.closed.pairs), "groups": ";".join(f.closed.groups),
            **{name: tokens.tobytes() for name, tokens in
               zip(("left_a", "left_b", "right_a", "right_b"), (*f.left, *f.right))}}


def _from_row(row: dict) -> Fragment:
    left_a, left_b, right_a, right_b = (
        np.frombuffer(row[c], np.int64).reshape(-1, 2)
        for c in ("left_a", "left_b", "right_a", "right_b"))
    closed = Closed(row["n_a"], row["n_b"], row["n_groups"], [row["pairs"]],
                    [row["groups"]] if row["groups"] else [])
    return Fragment(row["cut"], (left_a, left_b), closed, (right_a, right_b))


def _align_long(rows: DataFrame, tokenizers: tuple[str, str], chunk: int) -> DataFrame:
    """Alignments of long texts, whose chunks are encoded and joined in different tasks."""
    spark = rows.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair.load(*tokenizers)
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text, key = " " + text, uuid.uuid4().hex
                out, from_a, from_b, byte_a, byte_b = [], 0, 0, 0, 0
                for part, at in enumerate(range(chunk, len(text) + chunk, chunk)):
                    to_a = max(from_a, pair.cut_a(text, at))
                    to_b = max(from_b, pair.cut_b(text, at))
                    a, b = text[from_a:to_a], text[from_b:to_b]
                    out.append({"key": key, "id": i, "part": part, "text_a": a, "start_a": byte_a,
                                "text_b": b, "start_b": byte_b})
                    from_a, byte_a = to_a, byte_a + len(a.encode())
                    from_b, byte_b = to_b, byte_b + len(b.encode())
                yield pa.RecordBatch.from_pylist(out, pa.schema(
                    [("key", pa.string()), ("id", pa.int64()), ("part", pa.int32()),
                     ("text_a", pa.string()), ("start_a", pa.int64()), ("text_b", pa.string()),
                     ("start_b", pa.int64())]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair.load(*tokenizers)
        for batch in batches:
            for row in batch.to_pylist():
                a = pair.encode_a(row["text_a"], row["start_a"])
                b = pair.encode_b(row["text_b"], row["start_b"])
                plain = "▁" not in row["text_b"] and a is not None and b is not None
                yield pa.RecordBatch.from_pylist([_to_row(
                    row["key"], row["id"], row["part"], pair.split(a, b) if plain else None)],
                    schema)

    def join(table: pa.Table) -> pa.Table:
        pair = TokenizerPair.load(*tokenizers)
        parts = table.sort_by("part").select(schema.names).to_pylist()
        whole = _from_row(parts[0])
        for row in parts[1:]:
            whole = pair.compose(whole, _from_row(row))
        spelled = all(row["spelled"] for row in parts)
        return pa.Table.from_pylist([_to_row(parts[0]["key"], parts[0]["id"],
                                             parts[0]["part"] // FAN_IN,
                                             whole if spelled else None)], schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair.load(*tokenizers)
        for batch in batches:
            for row in batch.to_pylist():
                fragment, whole = _from_row(row), None
                if row["spelled"]:  # the text's own start closes the first group
                    whole = pair.closed(*fragment.left)
                    whole.add(fragment.closed)
                yield _result([row["id"]], [whole])

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    schema = to_arrow_schema(StructType.fromDDL(FRAGMENT))
    chunks = staged(rows.mapInArrow(
        cut, "key string, id long, part int, text_a string, start_a long, text_b string, "
             "start_b long"), "chunks")
    last = chunks.agg(F.max("part")).first()[0] or 0
    fragments = staged(chunks.repartition("key", "part").mapInArrow(encode, FRAGMENT), "fragments")
    while last:
        group = F.floor(F.col("part") / FAN_IN).alias("joined")
        fragments = staged(fragments.groupBy("key", group).applyInArrow(join, FRAGMENT), "fragments")
        last //= FAN_IN
    return fragments.mapInArrow(finish, RESULT)


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, chunk: int = CHUNK,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers correspond in every text.

    Each text is encoded after a space. ``tokenizer_a`` is the file of a byte-level
    BPE tokenizer, ``tokenizer_b`` a sentence-piece model with byte fallback.
    Strings of special tokens in a text are plain text. Texts that are null, empty
    or that either tokenizer's tokens do not spell exactly have no tokens. Repeated
    rows and null ids keep their own row, an empty table gives none, and other
    columns are ignored. Texts of more than ``chunk`` characters are worked on in chunks.

    Returns ``(id_col, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256)``. A pair of ids counts once per text that links it.
    ``count_sum`` adds these counts over the text's links, and ``n_best`` is the number of links whose
    pair is the most frequent one of its ``a`` id. ``groups_sha256`` is the digest of
    the groups' ids, as ``a1,a2|b1;a3|b2``.
    """
    tokenizers = tokenizer_a, tokenizer_b

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair.load(*tokenizers)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [text or "" for text in part.column(1).to_pylist()]
                yield _result(part.column(0).to_pylist(), list(pair.align(texts)))

    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("string").alias("text"))
    is_long = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    aligned = staged(rows.where(~is_long).mapInArrow(align, RESULT).unionByName(
        _align_long(rows.where(is_long), tokenizers, chunk)), "alignments")
    return _scored(aligned, _pair_counts(aligned, tokenizers), id_col)


def _pair_counts(aligned: DataFrame, tokenizers: tuple[str, str]) -> DataFrame:
    """``(pair, n, best)``: texts that link each pair, and whether its ``a`` id has no better one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"),
                                 return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)],
                                             ["pair", "n"])

    base = F.lit(len_b(tokenizers[1]))
    counts = staged(aligned.select("pairs").mapInArrow(count, "pair long, n long")
                    .groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    most = counts.groupBy(F.floor(F.col("pair") / base).alias("a")).agg(F.max("n").alias("most"))
    return (counts.withColumn("a", F.floor(F.col("pair") / base)).join(most, "a")
            .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def len_b(path: str) -> int:
    """The number of ids of a sentence-piece model."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path).get_piece_size()


def _scored(aligned: DataFrame, counts: DataFrame, id_col: str) -> DataFrame:
    """Alignments with sums over their links of what the corpus says of each pair.

    The counts are sent to all tasks. Their number is bounded by the vocabularies,
    not by the corpus: linked tokens overlap, so one holds the other or the end
    of one begins the other. Vocabularies of 50,000 and 32,000 tokens have about
    30 million such pairs, at 13 bytes each; texts use a small part of them.
    """
    table = counts.toArrow().sort_by("pair")
    held = aligned.sparkSession.sparkContext.broadcast(
        (table.column("pair").to_numpy().astype("<u4"), table.column("n").to_numpy(),
         table.column("best").to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = held.value
        for batch in batches:
            packed = batch.column("pairs").to_pylist()
            at = np.searchsorted(known, np.frombuffer(b"".join(packed), "<u4"))
            times = np.frombuffer(b"".join(batch.column("times").to_pylist()), "<u4").astype(np.int64)
            ends = np.cumsum([len(p) // 4 for p in packed], dtype=np.int64)
            sums = [np.diff(np.r_[0, np.r_[0, np.cumsum(times * values[at])][ends]])
                    for values in (best, n)]
            names = ["id", "n_a", "n_b", "n_groups", "n_links"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), *map(pa.array, sums), batch.column("groups_sha256")],
                [id_col, *names[1:], "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(
        score, f"`{id_col}` long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
               "count_sum long, groups_sha256 string")


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token alignments of all documents, to carry labels or logits between two models."""
    return align_tokens(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"),
                        tokenizer_file("piece_bpe_32k.model"))
