"""Byte-level BPE encoding and decoding.

The merge order of a word is found with a segment tree over the ranks of its
adjacent pairs. The root names the leftmost pair of lowest rank; merging it
changes at most three leaves, each in logarithmic time, until no pair can merge.
So even a very long word takes time in proportion to its length times its
logarithm. Words that occur again are looked up.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.tables import documents, tokenizer_file

# How the byte-level tokenizers split a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words kept per Python worker, about 120 MB.
CACHED_WORDS = 500_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files.

    Printable bytes stand for themselves, the others for letters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteBpe:
    """A tokenizer from the vocabulary and merges of a tokenizer file."""

    _loaded: dict[str, ByteBpe] = {}

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, letters = content["model"], byte_letters()
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.size = 1 + max(*vocab.values(), *self.special.values())
        self.token_bytes = [b""] * self.size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(letters[c] for c in token) if i not in \
                self.special.values() else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = [vocab[letter] for letter, _ in
                         sorted(letters.items(), key=lambda item: item[1])]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {vocab[a] * self.size + vocab[b]: rank
                      for rank, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cached_words = cached_words
        self.words: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def merge(self, ids: list[int]) -> list[int]:
        """Merge adjacent ids, lowest rank first and leftmost among equals."""
        n, size, ranks = len(ids), self.size, self.ranks
        never = len(self.merged) * n
        # Leaf n + i: rank and place of the pair that starts at i.
        tree = [never] * (2 * n)
        for i in range(n - 1):
            rank = ranks.get(ids[i] * size + ids[i + 1])
            if rank is not None:
                tree[n + i] = rank * n + i
        for node in range(n - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(i: int, value: int) -> None:
            node = n + i
            tree[node] = value
            while node > 1:
                a, b = tree[node], tree[node ^ 1]
                node >>= 1
                least = a if a < b else b
                if tree[node] == least:
                    break
                tree[node] = least

        def rank_pair(i: int, j: int) -> None:
            rank = ranks.get(ids[i] * size + ids[j])
            put(i, never if rank is None else rank * n + i)

        while n > 1 and tree[1] < never:
            rank, i = divmod(tree[1], n)
            j = after[i]
            ids[i], ids[j] = self.merged[rank], -1
            after[i] = k = after[j]
            put(j, never)
            if k < n:
                before[k] = i
                rank_pair(i, k)
            else:
                put(i, never)
            if before[i] >= 0:
                rank_pair(before[i], i)
        return [i for i in ids if i >= 0]

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self.words)
        if len(self.words) + len(new) > self.cached_words:
            self.words.clear()
            new = words
        for word in new:
            ids = self.merge([self.byte_ids[b] for b in word.encode()])
            self.words[word] = np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; special tokens' strings in it give their ids."""
        parts = self.split_special.split(text) if self.split_special else [text]
        packed = []
        for part in parts:
            if part in self.special:
                packed.append(np.array([self.special[part]], dtype="<u4").tobytes())
                continue
            words = WORDS.findall(part)
            self._learn(set(words))
            packed += map(self.words.__getitem__, words)
        return np.frombuffer(b"".join(packed), dtype="<u4")

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def check_round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode and decode every text and return digests of both results.

    Returns ``(id_col, n_tokens, ids_sha256, decoded_sha256)``: digests of the
    decimal ids joined by commas and of the decoded text in UTF-8. A null text
    counts as empty and has no ids. Repeated rows keep their own row, an empty
    table gives none, and other columns are ignored.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.load(tokenizer)
        decimals = [str(i) for i in range(bpe.size)]
        for batch in batches:
            rows = []
            for value in batch.column(1):
                ids = bpe.encode(value.as_py() or "").tolist()
                listed = ",".join(map(decimals.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            counts, encoded, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(id_col, F.col(text_col).cast("string"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        digest, f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents' ids and decoded texts, to compare tokenizations."""
    return check_round_trip(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
