"""Token ids of words, for tokenizers that never join text across white space.

Such a tokenizer gives a text the ids of its words in turn, so a text can be
cut at any white space and a word needs encoding only once. Encoding the
distinct words of a batch costs a fraction of encoding its whole texts, and
gives the same ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

from concord.llm.worker_cache import RecentWords

SPACE = re.compile(rb"[\x09-\x0d ]")
# Bytes of text whose words are looked up together, and of new words encoded in
# one call.
BATCH_BYTES = 1 << 20
CALL_BYTES = 1 << 16
# Bytes of words and ids kept per Python worker.
CACHE_BYTES = 200_000_000
# Between a word and marks after it, which the tokenizer splits off.
BEFORE_MARKS = re.compile(rb"(?<=[a-z0-9])(?=[.,;:!?)])")
# Stands between words that are encoded in one call; a digit is always a token
# of its own.
SEPARATOR = "0"


def split_at_space(text: bytes, size: int) -> Iterator[bytes]:
    """Parts of ``text`` of about ``size`` bytes, cut only at white space."""
    start = 0
    while len(text) - start > size:
        cut = SPACE.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:] if start else text


def balanced_batches(texts: Iterable[bytes], size: int) -> Iterator[list[tuple[int, bytes]]]:
    """``(row, part)`` lists of about ``size`` bytes; long texts give several parts."""
    batch, held = [], 0
    for row, text in enumerate(texts):
        for part in split_at_space(text, size):
            if batch and held + len(part) > size:
                yield batch
                batch, held = [], 0
            batch.append((row, part))
            held += len(part)
    if batch:
        yield batch


class WordTokens:
    """Ids of words as little-endian unsigned 32-bit integers, kept per worker."""

    _loaded: dict[str, WordTokens] = {}

    def __init__(self, path: str, cache_bytes: int = CACHE_BYTES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = RecentWords(cache_bytes, lambda item: 150 + len(item[0]) + len(item[1]))
        apart = self._encode([SEPARATOR, "a", "b"])
        if len(apart[0]) != 1 or self._encode([f"a {SEPARATOR}\nb"])[0] != [
                *apart[1], *apart[0], *apart[2]]:
            raise ValueError(f"{path} joins text across white space; its words have no own ids")
        self.separator = apart[0][0]
        same, marked, word, mark = self._encode(["AbC", "abc).", "abc", ")."])
        # Then case makes no difference, and a word's marks have ids of their own.
        self.plain = same == word and marked == word + mark

    @classmethod
    def load(cls, path: str) -> WordTokens:
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_joined(self, words: list[bytes]) -> list[bytes]:
        ids = np.array(self._encode([b" 0 ".join(words).decode()])[0], dtype="<u4")
        ends = [*np.flatnonzero(ids == self.separator).tolist(), len(ids)]
        packed = ids.tobytes()
        return [packed[4 * start:4 * end] for start, end in
                zip([0, *(end + 1 for end in ends)], ends)]

    def _encode_new(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word; those that can't be told apart in one call get their own."""
        alone = [word for word in words if b"0" in word or b"<|" in word]
        words[:] = [word for word in words if not (b"0" in word or b"<|" in word)]
        out, joined, held = [], [], 0
        for word in words:
            joined.append(word)
            held += len(word)
            if held > CALL_BYTES:
                out += self._encode_joined(joined)
                joined, held = [], 0
        if joined:
            out += self._encode_joined(joined)
        words += alone
        return out + [np.array(self._encode([word.decode()])[0], dtype="<u4").tobytes()
                      for word in alone]

    def _words(self, text: bytes) -> list[bytes]:
        """The words of a text, so that ``End``, ``end.`` and ``end,`` share one."""
        if self.plain and b"<|" not in text:
            text = BEFORE_MARKS.sub(b" ", text.lower())
        return text.split()

    def encode(self, texts: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
        """``(row, packed ids)`` for each part of each text, in order."""
        for batch in balanced_batches(texts, BATCH_BYTES):
            parts = [(row, self._words(part)) for row, part in batch]
            self.words.learn({word for _, words in parts for word in words}, self._encode_new)
            ids = self.words.__getitem__
            for row, words in parts:
                yield row, b"".join(map(ids, words))
