"""Words of texts as hashes, and their counts over a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.tables import utf8

# Words that a task holds before it adds them up and passes them on.
HELD_WORDS = 1 << 22


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words: runs without ASCII white space, A-Z lower-cased."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n, docs)``: occurrences of each word, and texts that hold it."""
    def added(texts: list[np.ndarray]) -> pa.RecordBatch:
        own = [np.unique(words, return_counts=True) for words in texts]
        words, at = np.unique(np.concatenate([w for w, _ in own]), return_inverse=True)
        n = np.bincount(at, np.concatenate([n for _, n in own]), len(words)).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(words), pa.array(n), pa.array(np.bincount(at, minlength=len(words)))],
            ["word", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = [], 0
        for batch in batches:
            for text in utf8(batch.column(0)):
                texts.append(word_hashes(text))
                held += len(texts[-1])
                if held > HELD_WORDS:
                    yield added(texts)
                    texts, held = [], 0
        if texts:
            yield added(texts)

    return (docs.select(F.col(text_col).cast("string"))
            .mapInArrow(count, "word long, n long, docs long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start up to its end, one range after the other."""
    lengths = ends - starts
    return np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
