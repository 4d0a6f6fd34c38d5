"""Text quality from a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table of scores by bin, and so have a few
pairs of features. The tables are learned by boosting: shallow trees on one
feature or pair at a time, in turn. A score is the sum of looked-up values,
so it can be read and checked feature by feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.tables import documents, staged, utf8

# Labelled rows that a model is fitted on, at most; a hash of the id picks them.
TRAINING_ROWS = 200_000
ACCEPTED = 0.7

FEATURES = ["log_bytes", "upper_share", "digit_share", "symbol_share", "word_bytes",
            "line_bytes", "distinct_words", "distinct_lines", "worst_line_symbols",
            "worst_line_upper", "marked_words"]

_CODES = np.arange(256)
_UPPER = (_CODES >= ord("A")) & (_CODES <= ord("Z"))
_DIGIT = (_CODES >= ord("0")) & (_CODES <= ord("9"))
_SYMBOL = np.isin(_CODES, list(b"!\"#$%&*+/:;<=>?@[\\]^_`{|}~"))


def text_features(text: bytes) -> list[float]:
    """The values of ``FEATURES`` for one text; all 0 for one without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    codes = np.frombuffer(text, dtype=np.uint8)
    counts = np.bincount(codes, minlength=256)
    starts = np.r_[0, np.flatnonzero(codes[:-1] == 10) + 1]
    lengths = np.diff(np.r_[starts, len(codes)]) + 20
    symbols, upper = _SYMBOL[codes], _UPPER[codes]
    lines = text.split(b"\n")
    return [
        np.log(len(text)),
        counts[_UPPER].sum() / len(text),
        counts[_DIGIT].sum() / len(text),
        counts[_SYMBOL].sum() / len(text),
        sum(map(len, words)) / len(words),
        len(text) / len(lines),
        len(set(words)) / len(words),
        len(set(lines)) / len(lines),
        (np.add.reduceat(symbols, starts, dtype=np.int64) / lengths).max(),
        (np.add.reduceat(upper, starts, dtype=np.int64) / lengths).max(),
        np.count_nonzero(symbols[:-1] & (codes[1:] <= 32)) / len(words),
    ]


def _steps(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """The values of a tree with ``leaves`` leaves over ordered bins."""
    edges = [0, len(weight)]
    sums = np.r_[0.0, np.cumsum(gradient)], np.r_[0.0, np.cumsum(weight)]

    def gain(start, end):
        return (sums[0][end] - sums[0][start]) ** 2 / (sums[1][end] - sums[1][start] + 1.0)

    for _ in range(leaves - 1):
        best = max(((gain(a, k) + gain(k, b) - gain(a, b), k)
                    for a, b in zip(edges, edges[1:]) if b - a > 1
                    for k in (a + 1 + int(np.argmax(gain(a, np.arange(a + 1, b))
                                                    + gain(np.arange(a + 1, b), b))),)),
                   default=(0.0, 0))
        if best[0] <= 1e-9:
            break
        edges = sorted([*edges, best[1]])
    out = np.empty(len(weight))
    for a, b in zip(edges, edges[1:]):
        out[a:b] = (sums[0][b] - sums[0][a]) / (sums[1][b] - sums[1][a] + 1.0)
    return out


class AdditiveModel:
    """Lookup tables over bins of single features and of pairs of features."""

    def __init__(self, bins: int = 32, pair_bins: int = 8, pairs: int = 6, rounds: int = 60,
                 rate: float = 0.2):
        self.bins, self.pair_bins, self.n_pairs = bins, pair_bins, pairs
        self.rounds, self.rate = rounds, rate

    def _binned(self, values: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(c, values[:, k], side="right")
                         for k, c in enumerate(cuts)])

    def _cuts(self, values: np.ndarray, bins: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))
                for column in values.T]

    def fit(self, values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        share = (labels.sum() + 0.5) / (len(labels) + 1.0)
        self.base = float(np.log(share / (1 - share)))
        self.cuts = self._cuts(values, self.bins)
        self.pair_cuts = self._cuts(values, self.pair_bins)
        one, two = self._binned(values, self.cuts), self._binned(values, self.pair_cuts)
        self.tables = [np.zeros(self.bins) for _ in self.cuts]
        self.pairs, self.pair_tables = [], []
        total = np.full(len(labels), self.base)

        def residual():
            chance = 1 / (1 + np.exp(-total))
            return labels - chance, chance * (1 - chance)

        for _ in range(self.rounds):
            for k, table in enumerate(self.tables):
                gradient, weight = residual()
                step = self.rate * _steps(np.bincount(one[k], gradient, self.bins),
                                          np.bincount(one[k], weight, self.bins), leaves=3)
                table += step
                total += step[one[k]]

        cells = self.pair_bins ** 2
        gradient, weight = residual()

        def gain(pair):
            cell = two[pair[0]] * self.pair_bins + two[pair[1]]
            return (np.bincount(cell, gradient, cells) ** 2
                    / (np.bincount(cell, weight, cells) + 1.0)).sum()

        self.pairs = sorted(combinations(range(len(self.cuts)), 2), key=gain)[-self.n_pairs:]
        self.pair_tables = [np.zeros((self.pair_bins, self.pair_bins)) for _ in self.pairs]
        for _ in range(self.rounds // 2):
            for (i, j), table in zip(self.pairs, self.pair_tables):
                gradient, weight = residual()
                cell = two[i] * self.pair_bins + two[j]
                grid = [np.bincount(cell, x, cells).reshape(table.shape)
                        for x in (gradient, weight)]
                halves = _steps(grid[0].sum(axis=1), grid[1].sum(axis=1), leaves=2)
                step = np.empty(table.shape)
                for value in np.unique(halves):
                    rows = halves == value
                    step[rows] = self.rate * _steps(grid[0][rows].sum(axis=0),
                                                    grid[1][rows].sum(axis=0), leaves=2)
                table += step
                total += step.ravel()[cell]
        return self

    def score(self, values: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        one, two = self._binned(values, self.cuts), self._binned(values, self.pair_cuts)
        total = np.full(len(values), self.base)
        for bins, table in zip(one, self.tables):
            total += table[bins]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[two[i], two[j]]
        return 1 / (1 + np.exp(-total))


def with_features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([text_features(t) for t in utf8(batch.column(1))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(values), pa.list_(pa.float64()))],
                [id_col, "features"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        measure, f"`{id_col}` {kind}, features array<double>")


def held_out(id_col: str = "doc_id"):
    """The quarter of ids whose labels no model sees."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every text, as learned from labelled ones.

    ``labels`` has ``id_col`` and ``quality`` (0 or 1, null: unlabelled). The
    model is fitted on the driver, on at most about ``training_rows`` labelled
    rows outside the held-out quarter. Returns ``(id_col, held_out, score,
    predicted)``; ``predicted`` is 1 from a score of 0.7 on. Null and empty
    texts are scored like texts without words, and without labels every text
    scores 0.5. Repeated rows keep their own row; other columns are ignored.
    """
    features = staged(with_features(docs, id_col, text_col), "features")
    known = (labels.where(F.col("quality").isNotNull() & ~held_out(id_col))
             .select(id_col, "quality"))
    share = min(1.0, training_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < F.lit(share * (1 << 20)))
    rows = features.join(picked, id_col).orderBy(id_col, "quality").toPandas()
    model = None
    if len(rows):
        model = AdditiveModel().fit(np.stack(rows["features"].tolist()),
                                    rows["quality"].to_numpy(dtype=float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES))
            scores = model.score(values) if model else np.full(len(values), 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores)], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (features.mapInArrow(score, f"`{id_col}` {kind}, score double")
            .select(id_col, held_out(id_col).alias("held_out"), "score",
                    (F.col("score") >= ACCEPTED).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the table of labels."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return score_quality(documents(spark, tables_dir), labels)
