"""Best-fit-decreasing packing of tokenized documents into training sequences.

The packing of a whole corpus depends only on how many pieces there are of
each length, and no length exceeds a sequence. So the plan is made from that
bounded histogram: best-fit decreasing over runs of equal pieces and runs of
equal bins instead of single ones, with the same result. Each piece then finds
its place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concord.llm.tables import documents, staged, tokenizer_file, utf8
from concord.llm.word_tokens import WordTokens

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces of one length that are ranked together in one task.
RANKED_TOGETHER = 100_000

PIECES = "piece int, start long, length long, ids_crc32 long"


class OpenBins:
    """Runs of open bins by remaining capacity, under a segment tree.

    A node is true if any capacity below it has an open bin, which finds the
    tightest bin for a length in logarithmic time.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _update(self, room: int) -> None:
        node = self.leaves + room
        self.any[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def add(self, room: int, first: int, bins: int) -> None:
        if bins and room:
            self.runs[room].append((first, bins))
            self._update(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._update(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of an open bin that holds ``length``."""
        node = self.leaves + length
        if self.any[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.any[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.any[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def plan_packing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Place ``counts[length]`` pieces of each length, longest first, best fit.

    A row places the pieces of ``length`` from rank ``first_rank`` on, up to
    the next row's: ``per_bin`` in each bin from ``first_bin`` on, starting at
    ``offset``.
    """
    bins, opened, plan = OpenBins(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            if room is None:
                room, new = capacity, -(-left // (capacity // length))
                bins.add(room, opened, new)
                opened += new
            first, run = bins.take(room)
            per_bin = min(room // length, left)
            used = min(run, left // per_bin)
            plan.append((length, rank, first, per_bin, capacity - room))
            bins.add(room, first + used, run - used)
            bins.add(room - per_bin * length, first, used)
            rank += used * per_bin
            left -= used * per_bin
    return pd.DataFrame(plan, columns=["length", "first_rank", "first_bin", "per_bin", "offset"],
                        dtype="int64").sort_values(["length", "first_rank"], ignore_index=True)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Lengths and checksums of each document's pieces of at most ``capacity`` ids.

    A document is its token ids and then ``end_id``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens.load(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            texts, rows = utf8(batch.column(1)), []
            found = tokens.encode(texts)
            row, ids = next(found, (None, b""))
            for at in range(len(texts)):
                parts = []
                while row == at:
                    parts.append(ids)
                    row, ids = next(found, (None, b""))
                packed = b"".join([*parts, end])
                rows += [(at, k, start // 4, (len(part := packed[start:start + 4 * capacity])) // 4,
                          zlib.crc32(part))
                         for k, start in enumerate(range(0, len(packed), 4 * capacity))]
            at, piece, start, length, crc = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), pa.array(crc)],
                [id_col, "piece", "start", "length", "ids_crc32"])

    rows = docs.select(id_col, F.col(text_col).cast("string"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{id_col}` {kind}, {PIECES}")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut. Returns a row per piece:
    ``(id_col, piece, start, length, ids_crc32, sequence_id, offset)``; the
    pieces of a sequence follow each other from offset 0 without a gap. A null
    or empty text is one piece that holds the end id alone. Repeated rows are
    packed as often as they occur, an empty table gives no rows, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    pieces = staged(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.sparkContext.broadcast(plan_packing(counts, capacity))

    blocks = 1 + sum(counts.values()) // RANKED_TOGETHER
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64(id_col, "piece"), F.lit(blocks)))
    ranked = pieces.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "block").orderBy(id_col, "piece", "ids_crc32")) - 1)
    before = (pieces.groupBy("length", "block").count()
              .withColumn("before", F.sum("count").over(
                  Window.partitionBy("length").orderBy("block")) - F.col("count"))
              .drop("count"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        steps = plan.value
        span = max(rank.max(), steps["first_rank"].max()) + 1
        row = np.searchsorted(steps["length"] * span + steps["first_rank"],
                              length * span + rank, side="right") - 1
        step = steps.iloc[row].reset_index(drop=True)
        nth = rank.reset_index(drop=True) - step["first_rank"]
        return pd.DataFrame({
            "sequence_id": step["first_bin"] + nth // step["per_bin"],
            "offset": step["offset"] + nth % step["per_bin"] * step["length"]})

    return (ranked.join(before, ["length", "block"])
            .withColumn("place", place("length", F.col("rank") + F.col("before")))
            .select(id_col, "piece", "start", "length", "ids_crc32", "place.*"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens for training."""
    return pack_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
