"""Lines that several documents repeat, kept only in the first of them.

Menus, notices and licence lines recur in thousands of pages. Distinct repeated
lines go into minimal perfect hashes, one per shard of the lines, whose arrays
hold a fingerprint, the number of documents and the first document of each. The
documents send the hashes of their lines past these arrays; no line is joined with
another. A shard's arrays meet the documents block by block, so a line that every
document holds adds one hash to each document and overloads no task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.hash_index import HashIndex
from concord.llm.tables import documents, staged, utf8

# White space around a line that makes no difference.
MARGIN = b" \t\n\v\f\r"
MIN_CHARS = 10
# Lines in the arrays of one shard, about 26 bytes each.
SHARD_LINES = 1 << 21
NO_ID = (1 << 63) - 1


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line as compared, or None if it is too short to count."""
    key = line.strip(MARGIN).lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def _digests(text: bytes, min_chars: int) -> bytes:
    """Hashes of the distinct lines that count."""
    found = {line_digest(line, min_chars) for line in text.split(b"\n")}
    return b"".join(found - {None})


def _halves(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(packed, "<u8").reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _repeated_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """``(a, b, n, first)`` of lines in two or more documents."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [_digests(text, min_chars) for text in utf8(batch.column(1))]
            a, b = _halves(b"".join(packed))
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False),
                            [len(p) // 16 for p in packed])
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(ids)],
                ["a", "b", "id"])

    return staged(rows.mapInArrow(split, "a long, b long, id long")
                  .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"),
                                         F.max("id").alias("last"))
                  .where("first < last").drop("last"), "repeated-lines")


def _index(lines: DataFrame, shards: int) -> DataFrame:
    """``(shard, packed)``: the arrays of each shard of the repeated lines."""
    def build(table: pa.Table) -> pa.Table:
        a, b, n, first, shard = (table.column(c).to_numpy() for c in ("a", "b", "n", "first", "shard"))
        index = HashIndex.build(a.view(np.uint64), b.view(np.uint64), n, first)
        return pa.table({"shard": pa.array(shard[:1]), "packed": [index.to_bytes()]},
                        pa.schema([("shard", pa.int32()), ("packed", pa.binary())]))

    return (lines.withColumn("shard", F.pmod("a", F.lit(shards)).cast("int"))
            .groupBy("shard").applyInArrow(build, "shard int, packed binary"))


def _superfluous(rows: DataFrame, index: DataFrame, shards: int, blocks: int,
                 min_chars: int) -> DataFrame:
    """``(id, packed)``: hashes of each document's lines that an earlier document holds."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                both = np.frombuffer(_digests(text, min_chars), "<u8").reshape(-1, 2)
                # As pmod() of the signed value does it.
                shard = both[:, 0].astype("<i8") % shards
                out += [(int(s), i, both[shard == s].tobytes()) for s in np.unique(shard)]
            shard, ids, packed = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), pa.array(ids, pa.int64()),
                 pa.array(packed, pa.binary())], ["shard", "id", "packed"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = held = None
        for batch in batches:
            ids, dropped = [], []
            for shard, block, is_index, i, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if is_index:
                    place, held = (shard, block), HashIndex.from_bytes(packed)
                elif place == (shard, block):
                    known, first = held.owned_by(*_halves(packed))
                    known &= first != i
                    if known.any():
                        ids.append(i)
                        dropped.append(np.frombuffer(packed, "V16")[known].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(dropped, pa.binary())], ["id", "packed"])

    questions = (rows.mapInArrow(ask, "shard int, id long, packed binary")
                 .select("shard", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                         F.lit(False).alias("is_index"), "id", "packed"))
    arrays = index.select("shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                          F.lit(True).alias("is_index"), F.lit(None).cast("long").alias("id"),
                          "packed")
    return (questions.unionByName(arrays).repartition("shard", "block")
            .sortWithinPartitions("shard", "block", F.desc("is_index"))
            .mapInArrow(answer, "id long, packed binary")
            .groupBy("id").agg(F.collect_list("packed").alias("packed")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    r"""Every text without the lines that a document of smaller id holds as well.

    Texts are split at ``\n``. Lines are compared without white space around them
    and with A-Z lower-cased; those of fewer than ``min_chars`` characters always
    stay. The document with the smallest id (a long) keeps all its copies of a
    line. Rows with one id are one document; a null id counts as greater than all
    others. A null or empty text is one empty line. Other columns are ignored and
    an empty table gives no rows.

    Returns ``(id_col, text, n_lines, n_dropped)`` for every row, ``n_lines``
    before dropping.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.col(text_col).cast("string").alias("text"))
    lines = _repeated_lines(rows, min_chars)
    shards = max(1, math.ceil(lines.count() / SHARD_LINES))
    # Hashes stream past the arrays, so blocks only spread the work over the session's tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, tasks // shards)
    superfluous = _superfluous(rows, _index(lines, shards), shards, blocks, min_chars)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, packed in zip(utf8(batch.column(1)), batch.column(2).to_pylist()):
                old = new = text.split(b"\n")
                if packed:
                    gone = {p[k:k + 16] for p in packed for k in range(0, len(p), 16)}
                    new = [line for line in old if line_digest(line, min_chars) not in gone]
                texts.append(b"\n".join(new))
                before.append(len(old))
                dropped.append(len(old) - len(new))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                ["id", "text", "n_lines", "n_dropped"])

    return (rows.join(superfluous, "id", "left").select("id", "text", "packed")
            .mapInArrow(keep, "id long, text string, n_lines long, n_dropped long")
            .select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "text", "n_lines",
                    "n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of all documents, and digests of what is left of their texts."""
    return (drop_repeated_lines(documents(spark, tables_dir))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
