"""Jaccard similarity join of documents on their word n-grams.

Two documents are linked when their sets of n-grams overlap by a given share.
Overlaps are entries of the sparse product of the document by n-gram incidence
matrix with its transpose. The product is cut down by bounds that follow from
the sizes of the sets alone, so no link is lost:

1. Similar sets of sizes a and b share at least ``threshold * max(a, b)``
   n-grams. Of any fixed order of n-grams, only the first part of each set is
   indexed: enough that similar sets still share ``spare(size)`` of them.
2. The index tells how many sets hold each of these n-grams. A set that shares
   too few of its n-grams has no partner and leaves; of the others, only the
   rarest n-grams count as keys, so common passages connect nothing.
3. Sets connected by keys form groups. Short texts around a common passage can
   still form a large one, which grows with the corpus. Its sets are indexed
   again, now whole: most share too little and leave, the others part. Groups
   that stay large are split by the sizes of their sets, which are close in similar sets.
4. Within a group, in blocks of bounded size, overlap counts are added up row
   by row from the inverted index. A row is compared only with sets not yet linked, so a large group of
   copies costs about one row each and gives one link each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.components import components, join_by_key
from concord.llm.tables import documents, staged, utf8

WORDS = 5
PERCENT = 75
# Sets of a group that are compared in one task, with those of one other block.
BLOCK_SETS = 2048
# Index rows that a task holds before it passes them on.
HELD_ENTRIES = 1 << 21
# Index rows that are counted in one task, on average.
BUCKET_ENTRIES = 1 << 22
# Sets that are broadcast at once to where their texts lie.
BROADCAST_SETS = 1_000_000

ENTRY = np.dtype([("ngram", "<u4"), ("set", "<i8")])


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def ngram_set(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of ``text``.

    A-Z is lower-cased and words are runs without ASCII white space. A text of
    fewer words has its whole sequence as its only n-gram, one without words
    has none.
    """
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    grams = np.full(len(tokens) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        grams = _mix(grams + hashes[k:len(grams) + k])
    return np.unique(grams)


def set_id(grams: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes()))))


def least_overlap(size: int, percent: int) -> int:
    """n-grams that a set of ``size`` shares with any similar set, at least."""
    return -(-size * percent // 100)


def spare(size: int, percent: int) -> int:
    """n-grams that similar sets share within their indexed parts, at least."""
    return max(1, least_overlap(size, percent) // 5)


def set_sizes(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``(id_col, n_shingles, set)``: equal sets have equal ``set``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(grams), set_id(grams)) for text in utf8(batch.column(1))
                    for grams in (ngram_set(text, words),)]
            sizes, ids = np.array(sets, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(ids)], [id_col, "n_shingles", "set"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        measure, f"`{id_col}` {kind}, n_shingles long, set long")


def shared_ngrams(docs: DataFrame, ngrams: int, words: int, percent: int,
                  text_col: str, whole: bool = False) -> DataFrame:
    """``(set, ngram, sets, least)`` for indexed n-grams that several sets hold.

    ``sets`` counts these sets and ``least`` is the least of them. ``ngrams`` is
    the size of all sets together, from which the number of tasks follows. Sets
    are indexed in part, or ``whole``.
    """
    buckets = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                  ngrams // BUCKET_ENTRIES)

    def packed(entries: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.unique(np.concatenate(entries))
        home = rows["bucket"]
        cuts = np.flatnonzero(np.r_[True, home[1:] != home[:-1]])
        ends = [*cuts[1:].tolist(), len(rows)]
        slim = np.empty(len(rows), dtype=ENTRY)
        slim["ngram"], slim["set"] = rows["ngram"], rows["set"]
        return pa.RecordBatch.from_arrays(
            [pa.array(home[cuts].astype(np.int32)),
             pa.array([slim[a:b].tobytes() for a, b in zip(cuts.tolist(), ends)], pa.binary())],
            ["bucket", "entries"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, held = [], 0
        for batch in batches:
            for text in utf8(batch.column(0)):
                grams = ngram_set(text, words)
                if not len(grams):
                    continue
                first = grams if whole else grams[
                    :len(grams) - least_overlap(len(grams), percent) + spare(len(grams), percent)]
                rows = np.empty(len(first), dtype=[("bucket", "<u4"), *ENTRY.descr])
                rows["bucket"] = _mix(first) % np.uint64(buckets)
                rows["ngram"] = _mix(first) >> np.uint64(32)
                rows["set"] = set_id(grams)
                entries.append(rows)
                held += len(rows)
                if held > HELD_ENTRIES:
                    yield packed(entries)
                    entries, held = [], 0
        if entries:
            yield packed(entries)

    def share(table: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(part, dtype=ENTRY)
                               for part in table.column("entries").to_pylist()])
        order = np.lexsort((rows["set"], rows["ngram"]))
        ngram, held_by = rows["ngram"][order], rows["set"][order]
        new = np.r_[True, (ngram[1:] != ngram[:-1]) | (held_by[1:] != held_by[:-1])]
        ngram, held_by = ngram[new], held_by[new]
        starts = np.flatnonzero(np.r_[True, ngram[1:] != ngram[:-1]])
        counts = np.diff(np.r_[starts, len(ngram)])
        sets, least = np.repeat(counts, counts), np.repeat(held_by[starts], counts)
        several = sets > 1
        bucket = table.column("bucket")[0].as_py()
        return pa.table({
            "set": held_by[several], "ngram": ngram[several].astype(np.int64) + (bucket << 32),
            "sets": sets[several], "least": least[several]})

    return (docs.select(F.col(text_col).cast("string"))
            .mapInArrow(index, "bucket int, entries binary")
            .groupBy("bucket").applyInArrow(share, "set long, ngram long, sets long, least long"))


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first row of the component that links put it in."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    by_column = np.argsort(columns, kind="stable")
    holders = rows[by_column]
    starts = np.r_[0, np.cumsum(np.bincount(columns))]
    offsets = np.r_[0, np.cumsum(sizes)]
    root = np.full(len(sets), -1)
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first], waiting = first, [first]
        while waiting:
            row = waiting.pop()
            own = columns[offsets[row]:offsets[row + 1]]
            lengths = starts[own + 1] - starts[own]
            at = np.repeat(starts[own] - np.r_[0, np.cumsum(lengths)[:-1]], lengths)
            overlap = np.bincount(holders[at + np.arange(len(at))], minlength=len(sets))
            union = sizes + sizes[row] - overlap
            found = np.flatnonzero((root < 0) & (100 * overlap >= percent * union))
            root[found] = first
            waiting += found.tolist()
    return root


def key_ngrams(shared: DataFrame, distinct: DataFrame, bound: Column) -> DataFrame:
    """The rarest rows of ``shared`` for each set: similar sets have one in common.

    ``bound`` is the number of indexed n-grams that a set shares with a similar
    one, at least. Sets that share fewer with all others together have no row.
    """
    rank = "row_number() OVER (PARTITION BY set ORDER BY sets, ngram)"
    return (shared.selectExpr("set", "ngram", "least", f"{rank} AS rank",
                              "count(*) OVER (PARTITION BY set) AS held")
            .join(distinct, "set").where(F.col("rank") <= F.col("held") - bound + 1))


def join_texts(docs: DataFrame, sets: DataFrame, id_col: str) -> DataFrame:
    """``docs`` joined with ``sets`` by id, without moving any text.

    ``sets`` are broadcast in parts of about ``BROADCAST_SETS`` rows. Each part reads
    the texts again, which costs less than a shuffle of the whole corpus.
    """
    parts = -(-sets.count() // BROADCAST_SETS) or 1
    part = F.pmod(F.xxhash64(id_col), F.lit(parts))
    return reduce(DataFrame.union, [
        docs.join(F.broadcast(sets.where(part == k)), id_col) for k in range(parts)])


def parted(groups: DataFrame, docs: DataFrame, distinct: DataFrame, words: int, percent: int,
           id_col: str, text_col: str) -> DataFrame:
    """``groups`` with those of more than ``BLOCK_SETS`` sets parted by their whole sets."""
    large = groups.groupBy("b").count().where(F.col("count") >= BLOCK_SETS).select("b")
    if large.isEmpty():
        return groups
    large = F.broadcast(large)
    sets = staged(groups.join(large, "b").select(F.col("a").alias("set")).union(large)
                  .join(distinct, "set"), "large-groups")
    texts = join_texts(docs, sets.select(id_col).distinct(), id_col)
    shared = shared_ngrams(texts, sets.agg(F.sum("n_shingles")).first()[0], words, percent,
                           text_col, whole=True)
    least = F.ceil(F.col("n_shingles") * percent / F.lit(100)).cast("long")
    # The index may take two n-grams of a long set for one.
    keys = key_ngrams(shared, sets, least - F.floor(least / 64))
    links = keys.select(F.col("set").alias("a"), F.expr("min(set) OVER (PARTITION BY ngram)").alias("b"))
    return groups.join(large, "b", "left_anti").select("a", "b").union(components(links))


def split_by_size(members: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """``(set, group)`` with groups of more than ``BLOCK_SETS`` sets split by size.

    Sizes are put in classes so wide that similar sets are in one class or in
    two neighbouring ones. Each set joins the group of its class and, if it has
    sets of its own, of the class below, so similar sets have a group in common.
    """
    large = members.groupBy("group").count().where(F.col("count") > BLOCK_SETS).select("group")
    if large.isEmpty():
        return members
    large = F.broadcast(large)
    # Slightly wider than needed, so that rounding can't part similar sets.
    width = max(math.log(100 / percent), 0.01) * (1 + 1e-9)
    own = (members.join(large, "group").join(distinct.select("set", "n_shingles"), "set")
           .select("set", "group", F.floor(F.log("n_shingles") / width).alias("size")))
    below = own.withColumn("size", F.col("size") - 1).join(
        F.broadcast(own.select("group", "size").distinct()), ["group", "size"], "left_semi")
    split = own.unionByName(below).select("set", F.xxhash64("group", "size").alias("group"))
    return members.join(large, "group", "left_anti").select("set", "group").union(split)


def similar_sets(docs: DataFrame, sizes: DataFrame, words: int, percent: int, id_col: str,
                 text_col: str) -> DataFrame:
    """``(a, b)``: links that connect the sets of each component, a few for each set."""
    def bound(size):
        least = F.ceil(size * percent / F.lit(100)).cast("long")
        return F.greatest(F.lit(1), F.floor(F.ceil(least * percent / F.lit(100)) / 5))

    distinct = (sizes.where("n_shingles > 0").groupBy("set")
                .agg(F.first("n_shingles").alias("n_shingles"), F.min(id_col).alias(id_col)))
    ngrams = distinct.agg(F.sum("n_shingles")).first()[0] or 0
    shared = shared_ngrams(docs, ngrams, words, percent, text_col)
    keys = key_ngrams(shared, distinct, bound(F.col("n_shingles")))
    groups = parted(components(keys.select(F.col("set").alias("a"), F.col("least").alias("b"))),
                    docs, distinct, words, percent, id_col, text_col)
    members = staged(split_by_size(
        groups.union(groups.select("b", "b").distinct()).toDF("set", "group"), distinct, percent),
        "groups")
    blocks = members.groupBy("group").agg(F.count("*").alias("held")).withColumn(
        "blocks", F.ceil(F.col("held") / BLOCK_SETS))
    members = staged(
        join_by_key(members, blocks, "group", members.count()).join(distinct, "set")
        .withColumn("block", F.pmod(F.xxhash64("set"), "blocks"))
        .select(id_col, "set", "group", "blocks", "block"), "members")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [ngram_set(text, words).tobytes() for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("set", "group", "blocks", "block")),
                 pa.array(grams, pa.binary())], ["set", "group", "blocks", "block", "grams"])

    texts = docs.select(id_col, F.col(text_col).cast("string").alias("text"))
    held = join_texts(texts, members, id_col).drop(id_col).mapInArrow(
        fetch, "set long, group long, blocks long, block long, grams binary")
    tasks = 1 + members.count() // BLOCK_SETS
    paired = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "set", "group", "grams", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high")).withColumn(
        "task", F.pmod(F.xxhash64("group", "low", "high"), F.lit(tasks)))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("low", "ascending"),
                               ("high", "ascending"), ("set", "ascending")])
        ids = table.column("set").to_numpy()
        place = np.stack([table.column(c).to_numpy() for c in ("group", "low", "high")])
        cuts = np.flatnonzero(np.r_[True, (place[:, 1:] != place[:, :-1]).any(axis=0), True])
        grams, links = table.column("grams"), []
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            root = linked_rows([np.frombuffer(g, dtype=np.uint64)
                                for g in grams.slice(start, end - start).to_pylist()], percent)
            links.append(np.stack([ids[start:end], ids[start + root]]))
        a, b = np.concatenate(links, axis=1)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return paired.groupBy("task").applyInArrow(link, "a long, b long")


def link_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The component of similar documents that each document belongs to.

    Documents are linked when ``100 * |A and B| >= percent * |A or B|`` for
    their n-gram sets. Returns ``(id_col, n_shingles, component_id)``;
    ``component_id`` is the least id that links reach. Null, empty and blank
    texts have no n-grams and only themselves. Repeated rows keep their own
    row, an empty table gives none, and other columns are ignored.
    """
    sizes = staged(set_sizes(docs, words, id_col, text_col), "sets")
    links = components(similar_sets(docs, sizes, words, percent, id_col, text_col))
    grouped = sizes.where("n_shingles > 0").join(
        links.toDF("set", "root"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    least = grouped.groupBy("root").agg(
        F.min(id_col).alias("component_id"), F.count("*").alias("held"))
    return (join_by_key(grouped, least, "root", sizes.count())
            .select(id_col, "n_shingles", "component_id")
            .union(sizes.where("n_shingles = 0").select(id_col, "n_shingles", id_col)))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, at five words and 75 percent."""
    return link_documents(documents(spark, tables_dir))
