"""The prefix trie of conversations: what prompts share, and what a prefix cache saves.

Each sequence of first turns is a node. Its identity is a 128-bit exclusive or of
hashes of its turns, each salted with its place, so prefixes come from running
aggregates and no text is joined or shuffled. Long conversations are worked on in
blocks of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.llm.tables import staged
from concord.llm.tree_totals import subtree_totals

# Turn numbers, or conversation ids, that are handled together.
BLOCK = 10_000
NODE = ["depth", "a", "b"]
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def number_turns(turns: DataFrame, order: list[str | Column]) -> DataFrame:
    """``turns`` with ``place``, from 1 within ``conv_id`` by ``turn`` (null first), then ``order``.

    Rows are numbered within blocks of turn numbers, and the rows of earlier
    blocks are added, so one very long conversation is spread over tasks.
    """
    block = F.floor(F.col("turn") / BLOCK)
    rows = turns.withColumn("block", F.coalesce(block, F.lit(-1 << 62)).cast("long"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n"))
               .select("conv_id", "block",
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), *order)
    return (rows.withColumn("place", F.row_number().over(within))
            .join(earlier, ["conv_id", "block"])
            .withColumn("place", F.col("place") + F.col("earlier")).drop("block", "earlier"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of one or more turns: ``(conv_id, *NODE, bytes, own_a, own_b)``.

    ``own_*`` are the hashes of its last turn; without them they identify the parent.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    small = turns.select("conv_id", "turn", F.octet_length(text).cast("long").alias("bytes"),
                         F.xxhash64(F.lit("a"), role, text).alias("own_a"),
                         F.xxhash64(F.lit("b"), text, role).alias("own_b"))
    placed = (number_turns(small, ["own_a", "own_b"])
              .withColumn("own_a", F.xxhash64("place", "own_a"))
              .withColumn("own_b", F.xxhash64("own_b", "place"))
              .withColumn("block", F.floor((F.col("place") - 1) / BLOCK)))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "block").orderBy("place")
    zero = F.lit(0).cast("long")
    earlier = (placed.groupBy("conv_id", "block")
               .agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
               .select("conv_id", "block", F.coalesce(F.bit_xor("a").over(before), zero).alias("_a"),
                       F.coalesce(F.bit_xor("b").over(before), zero).alias("_b")))
    return (placed.withColumn("a", F.bit_xor("own_a").over(within))
            .withColumn("b", F.bit_xor("own_b").over(within))
            .join(earlier, ["conv_id", "block"])
            .select("conv_id", F.col("place").alias("depth"),
                    F.col("a").bitwiseXOR(F.col("_a")).alias("a"),
                    F.col("b").bitwiseXOR(F.col("_b")).alias("b"), "bytes", "own_a", "own_b"))


def _ends(conversations: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node: ``(*NODE, ends_sha256)``.

    Ids are joined in blocks of neighbouring numbers before the shuffle by node,
    and hashed as a stream in ascending order: a node where millions of
    conversations end costs one task some memory-bounded hashing of text.
    """
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node"))
    zero = F.lit(0).cast("long")
    root = F.struct(*[zero.alias(c) for c in NODE])
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")),
                                   lambda i: i.cast("string")), ",")
    joined = (conversations.join(last, "conv_id", "left")
              .select("conv_id", F.coalesce("node", root).alias("node")).select("conv_id", "node.*")
              .groupBy(*NODE, F.floor(F.col("conv_id") / BLOCK).alias("block"))
              .agg(ids.alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None

        def rows(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [dict(zip([*NODE, "ends_sha256"], [*n, h])) for n, h in done], pa.schema(
                    [*((c, pa.int64()) for c in NODE), ("ends_sha256", pa.string())]))

        for batch in batches:
            done = []
            for *key, _, text in zip(*(column.to_pylist() for column in batch.columns)):
                if key == node:
                    hashed.update(b"," + text.encode())
                    continue
                if hashed:
                    done.append((node, hashed.hexdigest()))
                node, hashed = key, hashlib.sha256(text.encode())
            yield rows(done)
        if hashed:
            yield rows([(node, hashed.hexdigest())])

    return (joined.repartition(*NODE).sortWithinPartitions(*NODE, "block")
            .mapInArrow(digest, "depth long, a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations, with totals of their subtrees.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; turns are
    ordered by ``turn``, null first, and equal ones in a fixed order of their
    content. Null role or text counts as empty. ``conversations`` lists the
    ``conv_id`` of all of them where some have no turns. Rows without ``conv_id``
    and other columns are ignored; an empty table gives no node.

    Returns one row per node: ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (over the subtree, bytes of last turns that further members
    repeat) and ``ends_sha256``, the digest of the ids that end here.
    """
    turns = turns.where("conv_id is not null")
    prefixes = staged(_prefixes(turns), "prefixes")
    conversations = (prefixes if conversations is None else conversations).select(
        F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    zero = F.lit(0).cast("long")
    root = (conversations.agg(F.count("conv_id").alias("n_convs"), F.min("conv_id").alias("conv_id"))
            .where("n_convs > 0")
            .select(*[zero.alias(c) for c in NODE], "n_convs", "conv_id", zero.alias("bytes"),
                    zero.alias("own_a"), zero.alias("own_b")))
    nodes = (prefixes.groupBy(*NODE)
             .agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
                  *[F.first(c).alias(c) for c in ("bytes", "own_a", "own_b")])
             .unionByName(root))
    nodes = staged(nodes.withColumn("id", F.monotonically_increasing_id()), "trie")
    above = nodes.select("id", "conv_id", (F.col("depth") + 1).alias("depth"),
                         F.col("a").alias("above_a"), F.col("b").alias("above_b"))
    linked = staged(
        nodes.withColumn("above_a", F.col("a").bitwiseXOR(F.col("own_a")))
        .withColumn("above_b", F.col("b").bitwiseXOR(F.col("own_b")))
        .join(above.withColumnsRenamed({"id": "parent", "conv_id": "parent_conv_id"}),
              ["depth", "above_a", "above_b"], "left")
        .select("id", "parent", "conv_id", *NODE, "parent_conv_id", "n_convs",
                ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")), "trie")
    children = (linked.where("parent is not null").groupBy(F.col("parent").alias("id"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    linked = (linked.join(children, "id", "left")
              .withColumn("n_children", F.coalesce("n_children", zero)))
    totals = subtree_totals(linked.select(
        "id", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        F.col("saved").alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    return (linked.join(totals, "id").join(_ends(conversations, prefixes), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")))
