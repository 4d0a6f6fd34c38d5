"""Subtree totals of very large trees by parallel contraction.

A tree as deep as its longest chain would need as many joins if it were summed
level by level. Here each round removes all leaves (rake) and about a third of
every chain of nodes with one child (compress), whatever the shape, so the number
of rounds grows with the logarithm of the tree. A removed node leaves its sum with
its parent and a note of what its own total still lacks. At the end these notes
are followed to recover the total of every node.

A node keeps the number and the exclusive or of its children's ids. Once a single
child is left, the latter is its id. So messages go from node to node by unique
ids, and a node with millions of children is no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.tables import staged


def _sent(nodes: DataFrame, to: str, values: list[str], kids: Column, kid_xor: Column,
          parent: Column | None = None, with_values: bool = True) -> DataFrame:
    """Messages to other nodes, in the shape of nodes; ``own`` marks nodes themselves."""
    return nodes.select(
        F.col(to).alias("id"), (F.lit(None).cast("long") if parent is None else parent).alias("parent"),
        kids.cast("long").alias("kids"), kid_xor.cast("long").alias("kid_xor"),
        *[(F.col(v) if with_values else F.lit(0).cast("long")).alias(v) for v in values],
        F.lit(False).alias("own"))


def _delivered(nodes: DataFrame, messages: DataFrame, values: list[str]) -> DataFrame:
    """Nodes with their messages added up, in one shuffle by node id."""
    own = F.col("own")
    return (nodes.withColumn("own", F.lit(True)).unionByName(messages).groupBy("id")
            .agg(F.coalesce(F.max(F.when(~own, F.col("parent"))),
                            F.max(F.when(own, F.col("parent")))).alias("parent"),
                 F.sum("kids").alias("kids"), F.bit_xor("kid_xor").alias("kid_xor"),
                 *[F.sum(v).alias(v) for v in values]))


def _rake(nodes: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame]:
    leaf = (F.col("kids") == 0) & F.col("parent").isNotNull()
    leaves = nodes.where(leaf)
    return (leaves.withColumn("rest", F.lit(None).cast("long")),
            _delivered(nodes.where(~leaf),
                       _sent(leaves, "parent", values, F.lit(-1), F.col("id")), values))


def _compress(nodes: DataFrame, values: list[str], turn: int) -> tuple[DataFrame, DataFrame]:
    def rank(node: str) -> Column:
        return F.xxhash64(F.lit(turn), node)

    # A node above its parent and its child in this round's random order: never two in a row.
    inner = ((F.col("kids") == 1) & F.col("parent").isNotNull()
             & (rank("id") > rank("parent")) & (rank("id") > rank("kid_xor")))
    removed = nodes.where(F.coalesce(inner, F.lit(False)))
    to_parent = _sent(removed, "parent", values, F.lit(0), F.col("id").bitwiseXOR(F.col("kid_xor")))
    to_child = _sent(removed, "kid_xor", values, F.lit(0), F.lit(0), F.col("parent"), False)
    return (removed.withColumn("rest", F.col("kid_xor")),
            _delivered(nodes.where(~F.coalesce(inner, F.lit(False))),
                       to_parent.unionByName(to_child), values))


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``(id, *values)``: for each node, ``values`` summed over the node and all below it.

    ``nodes`` has ``id`` and ``parent``, longs, and the ``values``, longs. Ids are
    unique; roots have a null parent, and every other parent is a node. Other
    columns are ignored. An empty table gives none. State between rounds lies in
    the shared folder; only whether nodes are left reaches the driver.
    """
    nodes = nodes.select("id", "parent", *values)
    kids = nodes.where("parent is not null").select(
        F.col("parent").alias("id"), F.lit(None).cast("long").alias("parent"),
        F.lit(1).cast("long").alias("kids"), F.col("id").alias("kid_xor"),
        *[F.lit(0).cast("long").alias(v) for v in values], F.lit(False).alias("own"))
    none = F.lit(0).cast("long")
    left = staged(_delivered(nodes.select("id", "parent", none.alias("kids"), none.alias("kid_xor"),
                                          *values), kids, values), "tree")
    notes, turn = None, 0
    while not left.where("parent is not null").isEmpty():
        turn += 1
        leaves, raked = _rake(left, values)
        inner, contracted = _compress(raked, values, turn)
        # Removed nodes are written with those left, so the round is computed once.
        shape = ["id", "parent", "kids", "kid_xor", *values]
        outcome = staged(
            leaves.select(*shape, "rest", F.lit(True).alias("gone"))
            .unionByName(inner.select(*shape, "rest", F.lit(True).alias("gone")))
            .unionByName(contracted.select(*shape, F.lit(None).cast("long").alias("rest"),
                                           F.lit(False).alias("gone"))), "tree")
        gone = outcome.where("gone").select("id", "rest", *values)
        notes = gone if notes is None else notes.unionByName(gone)
        left = outcome.where("not gone").select(*shape)
    roots = left.select("id", F.lit(None).cast("long").alias("rest"), *values)
    return _expanded(roots if notes is None else notes.unionByName(roots), values)


def _expanded(notes: DataFrame, values: list[str]) -> DataFrame:
    """Follow what each note still lacks, twice as far in every pass."""
    notes = staged(notes, "tree-notes")
    while not notes.where("rest is not null").isEmpty():
        rest = notes.select(F.col("id").alias("_id"), F.col("rest").alias("_rest"),
                            *[F.col(v).alias(f"_{v}") for v in values])
        open_notes = notes.where("rest is not null").join(rest, F.col("rest") == F.col("_id"))
        notes = staged(notes.where("rest is null").unionByName(open_notes.select(
            "id", F.col("_rest").alias("rest"),
            *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])), "tree-notes")
    return notes.select("id", *values)
