"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.tables import staged

# Keys with a larger share of the rows than one in this many are joined by broadcast.
HOT_KEYS = 1000


def _state(links: DataFrame) -> tuple:
    """What tells two sets of links apart."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def join_by_key(rows: DataFrame, values: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``values``, where a few keys may hold most of the rows.

    ``values`` has one row for each key, with its number of rows in ``held``;
    ``total`` is their sum. Keys with more than one row in ``HOT_KEYS`` are
    joined by broadcast, where their rows lie: there are fewer than ``HOT_KEYS``
    of them at any size. All others are spread by a shuffle.
    """
    is_hot = F.col("held") > total / HOT_KEYS
    hot = F.broadcast(values.where(is_hot))
    return (rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(values.where(~is_hot), key))
        .drop("held"))


def components(links: DataFrame) -> DataFrame:
    """``(a, b)`` for every linked node but the least, ``b`` the least of its component.

    ``links`` has two columns ``a`` and ``b`` of one orderable type, in any
    direction. Each pass hangs the larger neighbours of a node on its least
    neighbour and then does the same for the smaller ones, so depths shrink
    fast and the number of links never grows. Passes are written to the shared
    folder; only a count and a checksum reach the driver.
    """
    links = links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = staged(links, "links")
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(
            F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("held"))
        larger = (join_by_key(both, least, "a", 2 * now[0]).where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a")
                   .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                   .where("a != b").distinct())
        links = staged(smaller, "links")
        before, now = now, _state(links)
    return links
