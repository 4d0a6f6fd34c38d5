"""Histogram bin expressions, computed exactly so every engine agrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from concord.functions.codes import col_


def centred_bin(x: Column | str, width: int) -> Column:
    """Centre of the width-``width`` bin holding integer ``x``.

    Bins are centred on multiples of the width and closed on the right:
    ``c - width/2 < x <= c + width/2``. Computed as
    ``width * ceil((2x - width) / (2 width))``; the quotient of two small
    integers is exact enough that ``ceil`` never lands on the wrong side.
    """
    v = col_(x).cast("long")
    return (F.ceil((v * 2 - width) / F.lit(2 * width)) * width).cast("long")


def shared_range_bin(x: Column | str, lo: Column, hi: Column, bins: int = 100) -> Column:
    """Bin 0..bins-1 of ``x`` on the range ``[lo, hi]`` shared by all groups.

    The bin width is ``(hi - lo) / (bins - 1)`` and bins are centred on
    ``lo + k * width``, so the least value is in bin 0 and the greatest in
    the last; an empty range puts everything in bin 0.
    """
    v = col_(x)
    k = F.ceil((v - lo) * (bins - 1) / (hi - lo) - 0.5)
    return F.when(hi == lo, F.lit(0)).otherwise(k).cast("int")


def hash_bucket(value: Column | str, buckets: int) -> Column:
    """The bucket, from 0, that a value's hash falls in."""
    return F.pmod(F.xxhash64(value), F.lit(buckets)).cast("int")
