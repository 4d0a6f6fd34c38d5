"""Column expressions for codes, ranks and dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from concord.policy import LEGACY_CODES


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_legacy_code(code: Column | str) -> Column:
    """True for the single-digit legacy codes '0' to '9'; '99' is not one."""
    return col_(code).isin(*LEGACY_CODES)


def keeps_code(code: Column | str) -> Column:
    """The extract filter on codes: present and not a legacy digit.

    Written as a conjunction so that a null code is dropped explicitly rather
    than through three-valued logic.
    """
    c = col_(code)
    return c.isNotNull() & ~c.isin(*LEGACY_CODES)


def rank_in(value: Column | str, order: Sequence[str]) -> Column:
    """1-based position of ``value`` in ``order``, or null when absent."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), col_(value))
    return F.when(pos > 0, pos.cast("int"))


def calendar_date(ts: Column | str) -> Column:
    """The calendar day of a zone-less time stamp (or a date, unchanged)."""
    return col_(ts).cast("date")


def iso_date_text(d: Column | str) -> Column:
    """A date written as yyyy-mm-dd text, null staying null."""
    return F.date_format(col_(d), "yyyy-MM-dd")


def parse_iso_date(text: Column | str) -> Column:
    """Parse yyyy-mm-dd text to a date; malformed text gives null."""
    t = col_(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
