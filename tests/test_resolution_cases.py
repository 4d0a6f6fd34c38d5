"""The resolution rule on hand-built cases with known answers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from helpers import as_dict, reports, vocabulary

APC, DAMS = "hes_apc", "dams"

# One participant for each step of the rule that can decide.
BASIC_CASES = {
    "a": ([("G", APC, 2011), ("D", APC, 2014), ("K", DAMS, 2009)], "D"),  # latest date
    "b": ([("N", APC, 2003), ("M", DAMS, 2008), ("N", DAMS, 2001)], "M"),  # counts per source
    "c": ([("L", DAMS, 2015), ("P", APC, 2015)], "P"),  # source rank
    "d": ([("B", APC, 2010), ("A", APC, 2010)], "A"),  # population rank
    "e": ([("S", APC, 2012), ("G", DAMS, 1999)], "G"),  # usable beats other
    "f": ([("X", APC, 2016), ("S", "hes_op", 2010)], "S"),  # other beats unknown
    "g": ([("Z", APC, 2013), ("X", "hes_op", 2014)], "99"),  # unknown alone
}

# Cases for the finer points of the rule.
EXTRA_CASES = {
    "frequency": ([("B", DAMS, 1990), ("B", DAMS, 1991), ("A", APC, 2000)], "B"),
    "per_source": ([("A", DAMS, 1990), ("A", DAMS, 1991), ("A", APC, 1990), ("A", APC, 1991),
                    ("B", APC, 1980), ("B", APC, 1981), ("B", APC, 1982)], "B"),
    "distinct_dates": ([("B", DAMS, 1990)] * 3 + [("A", DAMS, 2000)], "A"),
    "unranked_source": ([("A", "hes_op", 2000)], "99"),
    "unknown_only": ([("Z", DAMS, 2000)], "99"),
    "other_from_unranked": ([("S", "hes_op", 2000), ("A", "hes_op", 2001)], "S"),
    "usable_r_beats_s": ([("S", APC, 2000), ("S", APC, 2001), ("S", APC, 2002),
                          ("R", DAMS, 1990)], "R"),
}


def _rows(cases):
    return [(pid, code, source, year) for pid, (reps, _) in cases.items()
            for code, source, year in reps]


def test_published_view_matches_dataframe(spark, tmp_path):
    from concord.sources import store as st
    store = st.Store(str(tmp_path / "store"), "view_check")
    st.create_store(spark, store, vocabulary(spark).drop("uid"))
    rows = _rows(BASIC_CASES)
    reports(spark, rows).write.mode("append").parquet(store.path("reported_ethnicity"))
    st.publish(spark, store)
    view = as_dict(spark.table(store.table_name(st.RESOLVED_VIEW)), "participant_id",
                   "best_ethnicity_code")
    assert view == {pid: expected for pid, (_, expected) in BASIC_CASES.items()}
    st.drop_store(spark, store)
