"""Late admission reports and their effect on resolutions, on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from concord import schemas
from concord.plans import history as hist

from helpers import reports, vocabulary

DAMS = "dams"


def _apc(spark, rows):
    """Admission rows ``(participant, ethnos, admitted, extract)``."""
    full = [(i, p, e, t, "P1", "11", "", x) for i, (p, e, t, x) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.APC)


def test_late_report_effect(spark):
    day, ts = dt.date, dt.datetime
    stored = reports(spark, [("p1", "A", DAMS, 2000), ("p2", "A", DAMS, 2021)])
    apc = _apc(spark, [
        # p1: an on-time and a late report of the same code; the answer stays B.
        ("p1", "B", ts(2020, 5, 10), day(2020, 6, 30)),
        ("p1", "B", ts(2020, 5, 11), day(2020, 12, 31)),
        # p2: an admission before the first extract is due in that extract;
        # the late second report makes C the most frequent.
        ("p2", "C", ts(2019, 1, 5), day(2020, 3, 31)),
        ("p2", "C", ts(2019, 2, 1), day(2020, 9, 30)),
        # p3: resolved only through a late report.
        ("p3", "D", ts(2020, 1, 1), day(2020, 6, 30)),
        # p4: one admission delivered on time and again later: not late.
        ("p4", "D", ts(2020, 4, 2), day(2020, 6, 30)),
        ("p4", "D", ts(2020, 4, 2), day(2020, 9, 30)),
        # p5: no extract date counts as on time.
        ("p5", "E", ts(2018, 1, 1), None),
        # Rows no report comes from.
        (None, "E", ts(2018, 1, 1), day(2021, 3, 31)),
        ("p6", None, ts(2018, 1, 1), day(2021, 3, 31)),
        ("p6", "1", ts(2018, 1, 1), day(2021, 3, 31)),
        ("p6", "E", None, day(2021, 3, 31)),
    ])
    got = {r["participant_id"]: (r["on_time_code"], r["with_late_code"])
           for r in hist.late_report_effect(stored, apc, vocabulary(spark)).collect()}
    assert got == {"p2": ("A", "C"), "p3": (None, "D")}


def test_due_extract_is_quarter_end_or_first_extract(spark):
    rows = [(dt.date(2020, 1, 1),), (dt.date(2020, 3, 31),), (dt.date(2020, 11, 15),),
            (dt.date(2019, 6, 1),)]
    df = spark.createDataFrame(rows, "admitted date")
    due = df.select(hist.due_extract(F.col("admitted"), F.lit(dt.date(2020, 3, 31))).alias("d"))
    assert [r["d"] for r in due.collect()] == [
        dt.date(2020, 3, 31), dt.date(2020, 3, 31), dt.date(2020, 12, 31), dt.date(2020, 3, 31)]


def test_code_transitions(spark):
    day, ts = dt.date, dt.datetime
    stored = reports(spark, [("p1", "A", DAMS, 2000)])
    apc = _apc(spark, [
        ("p1", "B", ts(2020, 1, 10), day(2020, 3, 31)),   # A to B: a later report
        ("p1", "C", ts(2020, 5, 1), day(2020, 6, 30)),    # B to C
        ("p2", "A", ts(2020, 1, 5), day(2020, 3, 31)),    # first resolution: no change
        ("p2", "B", ts(2020, 4, 5), day(2020, 6, 30)),    # A to B
        ("p2", "B", ts(2020, 4, 5), day(2020, 9, 30)),    # the same report again: no change
    ])
    got = {(r["from_code"], r["to_code"]): (r["n_changes"], r["n_participants"])
           for r in hist.code_transitions(stored, apc, vocabulary(spark)).collect()}
    assert got == {("A", "B"): (2, 2), ("B", "C"): (1, 1)}
