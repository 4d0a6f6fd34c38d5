"""Extracts of the raw feeds on small made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from concord.operators import extract as ex

DAY, NOON = dt.date(2010, 5, 1), dt.datetime(2010, 5, 1, 12)


def test_admissions(spark):
    apc = spark.createDataFrame(
        [("1", "A", NOON), ("1", "A", dt.datetime(2010, 5, 1, 15)), ("1", "3", NOON),
         ("1", None, NOON), ("2", "B", None)],
        "participant_id string, ethnos string, admidate timestamp")
    assert [tuple(r) for r in ex.extract_admissions(apc).collect()] == [("1", "A", DAY)]
    raw = sorted(map(tuple, ex.extract_admissions_raw(apc).collect()), key=str)
    assert raw == [("1", "A", DAY, "HES_APC"), ("1", "A", DAY, "HES_APC"),
                   ("2", "B", None, "HES_APC")]


def test_attendances_keep_every_row(spark):
    rows = [("1", "A", NOON), ("1", "A", NOON), (None, "9", None)]
    expected = {("1", "A", DAY), (None, "9", None)}
    for date, tag, extract in (("apptdate", "HES_OP", ex.extract_outpatient),
                               ("arrivaldate", "HES_AE", ex.extract_emergency)):
        got = extract(spark.createDataFrame(
            rows, f"participant_id string, ethnos string, {date} timestamp")).collect()
        assert len(got) == 3 and {tuple(r)[:3] for r in got} == expected
        assert {r["source"] for r in got} == {tag}


def test_cancer_registrations_take_the_date_of_their_event(spark):
    registration = spark.createDataFrame(
        [(1, "p", "A", 10), (2, "q", "B", 99), (3, "r", "C", None)],
        "id long, participant_identifiers_id string, ethnicity_id string, event_details_id long")
    event = spark.createDataFrame([(10, NOON)], "id long, event_date timestamp")
    assert [tuple(r) for r in ex.extract_cancer_registrations(registration, event).collect()] == [
        ("p", "A", DAY, "DAMS_CA")]
