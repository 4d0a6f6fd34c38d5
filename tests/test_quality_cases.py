"""Constraint checks on hand-built store tables with nulls and repeats."""

from __future__ import annotations

import datetime as dt

from concord import schemas
from concord.operators import quality as qa


def _tables(spark):
    concept = spark.createDataFrame([
        ("u1", "A", "reported_ethnicity_code", None), ("u1", "B", "reported_ethnicity_code", None),
        ("u3", "dams", "source", None), ("u4", "dams", "source", "again"),
        (None, "100k", "programme", None)], schemas.CONCEPT)
    participant = spark.createDataFrame([
        ("p1", "u9", None, "u3"), ("p1", None, True, None), ("p2", None, False, "u1")],
        schemas.PARTICIPANT)
    day = dt.date(2001, 1, 1)
    reports = spark.createDataFrame([
        ("p1", "u1", "u3", day), ("p1", "u1", "u3", day), ("p1", "u1", "u3", None),
        ("p1", "u1", "u3", None), ("px", "u7", "u3", day)], schemas.REPORTED_ETHNICITY)
    return {"concept": concept, "participant": participant, "reported_ethnicity": reports}


def test_duplicate_keys_treat_nulls_as_equal(spark):
    got = {(r["constraint_name"], r["key_value"]): r["n"]
           for r in qa.duplicate_keys(_tables(spark)).collect()}
    assert got == {
        ("concept_pkey", "u1"): 2,
        ("concept_uq", "dams|source"): 2,
        ("participant_pkey", "p1"): 2,
        ("reported_ethnicity_pkey", "p1|u1|u3|2001-01-01"): 2,
        ("reported_ethnicity_pkey", "p1|u1|u3|"): 2,
    }


def test_orphan_keys_skip_nulls(spark):
    got = {(r["table_name"], r["column_name"], r["value"]): r["n"]
           for r in qa.orphan_keys(_tables(spark)).collect()}
    assert got == {("participant", "group_cid", "u9"): 1,
                   ("reported_ethnicity", "participant_id", "px"): 1,
                   ("reported_ethnicity", "ethnicity_cid", "u7"): 1}


def test_missing_required_lists_every_rule(spark):
    got = {(r["table_name"], r["column_name"]): r["n_null"]
           for r in qa.missing_required(_tables(spark)).collect()}
    assert len(got) == 9
    assert got[("concept", "uid")] == 1 and got[("concept", "concept_code")] == 0
    assert got[("participant", "programme_cid")] == 1
    assert got[("reported_ethnicity", "source_date")] == 2


def test_missing_codesystems_and_defaults(spark):
    t = _tables(spark)
    assert sorted(r["codesystem"] for r in qa.missing_codesystems(t["concept"]).collect()) == [
        "group"]
    flags = {(r["id"], r["programme_cid"]): r["in_ngrl"]
             for r in qa.apply_defaults(t["participant"]).collect()}
    assert flags == {("p1", "u3"): False, ("p1", None): True, ("p2", "u1"): False}
