"""Registrations, new participants, source queries and all feeds, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest


from concord import schemas
from concord.operators import extract as ex
from concord.operators import merge as mg
from concord.plans import feeds
from concord.sources import source_query as sq

from helpers import as_dict, vocabulary

NOON = dt.datetime(2001, 5, 1, 12)
DAY = dt.date(2001, 5, 1)


def _registrations(spark):
    registrations = spark.createDataFrame(
        [(1, "p1", "A", 10), (1, "p1", "A", 10), (2, "p2", None, 11), (3, "p3", "B", 99),
         (4, "p4", "B", None), (5, "p5", "C", 12), (6, "p1", "A", 10)],
        schemas.RARE_DISEASES_REGISTRATION)
    subjects = spark.createDataFrame([(10, 20), (11, 21), (12, 29), (13, 20)],
                                     schemas.RARE_DISEASES_SUBJECT)
    messages = spark.createDataFrame([(20, NOON, "x"), (21, None, "x")],
                                     schemas.RARE_DISEASES_MESSAGE)
    return ex.extract_rare_disease_registrations(registrations, subjects, messages)


def test_rare_disease_registrations_are_dated_through_subject_and_message(spark):
    # Registrations without a subject, or whose subject has no message, drop out.
    assert sorted(map(tuple, _registrations(spark).collect()), key=str) == [
        ("p1", "A", DAY, "DAMS_RD")] * 3 + [("p2", None, None, "DAMS_RD")]


def test_equal_registrations_of_one_kind_count_once(spark):
    cancer = ex.extract_cancer_registrations(
        spark.createDataFrame([(1, "p1", "A", 7), (2, "p1", "A", 7)], schemas.CANCER_REGISTRATION),
        spark.createDataFrame([(7, NOON, "registration")], schemas.EVENT_DETAIL))
    both = ex.union_registrations(cancer, _registrations(spark))
    assert sorted(map(tuple, both.collect()), key=str) == [
        ("p1", "A", DAY, "DAMS_CA"), ("p1", "A", DAY, "DAMS_RD"), ("p2", None, None, "DAMS_RD")]


def test_a_batch_is_split_into_new_and_stored_participants(spark):
    batch = spark.createDataFrame([("p1",), ("P1",), ("p3",)], "id string")
    stored = spark.createDataFrame([("p1", None, None, None), ("p2", None, None, None)],
                                   schemas.PARTICIPANT)
    assert as_dict(mg.split_new_existing(batch, stored), "id", "is_new") == {
        "p1": False, "P1": True, "p3": True}


def test_all_feeds_resolve_with_all_sources_ranked(spark):
    def apc(key, person, code, when=NOON):
        return (key, person, code, when, "R", "11", "", DAY)

    def op(key, person, code, when=NOON):
        return (key, person, code, when, "R", "100", "5", DAY)

    admissions = spark.createDataFrame(
        [apc(1, "p1", "A"), apc(2, "p1", "A"), apc(3, "p2", "7"), apc(4, "p3", " A")], schemas.APC)
    appointments = spark.createDataFrame(
        [op(1, "p1", "B"), op(2, "p1", "B", NOON + dt.timedelta(days=1)), op(3, "p2", "C"),
         op(4, "p4", "S"), op(5, "p5", "Z"), op(6, "p6", "D", None)], schemas.OP)
    registrations = spark.createDataFrame([("p2", "H", DAY, "DAMS_CA")], schemas.OBSERVATION)
    resolved = feeds.resolve_all_feeds(admissions, appointments, registrations, vocabulary(spark))
    # p1: two outpatient days beat one admission day; p2: outpatients rank before registrations.
    assert as_dict(resolved, "participant_id", "best_ethnicity_code") == {
        "p1": "B", "p2": "C", "p4": "S", "p5": "99"}


def test_a_source_query_runs_over_landed_tables(spark):
    apc = spark.createDataFrame(
        [(k, person, "A", when, "R", "11", "", DAY) for k, person, when in
         [(1, "p1", NOON), (2, "p1", NOON + dt.timedelta(days=9)), (3, "p2", None)]], schemas.APC)
    spans = sq.read_source_query(spark, sq.ADMISSION_SPANS_SQL, sq.ADMISSION_SPANS_SCHEMA,
                                 tables={"apc": apc})
    assert sorted(map(tuple, spans.collect())) == [
        ("p1", DAY, DAY + dt.timedelta(days=9), 2, 1), ("p2", None, None, 1, 1)]
    with pytest.raises(sq.SchemaMismatchError, match="providers"):
        sq.read_source_query(spark, "SELECT participant_id, admidate AS first_admission, admidate "
                             "AS last_admission, epikey AS episodes FROM apc",
                             sq.ADMISSION_SPANS_SCHEMA, tables={"apc": apc})
