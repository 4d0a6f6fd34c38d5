"""Releases, per-source profiles, ancestry and provider checks on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from concord import schemas
from concord.operators import ancestry as anc
from concord.operators import hospital_records as hr
from concord.operators import profile as pf
from concord.plans import release as rel
from concord.sources import versions as vs

from helpers import reports, uid_map, vocabulary

DAY = dt.date(2001, 5, 1)


def test_release_shows_answer_and_evidence_of_every_participant(spark):
    uids = uid_map(spark)
    group, programme = uids["group", "100k_ca"], uids["programme", "100k"]
    people = spark.createDataFrame([("p1", group, True, programme), ("p2", "?", None, None),
                                    ("p3", None, False, programme)], schemas.PARTICIPANT)
    stored = reports(spark, [
        ("p1", "A", "hes_apc", 2001), ("p1", "A", "hes_apc", 2001), ("p1", "A", "hes_apc", 2002),
        ("p1", "B", "hes_op", 2009), ("p1", "B", "dams", None), ("p1", "no such code", "dams", 2010),
        ("p2", "Z", "unknown 1", 2001), ("p2", "Z", "unknown 2", 2001), ("p8", "A", "dams", 2001)])
    categories = spark.createDataFrame([("A", "British", "White"), ("99", "Unknown", "NA")],
                                       schemas.ETHNICITY_CATEGORY)
    rows = {r[0]: tuple(r[1:]) for r in rel.release_participants(
        people, stored, vocabulary(spark), categories).collect()}
    assert rows == {
        "p1": ("100k_ca", "100k", True, "A", "British", "White", 3, dt.date(2009, 1, 1)),
        "p2": (None, None, False, "99", "Unknown", None, 2, dt.date(2001, 1, 1)),
        "p3": (None, "100k", False, None, None, None, 0, None)}


def test_a_failed_release_leaves_the_earlier_one_whole(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "release")
    with pytest.raises(vs.NothingPublishedError):
        vs.read_current(spark, folder)
    vs.publish_version(spark.range(3), folder)
    failing = spark.range(5).withColumn("id", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        vs.publish_version(failing, folder)
    assert vs.read_current(spark, folder).count() == 3
    # A stop after the rows and before the pointer, and one within the pointer.
    spark.range(7).write.parquet(f"{folder}/version-unfinished")
    (tmp_path / "release/_versions/000000000002").write_text('{"version": "version-unf')
    assert vs.read_current(spark, folder).count() == 3
    vs.publish_version(spark.range(4), folder)
    assert vs.read_current(spark, folder).count() == 4


def test_of_two_releases_at_once_only_one_becomes_current(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "release")
    vs.publish_version(spark.range(1), folder)
    monkeypatch.setattr(vs, "_pointers", lambda *_: [])  # as seen before the first one ended
    with pytest.raises(Exception, match="exists"):
        vs.publish_version(spark.range(2), folder)
    monkeypatch.undo()
    assert vs.read_current(spark, folder).count() == 1


def test_published_counts_are_coarse_and_total_from_exact_numbers(spark):
    rows = ([("g1", "White", "British")] * 12 + [("g1", "White", "Irish")] * 7
            + [("g2", "White", "British")] * 9 + [(None, None, None)] * 8)
    release = spark.createDataFrame(
        rows, "group_code string, ethnicity_supercat string, ethnicity_label string")
    got = {tuple(r[:3]): r[3] for r in rel.diversity_counts(release).collect()}
    assert got["g1", "White", "British"] == 10 and got["g1", "White", "Irish"] is None
    assert got["g1", "White", "ALL"] == got["g1", "ALL", "ALL"] == 20
    assert got["ALL", "White", "British"] == 20 and got["ALL", "ALL", "ALL"] == 35
    assert got[None, None, None] == got[None, None, "ALL"] == got["ALL", None, "ALL"] == 10
    assert rel.diversity_counts(release.limit(0)).count() == 0


def test_someone_in_two_sources_counts_once_overall(spark):
    labelled = spark.createDataFrame(
        [("p1", "British", "X"), ("p1", "British", "X"), ("p1", "British", "Y"),
         ("p2", "British", "Y"), (None, "British", "Y"), ("p2", None, "Y")],
        "participant_id string, ethnicity_label string, source string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in pf.profile_by_source(labelled).collect()}
    assert got == {("X", "British"): (2, 1, 1.0), ("Y", "British"): (3, 2, 0.75),
                   ("Y", None): (1, 1, 0.25), ("ALL", "British"): (5, 2, 5 / 6),
                   ("ALL", None): (1, 1, 1 / 6)}


def test_samples_that_differ_from_the_typical_ancestry(spark):
    nan = float("nan")

    def sample(person, key, *props):
        return (person, key, *props, 30.0, 1.0, "F")

    stats = spark.createDataFrame([
        sample("p1", "s1", 0.0, 0.0, 0.0, 1.0, 0.0), sample("p1", "s2", 0.0, 0.0, nan, 0.6, 0.4),
        sample("p2", "s3", 0.5, 0.0, 0.0, 0.5, 0.0),  # tied: african comes first
        sample("p3", "s4", nan, 0.0, None, 0.0, 0.0),  # nothing counts
        sample("p4", "s5", 1.0, 0.0, 0.0, 0.0, 0.0), sample("p5", "s6", 0.0, 1.0, 0.0, 0.0, 0.0),
        sample("p6", "s7", 0.0, 0.0, 0.0, 1.0, 0.0)], schemas.ANCESTRY_STATS)
    resolved = spark.createDataFrame(
        [("p1", "A"), ("p2", "A"), ("p3", "A"), ("p4", "B"), ("p5", "B"), ("p6", "S")],
        schemas.RESOLVED)
    got = sorted(map(tuple, anc.ancestry_mismatch(stats, resolved).collect()))
    # For B both ancestries occur once, so the first in order is typical.
    assert got == [("s3", "p2", "A", "african", 0.5, "european"),
                   ("s6", "p5", "B", "south_asian", 1.0, "african")]


def _delivered(spark, rows):
    return spark.createDataFrame(rows, "source string, record_key long, extract_date date, "
                                 "participant_id string, procode string, ethnos string, day date")


def test_a_record_delivered_again_counts_once_with_its_latest_values(spark):
    early, late = dt.date(2015, 3, 31), dt.date(2016, 3, 31)
    rows = hr.latest_records(_delivered(spark, [
        ("HES_APC", 1, early, "p1", "R1", "B", DAY), ("HES_APC", 1, late, "p1", "R2", "A", DAY),
        ("HES_APC", 1, late, "p1", "R2", "A", DAY), ("HES_OP", 1, early, "p1", "R2", "B", DAY),
        ("HES_APC", 2, early, "p2", "R2", "A", DAY), ("HES_APC", 3, early, None, None, "7", None)]))
    resolved = spark.createDataFrame([("p1", "A"), ("p2", "S")], schemas.RESOLVED)
    got = {r[0]: tuple(r[1:]) for r in hr.provider_coding_quality(rows, resolved).collect()}
    assert got == {"R2": (3, 3, 2, 1), None: (1, 0, 0, 0)}


def test_an_id_at_three_providers_on_one_day_is_shared(spark):
    rows = [("HES_APC", i, DAY, person, provider, "A", day) for i, (person, provider, day) in
            enumerate([("p1", "R1", DAY), ("p1", "R2", DAY), ("p1", "R3", DAY), ("p1", "R3", DAY),
                       ("p2", "R1", DAY), ("p2", "R2", DAY), ("p2", None, DAY),
                       *[("p3", f"R{i}", dt.date(1800, 1, 1)) for i in range(5)]])]
    got = hr.shared_ids(hr.latest_records(_delivered(spark, rows))).collect()
    assert list(map(tuple, got)) == [("p1", 1, 3)]


def test_extracts_added_one_by_one_give_the_same_coverage(spark, tmp_path):
    e1, e2, e3 = (dt.date(2015, month, 28) for month in (3, 6, 9))
    rows = _delivered(spark, [
        ("HES_APC", 1, e1, "p1", "R", "7", DAY), ("HES_APC", 2, e2, "p1", "R", "A", DAY),
        ("HES_APC", 3, e3, None, "R", "A", DAY), ("HES_OP", 4, e2, "p1", "R", "A", DAY),
        ("HES_OP", 5, e2, "p2", "R", None, DAY)])
    folder = str(tmp_path / "covered")
    for extract in (e2, e1, e3, e1):
        hr.add_extracts(rows.where(F.col("extract_date") == extract), folder)
    got = {tuple(r[:2]): tuple(r[2:]) for r in
           hr.follow_coverage(hr.read_covered(rows, folder)).collect()}
    assert got == {("HES_APC", e1): (1, 0), ("HES_APC", e2): (1, 1), ("HES_APC", e3): (1, 1),
                   ("HES_OP", e2): (2, 1), ("ALL", e1): (1, 0), ("ALL", e2): (2, 1),
                   ("ALL", e3): (2, 1)}
