"""Loading every feed, checking the store against them, and the store's parts, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from concord import jobs, schemas, session
from concord.operators import merge as mg
from concord.operators import quality as qa
from concord.plans import ingest as ing
from concord.plans import reconcile as rec
from concord.sources import store as st

from helpers import as_dict, reports, uid_map, vocabulary

RAW = "participant_id string, ethnicity_code string, source string, source_date date"
DAY = dt.date(2001, 5, 1)


@pytest.fixture()
def store(spark, tmp_path):
    s = st.Store(str(tmp_path / "store"), f"f_{tmp_path.name.replace('-', '_')}", buckets=4)
    st.create_store(spark, s, vocabulary(spark).drop("uid"))
    yield s
    st.drop_store(spark, s)


def _files(folder) -> dict:
    return {p.relative_to(folder): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_admissions_overwrite_participants_and_other_feeds_only_insert(spark, store):
    uids = uid_map(spark)
    old = spark.createDataFrame([(i, None, False, "old") for i in ("p1", "p2", "p9")],
                                schemas.PARTICIPANT)
    st.replace_table(spark, store, "participant", old)
    raw = spark.createDataFrame([
        ("p1", "A", "hes_apc", DAY), ("p1", "A", "hes_apc", DAY), ("p1", "A", "hes_ae", DAY),
        ("p2", "B", "hes_op", DAY), ("p3", "C", "dams", DAY), ("p4", "a", "hes_apc", DAY),
        (None, "A", "hes_op", DAY), ("p5", "A", "hes_ae", None), ("p6", None, "dams", None),
    ], RAW)
    result = ing.ingest_reports(spark, store, raw)
    names = {uid: code for (_, code), uid in uids.items()}
    assert sorted((r[0], names[r[1]], names[r[2]]) for r in result.appended.collect()) == [
        ("p1", "A", "hes_ae"), ("p1", "A", "hes_apc"), ("p2", "B", "hes_op"), ("p3", "C", "dams")]
    assert sorted((r["source"], r["reason"]) for r in result.quarantined.collect()) == [
        ("dams", "unknown_code"), ("hes_ae", "missing_date"), ("hes_apc", "unknown_code"),
        ("hes_op", "missing_participant")]
    assert as_dict(store.read(spark, "participant"), "id", "in_ngrl") == {
        "p1": True, "p2": False, "p3": True, "p9": False}
    assert ing.ingest_reports(spark, store, raw).appended.count() == 0
    assert store.read(spark, "reported_ethnicity").count() == 4


def test_nothing_is_written_if_the_vocabulary_lacks_a_source(spark, store):
    raw = spark.createDataFrame([("p1", "A", "hes_apc", DAY), ("p1", "A", "elsewhere", DAY)], RAW)
    with pytest.raises(ing.MissingVocabularyError, match="elsewhere"):
        ing.ingest_reports(spark, store, raw)
    assert store.read(spark, "participant").count() == 0
    assert store.read(spark, "reported_ethnicity").count() == 0


def test_reconciliation_finds_both_sides_and_nothing_missing_after_a_load(spark, store, tmp_path):
    concept = store.read(spark, "concept")
    raw = spark.createDataFrame([("p1", "A", "hes_apc", DAY), ("p1", "B", "hes_op", DAY),
                                 ("p2", "q", "hes_op", DAY)], RAW)
    st.append_rows(store, "reported_ethnicity", reports(spark, [
        ("p1", "A", "hes_apc", DAY), ("p1", "A", "hes_apc", DAY),  # stored twice, counts once
        ("p3", "C", "dams", DAY), ("p3", "C", "dams", None), ("p3", "C", "no such source", DAY)]))

    def found(name):
        result = rec.reconcile(raw, store.read(spark, "reported_ethnicity"), concept,
                               str(tmp_path / name))
        return (sorted((r["participant_id"], str(r["source_date"]), r["status"])
                       for r in result.differences.collect()),
                {r["source"]: tuple(r[1:]) for r in result.totals.collect()})

    unsupported = [("p3", "2001-05-01", "unsupported")] * 2 + [("p3", "None", "unsupported")]
    assert found("before") == ([("p1", "2001-05-01", "missing"), *unsupported], {
        "hes_apc": (1, 0, 0), "hes_op": (0, 1, 0), "dams": (0, 0, 2), None: (0, 0, 1)})
    ing.ingest_reports(spark, store, raw)
    assert found("after")[0] == unsupported


def test_tasks_of_a_reconciliation_grow_with_the_reports(spark, sf001, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    stored = spark.range(50_000)
    tasks = jobs.report_tasks(spark, sf001, stored)
    assert tasks >= 50
    rows = reports(spark, [("p1", "A", "hes_apc", DAY), ("p2", "A", "hes_apc", DAY)])
    graded = rec.report_status(rows, rows.where("participant_id = 'p1'"), tasks)
    assert graded.rdd.getNumPartitions() == tasks
    assert sorted(r["status"] for r in graded.collect()) == ["matching", "missing"]


def test_no_task_of_a_reconciliation_groups_many_reports(spark, sf001):
    tasks = session.tasks_for(spark, 50_000_000)
    assert 50_000_000 / tasks <= 250_000
    registrations = jobs.union_registrations(spark, sf001, 70)
    assert registrations.rdd.getNumPartitions() == 70
    assert registrations.exceptAll(jobs.union_registrations(spark, sf001)).isEmpty()


def test_a_load_rewrites_only_the_buckets_it_touches(spark, store, tmp_path):
    people = spark.range(40).select(F.format_string("p%02d", "id").alias("id"),
                                    F.lit(None).cast("string").alias("group_cid"),
                                    F.lit(False).alias("in_ngrl"), F.lit("x").alias("programme_cid"))
    st.replace_table(spark, store, "participant", people)
    before = _files(tmp_path / "store/participant")
    raw = spark.createDataFrame([("p07", "A", "hes_apc", DAY)], RAW)
    ing.ingest_reports(spark, store, raw)
    after = _files(tmp_path / "store/participant")
    kept = [name for name in before if after.get(name) == before[name]]
    assert len({name.parts[0] for name in before}) == 4
    assert len({name.parts[0] for name in kept}) == 3
    flags = as_dict(store.read(spark, "participant"), "id", "in_ngrl")
    assert len(flags) == 40 and [i for i, flag in flags.items() if flag] == ["p07"]


def test_a_stop_between_two_moves_of_a_part_is_undone(spark, store, tmp_path):
    raw = spark.createDataFrame([("p07", "A", "hes_apc", DAY)], RAW)
    ing.ingest_reports(spark, store, raw)
    part = next((tmp_path / "store/participant").glob("bucket=*"))
    versions = tmp_path / "store/replaced-parts/participant" / part.name
    versions.mkdir(parents=True)
    part.rename(versions / "9")
    assert store.read(spark, "participant").count() == 1


def test_a_load_reads_only_the_years_of_its_reports(spark, store):
    st.append_rows(store, "reported_ethnicity", reports(spark, [
        ("p1", "A", "hes_apc", year) for year in range(1995, 2021)] + [("p1", "A", "dams", None)]))
    one_year = st.read_parts(spark, store, "reported_ethnicity", [2001])
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "report_year" in plan.split("PartitionFilters")[1]
    assert len(one_year.inputFiles()) == 27 and one_year.count() == 1
    assert store.read(spark, "reported_ethnicity").count() == 27
    # Rows inserted by SQL lie outside the parts and are still found.
    spark.sql(f"INSERT INTO {store.table_name('reported_ethnicity')} VALUES "
              "('p2', 'e', 's', DATE'2001-01-01')")
    assert st.read_parts(spark, store, "reported_ethnicity", [2001]).count() == 2


def test_merging_null_values_twice_adds_them_once(spark):
    batch = spark.createDataFrame([("p1", "e", None, DAY), ("p1", None, "s", None)],
                                  schemas.REPORTED_ETHNICITY)
    merged = mg.merge_reports(spark.createDataFrame([], schemas.REPORTED_ETHNICITY), batch)
    assert merged.count() == mg.merge_reports(merged, batch).count() == 2


def test_ancestry_rows_are_checked_against_participants_and_vocabulary(spark):
    uids = uid_map(spark)
    african = uids["ancestry", "african"]
    tables = {
        "concept": vocabulary(spark),
        "participant": spark.createDataFrame([("p1", None, True, african)], schemas.PARTICIPANT),
        "reported_ethnicity": spark.createDataFrame([], schemas.REPORTED_ETHNICITY),
        "predicted_ancestry": spark.createDataFrame(
            [("p1", african, None), ("p2", african, None), (None, "nowhere", None)],
            schemas.PREDICTED_ANCESTRY)}
    assert sorted(map(tuple, qa.orphan_keys(tables).collect())) == [
        ("predicted_ancestry", "ancestry_cid", "nowhere", 1),
        ("predicted_ancestry", "participant_id", "p2", 1)]
    missing = {(r[0], r[1]): r[2] for r in qa.missing_required(tables).collect()}
    assert missing["predicted_ancestry", "participant_id"] == 1
    assert missing["predicted_ancestry", "prop"] == 3
    del tables["predicted_ancestry"]
    assert qa.orphan_keys(tables).count() == 0 and qa.missing_required(tables).count() == 9
