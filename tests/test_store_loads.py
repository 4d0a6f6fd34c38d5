"""The store's create, seed, merge and load behaviour on hand-built inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from concord import schemas
from concord.operators import merge as mg
from concord.operators import vocabulary as voc
from concord.plans import ingest as ing
from concord.sources import store as st

from helpers import VOCABULARY_ROWS, as_dict, vocabulary


@pytest.fixture()
def store(spark, tmp_path):
    s = st.Store(str(tmp_path / "store"), f"t_{tmp_path.name.replace('-', '_')}")
    vocab = spark.createDataFrame(VOCABULARY_ROWS, schemas.VOCABULARY_FILE)
    st.create_store(spark, s, vocab)
    yield s
    st.drop_store(spark, s)


def _apc(spark, rows):
    """Admission rows ``(epikey, participant, ethnos, admitted)`` from one extract."""
    full = [(k, p, e, t, "P1", "11", "", dt.date(2020, 3, 31)) for k, p, e, t in rows]
    return spark.createDataFrame(full, schemas.APC)


def test_create_seeds_every_row_and_refuses_a_second_time(spark, store):
    concepts = store.read(spark, "concept")
    assert concepts.count() == len(VOCABULARY_ROWS)
    assert concepts.select("uid").distinct().count() == len(VOCABULARY_ROWS)
    assert concepts.where(F.col("concept_code") == "100k").first()["description"] is None
    with pytest.raises(st.StoreExistsError):
        st.create_store(spark, store, concepts.drop("uid"))
    for table in ("participant", "reported_ethnicity", "predicted_ancestry"):
        assert store.read(spark, table).count() == 0


def test_duplicate_vocabulary_pair_fails_before_writing(spark, tmp_path):
    s = st.Store(str(tmp_path / "dupe"), "t_dupe")
    vocab = spark.createDataFrame([("A", "reported_ethnicity_code", None)] * 2,
                                  schemas.VOCABULARY_FILE)
    with pytest.raises(st.DuplicateConceptError):
        st.create_store(spark, s, vocab)
    assert not s.exists(spark)


def test_load_concepts_appends_and_rejects_known_pairs(spark, store):
    new = spark.createDataFrame([("test", "test", None)], schemas.VOCABULARY_FILE)
    loaded, n = st.load_concepts(spark, store, new)
    assert n == 1 and loaded.first()["description"] is None
    assert store.read(spark, "concept").count() == len(VOCABULARY_ROWS) + 1
    with pytest.raises(st.DuplicateConceptError):
        st.load_concepts(spark, store, new)
    assert store.read(spark, "concept").count() == len(VOCABULARY_ROWS) + 1


def test_encode_participants_fails_on_unknown_group(spark, store):
    batch = spark.createDataFrame([("1", "no_such_group", True, "100k")],
                                  "id string, `group` string, in_ngrl boolean, programme string")
    with pytest.raises(Exception, match="missing from the vocabulary: no_such_group"):
        voc.encode_participants(batch, store.read(spark, "concept")).collect()
    with pytest.raises(ing.MissingVocabularyError, match="no_such_group"):
        ing.ingest_admissions(spark, store, _apc(spark, []), group="no_such_group", run_id="none")
    assert not st.path_exists(spark, store.path("loads/none"))


def test_admissions_load_quarantines_and_is_idempotent(spark, store):
    t = dt.datetime
    # Made-up admissions: two on one day with one code, junk and legacy codes, a null id.
    apc = _apc(spark, [
        (1, "p1", "A", t(2001, 5, 1, 9)), (2, "p1", "A", t(2001, 5, 1, 17)),
        (3, "p1", "7", t(2002, 1, 1)), (4, "p1", None, t(2003, 1, 1)),
        (5, "p1", "99", t(2004, 1, 1)), (6, "p2", "a", t(2004, 1, 1)),
        (7, "p2", " A", t(2004, 1, 1)), (8, None, "B", t(2004, 1, 1)),
        (9, "p3", "Q", t(2004, 1, 1)), (10, "p4", "C", None),
    ])
    first = ing.ingest_admissions(spark, store, apc)
    appended = sorted((r["participant_id"], r["source_date"]) for r in first.appended.collect())
    assert appended == [("p1", dt.date(2001, 5, 1)), ("p1", dt.date(2004, 1, 1))]
    reasons = sorted(r["reason"] for r in first.quarantined.collect())
    assert reasons == ["missing_participant", "unknown_code", "unknown_code", "unknown_code"]
    assert as_dict(store.read(spark, "participant"), "id", "in_ngrl") == {"p1": True}
    second = ing.ingest_admissions(spark, store, apc)
    assert second.appended.count() == 0
    assert store.read(spark, "reported_ethnicity").count() == 2
    assert store.read(spark, "participant").count() == 1


def test_a_repeated_run_keeps_its_log_and_appends_what_is_missing(spark, store, monkeypatch):
    apc = _apc(spark, [(1, "p1", "A", dt.datetime(2001, 5, 1)), (2, "p2", "B", dt.datetime(2002, 5, 1)),
                       (3, "p3", "?", dt.datetime(2002, 5, 1))])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(st, "append_rows", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            ing.ingest_admissions(spark, store, apc, run_id="r")
    assert store.read(spark, "reported_ethnicity").count() == 0
    for _ in range(2):
        result = ing.ingest_admissions(spark, store, apc, run_id="r")
        assert (result.appended.count(), result.quarantined.count()) == (2, 1)
        assert store.read(spark, "reported_ethnicity").count() == 2
    assert spark.table(store.table_name(st.RESOLVED_VIEW)).count() == 2


def test_a_dropped_store_can_be_created_again(spark, tmp_path):
    store = st.Store(str(tmp_path / "store"), "dropped_check")
    other = st.Store(str(tmp_path / "other"), "dropped_check")
    st.create_store(spark, store, vocabulary(spark).drop("uid"))
    (tmp_path / "store/notes.txt").write_text("not the store's own")
    assert st.drop_store(spark, other).count() == 0
    assert spark.catalog.tableExists("dropped_check.concept")
    st.drop_store(spark, store)
    assert not store.exists(spark) and (tmp_path / "store/notes.txt").exists()
    _, n = st.create_store(spark, store, vocabulary(spark).drop("uid"))
    assert n == len(VOCABULARY_ROWS)
    st.drop_store(spark, store)


def test_upsert_overwrites_known_ids_and_keeps_others(spark, store):
    concept = store.read(spark, "concept")
    first = spark.createDataFrame([("1", "100k_ca", True, "100k"), ("2", "100k_ca", True, "100k")],
                                  "id string, `group` string, in_ngrl boolean, programme string")
    st.replace_table(spark, store, "participant",
                     mg.upsert_participants(store.read(spark, "participant"),
                                            voc.encode_participants(first, concept)))
    update = spark.createDataFrame([("1", "100k_ca", False, "100k")],
                                   "id string, `group` string, in_ngrl boolean, programme string")
    for _ in range(2):
        st.replace_table(spark, store, "participant",
                         mg.upsert_participants(store.read(spark, "participant"),
                                                voc.encode_participants(update, concept)))
    assert as_dict(store.read(spark, "participant"), "id", "in_ngrl") == {"1": False, "2": True}


def test_conflicting_batch_is_rejected(spark):
    batch = spark.createDataFrame([("1", None, True, "x"), ("1", None, False, "x"),
                                   ("2", None, True, "x"), ("2", None, True, "x")],
                                  schemas.PARTICIPANT)
    with pytest.raises(mg.ConflictingBatchError):
        mg.check_unique_ids(batch)
    assert mg.check_unique_ids(batch.where(F.col("id") == "2")).count() == 1


def test_merge_reports_keeps_stored_repeats(spark):
    stored = spark.createDataFrame([("1", "e", "s", dt.date(2000, 1, 1))] * 2 +
                                   [("1", "e", "s", None)], schemas.REPORTED_ETHNICITY)
    batch = spark.createDataFrame([("1", "e", "s", dt.date(2000, 1, 1)),
                                   ("1", "e", "s", dt.date(2001, 1, 1)),
                                   ("1", "e", "s", dt.date(2001, 1, 1))], schemas.REPORTED_ETHNICITY)
    merged = mg.merge_reports(stored, batch)
    assert merged.count() == 4
    again = mg.merge_reports(merged, batch)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()),
                                                                 key=str)


def test_records_load(spark, store):
    # Made-up nested records: one with an absent list, one with good and bad elements.
    records = spark.createDataFrame([
        ("1", "100k_ca", True, "100k", None),
        ("2", "100k_ca", None, "100k", [("A", "hes_op", "2001-02-03"), ("A", "hes_op", "2001-02-03"),
                                        ("q", "hes_op", "2001-02-03"), ("B", "nowhere", "2001-02-03"),
                                        ("C", "hes_op", "2001-13-45"), ("C", "hes_op", None)]),
    ], schemas.PARTICIPANT_RECORD)
    result = ing.ingest_records(spark, store, records)
    assert [(r["participant_id"], r["source_date"]) for r in result.appended.collect()] == [
        ("2", dt.date(2001, 2, 3))]
    assert sorted(r["reason"] for r in result.quarantined.collect()) == [
        "missing_date", "missing_date", "unknown_code", "unknown_source"]
    assert as_dict(store.read(spark, "participant"), "id", "in_ngrl") == {"1": True, "2": False}
    assert ing.ingest_records(spark, store, records).appended.count() == 0


def test_predicted_ancestry_load(spark, store):
    concept = store.read(spark, "concept")
    people = spark.createDataFrame([("1", None, True, "x")], schemas.PARTICIPANT)
    st.replace_table(spark, store, "participant", people)
    stats = spark.createDataFrame([
        ("1", "LP1", 0.9232, 0.0, None, 0.0768, 0.0, 30.0, 1.5, "F"),
        ("1", "LP2", 0.9232, 0.0, None, 0.0768, 0.0, 30.0, 1.5, "F"),
        ("9", "LP3", 1.0, 0.0, 0.0, 0.0, 0.0, 30.0, None, "M"),
    ], schemas.ANCESTRY_STATS)
    result = ing.load_predicted_ancestry(spark, store, stats)
    rows = result.appended.collect()
    assert len(rows) == 8
    assert {str(r["prop"]) for r in rows} == {"0.923200000000000000", "0E-18",
                                              "0.076800000000000000"}
    reasons = sorted(r["reason"] for r in result.quarantined.collect())
    assert reasons == ["missing_prop", "missing_prop"] + ["unknown_participant"] * 5
    for _ in range(2):
        ing.load_predicted_ancestry(spark, store, stats, run_id="again")
        assert store.read(spark, "predicted_ancestry").count() == 16
    assert spark.table(store.table_name("predicted_ancestry")).count() == 16
    assert concept.count() > 0


def test_a_failed_replacement_keeps_every_participant(spark, tmp_path):
    store = st.Store(str(tmp_path / "store"), "kept_check")
    st.create_store(spark, store, vocabulary(spark).drop("uid"))
    rows = spark.createDataFrame([("1", None, None, None)], schemas.PARTICIPANT)
    st.replace_table(spark, store, "participant", rows)
    failing = rows.withColumn("id", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        st.replace_table(spark, store, "participant", failing)
    assert store.read(spark, "participant").count() == 1
    # As after a stop between moving the old table away and the new one in.
    (tmp_path / "store/participant").rename(tmp_path / "store/replaced/participant/9")
    assert store.read(spark, "participant").count() == 1
    with pytest.raises(st.StoreExistsError):
        st.create_store(spark, st.Store(str(tmp_path / "other"), "kept_check"))
    spark.sql(f"INSERT INTO {store.table_name('participant')} (id) VALUES ('2')")
    assert spark.table(store.table_name("participant")).where("in_ngrl = false").count() == 1
    st.drop_store(spark, store)
