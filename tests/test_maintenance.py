"""Reloads, erasures, repairs and record files on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from concord import schemas
from concord.plans import ingest as ing
from concord.plans import maintenance as mt
from concord.sources import store as st

from helpers import as_dict, reports, uid_map, vocabulary


@pytest.fixture()
def store(spark, tmp_path):
    s = st.Store(str(tmp_path / "store"), f"m_{tmp_path.name.replace('-', '_')}", buckets=4)
    st.create_store(spark, s, vocabulary(spark).drop("uid"))
    yield s
    st.drop_store(spark, s)


def _stored(spark, store) -> list:
    names = {uid: code for (_, code), uid in uid_map(spark).items()}
    return sorted((r[0], names.get(r[1], r[1]), names.get(r[2], r[2]), str(r[3]))
                  for r in store.read(spark, "reported_ethnicity").collect())


def test_a_reloaded_year_takes_corrections_and_deletions(spark, store):
    st.append_rows(store, "reported_ethnicity", reports(spark, [
        ("p1", "A", "hes_apc", 2019), ("p2", "B", "hes_apc", 2019), ("p1", "A", "dams", 2019),
        ("p1", "A", "dams", 2019), ("p1", "A", "hes_apc", 2018), ("p1", "A", "hes_apc", None)]))
    early, late, day = dt.date(2019, 3, 31), dt.date(2020, 3, 31), dt.datetime(2019, 1, 1, 8)

    def episode(key, person, code, extract, when=day):
        return (key, person, code, when, "R", "11", "", extract)

    apc = spark.createDataFrame([
        episode(1, "p1", "A", early), episode(1, "p1", "C", late),  # corrected
        episode(2, "p3", "q", late), episode(3, "p3", "D", late, dt.datetime(2018, 1, 1))],
        schemas.APC)
    for _ in range(2):
        result = mt.reload_admissions_year(spark, store, apc, 2019)
        assert _stored(spark, store) == [
            ("p1", "A", "dams", "2019-01-01"), ("p1", "A", "dams", "2019-01-01"),
            ("p1", "A", "hes_apc", "2018-01-01"), ("p1", "A", "hes_apc", "None"),
            ("p1", "C", "hes_apc", "2019-01-01")]
    assert [r["reason"] for r in result.quarantined.collect()] == ["unknown_code"]
    assert as_dict(store.read(spark, "participant"), "id", "in_ngrl") == {"p1": True}


def test_erased_participants_leave_every_table(spark, store, monkeypatch):
    african = uid_map(spark)["ancestry", "african"]
    st.replace_table(spark, store, "participant", spark.createDataFrame(
        [(p, None, True, "x") for p in ("p1", "p2", "p3")], schemas.PARTICIPANT))
    st.append_rows(store, "reported_ethnicity", reports(spark, [
        ("p1", "A", "dams", 2001), ("p1", "A", "dams", 2001), ("p1", "?", "dams", None),
        ("p2", "A", "dams", 2001)]))
    st.append_rows(store, "predicted_ancestry", spark.createDataFrame(
        [("p1", african, None), ("p2", african, None)], schemas.PREDICTED_ANCESTRY))
    gone = spark.createDataFrame([("p1",), ("p3",), ("p8",)], "participant_id string")
    expected = [("participant", "p1", 1), ("participant", "p3", 1), ("predicted_ancestry", "p1", 1),
                ("reported_ethnicity", "p1", 3)]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:  # after the participants, before the reports
        patched.setattr(st, "read_parts", lambda s, o, table, parts: stop() if
                        table == "reported_ethnicity" else o.read(s, table))
        with pytest.raises(RuntimeError, match="stopped"):
            mt.erase_participants(spark, store, gone, run_id="r")
    receipt = mt.erase_participants(spark, store, gone, run_id="r")
    assert sorted(map(tuple, receipt.collect())) == expected
    for table in ("reported_ethnicity", "predicted_ancestry"):
        assert [r["participant_id"] for r in store.read(spark, table).collect()] == ["p2"]
    assert [r["id"] for r in store.read(spark, "participant").collect()] == ["p2"]
    assert [r[0] for r in spark.table(store.table_name(st.RESOLVED_VIEW)).collect()] == ["p2"]
    assert mt.erase_participants(spark, store, gone).count() == 0


def test_withdrawal_counts_whatever_other_events_there_are(spark):
    events = spark.createDataFrame([(1, None, "withdrawal"), (2, None, "registration"),
                                    (3, None, "Withdrawal")], schemas.EVENT_DETAIL)
    registrations = spark.createDataFrame(
        [(1, "p1", "A", 1), (2, "p1", "A", 2), (3, "p2", "A", 2), (4, "p3", "A", 3),
         (5, "p1", "A", 1), (6, None, "A", 1)], schemas.CANCER_REGISTRATION)
    assert [r[0] for r in mt.withdrawn_participants(registrations, events).collect()] == ["p1"]


def test_a_repaired_store_keeps_its_constraints(spark, store):
    uids = uid_map(spark)
    programme, group = uids["programme", "100k"], uids["group", "100k_ca"]
    st.replace_table(spark, store, "participant", spark.createDataFrame([
        ("p1", None, None, programme), ("p2", group, True, None), ("p3", "?", True, programme)],
        schemas.PARTICIPANT))
    st.append_rows(store, "reported_ethnicity", reports(spark, [
        *[("p1", "A", "dams", 2001)] * 3, ("p1", "B", "dams", None), ("p1", "?", "dams", 2001),
        ("p2", "A", "dams", 2001), ("p2", "A", "dams", 2001)]))
    st.append_rows(store, "predicted_ancestry", spark.createDataFrame(
        [("p1", uids["ancestry", "african"], None)] * 2 + [("p3", "a", None)],
        schemas.PREDICTED_ANCESTRY))
    assert sorted(map(tuple, mt.repair_store(spark, store, run_id="r").collect())) == [
        ("participant", "p2", "missing_value", 1), ("participant", "p3", "unknown_concept", 1),
        ("predicted_ancestry", "p3", "unknown_participant", 1),
        ("reported_ethnicity", "p1", "missing_value", 1),
        ("reported_ethnicity", "p1", "repeated", 2),
        ("reported_ethnicity", "p1", "unknown_concept", 1),
        ("reported_ethnicity", "p2", "unknown_participant", 2)]
    assert as_dict(store.read(spark, "participant"), "id", "in_ngrl") == {"p1": False}
    assert _stored(spark, store) == [("p1", "A", "dams", "2001-01-01")]
    assert store.read(spark, "predicted_ancestry").count() == 2
    aside = spark.read.parquet(store.path("loads/r/set_aside_reported_ethnicity"))
    assert aside.agg(F.sum("n_rows")).first()[0] == 6
    assert mt.repair_store(spark, store).count() == 0


def test_broken_lines_are_set_aside_and_good_ones_load_once(spark, store, tmp_path):
    good = ('{"id":"p1","group":"100k_ca","in_ngrl":true,"programme":"100k","reported_ethnicities":'
            '[{"ethnicity_code":"A","source":"hes_ae","source_date":"2001-02-03"},'
            '{"source":"hes_ae","source_date":"2001-02-03"}]}')
    lines = [good, good, good[:-1], '{"id":"p2","group":"100k_ca","programme":"100k"}', "",
             '{"id":"p3","in_ngrl":"perhaps"}']
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.json").write_text("\n".join(lines[:3]))
    (tmp_path / "files/b.json").write_text("\n".join(lines[3:]))
    result = ing.ingest_record_files(spark, store, str(tmp_path / "files"))
    assert [tuple(r)[::3] for r in result.appended.collect()] == [("p1", dt.date(2001, 2, 3))]
    assert {r["line"] for r in result.unreadable.collect()} == {lines[2], lines[5]}
    assert {r["reason"] for r in result.quarantined.collect()} == {"unknown_code"}
    assert as_dict(store.read(spark, "participant"), "id", "in_ngrl") == {"p1": True, "p2": False}
    assert ing.ingest_record_files(spark, store, str(tmp_path / "files")).appended.count() == 0
