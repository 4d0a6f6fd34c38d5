"""Plan shapes: dimensions broadcast, filters and columns pushed into scans, no Python."""

from __future__ import annotations

import pytest

from concord import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["resolve_best", "label_observations", "encode_reports",
                                  "resolve_all_feeds", "resolution_history"])
def test_no_python_in_hot_path(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan


def test_resolve_broadcasts_vocabulary_and_limits_before_shuffle(spark, sf001):
    df = jobs.resolve_best(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "WindowGroupLimit" in plan


def test_extract_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(jobs.extract_admissions(spark, sf001))
    assert "IsNotNull(admidate)" in plan and "IsNotNull(ethnos)" in plan
    assert "ReadSchema: struct<participant_id:string,ethnos:string,admidate:timestamp_ntz>" in plan


@pytest.mark.parametrize("name, table", [
    ("label_shares", "apc"), ("supercat_shares", "apc"), ("encode_participants", "apc"),
    ("resolve_best_explained", "reported_ethnicity"),
    ("best_for_participant", "reported_ethnicity")])
def test_reads_the_large_table_once(spark, sf001, name, table):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert plan.count(f"/{table}.parquet]") == 1


def test_a_small_cohort_filters_reports_before_any_shuffle(spark, sf001):
    plan = _plan(jobs.best_for_participant(spark, sf001))
    assert plan.index("LeftSemi") > plan.rindex("Exchange hashpartitioning")
