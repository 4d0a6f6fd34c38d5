"""Profiling operators on hand-built observations, and tolerances of the sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from concord import jobs, schemas
from concord.operators import ancestry as anc
from concord.operators import extract as ex
from concord.operators import profile as pf
from concord.operators.nesting import flatten_records, nest_reports
from concord.sources.tables import Tables

CATEGORIES = [("A", "White British", "White"), ("B", "White Irish", "White"),
              ("Z", "Not Stated", "NA"), ("X", "Not Known", "NA"), ("99", "Not Known", "NA")]


def _labelled(spark, rows):
    obs = spark.createDataFrame([(p, c, None, "T") for p, c in rows], schemas.OBSERVATION)
    cats = spark.createDataFrame(CATEGORIES, schemas.ETHNICITY_CATEGORY)
    return pf.label_observations(obs, cats)


def test_frequency_table_always_has_a_null_row(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",)], "v string")
    got = {r["v"]: r["n"] for r in pf.frequency_table(df, "v").collect()}
    assert got == {"x": 2, "y": 1, None: 0}
    shares = {r["v"]: r["share"] for r in pf.proportion_table(df, "v").collect()}
    assert abs(sum(shares.values()) - 1) < 1e-12


def test_participant_profile_counts(spark):
    labelled = _labelled(spark, [("p", "A"), ("p", "A"), ("p", "Z"), ("p", None)])
    row = pf.participant_profile(labelled).first()
    assert (row["n_records"], row["count_exclude_not_known"], row["count_include_not_known"]) == (
        4, 1, 3)


def test_strict_modes(spark):
    labelled = _labelled(spark, [("tie", "A"), ("tie", "B"), ("nk", "99"), ("nk", "X"),
                                 ("nk", "A"), ("z", "Z"), (None, "A")])
    label = {r["participant_id"]: r["mode"] for r in pf.strict_mode(labelled, "ethnicity_label")
             .collect()}
    supercat = {r["participant_id"]: r["mode"]
                for r in pf.strict_mode(labelled, "ethnicity_supercat").collect()}
    assert label == {"tie": "Unclear", "nk": "Not Known", "z": "Not Stated", None: "White British"}
    assert supercat == {"tie": "White", "nk": "White", "z": None, None: "White"}


def test_histogram_bins_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(1,), (50,), (51,), (150,), (151,)], "x long")
    got = {r["bin_centre"]: r["n"] for r in pf.histogram(df, "x", 100).collect()}
    assert got == {0: 2, 100: 2, 200: 1}


def test_ancestry_histogram_shares_one_range(spark):
    long = spark.createDataFrame([("1", "african", 0.1), ("1", "european", 0.9),
                                  ("2", "european", 0.5)], "participant_id string, ancestry string,"
                                 " prop double")
    got = {(r["ancestry"], r["bin"]): r["n"] for r in anc.ancestry_histogram(long).collect()}
    assert got == {("african", 0): 1, ("european", 99): 1, ("european", 49): 1}


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    nonzero = anc.nonzero_ancestry(anc.unpivot_ancestry(
        anc.select_ancestry(Tables(spark, sf001).ancestry_stats)))
    values = {}
    for r in nonzero.collect():
        values.setdefault(r["ancestry"], []).append(r["prop"])
    for row in anc.approx_quantiles(nonzero).collect():
        xs = sorted(values[row["ancestry"]])
        n = len(xs)
        qs = [row[c] for c in ("q10", "q25", "q50", "q75", "q90")]
        assert qs == sorted(qs)
        for p, q in zip((0.1, 0.25, 0.5, 0.75, 0.9), qs):
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_nest_then_flatten_round_trips(spark, sf001):
    extract = ex.extract_admissions(Tables(spark, sf001).apc)
    nested = nest_reports(extract)
    assert nested.count() == extract.where(F.col("id").isNotNull()).select("id").distinct().count()
    records = nested.select(
        "id", F.lit("100k_ca").alias("group"), F.lit(True).alias("in_ngrl"),
        F.lit("100k").alias("programme"),
        F.transform("reported_ethnicities", lambda e: F.struct(
            e["ethnicity_code"].alias("ethnicity_code"), e["source"].alias("source"),
            F.date_format(e["source_date"], "yyyy-MM-dd").alias("source_date")))
        .alias("reported_ethnicities"))
    people, flat = flatten_records(records)
    back = flat.select(F.col("participant_id").alias("id"), "ethnicity_code",
                       F.to_date("source_date").alias("source_date"))
    original = extract.where(F.col("id").isNotNull())
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    assert people.count() == nested.count()


def test_flatten_absent_list_gives_no_rows(spark):
    records = spark.createDataFrame([("1", "g", True, "p", None), ("2", "g", True, "p", [])],
                                    schemas.PARTICIPANT_RECORD)
    people, flat = flatten_records(records)
    assert flat.count() == 0 and people.count() == 2


def test_emergency_extract_keeps_every_row(spark):
    # Made-up emergency attendances, including a null id, a null code and a null time.
    first = (1, "1", "A", dt.datetime(2020, 1, 2, 3, 4), "P1", "1", "1", dt.date(2020, 3, 31))
    ae = spark.createDataFrame([first, (2, *[None] * 7), first], schemas.AE)
    rows = ex.extract_emergency(ae).collect()
    assert len(rows) == 3 and rows[0]["source"] == "HES_AE"
    assert rows[0]["source_date"] == dt.date(2020, 1, 2)


def test_the_report_counts_emergency_attendances_if_given(spark, sf0001):
    attendances = Tables(spark, sf0001).ae
    without = jobs.profile_report(spark, sf0001)["label_counts"]
    counted = jobs.profile_report(spark, sf0001, attendances)["label_counts"]
    more = counted.agg(F.sum("n")).first()[0] - without.agg(F.sum("n")).first()[0]
    assert more == attendances.count() > 0


def test_the_stacked_report_counts_all_five_feeds(spark, sf0001):
    counted = (jobs.profile_sources(spark, sf0001).where("result = 'label_counts'")
               .agg(F.sum("value")).first()[0])
    feeds = jobs.combine_sources(spark, sf0001).count()
    assert counted == feeds + Tables(spark, sf0001).ae.count()
