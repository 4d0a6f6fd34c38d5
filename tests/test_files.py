"""Delimited-file readers: write a file to a fresh folder, read it back, compare."""

from __future__ import annotations

from concord.operators.profile import frequency_table, order_by_frequency
from concord.sources import files

from helpers import VOCABULARY_ROWS


def test_vocabulary_csv_round_trip(spark, tmp_path):
    path = tmp_path / "vocabulary.csv"
    lines = ["concept_code,codesystem,description"] + [
        ",".join(["" if v is None else v for v in row]) for row in VOCABULARY_ROWS]
    path.write_text("\n".join(lines) + "\n")
    got = [tuple(r) for r in files.read_vocabulary_csv(spark, str(path)).collect()]
    assert len(got) == len(VOCABULARY_ROWS) and set(got) == set(VOCABULARY_ROWS)


def test_categories_csv_reads_na_as_missing(spark, tmp_path):
    path = tmp_path / "categories.csv"
    path.write_text("ethnicity_id,ethnicity_label,ethnicity_supercat\n"
                    "99,Not Known,NA\nA,White: British,White\nna,lower case,Other\n")
    rows = {r["ethnicity_id"]: r for r in files.read_categories_csv(spark, str(path)).collect()}
    assert rows["99"]["ethnicity_supercat"] is None
    assert rows["A"]["ethnicity_supercat"] == "White"
    assert rows["na"]["ethnicity_label"] == "lower case"


def test_ancestry_tsv_selects_by_name(spark, tmp_path):
    path = tmp_path / "ancestry.tsv"
    header = ["platekey", "pred_european_ancestries", "participant_id", "pred_african_ancestries",
              "pred_south_asian_ancestries", "pred_east_asian_ancestries",
              "pred_american_ancestries", "mean_depth"]
    path.write_text("\t".join(header) + "\n" + "LP1\t0.9\t7\t0.1\t0\t0\t\t31.2\n")
    row = files.read_ancestry_tsv(spark, str(path)).first()
    assert row.asDict() == {"participant_id": "7", "african": 0.1, "south_asian": 0.0,
                            "east_asian": 0.0, "european": 0.9, "american": None}


def test_order_by_frequency(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("c",), ("b",)], "v string")
    ordered = [tuple(r) for r in order_by_frequency(frequency_table(df, "v"), "v").collect()]
    assert ordered == [("a", 2), ("b", 2), ("c", 1), (None, 0)]
