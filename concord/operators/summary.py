"""Summaries of the store: by source, by resolved code, and approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.operators.profile import LOAD_CATEGORIES_SQL, load_categories
from concord.operators.resolve import RESOLVE_BEST_SQL
from concord.operators.vocabulary import DECODE_REPORTS_SQL
from concord.session import dimension


def source_summary(decoded: DataFrame) -> DataFrame:
    """Per source: distinct reports, distinct participants, first and last date.

    ``decoded`` holds decoded reports; identical rows count once and null
    dates are kept as reports. Distinct participants are counted after a
    ``(source, participant)`` pre-aggregation, so no single task sees all the
    reports of one source.
    """
    reports = decoded.distinct()
    per_participant = (reports
                       .groupBy("source", "participant_id")
                       .agg(F.count(F.lit(1)).alias("_n"),
                            F.min("source_date").alias("_first"),
                            F.max("source_date").alias("_last")))
    return (per_participant
            .groupBy("source")
            .agg(F.sum("_n").cast("long").alias("n_reports"),
                 F.count("participant_id").alias("n_participants"),
                 F.min("_first").alias("first_date"),
                 F.max("_last").alias("last_date")))


def resolved_code_counts(resolved: DataFrame, categories: DataFrame) -> DataFrame:
    """Participants per resolved code, with the code's label and supercategory."""
    cats = dimension(load_categories(categories).withColumnRenamed(
        "ethnicity_id", "best_ethnicity_code"))
    return (resolved
            .groupBy("best_ethnicity_code").agg(F.count(F.lit(1)).alias("n"))
            .join(cats, "best_ethnicity_code", "left")
            .select("best_ethnicity_code", "ethnicity_label", "ethnicity_supercat", "n"))


def approx_participants_per_code(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct participants per ``(ethnicity_code, source)``.

    A HyperLogLog++ sketch per group replaces an exact distinct count: each
    partition builds fixed-size sketches that merge after one small shuffle,
    so cost does not depend on how many participants share a code.
    """
    return (decoded
            .groupBy("ethnicity_code", "source")
            .agg(F.approx_count_distinct("participant_id", rsd).alias("approx_participants")))


# SQL statements over the store tables, used to cross-check the DataFrame
# plans on another engine.
SOURCE_SUMMARY_SQL = f"""
SELECT source, count(*) AS n_reports, count(DISTINCT participant_id) AS n_participants,
       min(source_date) AS first_date, max(source_date) AS last_date
FROM (SELECT DISTINCT * FROM ({DECODE_REPORTS_SQL}) d) r
GROUP BY source
"""

RESOLVED_CODE_COUNTS_SQL = f"""
SELECT b.best_ethnicity_code, c.ethnicity_label, c.ethnicity_supercat, count(*) AS n
FROM ({RESOLVE_BEST_SQL}) b
LEFT JOIN ({LOAD_CATEGORIES_SQL}) c ON c.ethnicity_id = b.best_ethnicity_code
GROUP BY 1, 2, 3
"""
