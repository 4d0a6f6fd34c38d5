"""End to end: every raw feed to store-coded reports, resolved with four sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.operators import extract as ex
from concord.operators import resolve as rs
from concord.operators.quality import ethnicity_codes
from concord.policy import (
    FOUR_SOURCE_POLICY, SOURCE_AE, SOURCE_APC, SOURCE_DAMS, SOURCE_OP, ResolutionPolicy,
)


def raw_reports(apc: DataFrame, op: DataFrame, registrations: DataFrame,
                ae: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Rows ``(participant_id, ethnicity_code, source, source_date)`` of the feeds, unchecked.

    Admissions come through the production extract, all other feeds as
    observed. Sources are the store's codes. Repeated rows stay.
    """
    admissions = ex.extract_admissions(apc, tasks).select(
        F.col("id").alias("participant_id"), "ethnicity_code",
        F.lit(SOURCE_APC).alias("source"), "source_date")

    def observed(df: DataFrame, source: str) -> DataFrame:
        return df.select("participant_id", F.col("ethnicity_id").alias("ethnicity_code"),
                         F.lit(source).alias("source"), "source_date")

    reports = (admissions
               .unionByName(observed(ex.extract_outpatient(op), SOURCE_OP))
               .unionByName(observed(registrations, SOURCE_DAMS)))
    if ae is not None:
        reports = reports.unionByName(observed(ex.extract_emergency(ae), SOURCE_AE))
    return reports


def feed_reports(apc: DataFrame, op: DataFrame, registrations: DataFrame,
                 concept: DataFrame) -> DataFrame:
    """Distinct decoded reports from all feeds, in the store's source codes.

    A report needs a participant id, a date and a code that is exactly a
    vocabulary ethnicity code.
    """
    known = ethnicity_codes(concept)
    return (raw_reports(apc, op, registrations)
            .where(F.col("participant_id").isNotNull() & F.col("source_date").isNotNull())
            .join(known, F.col("ethnicity_code") == F.col("_known_code"), "left_semi")
            .distinct())


def resolve_all_feeds(apc: DataFrame, op: DataFrame, registrations: DataFrame,
                      concept: DataFrame,
                      policy: ResolutionPolicy = FOUR_SOURCE_POLICY) -> DataFrame:
    """One resolved code per participant over every feed, all sources ranked."""
    return rs.resolve_reports(feed_reports(apc, op, registrations, concept), policy)
