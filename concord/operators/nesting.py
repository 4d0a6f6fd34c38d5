"""Nested participant records: one row per participant with a list of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.policy import SOURCE_APC


def nest_reports(extract: DataFrame, source: str = SOURCE_APC) -> DataFrame:
    """Each participant's extracted reports as one record.

    Output ``(id, reported_ethnicities)`` with one list element
    ``(ethnicity_code, source, source_date)`` per report, sorted by code and
    then date so the list is deterministic. ``extract`` is the distinct
    report extract, so a list holds one element per (code, day) of a
    participant. Free-text codes pass the extract, so nothing bounds the list
    but the number of different codes recorded on a day.
    """
    element = F.struct(F.col("ethnicity_code"), F.lit(source).alias("source"),
                       F.col("source_date"))
    return (extract
            .where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.sort_array(F.collect_list(element)).alias("reported_ethnicities")))


def flatten_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split nested records into participants and flat report rows.

    Returns ``(participants, reports)``: ``(id, group, in_ngrl, programme)``
    per record, and ``(participant_id, ethnicity_code, source, source_date)``
    per list element, with the record's id passed down. An absent or empty
    list gives no report rows.
    """
    participants = records.select("id", "group", "in_ngrl", "programme")
    reports = records.select(F.col("id").alias("participant_id"),
                             F.inline("reported_ethnicities"))
    return participants, reports.select("participant_id", "ethnicity_code", "source",
                                        "source_date")
