"""Idempotent merges into the store's participant and report tables.

Parquet has no MERGE statement, so each merge is an anti-join plus a union,
computed before anything is written. Both merges are idempotent: running one
twice with the same batch gives the same table.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.session import dimension

REPORT_COLUMNS = ["participant_id", "ethnicity_cid", "source_cid", "source_date"]
PARTICIPANT_COLUMNS = ["id", "group_cid", "in_ngrl", "programme_cid"]


class ConflictingBatchError(ValueError):
    """A batch holds different attribute values for one participant id."""


def split_new_existing(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """``(id, is_new)`` for every batch row: is the id absent from the store?"""
    known = existing.select(F.col("id").alias("_known_id")).distinct()
    return (batch
            .join(known, F.col("id") == F.col("_known_id"), "left")
            .select("id", F.col("_known_id").isNull().alias("is_new")))


def check_unique_ids(batch: DataFrame) -> DataFrame:
    """Collapse identical batch rows and reject ids that still occur twice."""
    distinct = batch.dropDuplicates()
    clash = (distinct.groupBy("id").count().where(F.col("count") > 1)
             .select("id").limit(5).collect())
    if clash:
        raise ConflictingBatchError(
            "participants with conflicting attributes in one batch: "
            + ", ".join(repr(r["id"]) for r in clash))
    return distinct


def upsert_participants(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored participants with the batch merged in.

    Batch ids take the batch's attributes; every other stored row is kept
    exactly, nulls included; nothing is deleted. ``batch`` must hold one row
    per id (see :func:`check_unique_ids`).
    """
    kept = existing.join(batch.select("id"), "id", "left_anti")
    return kept.select(*PARTICIPANT_COLUMNS).unionByName(batch.select(*PARTICIPANT_COLUMNS))


def changed_participants(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows that are not already stored exactly as they are (nulls equal).

    When this is empty, the upsert would rewrite the table unchanged.
    """
    stored = existing.select(*[F.col(c).alias(f"_s_{c}") for c in PARTICIPANT_COLUMNS])
    return (batch.select(*PARTICIPANT_COLUMNS)
            .join(stored, _all_equal(PARTICIPANT_COLUMNS), "left_anti"))


def _all_equal(columns: list[str]) -> Column:
    """Each column equals the stored one named ``_s_<column>``, nulls included."""
    return functools.reduce(operator.and_,
                            [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in columns])


def overwriting_or_new(people: DataFrame, existing: DataFrame) -> DataFrame:
    """The ids ``(id)`` of a batch ``(id, overwrites)`` that a load writes.

    A participant that overwrites replaces its stored row; any other is written
    only if the store doesn't hold it yet.
    """
    known = existing.select(F.col("id").alias("_known_id")).distinct()
    return (people
            .join(known, F.col("id") == F.col("_known_id"), "left")
            .where(F.col("overwrites") | F.col("_known_id").isNull())
            .select("id"))


def reports_of_days(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored reports dated on a day of the batch: the only ones it can repeat.

    The batch's days, as few as the calendar allows, are broadcast once counted.
    So a merge shuffles the matching days of the store and not its whole history.
    """
    days = dimension(batch.select("source_date").distinct())
    return existing.join(days, "source_date", "left_semi")


def new_reports(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct batch reports equal to no stored report in all four columns (nulls equal).

    The anti-join shuffles on all four columns, which spreads even a
    participant holding a large share of the reports across tasks.
    """
    stored = existing.select(*[F.col(c).alias(f"_s_{c}") for c in REPORT_COLUMNS])
    return (batch.select(*REPORT_COLUMNS).distinct()
            .join(stored, _all_equal(REPORT_COLUMNS), "left_anti"))


def merge_reports(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored reports after the merge: all stored rows plus the new batch rows."""
    return existing.select(*REPORT_COLUMNS).unionByName(new_reports(existing, batch))


# SQL statements of the merges over the store and admissions tables, used to
# cross-check the DataFrame plans on another engine.

UPSERT_PARTICIPANTS_SQL = """
WITH batch AS (SELECT * FROM encoded_participants)
SELECT id, group_cid, in_ngrl, programme_cid FROM participant
WHERE id NOT IN (SELECT id FROM batch)
UNION ALL
SELECT id, group_cid, in_ngrl, programme_cid FROM batch
"""

NEW_ADMISSION_REPORTS_SQL = """
SELECT participant_id, ethnicity_cid, source_cid, source_date FROM encoded_reports b
WHERE participant_id IS NOT NULL AND ethnicity_cid IS NOT NULL
EXCEPT
SELECT participant_id, ethnicity_cid, source_cid, source_date FROM reported_ethnicity
"""

MERGE_REPORTS_SQL = f"""
SELECT participant_id, ethnicity_cid, source_cid, source_date FROM reported_ethnicity
UNION ALL
SELECT * FROM ({NEW_ADMISSION_REPORTS_SQL}) n
"""
