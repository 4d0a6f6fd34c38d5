"""Compare the store's reports with what the raw feeds hold.

Loads only ever add reports, so a report that its feed has since dropped stays
in the store, and one that a load missed stays out of it. Both sides are tagged,
stacked and grouped by the whole report: one shuffle in place of two anti-joins,
in which nulls compare equal. A participant or source that holds a large share
of the reports is spread over all tasks, since the date and code are in the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.operators.merge import REPORT_COLUMNS
from concord.plans.ingest import FEED_REPORTS_SQL, validate_reports
from concord.session import spread

MATCHING, MISSING, UNSUPPORTED = "matching", "missing", "unsupported"


@dataclass
class Reconciliation:
    """Reports on one side only, and the number of reports per source and status."""

    differences: DataFrame
    totals: DataFrame


def report_status(feeds: DataFrame, stored: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every report of either side once, with its ``status``.

    Output: the four report columns and ``status``. A matching report leaves
    only its source, so files hold next to nothing for it.
    """
    sides = (feeds.select(*REPORT_COLUMNS, F.lit(True).alias("fed"))
             .unionByName(stored.select(*REPORT_COLUMNS, F.lit(False).alias("fed"))))
    status = (F.when(F.col("in_feeds") & F.col("in_store"), MATCHING)
              .when(F.col("in_feeds"), MISSING).otherwise(UNSUPPORTED))
    placed = (spread(sides, tasks, *REPORT_COLUMNS).groupBy(*REPORT_COLUMNS)
              .agg(F.bool_or("fed").alias("in_feeds"), F.bool_or(~F.col("fed")).alias("in_store"))
              .withColumn("status", status))
    shown = [c if c == "source_cid" else F.when(F.col("status") != MATCHING, F.col(c)).alias(c)
             for c in REPORT_COLUMNS]
    return placed.select(*shown, "status")


def reconcile(raw_reports: DataFrame, stored: DataFrame, concept: DataFrame,
              work_dir: str, tasks: int | None = None) -> Reconciliation:
    """Differences and totals between the feeds' valid reports and the stored ones.

    ``raw_reports`` are the feeds' rows as a load takes them. Differences have
    the report's columns and ``status``: ``missing`` if only the feeds hold it,
    ``unsupported`` if only the store does. Totals are ``(source, n_matching,
    n_missing, n_unsupported)``; a source unknown to the vocabulary is null. Both
    come from one pass, written to ``work_dir``. ``tasks`` bounds the reports
    that one task holds (:func:`concord.session.tasks_for`).
    """
    valid = validate_reports(raw_reports, concept, tasks).where(F.col("reason").isNull())
    graded = report_status(valid, stored, tasks)
    graded.write.mode("errorifexists").parquet(work_dir)
    graded = graded.sparkSession.read.schema(graded.schema).parquet(work_dir)
    per_source = graded.groupBy("source_cid").agg(*[
        F.count(F.when(F.col("status") == s, 1)).alias(f"n_{s}")
        for s in (MATCHING, MISSING, UNSUPPORTED)])
    names = concept.select(F.col("uid").alias("source_cid"), F.col("concept_code").alias("source"))
    totals = (per_source.join(names, "source_cid", "left").groupBy("source")
              .agg(*[F.sum(c).alias(c) for c in per_source.columns[1:]]))
    return Reconciliation(
        graded.where(F.col("status") != MATCHING).select(*REPORT_COLUMNS, "status"), totals)


# The differences and the totals as SQL over the store and feed tables.
RECONCILE_STORE_SQL = f"""
WITH feeds AS ({FEED_REPORTS_SQL}),
stored AS (SELECT DISTINCT participant_id, ethnicity_cid, source_cid, source_date
           FROM reported_ethnicity)
SELECT *, 'missing' AS status FROM (SELECT * FROM feeds EXCEPT SELECT * FROM stored) m
UNION ALL
SELECT *, 'unsupported' AS status FROM (SELECT * FROM stored EXCEPT SELECT * FROM feeds) u
"""

RECONCILIATION_TOTALS_SQL = f"""
WITH feeds AS ({FEED_REPORTS_SQL}),
stored AS (SELECT DISTINCT participant_id, ethnicity_cid, source_cid, source_date
           FROM reported_ethnicity),
graded AS (
    SELECT source_cid, 'matching' AS status FROM (SELECT * FROM feeds INTERSECT SELECT * FROM stored)
    UNION ALL
    SELECT source_cid, 'missing' FROM (SELECT * FROM feeds EXCEPT SELECT * FROM stored)
    UNION ALL
    SELECT source_cid, 'unsupported' FROM (SELECT * FROM stored EXCEPT SELECT * FROM feeds))
SELECT c.concept_code AS source, count(*) FILTER (status = 'matching') AS n_matching,
       count(*) FILTER (status = 'missing') AS n_missing,
       count(*) FILTER (status = 'unsupported') AS n_unsupported
FROM graded g LEFT JOIN concept c ON c.uid = g.source_cid
GROUP BY 1
"""
