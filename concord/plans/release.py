"""The research release: every participant with its answer, and what may be published of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.operators import resolve as rs
from concord.operators.profile import LOAD_CATEGORIES_SQL, load_categories
from concord.policy import DEFAULT_POLICY, ResolutionPolicy
from concord.session import dimension

# Published counts: rounded to this, and withheld below that.
ROUNDED_TO = 5
LEAST_SHOWN = 8
ALL = "ALL"


def release_participants(participants: DataFrame, reports: DataFrame, concept: DataFrame,
                         categories: DataFrame,
                         policy: ResolutionPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every participant row with readable attributes, its resolved code and its evidence.

    Output ``(participant_id, group_code, programme_code, in_ngrl,
    ethnicity_code, ethnicity_label, ethnicity_supercat, n_reports,
    last_report_date)``. Codes that no concept or category explains are null;
    a missing flag reads as false. Participants without a report that counts
    have a null code, no reports and no date; reported ids that are no
    participant are left out. The answer and the extent of the evidence come from one scan.
    """
    vocab = dimension(concept.select("uid", "concept_code"))

    def named(cid: str, name: str) -> DataFrame:
        return vocab.select(F.col("uid").alias(cid), F.col("concept_code").alias(name))

    cats = dimension(load_categories(categories).withColumnRenamed(
        "ethnicity_id", "ethnicity_code"))
    answers = rs.resolve_with_evidence(reports, concept, policy).select(
        "participant_id", F.col("best_ethnicity_code").alias("ethnicity_code"), "n_reports",
        "last_report_date")
    return (participants.withColumnRenamed("id", "participant_id")
            .join(named("group_cid", "group_code"), "group_cid", "left")
            .join(named("programme_cid", "programme_code"), "programme_cid", "left")
            .join(answers, "participant_id", "left")
            .join(cats, "ethnicity_code", "left")
            .select("participant_id", "group_code", "programme_code",
                    F.coalesce("in_ngrl", F.lit(False)).alias("in_ngrl"), "ethnicity_code",
                    "ethnicity_label", "ethnicity_supercat",
                    F.coalesce("n_reports", F.lit(0).cast("long")).alias("n_reports"),
                    "last_report_date"))


def diversity_counts(release: DataFrame, rounded_to: int = ROUNDED_TO,
                     least_shown: int = LEAST_SHOWN) -> DataFrame:
    """Participants per group and ethnicity with subtotals, coarsened for publication.

    ``release`` is the result of :func:`release_participants`. Output
    ``(group_code, ethnicity_supercat, ethnicity_label, n_participants)`` for
    each label, each supercategory and all together, per group and over all
    groups, where ``ALL`` stands for what is added up. Counts are rounded to
    the nearest multiple of ``rounded_to``, and null below ``least_shown``.
    Totals are rounded from their own exact number.
    """
    columns = ["group_code", "ethnicity_supercat", "ethnicity_label"]
    group, supercat, label = columns
    exact = (release.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
             .groupingSets([[group, supercat, label], [group, supercat], [group],
                            [supercat, label], [supercat], []], *columns)
             .agg(F.sum("n").alias("n"), *[F.grouping(c).alias(f"all_{c}") for c in columns])
             .where(F.col("n") > 0))  # an empty release has no total either
    rounded = F.floor((F.col("n") + F.lit(rounded_to // 2)) / rounded_to) * rounded_to
    return exact.select(
        *[F.when(F.col(f"all_{c}") == 1, ALL).otherwise(F.col(c)).alias(c) for c in columns],
        F.when(F.col("n") >= least_shown, rounded).cast("long").alias("n_participants"))


# The release and the published counts as SQL over the store tables.
RELEASE_PARTICIPANTS_SQL = f"""
SELECT p.id AS participant_id, g.concept_code AS group_code, m.concept_code AS programme_code,
       coalesce(p.in_ngrl, false) AS in_ngrl, b.best_ethnicity_code AS ethnicity_code,
       c.ethnicity_label, c.ethnicity_supercat, coalesce(r.n, 0) AS n_reports,
       r.last_date AS last_report_date
FROM participant p
LEFT JOIN concept g ON g.uid = p.group_cid
LEFT JOIN concept m ON m.uid = p.programme_cid
LEFT JOIN ({rs.RESOLVE_BEST_SQL}) b ON b.participant_id = p.id
LEFT JOIN ({LOAD_CATEGORIES_SQL}) c ON c.ethnicity_id = b.best_ethnicity_code
LEFT JOIN (
    SELECT participant_id, count(*) AS n, max(source_date) AS last_date
    FROM (SELECT DISTINCT participant_id, ethnicity_cid, source_cid, source_date
          FROM reported_ethnicity
          WHERE source_date IS NOT NULL AND ethnicity_cid IN (SELECT uid FROM concept)) d
    GROUP BY participant_id) r ON r.participant_id = p.id
"""

DIVERSITY_COUNTS_SQL = f"""
SELECT CASE WHEN grouping(group_code) = 1 THEN 'ALL' ELSE group_code END AS group_code,
       CASE WHEN grouping(ethnicity_supercat) = 1 THEN 'ALL' ELSE ethnicity_supercat END
           AS ethnicity_supercat,
       CASE WHEN grouping(ethnicity_label) = 1 THEN 'ALL' ELSE ethnicity_label END
           AS ethnicity_label,
       CASE WHEN count(*) >= 8 THEN (count(*) + 2) // 5 * 5 END AS n_participants
FROM ({RELEASE_PARTICIPANTS_SQL}) x
GROUP BY GROUPING SETS (
    (group_code, ethnicity_supercat, ethnicity_label), (group_code, ethnicity_supercat),
    (group_code), (ethnicity_supercat, ethnicity_label), (ethnicity_supercat), ())
"""
