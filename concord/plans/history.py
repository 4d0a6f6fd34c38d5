"""How resolutions change as admission extracts arrive.

``resolution_delta`` compares the store's resolution with the one after the
next admissions merge. ``resolution_history`` replays every extract in
order and records each participant's changes, all in one distributed job
rather than one resolution per extract.

The replay rests on a monotonicity of the rule. Reports are only ever added,
so a ``(participant, code, source)`` group's count and latest date can only
grow, and its sort key under the rule can only improve. The participant's
answer after extract ``E`` is therefore the best key among all states any of
its groups reached by ``E``: a running minimum over the participant's group
states ordered by the extract that produced them. Each report gets the first
extract that delivers it (state 0 for reports already stored); the group
states are a running count and maximum over those first extracts; the
answers are a running minimum per participant. A participant's window holds
at most one row per (code, source, extract), never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.functions.codes import keeps_code
from concord.operators import extract as ex
from concord.operators.merge import MERGE_REPORTS_SQL
from concord.operators.resolve import RESOLVE_BEST_SQL, decoded_sql, resolution_sql, resolved_sql
from concord.operators import resolve as rs
from concord.operators import vocabulary as voc
from concord.operators.quality import ethnicity_codes
from concord.policy import DEFAULT_POLICY, SOURCE_APC, ResolutionPolicy



def _state_zero():
    """Availability of reports already in the store: before every extract."""
    return F.lit("0001-01-01").cast("date")


def _state_one():
    """Availability of the reports of the next load, in a one-step replay."""
    return F.lit("0001-01-02").cast("date")


def admission_batch(apc: DataFrame, concept: DataFrame) -> DataFrame:
    """The encoded admission reports a merge would add: valid id and code."""
    encoded = voc.encode_reports(ex.extract_admissions(apc), concept, SOURCE_APC)
    return encoded.where(F.col("participant_id").isNotNull() & F.col("ethnicity_cid").isNotNull())


def resolution_delta(reports: DataFrame, apc: DataFrame, concept: DataFrame,
                     policy: ResolutionPolicy = DEFAULT_POLICY) -> DataFrame:
    """Participants whose resolved code the next admissions merge changes or creates.

    Output ``(participant_id, before_code, after_code)``; ``before_code`` is
    null for participants the store cannot resolve yet. One pass: stored
    reports are state 0 and the load's reports state 1 of the same running
    resolution that :func:`resolution_history` uses.
    """
    delivered = _extract_reports(apc, concept).withColumn("available", _state_one())
    coded = _resolved_over_time(reports, delivered, concept, policy)
    return (coded
            .where(F.col("available") == _state_one())
            .where(F.col("_previous").isNull()
                   | (F.col("_previous") != F.col("best_ethnicity_code")))
            .select("participant_id", F.col("_previous").alias("before_code"),
                    F.col("best_ethnicity_code").alias("after_code")))


def _extract_reports(apc: DataFrame, concept: DataFrame) -> DataFrame:
    """Valid admission reports in decoded form with the extract that delivered them.

    The source is the admissions code as the store would decode it: null if
    the vocabulary lacks that source.
    """
    known = ethnicity_codes(concept)
    source = F.when(voc.source_uid(concept, SOURCE_APC).isNotNull(), F.lit(SOURCE_APC))
    rows = (apc
            .where(keeps_code("ethnos") & F.col("admidate").isNotNull()
                   & F.col("participant_id").isNotNull())
            .join(known, F.col("ethnos") == F.col("_known_code"), "left_semi"))
    return rows.select("participant_id", F.col("ethnos").alias("ethnicity_code"),
                       source.alias("source"),
                       F.col("admidate").cast("date").alias("source_date"),
                       F.col("extract_date").alias("available"))


def resolution_history(reports: DataFrame, apc: DataFrame, concept: DataFrame,
                       policy: ResolutionPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each participant's resolved code at every extract where it changes.

    Output ``(participant_id, extract_date, best_ethnicity_code)``: one row
    for the first extract at which a participant resolves, and one for each
    later extract that changes its code. Changes within the stored reports
    themselves (state 0) are not rows.
    """
    coded = _resolved_over_time(reports, _extract_reports(apc, concept), concept, policy)
    return (coded
            .where((F.col("available") != _state_zero())
                   & (F.col("_previous").isNull()
                      | (F.col("_previous") != F.col("best_ethnicity_code"))))
            .select("participant_id", F.col("available").alias("extract_date"),
                    "best_ethnicity_code"))


def code_transitions(reports: DataFrame, apc: DataFrame, concept: DataFrame,
                     policy: ResolutionPolicy = DEFAULT_POLICY) -> DataFrame:
    """How often replayed extracts move a resolved code from one value to another.

    Output ``(from_code, to_code, n_changes, n_participants)``: every change
    of :func:`resolution_history` that has a code before it (the store's, or
    an earlier extract's), counted per pair of codes. First resolutions are
    not changes.
    """
    coded = _resolved_over_time(reports, _extract_reports(apc, concept), concept, policy)
    changes = coded.where((F.col("available") != _state_zero())
                          & F.col("_previous").isNotNull()
                          & (F.col("_previous") != F.col("best_ethnicity_code")))
    return (changes
            .groupBy(F.col("_previous").alias("from_code"),
                     F.col("best_ethnicity_code").alias("to_code"))
            .agg(F.count(F.lit(1)).alias("n_changes"),
                 F.count_distinct("participant_id").alias("n_participants")))


def due_extract(admitted: Column, first_extract: Column) -> Column:
    """The extract that should deliver a report of day ``admitted``.

    Extracts are cut at quarter ends, so an admission is due in the extract
    at the end of its own quarter; admissions from before the first extract
    are due in that first one.
    """
    quarter_end = F.last_day(F.add_months(F.trunc(admitted, "quarter"), 2))
    return F.greatest(quarter_end, first_extract)


def late_report_effect(reports: DataFrame, apc: DataFrame, concept: DataFrame,
                       policy: ResolutionPolicy = DEFAULT_POLICY) -> DataFrame:
    """Participants whose resolved code changes once late admission reports count.

    A valid admission report is late when every row delivering it came in an
    extract after the one due for its admission day (:func:`due_extract`); a
    row without an extract date counts as on time. Output
    ``(participant_id, on_time_code, with_late_code)``: the code from the
    stored reports and the on-time reports, and the code once the late ones
    are added. ``on_time_code`` is null for participants that only late
    reports bring in. One pass, as in :func:`resolution_delta`: on-time
    reports are state 0 and late ones state 1 of the running resolution.

    The first extract date is one global minimum, read before the plan is
    built.
    """
    first_extract = apc.agg(F.min("extract_date")).first()[0]
    delivered = _extract_reports(apc, concept)
    late = delivered["available"] > due_extract(F.col("source_date"), F.lit(first_extract))
    staged = delivered.withColumn(
        "available", F.when(late, _state_one()).otherwise(_state_zero()))
    coded = _resolved_over_time(reports, staged, concept, policy)
    return (coded
            .where(F.col("available") == _state_one())
            .where(F.col("_previous").isNull()
                   | (F.col("_previous") != F.col("best_ethnicity_code")))
            .select("participant_id", F.col("_previous").alias("on_time_code"),
                    F.col("best_ethnicity_code").alias("with_late_code")))


def _resolved_over_time(reports: DataFrame, delivered: DataFrame, concept: DataFrame,
                        policy: ResolutionPolicy) -> DataFrame:
    """Each participant's code at every availability where it has new reports.

    ``delivered`` holds decoded reports with an ``available`` date; stored
    reports are available at state 0. Output ``(participant_id, available,
    best_ethnicity_code, _previous)``, where ``_previous`` is the code at the
    participant's preceding availability (null at its first).
    """
    stored = rs.resolution_reports(reports, concept).withColumn(
        "available", _state_zero())
    first_seen = (stored.unionByName(delivered)
                  .groupBy(*rs.REPORT_KEY).agg(F.min("available").alias("available")))
    arrivals = (first_seen
                .groupBy("participant_id", "ethnicity_code", "source", "available")
                .agg(F.count(F.lit(1)).alias("_new"), F.max("source_date").alias("_latest")))
    over_time = (Window.partitionBy("participant_id", "ethnicity_code", "source")
                 .orderBy("available")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    states = (arrivals
              .withColumn("eth_count", F.sum("_new").over(over_time))
              .withColumn("max_source_date", F.max("_latest").over(over_time)))
    ranked = rs.ranked_groups(states, policy)
    # The rule's order as one comparable struct; min() over it is the winner.
    key = F.struct(
        F.col("tier"), (-F.col("eth_count")).alias("neg_count"),
        (-F.datediff(F.col("max_source_date"), _state_zero())).alias("neg_day"),
        F.coalesce(F.col("source_rank"), F.lit(1 << 20)).alias("source_rank"),
        F.coalesce(F.col("population_rank"), F.lit(1 << 20)).alias("population_rank"),
        F.col("ethnicity_code"),
    )
    so_far = Window.partitionBy("participant_id").orderBy("available")
    best = (ranked
            .withColumn("_best", F.min(key).over(so_far))
            .groupBy("participant_id", "available").agg(F.min("_best").alias("_best")))
    answer = (F.when(F.col("_best.tier") == 0, F.col("_best.ethnicity_code"))
              .when(F.col("_best.tier") == 1, F.lit(policy.other_code))
              .otherwise(F.lit(policy.fallback_code)))
    coded = best.select("participant_id", "available", answer.alias("best_ethnicity_code"))
    previous = F.lag("best_ethnicity_code").over(
        Window.partitionBy("participant_id").orderBy("available"))
    return coded.withColumn("_previous", previous)


# The same jobs as SQL over the store and admissions tables, used to
# cross-check the DataFrame plans on another engine. The history is stated by
# brute force: the store is rebuilt and resolved once per extract date.
RESOLUTION_DELTA_SQL = f"""
WITH before AS ({RESOLVE_BEST_SQL}),
after AS ({resolution_sql(reports=f"({MERGE_REPORTS_SQL})")})
SELECT a.participant_id, b.best_ethnicity_code AS before_code,
       a.best_ethnicity_code AS after_code
FROM after a LEFT JOIN before b ON b.participant_id = a.participant_id
WHERE b.best_ethnicity_code IS NULL OR b.best_ethnicity_code <> a.best_ethnicity_code
"""

_REPLAY_SQL = f"""
WITH stored AS {decoded_sql()},
delivered AS (
    SELECT DISTINCT participant_id, ethnos AS ethnicity_code, 'hes_apc' AS source,
           CAST(admidate AS DATE) AS source_date, extract_date
    FROM apc
    WHERE ethnos IS NOT NULL AND ethnos NOT IN ('0', '1', '2', '3', '4', '5', '6', '7', '8', '9')
      AND admidate IS NOT NULL AND participant_id IS NOT NULL
      AND ethnos IN (SELECT concept_code FROM concept WHERE codesystem = 'reported_ethnicity_code')
),
states AS (SELECT DISTINCT extract_date AS e FROM apc UNION SELECT DATE '0001-01-01'),
store_at AS (
    SELECT s.e, r.participant_id, r.ethnicity_code, r.source, r.source_date
    FROM states s CROSS JOIN stored r
    UNION
    SELECT s.e, d.participant_id, d.ethnicity_code, d.source, d.source_date
    FROM states s JOIN delivered d ON d.extract_date <= s.e
),
resolved AS ({resolved_sql("store_at", by=("e",))}),
changes AS (
    SELECT participant_id, e, best_ethnicity_code,
           lag(best_ethnicity_code) OVER (PARTITION BY participant_id ORDER BY e) AS previous
    FROM resolved
)
"""

RESOLUTION_HISTORY_SQL = _REPLAY_SQL + """
SELECT participant_id, e AS extract_date, best_ethnicity_code
FROM changes
WHERE e <> DATE '0001-01-01' AND (previous IS NULL OR previous <> best_ethnicity_code)
"""

CODE_TRANSITIONS_SQL = _REPLAY_SQL + """
SELECT previous AS from_code, best_ethnicity_code AS to_code, count(*) AS n_changes,
       count(DISTINCT participant_id) AS n_participants
FROM changes
WHERE e <> DATE '0001-01-01' AND previous IS NOT NULL AND previous <> best_ethnicity_code
GROUP BY previous, best_ethnicity_code
"""

# Brute force: the store plus on-time admission reports, and the store plus
# all of them, each resolved on its own.
LATE_REPORT_EFFECT_SQL = f"""
WITH stored AS {decoded_sql()},
delivered AS (
    SELECT participant_id, ethnos AS ethnicity_code, 'hes_apc' AS source,
           CAST(admidate AS DATE) AS source_date,
           coalesce(extract_date > greatest(
               last_day(CAST(date_trunc('quarter', CAST(admidate AS DATE)) AS DATE)
                        + INTERVAL 2 MONTH),
               (SELECT min(extract_date) FROM apc)), false) AS late_row
    FROM apc
    WHERE ethnos IS NOT NULL AND ethnos NOT IN ('0', '1', '2', '3', '4', '5', '6', '7', '8', '9')
      AND admidate IS NOT NULL AND participant_id IS NOT NULL
      AND ethnos IN (SELECT concept_code FROM concept WHERE codesystem = 'reported_ethnicity_code')
),
admitted AS (
    SELECT participant_id, ethnicity_code, source, source_date, bool_and(late_row) AS late
    FROM delivered
    GROUP BY participant_id, ethnicity_code, source, source_date
),
on_time AS (
    SELECT participant_id, ethnicity_code, source, source_date FROM stored
    UNION
    SELECT participant_id, ethnicity_code, source, source_date FROM admitted WHERE NOT late
),
everything AS (
    SELECT participant_id, ethnicity_code, source, source_date FROM stored
    UNION
    SELECT participant_id, ethnicity_code, source, source_date FROM admitted
),
before AS ({resolved_sql("on_time")}),
after AS ({resolved_sql("everything")})
SELECT a.participant_id, b.best_ethnicity_code AS on_time_code,
       a.best_ethnicity_code AS with_late_code
FROM after a LEFT JOIN before b ON b.participant_id = a.participant_id
WHERE b.best_ethnicity_code IS NULL OR b.best_ethnicity_code <> a.best_ethnicity_code
"""
