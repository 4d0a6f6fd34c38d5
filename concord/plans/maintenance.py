"""Changes that loads never make: corrections, erasures and repairs of the store.

Each writes a log of what it takes out before the first table changes, and
replaces only parts that hold such rows. Versions that were replaced stay under
the store's root until the storage's own retention removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.operators import extract as ex
from concord.operators import merge as mg
from concord.operators import quality as qa
from concord.operators import vocabulary as voc
from concord.plans.ingest import LoadResult, validate_admissions, write_participants
from concord.policy import SOURCE_APC
from concord.session import dimension
from concord.sources import store as st

MISSING_VALUE, UNKNOWN_CONCEPT = "missing_value", "unknown_concept"
UNKNOWN_PARTICIPANT, REPEATED = "unknown_participant", "repeated"


def reload_admissions_year(spark: SparkSession, store: st.Store, apc: DataFrame, year: int,
                           run_id: str | None = None) -> LoadResult:
    """Replace the store's admission reports of one year by what the feed holds now.

    An episode delivered several times counts with the values of its latest
    extract. Other years and sources keep their rows, repeated ones included.
    Participants of the replacing reports are upserted. The year's invalid
    reports are quarantined.
    """
    run = run_id or uuid.uuid4().hex
    concept = store.read(spark, "concept")
    episodes = (apc.groupBy("epikey")
                .agg(F.max_by(F.struct("participant_id", "ethnos", "admidate"), "extract_date")
                     .alias("latest"))
                .select("latest.*"))
    checked = st.stage(spark, store, run, "checked", validate_admissions(episodes, concept).where(
        F.year("source_date") == year))
    quarantined = st.quarantine(store, "reload", run, checked.where(F.col("reason").isNotNull())
                                .select("participant_id", "ethnicity_code", "source_date", "reason"))
    valid = checked.where(F.col("reason").isNull())
    people = voc.encode_participants(
        ex.derive_participants(valid.select(F.col("participant_id").alias("id"))), concept)
    changed = mg.changed_participants(store.read(spark, "participant"), people)
    write_participants(spark, store, st.stage(spark, store, run, "changed_participants", changed))
    fresh = valid.select(*mg.REPORT_COLUMNS).distinct()
    kept = st.read_parts(spark, store, "reported_ethnicity", [year]).where(
        ~F.col("source_cid").eqNullSafe(voc.source_uid(concept, SOURCE_APC)))
    st.replace_parts(spark, store, "reported_ethnicity", kept.unionByName(fresh), [year])
    return LoadResult(run, fresh, quarantined)


def withdrawn_participants(registration: DataFrame, event: DataFrame,
                           event_type: str = "withdrawal") -> DataFrame:
    """Ids ``(participant_id)`` of participants with a registered withdrawal."""
    withdrawals = event.where(F.col("event_type") == event_type).select(
        F.col("id").alias("event_details_id"))
    return (registration.join(withdrawals, "event_details_id", "left_semi")
            .select(F.col("participant_identifiers_id").alias("participant_id"))
            .where(F.col("participant_id").isNotNull()).distinct())


def erase_participants(spark: SparkSession, store: st.Store, erased: DataFrame,
                       run_id: str | None = None) -> DataFrame:
    """Remove participants ``(participant_id)`` from every table of the store.

    Returns the receipt, kept in the run's log: ``(table_name, participant_id,
    n_rows)``. It is complete before the first row goes. A run repeated under its
    own id keeps its receipt and finishes what it had begun.
    """
    run = run_id or uuid.uuid4().hex
    ids = dimension(st.stage(spark, store, run, "erased_ids", erased))
    tables = {"participant": "id", "reported_ethnicity": "participant_id",
              "predicted_ancestry": "participant_id"}
    counts = None
    for table, column in tables.items():
        rows = (store.read(spark, table).groupBy(F.col(column).alias("participant_id"))
                .agg(F.count(F.lit(1)).alias("n_rows")).join(ids, "participant_id", "left_semi")
                .select(F.lit(table).alias("table_name"), "participant_id", "n_rows"))
        counts = rows if counts is None else counts.unionByName(rows)
    receipt = st.log_rows(spark, store, run, "receipt", counts, counts.schema)
    for table, column in tables.items():
        named = ids.withColumnRenamed("participant_id", column)
        if table not in st.PART_COLUMNS:
            if not receipt.where(F.col("table_name") == table).isEmpty():
                st.replace_table(spark, store, table,
                                 store.read(spark, table).join(named, column, "left_anti"))
            continue
        held = store.read(spark, table).join(named, column, "left_semi")
        parts = st.touched_parts(store, table, held)
        if parts:
            left = st.read_parts(spark, store, table, parts).join(named, column, "left_anti")
            st.replace_parts(spark, store, table, left, parts)
    return receipt


def broken_rows(participants: DataFrame, reports: DataFrame, ancestry: DataFrame,
                concept: DataFrame) -> dict[str, DataFrame]:
    """Each table's distinct rows with ``copies`` and the number and reason of those to set aside.

    ``n_rows`` of ``copies`` equal rows break a constraint, for the first
    ``reason`` that applies; it is 0 for rows that keep them all. Of equal
    reports one stays. Ancestry rows have no key, so equal ones all stay.
    """
    uids = dimension(concept.select(F.col("uid").alias("_uid")).distinct())

    def known(df: DataFrame, *columns: str) -> DataFrame:
        for c in columns:
            df = (df.join(uids, F.col(c) == F.col("_uid"), "left")
                  .withColumn(f"_known_{c}", F.col("_uid").isNotNull()).drop("_uid"))
        return df

    def graded(df: DataFrame, reason, columns: list[str]) -> DataFrame:
        aside = F.when(F.col("reason") == REPEATED, F.col("copies") - 1).when(
            F.col("reason").isNotNull(), F.col("copies")).otherwise(0)
        return df.withColumn("reason", reason).select(*columns, "copies", "reason",
                                                      aside.alias("n_rows"))

    def distinct(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))

    people = graded(
        known(distinct(participants, mg.PARTICIPANT_COLUMNS), "group_cid", "programme_cid"),
        F.when(F.col("programme_cid").isNull(), MISSING_VALUE)
        .when(~F.col("_known_programme_cid") | (F.col("group_cid").isNotNull()
                                                & ~F.col("_known_group_cid")), UNKNOWN_CONCEPT),
        mg.PARTICIPANT_COLUMNS)
    staying = people.where(F.col("reason").isNull()).select(F.col("id").alias("_id")).distinct()

    def with_participant(df: DataFrame) -> DataFrame:
        return df.join(staying, F.col("participant_id") == F.col("_id"), "left")

    missing = F.lit(False)
    for c in mg.REPORT_COLUMNS:
        missing |= F.col(c).isNull()
    ancestry_columns = [f.name for f in st.STORE_TABLES["predicted_ancestry"]]
    return {
        "participant": people,
        "reported_ethnicity": graded(
            with_participant(known(distinct(reports, mg.REPORT_COLUMNS), "ethnicity_cid",
                                   "source_cid")),
            F.when(missing, MISSING_VALUE)
            .when(~F.col("_known_ethnicity_cid") | ~F.col("_known_source_cid"), UNKNOWN_CONCEPT)
            .when(F.col("_id").isNull(), UNKNOWN_PARTICIPANT)
            .when(F.col("copies") > 1, REPEATED), mg.REPORT_COLUMNS),
        "predicted_ancestry": graded(
            with_participant(distinct(ancestry, ancestry_columns)),
            F.when(F.col("_id").isNull(), UNKNOWN_PARTICIPANT), ancestry_columns),
    }


def repair_store(spark: SparkSession, store: st.Store, run_id: str | None = None) -> DataFrame:
    """Set aside every row that breaks a declared constraint of the store.

    The rows go to the run's log, whole, with ``reason`` and ``n_rows``, before
    any table changes; participants that stay get a missing flag as false.
    Returns ``(table_name, participant_id, reason, n_rows)``. A second run sets
    nothing aside.
    """
    run = run_id or uuid.uuid4().hex
    graded = {table: st.stage(spark, store, run, f"graded_{table}", rows) for table, rows in
              broken_rows(*[store.read(spark, t) for t in (
                  "participant", "reported_ethnicity", "predicted_ancestry", "concept")]).items()}
    out = None
    for table, rows in graded.items():
        aside = rows.where(F.col("n_rows") > 0).drop("copies")
        aside = st.log_rows(spark, store, run, f"set_aside_{table}", aside, aside.schema)
        person = "id" if table == "participant" else "participant_id"
        counts = (aside.groupBy(F.col(person).alias("participant_id"), "reason")
                  .agg(F.sum("n_rows").alias("n_rows"))
                  .select(F.lit(table).alias("table_name"), "participant_id", "reason", "n_rows"))
        out = counts if out is None else out.unionByName(counts)
    for table, rows in graded.items():
        columns = [f.name for f in st.STORE_TABLES[table]]
        broken = rows.where(F.col("n_rows") > 0)
        if table == "participant":
            broken = rows.where((F.col("n_rows") > 0) | F.col("in_ngrl").isNull())
            rows = qa.apply_defaults(rows)
        if not broken.isEmpty():
            kept = F.sequence(F.lit(1), (F.col("copies") - F.col("n_rows")).cast("int"))
            st.replace_table(spark, store, table, rows.where(F.col("copies") > F.col("n_rows"))
                             .select(*columns, F.explode(kept)).select(*columns))
    return out


# What the three jobs return, as SQL over the store and feed tables.
RELOAD_ADMISSIONS_YEAR_SQL = """
WITH latest AS (
    SELECT * FROM (SELECT DISTINCT * FROM apc) a
    QUALIFY row_number() OVER (PARTITION BY epikey ORDER BY extract_date DESC) = 1),
admissions AS (SELECT uid FROM concept WHERE codesystem = 'source' AND concept_code = 'hes_apc')
SELECT participant_id, ethnicity_cid, source_cid, source_date FROM reported_ethnicity
WHERE source_date IS NULL OR year(source_date) <> 2019
   OR source_cid NOT IN (SELECT uid FROM admissions)
UNION ALL
SELECT DISTINCT l.participant_id, e.uid, s.uid, CAST(l.admidate AS DATE)
FROM latest l JOIN admissions s ON true
JOIN concept e ON e.codesystem = 'reported_ethnicity_code' AND e.concept_code = l.ethnos
WHERE l.participant_id IS NOT NULL AND year(l.admidate) = 2019
"""

ERASE_WITHDRAWN_SQL = """
WITH gone AS (
    SELECT DISTINCT participant_identifiers_id AS id FROM cancer_registration
    WHERE event_details_id IN (SELECT id FROM event_detail WHERE event_type = 'withdrawal')),
ancestry AS (SELECT participant_id FROM predicted_ancestry)
SELECT 'participant' AS table_name, id AS participant_id, count(*) AS n_rows
FROM participant WHERE id IN (SELECT id FROM gone) GROUP BY id
UNION ALL
SELECT 'reported_ethnicity', participant_id, count(*) FROM reported_ethnicity
WHERE participant_id IN (SELECT id FROM gone) GROUP BY participant_id
UNION ALL
SELECT 'predicted_ancestry', participant_id, count(*) FROM ancestry
WHERE participant_id IN (SELECT id FROM gone) GROUP BY participant_id
"""

REPAIR_STORE_SQL = """
WITH people AS (
    SELECT id, CASE WHEN programme_cid IS NULL THEN 'missing_value'
                    WHEN programme_cid NOT IN (SELECT uid FROM concept)
                      OR group_cid NOT IN (SELECT uid FROM concept) THEN 'unknown_concept' END
                   AS reason
    FROM participant),
staying AS (SELECT id FROM people WHERE reason IS NULL),
reports AS (
    SELECT participant_id,
           CASE WHEN participant_id IS NULL OR ethnicity_cid IS NULL OR source_cid IS NULL
                  OR source_date IS NULL THEN 'missing_value'
                WHEN ethnicity_cid NOT IN (SELECT uid FROM concept)
                  OR source_cid NOT IN (SELECT uid FROM concept) THEN 'unknown_concept'
                WHEN participant_id NOT IN (SELECT id FROM staying) THEN 'unknown_participant'
                WHEN row_number() OVER (PARTITION BY participant_id, ethnicity_cid, source_cid,
                                        source_date) > 1 THEN 'repeated' END AS reason
    FROM reported_ethnicity)
SELECT 'participant' AS table_name, id AS participant_id, reason, count(*) AS n_rows
FROM people WHERE reason IS NOT NULL GROUP BY id, reason
UNION ALL
SELECT 'reported_ethnicity', participant_id, reason, count(*)
FROM reports WHERE reason IS NOT NULL GROUP BY participant_id, reason
UNION ALL
SELECT 'predicted_ancestry', participant_id, 'unknown_participant', count(*)
FROM predicted_ancestry WHERE participant_id NOT IN (SELECT id FROM staying)
GROUP BY participant_id
"""
