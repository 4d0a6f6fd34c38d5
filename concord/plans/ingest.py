"""Loads into the store: admissions, nested records and predicted ancestry.

Every load follows the same order, so a stop at any point can be repaired by
running it again:

1. read and validate everything, staging the checked rows in the run's
   folder so the later steps read them once; rejected rows get a reason;
2. fail before any write if the vocabulary lacks what the load needs;
3. write the quarantine log, then stage the rows to append in the run's load
   log (so later steps do not recompute them against a changed store);
4. rewrite the buckets of participants that the load changes;
5. append the staged rows to the years they belong to.

Both merges are idempotent: participants are upserted by id and reports are
appended only if no equal row is stored, so a rerun appends nothing twice. A
run repeated under its own id keeps its load log and appends what is missing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from concord import schemas
from concord.functions.codes import parse_iso_date
from concord.operators import ancestry as anc
from concord.operators import extract as ex
from concord.operators import merge as mg
from concord.operators import nesting
from concord.operators import quality as qa
from concord.operators import vocabulary as voc
from concord.operators.ancestry import UNPIVOT_ANCESTRY_SQL
from concord.operators.merge import NEW_ADMISSION_REPORTS_SQL
from concord.policy import (
    CODESYSTEM_ANCESTRY, CODESYSTEM_ETHNICITY, CODESYSTEM_GROUP, CODESYSTEM_PROGRAMME,
    CODESYSTEM_SOURCE, DEFAULT_GROUP, DEFAULT_IN_NGRL, DEFAULT_PROGRAMME, SOURCE_APC,
)
from concord.session import dimension, spread
from concord.sources import store as st


class MissingVocabularyError(RuntimeError):
    """The store's vocabulary lacks a code system or code that a load needs."""


@dataclass
class LoadResult:
    """What one load did: the rows it appended, and the rows and file lines it rejected."""

    run_id: str
    appended: DataFrame
    quarantined: DataFrame
    unreadable: DataFrame | None = None


def _require_vocabulary(concept: DataFrame, codes: list[tuple[str, str]] | None = None) -> None:
    """Fail unless every required code system has concepts, and the given codes exist.

    ``codes`` lists ``(code system, code)`` pairs that the load needs. One small
    aggregate over the vocabulary answers both questions.
    """
    codes = codes or []
    wanted = F.when(F.col("concept_code").isin([code for _, code in codes]), F.col("concept_code"))
    present = {r["codesystem"]: r["found"] for r in
               concept.where(F.col("codesystem").isin(list(qa.REQUIRED_CODESYSTEMS)))
               .groupBy("codesystem").agg(F.collect_set(wanted).alias("found")).collect()}
    missing = [c for c in qa.REQUIRED_CODESYSTEMS if c not in present]
    if missing:
        raise MissingVocabularyError(f"code systems without concepts: {', '.join(missing)}")
    unknown = [f"{s} {c!r}" for s, c in codes if c not in present[s]]
    if unknown:
        raise MissingVocabularyError(f"not in the vocabulary: {', '.join(unknown)}")


def validate_admissions(apc: DataFrame, concept: DataFrame) -> DataFrame:
    """Extracted admission reports, each with its store cids and a reason if invalid.

    Output ``(participant_id, ethnicity_code, ethnicity_cid, source_cid,
    source_date, reason)``; ``reason`` is null for valid reports,
    ``missing_participant`` or ``unknown_code`` otherwise.
    """
    extract = ex.extract_admissions(apc)
    eth = dimension(voc.codesystem_lookup(concept, CODESYSTEM_ETHNICITY)
                    .select(F.col("concept_code").alias("_code"),
                            F.col("uid").alias("ethnicity_cid")))
    reason = (F.when(F.col("id").isNull(), F.lit("missing_participant"))
              .when(F.col("ethnicity_cid").isNull(), F.lit("unknown_code")))
    return (extract
            .join(eth, F.col("ethnicity_code") == F.col("_code"), "left")
            .select(F.col("id").alias("participant_id"), "ethnicity_code", "ethnicity_cid",
                    voc.source_uid(concept, SOURCE_APC).alias("source_cid"), "source_date",
                    reason.alias("reason")))


def _write_load(spark: SparkSession, store: st.Store, load: str, run: str,
                invalid: DataFrame, participants: DataFrame, reports: DataFrame) -> LoadResult:
    """Steps 3 to 5 of a load, once everything is validated and encoded."""
    repeated = st.path_exists(spark, store.path(f"loads/{run}/reported_ethnicity"))
    quarantined = st.quarantine(store, load, run, invalid)
    changed = st.stage(spark, store, run, "changed_participants", mg.changed_participants(
        store.read(spark, "participant"), participants))
    years = st.touched_parts(store, "reported_ethnicity", reports)
    stored = mg.reports_of_days(st.read_parts(spark, store, "reported_ethnicity", years), reports)
    appended = st.log_rows(spark, store, run, "reported_ethnicity",
                           mg.new_reports(stored, reports), schemas.REPORTED_ETHNICITY)
    write_participants(spark, store, changed)
    st.append_rows(store, "reported_ethnicity",
                   mg.new_reports(stored, appended) if repeated else appended)
    return LoadResult(run, appended, quarantined)


def write_participants(spark: SparkSession, store: st.Store, changed: DataFrame) -> None:
    """Upsert ``changed`` participants, rewriting only the buckets they fall in."""
    buckets = st.touched_parts(store, "participant", changed)
    if buckets:
        rows = mg.upsert_participants(st.read_parts(spark, store, "participant", buckets), changed)
        st.replace_parts(spark, store, "participant", rows, buckets)


def ingest_admissions(spark: SparkSession, store: st.Store, apc: DataFrame,
                      group: str = DEFAULT_GROUP, programme: str = DEFAULT_PROGRAMME,
                      in_ngrl: bool = DEFAULT_IN_NGRL, run_id: str | None = None) -> LoadResult:
    """Load admission episodes into the store.

    Reports are the distinct ``(participant, code, day)`` triples of rows
    with a non-legacy code and an admission time. A report is valid if it has
    a participant id and its code is exactly a vocabulary ethnicity code;
    invalid ones are quarantined. Every participant with a valid report is
    upserted with the given group, programme and flag; valid reports not yet
    stored are appended.
    """
    run = run_id or uuid.uuid4().hex
    concept = store.read(spark, "concept")
    _require_vocabulary(concept, [(CODESYSTEM_SOURCE, SOURCE_APC), (CODESYSTEM_GROUP, group),
                                  (CODESYSTEM_PROGRAMME, programme)])
    checked = st.stage(spark, store, run, "checked", validate_admissions(apc, concept))
    valid = checked.where(F.col("reason").isNull())
    participants = voc.encode_participants(
        ex.derive_participants(valid.select(F.col("participant_id").alias("id")),
                               group, in_ngrl, programme),
        concept)
    invalid = checked.where(F.col("reason").isNotNull()).select(
        "participant_id", "ethnicity_code", "source_date", "reason")
    return _write_load(spark, store, "admissions", run, invalid, participants,
                       valid.select(*mg.REPORT_COLUMNS))


def validate_reports(reports: DataFrame, concept: DataFrame,
                     tasks: int | None = None) -> DataFrame:
    """Raw reports of any feed, equal ones once, with cids and a reason if invalid.

    ``reports`` are ``(participant_id, ethnicity_code, source, source_date)``.
    Reasons, first that applies: ``missing_participant``, ``unknown_code`` (not
    exactly a vocabulary ethnicity code), ``missing_date``. ``tasks`` spreads
    large feeds (:func:`spread`).
    """
    eth = dimension(voc.codesystem_lookup(concept, CODESYSTEM_ETHNICITY)
                    .select(F.col("concept_code").alias("_code"),
                            F.col("uid").alias("ethnicity_cid")))
    src = dimension(voc.codesystem_lookup(concept, CODESYSTEM_SOURCE)
                    .select(F.col("concept_code").alias("_source"),
                            F.col("uid").alias("source_cid")))
    reason = (F.when(F.col("participant_id").isNull(), F.lit("missing_participant"))
              .when(F.col("ethnicity_cid").isNull(), F.lit("unknown_code"))
              .when(F.col("source_date").isNull(), F.lit("missing_date")))
    raw = reports.select("participant_id", "ethnicity_code", "source", "source_date")
    return (spread(raw, tasks).distinct()
            .join(eth, F.col("ethnicity_code") == F.col("_code"), "left")
            .join(src, F.col("source") == F.col("_source"), "left")
            .select("participant_id", "ethnicity_code", "ethnicity_cid", "source", "source_cid",
                    "source_date", reason.alias("reason")))


def ingest_reports(spark: SparkSession, store: st.Store, reports: DataFrame,
                   leading: tuple[str, ...] = (SOURCE_APC,), group: str = DEFAULT_GROUP,
                   programme: str = DEFAULT_PROGRAMME, in_ngrl: bool = DEFAULT_IN_NGRL,
                   run_id: str | None = None) -> LoadResult:
    """Load the raw reports of several feeds in one run.

    ``reports`` are ``(participant_id, ethnicity_code, source, source_date)``
    with the store's source codes. Every report of every feed is validated
    before the first table changes; invalid ones are quarantined with their
    source. Participants with a valid report from a ``leading`` source get the
    given attributes even if they are stored already; those of other sources
    are only inserted. The order of the feeds makes no difference.
    """
    run = run_id or uuid.uuid4().hex
    concept = store.read(spark, "concept")
    _require_vocabulary(concept, [(CODESYSTEM_GROUP, group), (CODESYSTEM_PROGRAMME, programme)])
    checked = st.stage(spark, store, run, "checked", validate_reports(reports, concept))
    unknown = checked.where(F.col("source_cid").isNull()).select("source").limit(1).collect()
    if unknown:
        raise MissingVocabularyError(f"source not in the vocabulary: {unknown[0]['source']!r}")
    valid = checked.where(F.col("reason").isNull())
    people = valid.groupBy(F.col("participant_id").alias("id")).agg(
        F.bool_or(F.col("source").isin(*leading)).alias("overwrites"))
    participants = voc.encode_participants(
        ex.derive_participants(mg.overwriting_or_new(people, store.read(spark, "participant")),
                               group, in_ngrl, programme),
        concept)
    invalid = checked.where(F.col("reason").isNotNull()).select(
        "participant_id", "ethnicity_code", "source", "source_date", "reason")
    return _write_load(spark, store, "feeds", run, invalid, participants,
                       valid.select(*mg.REPORT_COLUMNS))


def validate_records(reports: DataFrame, concept: DataFrame) -> DataFrame:
    """Flat record reports with cids, a parsed date and a reason if invalid.

    Reasons, first that applies: ``missing_participant``, ``unknown_code``
    (not exactly a vocabulary ethnicity code), ``unknown_source``,
    ``missing_date`` (absent or not a yyyy-mm-dd date).
    """
    eth = dimension(voc.codesystem_lookup(concept, CODESYSTEM_ETHNICITY)
                    .select(F.col("concept_code").alias("_code"),
                            F.col("uid").alias("ethnicity_cid")))
    src = dimension(voc.codesystem_lookup(concept, CODESYSTEM_SOURCE)
                    .select(F.col("concept_code").alias("_source"),
                            F.col("uid").alias("source_cid")))
    parsed = parse_iso_date("source_date")
    checked = (reports
               .join(eth, F.col("ethnicity_code") == F.col("_code"), "left")
               .join(src, F.col("source") == F.col("_source"), "left")
               .withColumn("_date", parsed))
    reason = (F.when(F.col("participant_id").isNull(), F.lit("missing_participant"))
              .when(F.col("ethnicity_cid").isNull(), F.lit("unknown_code"))
              .when(F.col("source_cid").isNull(), F.lit("unknown_source"))
              .when(F.col("_date").isNull(), F.lit("missing_date")))
    return checked.select("participant_id", "ethnicity_code", "source",
                          F.col("source_date").alias("source_date_text"), "ethnicity_cid",
                          "source_cid", F.col("_date").alias("source_date"),
                          reason.alias("reason"))


def ingest_records(spark: SparkSession, store: st.Store, records: DataFrame,
                   run_id: str | None = None) -> LoadResult:
    """Load nested participant records into the store.

    Each record's participant is upserted with its own group, programme and
    flag (an absent flag means false); its valid reports are merged and the
    invalid ones quarantined.
    """
    run = run_id or uuid.uuid4().hex
    concept = store.read(spark, "concept")
    _require_vocabulary(concept)
    people, flat = nesting.flatten_records(records)
    people = mg.check_unique_ids(qa.apply_defaults(people.where(F.col("id").isNotNull())))
    participants = st.stage(spark, store, run, "participants",
                            voc.encode_participants(people, concept))
    checked = st.stage(spark, store, run, "checked", validate_records(flat, concept))
    valid = checked.where(F.col("reason").isNull()).select(*mg.REPORT_COLUMNS)
    invalid = checked.where(F.col("reason").isNotNull()).select(
        "participant_id", "ethnicity_code", "source", "source_date_text", "reason")
    return _write_load(spark, store, "records", run, invalid, participants, valid)


def ingest_record_files(spark: SparkSession, store: st.Store, folder: str,
                        run_id: str | None = None) -> LoadResult:
    """Load files of nested participant records, one JSON record per line.

    Lines that don't hold a whole record of the declared schema load nothing;
    they are quarantined with their text. All other lines load as in
    :func:`ingest_records`. Lines are parsed once, whatever file they lie in.
    """
    run = run_id or uuid.uuid4().hex
    schema = StructType([*schemas.PARTICIPANT_RECORD, StructField("line", StringType())])
    lines = spark.read.schema(schema).option("columnNameOfCorruptRecord", "line").json(folder)
    parsed = st.stage(spark, store, run, "records", lines)
    unreadable = st.quarantine(store, "record_lines", run,
                               parsed.where(F.col("line").isNotNull()).select("line"))
    result = ingest_records(spark, store, parsed.where(F.col("line").isNull()).drop("line"), run)
    return replace(result, unreadable=unreadable)


def validate_ancestry(stats: DataFrame, concept: DataFrame, participants: DataFrame) -> DataFrame:
    """Per-sample proportions in long form with cids and a reason if invalid.

    Zeros are kept. Reasons: ``missing_prop`` (null value),
    ``unknown_participant`` (id not in the store), ``unknown_ancestry`` (no
    vocabulary concept). ``prop`` is the decimal equal to the value's
    shortest decimal text.
    """
    known = participants.select(F.col("id").alias("_pid"), F.lit(True).alias("_known")).distinct()
    samples = (anc.select_ancestry(stats)
               .join(known, F.col("participant_id") == F.col("_pid"), "left"))
    long = anc.unpivot_ancestry(samples, "_known")
    codes = dimension(voc.codesystem_lookup(concept, CODESYSTEM_ANCESTRY)
                      .select(F.col("concept_code").alias("_ancestry"),
                              F.col("uid").alias("ancestry_cid")))
    checked = long.join(codes, F.col("ancestry") == F.col("_ancestry"), "left")
    reason = (F.when(F.col("prop").isNull(), F.lit("missing_prop"))
              .when(F.col("_known").isNull(), F.lit("unknown_participant"))
              .when(F.col("ancestry_cid").isNull(), F.lit("unknown_ancestry")))
    prop = F.col("prop").cast("string").cast(schemas.PREDICTED_ANCESTRY["prop"].dataType)
    return checked.select("participant_id", "ancestry", "ancestry_cid",
                          F.col("prop").alias("value"), prop.alias("prop"),
                          reason.alias("reason"))


def load_predicted_ancestry(spark: SparkSession, store: st.Store, stats: DataFrame,
                            run_id: str | None = None) -> LoadResult:
    """Load per-sample ancestry proportions into the long ``predicted_ancestry`` table.

    The table has no key: every valid row is appended, including equal rows
    from a participant sequenced twice. A run repeated under its own id
    replaces the rows it added before.
    """
    run = run_id or uuid.uuid4().hex
    concept = store.read(spark, "concept")
    checked = st.stage(spark, store, run, "checked",
                       validate_ancestry(stats, concept, store.read(spark, "participant")))
    quarantined = st.quarantine(store, "ancestry", run,
                                checked.where(F.col("reason").isNotNull())
                                .select("participant_id", "ancestry", "value", "reason"))
    appended = checked.where(F.col("reason").isNull()).select("participant_id", "ancestry_cid",
                                                              "prop")
    st.append_rows(store, "predicted_ancestry", appended, run)
    return LoadResult(run, appended, quarantined)


# SQL statements of the loads' appended rows, used to cross-check the
# DataFrame plans on another engine.
INGEST_ADMISSIONS_SQL = NEW_ADMISSION_REPORTS_SQL

# The valid reports of all feeds, whether stored or not.
FEED_REPORTS_SQL = """
SELECT DISTINCT r.participant_id, e.uid AS ethnicity_cid, s.uid AS source_cid, r.source_date
FROM (
    SELECT participant_id, ethnos AS code, 'hes_apc' AS source, CAST(admidate AS DATE) AS source_date
    FROM apc
    UNION ALL
    SELECT participant_id, ethnos, 'hes_op', CAST(apptdate AS DATE) FROM op
    UNION ALL
    SELECT participant_id, ethnos, 'hes_ae', CAST(arrivaldate AS DATE) FROM ae
    UNION ALL
    SELECT c.participant_identifiers_id, c.ethnicity_id, 'dams', CAST(v.event_date AS DATE)
    FROM cancer_registration c JOIN event_detail v ON v.id = c.event_details_id
    UNION ALL
    SELECT d.participant_identifiers_id, d.ethnicity_id, 'dams', CAST(m.metadata_date AS DATE)
    FROM rare_diseases_registration d
    JOIN rare_diseases_subject b ON b.id = d.subject_id
    JOIN rare_diseases_message m ON m.id = b.message_id
) r
JOIN concept e ON e.codesystem = 'reported_ethnicity_code' AND e.concept_code = r.code
JOIN concept s ON s.codesystem = 'source' AND s.concept_code = r.source
WHERE r.participant_id IS NOT NULL AND r.source_date IS NOT NULL
"""

INGEST_ALL_FEEDS_SQL = f"""
{FEED_REPORTS_SQL}
EXCEPT
SELECT participant_id, ethnicity_cid, source_cid, source_date FROM reported_ethnicity
"""

LOAD_PREDICTED_ANCESTRY_SQL = f"""
SELECT u.participant_id, c.uid AS ancestry_cid,
       CAST(CAST(u.prop AS VARCHAR) AS DECIMAL(38, 18)) AS prop
FROM ({UNPIVOT_ANCESTRY_SQL}) u
JOIN concept c ON c.codesystem = 'ancestry' AND c.concept_code = u.ancestry
WHERE u.prop IS NOT NULL AND u.participant_id IN (SELECT id FROM participant)
"""
