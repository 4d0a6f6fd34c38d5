"""Runnable jobs: each takes a session and a folder of tables and returns a frame.

A folder holds one ``<name>.parquet`` per store table, feed and lookup
file (see :mod:`concord.schemas`). Jobs that write (loads, merges, streams)
work on a fresh store under the cluster's shared folder
(``spark.checkpoint.dir``), seeded from the folder's store tables, so the
input folder is only ever read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord import schemas
from concord.operators import ancestry as anc
from concord.operators import extract as ex
from concord.operators import hospital_records as hr
from concord.operators import merge as mg
from concord.operators import nesting
from concord.operators import profile as pf
from concord.operators import quality as qa
from concord.operators import resolve as rs
from concord.operators import summary as sm
from concord.operators import vocabulary as voc
from concord.policy import (
    CODESYSTEM_ETHNICITY, DEFAULT_POLICY, FOUR_SOURCE_POLICY, POOLED_POLICY, SOURCE_APC,
)
from concord.plans import feeds
from concord.plans import history as hist
from concord.plans import ingest as ing
from concord.plans import maintenance as mt
from concord.plans import profile_report as prof
from concord.plans import reconcile as rec
from concord.plans import release as rel
from concord.plans.reliability import source_reliability
from concord.session import new_work_dir, tasks_for
from concord.sources import source_query as src
from concord.sources import store as st
from concord.sources.tables import Tables
from concord.sources.versions import publish_version, read_current


def _decoded(t: Tables) -> DataFrame:
    return rs.resolution_reports(t.reported_ethnicity, t.concept)


# Resolution -----------------------------------------------------------------

def resolve_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ethnicity code per reporting participant, by the default rule.

    The session can also query the result in SQL, as the view
    ``vw_participant_ethnicity``.
    """
    t = Tables(spark, tables_dir)
    resolved = rs.resolve_best(t.reported_ethnicity, t.concept, DEFAULT_POLICY)
    resolved.createOrReplaceTempView(st.RESOLVED_VIEW)
    return resolved


def resolve_best_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule with each code counted across all ranked sources together."""
    return rs.resolve_reports(_decoded(Tables(spark, tables_dir)), POOLED_POLICY)


def resolve_best_four_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule with admissions, emergency, outpatient and registrations ranked."""
    return rs.resolve_reports(_decoded(Tables(spark, tables_dir)), FOUR_SOURCE_POLICY)


def resolve_best_explained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved code with the rule key that decided it."""
    return rs.resolve_explained(_decoded(Tables(spark, tables_dir)), DEFAULT_POLICY)


def evidence_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report count and latest date per participant, code and source."""
    return rs.evidence_summary(_decoded(Tables(spark, tables_dir)))


def fallback_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each participant ever reported the other code or an unknown code."""
    return rs.fallback_flags(_decoded(Tables(spark, tables_dir)), DEFAULT_POLICY)


def rank_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every participant's candidate groups numbered in resolution order."""
    return (rs.rank_candidates(_decoded(Tables(spark, tables_dir)), DEFAULT_POLICY)
            .drop("source_rank", "population_rank"))


def best_for_participant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved codes of the cohort of participants flagged ``in_ngrl``."""
    t = Tables(spark, tables_dir)
    cohort = t.participant.where(F.col("in_ngrl"))
    return rs.best_for_participants(t.reported_ethnicity, t.concept, cohort)


def decode_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reports with readable ethnicity and source codes."""
    t = Tables(spark, tables_dir)
    return voc.decode_reports(t.reported_ethnicity, t.concept)


def codesystem_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ethnicity code-to-uid map of the vocabulary."""
    return voc.codesystem_lookup(Tables(spark, tables_dir).concept, CODESYSTEM_ETHNICITY)


# Extracts --------------------------------------------------------------------

def extract_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct admission reports with a valid-looking code and a date."""
    return ex.extract_admissions(Tables(spark, tables_dir).apc)


def extract_admissions_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions as profiling observations, tagged HES_APC."""
    return ex.extract_admissions_raw(Tables(spark, tables_dir).apc)


def extract_emergency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every emergency attendance as a dated observation."""
    return ex.extract_emergency(Tables(spark, tables_dir).ae)


def extract_outpatient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outpatient appointments as profiling observations, tagged HES_OP."""
    return ex.extract_outpatient(Tables(spark, tables_dir).op)


def extract_cancer_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancer registrations dated by their event, tagged DAMS_CA."""
    t = Tables(spark, tables_dir)
    return ex.extract_cancer_registrations(t.cancer_registration, t.event_detail)


def extract_rare_disease_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare-disease registrations dated through subject and message, tagged DAMS_RD."""
    t = Tables(spark, tables_dir)
    return ex.extract_rare_disease_registrations(
        t.rare_diseases_registration, t.rare_diseases_subject, t.rare_diseases_message)


def union_registrations(spark: SparkSession, tables_dir: str,
                        tasks: int | None = None) -> DataFrame:
    """Both registration feeds as one, identical rows once."""
    return ex.union_registrations(extract_cancer_registrations(spark, tables_dir),
                                  extract_rare_disease_registrations(spark, tables_dir), tasks)


def combine_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration, outpatient and admission observations stacked by name."""
    return ex.combine_sources(union_registrations(spark, tables_dir),
                              extract_outpatient(spark, tables_dir),
                              extract_admissions_raw(spark, tables_dir))


def label_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined observations with category label and supercategory."""
    return pf.label_observations(combine_sources(spark, tables_dir),
                                 Tables(spark, tables_dir).ethnicity_category)


def derive_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One participant record per admitted participant, with the load's constants."""
    return ex.derive_participants(extract_admissions(spark, tables_dir))


def encode_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived participants with group and programme cids; fails on unknown codes."""
    return voc.encode_participants(derive_participants(spark, tables_dir),
                                   Tables(spark, tables_dir).concept)


def encode_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted admission reports with ethnicity and source cids."""
    return voc.encode_reports(extract_admissions(spark, tables_dir),
                              Tables(spark, tables_dir).concept, SOURCE_APC)


# Profiling -------------------------------------------------------------------

def load_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category table with the text NA read as missing."""
    return pf.load_categories(Tables(spark, tables_dir).ethnicity_category)


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations per category label, with one row for missing labels."""
    return pf.frequency_table(label_observations(spark, tables_dir), "ethnicity_label")


def supercat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations per supercategory, with one row for missing ones."""
    return pf.frequency_table(label_observations(spark, tables_dir), "ethnicity_supercat")


def label_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of observations per category label."""
    return pf.proportion_table(label_observations(spark, tables_dir), "ethnicity_label")


def supercat_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of observations per supercategory."""
    return pf.proportion_table(label_observations(spark, tables_dir), "ethnicity_supercat")


def participant_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct codes per participant across the feeds."""
    return pf.participant_profile(label_observations(spark, tables_dir))


def label_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each participant's most frequent label, Unclear on a tie."""
    return pf.strict_mode(label_observations(spark, tables_dir), "ethnicity_label")


def supercat_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each participant's most frequent supercategory, Unclear on a tie."""
    return pf.strict_mode(label_observations(spark, tables_dir), "ethnicity_supercat")


def label_mode_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants per modal label, with a row for missing modes."""
    return pf.frequency_table(label_mode(spark, tables_dir), "mode")


def supercat_mode_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants per modal supercategory, with a row for missing modes."""
    return pf.frequency_table(supercat_mode(spark, tables_dir), "mode")


def records_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants by number of feed records, in bins of width 100."""
    return pf.histogram(participant_profile(spark, tables_dir), "n_records", 100)


def distinct_codes_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants by number of distinct codes, not-known codes included."""
    return pf.histogram(participant_profile(spark, tables_dir), "count_include_not_known", 1)


def distinct_usable_codes_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants by number of distinct codes that have a supercategory."""
    return pf.histogram(participant_profile(spark, tables_dir), "count_exclude_not_known", 1)


# Ancestry --------------------------------------------------------------------

def load_ancestry_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participant id and the five predicted proportions under short names."""
    return anc.select_ancestry(Tables(spark, tables_dir).ancestry_stats)


def unpivot_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sample and ancestry."""
    return anc.unpivot_ancestry(load_ancestry_file(spark, tables_dir))


def nonzero_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-zero proportions in long form."""
    return anc.nonzero_ancestry(unpivot_ancestry(spark, tables_dir))


def ancestry_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hundred-bin histogram per ancestry on one shared range."""
    return anc.ancestry_histogram(nonzero_ancestry(spark, tables_dir))


def approx_ancestry_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of each ancestry's non-zero proportions."""
    return anc.approx_quantiles(nonzero_ancestry(spark, tables_dir))


def ancestry_by_resolved_supercat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted ancestry per supercategory of the resolved ethnicity."""
    t = Tables(spark, tables_dir)
    return anc.ancestry_by_resolved_supercat(resolve_best(spark, tables_dir),
                                             load_ancestry_file(spark, tables_dir),
                                             t.ethnicity_category)


# Store summaries -------------------------------------------------------------

def source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, participants and date range per source of the store."""
    return sm.source_summary(decode_reports(spark, tables_dir))


def resolved_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants per resolved code with its label and supercategory."""
    return sm.resolved_code_counts(resolve_best(spark, tables_dir),
                                   Tables(spark, tables_dir).ethnicity_category)


def approx_participants_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct participants per code and source."""
    return sm.approx_participants_per_code(_decoded(Tables(spark, tables_dir)))


# Data quality ----------------------------------------------------------------

def _store_tables(t: Tables) -> dict[str, DataFrame]:
    return {"concept": t.concept, "participant": t.participant,
            "reported_ethnicity": t.reported_ethnicity}


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values held more than once, per declared key of the store."""
    return qa.duplicate_keys(_store_tables(Tables(spark, tables_dir)))


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference values of the store that point to no parent row."""
    return qa.orphan_keys(_store_tables(Tables(spark, tables_dir)))


def missing_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts per not-null rule of the store."""
    return qa.missing_required(_store_tables(Tables(spark, tables_dir)))


def missing_codesystems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code systems a load needs that the vocabulary lacks."""
    return qa.missing_codesystems(Tables(spark, tables_dir).concept)


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants with a missing in_ngrl flag read as false."""
    return qa.apply_defaults(Tables(spark, tables_dir).participant)


def quarantine_invalid_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission rows that cannot become reports, with the first failing check."""
    t = Tables(spark, tables_dir)
    return qa.quarantine_admissions(t.apc, t.concept)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission rows rejected per extract and reason, to follow feed quality."""
    return qa.quarantine_summary(quarantine_invalid_admissions(spark, tables_dir))


def source_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each multi-source participant's sources agree when resolved alone."""
    return rs.source_agreement(_decoded(Tables(spark, tables_dir)), FOUR_SOURCE_POLICY)


def source_pair_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of sources: participants both report, and the share they differ on."""
    return rs.source_pair_agreement(_decoded(Tables(spark, tables_dir)), FOUR_SOURCE_POLICY)


def rule_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants whose code differs between the per-source, pooled and four-source rules."""
    return rs.rule_disagreement(_decoded(Tables(spark, tables_dir)))


def unknown_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw code values per feed that match no vocabulary code."""
    t = Tables(spark, tables_dir)
    feeds = {"apc": (t.apc, "ethnos"), "op": (t.op, "ethnos"),
             "cancer_registration": (t.cancer_registration, "ethnicity_id"),
             "rare_diseases_registration": (t.rare_diseases_registration, "ethnicity_id")}
    return qa.unknown_code_counts(feeds, t.concept)


def split_new_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each derived participant flagged new or already in the store."""
    return mg.split_new_existing(derive_participants(spark, tables_dir),
                                 Tables(spark, tables_dir).participant)


def nest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each admitted participant's extracted reports as one nested record."""
    return nesting.nest_reports(extract_admissions(spark, tables_dir))


# Store, merges and loads -----------------------------------------------------

def _work_store(spark: SparkSession, tables_dir: str, purpose: str,
                tables: tuple[str, ...] = st.SNAPSHOT_TABLES) -> st.Store:
    """A fresh store under the shared folder, holding the folder's ``tables``."""
    return st.bootstrap_store(spark, tables_dir, new_work_dir(spark, purpose), tables=tables)


def create_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new empty store seeded with the folder's vocabulary; returns the seeded concepts."""
    store = st.Store(new_work_dir(spark, "store"), f"store_{uuid.uuid4().hex[:12]}")
    concepts, _ = st.create_store(spark, store, Tables(spark, tables_dir).concept)
    return concepts


def load_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's vocabulary loaded into a new store with no concepts yet."""
    store = st.Store(new_work_dir(spark, "store"), f"store_{uuid.uuid4().hex[:12]}")
    st.create_store(spark, store)
    loaded, _ = st.load_concepts(spark, store, Tables(spark, tables_dir).concept)
    return loaded


def upsert_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The participant table after merging in the admitted participants."""
    store = _work_store(spark, tables_dir, "upsert", ("concept", "participant"))
    batch = voc.encode_participants(derive_participants(spark, tables_dir),
                                    store.read(spark, "concept"))
    st.replace_table(spark, store, "participant",
                     mg.upsert_participants(store.read(spark, "participant"), batch))
    return store.read(spark, "participant")


def merge_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reports after merging in the encoded admission reports."""
    store = _work_store(spark, tables_dir, "merge", ("concept", "reported_ethnicity"))
    batch = hist.admission_batch(Tables(spark, tables_dir).apc, store.read(spark, "concept"))
    new = st.log_rows(spark, store, uuid.uuid4().hex, "reported_ethnicity",
                      mg.new_reports(store.read(spark, "reported_ethnicity"), batch),
                      schemas.REPORTED_ETHNICITY)
    st.append_rows(store, "reported_ethnicity", new)
    return store.read(spark, "reported_ethnicity")


def ingest_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the admissions feed into a copy of the store; returns the appended reports."""
    store = _work_store(spark, tables_dir, "ingest")
    return ing.ingest_admissions(spark, store, Tables(spark, tables_dir).apc).appended


def load_predicted_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the ancestry file into a copy of the store; returns the appended rows."""
    store = _work_store(spark, tables_dir, "ancestry", ("concept", "participant"))
    return ing.load_predicted_ancestry(spark, store,
                                       Tables(spark, tables_dir).ancestry_stats).appended


# Resolution over time and over every feed ------------------------------------

def resolution_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants whose code the next admissions load would change or create."""
    t = Tables(spark, tables_dir)
    return hist.resolution_delta(t.reported_ethnicity, t.apc, t.concept)


def code_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of resolved-code changes per (from, to) pair as the extracts are replayed."""
    t = Tables(spark, tables_dir)
    return hist.code_transitions(t.reported_ethnicity, t.apc, t.concept)


def late_report_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants whose code changes once late-delivered admission reports count."""
    t = Tables(spark, tables_dir)
    return hist.late_report_effect(t.reported_ethnicity, t.apc, t.concept)


def resolution_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each participant's code changes as the admission extracts are replayed."""
    t = Tables(spark, tables_dir)
    return hist.resolution_history(t.reported_ethnicity, t.apc, t.concept)


def resolve_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw feed to coded reports, resolved with all four sources ranked."""
    t = Tables(spark, tables_dir)
    return feeds.resolve_all_feeds(t.apc, t.op, union_registrations(spark, tables_dir), t.concept)


def raw_reports(spark: SparkSession, tables_dir: str, tasks: int | None = None) -> DataFrame:
    """The reports of all feeds as a load takes them, before validation."""
    t = Tables(spark, tables_dir)
    return feeds.raw_reports(t.apc, t.op, union_registrations(spark, tables_dir, tasks), t.ae,
                             tasks)


def ingest_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every raw feed into a copy of the store; returns the appended reports."""
    store = _work_store(spark, tables_dir, "ingest-feeds")
    return ing.ingest_reports(spark, store, raw_reports(spark, tables_dir)).appended


def reload_admissions_year(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """The stored reports after one year's admissions are loaded anew."""
    store = _work_store(spark, tables_dir, "reload")
    mt.reload_admissions_year(spark, store, Tables(spark, tables_dir).apc, year)
    return store.read(spark, "reported_ethnicity")


def _store_with_ancestry(spark: SparkSession, tables_dir: str, purpose: str) -> st.Store:
    store = _work_store(spark, tables_dir, purpose)
    ing.load_predicted_ancestry(spark, store, Tables(spark, tables_dir).ancestry_stats)
    return store


def erase_withdrawn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase participants who withdrew; returns the receipt per table and participant."""
    t = Tables(spark, tables_dir)
    store = _store_with_ancestry(spark, tables_dir, "erase")
    gone = mt.withdrawn_participants(t.cancer_registration, t.event_detail)
    return mt.erase_participants(spark, store, gone)


def repair_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside the rows that break the store's constraints; returns their numbers."""
    return mt.repair_store(spark, _store_with_ancestry(spark, tables_dir, "repair"))


def estimate_source_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each source reports a code where another is true, to test the source ranking."""
    return source_reliability(_decoded(Tables(spark, tables_dir)),
                              new_work_dir(spark, "reliability"))


def report_tasks(spark: SparkSession, tables_dir: str, stored: DataFrame) -> int:
    """Tasks over which to compare the reports of the feeds with the stored ones."""
    t = Tables(spark, tables_dir)
    return tasks_for(spark, sum(table.count() for table in (t.apc, t.op, t.ae, stored)))


def _reconciled(spark: SparkSession, tables_dir: str) -> rec.Reconciliation:
    t = Tables(spark, tables_dir)
    tasks = report_tasks(spark, tables_dir, t.reported_ethnicity)
    return rec.reconcile(raw_reports(spark, tables_dir, tasks), t.reported_ethnicity, t.concept,
                         new_work_dir(spark, "reconcile"), tasks)


def reconcile_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that only the feeds or only the store hold."""
    return _reconciled(spark, tables_dir).differences


def reconciliation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: reports that match, that the store lacks and that no feed supports."""
    return _reconciled(spark, tables_dir).totals


def release_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the research release and return its rows as published."""
    t = Tables(spark, tables_dir)
    folder = new_work_dir(spark, "release")
    publish_version(rel.release_participants(t.participant, t.reported_ethnicity, t.concept,
                                             t.ethnicity_category), folder)
    return read_current(spark, folder)


def publish_diversity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish coarsened counts of participants per group and ethnicity, with subtotals."""
    t = Tables(spark, tables_dir)
    folder = new_work_dir(spark, "diversity")
    publish_version(rel.diversity_counts(rel.release_participants(
        t.participant, t.reported_ethnicity, t.concept, t.ethnicity_category)), folder)
    return read_current(spark, folder)


def profile_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, participants and share per label, for each feed and over all five."""
    t = Tables(spark, tables_dir)
    observations = ex.combine_sources(combine_sources(spark, tables_dir),
                                      ex.extract_emergency(t.ae))
    return pf.profile_by_source(pf.label_observations(observations, t.ethnicity_category))


def ancestry_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples whose main ancestry is not the typical one of the resolved ethnicity."""
    return anc.ancestry_mismatch(Tables(spark, tables_dir).ancestry_stats,
                                 resolve_best(spark, tables_dir))


def _delivered_records(t: Tables) -> DataFrame:
    return hr.delivered_records(t.apc, t.op, t.ae)


def provider_coding_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: records with a usable code, and how many agree with the resolved one."""
    records = hr.latest_records(_delivered_records(Tables(spark, tables_dir)))
    return hr.provider_coding_quality(records, resolve_best(spark, tables_dir))


def find_shared_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participant ids seen at too many providers on one day to be one person."""
    return hr.shared_ids(hr.latest_records(_delivered_records(Tables(spark, tables_dir))))


def follow_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants that each hospital feed covers from one extract to the next."""
    delivered = _delivered_records(Tables(spark, tables_dir))
    folder = new_work_dir(spark, "coverage")
    hr.add_extracts(delivered, folder)
    return hr.follow_coverage(hr.read_covered(delivered, folder))


def profile_report(spark: SparkSession, tables_dir: str,
                   emergency: DataFrame | None = None) -> dict[str, DataFrame]:
    """The ten profiling result tables by name.

    ``emergency`` attendances, if given, are counted with the other feeds.
    """
    observations = combine_sources(spark, tables_dir)
    if emergency is not None:
        observations = ex.combine_sources(observations, ex.extract_emergency(emergency))
    labelled = pf.label_observations(observations, Tables(spark, tables_dir).ethnicity_category)
    return prof.profile_sources(labelled, nonzero_ancestry(spark, tables_dir),
                                work_dir=new_work_dir(spark, "profile"))


def profile_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten profiling result tables of all five feeds stacked in one long table."""
    return prof.as_long_table(profile_report(spark, tables_dir, Tables(spark, tables_dir).ae))


def read_source_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions summed up by participant, as SQL over the landed hospital tables."""
    t = Tables(spark, tables_dir)
    return src.read_source_query(spark, src.ADMISSION_SPANS_SQL, src.ADMISSION_SPANS_SCHEMA,
                                 tables={"apc": t.apc})
