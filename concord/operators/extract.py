"""Extract dated, coded ethnicity observations from the raw feeds.

Two shapes come out of here:

* a store *report* ``(id, ethnicity_code, source_date)``, produced by the
  production admissions extract, which drops legacy and incomplete rows and
  deduplicates; and
* a profiling *observation* ``(participant_id, ethnicity_id, source_date,
  source)``, which keeps the feed as it is (repeats, nulls, junk codes) so the
  profile describes the feed rather than a cleaned copy of it.

Every filter here is a plain column predicate, so Catalyst pushes it into the
Parquet (or JDBC) scan together with the column selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.functions.codes import calendar_date, keeps_code
from concord.policy import (
    DEFAULT_GROUP, DEFAULT_IN_NGRL, DEFAULT_PROGRAMME, TAG_AE, TAG_APC, TAG_CANCER, TAG_OP,
    TAG_RARE_DISEASE,
)
from concord.session import spread

OBSERVATION_COLUMNS = ["participant_id", "ethnicity_id", "source_date", "source"]


def _observation(df: DataFrame, id_col: str, code_col: str, date_col: str, tag: str) -> DataFrame:
    return df.select(
        F.col(id_col).alias("participant_id"),
        F.col(code_col).alias("ethnicity_id"),
        calendar_date(date_col).alias("source_date"),
        F.lit(tag).alias("source"),
    )


def extract_admissions(apc: DataFrame, tasks: int | None = None) -> DataFrame:
    """Production admissions extract: distinct ``(id, ethnicity_code, source_date)``.

    Keeps rows with a code that is not a legacy digit and an admission time;
    the participant id is not checked here. Two admissions on one day with
    one code give one report. ``tasks`` spreads large feeds (:func:`spread`).
    """
    reports = (apc
               .where(keeps_code("ethnos") & F.col("admidate").isNotNull())
               .select(F.col("participant_id").alias("id"),
                       F.col("ethnos").alias("ethnicity_code"),
                       calendar_date("admidate").alias("source_date")))
    return spread(reports, tasks).distinct()


def extract_admissions_raw(apc: DataFrame) -> DataFrame:
    """Admissions as profiling observations: legacy and null codes dropped, all else kept."""
    return _observation(apc.where(keeps_code("ethnos")), "participant_id", "ethnos", "admidate",
                        TAG_APC)


def extract_outpatient(op: DataFrame) -> DataFrame:
    """Every outpatient appointment as an observation, unfiltered."""
    return _observation(op, "participant_id", "ethnos", "apptdate", TAG_OP)


def extract_emergency(ae: DataFrame) -> DataFrame:
    """Every emergency attendance as an observation, unfiltered."""
    return _observation(ae, "participant_id", "ethnos", "arrivaldate", TAG_AE)


def extract_cancer_registrations(registration: DataFrame, event: DataFrame) -> DataFrame:
    """Cancer registrations dated by their event; unmatched registrations drop out.

    Both sides grow with the data, so this is a shuffle join left to the
    planner (adaptive execution broadcasts the event side if it proves small).
    """
    ev = event.select(F.col("id").alias("_event_id"), "event_date")
    joined = registration.join(ev, F.col("event_details_id") == F.col("_event_id"), "inner")
    return _observation(joined, "participant_identifiers_id", "ethnicity_id", "event_date",
                        TAG_CANCER)


def extract_rare_disease_registrations(registration: DataFrame, subject: DataFrame,
                                       message: DataFrame) -> DataFrame:
    """Rare-disease registrations dated through their subject's message."""
    subj = subject.select(F.col("id").alias("_subject_id"), "message_id")
    msg = message.select(F.col("id").alias("_message_id"), "metadata_date")
    joined = (registration
              .join(subj, F.col("subject_id") == F.col("_subject_id"), "inner")
              .join(msg, F.col("message_id") == F.col("_message_id"), "inner"))
    return _observation(joined, "participant_identifiers_id", "ethnicity_id", "metadata_date",
                        TAG_RARE_DISEASE)


def union_registrations(cancer: DataFrame, rare_disease: DataFrame,
                        tasks: int | None = None) -> DataFrame:
    """Both registration branches as one feed with identical rows kept once.

    ``tasks`` spreads large feeds (:func:`spread`).
    """
    return spread(cancer.unionByName(rare_disease), tasks).distinct()


def combine_sources(*observations: DataFrame) -> DataFrame:
    """Bag union of observation frames by column name; missing columns become null."""
    out = observations[0]
    for df in observations[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def derive_participants(extract: DataFrame, group: str = DEFAULT_GROUP,
                        in_ngrl: bool = DEFAULT_IN_NGRL,
                        programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """One participant per distinct non-null report id, with constant attributes."""
    return (extract
            .where(F.col("id").isNotNull())
            .select("id").distinct()
            .select("id", F.lit(group).alias("group"), F.lit(in_ngrl).alias("in_ngrl"),
                    F.lit(programme).alias("programme")))
