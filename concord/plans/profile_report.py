"""The source-profiling report: ten result tables over the feeds and the ancestry file.

Nine tables derive from one labelled observation frame and the tenth from
the non-zero ancestry proportions. Given a work folder on shared storage, the
labelled frame is written there once and the nine tables read it back, so the
feed joins run once and a lost executor costs no recomputation of them.
Without one, the frame is persisted (memory, spilling to disk) instead.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.operators import ancestry as anc
from concord.operators import profile as pf

REPORT_TABLES = (
    "label_counts", "supercat_counts", "label_shares", "supercat_shares",
    "label_mode_counts", "supercat_mode_counts", "records_histogram",
    "distinct_codes_histogram", "distinct_usable_codes_histogram", "ancestry_histogram",
)


def profile_sources(labelled: DataFrame, nonzero_ancestry: DataFrame,
                    work_dir: str | None = None) -> dict[str, DataFrame]:
    """The ten result tables, by name."""
    if work_dir:
        path = f"{work_dir.rstrip('/')}/labelled_observations"
        labelled.write.mode("errorifexists").parquet(path)
        labelled = labelled.sparkSession.read.schema(labelled.schema).parquet(path)
    else:
        labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    profile = pf.participant_profile(labelled)
    label_mode = pf.strict_mode(labelled, "ethnicity_label")
    supercat_mode = pf.strict_mode(labelled, "ethnicity_supercat")
    return {
        "label_counts": pf.frequency_table(labelled, "ethnicity_label"),
        "supercat_counts": pf.frequency_table(labelled, "ethnicity_supercat"),
        "label_shares": pf.proportion_table(labelled, "ethnicity_label"),
        "supercat_shares": pf.proportion_table(labelled, "ethnicity_supercat"),
        "label_mode_counts": pf.frequency_table(label_mode, "mode"),
        "supercat_mode_counts": pf.frequency_table(supercat_mode, "mode"),
        "records_histogram": pf.histogram(profile, "n_records", 100),
        "distinct_codes_histogram": pf.histogram(profile, "count_include_not_known", 1),
        "distinct_usable_codes_histogram": pf.histogram(profile, "count_exclude_not_known", 1),
        "ancestry_histogram": anc.ancestry_histogram(nonzero_ancestry),
    }


def as_long_table(report: dict[str, DataFrame]) -> DataFrame:
    """All result tables stacked as ``(result, grouping, key, value)``.

    ``grouping`` is the ancestry for the ancestry histogram and null
    elsewhere; ``key`` is the category, mode or bin; ``value`` the count or
    share.
    """
    parts = []
    for name, df in report.items():
        cols = df.columns
        if name == "ancestry_histogram":
            grouping, key, value = F.col("ancestry"), F.col("bin").cast("string"), F.col("n")
        else:
            grouping = F.lit(None).cast("string")
            key, value = F.col(cols[0]).cast("string"), F.col(cols[1])
        parts.append(df.select(F.lit(name).alias("result"), grouping.alias("grouping"),
                               key.alias("key"), value.cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_report(report: dict[str, DataFrame], folder: str) -> None:
    """Write each result table to ``<folder>/<name>`` as Parquet."""
    for name, df in report.items():
        df.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}")


def _long_sql(name: str, sql: str, key: str, value: str, grouping: str = "CAST(NULL AS VARCHAR)") -> str:
    return (f"SELECT '{name}' AS result, {grouping} AS grouping, CAST({key} AS VARCHAR) AS key, "
            f"CAST({value} AS DOUBLE) AS value FROM ({sql}) t")


# The report's long table as SQL over the feed tables, used to cross-check the
# DataFrame plan on another engine. Emergency attendances join the other feeds.
ALL_OBSERVATIONS_SQL = """
WITH all_observations AS (
    SELECT participant_id, ethnicity_id, source_date, source FROM observations
    UNION ALL
    SELECT participant_id, ethnos, CAST(arrivaldate AS DATE), 'HES_AE' FROM ae)
"""
PROFILE_SOURCES_SQL = ALL_OBSERVATIONS_SQL + "\nUNION ALL\n".join([
    _long_sql("label_counts", pf.LABEL_COUNTS_SQL, "ethnicity_label", "n"),
    _long_sql("supercat_counts", pf.SUPERCAT_COUNTS_SQL, "ethnicity_supercat", "n"),
    _long_sql("label_shares", pf.LABEL_SHARES_SQL, "ethnicity_label", "share"),
    _long_sql("supercat_shares", pf.SUPERCAT_SHARES_SQL, "ethnicity_supercat", "share"),
    _long_sql("label_mode_counts", pf.LABEL_MODE_COUNTS_SQL, "mode", "n"),
    _long_sql("supercat_mode_counts", pf.SUPERCAT_MODE_COUNTS_SQL, "mode", "n"),
    _long_sql("records_histogram", pf.RECORDS_HISTOGRAM_SQL, "bin_centre", "n"),
    _long_sql("distinct_codes_histogram", pf.DISTINCT_CODES_HISTOGRAM_SQL, "bin_centre", "n"),
    _long_sql("distinct_usable_codes_histogram", pf.DISTINCT_USABLE_CODES_HISTOGRAM_SQL,
              "bin_centre", "n"),
    _long_sql("ancestry_histogram", anc.ANCESTRY_HISTOGRAM_SQL, "bin", "n", grouping="ancestry"),
]).replace("FROM observations o", "FROM all_observations o")

PROFILE_BY_SOURCE_SQL = ALL_OBSERVATIONS_SQL + f"""
, labelled AS ({pf.LABEL_OBSERVATIONS_SQL.replace("FROM observations o", "FROM all_observations o")}),
rows AS (SELECT source, ethnicity_label, participant_id FROM labelled UNION ALL
         SELECT 'ALL', ethnicity_label, participant_id FROM labelled)
SELECT source, ethnicity_label, count(*) AS n_records,
       count(DISTINCT participant_id) AS n_participants,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY source) AS DOUBLE) AS share
FROM rows GROUP BY source, ethnicity_label
"""
