"""Profile the feeds: labels, frequencies, per-participant modes, histograms.

Everything here is an aggregation whose output is bounded by the number of
distinct values or participants; none collects a participant's rows. Where a
participant can hold a large share of all rows (placeholder ids, frequent
attenders), the first aggregation is keyed finer than the participant and
combined on the map side, so the hot participant is pre-aggregated before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.functions.bins import centred_bin
from concord.session import dimension

UNCLEAR = "Unclear"
MISSING_TEXT = "NA"
ALL_SOURCES = "ALL"


def load_categories(categories: DataFrame) -> DataFrame:
    """The category file with the text ``NA`` read as a missing value."""
    return categories.select(*[
        F.when(F.col(c) == MISSING_TEXT, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        for c in categories.columns
    ])


def label_observations(observations: DataFrame, categories: DataFrame) -> DataFrame:
    """Observations with the label and supercategory of their code, or nulls."""
    cats = dimension(load_categories(categories).select(
        F.col("ethnicity_id").alias("_cat_id"), "ethnicity_label", "ethnicity_supercat"))
    return (observations
            .join(cats, F.col("ethnicity_id") == F.col("_cat_id"), "left")
            .drop("_cat_id"))


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Rows per value, with exactly one null row even when no value is null.

    Output ``(column, n)``. The extra zero-weight null row is added after the
    first aggregation, so the regrouping runs over the distinct values only.
    """
    dtype = df.schema[column].dataType
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    null_row = (df.sparkSession.range(1)
                .select(F.lit(None).cast(dtype).alias(column), F.lit(0).cast("long").alias("n")))
    return counts.unionByName(null_row).groupBy(column).agg(F.sum("n").cast("long").alias("n"))


def proportion_table(df: DataFrame, column: str) -> DataFrame:
    """:func:`frequency_table` as shares of all rows, nulls in the denominator."""
    # The window spans the counted values only, one row each.
    total = F.sum("n").over(Window.partitionBy()).cast("double")
    return frequency_table(df, column).select(column, F.try_divide("n", total).alias("share"))


def profile_by_source(labelled: DataFrame) -> DataFrame:
    """Records, participants and share per label, for each source and for ``ALL``.

    ``labelled`` holds observations with ``source`` and ``ethnicity_label``.
    Output ``(source, ethnicity_label, n_records, n_participants, share)``. A
    null label is a row of its own; null ids count as records only. Someone seen
    in several sources counts once in ``ALL``. Observations are first reduced to
    one row per participant, label and source, on the map side, so neither a
    busy participant nor the second grouping multiplies the raw rows.
    """
    reduced = (labelled.groupBy("source", "ethnicity_label", "participant_id")
               .agg(F.count(F.lit(1)).alias("n")))
    counts = (reduced
              .groupingSets([["source", "ethnicity_label"], ["ethnicity_label"]],
                            "source", "ethnicity_label")
              .agg(F.grouping("source").alias("all_sources"), F.sum("n").alias("n_records"),
                   F.count_distinct("participant_id").alias("n_participants"))
              .withColumn("source", F.when(F.col("all_sources") == 1, ALL_SOURCES)
                          .otherwise(F.col("source"))))
    # The window spans one row per source and label.
    total = F.sum("n_records").over(Window.partitionBy("source")).cast("double")
    return counts.select("source", "ethnicity_label", "n_records", "n_participants",
                         (F.col("n_records") / total).alias("share"))


def order_by_frequency(table: DataFrame, value: str, measure: str = "n") -> DataFrame:
    """A frequency or share table sorted largest first, ties by value, nulls last."""
    return table.orderBy(F.col(measure).desc(), F.col(value).asc_nulls_last())


def participant_profile(labelled: DataFrame) -> DataFrame:
    """Per participant: records, and distinct codes with and without a supercategory.

    Null ids form one group. ``count_include_not_known`` counts a null code as
    a value of its own. The first aggregation is per ``(participant, code)``
    (combined map-side); the second sees at most one row per distinct code of
    a participant.
    """
    per_code = (labelled
                .groupBy("participant_id", "ethnicity_id")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.bool_or(F.col("ethnicity_supercat").isNotNull()).alias("_known")))
    return (per_code
            .groupBy("participant_id")
            .agg(F.sum("_n").cast("long").alias("n_records"),
                 F.count(F.when(F.col("_known"), F.lit(1))).alias("count_exclude_not_known"),
                 F.count(F.lit(1)).alias("count_include_not_known")))


def strict_mode(labelled: DataFrame, value: str) -> DataFrame:
    """Each participant's most frequent non-null ``value``.

    ``Unclear`` when two or more values share the top count, null when the
    participant has no non-null value. Every participant group, the null id
    included, gets one row: ``(participant_id, mode)``.
    """
    counts = labelled.groupBy("participant_id", value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("participant_id")
    top = F.max(F.when(F.col(value).isNotNull(), F.col("_n"))).over(w)
    tops = (counts
            .withColumn("_top", top)
            .where((F.col(value).isNotNull() & (F.col("_n") == F.col("_top")))
                   | F.col("_top").isNull()))
    n_top = F.count(F.col(value))
    mode: Column = (F.when(n_top == 0, F.lit(None).cast("string"))
                    .when(n_top == 1, F.max(F.col(value)))
                    .otherwise(F.lit(UNCLEAR)))
    return tops.groupBy("participant_id").agg(mode.alias("mode"))


def histogram(values: DataFrame, column: str, width: int) -> DataFrame:
    """Bin counts ``(bin_centre, n)`` of an integer column, bins centred on multiples."""
    return (values
            .groupBy(centred_bin(column, width).alias("bin_centre"))
            .agg(F.count(F.lit(1)).alias("n")))


# SQL statements of the profile over the raw feed tables, used to cross-check
# the DataFrame plans on another engine.
LOAD_CATEGORIES_SQL = """
SELECT nullif(ethnicity_id, 'NA') AS ethnicity_id, nullif(ethnicity_label, 'NA') AS ethnicity_label,
       nullif(ethnicity_supercat, 'NA') AS ethnicity_supercat
FROM ethnicity_category
"""

LABEL_OBSERVATIONS_SQL = f"""
SELECT o.participant_id, o.ethnicity_id, o.source_date, o.source, c.ethnicity_label,
       c.ethnicity_supercat
FROM observations o
LEFT JOIN ({LOAD_CATEGORIES_SQL}) c ON o.ethnicity_id = c.ethnicity_id
"""


def frequency_sql(rows_sql: str, column: str) -> str:
    """Rows per value of ``column``, always with one null row."""
    return f"""
SELECT {column}, CAST(sum(w) AS BIGINT) AS n
FROM (SELECT {column}, 1 AS w FROM ({rows_sql}) r UNION ALL SELECT NULL, 0) t
GROUP BY {column}
"""


def share_sql(rows_sql: str, column: str) -> str:
    """Shares of all rows per value of ``column``."""
    return f"""
SELECT {column}, CAST(n AS DOUBLE) / (SELECT count(*) FROM ({rows_sql}) a) AS share
FROM ({frequency_sql(rows_sql, column)}) f
"""


def mode_sql(rows_sql: str, column: str) -> str:
    """Each participant's single most frequent non-null value, else Unclear or null."""
    return f"""
WITH obs AS ({rows_sql}),
c AS (SELECT participant_id, {column} AS v, count(*) AS n FROM obs
      WHERE {column} IS NOT NULL GROUP BY participant_id, {column}),
t AS (SELECT participant_id, max(n) AS top FROM c GROUP BY participant_id),
w AS (SELECT c.participant_id, count(*) AS k, max(c.v) AS v
      FROM c JOIN t ON c.participant_id IS NOT DISTINCT FROM t.participant_id AND c.n = t.top
      GROUP BY c.participant_id),
p AS (SELECT DISTINCT participant_id FROM obs)
SELECT p.participant_id,
       CASE WHEN w.k IS NULL THEN NULL WHEN w.k = 1 THEN w.v ELSE 'Unclear' END AS mode
FROM p LEFT JOIN w ON p.participant_id IS NOT DISTINCT FROM w.participant_id
"""


LABEL_COUNTS_SQL = frequency_sql(LABEL_OBSERVATIONS_SQL, "ethnicity_label")
SUPERCAT_COUNTS_SQL = frequency_sql(LABEL_OBSERVATIONS_SQL, "ethnicity_supercat")
LABEL_SHARES_SQL = share_sql(LABEL_OBSERVATIONS_SQL, "ethnicity_label")
SUPERCAT_SHARES_SQL = share_sql(LABEL_OBSERVATIONS_SQL, "ethnicity_supercat")
LABEL_MODE_SQL = mode_sql(LABEL_OBSERVATIONS_SQL, "ethnicity_label")
SUPERCAT_MODE_SQL = mode_sql(LABEL_OBSERVATIONS_SQL, "ethnicity_supercat")
LABEL_MODE_COUNTS_SQL = frequency_sql(LABEL_MODE_SQL, "mode")
SUPERCAT_MODE_COUNTS_SQL = frequency_sql(SUPERCAT_MODE_SQL, "mode")

PARTICIPANT_PROFILE_SQL = f"""
SELECT participant_id, count(*) AS n_records,
       count(DISTINCT CASE WHEN ethnicity_supercat IS NOT NULL THEN ethnicity_id END)
           AS count_exclude_not_known,
       count(DISTINCT ethnicity_id) + max(CASE WHEN ethnicity_id IS NULL THEN 1 ELSE 0 END)
           AS count_include_not_known
FROM ({LABEL_OBSERVATIONS_SQL}) o
GROUP BY participant_id
"""


def histogram_sql(column: str, width: int) -> str:
    """Participants per width-``width`` bin of a profile column, bins centred on multiples."""
    return f"""
SELECT CAST({width} * ceil((2 * {column} - {width}) / {2 * width}.0) AS BIGINT) AS bin_centre,
       count(*) AS n
FROM ({PARTICIPANT_PROFILE_SQL}) p
GROUP BY 1
"""


RECORDS_HISTOGRAM_SQL = histogram_sql("n_records", 100)
DISTINCT_CODES_HISTOGRAM_SQL = histogram_sql("count_include_not_known", 1)
DISTINCT_USABLE_CODES_HISTOGRAM_SQL = histogram_sql("count_exclude_not_known", 1)
