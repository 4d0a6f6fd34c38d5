"""Data-quality checks standing in for database constraints.

Parquet tables enforce neither keys nor not-null rules, so each rule of the
store is a job that returns the offending rows. Loads run them before their
first write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.functions.codes import is_legacy_code
from concord.operators.vocabulary import codesystem_lookup
from concord.policy import CODESYSTEM_ETHNICITY, REQUIRED_CODESYSTEMS
from concord.session import dimension

# Declared keys of the store: (table, constraint, key columns).
STORE_KEYS = (
    ("concept", "concept_pkey", ("uid",)),
    ("concept", "concept_uq", ("concept_code", "codesystem")),
    ("participant", "participant_pkey", ("id",)),
    ("reported_ethnicity", "reported_ethnicity_pkey",
     ("participant_id", "ethnicity_cid", "source_cid", "source_date")),
)
# Declared references of the store: (table, column, parent table, parent column).
STORE_REFERENCES = (
    ("participant", "group_cid", "concept", "uid"),
    ("participant", "programme_cid", "concept", "uid"),
    ("reported_ethnicity", "participant_id", "participant", "id"),
    ("reported_ethnicity", "ethnicity_cid", "concept", "uid"),
    ("reported_ethnicity", "source_cid", "concept", "uid"),
    ("predicted_ancestry", "participant_id", "participant", "id"),
    ("predicted_ancestry", "ancestry_cid", "concept", "uid"),
)
# Not-null rules of the store, per table.
STORE_REQUIRED = (
    ("concept", ("uid", "concept_code", "codesystem")),
    ("participant", ("id", "programme_cid")),
    ("reported_ethnicity", ("participant_id", "ethnicity_cid", "source_cid", "source_date")),
    ("predicted_ancestry", ("participant_id", "ancestry_cid", "prop")),
)


def _text(c: str, df: DataFrame) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, for every declared key.

    Output ``(table_name, constraint_name, key_value, n)``; the key value is
    the key's columns joined by ``|`` with null written as empty text, and
    nulls compare equal.
    """
    parts = []
    for table, constraint, cols in STORE_KEYS:
        df = tables[table]
        key = F.concat_ws("|", *[_text(c, df) for c in cols])
        parts.append(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("key_value", key)
                     .where(F.col("n") > 1)
                     .select(F.lit(table).alias("table_name"),
                             F.lit(constraint).alias("constraint_name"), "key_value", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null reference values with no parent row: ``(table_name, column_name, value, n)``.

    The child side is first reduced to its distinct values with their counts
    (combined map-side), so a value held by a large share of the rows costs
    one row in the join that follows. Tables that are not given are not checked.
    """
    parts = []
    for table, column, parent, parent_col in STORE_REFERENCES:
        if table not in tables:
            continue
        values = (tables[table].where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("value"))
                  .agg(F.count(F.lit(1)).alias("n")))
        keys = tables[parent].select(F.col(parent_col).alias("value")).distinct()
        if parent == "concept":
            keys = dimension(keys)
        parts.append(values.join(keys, "value", "left_anti")
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             "value", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_required(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts for every not-null rule, zero counts included.

    One scan per table computes all its rule counts at once. Tables that are
    not given are not checked.
    """
    parts = []
    for table, cols in STORE_REQUIRED:
        if table not in tables:
            continue
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.unpivot([], list(cols), "column_name", "n_null")
                     .select(F.lit(table).alias("table_name"), "column_name",
                             F.col("n_null").cast("long").alias("n_null")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_codesystems(concept: DataFrame,
                        required: Sequence[str] = REQUIRED_CODESYSTEMS) -> DataFrame:
    """Required code systems that have no concept at all: ``(codesystem)``."""
    spark: SparkSession = concept.sparkSession
    wanted = spark.createDataFrame([(c,) for c in required], "codesystem string")
    present = concept.select("codesystem").distinct()
    return wanted.join(present, "codesystem", "left_anti")


def apply_defaults(participants: DataFrame) -> DataFrame:
    """The store's column default: a missing ``in_ngrl`` flag means false."""
    if "in_ngrl" not in participants.columns:
        return participants.withColumn("in_ngrl", F.lit(False))
    return participants.withColumn("in_ngrl", F.coalesce(F.col("in_ngrl"), F.lit(False)))


def ethnicity_codes(concept: DataFrame) -> DataFrame:
    """The vocabulary's ethnicity codes, as a checked broadcast side ``(_known_code)``."""
    return dimension(codesystem_lookup(concept, CODESYSTEM_ETHNICITY)
                     .select(F.col("concept_code").alias("_known_code")).distinct())


def quarantine_admissions(apc: DataFrame, concept: DataFrame) -> DataFrame:
    """Admission rows that cannot become stored reports, with the first failing check.

    Output ``(epikey, extract_date, reason)``; reasons in order of checking:
    ``legacy_code``, ``missing_code``, ``missing_date``,
    ``missing_participant``, ``unknown_code``.
    """
    known = ethnicity_codes(concept)
    checked = apc.join(known, F.col("ethnos") == F.col("_known_code"), "left")
    reason = (F.when(is_legacy_code("ethnos"), F.lit("legacy_code"))
              .when(F.col("ethnos").isNull(), F.lit("missing_code"))
              .when(F.col("admidate").isNull(), F.lit("missing_date"))
              .when(F.col("participant_id").isNull(), F.lit("missing_participant"))
              .when(F.col("_known_code").isNull(), F.lit("unknown_code")))
    return (checked.select("epikey", "extract_date", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Rejected admission rows per extract and reason: ``(extract_date, reason, n)``."""
    return quarantined.groupBy("extract_date", "reason").agg(F.count(F.lit(1)).alias("n"))


def unknown_code_counts(feeds: dict[str, tuple[DataFrame, str]], concept: DataFrame) -> DataFrame:
    """Per feed, raw code values matching no vocabulary code: ``(feed, raw_value, n)``.

    ``feeds`` maps a feed name to its frame and code column. Each feed is
    first counted per raw value (map-side combined), then the few distinct
    values are checked against the broadcast vocabulary.
    """
    known = ethnicity_codes(concept)
    parts = []
    for feed, (df, column) in feeds.items():
        counts = df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.join(known, F.col("raw_value") == F.col("_known_code"), "left_anti")
                     .select(F.lit(feed).alias("feed"), "raw_value", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# SQL statements of the checks over the store and feed tables, used to
# cross-check the DataFrame plans on another engine.
def _sql_key(cols) -> str:
    return "concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols) + ")"


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS constraint_name, {_sql_key(cols)} AS key_value, "
    f"count(*) AS n FROM {t} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for t, k, cols in STORE_KEYS)

ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS n FROM {t} x "
    f"WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{c}) GROUP BY {c}"
    for t, c, p, pc in STORE_REFERENCES if t != "predicted_ancestry")

MISSING_REQUIRED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) "
    f"AS n_null FROM {t}"
    for t, cols in STORE_REQUIRED if t != "predicted_ancestry" for c in cols)

MISSING_CODESYSTEMS_SQL = "SELECT codesystem FROM (VALUES " + ", ".join(
    f"('{c}')" for c in REQUIRED_CODESYSTEMS) + \
    ") t(codesystem) WHERE codesystem NOT IN (SELECT codesystem FROM concept)"

APPLY_DEFAULTS_SQL = """
SELECT id, group_cid, coalesce(in_ngrl, false) AS in_ngrl, programme_cid FROM participant
"""

_KNOWN_CODES_SQL = "SELECT concept_code FROM concept WHERE codesystem = 'reported_ethnicity_code'"

QUARANTINE_INVALID_ADMISSIONS_SQL = f"""
SELECT * FROM (
    SELECT epikey, extract_date,
           CASE WHEN ethnos IN ('0', '1', '2', '3', '4', '5', '6', '7', '8', '9') THEN 'legacy_code'
                WHEN ethnos IS NULL THEN 'missing_code'
                WHEN admidate IS NULL THEN 'missing_date'
                WHEN participant_id IS NULL THEN 'missing_participant'
                WHEN ethnos NOT IN ({_KNOWN_CODES_SQL}) THEN 'unknown_code'
           END AS reason
    FROM apc
) q WHERE reason IS NOT NULL
"""

UNKNOWN_CODE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, {col} AS raw_value, count(*) AS n FROM {feed} "
    f"WHERE {col} IS NULL OR {col} NOT IN ({_KNOWN_CODES_SQL}) GROUP BY {col}"
    for feed, col in (("apc", "ethnos"), ("op", "ethnos"),
                      ("cancer_registration", "ethnicity_id"),
                      ("rare_diseases_registration", "ethnicity_id")))

QUARANTINE_SUMMARY_SQL = f"""
SELECT extract_date, reason, count(*) AS n
FROM ({QUARANTINE_INVALID_ADMISSIONS_SQL}) q
GROUP BY extract_date, reason
"""
