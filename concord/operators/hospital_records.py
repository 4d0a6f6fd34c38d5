"""Questions to the hospital feeds record by record: who records well, who is covered.

A feed delivers a record again when it changes, so a record counts once, with
the values of its latest extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concord.functions.codes import calendar_date
from concord.operators.resolve import RESOLVE_BEST_SQL
from concord.policy import POPULATION_ORDER, TAG_AE, TAG_APC, TAG_OP

# Key and day of a record in each hospital feed.
FEED_COLUMNS = {TAG_APC: ("epikey", "admidate"), TAG_OP: ("attendkey", "apptdate"),
                TAG_AE: ("aekey", "arrivaldate")}
# Stands in the feeds for an unknown date.
UNKNOWN_DAY = "1800-01-01"
ALL_FEEDS = "ALL"


def delivered_records(apc: DataFrame, op: DataFrame, ae: DataFrame) -> DataFrame:
    """Every delivered row of the hospital feeds in one shape.

    Output ``(source, record_key, extract_date, participant_id, procode,
    ethnos, day)``.
    """
    out = None
    for source, feed in ((TAG_APC, apc), (TAG_OP, op), (TAG_AE, ae)):
        key, day = FEED_COLUMNS[source]
        rows = feed.select(F.lit(source).alias("source"), F.col(key).alias("record_key"),
                           "extract_date", "participant_id", "procode", "ethnos",
                           calendar_date(day).alias("day"))
        out = rows if out is None else out.unionByName(rows)
    return out


def latest_records(delivered: DataFrame) -> DataFrame:
    """Each record once, with the values of its latest extract.

    Rows of one record and extract are copies. The values travel as one
    struct through a hash aggregation, without sorting a record's versions.
    """
    values = ["participant_id", "procode", "ethnos", "day"]
    return (delivered.groupBy("source", "record_key")
            .agg(F.max_by(F.struct(*values), "extract_date").alias("latest"))
            .select("source", "record_key", "latest.*"))


def provider_coding_quality(records: DataFrame, resolved: DataFrame,
                            usable_codes: tuple[str, ...] = POPULATION_ORDER) -> DataFrame:
    """Records with a usable code, and those that agree with the resolved one, per provider.

    Output ``(procode, n_records, n_usable, n_compared, n_agreeing)``; records
    without a provider form one row. ``n_compared`` counts usable records whose
    participant has a usable resolved code. Records are counted per provider,
    participant and code before they meet the resolved codes, so a placeholder
    participant with a tenth of all records joins with a few rows.
    """
    usable = F.col("ethnos").isin(*usable_codes)
    counted = (records.groupBy("procode", "participant_id",
                               F.when(usable, F.col("ethnos")).alias("code"))
               .agg(F.count(F.lit(1)).alias("n")))
    answers = resolved.where(F.col("best_ethnicity_code").isin(*usable_codes))

    def total(condition) -> F.Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    code, best = F.col("code"), F.col("best_ethnicity_code")
    return (counted.join(answers, "participant_id", "left").groupBy("procode")
            .agg(F.sum("n").alias("n_records"), total(code.isNotNull()).alias("n_usable"),
                 total(code.isNotNull() & best.isNotNull()).alias("n_compared"),
                 total(code == best).alias("n_agreeing")))


def shared_ids(records: DataFrame, providers_a_day: int = 3) -> DataFrame:
    """Participant ids that attend too many providers on one day to be one person.

    Output ``(participant_id, n_days, max_providers)``: the days on which the id
    names at least ``providers_a_day`` providers, and the most on one day.
    Records without an id, provider or known day don't count. Repeats are
    dropped before the shuffle that counts providers per day.
    """
    known = records.where(F.col("participant_id").isNotNull() & F.col("procode").isNotNull()
                          & (F.col("day") != F.lit(UNKNOWN_DAY).cast("date")))
    return (known.select("participant_id", "day", "procode").distinct()
            .groupBy("participant_id", "day").agg(F.count(F.lit(1)).alias("providers"))
            .where(F.col("providers") >= providers_a_day)
            .groupBy("participant_id").agg(F.count(F.lit(1)).alias("n_days"),
                                           F.max("providers").alias("max_providers")))


def add_extracts(delivered: DataFrame, folder: str,
                 usable_codes: tuple[str, ...] = POPULATION_ORDER) -> None:
    """Keep in ``folder`` whom each extract of each feed covers.

    An extract has a part of its own, one row per participant, so earlier ones
    are neither read nor written again. Adding an extract anew replaces its part.
    """
    (delivered.groupBy("source", "extract_date", "participant_id")
     .agg(F.bool_or(F.coalesce(F.col("ethnos").isin(*usable_codes), F.lit(False))).alias("usable"))
     .hint("rebalance", "source", "extract_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source", "extract_date").parquet(folder))


def read_covered(delivered: DataFrame, folder: str) -> DataFrame:
    """What :func:`add_extracts` keeps; ``delivered`` gives the types of the columns."""
    kept = delivered.select("source", "extract_date", "participant_id",
                            F.lit(True).alias("usable"))
    return delivered.sparkSession.read.schema(kept.schema).parquet(folder)


def follow_coverage(covered: DataFrame) -> DataFrame:
    """Participants covered up to each extract, per feed and for ``ALL``.

    ``covered`` holds ``(source, extract_date, participant_id, usable)``. Output
    ``(source, extract_date, n_participants, n_usable)``. A participant counts
    from the first extract that holds it, so each count is a running sum of
    newcomers and no participant is compared across extracts.
    """
    day = F.col("extract_date")
    first = (covered.where(F.col("participant_id").isNotNull())
             .groupBy("source", "participant_id")
             .agg(F.min(day).alias("seen"), F.min(F.when(F.col("usable"), day)).alias("used"))
             .groupingSets([["source", "participant_id"], ["participant_id"]],
                           "source", "participant_id")
             .agg(F.grouping("source").alias("all_feeds"), F.min("seen").alias("seen"),
                  F.min("used").alias("used"))
             .select(F.when(F.col("all_feeds") == 1, ALL_FEEDS).otherwise(F.col("source"))
                     .alias("source"),
                     F.inline(F.array(
                         F.struct(F.col("seen").alias("extract_date"), F.lit(1).alias("p"),
                                  F.lit(0).alias("u")),
                         F.struct(F.col("used").alias("extract_date"), F.lit(0).alias("p"),
                                  F.lit(1).alias("u")))))
             .where(day.isNotNull()))
    # An extract that adds nobody still has its row.
    extracts = covered.select(
        F.explode(F.array("source", F.lit(ALL_FEEDS))).alias("source"), "extract_date",
        F.lit(0).alias("p"), F.lit(0).alias("u")).distinct()
    so_far = Window.partitionBy("source").orderBy("extract_date")
    return (first.unionByName(extracts).groupBy("source", "extract_date")
            .agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
            .select("source", "extract_date", F.sum("p").over(so_far).alias("n_participants"),
                    F.sum("u").over(so_far).alias("n_usable")))


_USABLE = ", ".join(f"'{code}'" for code in POPULATION_ORDER)

# The latest version of every record, as SQL over the hospital feeds.
LATEST_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT participant_id, procode, ethnos, CAST({day} AS DATE) AS day
FROM (SELECT DISTINCT * FROM {feed}) f
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY extract_date DESC) = 1"""
    for feed, (key, day) in zip(("apc", "op", "ae"), FEED_COLUMNS.values()))

PROVIDER_CODING_QUALITY_SQL = f"""
SELECT r.procode, count(*) AS n_records,
       count(*) FILTER (r.ethnos IN ({_USABLE})) AS n_usable,
       count(*) FILTER (r.ethnos IN ({_USABLE}) AND b.best_ethnicity_code IS NOT NULL)
           AS n_compared,
       count(*) FILTER (r.ethnos = b.best_ethnicity_code) AS n_agreeing
FROM ({LATEST_RECORDS_SQL}) r
LEFT JOIN (SELECT * FROM ({RESOLVE_BEST_SQL}) a WHERE best_ethnicity_code IN ({_USABLE})) b
    ON b.participant_id = r.participant_id
GROUP BY r.procode
"""

SHARED_IDS_SQL = f"""
SELECT participant_id, count(*) AS n_days, max(n) AS max_providers
FROM (SELECT participant_id, day, count(DISTINCT procode) AS n
      FROM ({LATEST_RECORDS_SQL}) r
      WHERE participant_id IS NOT NULL AND procode IS NOT NULL AND day <> DATE '1800-01-01'
      GROUP BY participant_id, day) d
WHERE n >= 3
GROUP BY participant_id
"""

FOLLOW_COVERAGE_SQL = f"""
WITH rows AS (
    SELECT 'HES_APC' AS source, extract_date, participant_id, ethnos FROM apc
    UNION ALL SELECT 'HES_OP', extract_date, participant_id, ethnos FROM op
    UNION ALL SELECT 'HES_AE', extract_date, participant_id, ethnos FROM ae),
sources AS (SELECT * FROM rows UNION ALL
            SELECT 'ALL', extract_date, participant_id, ethnos FROM rows),
extracts AS (SELECT DISTINCT source, extract_date FROM sources)
SELECT e.source, e.extract_date, count(DISTINCT s.participant_id) AS n_participants,
       count(DISTINCT s.participant_id) FILTER (s.ethnos IN ({_USABLE})) AS n_usable
FROM extracts e JOIN sources s ON s.source = e.source AND s.extract_date <= e.extract_date
GROUP BY e.source, e.extract_date
"""
