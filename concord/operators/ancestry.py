"""Predicted genetic ancestry: reshape, filter, bin and compare with reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.functions.bins import shared_range_bin
from concord.operators.profile import LOAD_CATEGORIES_SQL, load_categories
from concord.operators.resolve import RESOLVE_BEST_SQL
from concord.policy import POPULATION_ORDER
from concord.session import dimension

# The five ancestries of the per-sample file, in its column order.
ANCESTRIES = ("african", "south_asian", "east_asian", "european", "american")


def ancestry_column(ancestry: str) -> str:
    """The per-sample file's column for one ancestry."""
    return f"pred_{ancestry}_ancestries"


def select_ancestry(stats: DataFrame) -> DataFrame:
    """The participant id and the five proportions under short names, found by name."""
    return stats.select("participant_id",
                        *[F.col(ancestry_column(a)).alias(a) for a in ANCESTRIES])


def unpivot_ancestry(wide: DataFrame, *kept: str) -> DataFrame:
    """Five proportion columns to ``(participant_id, *kept, ancestry, prop)``; nulls kept."""
    return wide.unpivot(["participant_id", *kept], list(ANCESTRIES), "ancestry", "prop")


def nonzero_ancestry(long: DataFrame) -> DataFrame:
    """Only the proportions greater than zero (null and zero dropped)."""
    return long.where(F.col("prop") > 0)


def ancestry_histogram(nonzero: DataFrame, bins: int = 100) -> DataFrame:
    """Per ancestry, counts in ``bins`` bins on one range shared by all ancestries.

    The range is two scalar aggregates computed once; the binning is then a
    map-side expression followed by one small aggregation.
    """
    lo = nonzero.agg(F.min("prop")).scalar()
    hi = nonzero.agg(F.max("prop")).scalar()
    return (nonzero
            .groupBy("ancestry", shared_range_bin("prop", lo, hi, bins).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n")))


def main_ancestry(stats: DataFrame) -> DataFrame:
    """Each sample's greatest proportion: ``(platekey, participant_id, main_ancestry, main_prop)``.

    Of equal proportions the first in the file's column order counts. Null, NaN
    and zero ones don't; samples with no other are left out.
    """
    props = [F.nanvl(F.col(ancestry_column(a)), F.lit(None).cast("double")) for a in ANCESTRIES]
    top = F.greatest(*props)
    first = F.coalesce(*[F.when(prop == top, a) for a, prop in zip(ANCESTRIES, props)])
    return (stats.select("platekey", "participant_id", first.alias("main_ancestry"),
                         top.alias("main_prop"))
            .where(F.col("main_prop") > 0))


def ancestry_mismatch(stats: DataFrame, resolved: DataFrame,
                      usable_codes: tuple[str, ...] = POPULATION_ORDER) -> DataFrame:
    """Samples whose main ancestry is not the typical one of the resolved code.

    The typical ancestry of a code is the main ancestry that most samples of
    its participants have; on a tie, the first in the file's column order.
    Samples of participants without a usable resolved code are left out. Output
    ``(platekey, participant_id, best_ethnicity_code, main_ancestry, main_prop,
    typical_ancestry)``.
    """
    paired = main_ancestry(stats).join(
        resolved.where(F.col("best_ethnicity_code").isin(*usable_codes)), "participant_id")
    order = F.array_position(F.array(*map(F.lit, ANCESTRIES)), F.col("main_ancestry"))
    typical = (paired.groupBy("best_ethnicity_code", "main_ancestry")
               .agg(F.count(F.lit(1)).alias("n"))
               .groupBy("best_ethnicity_code")
               .agg(F.min_by("main_ancestry", F.struct(-F.col("n"), order))
                    .alias("typical_ancestry")))
    # One row per usable code, so this side is always small.
    return (paired.join(F.broadcast(typical), "best_ethnicity_code")
            .where(F.col("main_ancestry") != F.col("typical_ancestry"))
            .select("platekey", "participant_id", "best_ethnicity_code", "main_ancestry",
                    "main_prop", "typical_ancestry"))


def approx_quantiles(nonzero: DataFrame, probabilities=(0.1, 0.25, 0.5, 0.75, 0.9),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each ancestry's non-zero proportions.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    one partial aggregation per partition and no sort; its rank error is at
    most ``n / accuracy``.
    """
    qs = F.percentile_approx("prop", list(probabilities), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    return (nonzero
            .groupBy("ancestry").agg(qs.alias("_q"))
            .select("ancestry", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def ancestry_by_resolved_supercat(resolved: DataFrame, wide: DataFrame,
                                  categories: DataFrame) -> DataFrame:
    """Mean predicted proportions per supercategory of the resolved ethnicity.

    Each resolved participant pairs with each of its samples; the group is the
    supercategory of the resolved code (null for codes without one).
    """
    cats = dimension(load_categories(categories).select(
        F.col("ethnicity_id").alias("best_ethnicity_code"), "ethnicity_supercat"))
    pairs = (resolved
             .join(wide, "participant_id", "inner")
             .join(cats, "best_ethnicity_code", "left"))
    return (pairs
            .groupBy("ethnicity_supercat")
            .agg(F.count(F.lit(1)).alias("n_samples"),
                 *[F.avg(a).alias(f"mean_{a}") for a in ANCESTRIES]))


# SQL statements over the per-sample ancestry file, used to cross-check the
# DataFrame plans on another engine.
LOAD_ANCESTRY_FILE_SQL = "SELECT participant_id, " + ", ".join(
    f"{ancestry_column(a)} AS {a}" for a in ANCESTRIES) + " FROM ancestry_stats"

UNPIVOT_ANCESTRY_SQL = "\nUNION ALL\n".join(
    f"SELECT participant_id, '{a}' AS ancestry, {a} AS prop FROM ({LOAD_ANCESTRY_FILE_SQL}) w"
    for a in ANCESTRIES)

NONZERO_ANCESTRY_SQL = f"SELECT * FROM ({UNPIVOT_ANCESTRY_SQL}) u WHERE prop > 0"

ANCESTRY_HISTOGRAM_SQL = f"""
WITH nz AS ({NONZERO_ANCESTRY_SQL}),
r AS (SELECT min(prop) AS lo, max(prop) AS hi FROM nz)
SELECT ancestry,
       CAST(CASE WHEN hi = lo THEN 0 ELSE ceil((prop - lo) * 99 / (hi - lo) - 0.5) END AS INTEGER)
           AS bin,
       count(*) AS n
FROM nz, r
GROUP BY 1, 2
"""

ANCESTRY_BY_RESOLVED_SUPERCAT_SQL = f"""
SELECT c.ethnicity_supercat, count(*) AS n_samples,
       """ + ", ".join(f"avg(w.{a}) AS mean_{a}" for a in ANCESTRIES) + f"""
FROM ({RESOLVE_BEST_SQL}) b
JOIN ({LOAD_ANCESTRY_FILE_SQL}) w ON w.participant_id = b.participant_id
LEFT JOIN ({LOAD_CATEGORIES_SQL}) c ON c.ethnicity_id = b.best_ethnicity_code
GROUP BY c.ethnicity_supercat
"""

ANCESTRY_MISMATCH_SQL = f"""
WITH main AS (
    SELECT platekey, participant_id, ancestry AS main_ancestry, prop AS main_prop
    FROM (""" + " UNION ALL ".join(
    f"SELECT platekey, participant_id, '{a}' AS ancestry, {i} AS place, {ancestry_column(a)} AS prop "
    "FROM ancestry_stats" for i, a in enumerate(ANCESTRIES)) + f""") l
    WHERE prop > 0 AND NOT isnan(prop)
    QUALIFY row_number() OVER (PARTITION BY platekey ORDER BY prop DESC, place) = 1),
paired AS (
    SELECT m.*, b.best_ethnicity_code
    FROM main m JOIN ({RESOLVE_BEST_SQL}) b ON b.participant_id = m.participant_id
    WHERE b.best_ethnicity_code NOT IN ('S', '99')),
typical AS (
    SELECT best_ethnicity_code, main_ancestry AS typical_ancestry
    FROM paired GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY best_ethnicity_code ORDER BY count(*) DESC,
        list_position({list(ANCESTRIES)}, main_ancestry)) = 1)
SELECT p.platekey, p.participant_id, p.best_ethnicity_code, p.main_ancestry, p.main_prop,
       t.typical_ancestry
FROM paired p JOIN typical t ON t.best_ethnicity_code = p.best_ethnicity_code
WHERE p.main_ancestry <> t.typical_ancestry
"""
