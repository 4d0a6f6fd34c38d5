"""How reliably each source records each code, estimated from conflicting reports.

No report says what is true. So each participant has a weight for every code, and
the estimate alternates: from the weights follow the rates at which a source
reports one code where another is true, and from these rates follow new weights
(expectation maximisation). Only the number of a participant's reports per source
and code matters. Participants with equal numbers share one row, so a round costs
as much as there are different patterns, and it returns a few hundred sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.policy import POPULATION_ORDER

CODES = tuple(sorted(POPULATION_ORDER))
ROUNDS = 10
RELIABILITY = "source string, true_code string, reported_code string, probability double"


def report_patterns(decoded: DataFrame, sources: list[str], codes: tuple[str, ...]) -> DataFrame:
    """``(counts, people)``: reports per source and code, and participants that have just these.

    The counts are combined on the map side, so a participant with a large share
    of all reports reaches its task as a few rows.
    """
    cells = [F.count_if((F.col("source") == s) & (F.col("ethnicity_code") == c))
             for s in sources for c in codes]
    return (decoded.groupBy("participant_id").agg(F.array(*cells).alias("counts"))
            .groupBy("counts").agg(F.count(F.lit(1)).alias("people")))


def new_weights(counts: np.ndarray, share: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Weight of each true code per row of ``counts``, from ``share[t]`` and ``rates[s, t, c]``."""
    sources, codes, _ = rates.shape
    by_source = counts.reshape(-1, sources, codes)
    likely = np.log(share) + np.einsum("nsc,stc->nt", by_source, np.log(rates))
    likely = np.exp(likely - likely.max(axis=1, keepdims=True))
    return likely / likely.sum(axis=1, keepdims=True)


def source_reliability(decoded: DataFrame, work_dir: str, codes: tuple[str, ...] = CODES,
                       rounds: int = ROUNDS) -> DataFrame:
    """The probability that a source reports one code where another is true.

    ``decoded`` holds distinct reports ``(participant_id, ethnicity_code, source,
    source_date)``. Reports with another code or an unknown source don't count.
    Weights start as the shares of the codes in a participant's reports. Each
    rate has one report added per code, so none is zero. Returns ``(source,
    true_code, reported_code, probability)`` for each source with such reports.
    """
    spark = decoded.sparkSession
    usable = decoded.where(F.col("ethnicity_code").isin(*codes) & F.col("source").isNotNull())
    sources = sorted(r["source"] for r in usable.select("source").distinct().collect())
    if not sources:
        return spark.createDataFrame([], RELIABILITY)
    patterns = report_patterns(usable, sources, codes)
    patterns.write.mode("errorifexists").parquet(work_dir)
    patterns = spark.read.schema(patterns.schema).parquet(work_dir)
    k, share, rates = len(codes), None, None

    def sums_given(share: np.ndarray | None, rates: np.ndarray | None) -> np.ndarray:
        """Summed weights per true code, for all participants and for the reports of each cell."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(sources) * k + 1, k))
            for batch in batches:
                counts = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                if share is None:
                    weights = counts.reshape(batch.num_rows, -1, k).sum(axis=1)
                    weights = weights / weights.sum(axis=1, keepdims=True)
                else:
                    weights = new_weights(counts, share, rates)
                weights = weights * batch.column(1).to_numpy()[:, None]
                total += np.vstack([counts.T @ weights, weights.sum(axis=0)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)),
                                              pa.array(total.ravel())], ["cell", "total"])

        total = np.zeros((len(sources) * k + 1) * k)
        for cell, value in (patterns.mapInArrow(add, "cell long, total double")
                            .groupBy("cell").agg(F.sum("total")).collect()):
            total[cell] = value
        return total.reshape(-1, k)

    for _ in range(rounds):
        sums = sums_given(share, rates)
        share = sums[-1] / sums[-1].sum()
        reported = sums[:-1].reshape(len(sources), k, k).transpose(0, 2, 1)
        rates = (1 + reported) / (k + reported.sum(axis=2, keepdims=True))
        # A code that nobody reports has no weight, and keeps none.
        share = np.maximum(share, np.finfo(float).tiny)
    return spark.createDataFrame(
        [(s, t, c, float(rates[i, j, m])) for i, s in enumerate(sources)
         for j, t in enumerate(codes) for m, c in enumerate(codes)], RELIABILITY)
