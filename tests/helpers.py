"""Small hand-built inputs shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame, SparkSession

from concord import schemas
from concord.policy import ETHNICITY_CODES
from concord.sources.store import seed_vocabulary

# A vocabulary with every code system the loads need.
VOCABULARY_ROWS = (
    [("dams", "source", "registrations"), ("hes_apc", "source", "admissions"),
     ("hes_op", "source", "outpatients"), ("hes_ae", "source", "emergencies"),
     ("100k_ca", "group", "cancer group"), ("100k", "programme", None),
     ("african", "ancestry", None), ("south_asian", "ancestry", None),
     ("east_asian", "ancestry", None), ("european", "ancestry", None),
     ("american", "ancestry", None)]
    + [(c, "reported_ethnicity_code", f"code {c}") for c in ETHNICITY_CODES]
)


def vocabulary(spark: SparkSession) -> DataFrame:
    raw = spark.createDataFrame(VOCABULARY_ROWS, schemas.VOCABULARY_FILE)
    return seed_vocabulary(raw)


def uid_map(spark: SparkSession) -> dict[tuple[str, str], str]:
    return {(r["codesystem"], r["concept_code"]): r["uid"] for r in vocabulary(spark).collect()}


def reports(spark: SparkSession, rows) -> DataFrame:
    """Store rows from ``(participant, code, source, date)``; dates may be years."""
    uids = uid_map(spark)
    out = []
    for pid, code, source, day in rows:
        if isinstance(day, int):
            day = dt.date(day, 1, 1)
        out.append((pid, uids.get(("reported_ethnicity_code", code), code),
                    uids.get(("source", source), source), day))
    return spark.createDataFrame(out, schemas.REPORTED_ETHNICITY)


def as_dict(df: DataFrame, key: str, value: str) -> dict:
    return {r[key]: r[value] for r in df.collect()}


def normalise(value):
    """A value in a form that compares equal across engines."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if hasattr(value, "item"):
        return normalise(value.item())
    return value


def rows_of(records) -> list[tuple]:
    """Rows as sorted tuples of normalised values (a multiset)."""
    out = [tuple(normalise(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
