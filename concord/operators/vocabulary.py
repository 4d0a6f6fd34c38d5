"""The controlled vocabulary: lookups, encoding and decoding.

Every enumeration of the store (sources, groups, programmes, ethnicity codes,
ancestries) lives in one ``concept`` table, scoped by ``codesystem``. Codes
are matched exactly: no trimming and no case folding, so ``' A'`` and ``'a'``
are not ``'A'``. The vocabulary is a small dimension; every join against it
is a broadcast join once its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.policy import (
    CODESYSTEM_ETHNICITY, CODESYSTEM_GROUP, CODESYSTEM_PROGRAMME, CODESYSTEM_SOURCE,
)
from concord.session import dimension


def concept_uid(codesystem, concept_code):
    """A surrogate key for a concept, derived from its code system and code.

    The key is an MD5 digest of both and the length of the first, written in the 8-4-4-4-12 form of a UUID. Being a
    function of the natural key, a reseeded vocabulary gets the same uids, so
    reloads and cross-checks agree; distinct pairs get distinct uids.
    """
    h = F.md5(F.concat_ws(":", F.char_length(codesystem), codesystem, concept_code))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def codesystem_lookup(concept: DataFrame, codesystem: str) -> DataFrame:
    """The code-to-uid map of one code system: ``(concept_code, uid)``."""
    return concept.where(F.col("codesystem") == codesystem).select("concept_code", "uid")


def _lookup(concept: DataFrame, codesystem: str, code_name: str, uid_name: str) -> DataFrame:
    return dimension(
        codesystem_lookup(concept, codesystem)
        .select(F.col("concept_code").alias(code_name), F.col("uid").alias(uid_name))
    )


def decode_reports(reports: DataFrame, concept: DataFrame) -> DataFrame:
    """Stored reports with their ethnicity and source cids turned back into codes.

    Rows whose ethnicity or source cid matches no concept are dropped;
    repeated rows stay. Output: ``participant_id, ethnicity_code, source,
    source_date``.
    """
    vocab = dimension(concept.select("uid", "concept_code"))
    eth = vocab.select(F.col("uid").alias("_eth_uid"), F.col("concept_code").alias("ethnicity_code"))
    src = vocab.select(F.col("uid").alias("_src_uid"), F.col("concept_code").alias("source"))
    return (reports
            .join(eth, F.col("ethnicity_cid") == F.col("_eth_uid"), "inner")
            .join(src, F.col("source_cid") == F.col("_src_uid"), "inner")
            .select("participant_id", "ethnicity_code", "source", "source_date"))


def encode_reports(extract: DataFrame, concept: DataFrame, source_code: str) -> DataFrame:
    """Extracted reports ``(id, ethnicity_code, source_date)`` as store rows.

    The ethnicity code becomes the uid of the matching ``reported_ethnicity_code``
    concept, or null when there is none, so that validation can reject it; the
    source becomes the uid of ``source_code``. Output: ``participant_id,
    ethnicity_cid, source_cid, source_date``.
    """
    eth = _lookup(concept, CODESYSTEM_ETHNICITY, "_code", "ethnicity_cid")
    return (extract
            .join(eth, F.col("ethnicity_code") == F.col("_code"), "left")
            .select(F.col("id").alias("participant_id"), "ethnicity_cid",
                    source_uid(concept, source_code).alias("source_cid"), "source_date"))


def source_uid(concept: DataFrame, source_code: str):
    """The uid of one source as a scalar subquery (null when the source is absent).

    The vocabulary holds each (code, code system) pair once, so the subquery
    yields one value, computed once per query instead of joined per row.
    """
    return (codesystem_lookup(concept, CODESYSTEM_SOURCE)
            .where(F.col("concept_code") == source_code)
            .agg(F.max("uid")).scalar())


def encode_participants(participants: DataFrame, concept: DataFrame) -> DataFrame:
    """Derived participants ``(id, group, in_ngrl, programme)`` with cids.

    The group and programme codes become concept uids. The job that reads the
    encoded frame fails at the first code the vocabulary does not hold.
    """
    groups = _lookup(concept, CODESYSTEM_GROUP, "_group", "group_cid")
    programmes = _lookup(concept, CODESYSTEM_PROGRAMME, "_programme", "programme_cid")
    return (participants
            .join(groups, F.col("group") == F.col("_group"), "left")
            .join(programmes, F.col("programme") == F.col("_programme"), "left")
            .select("id", _known_uid("group"), "in_ngrl", _known_uid("programme")))


def _known_uid(name: str):
    """The uid found for a code; a code without one fails the job."""
    missing = F.concat(F.lit(f"{name} missing from the vocabulary: "), F.col(name))
    return (F.when(F.col(name).isNotNull() & F.col(f"{name}_cid").isNull(), F.raise_error(missing))
            .otherwise(F.col(f"{name}_cid")).alias(f"{name}_cid"))


# SQL statements over the store tables, used to cross-check the DataFrame
# plans on another engine.
CODESYSTEM_LOOKUP_SQL = """
SELECT concept_code, uid FROM concept WHERE codesystem = 'reported_ethnicity_code'
"""

DECODE_REPORTS_SQL = """
SELECT r.participant_id, e.concept_code AS ethnicity_code, s.concept_code AS source,
       r.source_date
FROM reported_ethnicity r
JOIN concept e ON r.ethnicity_cid = e.uid
JOIN concept s ON r.source_cid = s.uid
"""
