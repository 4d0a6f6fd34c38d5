"""Declared schemas for the store tables and the raw feeds.

Every reader in the package passes one of these schemas explicitly, so a
source whose columns drift fails at the scan instead of producing silently
re-typed data. Timestamps in the feeds carry no zone, hence TIMESTAMP_NTZ;
casting them to a date is then independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()
DBL = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Store tables.
CONCEPT = _struct(("uid", S), ("concept_code", S), ("codesystem", S), ("description", S))
PARTICIPANT = _struct(("id", S), ("group_cid", S), ("in_ngrl", B), ("programme_cid", S))
REPORTED_ETHNICITY = _struct(
    ("participant_id", S), ("ethnicity_cid", S), ("source_cid", S), ("source_date", D)
)
PREDICTED_ANCESTRY = _struct(
    ("participant_id", S), ("ancestry_cid", S), ("prop", T.DecimalType(38, 18))
)
RESOLVED = _struct(("participant_id", S), ("best_ethnicity_code", S))

# Hospital feeds.
APC = _struct(
    ("epikey", L), ("participant_id", S), ("ethnos", S), ("admidate", TS),
    ("procode", S), ("admimeth", S), ("diag_all", S), ("extract_date", D),
)
OP = _struct(
    ("attendkey", L), ("participant_id", S), ("ethnos", S), ("apptdate", TS),
    ("procode", S), ("tretspef", S), ("attended", S), ("extract_date", D),
)
AE = _struct(
    ("aekey", L), ("participant_id", S), ("ethnos", S), ("arrivaldate", TS),
    ("procode", S), ("aearrivalmode", S), ("aeattenddisp", S), ("extract_date", D),
)

# Registration feeds.
CANCER_REGISTRATION = _struct(
    ("id", L), ("participant_identifiers_id", S), ("ethnicity_id", S), ("event_details_id", L)
)
EVENT_DETAIL = _struct(("id", L), ("event_date", TS), ("event_type", S))
RARE_DISEASES_REGISTRATION = _struct(
    ("id", L), ("participant_identifiers_id", S), ("ethnicity_id", S), ("subject_id", L)
)
RARE_DISEASES_SUBJECT = _struct(("id", L), ("message_id", L))
RARE_DISEASES_MESSAGE = _struct(("id", L), ("metadata_date", TS), ("message_type", S))

# Lookup files.
ETHNICITY_CATEGORY = _struct(("ethnicity_id", S), ("ethnicity_label", S), ("ethnicity_supercat", S))
ANCESTRY_STATS = _struct(
    ("participant_id", S), ("platekey", S),
    ("pred_african_ancestries", DBL), ("pred_south_asian_ancestries", DBL),
    ("pred_east_asian_ancestries", DBL), ("pred_european_ancestries", DBL),
    ("pred_american_ancestries", DBL), ("mean_depth", DBL), ("het_hom_ratio", DBL),
    ("inferred_sex", S),
)
# The vocabulary file: one headed line per concept, without a uid.
VOCABULARY_FILE = _struct(("concept_code", S), ("codesystem", S), ("description", S))

# A flat observation, the common shape of every profiled feed.
OBSERVATION = _struct(
    ("participant_id", S), ("ethnicity_id", S), ("source_date", D), ("source", S)
)

# Nested participant records as they arrive from an upstream system.
REPORT_ELEMENT = _struct(("ethnicity_code", S), ("source", S), ("source_date", S))
PARTICIPANT_RECORD = T.StructType([
    T.StructField("id", S, True),
    T.StructField("group", S, True),
    T.StructField("in_ngrl", B, True),
    T.StructField("programme", S, True),
    T.StructField("reported_ethnicities", T.ArrayType(REPORT_ELEMENT, True), True),
])

TABLES: dict[str, T.StructType] = {
    "concept": CONCEPT,
    "participant": PARTICIPANT,
    "reported_ethnicity": REPORTED_ETHNICITY,
    "predicted_ancestry": PREDICTED_ANCESTRY,
    "apc": APC,
    "op": OP,
    "ae": AE,
    "cancer_registration": CANCER_REGISTRATION,
    "event_detail": EVENT_DETAIL,
    "rare_diseases_registration": RARE_DISEASES_REGISTRATION,
    "rare_diseases_subject": RARE_DISEASES_SUBJECT,
    "rare_diseases_message": RARE_DISEASES_MESSAGE,
    "ethnicity_category": ETHNICITY_CATEGORY,
    "ancestry_stats": ANCESTRY_STATS,
}
