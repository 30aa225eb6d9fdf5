"""Declared schemas of the raw hospital-record tables.

The extracts never infer types: every input is read against one of these
schemas and a file whose columns are missing or of another type is rejected.
Timestamps carry no time zone (``TIMESTAMP_NTZ``) at microsecond precision.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PATIENTS = _schema(
    ("subject_id", LongType()),
    ("gender", StringType()),
    ("dob", TimestampNTZType()),
    ("dod", TimestampNTZType()),
    ("expire_flag", IntegerType()),
)

ADMISSIONS = _schema(
    ("hadm_id", LongType()),
    ("subject_id", LongType()),
    ("admittime", TimestampNTZType()),
    ("dischtime", TimestampNTZType()),
    ("deathtime", TimestampNTZType()),
    ("admission_type", StringType()),
    ("admission_location", StringType()),
    ("insurance", StringType()),
    ("ethnicity", StringType()),
    ("diagnosis", StringType()),
    ("hospital_expire_flag", IntegerType()),
    ("has_chartevents_data", IntegerType()),
)

ICUSTAYS = _schema(
    ("icustay_id", LongType()),
    ("subject_id", LongType()),
    ("hadm_id", LongType()),
    ("first_careunit", StringType()),
    ("last_careunit", StringType()),
    ("intime", TimestampNTZType()),
    ("outtime", TimestampNTZType()),
    ("los", DoubleType()),
)

CHARTEVENTS = _schema(
    ("row_id", LongType()),
    ("subject_id", LongType()),
    ("hadm_id", LongType()),
    ("icustay_id", LongType()),
    ("itemid", IntegerType()),
    ("charttime", TimestampNTZType()),
    ("storetime", TimestampNTZType()),
    ("cgid", IntegerType()),
    ("value", StringType()),
    ("valuenum", DoubleType()),
    ("valueuom", StringType()),
    ("warning", IntegerType()),
    ("error", IntegerType()),
    ("resultstatus", StringType()),
    ("stopped", StringType()),
)

NOTEEVENTS = _schema(
    ("row_id", LongType()),
    ("subject_id", LongType()),
    ("hadm_id", LongType()),
    ("chartdate", DateType()),
    ("charttime", TimestampNTZType()),
    ("storetime", TimestampNTZType()),
    ("category", StringType()),
    ("description", StringType()),
    ("cgid", IntegerType()),
    ("iserror", IntegerType()),
    ("text", StringType()),
)

COHORT_LIST = _schema(("hadm_id", LongType()))

TABLE_SCHEMAS: dict[str, StructType] = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "icustays": ICUSTAYS,
    "chartevents": CHARTEVENTS,
    "noteevents": NOTEEVENTS,
    "notes_all_adms": COHORT_LIST,
}
