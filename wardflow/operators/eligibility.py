"""Inclusion flags: first ICU stay, index admission, readmission gap, age.

These windows run over the admission and stay tables (a few rows per
patient or admission), never over the event tables.  The admission flags
share one partitioning by patient, so they cost a single exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.timecalc import age_years, elapsed_days
from wardflow.operators.joins import join_patients

MIN_GAP_DAYS = 30.0
MIN_AGE_YEARS = 15.0


def flag_first_stay(icustays: DataFrame, key: str = "hadm_id", time: str = "intime") -> DataFrame:
    """Adds ``include_icu``: the stay has its admission's earliest entry time (ties all true)."""
    earliest = F.min(time).over(Window.partitionBy(key))
    return icustays.withColumn("include_icu", F.col(time) == earliest)


def flag_first_admission(admissions: DataFrame, key: str = "subject_id",
                         time: str = "admittime") -> DataFrame:
    """Adds ``first_adm``: the admission has its patient's earliest admit time (ties all true)."""
    earliest = F.min(time).over(Window.partitionBy(key))
    return admissions.withColumn("first_adm", F.col(time) == earliest)


def readmission_gap(admissions: DataFrame, key: str = "subject_id", time: str = "admittime",
                    tiebreak: tuple[str, ...] = ("hadm_id",)) -> DataFrame:
    """Adds ``gap_days``: rounded days since the patient's previous admission time.

    Admissions are ordered by ``time`` then ``tiebreak``; the first has NULL.
    The gap runs from the previous admission's start, not its discharge.
    """
    order = Window.partitionBy(key).orderBy(F.col(time).asc_nulls_last(),
                                            *[F.col(c).asc_nulls_last() for c in tiebreak])
    previous = F.lag(time, 1).over(order)
    return admissions.withColumn("gap_days", elapsed_days(previous, F.col(time)))


def index_flag(first_adm: str = "first_adm", gap_days: str = "gap_days",
               min_gap_days: float = MIN_GAP_DAYS):
    """First admission, or a rounded gap of at least ``min_gap_days``; never NULL."""
    return (F.col(first_adm) | F.coalesce(F.col(gap_days) >= F.lit(min_gap_days), F.lit(False)))


def flag_index_admission(admissions: DataFrame, min_gap_days: float = MIN_GAP_DAYS) -> DataFrame:
    """Adds ``first_adm``, ``gap_days`` and ``include_adm`` to every admission.

    An index admission is the patient's first, or one at least ``min_gap_days``
    (after rounding) from the previous admission, whatever that one was.
    """
    flagged = readmission_gap(flag_first_admission(admissions))
    return flagged.withColumn("include_adm", index_flag(min_gap_days=min_gap_days))


def admission_age(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Admissions with a patient, plus ``admission_age`` in years, uncapped."""
    return (join_patients(admissions, patients)
            .withColumn("admission_age", age_years("dob", "admittime")))


def eligibility_audit(admissions: DataFrame, icustays: DataFrame, patients: DataFrame,
                      min_age: float = MIN_AGE_YEARS,
                      min_gap_days: float = MIN_GAP_DAYS) -> DataFrame:
    """Per later ICU stay of a charted admission with a patient: each inclusion test.

    ``include_icu`` is judged over all stays, ``include_adm`` over all
    admissions; ``eligible`` is all three tests together.
    """
    stays = flag_first_stay(icustays.select("icustay_id", "hadm_id", "intime"))
    adms = flag_index_admission(
        admissions.select("hadm_id", "subject_id", "admittime", "has_chartevents_data"),
        min_gap_days)
    ages = patients.select("subject_id", "dob")
    rows = (adms.where(F.col("has_chartevents_data") == 1)
            .join(ages, "subject_id")
            .join(stays, "hadm_id")
            .where(F.col("intime") > F.col("admittime"))
            .withColumn("admission_age", age_years("dob", "admittime")))
    return rows.select(
        "icustay_id", "hadm_id", "subject_id", "include_icu", "include_adm", "admission_age",
        (F.col("include_icu") & F.col("include_adm")
         & (F.col("admission_age") >= F.lit(min_age))).alias("eligible"))
