"""Joins of the hospital hierarchy: admissions, ICU stays, events and patients.

The central join places chart events and notes into observation periods
``[admittime, intime]`` of their admission.  The event side is the largest
table by far and is skewed (one long admission can hold a large share of all
rows); the period side has only a few rows per admission.  So the join:

* broadcasts the periods when a count shows they fit, which leaves
  the events where they are and makes skew irrelevant;
* otherwise deals each admission's events out to several tasks and repeats
  its few periods in each, so one pass joins all events and no single task
  receives a hot admission's rows.

Both sides carry the residual time predicate, an equi-join plus a range
filter, never a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Periods are broadcast only when at most this many rows exist (checked with a
# count); a period row is a key and two timestamps, so 2M rows stay near 100 MB.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Tasks that the events of one admission are dealt out to when periods are not broadcast.
SALTS = 32


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    A plain count: each task counts its own rows and only the partial counts
    move.  (A ``limit`` would instead pull up to ``max_rows`` rows from every
    partition into a single task.)
    """
    return df.count() <= max_rows


def period_join(periods: DataFrame, events: DataFrame, key: str = "hadm_id",
                time: str = "charttime", start: str = "admittime", end: str = "intime",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                broadcast: bool | None = None, salts: int = SALTS) -> DataFrame:
    """Pairs of a period and an event of the same ``key`` with ``start <= time <= end``.

    Both ends are included and a NULL time never matches.  Column names other
    than ``key`` must differ between the two inputs.  ``broadcast`` skips the
    size check when the caller already knows the answer (for instance because
    the periods are a subset of periods that were checked).
    """
    in_period = F.col(time).between(F.col(start), F.col(end))
    if broadcast is None:
        broadcast = fits_broadcast(periods, max_broadcast_rows)
    if broadcast:
        return events.join(F.broadcast(periods), key).where(in_period)
    dealt = events.withColumn("salt", F.pmod(F.xxhash64(time), F.lit(salts)))
    repeated = periods.withColumn("salt", F.explode(F.expr(f"sequence(0L, {salts - 1}L)")))
    return dealt.join(repeated, [key, "salt"]).where(in_period).drop("salt")


def join_later_stays(admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """Admission and stay pairs where the stay begins strictly after admission.

    Columns: icustay_id, hadm_id, subject_id (the admission's), admittime, intime, outtime.
    """
    adm = admissions.select("hadm_id", "subject_id", "admittime")
    stays = icustays.select("icustay_id", "hadm_id", "intime", "outtime")
    return (adm.join(stays, "hadm_id")
            .where(F.col("intime") > F.col("admittime"))
            .select("icustay_id", "hadm_id", "subject_id", "admittime", "intime", "outtime"))


def join_period_events(admissions: DataFrame, icustays: DataFrame,
                       chartevents: DataFrame) -> DataFrame:
    """Chart events inside ``[admittime, intime]`` of each later stay, no other filter."""
    periods = join_later_stays(admissions, icustays).select(
        "icustay_id", "hadm_id", "admittime", "intime")
    events = chartevents.select("hadm_id", "row_id", "itemid", "charttime", "valuenum")
    return (period_join(periods, events)
            .select("icustay_id", "hadm_id", "admittime", "intime", "row_id", "itemid",
                    "charttime", "valuenum"))


def join_period_notes(admissions: DataFrame, icustays: DataFrame,
                      noteevents: DataFrame) -> DataFrame:
    """Notes charted inside ``[admittime, intime]`` of each later stay, no other filter."""
    periods = join_later_stays(admissions, icustays).select(
        "icustay_id", "hadm_id", "admittime", "intime")
    notes = noteevents.select("hadm_id", "row_id", "charttime", "category", "description")
    return (period_join(periods, notes)
            .select("icustay_id", "hadm_id", "row_id", "charttime", "category", "description"))


def join_patients(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Admissions with birth date, gender and death flag; admissions without a patient drop."""
    adm = admissions.select("hadm_id", "subject_id", "admittime")
    pat = patients.select("subject_id", "dob", "gender", "expire_flag")
    return (adm.join(pat, "subject_id")
            .select("hadm_id", "subject_id", "admittime", "dob", "gender", "expire_flag"))


def join_cohort(admissions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Admissions named by the cohort list, once per listing (an inner join, not a semi join)."""
    adm = admissions.select("hadm_id", "subject_id", "admittime", "admission_type", "ethnicity")
    return (adm.join(cohort.select("hadm_id"), "hadm_id")
            .select("hadm_id", "subject_id", "admittime", "admission_type", "ethnicity"))
