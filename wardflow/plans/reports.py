"""Data-quality and cohort reports over the raw tables and the extracts.

Every report is a grouped aggregate with partial (map-side) aggregation, so
a hot key is pre-counted inside each task before the shuffle; distinct
counts over two keys are computed by first collapsing to distinct pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import text as txt
from wardflow.functions.timecalc import (
    age_years,
    days_between,
    hours_between,
    minutes_between,
    whole_hours,
)
from wardflow.operators.dedupe import drop_copies
from wardflow.operators.eligibility import admission_age


def clean_gender(gender: Column) -> Column:
    """Gender code trimmed and upper-cased; NULL or blank becomes NULL."""
    cleaned = F.upper(F.regexp_replace(gender, r"^\s+|\s+$", ""))
    return F.when(cleaned == F.lit(""), F.lit(None).cast("string")).otherwise(cleaned)


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of a whole row, with NULLs marked by position.

    Distinct rows are counted as distinct (first column, row hash) pairs, so
    the shuffle carries 16 bytes per row instead of the row itself (note
    texts included).  Two different rows sharing their first column would
    have to collide in 64 bits to be miscounted.
    """
    return F.xxhash64(*[F.col(c) for c in df.columns],
                      *[F.col(c).isNull() for c in df.columns])


def input_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, distinct ids, exact duplicate rows and orphan references per input table.

    ``tables`` maps each input name to its DataFrame.  Orphans are rows whose
    parent id is set but names no parent row (patients have none).
    """
    parents = {
        "admissions": ("subject_id", "patients", "subject_id"),
        "icustays": ("hadm_id", "admissions", "hadm_id"),
        "chartevents": ("hadm_id", "admissions", "hadm_id"),
        "noteevents": ("hadm_id", "admissions", "hadm_id"),
        "notes_all_adms": ("hadm_id", "admissions", "hadm_id"),
    }
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                        F.countDistinct(first).alias("distinct_ids"))
        distinct_rows = (df.select(F.col(first), row_hash(df).alias("row_hash")).distinct()
                         .agg(F.count(F.lit(1)).alias("distinct_rows")))
        if name in parents:
            col, parent, parent_col = parents[name]
            keys = tables[parent].select(F.col(parent_col).alias(col)).distinct()
            # Counted per id first, so an id with very many rows is one row in the join.
            orphans = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
                       .join(keys, col, "left_anti")
                       .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows")))
        else:
            orphans = df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("orphan_rows"))
        parts.append(_one_row_report(name, counts, distinct_rows, orphans))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one_row_report(name: str, counts: DataFrame, distinct_rows: DataFrame,
                    orphans: DataFrame) -> DataFrame:
    tag = F.lit(name).alias("table_name")
    a = counts.select(tag, "row_count", "distinct_ids")
    b = distinct_rows.select(tag, "distinct_rows")
    c = orphans.select(tag, "orphan_rows")
    return (a.join(b, "table_name").join(c, "table_name")
            .select("table_name", "row_count", "distinct_ids",
                    (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
                    F.col("orphan_rows").cast("bigint").alias("orphan_rows")))


def readmission_outcome_30d(admissions: DataFrame, window_days: float = 30.0) -> DataFrame:
    """Per surviving admission: the next admission of the patient and a 30-day readmission label."""
    order = Window.partitionBy("subject_id").orderBy("admittime", "hadm_id")
    nxt = (admissions.select("hadm_id", "subject_id", "admittime", "dischtime",
                             "hospital_expire_flag")
           .withColumn("next_hadm_id", F.lead("hadm_id").over(order))
           .withColumn("next_admittime", F.lead("admittime").over(order)))
    days = days_between("dischtime", "next_admittime")
    return (nxt.where(F.col("hospital_expire_flag") == 0)
            .select("hadm_id", "subject_id", "next_hadm_id", days.alias("days_to_next"),
                    F.coalesce(days <= F.lit(window_days), F.lit(False)).alias("readmitted_30d")))


def readmission_rate_by_type(admissions: DataFrame) -> DataFrame:
    """Share of surviving admissions readmitted within 30 days, per admission type."""
    outcome = readmission_outcome_30d(admissions).select("hadm_id", "readmitted_30d")
    return (outcome.join(admissions.select("hadm_id", "admission_type"), "hadm_id")
            .groupBy("admission_type")
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.count(F.when(F.col("readmitted_30d"), 1)).alias("readmitted"))
            .withColumn("rate", F.col("readmitted") / F.col("admissions")))


def mortality_by_age_band(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """In-hospital and overall mortality per ten-year age band; 90 and over share one band."""
    aged = admission_age(admissions, patients).join(
        admissions.select("hadm_id", "hospital_expire_flag"), "hadm_id")
    band = F.when(F.col("admission_age") >= 90, F.lit(90)) \
        .otherwise((F.floor(F.col("admission_age") / 10) * 10).cast("int"))
    return (aged.withColumn("band", band.cast("int"))
            .groupBy("band")
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.count(F.when(F.col("hospital_expire_flag") == 1, 1)).alias("died_in_hospital"),
                 F.count(F.when(F.col("expire_flag") == 1, 1)).alias("died_ever"))
            .withColumn("in_hospital_rate", F.col("died_in_hospital") / F.col("admissions")))


def cohort_demographics_summary(cohort_extract: DataFrame) -> DataFrame:
    """Cohort rows per cleaned gender and ethnicity: admissions, patients, mean age, deaths."""
    rows = cohort_extract.withColumn("gender", clean_gender(F.col("gender")))
    patients = (rows.select("gender", "ethnicity", "subject_id").distinct()
                .groupBy("gender", "ethnicity").agg(F.count(F.lit(1)).alias("patients")))
    counts = rows.groupBy("gender", "ethnicity").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.avg("admission_age").alias("mean_age"),
        F.count(F.when(F.col("expire_flag") == 1, 1)).alias("died"))
    joined = counts.join(patients, (counts.gender.eqNullSafe(patients.gender))
                         & (counts.ethnicity.eqNullSafe(patients.ethnicity)))
    return joined.select(counts.gender, counts.ethnicity, "admissions", "patients", "mean_age",
                         "died")


def cohort_list_check(cohort: DataFrame, admissions: DataFrame) -> DataFrame:
    """Listed ids that repeat or name no admission, with how often each is listed."""
    listed = cohort.groupBy("hadm_id").agg(F.count(F.lit(1)).alias("times_listed"))
    known = admissions.select("hadm_id").distinct().withColumn("known", F.lit(True))
    return (listed.join(known, "hadm_id", "left")
            .select("hadm_id", "times_listed",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known"))
            .where((F.col("times_listed") > 1) | ~F.col("known")))


def storage_delay_profile(chartevents: DataFrame, late_minutes: float = 60.0) -> DataFrame:
    """Per item code: rows, rows stored over an hour late, largest and negative delays."""
    # Copies are identical, so deduplicating only the needed columns is the same.
    # The delay is computed before the shuffle, so each row moves as id, code and delay.
    timed = chartevents.where(F.col("charttime").isNotNull() & F.col("storetime").isNotNull()) \
        .select("row_id", "itemid", minutes_between("charttime", "storetime").alias("delay"))
    rows = drop_copies(timed).select("itemid", "delay")
    return rows.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > late_minutes, 1)).alias("late_rows"),
        F.max("delay").alias("max_delay_minutes"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("negative_rows"))


def caregiver_activity(chartevents: DataFrame, noteevents: DataFrame) -> DataFrame:
    """Per caregiver: chart events and notes recorded, and admissions touched."""
    # Copies are identical, so deduplicating only the needed columns is the same.
    def recorded(df: DataFrame) -> DataFrame:
        return drop_copies(df.select("row_id", "cgid", "hadm_id")
                            .where(F.col("cgid").isNotNull()))

    charts = recorded(chartevents).select("cgid", "hadm_id", F.lit(1).alias("is_chart"),
                                          F.lit(0).alias("is_note"))
    notes = recorded(noteevents).select("cgid", "hadm_id", F.lit(0).alias("is_chart"),
                                        F.lit(1).alias("is_note"))
    # One partial aggregation per (caregiver, admission), then one per caregiver: the
    # admission count is the number of non-NULL admission groups.
    pairs = (charts.unionByName(notes).groupBy("cgid", "hadm_id")
             .agg(F.sum("is_chart").alias("charts"), F.sum("is_note").alias("notes")))
    return pairs.groupBy("cgid").agg(
        F.sum("charts").cast("bigint").alias("chart_events"),
        F.sum("notes").cast("bigint").alias("notes"),
        F.count("hadm_id").cast("bigint").alias("admissions"))


def admissions_per_patient(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """How many patients have each number of admissions (patients with none count 0)."""
    per_patient = admissions.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n"))
    counts = (patients.select("subject_id").join(per_patient, "subject_id", "left")
              .select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("admissions")))
    return counts.groupBy("admissions").agg(F.count(F.lit(1)).alias("patients"))


def icu_stays_per_admission(admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """Per admission: stays, stays at or before admission, stays tied first, hours to first."""
    stays = icustays.select("hadm_id", "intime").join(
        admissions.select("hadm_id", "admittime"), "hadm_id")
    first = Window.partitionBy("hadm_id")
    flagged = (stays.withColumn("first_intime", F.min("intime").over(first))
               .groupBy("hadm_id").agg(
                   F.count(F.lit(1)).alias("stays"),
                   F.count(F.when(F.col("intime") <= F.col("admittime"), 1)).alias("early_stays"),
                   F.count(F.when(F.col("intime") == F.col("first_intime"), 1)).alias("tied_first"),
                   F.min("intime").alias("first_intime")))
    return (admissions.select("hadm_id", "admittime").join(flagged, "hadm_id", "left")
            .select("hadm_id",
                    F.coalesce(F.col("stays"), F.lit(0)).cast("bigint").alias("stays"),
                    F.coalesce(F.col("early_stays"), F.lit(0)).cast("bigint").alias("early_stays"),
                    F.coalesce(F.col("tied_first"), F.lit(0)).cast("bigint").alias("tied_first"),
                    hours_between("admittime", "first_intime").alias("hours_to_first")))


def notes_before_icu_by_hour(notes_extract: DataFrame) -> DataFrame:
    """Pre-ICU notes by whole hours before ICU entry: notes and admissions per hour."""
    rows = notes_extract.select("hadm_id",
                                whole_hours("ne_charttime", "intime").alias("hours_before"))
    return (rows.groupBy("hours_before", "hadm_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("hours_before").agg(F.sum("n").alias("notes"), F.count(F.lit(1)).alias("admissions")))


def pre_icu_note_category_counts(notes_extract: DataFrame) -> DataFrame:
    """Per note category as spelled: notes, admissions and mean text length in characters."""
    per_admission = notes_extract.groupBy("category", "hadm_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("text").alias("texts"), F.sum(F.length("text")).alias("chars"))
    return per_admission.groupBy("category").agg(
        F.sum("n").alias("notes"), F.count(F.lit(1)).alias("admissions"),
        (F.sum("chars") / F.sum("texts")).alias("mean_chars"))


def note_text_stats(notes_extract: DataFrame) -> DataFrame:
    """Size measures of each distinct pre-ICU note: characters, lines, words, placeholders."""
    return notes_extract.distinct().select(
        "hadm_id", "ne_charttime", "category",
        F.length("text").alias("chars"),
        txt.line_count(F.col("text")).alias("lines"),
        txt.word_count(F.col("text")).alias("words"),
        txt.placeholder_count(F.col("text")).alias("placeholders"))


def admission_ages_by_type(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Each admission's age with its admission type."""
    return admissions.select("hadm_id", "subject_id", "admittime", "admission_type").join(
        patients.select("subject_id", "dob"), "subject_id").select(
        "hadm_id", "admission_type", age_years("dob", "admittime").alias("admission_age"))


__all__ = [
    "clean_gender", "input_quality_report", "readmission_outcome_30d",
    "readmission_rate_by_type", "mortality_by_age_band", "cohort_demographics_summary",
    "cohort_list_check", "storage_delay_profile", "caregiver_activity",
    "admissions_per_patient", "icu_stays_per_admission", "notes_before_icu_by_hour",
    "pre_icu_note_category_counts", "note_text_stats", "admission_ages_by_type",
]
