"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

Every job opens the tables it needs under ``data_dir`` with their declared
schemas, builds its plan from the library's operators and returns the result
as a DataFrame.  Jobs that produce a stored extract rebuild that snapshot in
full (overwrite, never append) and return it as stored, sorted by admission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import timecalc
from wardflow.operators import dedupe, eligibility, filters, joins, measurements, projection
from wardflow.plans import (
    approx,
    code_agreement,
    features,
    model_comparison,
    models,
    readmissions,
    reports,
    risk,
    studies,
    subset,
    timeline,
    versions,
)
from wardflow.plans import extracts as ex
from wardflow.sources.snapshots import (
    new_run_folder,
    read_snapshot,
    rebuild_snapshot,
    snapshot_path,
    write_snapshot,
)
from wardflow.sources.tables import read_named

# Names of the stored snapshots.
MEASUREMENTS_SNAPSHOT = "str"
NOTES_SNAPSHOT = "notes"
COHORT_SNAPSHOT = "notes_all_co"
COHORT_LIST_TABLE = "notes_all_adms"
# The kept versions of the measurement extract, and the copied source tables of a cohort.
MEASUREMENT_VERSIONS = "str_versions"
COHORT_SOURCE = "cohort_source"
# Where the fitted models of imminent ICU admission are saved.
NOTE_MODEL_SNAPSHOT = "icu_admission_note_model"
STRUCTURED_MODEL_SNAPSHOT = "icu_admission_structured_model"
# The scores of every compared model on the held-out examples.
MODEL_SCORES_SNAPSHOT = "icu_model_scores"


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return read_named(spark, data_dir, *names)


# --- extracts -------------------------------------------------------------------------------

def build_measurements(spark: SparkSession, data_dir: str, mode: str = ex.AS_WRITTEN,
                       deduplicate: bool = False) -> DataFrame:
    adm, stays, events, pats = _tables(spark, data_dir, "admissions", "icustays",
                                       "chartevents", "patients")
    return ex.extract_measurements(adm, stays, events, pats, mode=mode, ordered=False,
                                   deduplicate=deduplicate)


def build_notes(spark: SparkSession, data_dir: str, mode: str = ex.AS_WRITTEN,
                deduplicate: bool = False) -> DataFrame:
    adm, stays, notes, pats = _tables(spark, data_dir, "admissions", "icustays",
                                      "noteevents", "patients")
    return ex.extract_notes(adm, stays, notes, pats, mode=mode, ordered=False,
                            deduplicate=deduplicate)


def build_cohort(spark: SparkSession, data_dir: str, cohort: DataFrame | None = None) -> DataFrame:
    """Demographics of the admissions in ``cohort``; the supplied list is only opened without it."""
    if cohort is None:
        (cohort,) = _tables(spark, data_dir, "notes_all_adms")
    adm, pats = _tables(spark, data_dir, "admissions", "patients")
    return ex.extract_cohort(adm, cohort, pats, ordered=False)


def extract_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-ICU measurements, eligibility judged over matched rows; stored as ``str``."""
    df = build_measurements(spark, data_dir, ex.AS_WRITTEN)
    return rebuild_snapshot(spark, df, MEASUREMENTS_SNAPSHOT, list(ex.MEASUREMENT_KEYS))


def extract_measurements_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-ICU measurements, eligibility judged on whole stay and admission tables."""
    df = build_measurements(spark, data_dir, ex.DOCUMENTED)
    return rebuild_snapshot(spark, df, "str_documented", list(ex.MEASUREMENT_KEYS))


def extract_measurements_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented measurement extract after removing repeated event deliveries."""
    df = build_measurements(spark, data_dir, ex.DOCUMENTED, deduplicate=True)
    return rebuild_snapshot(spark, df, "str_deduplicated", list(ex.MEASUREMENT_KEYS))


def extract_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-ICU notes, eligibility judged over matched rows; stored as ``notes``."""
    df = build_notes(spark, data_dir, ex.AS_WRITTEN)
    return rebuild_snapshot(spark, df, NOTES_SNAPSHOT, ["hadm_id", "ne_charttime"])


def extract_notes_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-ICU notes, eligibility judged on whole stay and admission tables."""
    df = build_notes(spark, data_dir, ex.DOCUMENTED)
    return rebuild_snapshot(spark, df, "notes_documented", ["hadm_id", "ne_charttime"])


def extract_notes_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented notes extract after removing repeated note deliveries."""
    df = build_notes(spark, data_dir, ex.DOCUMENTED, deduplicate=True)
    return rebuild_snapshot(spark, df, "notes_deduplicated", ["hadm_id", "ne_charttime"])


def extract_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics of the supplied cohort list; stored as ``notes_all_co``."""
    df = build_cohort(spark, data_dir)
    return rebuild_snapshot(spark, df, COHORT_SNAPSHOT, ["hadm_id"])


def publish_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the measurement extract as a new version; what it changed since the last, per admission."""
    adm, stays, events, pats = _tables(spark, data_dir, "admissions", "icustays",
                                       "chartevents", "patients")
    return versions.publish_measurements(adm, stays, events, pats, snapshot_path(spark, MEASUREMENT_VERSIONS))


def cohort_source_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the cohort's part of all source tables to ``cohort_source``, and count its rows."""
    return subset.copy_cohort_tables(spark, data_dir, snapshot_path(spark, COHORT_SOURCE))


def item_code_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item codes by how far their values lie from those of the other codes of their variable."""
    (events,) = _tables(spark, data_dir, "chartevents")
    return code_agreement.item_code_agreement(events)


def compare_extract_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions whose measurement row count differs between the two eligibility readings."""
    adm, stays, events, pats = _tables(spark, data_dir, "admissions", "icustays",
                                       "chartevents", "patients")
    return ex.compare_extract_modes(adm, stays, events, pats)


def cohort_list_from_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions with a pre-ICU note, stored as the cohort list table ``notes_all_adms``."""
    listed = ex.cohort_list_from_notes(build_notes(spark, data_dir, ex.AS_WRITTEN))
    return rebuild_snapshot(spark, listed, COHORT_LIST_TABLE, ["hadm_id"])


def cohort_extract_from_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics of the admissions in the notes extract, by a stored list of them."""
    listed = cohort_list_from_notes(spark, data_dir)
    rows = rebuild_snapshot(spark, build_cohort(spark, data_dir, listed), "notes_all_co_from_notes", ["hadm_id"])
    both = listed.select("hadm_id").exceptAll(rows.select("hadm_id")).union(
        rows.select("hadm_id").exceptAll(listed.select("hadm_id")))
    if not both.isEmpty():
        raise ValueError("the cohort extract and the notes extract hold different admissions")
    return rows


def cohort_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions and patients that each eligibility rule leaves."""
    return studies.cohort_flow(*_tables(spark, data_dir, "admissions", "icustays", "chartevents",
                                        "noteevents", "patients"))


def time_to_icu_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of adult admissions still outside the ICU by hours since admission."""
    return studies.time_to_icu_entry(*_tables(spark, data_dir, "admissions", "icustays", "patients"))


def match_non_icu_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each eligible ICU admission the most similar one that never reached the ICU."""
    return studies.match_non_icu_controls(*_tables(spark, data_dir, "admissions", "icustays", "patients"))


def icu_prediction_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-ICU notes with the latest measurements at that time and the hours left."""
    return studies.icu_prediction_examples(*_tables(spark, data_dir, "admissions", "icustays",
                                                    "chartevents", "noteevents", "patients"))


def icu_risk_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour by hour, what was known of every adult admission and whether ICU entry followed within a day."""
    return risk.icu_risk_examples(*_tables(spark, data_dir, "admissions", "icustays", "chartevents", "patients"))


def early_warning_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """ICU entries that a bedside warning score announces, how early, and its false alarms."""
    return risk.early_warning_lead_times(risk.hourly_risk(
        *_tables(spark, data_dir, "admissions", "icustays", "chartevents", "patients")))


def admission_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and notes of each eligible admission in one time-ordered record."""
    return timeline.admission_timeline(*_tables(spark, data_dir, "admissions", "icustays", "chartevents",
                                                "noteevents", "patients"))


# --- operators over the raw tables ------------------------------------------------------------

def charted_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    (adm,) = _tables(spark, data_dir, "admissions")
    return filters.charted_admissions(adm)


def valid_chart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _tables(spark, data_dir, "chartevents")
    return filters.valid_chart_events(events)


def valid_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    (notes,) = _tables(spark, data_dir, "noteevents")
    return filters.valid_notes(notes)


def item_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _tables(spark, data_dir, "chartevents")
    return filters.item_allowlist(events)


def join_later_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    adm, stays = _tables(spark, data_dir, "admissions", "icustays")
    return joins.join_later_stays(adm, stays)


def join_period_events(spark: SparkSession, data_dir: str) -> DataFrame:
    adm, stays, events = _tables(spark, data_dir, "admissions", "icustays", "chartevents")
    return joins.join_period_events(adm, stays, events)


def join_period_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    adm, stays, notes = _tables(spark, data_dir, "admissions", "icustays", "noteevents")
    return joins.join_period_notes(adm, stays, notes)


def join_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    adm, pats = _tables(spark, data_dir, "admissions", "patients")
    return joins.join_patients(adm, pats)


def join_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    adm, listed = _tables(spark, data_dir, "admissions", "notes_all_adms")
    return joins.join_cohort(adm, listed)


def flag_first_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    (stays,) = _tables(spark, data_dir, "icustays")
    return eligibility.flag_first_stay(stays).select("icustay_id", "hadm_id", "include_icu")


def flag_first_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    (adm,) = _tables(spark, data_dir, "admissions")
    return eligibility.flag_first_admission(adm).select("hadm_id", "subject_id", "first_adm")


def readmission_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    (adm,) = _tables(spark, data_dir, "admissions")
    return eligibility.readmission_gap(adm).select("hadm_id", "subject_id", "gap_days")


def flag_index_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    (adm,) = _tables(spark, data_dir, "admissions")
    return eligibility.flag_index_admission(adm).select("hadm_id", "subject_id", "include_adm")


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    adm, stays = _tables(spark, data_dir, "admissions", "icustays")
    later = joins.join_later_stays(adm, stays)
    return later.select("icustay_id", "hadm_id",
                        timecalc.elapsed_days("admittime", "intime").alias("pre_icu_days"))


def admission_age(spark: SparkSession, data_dir: str) -> DataFrame:
    adm, pats = _tables(spark, data_dir, "admissions", "patients")
    return eligibility.admission_age(adm, pats).select("hadm_id", "subject_id", "admission_age")


def eligibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    adm, stays, pats = _tables(spark, data_dir, "admissions", "icustays", "patients")
    return eligibility.eligibility_audit(adm, stays, pats)


def classify_items(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _tables(spark, data_dir, "chartevents")
    return measurements.classify_items(events.select("row_id", "itemid", "valuenum"))


def apply_valid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _tables(spark, data_dir, "chartevents")
    return measurements.apply_valid_ranges(events.select("row_id", "itemid", "valuenum"))


def normalize_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    ranged = apply_valid_ranges(spark, data_dir)
    return measurements.normalize_temperature(ranged).select("row_id", "itemid", "valuenum",
                                                             "temp")


def normalize_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    ranged = apply_valid_ranges(spark, data_dir)
    return measurements.normalize_fraction(ranged).select("row_id", "var_id", "valuenum",
                                                          "fraction")


def widen_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    ranged = apply_valid_ranges(spark, data_dir)
    return measurements.widen_sparse(ranged, ["row_id", "var_id"])


def read_chartevents(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _tables(spark, data_dir, "chartevents")
    return events


def read_noteevents(spark: SparkSession, data_dir: str) -> DataFrame:
    (notes,) = _tables(spark, data_dir, "noteevents")
    return notes


def dedupe_chartevents(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _tables(spark, data_dir, "chartevents")
    return dedupe.dedupe_chartevents(events)


def dedupe_noteevents(spark: SparkSession, data_dir: str) -> DataFrame:
    (notes,) = _tables(spark, data_dir, "noteevents")
    return dedupe.dedupe_noteevents(notes)


def patient_gender_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    (pats,) = _tables(spark, data_dir, "patients")
    return pats.select("subject_id", F.col("gender").alias("gender_raw"),
                       reports.clean_gender(F.col("gender")).alias("gender"))



# --- features and audits over the documented measurement extract ------------------------------

def _documented_rows(spark: SparkSession, data_dir: str, deduplicate: bool = False) -> DataFrame:
    adm, stays, events, pats = _tables(spark, data_dir, "admissions", "icustays",
                                       "chartevents", "patients")
    return ex.measurement_rows(adm, stays, events, pats, mode=ex.DOCUMENTED,
                               deduplicate=deduplicate)


def measurements_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.measurements_long(_documented_rows(spark, data_dir))


def pre_icu_window_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.pre_icu_window_length(_documented_rows(spark, data_dir))


def variable_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.variable_coverage(_documented_rows(spark, data_dir))


def admission_variable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.admission_variable_summary(_documented_rows(spark, data_dir))


def last_value_before_icu(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.last_value_before_icu(_documented_rows(spark, data_dir))


def hourly_variable_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.hourly_variable_means(_documented_rows(spark, data_dir))


def forward_filled_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.forward_filled_hourly_grid(_documented_rows(spark, data_dir))


def rejected_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rejected_value_audit(_documented_rows(spark, data_dir))


def temperature_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _tables(spark, data_dir, "chartevents")
    return features.temperature_unit_audit(events)


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    adm, stays, events, pats = _tables(spark, data_dir, "admissions", "icustays",
                                       "chartevents", "patients")
    return features.late_event_report(adm, stays, events, pats)


def variable_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.variable_quantiles_approx(
        features.measurements_long(_documented_rows(spark, data_dir)))


# --- notes analyses -----------------------------------------------------------------------------

def _documented_notes(spark: SparkSession, data_dir: str, deduplicate: bool = False) -> DataFrame:
    adm, stays, notes, pats = _tables(spark, data_dir, "admissions", "icustays",
                                      "noteevents", "patients")
    return ex.extract_notes(adm, stays, notes, pats, mode=ex.DOCUMENTED, ordered=False,
                            deduplicate=deduplicate)


def pre_icu_note_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pre_icu_note_category_counts(_documented_notes(spark, data_dir))


def note_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.note_text_stats(_documented_notes(spark, data_dir))


def notes_before_icu_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.notes_before_icu_by_hour(_documented_notes(spark, data_dir))


# --- input checks and cohort reports ------------------------------------------------------------

def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("patients", "admissions", "icustays", "chartevents", "noteevents", "notes_all_adms")
    return reports.input_quality_report(dict(zip(names, _tables(spark, data_dir, *names))))


def readmission_outcome_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    (adm,) = _tables(spark, data_dir, "admissions")
    return reports.readmission_outcome_30d(adm)


def readmission_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    (adm,) = _tables(spark, data_dir, "admissions")
    return reports.readmission_rate_by_type(adm)


def mortality_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    adm, pats = _tables(spark, data_dir, "admissions", "patients")
    return reports.mortality_by_age_band(adm, pats)


def cohort_demographics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    adm, listed, pats = _tables(spark, data_dir, "admissions", "notes_all_adms", "patients")
    return reports.cohort_demographics_summary(ex.extract_cohort(adm, listed, pats, ordered=False))


def cohort_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    listed, adm = _tables(spark, data_dir, "notes_all_adms", "admissions")
    return reports.cohort_list_check(listed, adm)


def storage_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _tables(spark, data_dir, "chartevents")
    return reports.storage_delay_profile(events)


def caregiver_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    events, notes = _tables(spark, data_dir, "chartevents", "noteevents")
    return reports.caregiver_activity(events, notes)


def admissions_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    pats, adm = _tables(spark, data_dir, "patients", "admissions")
    return reports.admissions_per_patient(pats, adm)


def icu_stays_per_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    adm, stays = _tables(spark, data_dir, "admissions", "icustays")
    return reports.icu_stays_per_admission(adm, stays)


def distinct_admissions_per_item_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _tables(spark, data_dir, "chartevents")
    return approx.distinct_admissions_per_item_approx(events)


def frequent_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _tables(spark, data_dir, "chartevents")
    return approx.frequent_items_approx(events)


def median_age_by_admission_type_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    adm, pats = _tables(spark, data_dir, "admissions", "patients")
    return approx.median_age_by_admission_type_approx(reports.admission_ages_by_type(adm, pats))


def index_admissions_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    (adm,) = _tables(spark, data_dir, "admissions")
    return readmissions.index_admissions_anchored(adm)


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    (adm,) = _tables(spark, data_dir, "admissions")
    return readmissions.readmission_chains(adm)


# --- models of imminent ICU admission -----------------------------------------------------------

def icu_admission_note_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every pre-ICU note for ICU entry within 24 hours, fitted on 80% of admissions."""
    adm, stays, notes, pats = _tables(spark, data_dir, "admissions", "icustays",
                                      "noteevents", "patients")
    periods = ex.eligible_periods(adm, stays, pats)
    examples = models.note_examples(periods, ex.note_events(notes, keep=("row_id",)),
                                    broadcast=ex.periods_fit_broadcast(stays))
    return models.note_classifier(spark, examples,
                                  model_path=snapshot_path(spark, NOTE_MODEL_SNAPSHOT))


def icu_admission_structured_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every pre-ICU admission hour for ICU entry within 24 hours from vitals and labs."""
    adm, stays, events, pats = _tables(spark, data_dir, "admissions", "icustays",
                                       "chartevents", "patients")
    periods = ex.eligible_periods(adm, stays, pats)
    # Tied first stays repeat all of an admission's events alike, so hourly means hold.
    rows = ex.measurement_rows(adm, stays, events, pats, mode=ex.DOCUMENTED, deduplicate=True)
    return models.structured_model(spark, models.structured_examples(rows, periods),
                                   model_path=snapshot_path(spark, STRUCTURED_MODEL_SNAPSHOT))


def icu_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well measurements, notes, both and a warning score foretell ICU entry; stores all held-out scores."""
    adm, stays, events, notes, pats = _tables(spark, data_dir, "admissions", "icustays", "chartevents",
                                              "noteevents", "patients")
    scores = model_comparison.held_out_scores(risk.icu_risk_examples(adm, stays, events, pats),
                                              model_comparison.known_notes(adm, stays, notes, pats))
    return model_comparison.compare_models(rebuild_snapshot(spark, scores, MODEL_SCORES_SNAPSHOT))


# --- sources, sinks and output steps ------------------------------------------------------------

def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The admissions table read with its declared schema (any input reads the same way)."""
    (adm,) = _tables(spark, data_dir, "admissions")
    return adm


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the cohort extract as a new snapshot and returns it as stored."""
    df = build_cohort(spark, data_dir)
    path = new_run_folder(spark, "materialized-cohort")
    write_snapshot(df, path)
    return read_snapshot(spark, path, like=df)


def rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the cohort snapshot twice; the second replaces the first, it does not append."""
    rebuild_snapshot(spark, build_cohort(spark, data_dir), "rebuilt_cohort", ["hadm_id"])
    return rebuild_snapshot(spark, build_cohort(spark, data_dir), "rebuilt_cohort", ["hadm_id"])


def project_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort extract's output projection over the listed admissions joined to patients."""
    return build_cohort(spark, data_dir)


def eligible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later ICU stays of charted admissions that pass all three inclusion tests."""
    return projection.eligible_rows(eligibility_audit(spark, data_dir))


def order_by_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented notes extract, sorted by admission (then by chart time within one)."""
    adm, stays, notes, pats = _tables(spark, data_dir, "admissions", "icustays",
                                      "noteevents", "patients")
    rows = ex.extract_notes(adm, stays, notes, pats, mode=ex.DOCUMENTED, ordered=False)
    return ex.order_by_admission(rows, "ne_charttime")
