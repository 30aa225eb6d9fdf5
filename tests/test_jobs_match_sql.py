"""Operators, reports and features agree with their reference SQL on DuckDB."""

from __future__ import annotations

from functools import cache

import pytest
from compare import assert_same_rows, duck

from wardflow import jobs
from wardflow.operators import reference_sql as op
from wardflow.plans import report_sql as rep

CASES = {
    "charted_admissions": op.CHARTED_ADMISSIONS_SQL,
    "valid_chart_events": op.VALID_CHART_EVENTS_SQL,
    "valid_notes": op.VALID_NOTES_SQL,
    "item_allowlist": op.ITEM_ALLOWLIST_SQL,
    "join_later_stays": op.JOIN_LATER_STAYS_SQL,
    "join_period_events": op.JOIN_PERIOD_EVENTS_SQL,
    "join_period_notes": op.JOIN_PERIOD_NOTES_SQL,
    "join_patients": op.JOIN_PATIENTS_SQL,
    "join_cohort": op.JOIN_COHORT_SQL,
    "flag_first_stay": op.FLAG_FIRST_STAY_SQL,
    "flag_first_admission": op.FLAG_FIRST_ADMISSION_SQL,
    "readmission_gap": op.READMISSION_GAP_SQL,
    "flag_index_admission": op.FLAG_INDEX_ADMISSION_SQL,
    "elapsed_days": op.ELAPSED_DAYS_SQL,
    "admission_age": op.ADMISSION_AGE_SQL,
    "classify_items": op.CLASSIFY_ITEMS_SQL,
    "apply_valid_ranges": op.APPLY_VALID_RANGES_SQL,
    "normalize_temperature": op.NORMALIZE_TEMPERATURE_SQL,
    "normalize_fraction": op.NORMALIZE_FRACTION_SQL,
    "eligibility_audit": op.ELIGIBILITY_AUDIT_SQL,
    "dedupe_chartevents": op.DEDUPE_CHARTEVENTS_SQL,
    "dedupe_noteevents": op.DEDUPE_NOTEEVENTS_SQL,
    "read_chartevents": op.READ_CHARTEVENTS_SQL,
    "read_noteevents": op.READ_NOTEEVENTS_SQL,
    "read_table": op.READ_ADMISSIONS_SQL,
    "eligible_rows": op.ELIGIBLE_ROWS_SQL,
    "patient_gender_clean": rep.PATIENT_GENDER_CLEAN_SQL,
    "input_quality_report": rep.INPUT_QUALITY_REPORT_SQL,
    "measurements_long": rep.MEASUREMENTS_LONG_SQL,
    "pre_icu_window_length": rep.PRE_ICU_WINDOW_LENGTH_SQL,
    "variable_coverage": rep.VARIABLE_COVERAGE_SQL,
    "admission_variable_summary": rep.ADMISSION_VARIABLE_SUMMARY_SQL,
    "last_value_before_icu": rep.LAST_VALUE_BEFORE_ICU_SQL,
    "hourly_variable_means": rep.HOURLY_VARIABLE_MEANS_SQL,
    "forward_filled_hourly_grid": rep.FORWARD_FILLED_HOURLY_GRID_SQL,
    "rejected_value_audit": rep.REJECTED_VALUE_AUDIT_SQL,
    "temperature_unit_audit": rep.TEMPERATURE_UNIT_AUDIT_SQL,
    "late_event_report": rep.LATE_EVENT_REPORT_SQL,
    "pre_icu_note_category_counts": rep.PRE_ICU_NOTE_CATEGORY_COUNTS_SQL,
    "note_text_stats": rep.NOTE_TEXT_STATS_SQL,
    "notes_before_icu_by_hour": rep.NOTES_BEFORE_ICU_BY_HOUR_SQL,
    "readmission_outcome_30d": rep.READMISSION_OUTCOME_30D_SQL,
    "readmission_rate_by_type": rep.READMISSION_RATE_BY_TYPE_SQL,
    "mortality_by_age_band": rep.MORTALITY_BY_AGE_BAND_SQL,
    "cohort_demographics_summary": rep.COHORT_DEMOGRAPHICS_SUMMARY_SQL,
    "cohort_list_check": rep.COHORT_LIST_CHECK_SQL,
    "storage_delay_profile": rep.STORAGE_DELAY_PROFILE_SQL,
    "caregiver_activity": rep.CAREGIVER_ACTIVITY_SQL,
    "admissions_per_patient": rep.ADMISSIONS_PER_PATIENT_SQL,
    "icu_stays_per_admission": rep.ICU_STAYS_PER_ADMISSION_SQL,
    "readmission_chains": rep.READMISSION_CHAINS_SQL,
    "index_admissions_anchored": rep.INDEX_ADMISSIONS_ANCHORED_SQL,
    "compare_extract_modes": rep.COMPARE_EXTRACT_MODES_SQL,
    "cohort_list_from_notes": rep.COHORT_LIST_FROM_NOTES_SQL,
}


# Extracts that some of the queries read; test_extracts_match_walk.py checks these themselves.
EXTRACTS = ("extract_measurements", "extract_measurements_documented", "extract_notes",
            "extract_notes_documented")


@pytest.fixture(scope="module")
def extracts(spark):
    @cache
    def of(folder: str) -> dict:
        return {name: getattr(jobs, name)(spark, folder).toArrow() for name in EXTRACTS}

    return of


def connected(folder: str, extracts, sql: str):
    con = duck(folder)
    if "extract_" in sql:
        for name, table in extracts(folder).items():
            con.register(name, table)
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, extracts, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001),
                     connected(sf001, extracts, CASES[name]), CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, extracts, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir),
                     connected(odd_dir, extracts, CASES[name]), CASES[name])


def test_order_by_admission_sorts(spark, sf001):
    keys = [r.hadm_id for r in jobs.order_by_admission(spark, sf001).collect()]
    assert keys == sorted(keys)
