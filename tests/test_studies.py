"""Hand-built cases for the study working sets and for incremental refreshes."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from builders import T, Tables, admission, event, hours, note, patient, stay
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wardflow import jobs
from wardflow.plans import extracts as ex
from wardflow.plans import refresh, studies
from wardflow.sources.snapshots import new_run_folder
from wardflow.streaming import extracts as streams

YOUNG = datetime(2140, 1, 1)


@pytest.fixture
def ward(spark):
    """Patient 1 enters the ICU after 10 hours, 2 never, 3 is a child, 4 enters at admission."""
    patients = [patient(1), patient(2), patient(3, dob=YOUNG), patient(4)]
    adms = [admission(10 * i, i) for i in (1, 2, 3, 4)] + [admission(11, 1, T + timedelta(days=3))]
    stays = [stay(1, 10, T + hours(10)), stay(2, 10, T + hours(10)), stay(3, 10, T + hours(90)),
             stay(4, 30, T + hours(5)), stay(5, 40, T), stay(6, 11, T + timedelta(days=3, hours=2))]
    events = [event(1, 10, T + hours(1)), event(2, 10, T + hours(3), valuenum=90.0),
              event(3, 10, T + hours(3), valuenum=95.0), event(3, 10, T + hours(3), valuenum=95.0),
              event(4, 10, T + hours(9), valuenum=70.0)]
    notes = [note(1, 10, T), note(2, 10, T + hours(3)), note(2, 10, T + hours(3)), note(3, 10, T + hours(20))]
    return Tables(spark, patients, adms, stays, events, notes)


def test_cohort_flow(ward):
    rows = studies.cohort_flow(ward.admissions, ward.icustays, ward.chartevents, ward.noteevents,
                               ward.patients).orderBy("step").collect()
    assert [tuple(r) for r in rows] == [
        (1, "all", 5, 4, 0), (2, "charted", 5, 4, 0), (3, "later_stay", 3, 2, 2), (4, "index_admission", 2, 2, 1),
        (5, "first_stay", 2, 2, 0), (6, "adult", 1, 1, 1), (7, "measurements", 1, 1, 0), (8, "notes", 1, 1, 0)]


def test_cohort_flow_of_nothing(ward):
    none = ward.admissions.limit(0)
    rows = studies.cohort_flow(none, ward.icustays, ward.chartevents, ward.noteevents, ward.patients).collect()
    assert sorted(r.step for r in rows) == list(range(1, 9)) and {r.admissions for r in rows} == {0}


def test_time_to_icu_entry(ward):
    rows = studies.time_to_icu_entry(ward.admissions, ward.icustays, ward.patients).orderBy("hour").collect()
    assert [tuple(r) for r in rows] == [(10, 2, 1, 0, 0.5), (120, 1, 0, 1, 0.5)]


def test_prediction_examples_know_only_the_past(ward):
    rows = studies.icu_prediction_examples(ward.admissions, ward.icustays, ward.chartevents, ward.noteevents,
                                           ward.patients).orderBy("row_id").collect()
    assert [(r.row_id, r.subject_id, r.hours_to_icu, r.hr, r.sbp) for r in rows] == [
        (1, 1, 10.0, None, None), (2, 1, 7.0, 95.0, None)]
    assert {r.split for r in rows} <= {"train", "test"}


def test_cohort_extract_uses_the_list_from_the_notes(spark, sf0001):
    rows = jobs.cohort_extract_from_notes(spark, sf0001).collect()
    noted = {r.hadm_id for r in jobs.extract_notes(spark, sf0001).select("hadm_id").collect()}
    assert [r.hadm_id for r in rows] == sorted(noted)


def test_cohort_extract_from_notes_needs_no_supplied_list(spark, sf0001, tmp_path):
    for name in ("admissions", "icustays", "noteevents", "patients"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    assert jobs.cohort_extract_from_notes(spark, str(tmp_path)).count() > 0


def test_streams_need_no_size_limit(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(ex, "periods_fit_broadcast", lambda stays: False)
    adm, stays, pats, notes = jobs._tables(spark, sf0001, "admissions", "icustays", "patients", "noteevents")
    notes.repartition(2).write.parquet(f"{tmp_path}/notes")
    rows = streams.note_rows_stream(streams.note_stream(spark, f"{tmp_path}/notes"), adm, stays, pats)
    streams.append_to_table(rows, f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
    want = ex.extract_notes(adm, stays, notes, pats, ex.DOCUMENTED, ordered=False)
    assert sorted(map(str, spark.read.parquet(f"{tmp_path}/out").collect())) == sorted(map(str, want.collect()))


def test_applied_batches_are_skipped(spark):
    path = new_run_folder(spark, "refresh-test")
    assert refresh.refresh_by_batch(spark.range(3), path, "a")
    failing = spark.range(3).withColumn("id", F.raise_error(F.lit("computed again")).cast("long"))
    assert not refresh.refresh_by_batch(failing, path, "a")
    assert refresh.refresh_by_batch(spark.range(2), path, "b")
    assert refresh.read_refreshed(spark, path).count() == 5


def test_merge_after_a_stopped_first_merge(spark):
    path = new_run_folder(spark, "merge-test")
    rows = spark.range(5000).selectExpr("id as row_id", "id * 2 as value")
    with pytest.raises(PySparkException):
        refresh.merge_by_key(rows.withColumn("value", F.raise_error(F.lit("stopped")).cast("long")), path)
    assert refresh.read_merged(spark, path, like=rows).count() == 0
    refresh.merge_by_key(rows, path, key_range=1000)
    refresh.merge_by_key(rows.where("row_id < 5").withColumn("value", F.lit(-1)), path, key_range=1000)
    got = refresh.read_merged(spark, path)
    assert got.count() == 5000 and got.where("value = -1").count() == 5


def test_merge_writes_one_file_per_key_range(spark):
    """However many tasks read the batch, and however often ranges are merged again."""
    path = new_run_folder(spark, "merge-files")
    rows = spark.range(0, 8000, 1, 8).selectExpr("(id * 7) % 8000 as row_id", "id as value")
    for _ in range(2):
        refresh.merge_by_key(rows.union(rows), path, key_range=1000)
        stored = refresh.read_merged(spark, path)
        assert len(stored.inputFiles()) == 8
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))


def _nearest_controls(spark, folder):
    """The match of each case by comparing it with every control."""
    adm, stays, pats = jobs._tables(spark, folder, "admissions", "icustays", "patients")
    gender = {r.subject_id: (r.gender or "").strip().upper() for r in pats.collect()}
    flags = {r.hadm_id: r.include_adm for r in jobs.flag_index_admission(spark, folder).collect()}
    ages = {r.hadm_id: r.admission_age for r in jobs.admission_age(spark, folder).collect()}
    stayed = {r.hadm_id for r in stays.collect()}
    cases = {r.hadm_id for r in jobs.eligibility_audit(spark, folder).where("eligible").collect()}
    rows = [r for r in adm.collect() if r.has_chartevents_data == 1 and flags[r.hadm_id] and ages.get(r.hadm_id, 0) >= 15]
    want = set()
    for case in (r for r in rows if r.hadm_id in cases):
        near = [(round(abs(ages[r.hadm_id] - ages[case.hadm_id]), 2), r.hadm_id) for r in rows
                if r.hadm_id not in stayed and r.subject_id != case.subject_id
                and r.admission_type == case.admission_type and gender[r.subject_id] == gender[case.subject_id] != ""]
        gap, control = min(near, default=(None, None))
        want.add((case.hadm_id, control, gap))
    return want


def test_matched_controls_are_the_nearest(spark, sf001):
    rows = jobs.match_non_icu_controls(spark, sf001).collect()
    assert len(rows) == len({r.hadm_id for r in rows}) > 100
    assert {tuple(r) for r in rows} == _nearest_controls(spark, sf001)


def test_own_admissions_are_never_controls(spark):
    """All but one control near in age belong to the case's own patient."""
    day = timedelta(days=40)
    adms = [admission(i, 1, T + i * day) for i in range(6)] + [admission(50, 2, T + 90 * day), admission(51, 3, T)]
    stays = [stay(1, 3, T + 3 * day + hours(1))]
    table = Tables(spark, [patient(1), patient(2), patient(3, gender="F")], adms, stays)
    rows = studies.match_non_icu_controls(table.admissions, table.icustays, table.patients).collect()
    assert [(r.hadm_id, r.control_hadm_id) for r in rows] == [(3, 50)]
