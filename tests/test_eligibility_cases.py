"""Hand-built eligibility cases: row counts per admission in both readings."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from builders import T, Tables, admission, event, hours, note, patient, stay

from wardflow.plans import extracts as ex

DAY = timedelta(days=1)


def counts(tables: Tables, mode: str) -> Counter:
    df = ex.extract_measurements(tables.admissions, tables.icustays, tables.chartevents,
                                 tables.patients, mode=mode, ordered=False)
    return Counter(r.hadm_id for r in df.collect())


def single(spark, events, stays=None, pat=None, adm=None):
    return Tables(spark, [pat or patient()], [adm or admission(1)],
                  stays or [stay(1, 1, T + hours(10))], events)


def three_admissions(spark, b_offset, c_offset, b_events=1, a_events=1, c_events=1):
    adms = [admission(1), admission(2, admittime=T + b_offset),
            admission(3, admittime=T + c_offset)]
    stays = [stay(1, 1, T + hours(10)), stay(2, 2, T + b_offset + hours(10)),
             stay(3, 3, T + c_offset + hours(10))]
    events, rid = [], 0
    for hadm, start, n in ((1, T, a_events), (2, T + b_offset, b_events),
                           (3, T + c_offset, c_events)):
        for i in range(n):
            rid += 1
            events.append(event(rid, hadm, start + hours(1 + i)))
    return Tables(spark, [patient()], adms, stays, events)


def test_period_ends_are_inclusive(spark):
    ev = [event(1, 1, T - timedelta(seconds=1)), event(2, 1, T), event(3, 1, T + hours(10)),
          event(4, 1, T + hours(10) + timedelta(seconds=1))]
    t = single(spark, ev)
    assert counts(t, "as_written") == {1: 2}
    assert counts(t, "documented") == {1: 2}


def test_stay_at_admission_time_is_not_later(spark):
    t = single(spark, [event(1, 1, T)], stays=[stay(1, 1, T)])
    assert counts(t, "as_written") == {} and counts(t, "documented") == {}


def test_uncharted_admission_is_dropped(spark):
    t = single(spark, [event(1, 1, T + hours(1))], adm=admission(1, charted=0))
    assert counts(t, "as_written") == {} and counts(t, "documented") == {}


def test_error_flags(spark):
    ev = [event(i, 1, T + hours(1), error=e) for i, e in enumerate([None, 0, 1, 2])]
    t = single(spark, ev)
    assert counts(t, "as_written") == {1: 3}
    notes = [note(i, 1, T + hours(1), iserror=e) for i, e in enumerate([None, 0, 1, 2])]
    n = Tables(spark, [patient()], [admission(1)], [stay(1, 1, T + hours(10))], [], notes)
    for mode in ex.MODES:
        got = ex.extract_notes(n.admissions, n.icustays, n.noteevents, n.patients, mode=mode)
        assert got.count() == 1


def test_readmission_keeps_one_row_as_written(spark):
    t = three_admissions(spark, 60 * DAY, 400 * DAY, b_events=3, a_events=3, c_events=0)
    assert counts(t, "as_written") == {1: 3, 2: 1}
    assert counts(t, "documented") == {1: 3, 2: 3}


def test_gap_runs_from_previous_admission(spark):
    t = three_admissions(spark, 20 * DAY, 40 * DAY)
    assert counts(t, "as_written") == {1: 1}
    assert counts(t, "documented") == {1: 1}


def test_admission_without_events_is_invisible_as_written(spark):
    t = three_admissions(spark, 20 * DAY, 40 * DAY, b_events=0)
    assert counts(t, "as_written") == {1: 1, 3: 1}
    assert counts(t, "documented") == {1: 1}


def test_first_admission_without_events(spark):
    t = three_admissions(spark, 10 * DAY, 400 * DAY, a_events=0, b_events=3, c_events=0)
    assert counts(t, "as_written") == {2: 3}
    assert counts(t, "documented") == {}


@pytest.mark.parametrize("seconds,kept", [(2_591_568, True), (2_591_567, False)])
def test_thirty_day_rule_rounds_first(spark, seconds, kept):
    t = three_admissions(spark, timedelta(seconds=seconds), 4000 * DAY, c_events=0)
    for mode in ex.MODES:
        assert counts(t, mode) == ({1: 1, 2: 1} if kept else {1: 1})


def test_only_first_stay(spark):
    stays = [stay(1, 1, T + hours(10)), stay(2, 1, T + hours(50))]
    ev = [event(1, 1, T + hours(1)), event(2, 1, T + hours(20))]
    t = single(spark, ev, stays=stays)
    assert counts(t, "as_written") == {1: 1} and counts(t, "documented") == {1: 1}
    t = single(spark, [event(2, 1, T + hours(20))], stays=stays)
    assert counts(t, "as_written") == {1: 1}
    assert counts(t, "documented") == {}


def test_tied_first_stays_repeat_events(spark):
    stays = [stay(1, 1, T + hours(10)), stay(2, 1, T + hours(10))]
    t = single(spark, [event(1, 1, T + hours(1))], stays=stays)
    assert counts(t, "as_written") == {1: 2} and counts(t, "documented") == {1: 2}


@pytest.mark.parametrize("dob,kept", [(datetime(2135, 1, 3, 4, 42, 32), True),
                                      (datetime(2135, 1, 3, 4, 42, 33), False)])
def test_age_threshold_rounds_first(spark, dob, kept):
    t = single(spark, [event(1, 1, T + hours(1))], pat=patient(dob=dob))
    for mode in ex.MODES:
        assert counts(t, mode) == ({1: 1} if kept else {})


def test_child_admission_still_counts_as_previous(spark):
    t = three_admissions(spark, 20 * DAY, 4000 * DAY, c_events=0)
    t.patients = Tables(spark, [patient(dob=datetime(2135, 1, 8))], [], []).patients
    for mode in ex.MODES:
        assert counts(t, mode) == {}


def test_null_charttime_never_matches(spark):
    t = single(spark, [event(1, 1, None)])
    assert counts(t, "as_written") == {} and counts(t, "documented") == {}


def test_simultaneous_events_stay_separate(spark):
    t = single(spark, [event(1, 1, T + hours(1)), event(2, 1, T + hours(1), itemid=51)])
    assert counts(t, "as_written") == {1: 2} and counts(t, "documented") == {1: 2}


def test_deduplicated_extracts_keep_one_row_per_tied_first_stay(spark):
    # Two first stays tie on entry time; event 1 and note 1 are each delivered twice.
    tied = [stay(1, 1, T + hours(10)), stay(2, 1, T + hours(10))]
    t = Tables(spark, [patient()], [admission(1)], tied,
               [event(1, 1, T + hours(2)), event(1, 1, T + hours(2)), event(2, 1, T + hours(3))],
               [note(1, 1, T + hours(2)), note(1, 1, T + hours(2)), note(2, 1, T + hours(4))])
    rows = ex.extract_measurements(t.admissions, t.icustays, t.chartevents, t.patients,
                                   mode=ex.DOCUMENTED, ordered=False, deduplicate=True)
    assert Counter(r.ce_charttime for r in rows.collect()) == {T + hours(2): 2, T + hours(3): 2}
    notes = ex.extract_notes(t.admissions, t.icustays, t.noteevents, t.patients,
                             mode=ex.DOCUMENTED, ordered=False, deduplicate=True)
    assert Counter(r.ne_charttime for r in notes.collect()) == {T + hours(2): 2, T + hours(4): 2}
    plain = ex.extract_measurements(t.admissions, t.icustays, t.chartevents, t.patients,
                                    mode=ex.DOCUMENTED, ordered=False)
    assert plain.count() == 6
