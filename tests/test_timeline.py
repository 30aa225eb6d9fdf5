"""The timeline of an admission against the two extracts, and its order.  All rows are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

from builders import T, Tables, admission, event, hours, note, patient, stay

from wardflow import jobs
from wardflow.plans import timeline


def test_order_copies_and_ties(spark):
    """Copies and tied stays count once; an admission of several days is numbered through."""
    stays = [stay(1, 10, T + hours(60)), stay(2, 10, T + hours(60))]
    events = [event(5, 10, T + hours(1)), event(3, 10, T + hours(1)), event(3, 10, T + hours(1)),
              event(4, 10, T + hours(50), valuenum=90.0), event(6, 10, T + hours(70)),
              event(7, 10, T + hours(2), valuenum=-5.0)]
    notes = [note(2, 10, T + hours(1)), note(2, 10, T + hours(1)), note(1, 10, T + hours(26))]
    ward = Tables(spark, [patient(1)], [admission(10, 1)], stays, events, notes)
    rows = timeline.admission_timeline(ward.admissions, ward.icustays, ward.chartevents, ward.noteevents,
                                       ward.patients).orderBy("position").collect()
    assert [(r.position, r.source, r.row_id, r.hours_since_same) for r in rows] == [
        (1, "measurement", 3, None), (2, "measurement", 5, 0.0), (3, "note", 2, None),
        (4, "note", 1, 25.0), (5, "measurement", 4, 49.0)]
    assert [(r.name, r.value) for r in rows if r.row_id == 4] == [("hr", 90.0)]


def test_entries_are_those_of_the_extracts(spark, sf0001):
    rows = jobs.admission_timeline(spark, sf0001).collect()
    long = jobs.measurements_long(spark, sf0001).distinct().collect()
    notes = jobs.extract_notes_documented(spark, sf0001).select("hadm_id", "text").distinct().collect()
    found = {(r.hadm_id, r.charttime, r.name, r.value) for r in rows if r.source == "measurement"}
    assert found == {(r.hadm_id, r.charttime, r.variable.lower(), r.value) for r in long}
    assert {(r.hadm_id, r.text) for r in rows if r.source == "note"} == {tuple(r) for r in notes}
    by_admission = defaultdict(list)
    for row in rows:
        by_admission[row.hadm_id].append(row)
    for entries in by_admission.values():
        entries.sort(key=lambda r: r.position)
        assert [r.position for r in entries] == list(range(1, len(entries) + 1))
        assert entries == sorted(entries, key=lambda r: (r.charttime, r.source, r.row_id))
        last = {}
        for r in entries:
            before = last.get((r.source, r.name))
            since = (r.charttime - before) / timedelta(hours=1) if before else None
            assert r.hours_since_same == since or abs(r.hours_since_same - since) < 1e-9
            last[r.source, r.name] = r.charttime
