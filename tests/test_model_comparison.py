"""Comparing models of ICU entry on held-out patients.  All patients and notes are made up for the tests."""

from __future__ import annotations

import random

import pytest
from builders import T, Tables, admission, event, hours, note, patient, stay

from wardflow import jobs
from wardflow.plans import model_comparison as comparison
from wardflow.plans import risk
from wardflow.sources.snapshots import read_snapshot, snapshot_path


def ward(spark, copies=1, test_word=None):
    """Every second patient enters the ICU; their heart rate tells a little, their notes nearly all."""
    rng = random.Random(3)
    patients, admissions, stays, events, notes = [], [], [], [], []
    for k in range(1, 121):
        urgent = k % 2 == 0
        patients.append(patient(k))
        admissions.append(admission(k, k))
        if urgent:
            stays.append(stay(k, k, T + hours(20), subject_id=k))
        for h in (1, 5, 9):
            events.append(event(10 * k + h, k, T + hours(h), valuenum=rng.gauss(100 if urgent else 92, 12)))
        word = "pressors" if urgent else "ambulating"
        if test_word and k == 10:
            word = test_word
        notes.append(note(k, k, T + hours(3), text=f"patient {word} {rng.choice(['today', 'overnight'])}"))
        notes.append(note(1000 + k, k, T + hours(15), text="known only after the last example"))
    return Tables(spark, patients, admissions, stays, events * copies, notes * copies)


def scores_of(tables):
    given = tables.admissions, tables.icustays
    return comparison.held_out_scores(risk.icu_risk_examples(*given, tables.chartevents, tables.patients),
                                      comparison.known_notes(*given, tables.noteevents, tables.patients))


def by_example(scores):
    return {(r.hadm_id, r.hour): [r[m] for m in comparison.MODELS] for r in scores.collect()}


def plain_area(rows, name):
    """The share of pairs of a positive and a negative example in the right order."""
    positive = [r[name] for r in rows if r.enters_icu_24h]
    negative = [r[name] for r in rows if not r.enters_icu_24h]
    if positive and negative:
        return sum((p > n) + (p == n) / 2 for p in positive for n in negative) / len(positive) / len(negative)


def test_models_learn_and_areas_match_all_pairs(spark):
    scores = scores_of(ward(spark)).cache()
    rows = scores.collect()
    found = {r.model: r for r in comparison.compare_models(scores).collect()}
    assert sorted(found) == sorted(comparison.MODELS)
    assert len(rows) == 24 * 3 and all(r.subject_id % 5 == 0 for r in rows)
    for name, r in found.items():
        assert (r.examples, r.positives) == (72, 36)
        assert r.auroc == pytest.approx(plain_area(rows, name))
    # Two of three examples of each patient know the telling note.
    assert found["notes"].auroc > 0.8 and found["both"].auroc > 0.8 and found["measurements"].auroc > 0.55


def test_copies_and_held_out_patients_change_no_model(spark):
    plain = by_example(scores_of(ward(spark)))
    repeated = by_example(scores_of(ward(spark, copies=2)))
    changed = by_example(scores_of(ward(spark, test_word="ambulating")))
    for key, values in plain.items():
        assert repeated[key] == pytest.approx(values, rel=1e-4, abs=1e-4)
        if key[0] != 10:
            assert changed[key] == pytest.approx(values, rel=1e-4, abs=1e-4)
    assert changed[10, 5][1] < plain[10, 5][1]


def test_one_label_gives_equal_scores(spark):
    tables = ward(spark)
    tables.icustays = tables.icustays.where("subject_id % 5 = 0")
    found = {r.model: r.auroc for r in comparison.compare_models(scores_of(tables)).collect()}
    assert [found[m] for m in ("measurements", "notes", "both")] == [0.5] * 3


def test_no_admissions(spark):
    rows = comparison.compare_models(scores_of(Tables(spark, [], [], []))).collect()
    assert [tuple(r) for r in rows] == [(m, 0, 0, None) for m in comparison.MODELS]


def test_job_stores_every_held_out_score(spark, sf0001):
    found = {r.model: r for r in jobs.icu_model_comparison(spark, sf0001).collect()}
    stored = read_snapshot(spark, snapshot_path(spark, jobs.MODEL_SCORES_SNAPSHOT)).collect()
    examples = jobs.icu_risk_examples(spark, sf0001).where("split = 'test'").collect()
    assert {(r.hadm_id, r.hour) for r in stored} == {(r.hadm_id, r.hour) for r in examples}
    for name, r in found.items():
        assert r.examples == len(stored) == len(examples)
        assert r.auroc == (None if plain_area(stored, name) is None else pytest.approx(plain_area(stored, name)))
