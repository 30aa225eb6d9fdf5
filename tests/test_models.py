"""Models of imminent ICU admission: examples, labels, splits and held-out accuracy."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from builders import T, Tables, admission, event, hours, note, patient, stay
from wardflow import jobs
from wardflow.functions import dictionary as d
from wardflow.functions.timecalc import hours_between, whole_hours
from wardflow.operators.dedupe import drop_copies
from wardflow.operators.joins import period_join
from wardflow.operators.measurements import classify_by_lookup
from wardflow.plans import extracts as ex
from wardflow.plans import models


def _note_tables(spark):
    # Admission 10: ICU entry 30 hours after admission; admission 20 enters at hour 5.
    return Tables(
        spark,
        patients=[patient(1), patient(2)],
        admissions=[admission(10, 1), admission(20, 2)],
        icustays=[stay(100, 10, T + hours(30), 1), stay(200, 20, T + hours(5), 2)],
        noteevents=[
            note(1, 10, T + hours(1), subject_id=1),            # 29 h before entry
            note(2, 10, T + hours(6), subject_id=1),            # exactly 24 h before
            note(2, 10, T + hours(6), subject_id=1),            # a repeated delivery
            note(3, 10, T + hours(30), subject_id=1),           # at entry: in the window
            note(4, 10, T + hours(31), subject_id=1),           # after entry: out
            note(5, 10, None, subject_id=1),                    # no chart time: out
            note(6, 10, T + hours(2), iserror=1, subject_id=1),  # error: out
            note(7, 20, T + hours(4.5), subject_id=2),
        ])


def _note_examples(spark, t):
    periods = ex.eligible_periods(t.admissions, t.icustays, t.patients)
    return models.note_examples(periods, ex.note_events(t.noteevents, keep=("row_id",)))


def test_note_examples_label_window_and_copies(spark):
    got = {r.row_id: r for r in _note_examples(spark, _note_tables(spark)).collect()}
    assert sorted(got) == [1, 2, 3, 7]
    assert got[1].hours_to_icu == pytest.approx(29.0) and got[1].label == 0.0
    assert got[2].hours_to_icu == pytest.approx(24.0) and got[2].label == 1.0
    assert got[3].hours_to_icu == 0.0 and got[3].label == 1.0
    assert got[7].hours_to_icu == pytest.approx(0.5) and got[7].label == 1.0
    assert got[1].split == got[2].split == got[3].split


def test_split_keeps_each_admission_on_one_side(spark):
    ids = spark.range(0, 20_000).withColumnRenamed("id", "hadm_id")
    split = ids.select("hadm_id", models.admission_split().alias("split"))
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts[models.TRAIN] + counts[models.TEST] == 20_000
    assert abs(counts[models.TRAIN] / 20_000 - models.TRAIN_SHARE) < 0.02
    again = ids.select("hadm_id", models.admission_split().alias("again"))
    assert split.join(again, "hadm_id").where(F.col("split") != F.col("again")).count() == 0


# Made-up ward vocabulary for the tests: words that come with imminent ICU entry, words
# that come with a calm course, and filler shared by both.
URGENT = ["hypotensive", "pressors", "intubation", "desaturating", "lactate", "rigors"]
CALM = ["ambulating", "tolerating", "stable", "comfortable", "discharge", "afebrile"]
FILLER = ["patient", "plan", "noted", "family", "chest", "iv", "review", "today", "the", "and"]


def _made_up_notes(spark, admissions=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for h in range(admissions):
        for k, urgent in enumerate((True, False)):
            words = [rng.choice(FILLER) for _ in range(rng.randint(20, 60))]
            words += rng.sample(URGENT if urgent else CALM, 3)
            rng.shuffle(words)
            text = " ".join(words) + " [**Name 12**]\n\t"
            to_icu = rng.uniform(0, 24) if urgent else rng.uniform(30, 200)
            rows.append((h * 10 + k, h, T, "Nursing", text, to_icu, 1.0 if urgent else 0.0))
    df = spark.createDataFrame(rows, "row_id long, hadm_id long, charttime timestamp_ntz, "
                                     "category string, text string, hours_to_icu double, "
                                     "label double")
    return df.withColumn("split", models.admission_split())


def test_note_classifier_held_out_accuracy(spark):
    examples = _made_up_notes(spark)
    scored = models.note_classifier(spark, examples)
    assert scored.count() == examples.count()
    assert scored.select("row_id").distinct().count() == examples.count()
    summary = {r.split: r for r in models.held_out_summary(scored).collect()}
    assert summary[models.TEST].examples > 50
    assert summary[models.TEST].accuracy >= 0.95
    probs = [r.probability for r in scored.select("probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_saved_note_model_scores_as_fitted(spark, tmp_path):
    examples = _made_up_notes(spark, admissions=60, seed=3)
    path = str(tmp_path / "note-model")
    scored = models.note_classifier(spark, examples, model_path=path)
    loaded = PipelineModel.load(path)
    again = models.score(loaded, models.note_inputs(examples.drop("label", "split")),
                         ["row_id"])
    assert again.columns == ["row_id", "probability", "prediction"]
    fitted = {r.row_id: r.probability for r in scored.collect()}
    reloaded = {r.row_id: r.probability for r in again.collect()}
    assert fitted.keys() == reloaded.keys()
    assert all(reloaded[k] == pytest.approx(fitted[k]) for k in fitted)


def test_model_without_training_examples_says_so(spark):
    examples = _made_up_notes(spark, admissions=5).withColumn("split", F.lit(models.TEST))
    with pytest.raises(ValueError, match="no training examples"):
        models.note_classifier(spark, examples)


def _measurement_tables(spark):
    return Tables(
        spark,
        patients=[patient(1)],
        admissions=[admission(10, 1)],
        icustays=[stay(100, 10, T + hours(3.5), 1)],
        chartevents=[
            event(1, 10, T + hours(0.2), itemid=211, valuenum=80.0),
            event(2, 10, T + hours(0.7), itemid=211, valuenum=100.0),
            event(2, 10, T + hours(0.7), itemid=211, valuenum=100.0),   # repeated delivery
            event(3, 10, T + hours(2.1), itemid=211, valuenum=120.0),
            event(4, 10, T + hours(1.5), itemid=618, valuenum=20.0),    # respiratory rate
            event(5, 10, T + hours(3.2), itemid=211, valuenum=150.0),   # in the entry hour
        ])


def _kept_rows(t):
    periods = ex.eligible_periods(t.admissions, t.icustays, t.patients)
    kept = period_join(periods, ex.measurement_events(t.chartevents, keep=("row_id",)))
    rows = drop_copies(kept.select("row_id", "hadm_id", "admittime", "charttime", "itemid",
                                    "valuenum"))
    return rows, periods


def test_hourly_state_carries_values_and_sees_no_future(spark):
    rows, periods = _kept_rows(_measurement_tables(spark))
    got = {r.hour: r for r in models.structured_examples(rows, periods).collect()}
    assert sorted(got) == [0, 1, 2]                    # hour 3 ends after ICU entry
    assert got[0].hr == pytest.approx(90.0)            # copies do not weigh twice
    assert got[0].resp is None
    assert got[1].hr == pytest.approx(90.0) and got[1].resp == pytest.approx(20.0)
    assert got[2].hr == pytest.approx(120.0) and got[2].resp == pytest.approx(20.0)
    assert [got[h].hours_to_icu for h in (0, 1, 2)] == pytest.approx([2.5, 1.5, 0.5])
    assert all(got[h].label == 1.0 for h in got)


def _brute_force_state(rows_pd: pd.DataFrame, periods_pd: pd.DataFrame) -> dict:
    """Latest hourly mean per variable at each whole hour, by direct iteration."""
    out = {}
    for p in periods_pd.drop_duplicates().itertuples():
        window = (p.intime - p.admittime) / timedelta(hours=1)
        mine = rows_pd[rows_pd.hadm_id == p.hadm_id]
        for h in range(int(math.floor(window))):
            end = p.admittime + timedelta(hours=h + 1)
            seen = mine[(mine.charttime < end) & mine.variable.notna()]
            state = {}
            for var, grp in seen.groupby("variable"):
                last_hour = grp.hour.max()
                state[var] = grp[grp.hour == last_hour].value.mean()
            out[(p.hadm_id, h)] = (window - (h + 1), state)
    return out


def test_hourly_state_matches_brute_force(spark, sf001):
    adm, stays, events, pats = jobs._tables(spark, sf001, "admissions", "icustays",
                                            "chartevents", "patients")
    periods = ex.eligible_periods(adm, stays, pats)
    kept = period_join(periods, ex.measurement_events(events, keep=("row_id",)))
    rows = drop_copies(kept.select("row_id", "hadm_id", "admittime", "charttime", "itemid",
                                    "valuenum"))
    # Limit the comparison to admissions with short windows so the direct loop stays small.
    short = periods.where(hours_between("admittime", "intime") < 72)
    rows = rows.join(short.select("hadm_id").distinct(), "hadm_id", "left_semi")
    state = models.hourly_state(rows, short).collect()
    timed = rows.withColumn("hour", whole_hours("admittime", "charttime"))
    long = (classify_by_lookup(timed)
            .select("hadm_id", "charttime", "hour", "variable", "value")
            .where(F.col("value").isNotNull()))
    expected = _brute_force_state(long.toPandas(),
                                  short.select("hadm_id", "admittime", "intime").toPandas())
    assert len(state) == len(expected) and len(state) > 0
    for r in state:
        to_icu, vals = expected[(r.hadm_id, r.hour)]
        assert r.hours_to_icu == pytest.approx(to_icu)
        for name in d.VARIABLE_NAMES:
            if name in vals:
                assert r[name] == pytest.approx(vals[name]), (r.hadm_id, r.hour, name)
            else:
                assert r[name] is None, (r.hadm_id, r.hour, name)


def test_structured_model_held_out_accuracy(spark):
    # Made-up hourly states: a fast heart rate and low pressure precede ICU entry.
    rng = random.Random(11)
    rows = []
    for h in range(300):
        urgent = h % 2 == 0
        for hour in range(4):
            hr = rng.gauss(125 if urgent else 80, 8)
            sbp = rng.gauss(85 if urgent else 125, 8)
            rows.append((h, hour, rng.uniform(0, 20) if urgent else rng.uniform(40, 90), hr,
                         sbp if hour > 0 else None))
    base = spark.createDataFrame(rows, "hadm_id long, hour int, hours_to_icu double, "
                                       "hr double, sbp double")
    others = [F.lit(None).cast("double").alias(n) for n in d.VARIABLE_NAMES
              if n not in ("hr", "sbp")]
    examples = base.select("*", *others,
                           models.imminent(F.col("hours_to_icu")).alias("label"),
                           models.admission_split().alias("split"))
    scored = models.structured_model(spark, examples)
    assert scored.count() == examples.count()
    summary = {r.split: r for r in models.held_out_summary(scored).collect()}
    assert summary[models.TEST].accuracy >= 0.95


def test_model_jobs_score_every_example(spark, sf001):
    notes = jobs.icu_admission_note_classifier(spark, sf001)
    adm, stays, nts, pats = jobs._tables(spark, sf001, "admissions", "icustays",
                                         "noteevents", "patients")
    periods = ex.eligible_periods(adm, stays, pats)
    expected = (period_join(periods, ex.note_events(nts, keep=("row_id",)))
                .select("row_id").distinct().count())
    assert notes.count() == expected > 0
    assert set(notes.columns) == {"row_id", "hadm_id", "charttime", "category", "hours_to_icu",
                                  "label", "split", "probability", "prediction"}
    hourly = jobs.icu_admission_structured_model(spark, sf001)
    assert hourly.count() == hourly.select("hadm_id", "hour").distinct().count() > 0
    assert hourly.where(F.col("hours_to_icu") < 0).count() == 0
