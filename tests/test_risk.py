"""Hourly examples of ICU risk and the early warning score.  All hand-written rows are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from builders import T, Tables, admission, event, hours, patient, stay
from pyspark.sql import functions as F

from wardflow import jobs
from wardflow.functions import dictionary as d
from wardflow.operators.carrying import carry_latest, timed
from wardflow.operators.filters import item_allowlist, valid_chart_events
from wardflow.operators.measurements import apply_valid_ranges, widen_sparse
from wardflow.plans import risk, studies

HOUR = timedelta(hours=1)


def stored(row, delay):
    """An event recorded ``delay`` hours after it was charted."""
    return row | {"storetime": None if delay is None else row["charttime"] + hours(delay)}


def ward(spark):
    # Admission 10 enters the ICU after 30 hours; 20 is discharged after five days without a stay.
    return Tables(
        spark, [patient(1), patient(5)], [admission(10, 1), admission(20, 5)], [stay(1, 10, T + hours(30))],
        [event(1, 10, T, valuenum=70.0),                                   # known at once: hour 0
         stored(event(2, 10, T + hours(1), valuenum=135.0), 4.5),          # known after 5.5 hours: hour 6
         event(3, 10, T + hours(3), valuenum=88.0),                        # later charted, earlier known
         event(3, 10, T + hours(3), valuenum=88.0),                        # a repeated delivery
         event(4, 10, T + hours(3), valuenum=99.0),                        # same time, larger
         stored(event(5, 10, T + hours(8)), None),                         # never recorded
         event(6, 10, T + hours(9), error=1),
         event(7, 10, T + hours(29.5)),                                    # first known at ICU entry
         event(8, 10, T - hours(1)),                                       # before admission
         event(9, 20, T + hours(200 / 60), valuenum=-3.0),                 # rejected, yet its hour counts
         event(10, 20, T + hours(50), valuenum=140.0)])


def examples(spark, tables):
    return risk.hourly_risk(tables.admissions, tables.icustays, tables.chartevents, tables.patients)


def test_examples_hold_what_was_known(spark):
    rows = examples(spark, ward(spark)).orderBy("hadm_id", "hour").collect()
    assert [(r.hadm_id, r.hour, r.hr, r.enters_icu_24h, r.split) for r in rows] == [
        (10, 0, 70.0, False, "train"), (10, 3, 99.0, False, "train"), (10, 6, 99.0, True, "train"),
        (20, 4, None, False, "test"), (20, 50, 140.0, False, "test")]


def test_lead_times_and_false_alarms(spark):
    rows = {r.threshold: r for r in risk.early_warning_lead_times(examples(spark, ward(spark))).collect()}
    assert sorted(rows) == list(range(1, 16))
    assert tuple(rows[1]) == (1, 1, 1, 1, 1, 27.0)
    assert tuple(rows[3]) == (3, 1, 0, 1, 1, None)
    assert tuple(rows[4]) == (4, 1, 0, 1, 0, None)


def test_no_admissions_still_give_every_threshold(spark):
    rows = risk.early_warning_lead_times(examples(spark, Tables(spark, [], [], []))).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 0, None)] * 15


@pytest.mark.parametrize("vital, values", [
    ("resp", {8.0: 3, 8.1: 1, 11.0: 1, 20.0: 0, 24.0: 2, 24.5: 3}),
    ("spo2", {91.0: 3, 93.0: 2, 95.0: 1, 95.5: 0}),
    ("temp", {35.04: 3, 35.06: 1, 36.0: 1, 38.0: 0, 38.1: 1, 39.04: 1, 39.1: 2}),
    ("sbp", {90.0: 3, 100.0: 2, 110.0: 1, 219.0: 0, 220.0: 3}),
    ("hr", {40.0: 3, 50.0: 1, 90.0: 0, 110.0: 1, 130.0: 2, 131.0: 3, math.nan: 3, None: 0})])
def test_points(spark, vital, values):
    rows = spark.createDataFrame([(v, p) for v, p in values.items()], f"{vital} double, points int")
    others = [F.lit(None).cast("double").alias(n) for n in risk.EARLY_WARNING_POINTS if n != vital]
    scored = rows.select("*", *others).select("points", risk.early_warning_score().alias("score")).collect()
    assert all(r.score == r.points for r in scored), scored


def plain_examples(spark, data_dir):
    """The examples by walking through each admission's events for every hour."""
    adm, stays, events, pats = jobs._tables(spark, data_dir, "admissions", "icustays", "chartevents", "patients")
    kept = item_allowlist(valid_chart_events(events))
    wide = widen_sparse(apply_valid_ranges(kept), ["hadm_id", "charttime", "storetime"]).distinct().collect()
    of_admission = defaultdict(list)
    for row in wide:
        if row.charttime and row.storetime:
            of_admission[row.hadm_id].append(row)
    found = {}
    for a in studies.admissions_at_risk(adm, stays, pats).collect():
        rows = [(-((a.admittime - max(r.charttime, r.storetime)) // HOUR), r)
                for r in of_admission[a.hadm_id] if r.charttime >= a.admittime]
        latest = {}
        pending = sorted(rows, key=lambda r: r[0])
        for place, (hour, row) in enumerate(pending):
            for name in d.VARIABLE_NAMES:
                if row[name] is not None:
                    latest[name] = max(latest.get(name, (row.charttime, row[name])), (row.charttime, row[name]))
            t = a.admittime + hour * HOUR
            last_of_hour = place + 1 == len(pending) or pending[place + 1][0] > hour
            if last_of_hour and t < (a.first_intime or a.dischtime):
                soon = a.first_intime is not None and a.first_intime - t <= timedelta(hours=24)
                found[a.hadm_id, hour] = (a.subject_id, soon, *(latest.get(n, (None, None))[1] for n in d.VARIABLE_NAMES))
    return found


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_examples_match_a_walk(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = jobs.icu_risk_examples(spark, data_dir).collect()
    got = {(r.hadm_id, r.hour): (r.subject_id, r.enters_icu_24h, *(r[n] for n in d.VARIABLE_NAMES)) for r in rows}
    want = plain_examples(spark, data_dir)
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, nan_ok=True), key
    assert all(r.split == ("test" if r.subject_id % 5 == 0 else "train") for r in rows)


def test_a_long_admission_is_carried_by_several_tasks(spark):
    """All rows are of one admission; values reach across its blocks."""
    rows = spark.range(4_000).select(
        F.lit(1).alias("hadm_id"), F.col("id").alias("hour"),
        timed(F.when(F.col("id") % 1_500 == 7, F.col("id").cast("double")), "id").alias("hr"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        carried = carry_latest(rows, "hour", F.floor(F.col("hour") / 100), names=["hr"])
        got = carried.select("hour", "hr", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset(coalesce)
    assert {r.hour: r.hr for r in got} == {
        h: None if h < 7 else float((h - 7) // 1_500 * 1_500 + 7) for h in range(4_000)}
    assert len({r.task for r in got}) > 4
