"""Versions of a study: the current one is always complete, and changes are told per admission."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import T, Tables, admission, event, hours, patient, stay
from wardflow.plans.versions import changed_groups, publish_measurements
from wardflow.sources.snapshots import new_run_folder
from wardflow.sources.versions import latest_version, publish_version, read_version


def test_a_stopped_version_leaves_the_former_one_current(spark):
    path = new_run_folder(spark, "versions")
    assert latest_version(spark, path) == 0
    with pytest.raises(ValueError):
        read_version(spark, path)
    assert publish_version(spark.range(3), path) == 1
    failing = spark.range(9).withColumn("x", F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        publish_version(failing, path)
    assert latest_version(spark, path) == 1 and read_version(spark, path).count() == 3
    assert publish_version(spark.range(0), path) == 2
    assert read_version(spark, path).count() == 0 and read_version(spark, path, 1).count() == 3


def test_rows_are_paired_off_one_to_one(spark):
    columns = "hadm_id long, value double, old string"
    before = [(1, 1.0, None), (1, 1.0, None), (1, None, "x"), (2, 5.0, "y"), (3, float("nan"), None)]
    after = [(1, 1.0, None), (1, None, "x"), (1, 2.0, "x"), (1, 2.0, "x"), (3, float("nan"), None), (4, 0.0, None)]
    changes = changed_groups(spark.createDataFrame(before, columns), spark.createDataFrame(after, columns))
    assert sorted(map(tuple, changes.collect())) == [
        (1, 3, 4, 1, 2, "changed"), (2, 1, 0, 1, 0, "left"), (4, 0, 1, 0, 1, "entered")]


def test_late_events_bring_in_and_expel_admissions(spark):
    # The second admission follows within 30 days.  Judged over matched events, it counts as
    # the patient's first until an event of the earlier one arrives.
    later = T + hours(24 * 10)
    tables = Tables(spark, [patient()], [admission(1), admission(2, admittime=later)],
                    [stay(1, 1, T + hours(5)), stay(2, 2, later + hours(5))],
                    [event(1, 2, later + hours(1)), event(2, 1, T + hours(1))])
    path = new_run_folder(spark, "study")

    def publish(events):
        changes = publish_measurements(tables.admissions, tables.icustays, events, tables.patients, path)
        return sorted(map(tuple, changes.collect()))

    assert publish(tables.chartevents.where("row_id = 1")) == [(2, 0, 1, 0, 1, "entered")]
    assert publish(tables.chartevents) == [(1, 0, 1, 0, 1, "entered"), (2, 1, 0, 1, 0, "left")]
    assert publish(tables.chartevents) == []
