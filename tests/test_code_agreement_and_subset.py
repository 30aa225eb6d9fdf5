"""Agreement of item codes against a plain computation, and copies of a cohort's source tables."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from statistics import median

import pytest

from builders import T, event, frame
from wardflow import jobs
from wardflow.plans.code_agreement import item_code_agreement
from wardflow.plans.subset import copy_cohort_tables
from wardflow.sources import schemas
from wardflow.sources.snapshots import new_run_folder


def plainly(spark, data_dir):
    """The report computed value by value from the single-event operators."""
    events = jobs.dedupe_chartevents(spark, data_dir).where("error is null or error <> 1")
    items = {r.row_id: r.itemid for r in events.select("row_id", "itemid").collect()}
    values = defaultdict(lambda: defaultdict(list))
    for row in jobs.widen_sparse(spark, data_dir).distinct().collect():
        for name, value in row.asDict().items():
            if name not in ("row_id", "var_id") and value is not None and row.row_id in items:
                values[name][items[row.row_id]].append(value)
    result = {}
    for name, by_item in values.items():
        for item, own in by_item.items():
            others = sorted(v for i, vs in by_item.items() if i != item for v in vs)
            if others:
                own = sorted(own)
                distance = max(abs(bisect_right(own, x) / len(own) - bisect_right(others, x) / len(others))
                               for x in {*own, *others})
                result[item] = (name, len(own), len(others), median(own), median(others), distance)
    return result


def test_agreement_matches_plain_computation(spark, sf0001):
    got = {r.itemid: tuple(r)[1:] for r in jobs.item_code_agreement(spark, sf0001).collect()}
    want = plainly(spark, sf0001)
    assert got.keys() == want.keys() and len(got) > 20
    for item, row in want.items():
        assert got[item][:3] == row[:3] and got[item][3:] == pytest.approx(row[3:]), item


def test_agreement_of_few_values(spark):
    rows = [event(1, 1, T, 211, 80.0), event(1, 1, T, 211, 80.0), event(2, 1, T, 211, 90.0),
            event(3, 1, T, 220045, 200.0), event(4, 1, T, 220045, 80.0, error=1), event(5, 1, T, 211, 999.0),
            event(6, 1, T, 227443, 20.0), event(7, 1, T, 211, None), event(8, 1, T, 1, 5.0)]
    got = item_code_agreement(frame(spark, schemas.CHARTEVENTS, rows))
    assert sorted(map(tuple, got.collect())) == [(211, "hr", 2, 1, 85.0, 200.0, 1.0), (220045, "hr", 1, 2, 200.0, 85.0, 1.0)]
    assert item_code_agreement(frame(spark, schemas.CHARTEVENTS, [])).count() == 0


def test_copies_give_the_same_cohort_extract_and_copy_to_themselves(spark, sf0001):
    first, second = new_run_folder(spark, "cohort"), new_run_folder(spark, "cohort")
    counts = {r.table_name: r for r in copy_cohort_tables(spark, sf0001, first).collect()}
    assert len(counts) == 6 and 0 < counts["admissions"].kept_rows < counts["admissions"].source_rows
    again = copy_cohort_tables(spark, first, second).collect()
    assert all(r.source_rows == r.kept_rows == counts[r.table_name].kept_rows for r in again)
    with pytest.raises(ValueError):
        copy_cohort_tables(spark, first, first)

    def bag(build, data_dir):
        return Counter(map(tuple, build(spark, data_dir).collect()))

    assert bag(jobs.build_cohort, first) == bag(jobs.build_cohort, sf0001)
    people = {r.subject_id for r in spark.read.parquet(f"{first}/patients.parquet").collect()}
    theirs = {r.hadm_id for r in spark.read.parquet(f"{sf0001}/admissions.parquet").collect() if r.subject_id in people}
    for build in (jobs.build_measurements, jobs.build_notes):
        want = Counter({row: n for row, n in bag(build, sf0001).items() if row[0] in theirs})
        assert bag(build, first) == want
