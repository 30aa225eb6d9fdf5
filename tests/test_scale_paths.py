"""The skew-safe join path, and results that do not depend on partitioning."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from wardflow.operators import joins
from wardflow.plans import extracts as ex
from wardflow.sources.tables import read_named


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_dealt_out_join_equals_broadcast_join(spark, sf001):
    adm, stays, events = read_named(spark, sf001, "admissions", "icustays", "chartevents")
    periods = joins.join_later_stays(adm, stays).select("hadm_id", "admittime", "intime")
    ev = events.select("hadm_id", "row_id", "charttime")
    broadcast = joins.period_join(periods, ev, broadcast=True)
    dealt = joins.period_join(periods, ev, broadcast=False, salts=5)
    assert _bag(dealt.select(*broadcast.columns)) == _bag(broadcast)
    assert _plan(dealt).count("Scan parquet") == 3  # the events, the admissions and the stays


def test_as_written_extract_reads_events_once(spark, sf001, monkeypatch):
    adm, stays, notes, pats = read_named(spark, sf001, "admissions", "icustays", "noteevents", "patients")
    written = []
    monkeypatch.setattr(ex, "write_snapshot", lambda df, path: (written.append(_plan(df)), df.write.parquet(path)))
    plan = _plan(ex.extract_notes(adm, stays, notes, pats))
    assert len(written) == 1 and written[0].count("noteevents.parquet") == 1
    assert "noteevents.parquet" not in plan


def test_extract_ignores_partitioning(spark, sf001):
    adm, stays, events, pats = read_named(spark, sf001, "admissions", "icustays",
                                          "chartevents", "patients")
    base = ex.extract_measurements(adm, stays, events, pats, ordered=False)
    shuffled = ex.extract_measurements(adm.repartition(5), stays.repartition(3),
                                       events.repartition(11, "row_id"), pats.repartition(2),
                                       ordered=False)
    assert _bag(base) == _bag(shuffled)


def test_plans_avoid_python_and_cartesian_products(spark, sf001):
    adm, stays, events, pats = read_named(spark, sf001, "admissions", "icustays",
                                          "chartevents", "patients")
    for mode in ex.MODES:
        plan = ex.extract_measurements(adm, stays, events, pats, mode=mode) \
            ._jdf.queryExecution().executedPlan().toString()
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                       "ArrowEvalPython"):
            assert banned not in plan, (mode, banned)


def test_allowlist_reaches_the_scan(spark, sf001):
    (events,) = read_named(spark, sf001, "chartevents")
    plan = ex.measurement_events(events)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "itemid" in plan.split("PushedFilters")[1][:2000]
    assert "ReadSchema: struct<hadm_id:bigint,itemid:int,charttime:timestamp_ntz," in plan \
        or "ReadSchema: struct<hadm_id:bigint,itemid:int" in plan
    assert F is not None


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from wardflow import jobs
    before = spark.conf.get("spark.sql.session.timeZone")
    baseline = {n: _bag(getattr(jobs, n)(spark, sf001))
                for n in ("admission_age", "readmission_gap", "elapsed_days",
                          "hourly_variable_means", "icu_stays_per_admission")}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for name, want in baseline.items():
            assert _bag(getattr(jobs, name)(spark, sf001)) == want, name
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_dst_day_is_measured_in_wall_clock(spark):
    from wardflow.functions.timecalc import micros_between
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT timestamp_ntz'2024-03-10 00:00:00' AS a, "
                       "timestamp_ntz'2024-03-10 02:30:00' AS b")
        assert df.select(micros_between("a", "b")).first()[0] == 9_000_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _between_window_and_exchange(df) -> list[str]:
    """Plan lines from the top window down to the first exchange below it."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    top = next(i for i, line in enumerate(lines) if "Window [" in line)
    below = lines[top + 1:]
    end = next(i for i, line in enumerate(below) if "Exchange" in line)
    return below[:end + 1]


def test_hourly_grids_are_generated_after_their_exchange(spark, sf001):
    from wardflow.plans import features, models

    adm, stays, events, pats = read_named(spark, sf001, "admissions", "icustays",
                                          "chartevents", "patients")
    rows = ex.measurement_rows(adm, stays, events, pats, mode=ex.DOCUMENTED)
    periods = ex.eligible_periods(adm, stays, pats)
    for grid in (features.forward_filled_hourly_grid(rows), models.hourly_state(rows, periods)):
        segment = _between_window_and_exchange(grid)
        assert any("Generate explode" in line and "sequence(" in line for line in segment)
        # The exchange feeding the window has a fixed partition count, so adaptive
        # coalescing cannot shrink it to the few bytes shuffled before the grid grows.
        assert "REPARTITION_BY_NUM" in segment[-1]


def test_tasks_compare_few_rows_of_a_large_table(spark, monkeypatch):
    """Rows are dealt out by event id, to more tasks for more rows, before any task keeps them."""
    from wardflow.operators import dedupe

    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 100)
    events = spark.range(2000).selectExpr("id % 1000 as row_id", "cast(id % 1000 as string) as value")
    unique = dedupe.dedupe_chartevents(events)
    lines = unique._jdf.queryExecution().executedPlan().toString().split("\n")
    last_aggregate = max(i for i, line in enumerate(lines) if "HashAggregate" in line)
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert len(exchanges) == 1 and exchanges[0] > last_aggregate
    assert "hashpartitioning(row_id" in lines[exchanges[0]] and ", 20)" in lines[exchanges[0]]
    assert sorted(r.row_id for r in unique.collect()) == list(range(1000))
