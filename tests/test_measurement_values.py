"""Hand-built measurement values: classification, ranges and unit conversion."""

from __future__ import annotations

import re

import pytest
from builders import T, Tables, admission, event, frame, hours, patient, stay

from wardflow import jobs
from wardflow.functions.dictionary import VARIABLE_NAMES, Rule
from wardflow.operators.measurements import apply_valid_ranges
from wardflow.plans import extracts as ex
from wardflow.sources import schemas

CASES = [
    (211, 299.0, "hr", 299.0), (211, 0.0, None, None), (211, 300.0, None, None),
    (211, None, None, None),
    (51, 399.0, "sbp", 399.0), (51, 400.0, None, None),
    (618, 18.0, "resp", 18.0), (618, 70.0, None, None),
    (646, 100.0, "spo2", 100.0), (646, 0.0, None, None), (646, 101.0, None, None),
    (678, 98.6, "temp", (98.6 - 32) / 1.8), (678, 36.6, None, None), (678, 70.0, None, None),
    (678, 120.0, None, None),
    (676, 36.6, "temp", 36.6), (676, 10.0, None, None), (676, 50.0, None, None),
    (676, 98.6, None, None),
    (190, -2.0, "fio2", -2.0), (190, 0.21, "fio2", 0.21), (190, 1.0, "fio2", 1.0),
    (190, 1.5, "fio2", 0.015), (190, 100.0, "fio2", 1.0), (190, 101.0, "fio2", 1.0),
    (190, None, None, None),
    (778, 45.0, "paco2", 0.45), (778, 120.0, "paco2", 1.0),
    (834, 80.0, "sao2", 0.8),
    (74, -2.0, "base_excess", -2.0),
    (807, 400.0, "glucose", 400.0), (807, 0.0, None, None),
    (152, 100.0, None, None),
]


@pytest.fixture(scope="module")
def extracted(spark):
    events = [event(i, 1, T + hours(1), itemid=code, valuenum=v)
              for i, (code, v, _, _) in enumerate(CASES)]
    events.append(event(len(CASES), 1, T + hours(1), itemid=1529, valuenum=100.0))
    t = Tables(spark, [patient()], [admission(1)], [stay(1, 1, T + hours(10))], events)
    rows = {}
    for mode in ex.MODES:
        df = ex.extract_measurements(t.admissions, t.icustays, t.chartevents, t.patients,
                                     mode=mode, ordered=False)
        rows[mode] = [r.asDict() for r in df.collect()]
    return rows


def test_every_allowlisted_event_gives_a_row(extracted):
    # Code 1529 is classified as glucose but not allowlisted, so it has no row.
    for rows in extracted.values():
        assert len(rows) == len(CASES)


def test_at_most_one_variable_per_row(extracted):
    for rows in extracted.values():
        for r in rows:
            assert sum(r[n] is not None for n in VARIABLE_NAMES) <= 1


@pytest.mark.parametrize("mode", ex.MODES)
def test_values(extracted, mode):
    got = sorted((tuple((n, r[n]) for n in VARIABLE_NAMES if r[n] is not None)
                  for r in extracted[mode]), key=repr)
    want = sorted((((col, pytest.approx(val, rel=1e-12)),) if col else ()
                   for _, _, col, val in CASES), key=repr)
    assert len(got) == len(want)
    empties = [g for g in got if not g]
    assert len(empties) == sum(1 for c in CASES if c[2] is None)
    filled = {}
    for g in got:
        if g:
            filled.setdefault(g[0][0], []).append(g[0][1])
    for _, _, col, val in CASES:
        if col:
            assert any(v == pytest.approx(val, rel=1e-12) for v in filled[col]), (col, val)


def test_fahrenheit_conversion_is_not_rounded(extracted):
    temps = [r["temp"] for r in extracted["documented"] if r["temp"] is not None]
    assert 36.99999999999999 in temps


def test_widened_rows_of_a_stored_table(spark, tmp_path):
    """Accepted, rejected, missing and unlisted values; each row fills one column at most."""
    rows = [event(1, 10, T, itemid=211, valuenum=80.0), event(2, 10, T, itemid=211, valuenum=0.0),
            event(3, 10, T, itemid=211, valuenum=None), event(4, 10, T, itemid=999_999, valuenum=5.0),
            event(5, 10, T, itemid=678, valuenum=98.6)]
    frame(spark, schemas.TABLE_SCHEMAS["chartevents"], rows).write.parquet(f"file://{tmp_path}/chartevents.parquet")
    wide = jobs.widen_sparse(spark, f"file://{tmp_path}")
    variables = [name for name in wide.columns if name not in ("row_id", "var_id")]
    filled = {r.row_id: {name: round(r[name], 6) for name in variables if r[name] is not None} for r in wide.collect()}
    assert len(variables) == 32
    assert filled == {1: {"hr": 80.0}, 2: {}, 3: {}, 4: {}, 5: {"temp": 37.0}}


def test_widened_rows_are_compiled(spark, tmp_path, capsys):
    """The JVM interprets methods of over 8,000 bytes, which takes several times as long."""
    rows = [event(1, 10, T, itemid=211, valuenum=80.0)]
    frame(spark, schemas.TABLE_SCHEMAS["chartevents"], rows).write.parquet(f"file://{tmp_path}/chartevents.parquet")
    jobs.widen_sparse(spark, f"file://{tmp_path}").explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000


def test_first_rule_that_accepts_a_value_decides(spark):
    """Codes may be listed by several rules, with and without a range; missing codes match none."""
    low, high = Rule(1, "low", (5, 6), 0, 10, checked=True), Rule(4, "high", (5, 7, 8), 20, 30, checked=True)
    some, rest = Rule(2, "some", (6, 7, 7)), Rule(3, "rest", (5, 7))
    events = spark.createDataFrame([(code, v) for code in (5, 6, 7, 8, 9, None) for v in (5.0, 25.0, float("nan"), None)],
                                   "itemid int, valuenum double")

    def ids(*rules):
        return [r.var_id for r in apply_valid_ranges(events, rules).collect()]

    none = [None] * 4
    assert ids(low, some, high, rest) == [1, 4, 3, 3, 1, 2, 2, 2, 2, 2, 2, 2, None, 4, None, None, *none, *none]
    assert ids(low) == [1, None, None, None, 1, None, None, None, *none, *none, *none, *none]
    assert ids(rest) == [3, 3, 3, 3, *none, 3, 3, 3, 3, *none, *none, *none]
