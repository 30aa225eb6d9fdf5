"""Approximate statistics stay within their stated error against exact brute force."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

from wardflow import jobs


def _rank_ok(sorted_values, value, q, n):
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = q * n
    return any(abs(i - target) <= 0.01 * n + 1 for i in (lo, hi - 1)) or lo <= target <= hi


def test_variable_quantiles(spark, sf001):
    exact = defaultdict(list)
    for r in jobs.measurements_long(spark, sf001).collect():
        exact[r.variable].append(r.value)
    got = jobs.variable_quantiles_approx(spark, sf001).collect()
    assert {r.variable for r in got} == set(exact)
    for r in got:
        values = sorted(exact[r.variable])
        assert r.n == len(values)
        for q, v in ((0.05, r.p05), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert _rank_ok(values, v, q, len(values)), (r.variable, q, v)


def test_median_age_by_type(spark, sf001):
    ages = defaultdict(list)
    from wardflow.plans.reports import admission_ages_by_type
    from wardflow.sources.tables import read_named
    adm, pats = read_named(spark, sf001, "admissions", "patients")
    for r in admission_ages_by_type(adm, pats).collect():
        ages[r.admission_type].append(r.admission_age)
    for r in jobs.median_age_by_admission_type_approx(spark, sf001).collect():
        values = sorted(ages[r.admission_type])
        assert r.admissions == len(values)
        for q, v in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            assert _rank_ok(values, v, q, len(values))


def test_distinct_admissions_per_item(spark, sf001):
    (events,) = [jobs.read_chartevents(spark, sf001)]
    rows, adms = Counter(), defaultdict(set)
    for r in events.select("itemid", "hadm_id").collect():
        rows[r.itemid] += 1
        adms[r.itemid].add(r.hadm_id)
    for r in jobs.distinct_admissions_per_item_approx(spark, sf001).collect():
        assert r.rows == rows[r.itemid]
        exact = len(adms[r.itemid])
        assert abs(r.admissions - exact) <= 0.05 * exact


def test_frequent_items(spark, sf001):
    counts = Counter(r.itemid for r in
                     jobs.read_chartevents(spark, sf001).select("itemid").collect())
    n = sum(counts.values())
    got = {r.itemid: r.est_rows for r in jobs.frequent_items_approx(spark, sf001).collect()}
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= 0.001 * n
