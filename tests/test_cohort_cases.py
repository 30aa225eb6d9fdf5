"""Hand-built cohort cases: listing multiplicity, missing rows and uncapped ages."""

from __future__ import annotations

from datetime import datetime

from builders import T, Tables, admission, patient

from wardflow.plans import extracts as ex


def test_cohort_cases(spark):
    pats = [patient(1, datetime(2100, 1, 1)), patient(2, datetime(2100, 1, 1)),
            patient(3, datetime(2140, 1, 1)), patient(4, datetime(1850, 1, 1))]
    adms = [admission(10, 1), admission(20, 2), admission(30, 3), admission(40, 4),
            admission(50, 1), admission(60, 99)]
    t = Tables(spark, pats, adms, [], cohort=[10, 20, 20, 30, 40, 70, 60])
    rows = ex.extract_cohort(t.admissions, t.cohort, t.patients).collect()
    assert [r.hadm_id for r in rows] == [10, 20, 20, 30, 40]
    ages = {r.hadm_id: r.admission_age for r in rows}
    assert ages[10] == 50.0 and ages[30] == 10.0 and ages[40] == 300.0
    assert rows[1] == rows[2]
    assert list(rows[0].asDict()) == list(ex.COHORT_COLUMNS)
