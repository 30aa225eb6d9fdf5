"""Small hand-built tables for unit tests; every value here is made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from wardflow.sources import schemas

T = datetime(2150, 1, 1)


def hours(h: float) -> timedelta:
    return timedelta(hours=h)


def frame(spark, schema, rows: list[dict]):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def patient(subject_id=1, dob=datetime(2100, 1, 1), gender="M", expire_flag=0):
    return dict(subject_id=subject_id, dob=dob, gender=gender, expire_flag=expire_flag)


def admission(hadm_id, subject_id=1, admittime=T, charted=1, admission_type="EMERGENCY",
              ethnicity="WHITE"):
    return dict(hadm_id=hadm_id, subject_id=subject_id, admittime=admittime,
                dischtime=admittime + timedelta(days=5), admission_type=admission_type,
                admission_location="X", insurance="Y", ethnicity=ethnicity,
                hospital_expire_flag=0, has_chartevents_data=charted)


def stay(icustay_id, hadm_id, intime, subject_id=1):
    return dict(icustay_id=icustay_id, subject_id=subject_id, hadm_id=hadm_id,
                first_careunit="MICU", last_careunit="MICU", intime=intime,
                outtime=intime + timedelta(days=1), los=1.0)


def event(row_id, hadm_id, charttime, itemid=211, valuenum=80.0, error=None, subject_id=1):
    return dict(row_id=row_id, subject_id=subject_id, hadm_id=hadm_id, itemid=itemid,
                charttime=charttime, storetime=charttime, cgid=1,
                value=None if valuenum is None else str(valuenum), valuenum=valuenum,
                error=error)


def note(row_id, hadm_id, charttime, iserror=None, text="note", subject_id=1):
    return dict(row_id=row_id, subject_id=subject_id, hadm_id=hadm_id,
                chartdate=None if charttime is None else charttime.date(), charttime=charttime,
                storetime=charttime, category="Nursing", description="Report", cgid=1,
                iserror=iserror, text=text)


class Tables:
    """The input tables of one test case."""

    def __init__(self, spark, patients, admissions, icustays, chartevents=(), noteevents=(),
                 cohort=()):
        self.patients = frame(spark, schemas.PATIENTS, list(patients))
        self.admissions = frame(spark, schemas.ADMISSIONS, list(admissions))
        self.icustays = frame(spark, schemas.ICUSTAYS, list(icustays))
        self.chartevents = frame(spark, schemas.CHARTEVENTS, list(chartevents))
        self.noteevents = frame(spark, schemas.NOTEEVENTS, list(noteevents))
        self.cohort = frame(spark, schemas.COHORT_LIST, [dict(hadm_id=h) for h in cohort])
