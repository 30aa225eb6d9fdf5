"""The extracts keep exactly the rows that a plain walk through the tables keeps."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from compare import rows_of

from wardflow import jobs
from wardflow.functions.dictionary import ALLOWLIST
from wardflow.plans import extracts as ex

DAY = timedelta(days=1)
YEAR = timedelta(days=365.242)
MICRO = timedelta(microseconds=1)


def rounded(span: timedelta, unit: timedelta) -> float:
    """``span`` in ``unit``s with two decimal places, halves away from zero."""
    span, unit = span // MICRO, unit // MICRO
    hundredths = (200 * abs(span) + unit) // (2 * unit)
    return (hundredths if span >= 0 else -hundredths) / 100


class Hospital:
    def __init__(self, folder: str):
        read = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        self.birth = {p["subject_id"]: p["dob"] for p in read("patients")}
        self.admissions = sorted(read("admissions"), key=lambda a: (a["admittime"], a["hadm_id"]))
        self.entries, self.events = defaultdict(list), defaultdict(list)
        for stay in read("icustays"):
            self.entries[stay["hadm_id"]].append(stay["intime"])
        self.read = read

    def load(self, kind: str, deduplicate: bool) -> None:
        if kind == "chartevents":
            kept = [e for e in self.read(kind) if e["error"] != 1 and e["itemid"] in set(ALLOWLIST)]
            fields = ("itemid", "valuenum")
        else:
            kept = [e for e in self.read(kind) if e["iserror"] is None]
            fields = ("category", "description", "text")
        if deduplicate:
            kept = {e["row_id"]: e for e in kept}.values()
        self.events.clear()
        for e in kept:
            if e["charttime"] is not None:
                self.events[e["hadm_id"]].append((e["charttime"], *(e[f] for f in fields)))

    def old_enough(self, admission) -> bool:
        born = self.birth.get(admission["subject_id"])
        return born is not None and rounded(admission["admittime"] - born, YEAR) >= 15

    def matched(self, admission, entries):
        start = admission["admittime"]
        return [(admission["hadm_id"], start, entry, *event) for entry in entries if entry > start
                for event in self.events[admission["hadm_id"]] if start <= event[0] <= entry]

    def documented(self) -> Counter:
        rows, first, before = Counter(), {}, {}
        for a in self.admissions:
            patient, start = a["subject_id"], a["admittime"]
            index = first.setdefault(patient, start) == start or rounded(start - before[patient], DAY) >= 30
            before[patient] = start
            if a["has_chartevents_data"] == 1 and index and self.old_enough(a):
                entries = self.entries[a["hadm_id"]]
                rows.update(self.matched(a, [e for e in entries if e == min(entries)]))
        return rows

    def as_written(self) -> Counter:
        rows, of_patient = Counter(), defaultdict(list)
        last = lambda row: [(v is None, v if v is not None else 0) for v in row]
        for a in self.admissions:
            if a["has_chartevents_data"] == 1 and a["subject_id"] in self.birth:
                for row in sorted(self.matched(a, self.entries[a["hadm_id"]]), key=last):
                    of_patient[a["subject_id"]].append((a, row))
        for found in of_patient.values():
            earliest = {}
            for a, row in found:
                earliest[row[0]] = min(earliest.get(row[0], row[2]), row[2])
            before = None
            for a, row in found:
                first = row[1] == found[0][1][1]
                late = before is not None and rounded(row[1] - before, DAY) >= 30
                before = row[1]
                if (first or late) and row[2] == earliest[row[0]] and self.old_enough(a):
                    rows[row] += 1
        return rows


def normal(rows: Counter) -> Counter:
    plain = lambda v: v.isoformat() if hasattr(v, "isoformat") else round(v, 9) if isinstance(v, float) else v
    return Counter(tuple(map(plain, row)) for row in rows.elements())


@pytest.mark.parametrize("deduplicate", [False, True])
@pytest.mark.parametrize("mode", ex.MODES)
@pytest.mark.parametrize("table", ["sf001", "odd_dir"])
def test_extracts(spark, request, table, mode, deduplicate):
    folder = request.getfixturevalue(table)
    hospital = Hospital(folder)
    adm, stays, events, notes, pats = jobs._tables(spark, folder, "admissions", "icustays", "chartevents",
                                                   "noteevents", "patients")
    hospital.load("chartevents", deduplicate)
    got = ex.measurement_rows(adm, stays, events, pats, mode, deduplicate=deduplicate)
    assert rows_of(got) == normal(getattr(hospital, mode)())
    hospital.load("noteevents", deduplicate)
    got = ex.extract_notes(adm, stays, notes, pats, mode, deduplicate=deduplicate)
    assert rows_of(got.select("hadm_id", "admittime", "intime", "ne_charttime", "category", "description",
                              "text")) == normal(getattr(hospital, mode)())


@pytest.mark.parametrize("table", ["sf001", "odd_dir"])
def test_cohort(spark, request, table):
    folder = request.getfixturevalue(table)
    hospital = Hospital(folder)
    patients = {p["subject_id"]: p for p in hospital.read("patients")}
    listed = Counter(row["hadm_id"] for row in hospital.read("notes_all_adms"))
    want = Counter()
    for a in hospital.admissions:
        p = patients.get(a["subject_id"])
        if p and listed[a["hadm_id"]]:
            age = None if p["dob"] is None else rounded(a["admittime"] - p["dob"], YEAR)
            want[a["hadm_id"], a["subject_id"], a["admission_type"], a["ethnicity"], age, p["gender"],
                 p["expire_flag"]] += listed[a["hadm_id"]]
    assert rows_of(jobs.extract_cohort(spark, folder)) == normal(want)
