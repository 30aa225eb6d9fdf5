"""Anchored washout against a sequential walk, chain structure, and note text measures."""

from __future__ import annotations

from datetime import timedelta

from builders import T, admission, frame

from wardflow.functions import text as txt
from wardflow.plans import readmissions
from wardflow.sources import schemas


def _walk(adms):
    """Index admissions by walking each patient's admissions in order, as defined."""
    out = {}
    by_patient = {}
    for hadm, subject, at in adms:
        by_patient.setdefault(subject, []).append((at, hadm))
    for subject, rows in by_patient.items():
        anchor = None
        for at, hadm in sorted(rows):
            micros = None if anchor is None else (at - anchor[0]) // timedelta(microseconds=1)
            if anchor is None or (micros + 432_000_000) // 864_000_000 >= 3000:
                anchor = (at, hadm)
                out[hadm] = (anchor[1], True)
            else:
                out[hadm] = (anchor[1], False)
    return out


def test_anchored_washout_matches_a_sequential_walk(spark):
    # Made-up admission times: chains of 10-day steps, ties, and exact 30-day boundaries.
    offsets = {1: [0, 10, 20, 30, 40, 61, 70, 91.5, 91.5, 200],
               2: [0, 29.995, 59.99, 60],
               3: [5]}
    rows, hadm = [], 0
    for subject, days in offsets.items():
        for d in days:
            hadm += 1
            rows.append((hadm, subject, T + timedelta(days=d)))
    adms = frame(spark, schemas.ADMISSIONS,
                 [admission(h, subject_id=s, admittime=at) for h, s, at in rows])
    got = {r.hadm_id: (r.anchor_hadm_id, r.is_index)
           for r in readmissions.index_admissions_anchored(adms).collect()}
    assert got == _walk(rows)


def test_readmission_chains(spark):
    days = [0, 10, 25, 60, 61]
    adms = frame(spark, schemas.ADMISSIONS,
                 [admission(i + 1, admittime=T + timedelta(days=d)) for i, d in enumerate(days)])
    got = {r.hadm_id: (r.chain_hadm_id, r.chain_position, r.chain_length)
           for r in readmissions.readmission_chains(adms).collect()}
    assert got == {1: (1, 1, 3), 2: (1, 2, 3), 3: (1, 3, 3), 4: (4, 1, 2), 5: (4, 2, 2)}


def test_text_measures(spark):
    # Made-up note text with placeholders, tabs, runs of spaces and non-ASCII characters.
    text = "  Pt [**Name**] seen\tat 10°C –\n\nplan:  [**Date 1**] µg ’ok’  \n"
    df = spark.createDataFrame([(text,)], "text string")
    r = df.select(txt.line_count(df.text).alias("lines"), txt.word_count(df.text).alias("words"),
                  txt.placeholder_count(df.text).alias("ph")).first()
    assert r.lines == text.count("\n") + 1
    assert r.words == len(text.split())
    assert r.ph == 2
