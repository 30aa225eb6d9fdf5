"""Removed bytes match a plain look-up of every string."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from wardflow.llm import repeats
from wardflow.llm.repeats import merged, remove_repeats, repeated_passages, window_runs
from wardflow.llm.tables import read_corpus_table


def plainly(rows, length=100):
    """(doc_id, bytes, removed, spans, hash of the rest) of each row."""
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data, found = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            string = data[start:start + length]
            if string in seen:
                found.append((start, start + length))
            seen.add(string)
        spans = merged(found)
        inside = {i for s, e in spans for i in range(s, e)}
        kept = bytes(b for i, b in enumerate(data) if i not in inside)
        result.append((doc_id, len(data), len(inside), len(spans), hashlib.sha256(kept).hexdigest()))
    return sorted(result)


def report(cut):
    return sorted((r.doc_id, len(r.data), len(r.data) - len(r.kept), len(r.removed),
                   hashlib.sha256(r.kept).hexdigest()) for r in cut.collect())


def test_given_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in read_corpus_table(spark, sf001, "documents").collect()]
    assert sorted(tuple(r) for r in repeated_passages(spark, sf001).collect()) == plainly(rows)


@pytest.mark.parametrize("seed", range(3))
def test_shared_passages_edits_and_loops(spark, seed, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 1 << 10)
    rng = random.Random(seed)
    chars = lambda n: "".join(rng.choices("ab é\n", k=n))
    passages = [chars(rng.choice((90, 99, 100, 101, 250, 700))) for _ in range(8)]
    texts = ["ab" * 900, "é" * 500, "x" * 99, "x" * 100, "x" * 101, None, "", "y" * 5000]
    for _ in range(60):
        parts = [rng.choice((rng.choice(passages), chars(rng.randint(0, 90)))) for _ in range(rng.randint(1, 6))]
        text = "".join(parts)
        if text and rng.random() < 0.4:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1:]
        texts.append(text)
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, data string")
    assert report(remove_repeats(table)) == plainly(rows)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = "".join(map(str, range(100)))
    rows = [(5, text), (5, text), (None, text), (7, "z" + text), (5, "other text " * 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, len(r.data)): len(r.kept) for r in remove_repeats(table).collect()}
    assert got == {(None, 190): 190, (5, 190): 0, (7, 191): 1, (5, 55): 55}
    assert remove_repeats(table).count() == 5 and remove_repeats(table.limit(0)).count() == 0


def test_equal_windows_select_the_same_gram():
    rng = np.random.default_rng(3)
    passage = rng.integers(97, 101, 400, np.uint8)
    found = []
    for before in (0, 13, 700):
        data = np.r_[rng.integers(97, 123, before, np.uint8), passage, rng.integers(97, 123, 50, np.uint8)]
        chosen = np.concatenate([np.repeat(gram, count) for gram, _, _, count in window_runs(data)])
        assert len(chosen) == len(data) - 99
        found.append(chosen[before:before + 301].tolist())
    assert found[0] == found[1] == found[2]
