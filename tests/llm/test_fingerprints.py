"""Fingerprints follow the edit distance, and each text meets the one after it."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from wardflow.llm.fingerprints import (as_string, components, edited, fingerprint_neighbours,
                                       likeness, numbered)
from wardflow.llm.hashing import combine_windows, window_hashes


def words(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(n))


def test_window_hashes_depend_on_the_window_alone():
    data = np.frombuffer(b"abcabcabxabcabcab" * 5, np.uint8)
    for length in (1, 2, 3, 5, 7, 16, 23):
        hashes = window_hashes(data, length)
        assert len(hashes) == len(data) - length + 1
        windows = [data[i:i + length].tobytes() for i in range(len(hashes))]
        assert len({*zip(windows, hashes)}) == len({*windows}) == len({*hashes})
    assert len(combine_windows(np.arange(3, dtype=np.uint64), 4)) == 0


def test_occurrences_are_numbered_in_text_order():
    kmers = np.array([7, 5, 7, 7, 5, 9] * 40, np.uint64)
    values = numbered(kmers)
    assert len({*values}) == len(values)
    assert (numbered(kmers[:100]) == values[:100]).all()


def test_likeness_falls_with_edits_and_with_moved_passages():
    rng = random.Random(1)
    for size in (60, 600, 6000):
        text = words(rng, size)
        parts = text.split(" ")
        few = " ".join(w if rng.random() > 0.01 else "zz" for w in parts)
        many = " ".join(w if rng.random() > 0.2 else "zz" for w in parts)
        own = components(text)
        near, far = likeness(own, components(few)), likeness(own, components(many))
        assert likeness(own, components(text + "")) == 1
        assert near > 0.5 > far and likeness(own, components(words(rng, size))) < 0.1
        blocks = [parts[i:i + 20] for i in range(0, size, 20)]
        rng.shuffle(blocks)
        moved = " ".join(w for b in blocks for w in b)
        assert likeness(own, components(moved)) < likeness(own, components(few))


def test_neighbours_match_a_plain_walk(spark):
    rng = random.Random(2)
    rows = [(i * 3, words(rng, rng.randint(0, 80)), "x") for i in range(60)]
    rows += [(None, "null id é" * 9, "x"), (9, None, "x"), (9, "", "x"), (500, "🙂" * 30, "x")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = fingerprint_neighbours(docs, 7).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    ordered = sorted(rows, key=key)
    want = []
    for (doc_id, text, _), (_, after, _) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", after or ""
        changed = edited(text, after)
        assert len(changed) <= len(text)
        own, new = components(text), components(changed)
        want.append((doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), as_string(own),
                     as_string(new), likeness(own, new), likeness(own, components(after))))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got)


def test_one_row_and_no_row(spark):
    docs = spark.createDataFrame([(1, "alone in the table")], "doc_id long, text string")
    (row,) = fingerprint_neighbours(docs, 3).collect()
    assert row.near_next == 1.0
    assert fingerprint_neighbours(docs.limit(0), 3).count() == 0
