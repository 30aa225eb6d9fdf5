"""Targets follow step-by-step water-filling, and the words taken come near them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from wardflow.llm.mixing import mix_report, mix_sources


def filled(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets by clamping and sharing anew until no source exceeds its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        open_ -= over
    return target


def corpus(spark, n=1500):
    rows = [(i, " ".join(["w"] * (i * 37 % 60)), ["a", "b", "é", None, "a", "a", "c"][i % 7], i)
            for i in range(n)] + [(7, None, "empty", 0), (7, "", "empty", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target long")


def test_targets_and_taken_words(spark):
    docs = corpus(spark)
    rows = mix_report(docs).collect()
    assert len(rows) == 1502
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    assert target == pytest.approx(filled(sizes))
    for s, t in target.items():
        assert abs(taken[s] - t) <= 5, s
    assert sorted(map(str, mix_report(docs).collect())) == sorted(map(str, rows))


def test_mixed_corpus_repeats_whole_rows(spark):
    docs = corpus(spark, 300)
    times = {r.doc_id: r.times for r in mix_report(docs).collect() if r.source != "empty"}
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    got = defaultdict(int)
    for r in mixed.filter("source is null or source != 'empty'").collect():
        got[r.doc_id] += 1
    assert dict(got) == {k: v for k, v in times.items() if v}


def test_empty_table(spark):
    docs = corpus(spark, 1).limit(0)
    assert mix_report(docs).count() == 0 and mix_sources(docs).count() == 0
