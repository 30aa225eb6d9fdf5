"""Links between vectors match a plain comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from wardflow.llm.components import connected_components
from wardflow.llm.embeddings import link_vectors
from wardflow.llm.tables import read_corpus_table


def plainly(rows, similarity=0.95):
    """(vec_id, n_links, component_id, kept) of each row."""
    usable = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    dims = max(len(rows[i][1]) for i in usable)
    x = np.array([list(rows[i][1]) + [0.0] * (dims - len(rows[i][1])) for i in usable], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= similarity
    group = np.array([rows[i][0] for i in usable])
    while True:
        low = np.where(near, group[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (low == group).all():
            break
        group = low
    result = {i: (rows[i][0], 0, rows[i][0], True) for i in range(len(rows))}
    for at, i in enumerate(usable):
        result[i] = (rows[i][0], int(near[at].sum()) - 1, int(group[at]), bool(group[at] == rows[i][0]))
    return sorted(result.values())


def test_given_vectors(spark, sf001):
    table = read_corpus_table(spark, sf001, "embeddings")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    assert sorted(tuple(r) for r in link_vectors(table, tile_rows=40).collect()) == plainly(rows)


def test_clusters_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    x = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 24)) * rng.choice([0.05, 0.2, 0.4], (900, 1))
    rows = [(int(i), [float(np.float32(c)) for c in v]) for i, v in enumerate(x)]
    rows += [(5000 + i, rows[7][1]) for i in range(200)]
    rows += [(7, rows[7][1]), (6000, None), (6001, []), (6002, [0.0] * 24), (6003, [1.0, None]),
             (6004, [float("nan")] * 24), (6005, [float("inf")] * 24), (6006, [3e-30] + [0.0] * 23),
             (6007, [2.0]), (6008, [3e30] + [1.0] * 5)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows],
                                  "vec_id long, embedding array<float>, links int")
    assert sorted(tuple(r) for r in link_vectors(table, tile_rows=60).collect()) == plainly(rows)
    assert link_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(70)], [(90, i) for i in range(40)] + [(3, 200), (200, 201)],
    [(5, 5), (None, 1), (1, 2), (2, 1), (8, 9)], []])
def test_components(spark, links):
    reach = {n: {n} for pair in links if None not in pair and pair[0] != pair[1] for n in pair}
    for _ in range(80):
        for a, b in links:
            if a in reach and b in reach:
                reach[a] = reach[b] = reach[a] | reach[b]
    got = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    lowest = {n: min(r) for n, r in reach.items()}
    for a, b in links * 80:
        if a in lowest and b in lowest:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert dict(map(tuple, got)) == lowest and len(got) == len(lowest)
