"""Components of near-duplicate texts match a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from wardflow.llm import jaccard_join
from wardflow.llm.jaccard_join import join_sets, keep_one_per_group, link_texts, ngrams
from wardflow.llm.tables import read_corpus_table


def plain_set(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plainly(rows):
    """(doc_id, n_shingles, component_id) of each row."""
    sets = [plain_set(text) for _, text in rows]
    where = {}
    for i, grams in enumerate(sets):
        for gram in grams:
            where.setdefault(gram, []).append(i)
    lowest = [doc_id for doc_id, _ in rows]
    links = set()
    for i, grams in enumerate(sets):
        for j in {j for gram in grams for j in where[gram] if j < i}:
            shared = len(grams & sets[j])
            if 100 * shared >= 75 * (len(grams) + len(sets[j]) - shared):
                links.add((i, j))
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if lowest[i] != lowest[j]:
                lowest[i] = lowest[j] = min(lowest[i], lowest[j])
                changed = True
    return sorted(zip([d for d, _ in rows], map(len, sets), lowest))


def edited(rng, words, rate):
    return [w if rng.random() > rate else f"new{rng.random()}" for w in words]


def clusters(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=rng.randint(1, 8)))
    passage, rows = [word() for _ in range(60)], []
    for _ in range(40):
        base = [word() for _ in range(rng.choice((3, 6, 20, 150, 900)))]
        if rng.random() < 0.5:
            base[len(base) // 2:len(base) // 2] = passage
        for _ in range(rng.choice((1, 2, 3, 12))):
            rows.append(" ".join(edited(rng, base, rng.choice((0, 0.01, 0.03, 0.05)))))
    return rows


def test_given_documents(spark, sf001):
    table = read_corpus_table(spark, sf001, "documents")
    rows = [(r.doc_id, r.text) for r in table.collect()]
    assert sorted(tuple(r) for r in link_texts(table).collect()) == plainly(rows)


def test_clusters_passages_and_odd_rows(spark, monkeypatch):
    texts = clusters(1) + ["One two", "ONE\ttwo ", "two one", "é É", "É É", "x " * 100_000, None, "", " \n", " "]
    rows = [(i * 7 % 1009, text) for i, text in enumerate(texts)]
    rows += rows[:5]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")
    want = plainly(rows)
    assert sorted(tuple(r) for r in link_texts(table).collect()) == want
    kept = keep_one_per_group(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({d for d, _, c in want if d == c})
    monkeypatch.setattr(jaccard_join, "PART_NGRAMS", 700)  # large groups are joined part by part
    assert sorted(tuple(r) for r in link_texts(table).collect()) == want
    assert link_texts(table.limit(0)).count() == 0 and keep_one_per_group(table.limit(0)).count() == 0


def test_repeated_ids_with_other_texts(spark):
    rows = [(1, "a b c d e f"), (1, "u v w x y z"), (2, "u v w x y z"), (None, "u v w x y z"), (3, "a b c d e f")]
    got = link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(
        map(str, [(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 2, None), (3, 2, 1)]))


def test_rows_that_repeat_an_id_are_kept_by_their_own_text(spark):
    a, b, x = "a b c d e f", "u v w x y z", "k l m n o p"
    cases = [([(1, a), (1, b)], [(1, a), (1, b)]),
             ([(1, b), (2, b), (2, x)], [(1, b), (2, x)]),
             ([(1, a), (1, a), (2, a), (2, ""), (2, ""), (3, x)], [(1, a), (2, ""), (2, ""), (3, x)])]
    for rows, want in cases:
        kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
        assert sorted(tuple(r) for r in kept.collect()) == want


def test_pairs_among_thousands_of_texts_made_of_frequent_lines(spark):
    rng, rows = random.Random(3), []
    lines = [" ".join(f"line{i}word{j}" for j in range(12)) for i in range(60)]
    for doc_id in range(0, 6000, 2):
        chosen = [lines[i] for i in sorted(rng.sample(range(60), 30))]
        rows += [(doc_id, "\n".join(chosen)), (doc_id + 1, "\n".join(chosen[7:]))]  # similarity 0.76
    found = link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {doc_id: doc_id // 2 * 2 for doc_id, _ in rows}


def test_prefix_tree_join_matches_all_pairs():
    for seed in range(12):
        sets = [s for s in map(ngrams, clusters(seed)) if len(s)]
        near = np.array([[100 * (o := len(np.intersect1d(a, b))) >= 75 * (len(a) + len(b) - o) for b in sets]
                         for a in sets])
        group = np.arange(len(sets))
        while (low := np.where(near, group, len(sets)).min(axis=1)).tolist() != group.tolist():
            group = low
        assert join_sets(sets).tolist() == group.tolist()


def test_no_task_needs_two_python_processes(spark):
    """Texts are filtered and cut into n-grams in different stages, also when there are few."""
    texts = spark.createDataFrame([(i, f"one two three four five six {i % 2}") for i in range(8)], "doc_id long, text string")
    classes = jaccard_join._sketched(texts).withColumn("set_id", F.col("doc_id"))
    plan = jaccard_join._links(texts, classes)._jdf.queryExecution().executedPlan().toString()
    above, steps = [], 0
    for line in plan.splitlines():
        name = re.search(r"[A-Za-z]\w*", line)
        above = [node for node in above if node[0] < name.start()]
        if name.group() in ("MapInArrow", "ArrowEvalPython"):
            steps += 1
            stage = [kind for _, kind in above]
            stage = stage[max((i + 1 for i, kind in enumerate(stage) if "Exchange" in kind), default=0):]
            assert not {"MapInArrow", "ArrowEvalPython"} & set(stage)
        above.append((name.start(), name.group()))
    assert steps > 2
