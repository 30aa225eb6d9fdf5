"""Held-out accuracy of the toxicity model on made-up texts, and odd inputs."""

from __future__ import annotations

import random
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from wardflow.llm.tables import read_corpus_table
from wardflow.llm.toxicity import (FEATURES, Lexicon, fit_on_corpus, fit_toxicity, held_out, learn_lexicon,
                                   measures, reject_toxic)

RUDE = "blockhead nitwit dunderhead numskull".split()


def made_up(count, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(rng.choices("aeioustrnl", k=rng.randint(1, 4))) for _ in range(rng.randint(5, 120))]
        toxic = rng.random() < 0.3
        for _ in range(rng.randint(2, 6) if toxic else 0):
            words.insert(rng.randrange(len(words)), f"you {rng.choice(RUDE)}")
        rows.append((seed * 100_000 + i, " ".join(words), int(toxic), "x"))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    schema = "doc_id long, text string, toxic int, score string"
    train, test = (spark.createDataFrame(made_up(900, s), schema) for s in (1, 2))
    labels = train.select("doc_id", "toxic").union(spark.createDataFrame(
        [(None, 1), (100_000, None), (9, 1)], "doc_id long, toxic int"))
    model = fit_toxicity(train, labels)
    assert all(model.lexicon.weight(word) > 0 for word in RUDE)
    assert model.lexicon.weight("stone") == 0
    scored = model.score(test, "likely").select("toxic", "likely", "score").collect()
    right = sum((r.likely >= 0.5) == r.toxic for r in scored)
    assert right / len(scored) > 0.97 and all(0 <= r.likely <= 1 for r in scored)

    odd = spark.createDataFrame([(1, None, None, "a"), (1, "", 1, "b"), (None, "fine " * 200_000, 1, None)], schema)
    assert model.score(odd).count() == 3
    assert sorted(map(str, reject_toxic(odd, model).collect())) == sorted(map(str, odd.collect()))
    kept = reject_toxic(test, model)
    assert kept.columns == test.columns and 0 < kept.count() < 700


def test_held_out_documents_of_the_given_corpus(spark, sf001):
    """Toxic documents rank above others; the table has few of them to learn from."""
    docs, labels = (read_corpus_table(spark, sf001, name) for name in ("documents", "labels"))
    model = fit_on_corpus(spark, docs, sf001)
    rows = (model.score(docs.join(labels.select("doc_id", "toxic"), "doc_id")).filter(held_out(F.col("doc_id")))
            .select("toxic", "score").dropna().collect())
    toxic, clean = ([r.score for r in rows if r.toxic == kind] for kind in (1, 0))
    above = sum((t > c) + (t == c) / 2 for t in toxic for c in clean) / (len(toxic) * len(clean))
    assert above > 0.85
    assert sum(score >= 0.7 for score in clean) / len(clean) < 0.03


def test_long_words_and_any_number_of_entries_are_learned(spark):
    names = [f"{a}{b}{'x' * 9}{c}" for a in "bcdfgh" for b in "klmnp" for c in "qrst"]
    rows = [(1, " ".join(names)), (0, " ".join(name[:-1] + "z" for name in names))] * 100
    lexicon = learn_lexicon(spark.createDataFrame(rows, "toxic int, text string"))
    assert set(names) <= set(lexicon.weights)  # only their last letters tell them apart
    assert lexicon.weight(names[0]) > 0 == lexicon.weight(names[0][:-1] + "z")


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for given in (labels, labels.limit(0)):
        assert {r.score for r in fit_toxicity(docs, given).score(docs).collect()} == {0.0}


def test_measures():
    values = dict(zip(FEATURES, measures("YOU n1twit, two nitwits!", Lexicon({"nitwit": 2.5}))))
    assert values["lexicon_hits"] == values["near_second_person"] == 1
    assert values["lexicon_weight"] == values["disguised_weight"] == 2.5
    assert measures(None, Lexicon({})) == measures("", Lexicon({})) == [0.0] * len(FEATURES)


def test_held_out_is_a_third_of_the_ids(spark):
    share = spark.range(3000).select(F.avg(held_out(F.col("id")).cast("int"))).first()[0]
    assert 0.28 < share < 0.38
    assert spark.range(1).select(held_out(F.lit(None).cast("long"))).first()[0] is False


def test_measuring_texts_needs_no_pandas():
    """Worker processes import this module and keep what comes with it."""
    code = "import sys, wardflow.llm.toxicity; sys.exit('pandas' in sys.modules)"
    root = Path(__file__).resolve().parents[2]
    assert subprocess.run([sys.executable, "-c", code], cwd=root).returncode == 0
