"""Quality counts against a plain count, and the verdict on the labelled documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from wardflow.llm.quality import jensen_shannon, judge_texts, keep_good_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[n:n + 8]) for n in range(len(words) - 7)]
    times = Counter(windows)
    covered = {n + k for n, window in enumerate(windows) if times[window] > 1 for k in range(8)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        repeated += bool(WORD.search(line)) and line in seen
        seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_counts_match_a_plain_count(spark, sf0001):
    rng = random.Random(2)
    pieces = ["a", "b", "été", " ", "\n", "#", " ", " x", "\t", "the", "\U0001d11e", "\x0b", "|", "\x1f"]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " ", "\n"]) for _ in range(rng.randint(0, 120)))
             for _ in range(300)]
    texts += ["one two three four five six seven eight " * 3, None, "", "w " * 20_000, "x" * 200_000]
    made = spark.createDataFrame(list(enumerate(texts, 10**6)), "doc_id long, text string").withColumn(
        "lang", F.lit(None).cast("string"))
    table = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang").union(made)
    got = {row[0]: tuple(row[1:7]) for row in judge_texts(table).collect()}
    assert got == {row.doc_id: plain_counts(row.text) for row in table.collect()}


def test_distance_of_two_distributions(spark):
    one, other = [0.5, 0.5, 0.0], [0.1, 0.0, 0.9]
    middle = [(x + y) / 2 for x, y in zip(one, other)]
    entropy = lambda shares: -sum(x * math.log2(x) for x in shares if x)
    plain = math.sqrt(entropy(middle) - (entropy(one) + entropy(other)) / 2)
    column = lambda shares: F.array(*map(F.lit, shares))
    row = spark.range(1).select(jensen_shannon(column(one), column(other)),
                                jensen_shannon(column(one), column(one))).first()
    assert abs(row[0] - plain) < 1e-12 and row[1] == 0


def test_labelled_junk_goes_and_good_texts_stay(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    kept = judge_texts(table).filter("n_words >= 20").join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share"), F.count("*").alias("n")).collect()
    share = {row.quality: row.share for row in kept}
    assert share[1] > 0.95 and share[0] < 0.1, kept


def test_odd_rows(spark):
    prose = "the cat sat on the mat and looked at a bird that was in the tree for an hour or so. "
    rows = [(1, None, "en"), (1, "", None), (None, prose * 2, "en"), (3, prose + "It then went home, being tired.", "en"),
            (4, "###" * 50, "xx")]
    table = spark.createDataFrame([(*row, True) for row in rows], "doc_id long, text string, lang string, kept boolean")
    got = {(r.doc_id, r.n_words): (r.kept, r.common_distance is None) for r in judge_texts(table).collect()}
    assert got == {(1, 0): (False, True), (None, 42): (False, False), (3, 27): (True, False), (4, 1): (False, True)}
    assert [r.doc_id for r in keep_good_texts(table).collect()] == [3]
    assert judge_texts(table.limit(0)).count() == 0
