"""Scoring texts for toxicity.

Gradient-boosted trees over a few dense measures of a text: how densely words of
a learned lexicon occur, plainly or in disguise, how close they stand to the
second person, and the rates of capitals, punctuation and disguised words.
Isotonic regression turns the trees' output into a probability.

The lexicon and the trees are fitted on one part of the labelled documents and the
calibration on the rest, at most ``TRAINING_ROWS`` in all; every document is then
scored on its whole text.

``pyspark.ml`` is imported where models are fitted or applied: it brings pandas
along, which the worker processes that measure texts would keep in memory.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import log
from typing import TYPE_CHECKING, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read_corpus_table, stored

if TYPE_CHECKING:
    from pyspark.ml.classification import GBTClassificationModel
    from pyspark.ml.regression import IsotonicRegressionModel

#: The most labelled documents that a model is fitted on.
TRAINING_ROWS = 20_000
#: The lexicon holds whole words, and beginnings of these lengths to cover inflected ones.
SHORTEST, LONGEST = 3, 8
#: An entry is this many times as frequent in toxic documents as in others ...
LEAST_LIFT = 5.0
#: ... and so unevenly that chance gives at most this many such entries among all candidates.
BY_CHANCE = 1.0
THRESHOLD = 0.7
#: Words around a lexicon word that are searched for the second person.
NEAR_WORDS = 5
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine "
    "euch euer eure ti tus usted ustedes vosotros".split())

WORD = re.compile(r"[^\W\d_]+")
#: Letters with digits or signs between them.
DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$!*+_.-]+[^\W\d_]+)+")
LOOKALIKES = str.maketrans("013457@$!+", "oieastasit", "*_.-")
CAPITALS = re.compile(r"[A-Z]")
SHOUTED = re.compile(r"\b[A-Z]{3,}\b")
MARKS = re.compile(r"[^\w\s]")
LOUD = re.compile(r"[!?]")

FEATURES = ("lexicon_weight", "lexicon_density", "lexicon_hits", "heaviest_hit", "disguised_weight", "near_second_person",
            "second_person_density", "capitals", "shouted", "marks", "loud_marks", "disguised", "words")


def beginnings(word: str) -> set[str]:
    """The parts of a word that may stand in a lexicon."""
    return {word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)} | {word}


class Lexicon:
    """Word beginnings, each with a weight: the logarithm of its lift in toxic documents."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self._starts = {entry[:SHORTEST] for entry in weights}

    def weight(self, word: str) -> float:
        """The weight of a word in lower case; 0 if it is not in the lexicon."""
        if len(word) < SHORTEST or word[:SHORTEST] not in self._starts:
            return 0.0
        return max(self.weights.get(part, 0.0) for part in beginnings(word))


def measures(text: str | None, lexicon: Lexicon) -> list[float]:
    """The values of ``FEATURES`` for one text; all are 0 without text."""
    if not text:
        return [0.0] * len(FEATURES)
    words = WORD.findall(text.lower())
    n, characters = len(words) or 1, len(text)
    hits = {i: weight for i, word in enumerate(words) if (weight := lexicon.weight(word))}
    total = sum(hits.values())
    disguised = DISGUISED.findall(text)
    hidden = sum(lexicon.weight(word.lower().translate(LOOKALIKES)) for word in disguised)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1])
               for i in hits)
    return [total, total / n, float(len(hits)), max(hits.values(), default=0.0), hidden,
            near / (len(hits) or 1), sum(w in SECOND_PERSON for w in words) / n,
            len(CAPITALS.findall(text)) / characters, len(SHOUTED.findall(text)) / n,
            len(MARKS.findall(text)) / characters, len(LOUD.findall(text)) / characters,
            len(disguised) / n, float(len(words))]


def _measured(text: Column, lexicon: Lexicon) -> Column:
    from pyspark.ml.functions import array_to_vector

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([measures(t.as_py(), lexicon) for t in texts], pa.list_(pa.float64()))

    return array_to_vector(measure(text))


def _counted_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Possible entries with the toxic and all texts that they occur in, by small lots of texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            toxic, seen = Counter(), Counter()
            for label, text in zip(*batch.slice(start, 100).columns):
                words = set(WORD.findall((text.as_py() or "").lower()))
                parts = {part for word in words if len(word) >= SHORTEST for part in beginnings(word)}
                seen.update(parts)
                if label.as_py():
                    toxic.update(parts)
            yield pa.record_batch([pa.array(seen, pa.string()), pa.array([toxic[part] for part in seen], pa.int64()),
                                   pa.array(seen.values(), pa.int64())], ["word", "t", "c"])


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """The words and beginnings that mark toxic documents, from rows with ``text`` and ``toxic``.

    Every one that passes the test is in the lexicon, so its size is bounded by
    the labelled rows alone.
    """
    n, toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    counts = stored(labelled.select("toxic", "text").mapInArrow(_counted_entries, "word string, t long, c long")
                    .groupBy("word").agg(F.sum("t").alias("t"), F.sum("c").alias("c")), "word-counts")
    cell = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    t, clean = F.col("t"), F.col("c") - F.col("t")
    ratio = 2 * (cell(t, F.col("c") * toxic / n) + cell(clean, F.col("c") * (n - toxic) / n)
                 + cell(toxic - t, (n - F.col("c")) * toxic / n)
                 + cell((n - toxic) - clean, (n - F.col("c")) * (n - toxic) / n))
    lift = (t / toxic) / ((clean + 0.5) / (n - toxic))
    # A log-likelihood ratio of x comes by chance with a probability below exp(-x / 2).
    least_ratio = 2 * log(max(1, counts.count()) / BY_CHANCE)
    chosen = counts.select("word", lift.alias("lift")).filter((lift >= LEAST_LIFT) & (ratio >= least_ratio))
    return Lexicon({row["word"]: log(row["lift"]) for row in chosen.collect()})


class ToxicityModel(NamedTuple):
    """A fitted model; without trees, as when labels of one kind are missing, all scores are 0."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None

    def score(self, documents: DataFrame, column: str = "score", text_column: str = "text") -> DataFrame:
        """Adds the probability that a text is toxic; rows and other columns stay as they are.

        A missing or empty text scores as one without words, and repeated rows
        score alike.  A column that has the name of the new one is replaced.
        """
        if self.trees is None:
            return documents.withColumn(column, F.lit(0.0))
        row = F.struct(*documents.columns).alias("row")
        measured = documents.select(row, _measured(F.col(text_column), self.lexicon).alias("features"))
        raw = self.trees.transform(measured).select("row", _raw_score().alias("raw"))
        scored = self.calibration.transform(raw)
        return scored.select(*[F.col("row")[c].alias(c) for c in documents.columns if c != column],
                             F.col("probability").alias(column))


def _raw_score() -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array("probability")[1]


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the documents that ``labels`` marks as toxic (1) or not (0).

    Labels without an id or a mark are ignored, and a document that is labelled
    several times is toxic if any label says so.  Beyond ``TRAINING_ROWS``
    labels, a fixed random choice is used.  Every fifth of these calibrates the
    model; the lexicon and the trees come from the others.  If either part lacks
    one kind of label, both are all rows.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.regression import IsotonicRegression

    chosen = (labels.filter("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    labelled = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"),
                      "labelled-documents")
    share = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    if labelled.agg(F.count_distinct("toxic")).first()[0] < 2:
        return ToxicityModel(Lexicon({}), None, None)
    kinds = labelled.groupBy(share.alias("calibrates")).agg(F.count_distinct("toxic").alias("kinds")).collect()
    split = len(kinds) == 2 and all(r["kinds"] == 2 for r in kinds)
    lexicon = learn_lexicon(labelled.filter(~share) if split else labelled)
    rows = stored(labelled.select("toxic", share.alias("calibrates"),
                                  _measured(F.col("text"), lexicon).alias("features")).coalesce(8),
                  "toxicity-measures")
    grown, held = (rows.filter("not calibrates"), rows.filter("calibrates")) if split else (rows, rows)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(grown)
    raw = trees.transform(held).select(_raw_score().alias("raw"), F.col("toxic").alias("label"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label",
                                     predictionCol="probability").fit(raw)
    return ToxicityModel(lexicon, trees, calibration)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back for evaluation: a third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_corpus(spark: SparkSession, documents: DataFrame, data_dir: str) -> ToxicityModel:
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return fit_toxicity(documents, labels.filter(~held_out(F.col("doc_id"))))


def reject_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without the rows that score ``threshold`` or more."""
    column = "score_of_" + "_".join(documents.columns)  # no column has this name
    return model.score(documents, column).filter(F.col(column) < threshold).drop(column)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model fitted without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_on_corpus(spark, documents, data_dir).score(documents)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
