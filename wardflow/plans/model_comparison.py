"""Whether measurements, notes or both foretell ICU entry best, next to a bedside warning score.

All are judged on the hourly examples of the same held-out patients.  An
example knows every note of its admission that was written and stored by then, so
pairing examples with notes would grow with the square of an admission's length.
Instead each note gets one score, learned from how many examples of either label
know it, and an example takes the mean over the notes it knows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import dictionary as d
from wardflow.operators.dedupe import drop_copies
from wardflow.operators.filters import valid_notes
from wardflow.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, period_join
from wardflow.plans.models import TRAIN, note_inputs, note_pipeline, structured_inputs
from wardflow.plans.risk import EARLY_WARNING_POINTS, early_warning_points, early_warning_score, hour_known
from wardflow.plans.studies import admissions_at_risk
from wardflow.sources.snapshots import new_run_folder, read_snapshot, write_snapshot

MODELS = ("measurements", "notes", "both", "early_warning")
#: Notes are scored by a model that hasn't seen their patients, so that the next model can trust the scores.
FOLDS = 2
HOUR = ["hadm_id", "hour"]

MEASUREMENT_INPUTS = [*[f"{n}__value" for n in d.VARIABLE_NAMES], *[f"{n}__seen" for n in d.VARIABLE_NAMES],
                      *[f"{n}__points" for n in EARLY_WARNING_POINTS]]
NOTE_INPUTS = ["note_score", "has_notes"]


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    folder = new_run_folder(df.sparkSession, purpose)
    write_snapshot(df, folder)
    return read_snapshot(df.sparkSession, folder, like=df)


def known_notes(admissions: DataFrame, icustays: DataFrame, noteevents: DataFrame, patients: DataFrame) -> DataFrame:
    """The notes of adult admissions, each once, with the hour from which on they were known."""
    followed = admissions_at_risk(admissions, icustays, patients).select(
        "hadm_id", "subject_id", "admittime", F.coalesce("first_intime", "dischtime").alias("until"))
    notes = valid_notes(noteevents).select("row_id", "hadm_id", "charttime", "storetime", "text")
    small = fits_broadcast(admissions.select("hadm_id"), DEFAULT_BROADCAST_ROWS)
    placed = period_join(followed, notes, end="until", broadcast=small).withColumn(
        "hour", hour_known("charttime", "storetime"))
    return drop_copies(placed.where(F.col("hour").isNotNull()).select("row_id", "subject_id", *HOUR, "text"))


def _has_both_labels(rows: DataFrame) -> bool:
    return rows.select("label").distinct().count() == 2


def _labelled_notes(examples: DataFrame, notes: DataFrame) -> DataFrame:
    """Notes that training examples know, once per label, weighted by the number of these examples."""
    training = examples.where(F.col("split") == TRAIN).select(
        *HOUR, F.col("label").alias("entering"), (1 - F.col("label")).alias("staying"))
    written = notes.select(*HOUR).distinct().withColumn("is_note", F.lit(True))
    # One row per hour at most, however much is charted and written.
    from_then_on = Window.partitionBy("hadm_id").orderBy(F.desc("hour"))
    knowing = (training.unionByName(written, allowMissingColumns=True)
               .select(*HOUR, "is_note", *[F.sum(c).over(from_then_on).alias(c) for c in ("entering", "staying")])
               .where("is_note"))
    labels = F.inline(F.array(F.struct(F.lit(1.0).alias("label"), F.col("entering").alias("weight")),
                              F.struct(F.lit(0.0).alias("label"), F.col("staying").alias("weight"))))
    return notes.join(knowing, HOUR).select("subject_id", "text", labels).where("weight > 0")


def with_note_scores(examples: DataFrame, notes: DataFrame) -> DataFrame:
    """Examples with the mean score of the notes they know; 0 and ``has_notes`` 0 without any."""
    fold = F.pmod(F.xxhash64("subject_id"), F.lit(FOLDS))
    labelled = _labelled_notes(examples, notes)
    held_out = notes.join(examples.where(F.col("split") != TRAIN).select("hadm_id").distinct(), "hadm_id", "left_semi")
    scored = notes.select(*HOUR, F.lit(None).cast("double").alias("score")).limit(0)
    for k in range(FOLDS):
        training = _stored(labelled.where(fold != k), "labelled-notes")
        if not _has_both_labels(training):
            continue
        pipeline = note_pipeline()
        pipeline.getStages()[-1].setWeightCol("weight")
        model = pipeline.fit(note_inputs(training))
        unseen = notes.where(fold == k).join(held_out.select("hadm_id").distinct(), "hadm_id", "left_anti")
        found = model.transform(note_inputs(unseen.unionByName(held_out)))
        scored = scored.unionByName(found.select(*HOUR, vector_to_array("rawPrediction")[1].alias("score")))
    per_hour = scored.groupBy(*HOUR).agg(F.sum("score").alias("total"), F.count("score").alias("scores"))
    until_then = Window.partitionBy("hadm_id").orderBy("hour")
    total, scores = F.sum("total").over(until_then), F.sum("scores").over(until_then)
    known = (examples.select(*HOUR, F.lit(True).alias("is_example"))
             .unionByName(per_hour, allowMissingColumns=True)
             .select(*HOUR, "is_example", F.coalesce(total / scores, F.lit(0.0)).alias("note_score"),
                     F.coalesce(scores > 0, F.lit(False)).cast("double").alias("has_notes"))
             .where("is_example").drop("is_example"))
    return examples.join(known, HOUR)


def _scored(training: DataFrame, rows: DataFrame, inputs: list[str], name: str) -> DataFrame:
    """``rows`` with the log-odds of entry under a model of ``inputs``; all 0 if ``training`` lacks a label."""
    if not _has_both_labels(training):
        return rows.withColumn(name, F.lit(0.0))
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    model = LogisticRegression(regParam=0.001, maxIter=100).fit(assembler.transform(training))
    return (model.transform(assembler.transform(rows)).withColumn(name, vector_to_array("rawPrediction")[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def held_out_scores(examples: DataFrame, notes: DataFrame) -> DataFrame:
    """Every held-out example with its score under each of ``MODELS``, all learned from the others alone.

    ``examples`` are those of ``icu_risk_examples`` and ``notes`` come from ``known_notes``.
    """
    points = [early_warning_points(n).cast("double").alias(f"{n}__points") for n in EARLY_WARNING_POINTS]
    labelled = _stored(examples.withColumn("label", F.col("enters_icu_24h").cast("double")), "risk-examples")
    prepared = structured_inputs(with_note_scores(labelled, _stored(notes, "known-notes"))).select("*", *points)
    prepared = _stored(prepared, "comparison-inputs")
    training, rows = prepared.where(F.col("split") == TRAIN), prepared.where(F.col("split") != TRAIN)
    for name, inputs in (("measurements", MEASUREMENT_INPUTS), ("notes", NOTE_INPUTS),
                         ("both", MEASUREMENT_INPUTS + NOTE_INPUTS)):
        rows = _scored(training, rows, inputs, name)
    return rows.withColumn("early_warning", early_warning_score().cast("double")).select(
        *HOUR, "subject_id", "enters_icu_24h", *MODELS)


def compare_models(scores: DataFrame) -> DataFrame:
    """Per model: held-out examples, those that enter the ICU within a day, and the area under the ROC curve.

    The area is the chance that a random positive example scores above a random
    negative one, ties counting half; NULL if there are none of one kind.
    """
    counts = scores.agg(F.count(F.lit(1)).alias("examples"), F.count_if("enters_icu_24h").alias("positives")).first()
    labelled = scores.withColumn("label", F.col("enters_icu_24h").cast("double"))
    found = []
    for name in MODELS:
        area = None
        if 0 < counts.positives < counts.examples:
            # Without bins every distinct score is a point of the curve.
            area = BinaryClassificationEvaluator(rawPredictionCol=name, numBins=0).evaluate(labelled)
        found.append((name, counts.examples, counts.positives, area))
    return scores.sparkSession.createDataFrame(found, "model string, examples long, positives long, auroc double")
