"""Models of imminent ICU admission, trained and applied on the pre-ICU extracts.

The extracts exist to train models that tell, while a patient is still on
the ward, whether ICU admission is near.  Two such models are built here
with Spark MLlib, so that fitting is distributed like every other job:

* a note classifier: each pre-ICU note of an eligible admission is one
  example, labelled imminent when the first ICU entry follows the note's
  chart time within ``horizon_hours``;
* a structured model: each whole hour between admission and first ICU entry
  of an eligible admission is one example, described by every variable's
  latest hourly mean so far, labelled imminent when ICU entry follows the
  end of that hour within ``horizon_hours``.

Examples are split into training and held-out sets by a hash of the
admission id, so that no admission contributes to both sets.  Every example
is scored, and the output says which set it belongs to, so held-out
accuracy can be read off the result.  Before fitting, the examples are
written under the session's checkpoint folder and read back: the iterative
fit then rereads a short lineage instead of recomputing the joins, and a
lost executor only costs a reread of its files.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions import dictionary as d
from wardflow.functions.text import PLACEHOLDER
from wardflow.functions.timecalc import hours_between, whole_hours
from wardflow.operators.dedupe import drop_copies
from wardflow.operators.joins import period_join
from wardflow.operators.measurements import long_values
from wardflow.plans.features import grid_partitions
from wardflow.sources.snapshots import new_run_folder, read_snapshot, write_snapshot

# ICU entry within this many hours of the prediction time counts as imminent.
IMMINENT_HOURS = 24.0
# Share of admissions whose examples train the model; the rest are held out.
TRAIN_SHARE = 0.8
SPLIT_SEED = 7919
SPLIT_BUCKETS = 10_000
TRAIN, TEST = "train", "test"

# Text features: hashed word counts weighted by inverse document frequency.
TEXT_FEATURES = 1 << 18
WORD_SEPARATORS = r"[^\p{L}\p{N}]+"


def admission_split(key: str = "hadm_id", train_share: float = TRAIN_SHARE,
                    seed: int = SPLIT_SEED) -> Column:
    """``train`` or ``test`` from a seeded hash of the admission id."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(SPLIT_BUCKETS))
    return F.when(bucket < int(train_share * SPLIT_BUCKETS), F.lit(TRAIN)).otherwise(F.lit(TEST))


def imminent(hours_to_icu: Column, horizon_hours: float = IMMINENT_HOURS) -> Column:
    """1.0 when ICU entry is at most ``horizon_hours`` away, else 0.0."""
    return (hours_to_icu <= F.lit(horizon_hours)).cast("double")


# --- examples ------------------------------------------------------------------------------------

def note_examples(periods: DataFrame, notes: DataFrame,
                  horizon_hours: float = IMMINENT_HOURS, broadcast: bool | None = None,
                  train_share: float = TRAIN_SHARE) -> DataFrame:
    """One example per pre-ICU note of an eligible admission.

    ``periods`` are the eligible observation periods (hadm_id, admittime,
    intime); ``notes`` are error-free notes with row_id, hadm_id, charttime,
    category and text.  Repeated deliveries of a note are removed after the
    period join, so only pre-ICU notes are shuffled by note id; tied first
    stays share their entry time and so give the same example.
    Columns: row_id, hadm_id, charttime, category, text, hours_to_icu,
    label, split.
    """
    rows = period_join(periods.select("hadm_id", "admittime", "intime"),
                       notes.select("row_id", "hadm_id", "charttime", "category", "text"),
                       broadcast=broadcast)
    rows = drop_copies(rows.select("row_id", "hadm_id", "charttime", "intime", "category",
                                    "text"))
    to_icu = hours_between("charttime", "intime")
    return rows.select("row_id", "hadm_id", "charttime", "category", "text",
                       to_icu.alias("hours_to_icu"),
                       imminent(to_icu, horizon_hours).alias("label"),
                       admission_split(train_share=train_share).alias("split"))


def hourly_state(rows: DataFrame, periods: DataFrame, rules=d.RULES) -> DataFrame:
    """Every variable's latest hourly mean at the end of each whole pre-ICU hour.

    ``rows`` are kept measurement rows (hadm_id, admittime, charttime,
    itemid, valuenum); ``periods`` the eligible periods.  One row per
    eligible admission and hour ``h`` whose end (admission time plus h + 1
    hours) is not after ICU entry, so only values charted before the
    prediction time are seen.  Hourly means are aggregated per (admission,
    hour) with partial aggregation, so an admission with very many events
    arrives at the window as one row per hour; the grid rows and the means
    are then stacked and ordered in one window per admission.  Means and one
    span row per admission share a single exchange by admission; the grid is
    generated from the span rows after it, in the tasks that window it, and
    is never shuffled.  The exchange has the session's shuffle partition
    count, since the few bytes shuffled understate the work after it.
    Columns: hadm_id, hour, hours_to_icu, one column per variable.
    """
    names = list(d.VARIABLE_NAMES)
    timed = rows.withColumn("hour", whole_hours("admittime", "charttime"))
    long = long_values(timed, ["hadm_id", "hour"], rules)
    means = (long.groupBy("hadm_id", "hour")
             .agg(*[F.avg(F.when(F.col("variable") == n, F.col("value"))).alias(n)
                    for n in names])
             .select("hadm_id", "hour", *names,
                     F.lit(None).cast("double").alias("window_hours"),
                     F.lit(None).cast("int").alias("whole")))
    # Tied first stays repeat an admission's period with the same times.
    spans = (periods.groupBy("hadm_id")
             .agg(F.min("admittime").alias("admittime"), F.min("intime").alias("intime"))
             .where(whole_hours("admittime", "intime") >= 1)
             .select("hadm_id", F.lit(None).cast("int").alias("hour"),
                     *[F.lit(None).cast("double").alias(n) for n in names],
                     hours_between("admittime", "intime").alias("window_hours"),
                     whole_hours("admittime", "intime").alias("whole")))
    together = means.unionByName(spans).repartition(grid_partitions(rows), "hadm_id")
    is_span = F.col("whole").isNotNull()
    stacked = together.select(
        "hadm_id", *names, "window_hours", is_span.cast("int").alias("grid"),
        F.explode(F.when(is_span, F.sequence(F.lit(0), F.col("whole") - 1))
                  .otherwise(F.array(F.col("hour")))).alias("hour"))
    so_far = (Window.partitionBy("hadm_id").orderBy("hour", "grid")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = stacked.select(
        "hadm_id", "hour", "grid",
        (F.col("window_hours") - (F.col("hour") + 1)).alias("hours_to_icu"),
        *[F.last(n, ignorenulls=True).over(so_far).alias(n) for n in names])
    return carried.where(F.col("grid") == 1).select("hadm_id", "hour", "hours_to_icu", *names)


def structured_examples(rows: DataFrame, periods: DataFrame,
                        horizon_hours: float = IMMINENT_HOURS, rules=d.RULES,
                        train_share: float = TRAIN_SHARE) -> DataFrame:
    """One example per eligible admission and whole pre-ICU hour, with label and split."""
    state = hourly_state(rows, periods, rules)
    return state.select("*", imminent(F.col("hours_to_icu"), horizon_hours).alias("label"),
                        admission_split(train_share=train_share).alias("split"))


# --- models --------------------------------------------------------------------------------------

def note_pipeline(num_features: int = TEXT_FEATURES, reg_param: float = 0.01,
                  max_iter: int = 100) -> Pipeline:
    """Words of the whole text, hashed term counts, IDF weights, logistic regression."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="clean_text", outputCol="tokens", pattern=WORD_SEPARATORS,
                       toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="words", locale="en_US"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=num_features),
        IDF(inputCol="counts", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=reg_param),
    ])


def note_inputs(examples: DataFrame) -> DataFrame:
    """Adds ``clean_text``: the note text without de-identification placeholders.

    Placeholders such as "[**Name 1**]" carry no content.
    """
    return examples.withColumn("clean_text", F.regexp_replace("text", PLACEHOLDER, " "))


def structured_inputs(examples: DataFrame, names=d.VARIABLE_NAMES) -> DataFrame:
    """Adds model inputs: each variable with gaps set to 0, and whether it was ever seen."""
    filled, seen = [], []
    for n in names:
        missing = F.col(n).isNull() | F.isnan(F.col(n))
        filled.append(F.when(missing, F.lit(0.0)).otherwise(F.col(n)).alias(f"{n}__value"))
        seen.append(F.when(missing, F.lit(0.0)).otherwise(F.lit(1.0)).alias(f"{n}__seen"))
    return examples.select("*", F.col("hour").cast("double").alias("hours_since_admission"),
                           *filled, *seen)


def structured_pipeline(names=d.VARIABLE_NAMES, reg_param: float = 0.01,
                        max_iter: int = 100) -> Pipeline:
    """Latest values, seen indicators and elapsed hours, standardised, logistic regression."""
    inputs = ["hours_since_admission", *[f"{n}__value" for n in names],
              *[f"{n}__seen" for n in names]]
    return Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=reg_param, standardization=True),
    ])


def fit_and_score(spark: SparkSession, examples: DataFrame, prepare, pipeline: Pipeline,
                  keep: list[str], purpose: str, model_path: str | None = None) -> DataFrame:
    """Fit ``pipeline`` on the training examples and score every example.

    ``prepare`` adds the model's input columns; ``keep`` names the example
    columns to return besides label, split, probability of imminent ICU
    admission and the 0/1 prediction.  With ``model_path`` the fitted
    pipeline is saved there (replacing an earlier one), so new examples can
    be scored later with ``PipelineModel.load`` and ``score``.
    """
    folder = new_run_folder(spark, purpose)
    write_snapshot(examples, folder)
    stored = prepare(read_snapshot(spark, folder, like=examples))
    training = stored.where(F.col("split") == TRAIN)
    if training.isEmpty():
        raise ValueError(f"no training examples for {purpose}: no eligible admission "
                         "falls in the training split")
    model = pipeline.fit(training)
    if model_path:
        model.write().overwrite().save(model_path)
    return score(model, stored, keep)


def score(model: PipelineModel, prepared: DataFrame, keep: list[str]) -> DataFrame:
    """Applies a fitted pipeline to prepared examples: kept columns, probability, prediction."""
    scored = model.transform(prepared)
    return scored.select(*keep, *[c for c in ("label", "split") if c in prepared.columns],
                         vector_to_array("probability")[1].alias("probability"),
                         "prediction")


def held_out_summary(scored: DataFrame) -> DataFrame:
    """Per split: examples, share labelled imminent, accuracy, and confusion counts."""
    right = (F.col("prediction") == F.col("label")).cast("double")
    pos, hit = F.col("label") == 1.0, F.col("prediction") == 1.0
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("examples"),
        F.avg("label").alias("imminent_share"),
        F.avg(right).alias("accuracy"),
        F.count(F.when(pos & hit, 1)).alias("true_positives"),
        F.count(F.when(~pos & hit, 1)).alias("false_positives"),
        F.count(F.when(pos & ~hit, 1)).alias("false_negatives"),
        F.count(F.when(~pos & ~hit, 1)).alias("true_negatives"))


def note_classifier(spark: SparkSession, examples: DataFrame,
                    pipeline: Pipeline | None = None, model_path: str | None = None) -> DataFrame:
    """Scores every note example with a classifier fitted on the training admissions.

    Columns: row_id, hadm_id, charttime, category, hours_to_icu, label,
    split, probability, prediction.
    """
    return fit_and_score(spark, examples, note_inputs, pipeline or note_pipeline(),
                         ["row_id", "hadm_id", "charttime", "category", "hours_to_icu"],
                         "note-examples", model_path)


def structured_model(spark: SparkSession, examples: DataFrame,
                     pipeline: Pipeline | None = None, model_path: str | None = None) -> DataFrame:
    """Scores every admission-hour example with a model fitted on the training admissions.

    Columns: hadm_id, hour, hours_to_icu, label, split, probability, prediction.
    """
    return fit_and_score(spark, examples, structured_inputs, pipeline or structured_pipeline(),
                         ["hadm_id", "hour", "hours_to_icu"], "structured-examples",
                         model_path)
