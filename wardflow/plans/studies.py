"""Working sets for studies on the extracts.

A flow diagram of the eligibility rules, a survival table of time until ICU
entry, matched admissions that never reached the ICU, note examples with the
measurements known at the time, and the whole study rebuilt between named tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions import dictionary as d
from wardflow.functions.timecalc import age_years, hours_between
from wardflow.operators.carrying import carry_latest, timed
from wardflow.operators.dedupe import drop_copies
from wardflow.operators.eligibility import MIN_AGE_YEARS, flag_index_admission
from wardflow.operators.joins import period_join
from wardflow.plans import extracts as ex
from wardflow.plans.reports import clean_gender
from wardflow.sources.snapshots import snapshot_path

RULES = ("all", "charted", "later_stay", "index_admission", "first_stay", "adult", "measurements",
         "notes")
TRAIN_SHARE = 0.8


def _judged_admissions(admissions: DataFrame, icustays: DataFrame, patients: DataFrame) -> DataFrame:
    """Every admission with its index flag, age and first and last ICU entry, each where known."""
    adms = flag_index_admission(admissions.select("hadm_id", "subject_id", "admittime", "dischtime",
                                                  "has_chartevents_data"))
    entries = icustays.groupBy("hadm_id").agg(F.min("intime").alias("first_intime"),
                                              F.max("intime").alias("last_intime"))
    return (adms.join(entries, "hadm_id", "left").join(patients.select("subject_id", "dob"), "subject_id", "left")
            .withColumn("adult", F.coalesce(age_years("dob", "admittime") >= MIN_AGE_YEARS, F.lit(False))))


def cohort_flow(admissions: DataFrame, icustays: DataFrame, chartevents: DataFrame,
                noteevents: DataFrame, patients: DataFrame) -> DataFrame:
    """Admissions and patients that each eligibility rule leaves, in the order of ``RULES``.

    Columns: step, rule, admissions, patients, removed.  Flags are judged on
    the whole tables, and every rule has a row, also when nothing is left.
    """
    found = [ex.extract_measurements(admissions, icustays, chartevents, patients, ex.DOCUMENTED, ordered=False),
             ex.extract_notes(admissions, icustays, noteevents, patients, ex.DOCUMENTED, ordered=False)]
    judged = _judged_admissions(admissions, icustays, patients)
    for name, rows in zip(RULES[-2:], found):
        judged = judged.join(rows.select("hadm_id").distinct().withColumn(name, F.lit(True)), "hadm_id", "left")
    passes = [F.lit(True), F.col("has_chartevents_data") == 1, F.col("last_intime") > F.col("admittime"),
              F.col("include_adm"), F.col("first_intime") > F.col("admittime"), F.col("adult"),
              F.col("measurements"), F.col("notes")]
    # The number of rules passed in a row says in which steps an admission is left.
    left, together = F.lit(0), F.lit(True)
    for rule in passes:
        together = together & F.coalesce(rule, F.lit(False))
        left = left + together.cast("int")
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(RULES)))).alias("step")
    per_patient = judged.groupBy("subject_id", left.alias("left")).count()
    counted = (per_patient.select("subject_id", "left", "count", steps).where(F.col("left") >= F.col("step"))
               .groupBy("step", "subject_id").agg(F.sum("count").alias("n"))
               .groupBy("step").agg(F.sum("n").alias("admissions"), F.count(F.lit(1)).alias("patients")))
    named = admissions.sparkSession.createDataFrame(list(enumerate(RULES, 1)), "step int, rule string")
    zero = F.lit(0).cast("long")
    before = F.lag("admissions").over(Window.orderBy("step"))
    return (named.join(counted, "step", "left")
            .select("step", "rule", F.coalesce("admissions", zero).alias("admissions"),
                    F.coalesce("patients", zero).alias("patients"))
            .withColumn("removed", F.coalesce(before - F.col("admissions"), zero)))


def admissions_at_risk(admissions: DataFrame, icustays: DataFrame, patients: DataFrame) -> DataFrame:
    """Charted index admissions of adults that begin outside the ICU, with ``first_intime`` if they enter it."""
    return _judged_admissions(admissions, icustays, patients).where(
        (F.col("has_chartevents_data") == 1) & F.col("include_adm") & F.col("adult")
        & (F.col("first_intime").isNull() | (F.col("first_intime") > F.col("admittime"))))


def time_to_icu_entry(admissions: DataFrame, icustays: DataFrame, patients: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of adult index admissions still outside the ICU.

    One row per whole hour since admission in which one enters the ICU or
    leaves hospital: hour, at_risk, entered, left_hospital, share_outside.
    """
    judged = admissions_at_risk(admissions, icustays, patients)
    hour = F.floor(F.greatest(hours_between("admittime", "until"), F.lit(0.0))).cast("int")
    per_hour = (judged.withColumn("until", F.coalesce("first_intime", "dischtime"))
                .groupBy(hour.alias("hour"))
                .agg(F.count("first_intime").alias("entered"),
                     F.count(F.when(F.col("first_intime").isNull(), 1)).alias("left_hospital")))
    # One row per hour by now, so these windows are small.
    later = Window.orderBy(F.desc("hour"))
    at_risk = F.sum(F.col("entered") + F.col("left_hospital")).over(later)
    outside = F.product(1 - F.col("entered") / F.col("at_risk")).over(Window.orderBy("hour"))
    return per_hour.withColumn("at_risk", at_risk).select(
        "hour", "at_risk", "entered", "left_hospital", outside.alias("share_outside"))


def icu_prediction_examples(admissions: DataFrame, icustays: DataFrame, chartevents: DataFrame,
                            noteevents: DataFrame, patients: DataFrame,
                            train_share: float = TRAIN_SHARE) -> DataFrame:
    """Each pre-ICU note with every variable's latest value by then and the hours left.

    One row per note of the documented notes extract: row_id, subject_id,
    hadm_id, charttime, category, text, hours_to_icu, the variable columns and
    ``split`` (train or test, by a hash of the patient).  Of several values
    charted at one time, the largest counts.
    """
    small = ex.periods_fit_broadcast(icustays)
    periods = ex.eligible_periods(admissions, icustays, patients).distinct()
    # Other admissions' notes go first, so that their texts aren't shuffled to find copies.
    notes = drop_copies(ex.note_events(noteevents, keep=("row_id",)).join(
        periods.select("hadm_id").distinct(), "hadm_id", "left_semi"))
    placed = (period_join(periods, notes.select("hadm_id", "row_id", "charttime"), broadcast=small)
              .withColumn("hours_to_icu", hours_between("charttime", "intime")))
    names = list(d.VARIABLE_NAMES)
    values = ex.extract_measurements(admissions, icustays, chartevents, patients, ex.DOCUMENTED, ordered=False)
    # The largest value at each time: repeats go here, before anything is put in order.
    known = (values.groupBy("hadm_id", F.col("ce_charttime").alias("charttime"))
             .agg(*[F.max(n).alias(n) for n in names])
             .select("hadm_id", "charttime", *[timed(n).alias(n) for n in names]))
    together = known.unionByName(placed.select("hadm_id", "charttime", "row_id", "hours_to_icu"),
                                 allowMissingColumns=True)
    latest = carry_latest(together, "charttime", F.to_date("charttime")).where(F.col("row_id").isNotNull()).drop(
        "hadm_id", "charttime")
    share = F.pmod(F.xxhash64(F.lit("split"), F.col("subject_id")), F.lit(10_000)) < int(train_share * 10_000)
    return (notes.join(latest, "row_id").join(admissions.select("hadm_id", "subject_id"), "hadm_id")
            .select("row_id", "subject_id", "hadm_id", "charttime", "category", "text", "hours_to_icu", *names,
                    F.when(share, "train").otherwise("test").alias("split")))


def rebuild_study_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rebuild the tables ``str``, ``notes`` and ``notes_all_co`` of schema ``target``.

    The inputs are the tables of schema ``source``, read by name.  Earlier
    result tables are replaced; their files lie under the snapshot root.  Returns the number of rows that each result
    table holds per admission.
    """
    adm, stays, events, notes, pats, cohort = (spark.table(f"{source}.{name}") for name in (
        "admissions", "icustays", "chartevents", "noteevents", "patients", "notes_all_adms"))
    results = {
        "str": ("measurement_rows", ex.extract_measurements(adm, stays, events, pats, ordered=False)),
        "notes": ("note_rows", ex.extract_notes(adm, stays, notes, pats, ordered=False)),
        "notes_all_co": ("cohort_rows", ex.extract_cohort(adm, cohort, pats, ordered=False))}
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {target}")
    counts = [count for count, _ in results.values()]
    per_table = []
    for name, (count, rows) in results.items():
        (rows.write.mode("overwrite").option("path", snapshot_path(spark, f"{target}_tables/{name}"))
         .saveAsTable(f"{target}.{name}"))
        per_table.append(spark.table(f"{target}.{name}").groupBy("hadm_id").agg(F.count(F.lit(1)).alias(count)))
    together = per_table[0].unionByName(per_table[1], True).unionByName(per_table[2], True)
    return together.groupBy("hadm_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts])


def match_non_icu_controls(admissions: DataFrame, icustays: DataFrame, patients: DataFrame) -> DataFrame:
    """For each eligible ICU admission the admission nearest in age that never reached the ICU.

    Controls are charted index admissions of adults without any stay; a match
    is of another patient, with the same admission type and cleaned gender.
    Equal age gaps go to the smallest ``hadm_id``.  Columns: hadm_id,
    control_hadm_id, age_gap; the last two are NULL without a match.

    Ages have two decimal places, so each type and gender has a bounded number
    of age levels however many admissions there are.  Controls are reduced to
    these levels first, and only levels are put in order.
    """
    group = ["admission_type", "gender"]
    people = patients.select("subject_id", "dob", clean_gender(F.col("gender")).alias("gender"))
    judged = (flag_index_admission(admissions.select("hadm_id", "subject_id", "admittime", "admission_type",
                                                     "has_chartevents_data"))
              .where((F.col("has_chartevents_data") == 1) & F.col("include_adm"))
              .join(people, "subject_id").withColumn("years", age_years("dob", "admittime"))
              .where(F.col("years") >= MIN_AGE_YEARS)
              .select("hadm_id", "subject_id", *group, F.round(F.col("years") * 100).cast("long").alias("age")))
    cases = judged.join(ex.eligible_periods(admissions, icustays, patients).select("hadm_id").distinct(), "hadm_id")
    controls = judged.join(icustays.select("hadm_id"), "hadm_id", "left_anti").dropna(subset=group)

    # The best control of each level, and the best one of another patient.
    per_patient = controls.groupBy(*group, "age", "subject_id").agg(F.min("hadm_id").alias("hadm_id"))
    found = F.sort_array(F.collect_list(F.struct("hadm_id", "subject_id")))
    place = F.row_number().over(Window.partitionBy(*group, "age").orderBy("hadm_id"))
    levels = (per_patient.withColumn("place", place).where("place <= 2")
              .groupBy(*group, "age").agg(found.alias("best")))
    level = F.struct("age", "best")
    wanted = cases.select(*group, "age").distinct()
    together = levels.unionByName(wanted, allowMissingColumns=True)
    # From a case's age, look both ways.  If the next level has nobody but the case's own
    # patient, so may those behind it: then the next level of anybody else counts.
    for name, direction in (("below", F.asc), ("above", F.desc)):
        ordered = Window.partitionBy(*group).orderBy(direction("age"), F.col("best").isNull())
        only = F.when(F.size("best") == 1, F.col("best")[0]["subject_id"])
        levels_so_far = F.last(F.when(F.col("best").isNotNull(), level), ignorenulls=True)
        before = levels_so_far.over(ordered.rowsBetween(Window.unboundedPreceding, -1))
        together = together.withColumn("before", before).withColumn("only", only)
        other = F.when(F.col("best").isNotNull() & ~F.coalesce(
            (F.size("before.best") == 1) & (F.col("before.best")[0]["subject_id"] == F.col("only")), F.lit(False)),
            F.col("before"))
        together = (together.withColumn(name, levels_so_far.over(ordered))
                    .withColumn(f"{name}_other", F.last(other, ignorenulls=True).over(ordered)).drop("before", "only"))
    sides = ["below", "below_other", "above", "above_other"]
    looked_up = together.where("best is null").select(*group, "age", F.array(*sides).alias("near"))

    def best_of(side):
        other = F.filter(side["best"], lambda c: c["subject_id"] != F.col("subject_id"))
        return F.when(F.size(other) > 0, F.struct(F.abs(side["age"] - F.col("age")).alias("gap"),
                                                  F.get(other, F.lit(0))["hadm_id"].alias("control")))

    match = F.array_min(F.filter(F.transform("near", best_of), lambda m: m.isNotNull()))
    return (cases.join(looked_up, [*group, "age"], "left").withColumn("match", match)
            .select("hadm_id", F.col("match.control").alias("control_hadm_id"),
                    (F.col("match.gap") / 100).alias("age_gap")))
