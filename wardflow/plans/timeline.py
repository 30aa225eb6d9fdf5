"""One time-ordered record of what was charted and written about each admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.timecalc import hours_between
from wardflow.operators.dedupe import drop_copies
from wardflow.operators.measurements import long_values
from wardflow.plans import extracts as ex
from wardflow.sources.snapshots import new_run_folder


def _entries(admissions: DataFrame, icustays: DataFrame, chartevents: DataFrame, noteevents: DataFrame,
             patients: DataFrame) -> DataFrame:
    """Measurements and notes between admission and ICU entry, each once."""
    small = ex.periods_fit_broadcast(icustays)
    periods = ex.eligible_periods(admissions, icustays, patients).distinct()
    eligible = periods.select("hadm_id").distinct()
    within = lambda events: ex.period_join(
        periods, drop_copies(events.join(eligible, "hadm_id", "left_semi")), broadcast=small)
    measured = long_values(within(ex.measurement_events(chartevents, keep=("row_id",))),
                           ["hadm_id", "row_id", "charttime"])
    written = within(ex.note_events(noteevents, keep=("row_id",)))
    return measured.select(
        "hadm_id", F.lit("measurement").alias("source"), "row_id", "charttime",
        F.lower("variable").alias("name"), "value", F.lit(None).cast("string").alias("text"),
    ).union(written.select(
        "hadm_id", F.lit("note").alias("source"), "row_id", "charttime",
        F.col("category").alias("name"), F.lit(None).cast("double").alias("value"), "text"))


def admission_timeline(admissions: DataFrame, icustays: DataFrame, chartevents: DataFrame, noteevents: DataFrame,
                       patients: DataFrame) -> DataFrame:
    """The pre-ICU measurements and notes of each eligible admission in the order of their times.

    ``position`` counts 1, 2, 3, ... within an admission, measurements before
    notes of the same time.  ``name`` is the variable or the note's category and
    ``hours_since_same`` the time since the admission's previous entry of that name.

    An admission may hold a large share of all rows, so its entries are numbered
    day by day, each day starting from how many the days before it have.
    """
    spark = admissions.sparkSession
    path = new_run_folder(spark, "timeline-entries")
    entries = _entries(admissions, icustays, chartevents, noteevents, patients).withColumn(
        "day", F.to_date("charttime"))
    entries.write.parquet(path)
    entries = spark.read.schema(entries.schema).parquet(path)
    before = Window.partitionBy("hadm_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (entries.groupBy("hadm_id", "day").agg(F.count(F.lit(1)).alias("entries"))
            .select("hadm_id", "day", F.coalesce(F.sum("entries").over(before), F.lit(0)).alias("earlier")))
    same = Window.partitionBy("hadm_id", "source", "name").orderBy("charttime", "row_id")
    in_order = Window.partitionBy("hadm_id", "day").orderBy("charttime", "source", "row_id")
    return (entries.withColumn("previous", F.lag("charttime").over(same))
            .withColumn("place", F.row_number().over(in_order))
            .join(days, ["hadm_id", "day"])
            .select("hadm_id", (F.col("earlier") + F.col("place")).alias("position"), "source", "row_id", "charttime",
                    "name", "value", "text", hours_between("previous", "charttime").alias("hours_since_same")))
