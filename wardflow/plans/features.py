"""Modelling features and audits derived from the pre-ICU measurement extract.

All of them start from the kept (admission, stay, event) rows of the
documented reading.  The long form classifies each row with a broadcast
lookup in the fixed item-code dictionary, so nothing is widened to 32
columns only to be unpivoted again.  Aggregations are partial before their
shuffle, so the one very long admission is pre-aggregated in every task that
holds its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import dictionary as d
from wardflow.functions.timecalc import hours_between, whole_hours
from wardflow.operators.filters import item_allowlist
from wardflow.operators.joins import period_join
from wardflow.operators.measurements import classify_by_lookup, long_values
from wardflow.plans import extracts as ex


def measurements_long(rows: DataFrame, rules=d.RULES) -> DataFrame:
    """One row per filled variable value: hadm_id, charttime, variable, value."""
    return long_values(rows, ["hadm_id", "charttime"], rules)


def pre_icu_window_length(rows: DataFrame, rules=d.RULES) -> DataFrame:
    """Per admission in the extract: window from admission to first ICU entry and its contents."""
    classified = classify_by_lookup(rows, rules)
    return (classified.select("hadm_id", "admittime", "intime",
                              F.col("value").isNotNull().cast("long").alias("filled"))
            .groupBy("hadm_id")
            .agg(F.min("admittime").alias("admittime"), F.min("intime").alias("first_intime"),
                 F.count(F.lit(1)).alias("event_rows"),
                 F.sum("filled").cast("bigint").alias("filled_values"))
            .select("hadm_id", "admittime", "first_intime",
                    hours_between("admittime", "first_intime").alias("window_hours"),
                    "event_rows", "filled_values"))


def variable_coverage(rows: DataFrame, rules=d.RULES) -> DataFrame:
    """How often each of the 32 variables is filled, over rows and over admissions."""
    spark = rows.sparkSession
    long = measurements_long(rows, rules)
    # Counted per admission first, so one pass gives both the rows and the admissions.
    filled = (long.groupBy("variable", "hadm_id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("variable").agg(F.sum("n").alias("filled_rows"), F.count(F.lit(1)).alias("admissions")))
    total = rows.select("hadm_id").distinct().count()
    names = spark.createDataFrame([(n, i) for i, n in enumerate(d.VARIABLE_NAMES)],
                                  "variable string, position int")
    share = F.col("admissions") / F.lit(float(total)) if total else F.lit(0.0)
    return (names.join(filled, "variable", "left")
            .select("variable",
                    F.coalesce(F.col("filled_rows"), F.lit(0)).cast("bigint").alias("filled_rows"),
                    F.coalesce(F.col("admissions"), F.lit(0)).cast("bigint").alias("admissions"),
                    "position")
            .select("variable", "filled_rows", "admissions",
                    share.cast("double").alias("share_of_admissions"), "position")
            .orderBy("position").drop("position"))


def admission_variable_summary(rows: DataFrame, rules=d.RULES) -> DataFrame:
    """Per admission and variable: count, min, max, mean and sample standard deviation."""
    return (measurements_long(rows, rules).groupBy("hadm_id", "variable")
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("mean_value"),
                 F.stddev_samp("value").alias("sd_value")))


def last_value_before_icu(rows: DataFrame, rules=d.RULES) -> DataFrame:
    """Per admission and variable: the latest value (the largest one if several share the time)."""
    return (measurements_long(rows, rules).groupBy("hadm_id", "variable")
            .agg(F.max(F.struct("charttime", "value")).alias("last"),
                 F.count(F.lit(1)).alias("value_count"))
            .select("hadm_id", "variable", F.col("last.charttime").alias("last_time"),
                    F.col("last.value").alias("last_value"), "value_count"))


def _long_with_hour(rows: DataFrame, rules=d.RULES) -> DataFrame:
    timed = rows.withColumn("hour", whole_hours("admittime", "charttime"))
    return long_values(timed, ["hadm_id", "hour"], rules)


def hourly_variable_means(rows: DataFrame, rules=d.RULES) -> DataFrame:
    """Mean value per admission, variable and whole hour since hospital admission."""
    return (_long_with_hour(rows, rules).groupBy("hadm_id", "variable", "hour")
            .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n")))


def grid_partitions(df: DataFrame) -> int:
    """Tasks for generating a grid after its exchange: the session's shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def forward_filled_hourly_grid(rows: DataFrame, rules=d.RULES) -> DataFrame:
    """Every hour from admission to first ICU entry, each variable's last hourly mean carried on.

    The grid rows and the hourly means are stacked and ordered within one
    window per admission and variable (a mean sorts before the grid row of
    its hour), so carrying values forward needs no join.  The pre-aggregated
    means and one span row per admission and variable go through a single
    exchange by (admission, variable); the hours of the grid are generated
    from the span rows after it, inside the tasks that window them, and are
    never shuffled.  Partitioning by variable as well spreads a long
    admission's grid over many tasks.  The exchange has the session's shuffle
    partition count: adaptive coalescing would size the tasks by the few
    bytes shuffled, not by the grid each task then generates.
    """
    means = (hourly_variable_means(rows, rules)
             .select("hadm_id", "variable", "hour", "mean_value",
                     F.lit(None).cast("int").alias("last_hour")))
    names = F.array(*[F.lit(n) for n in d.VARIABLE_NAMES])
    spans = (rows.groupBy("hadm_id")
             .agg(F.min("admittime").alias("admittime"), F.min("intime").alias("first_intime"))
             .select("hadm_id", F.explode(names).alias("variable"),
                     F.lit(None).cast("int").alias("hour"),
                     F.lit(None).cast("double").alias("mean_value"),
                     whole_hours("admittime", "first_intime").alias("last_hour")))
    together = means.unionByName(spans).repartition(grid_partitions(rows), "hadm_id", "variable")
    is_span = F.col("last_hour").isNotNull()
    stacked = together.select(
        "hadm_id", "variable", "mean_value", is_span.cast("int").alias("grid"),
        F.explode(F.when(is_span, F.sequence(F.lit(0), F.col("last_hour")))
                  .otherwise(F.array(F.col("hour")))).alias("hour"))
    so_far = Window.partitionBy("hadm_id", "variable").orderBy("hour", "grid") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = stacked.select(
        "hadm_id", "hour", "variable", "grid",
        F.last("mean_value", ignorenulls=True).over(so_far).alias("value"),
        F.max(F.when(F.col("grid") == 0, F.col("hour"))).over(so_far).alias("seen_hour"))
    return (carried.where(F.col("grid") == 1)
            .select("hadm_id", "hour", "variable", "value",
                    F.coalesce(F.col("seen_hour") == F.col("hour"), F.lit(False))
                    .alias("observed")))


def rejected_value_audit(rows: DataFrame, rules=d.RULES) -> DataFrame:
    """Per vital-sign item code: kept rows, rows rejected by the ranges, rejected NULL values."""
    vitals = [r for r in rules if r.checked]
    code = d.var_code("itemid", tuple(vitals))
    vid = d.var_id("itemid", "valuenum", rules)
    tagged = (rows.select("itemid", "valuenum", code.alias("var_code"), vid.alias("var_id"))
              .where(F.col("var_code").isNotNull()))
    rejected = F.col("var_id").isNull()
    return (tagged.groupBy("var_code", "itemid")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count(F.when(rejected, 1)).alias("rejected_rows"),
                 F.count(F.when(rejected & F.col("valuenum").isNull(), 1))
                 .alias("null_value_rows"))
            .select(d.variable_name("var_code", rules).alias("variable"), "itemid",
                    "total_rows", "rejected_rows", "null_value_rows"))


def temperature_unit_audit(chartevents: DataFrame, rules=d.RULES) -> DataFrame:
    """Per temperature item code over all events: accepted as Celsius, converted from F, rejected."""
    codes = sorted({c for r in rules if r.column == "temp" for c in r.codes})
    vid = d.var_id("itemid", "valuenum", rules)
    temp_id = next(r.var_id for r in rules if r.column == "temp")
    accepted = F.col("var_id") == temp_id
    return (chartevents.where(F.col("itemid").isin(codes))
            .select("itemid", "valuenum", vid.alias("var_id"))
            .groupBy("itemid")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(accepted, 1)).alias("accepted"),
                 F.count(F.when(accepted & (F.col("valuenum") < 50), 1)).alias("celsius_kept"),
                 F.count(F.when(accepted & (F.col("valuenum") > 70), 1))
                 .alias("fahrenheit_converted"))
            .withColumn("rejected", F.col("rows") - F.col("accepted")))


def late_event_report(admissions: DataFrame, icustays: DataFrame, chartevents: DataFrame,
                      patients: DataFrame) -> DataFrame:
    """Allowlisted pre-ICU events of eligible stays that were stored only after ICU entry."""
    periods = ex.eligible_periods(admissions, icustays, patients)
    events = item_allowlist(chartevents).select("hadm_id", "row_id", "itemid", "charttime",
                                                "storetime")
    small = ex.periods_fit_broadcast(icustays)
    return (period_join(periods, events, broadcast=small)
            .where(F.col("storetime") > F.col("intime"))
            .select("hadm_id", "row_id", "itemid", "charttime", "storetime", "intime",
                    hours_between("intime", "storetime").alias("hours_late"))
            .distinct())
