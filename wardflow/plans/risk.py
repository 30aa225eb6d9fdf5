"""The risk of ICU entry, hour by hour, for every adult admission.

The extracts describe admissions that reached the ICU.  A warning must also stay
silent for those that never do, so here all adult admissions are followed until
ICU entry or discharge, with nothing but what had been recorded by each hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import dictionary as d
from wardflow.functions.timecalc import MICROS_PER_HOUR, micros_between, whole_hours
from wardflow.operators.carrying import carry_latest, timed
from wardflow.operators.filters import item_allowlist, valid_chart_events
from wardflow.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, period_join
from wardflow.operators.measurements import classify_by_lookup
from wardflow.plans.studies import admissions_at_risk

HORIZON_HOURS = 24
#: Hours of an admission that one task carries values through.
BLOCK_HOURS = 7 * 24
#: Patients whose id this divides are held out.
HELD_OUT_DIVISOR = 5

#: National Early Warning Score: up to which value, inclusive, how many points; the last are for anything above.
EARLY_WARNING_POINTS = {
    "resp": ([(8, 3), (11, 1), (20, 0), (24, 2)], 3),
    "spo2": ([(91, 3), (93, 2), (95, 1)], 0),
    "temp": ([(35, 3), (36, 1), (38, 0), (39, 1)], 2),
    "sbp": ([(90, 3), (100, 2), (110, 1), (219, 0)], 3),
    "hr": ([(40, 3), (50, 1), (90, 0), (110, 1), (130, 2)], 3),
}
HIGHEST_SCORE = 15


def hour_known(*times: str) -> Column:
    """Whole hours from admission until all of ``times`` have passed, rounded up; NULL if one is unknown."""
    complete = F.lit(True)
    for time in times:
        complete = complete & F.col(time).isNotNull()
    return F.when(complete, -whole_hours(F.greatest(*times), F.col("admittime")))


def hourly_risk(admissions: DataFrame, icustays: DataFrame, chartevents: DataFrame,
                patients: DataFrame) -> DataFrame:
    """``icu_risk_examples`` with ``micros_to_entry``, from admission to the first ICU entry; NULL without one."""
    followed = admissions_at_risk(admissions, icustays, patients).select(
        "hadm_id", "subject_id", "admittime", "first_intime", F.coalesce("first_intime", "dischtime").alias("until"))
    events = item_allowlist(valid_chart_events(chartevents)).select(
        "hadm_id", "itemid", "charttime", "storetime", "valuenum")
    small = fits_broadcast(admissions.select("hadm_id"), DEFAULT_BROADCAST_ROWS)
    known = (period_join(followed, events, end="until", broadcast=small)
             .withColumn("hour", hour_known("charttime", "storetime"))
             .where(F.col("hour") * F.lit(MICROS_PER_HOUR) < micros_between("admittime", "until")))
    value = timed("value")
    # One row per hour before anything is put in order; repeated deliveries are gone with it.
    hours = (classify_by_lookup(known).groupBy("hadm_id", "hour")
             .agg(F.first("subject_id").alias("subject_id"),
                  F.first(micros_between("admittime", "first_intime")).alias("micros_to_entry"),
                  *[F.max(F.when(F.col("variable") == n, value)).alias(n) for n in d.VARIABLE_NAMES]))
    carried = carry_latest(hours, "hour", F.floor(F.col("hour") / BLOCK_HOURS))
    soon = F.col("micros_to_entry") <= (F.col("hour") + HORIZON_HOURS) * F.lit(MICROS_PER_HOUR)
    held_out = F.col("subject_id") % HELD_OUT_DIVISOR == 0
    return carried.select("hadm_id", "subject_id", "hour", *d.VARIABLE_NAMES,
                          F.coalesce(soon, F.lit(False)).alias("enters_icu_24h"),
                          F.when(held_out, "test").otherwise("train").alias("split"), "micros_to_entry")


def icu_risk_examples(admissions: DataFrame, icustays: DataFrame, chartevents: DataFrame,
                      patients: DataFrame) -> DataFrame:
    """One example per hour in which something about an adult admission became known.

    ``hour`` counts from admission and is when the example is judged: each
    variable column holds the latest value both charted and stored by then, and
    ``enters_icu_24h`` tells whether ICU entry follows within 24 hours.  All
    examples of a patient are in the same ``split``.
    """
    return hourly_risk(admissions, icustays, chartevents, patients).drop("micros_to_entry")


def early_warning_points(name: str) -> Column:
    """The early warning points of one vital sign; none while it isn't known."""
    bands, above = EARLY_WARNING_POINTS[name]
    value = F.round(name, 1) if name == "temp" else F.col(name)
    points = F.when(value.isNull(), 0)
    for highest, given in bands:
        points = points.when(value <= highest, given)
    return points.otherwise(above)


def early_warning_score() -> Column:
    """The sum of an example's early warning points."""
    return sum((early_warning_points(name) for name in EARLY_WARNING_POINTS), F.lit(0))


def early_warning_lead_times(examples: DataFrame) -> DataFrame:
    """For each alarm threshold of the early warning score, who would have been announced and how early.

    ``examples`` come from ``hourly_risk``.  One row per threshold: admissions
    that entered the ICU and that stayed out, those of each that were warned, and
    the mean hours from first warning to ICU entry.
    """
    thresholds = range(1, HIGHEST_SCORE + 1)
    first = {k: f"first_{k}" for k in thresholds}
    admissions = (examples.withColumn("score", early_warning_score()).groupBy("hadm_id")
                  .agg(F.first("micros_to_entry").alias("entry"),
                       *[F.min(F.when(F.col("score") >= k, F.col("hour"))).alias(first[k]) for k in thresholds]))
    entered = F.col("entry").isNotNull()
    per_threshold = []
    for k in thresholds:
        warned = F.col(first[k]).isNotNull()
        lead = F.col("entry") / MICROS_PER_HOUR - F.col(first[k])
        per_threshold.append(F.struct(
            F.lit(k).alias("threshold"), F.count_if(entered).alias("entered"),
            F.count_if(entered & warned).alias("entered_warned"), F.count_if(~entered).alias("stayed_out"),
            F.count_if(~entered & warned).alias("stayed_out_warned"), F.avg(lead).alias("mean_lead_hours")))
    return admissions.agg(F.array(*per_threshold).alias("rows")).select(F.inline("rows"))
