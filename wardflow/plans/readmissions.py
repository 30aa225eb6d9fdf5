"""Readmission structure: outcome chains and index admissions with an anchored washout.

``readmission_chains`` needs only ordered windows.  The anchored washout is
sequential by nature: whether an admission is an index admission depends on
which earlier ones were.  So each patient's admissions, a few dozen at most, are
brought into order and walked through once, patients in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.timecalc import MICROS_PER_HUNDREDTH_DAY, micros_between
from wardflow.operators.eligibility import MIN_GAP_DAYS, readmission_gap


def min_gap_micros(min_gap_days: float = MIN_GAP_DAYS) -> int:
    """Smallest interval in microseconds whose two-decimal rounded day count reaches the minimum."""
    hundredths = round(min_gap_days * 100)
    return hundredths * MICROS_PER_HUNDREDTH_DAY - MICROS_PER_HUNDREDTH_DAY // 2


def _epoch_micros(col: str):
    return micros_between(F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), F.col(col))


def readmission_chains(admissions: DataFrame, min_gap_days: float = MIN_GAP_DAYS) -> DataFrame:
    """Groups each patient's admissions into chains of readmissions under ``min_gap_days`` apart."""
    gaps = readmission_gap(admissions.select("hadm_id", "subject_id", "admittime"))
    start = F.col("gap_days").isNull() | (F.col("gap_days") >= F.lit(min_gap_days))
    so_far = Window.partitionBy("subject_id").orderBy("admittime", "hadm_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chained = gaps.withColumn(
        "chain_hadm_id", F.last(F.when(start, F.col("hadm_id")), ignorenulls=True).over(so_far))
    in_chain = Window.partitionBy("subject_id", "chain_hadm_id")
    return chained.select(
        "hadm_id", "subject_id", "chain_hadm_id",
        F.row_number().over(in_chain.orderBy("admittime", "hadm_id")).alias("chain_position"),
        F.count(F.lit(1)).over(in_chain).cast("int").alias("chain_length"))


def index_admissions_anchored(admissions: DataFrame,
                              min_gap_days: float = MIN_GAP_DAYS) -> DataFrame:
    """Index admissions when the washout runs from the last index admission.

    Returns hadm_id, subject_id, anchor_hadm_id (the index admission each one
    falls under, itself when index) and is_index.
    """
    visits = (admissions.select("subject_id", F.struct(_epoch_micros("admittime").alias("t"), "hadm_id").alias("visit"))
              .groupBy("subject_id").agg(F.sort_array(F.collect_list("visit")).alias("visits")))
    none = F.lit(None).cast("long")
    start = F.struct(none.alias("t"), none.alias("anchor"),
                     F.array().cast("array<struct<hadm_id:bigint,anchor:bigint>>").alias("seen"))

    def step(state, visit):
        index = state["t"].isNull() | (visit["t"] - state["t"] >= min_gap_micros(min_gap_days))
        anchor = F.when(index, visit["hadm_id"]).otherwise(state["anchor"])
        seen = F.struct(visit["hadm_id"].alias("hadm_id"), anchor.alias("anchor"))
        return F.struct(F.when(index, visit["t"]).otherwise(state["t"]).alias("t"), anchor.alias("anchor"),
                        F.concat(state["seen"], F.array(seen)).alias("seen"))

    walked = visits.select("subject_id", F.explode(F.aggregate("visits", start, step)["seen"]).alias("at"))
    return walked.select("at.hadm_id", "subject_id", F.col("at.anchor").alias("anchor_hadm_id"),
                         (F.col("at.hadm_id") == F.col("at.anchor")).alias("is_index"))
