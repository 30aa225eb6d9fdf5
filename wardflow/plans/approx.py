"""Approximate summaries that stay cheap at any scale.

Quantiles use Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna
summary per group, partial per task), distinct counts use HyperLogLog++
(``approx_count_distinct``), and frequent items use a partial grouped
count, all in one pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error at most 1 / ACCURACY of the group size.
ACCURACY = 10_000


def variable_quantiles_approx(long_values: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per variable: n and approximate 5th, 25th, 50th, 75th and 95th percentiles."""
    qs = F.percentile_approx("value", [0.05, 0.25, 0.5, 0.75, 0.95], accuracy)
    return (long_values.groupBy("variable")
            .agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
            .select("variable", "n", *[F.col("q")[i].alias(name) for i, name in
                                       enumerate(("p05", "p25", "p50", "p75", "p95"))]))


def distinct_admissions_per_item_approx(chartevents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per item code: exact row count and an estimate of the distinct admissions charting it."""
    return (chartevents.groupBy("itemid")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("hadm_id", rsd).alias("admissions")))


def frequent_items_approx(chartevents: DataFrame, share: float = 0.01) -> DataFrame:
    """Item codes making up at least ``share`` of all events, with their counts, in one pass.

    The per-item counts are partial aggregates; the total comes from the
    small per-item result, not from a second scan.
    """
    counts = chartevents.groupBy("itemid").agg(F.count(F.lit(1)).alias("est_rows"))
    total = F.sum("est_rows").over(Window.partitionBy(F.lit(0)))
    return (counts.withColumn("total", total)
            .where(F.col("est_rows") >= F.col("total") * F.lit(share))
            .select("itemid", "est_rows"))


def median_age_by_admission_type_approx(ages: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per admission type: exact admissions and approximate quartiles of age at admission."""
    qs = F.percentile_approx("admission_age", [0.25, 0.5, 0.75], accuracy)
    return (ages.groupBy("admission_type")
            .agg(F.count(F.lit(1)).alias("admissions"), qs.alias("q"))
            .select("admission_type", "admissions", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q75")))
