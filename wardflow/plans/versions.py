"""Rerunning a study on data that has grown, and what that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.plans import extracts as ex
from wardflow.sources.versions import latest_version, publish_version, read_version


def changed_groups(before: DataFrame, after: DataFrame, key: str = "hadm_id") -> DataFrame:
    """How the rows of each ``key`` differ between two versions of a table.

    Equal rows of both versions are paired off one to one, NULL being equal to
    NULL.  Each key with rows left over gets one row: all its rows before and
    after, those left over on either side, and whether it has ``entered``,
    ``left`` or ``changed``.
    """
    def side(rows: DataFrame, old: int) -> DataFrame:
        return rows.select(F.col(key), F.struct(*before.columns).alias("content"),
                           F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    # Copies add up within each task first, so a key with very many rows isn't gathered anywhere.
    contents = (side(before, 1).union(side(after, 0)).groupBy(key, "content")
                .agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    return (contents.groupBy(key)
            .agg(F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"),
                 F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("rows_removed"),
                 F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("rows_added"))
            .where("rows_removed + rows_added > 0")
            .withColumn("change", F.when(F.col("rows_before") == 0, "entered")
                        .when(F.col("rows_after") == 0, "left").otherwise("changed")))


def publish_measurements(admissions: DataFrame, icustays: DataFrame, chartevents: DataFrame,
                         patients: DataFrame, path: str) -> DataFrame:
    """Store the measurement extract as the next version under ``path``; return what it changed.

    Eligibility is judged over the matched events, so events that arrive late can
    bring in or expel whole admissions.  With the first version, all have entered.
    """
    spark = chartevents.sparkSession
    current = latest_version(spark, path)
    version = publish_version(ex.extract_measurements(admissions, icustays, chartevents, patients, ordered=False), path)
    after = read_version(spark, path, version)
    return changed_groups(read_version(spark, path, current) if current else after.limit(0), after)
