"""Carrying the latest known values forward in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import dictionary as d
from wardflow.sources.snapshots import new_run_folder, read_snapshot, write_snapshot

_BLOCK = "time_block"


def timed(value: str | Column, time: str = "charttime") -> Column:
    """``value`` with its time, so that the largest of several is the latest one; NULL without a value.

    Of values of the same time the largest counts, NaN above all others.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.isNotNull(), F.struct(F.col(time).alias("time"), value.alias("value")))


def carry_latest(rows: DataFrame, time: str, block: Column, names=d.VARIABLE_NAMES,
                 key: str = "hadm_id") -> DataFrame:
    """Every row with the latest value of each of ``names`` among its key's rows up to its own ``time``.

    The columns ``names`` hold ``timed`` values and come back as plain ones; rows
    of the same time see each other.  ``block`` must not fall as ``time`` rises.
    A key may hold a large share of all rows, so each of its blocks is a task's
    work of its own: what the blocks before it ended with is found from one row per
    block and added afterwards.
    """
    spark = rows.sparkSession
    rows = rows.withColumn(_BLOCK, block)
    folder = new_run_folder(spark, "timed-values")
    write_snapshot(rows, folder)
    rows = read_snapshot(spark, folder, like=rows)
    others = [c for c in rows.columns if c not in {*names, key, _BLOCK}]
    earlier = Window.partitionBy(key).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(key, _BLOCK).agg(*[F.max(n).alias(n) for n in names])
              .select(key, _BLOCK, *[F.max(n).over(earlier).alias(f"{n}_before") for n in names]))
    within = (Window.partitionBy(key, _BLOCK).orderBy(time)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.select(key, _BLOCK, *others, *[F.max(n).over(within).alias(n) for n in names])
            .join(before, [key, _BLOCK])
            .select(key, *others, *[F.greatest(n, f"{n}_before")["value"].alias(n) for n in names]))
