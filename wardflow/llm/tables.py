"""Access to the corpus tables and to shared storage for intermediate results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.snapshots import new_run_folder


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ``labels``, ...) under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later stages then start from files that every executor can read, so a lost
    executor costs the tasks it ran and not the whole lineage.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Bits of an id filter: 8 MB, however many ids it stands for.
FILTER_BITS = 1 << 26


def id_filter(ids: DataFrame, column: str) -> Column:
    """A condition that holds for all ids in ``ids`` and for few others.

    Keeps rows out of a shuffle that a join would drop after it.  The filter's
    size is fixed: with very many ids it lets more rows through, never fewer.
    """
    slot = f"pmod(xxhash64({column}), {FILTER_BITS})"
    words = (ids.select(F.expr(slot).alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()

    @F.arrow_udf("boolean")
    def among(slots: pa.Array) -> pa.Array:
        slot = slots.to_numpy()
        return pa.array(table[slot // 64] >> (slot % 64) & 1 == 1)

    return among(F.expr(slot))
