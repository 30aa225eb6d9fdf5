"""Incremental maintenance of stored tables: merges by key and batch-wise refresh.

Plain Parquet has no MERGE, so both operations are built on dynamic
partition overwrite, which replaces only the partitions a write touches:

``merge_by_key``
    The stored table is partitioned by ranges of the key.  A batch rewrites
    only the key ranges it touches: the stored rows of those ranges whose
    keys the batch does not carry, plus the batch's rows (one per key).
    Event ids grow with time, so a batch of new events touches few ranges.
    All rows of a range meet in one task, which writes them to one file, so
    the number of files doesn't grow with the number of tasks and merges.
    Merging the same batch again leaves the table unchanged.

``refresh_by_batch``
    For extracts whose rows each depend on one input row and fixed tables
    (the documented measurement extract, the cohort extract), the rows of a
    new input batch are stored as their own partition, named by the batch.
    The names of applied batches are kept beside the snapshot, and a batch
    that comes again is skipped; the snapshot is the union of its batch
    partitions and equals a full rebuild.

The merge reads the partitions it replaces: new files are staged while the
job reads, and take the place of the old ones when all of its tasks are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.sources.snapshots import existing_snapshot

KEY_RANGE_COLUMN = "key_range"
BATCH_COLUMN = "batch"
DEFAULT_KEY_RANGE = 1 << 20
# Keys that a task of a merge may hold, unless a single range has more.
KEYS_PER_TASK = 1 << 19


# Batch names are stored in a folder that readers of the snapshot skip.
APPLIED_FOLDER = "_applied_batches"


def _overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def merge_by_key(batch: DataFrame, path: str, key: str = "row_id",
                 key_range: int = DEFAULT_KEY_RANGE) -> None:
    """Insert or replace the rows of ``batch`` in the table at ``path``, keyed by ``key``.

    Rows sharing a key within the batch must be copies; one of them is kept.
    """
    spark = batch.sparkSession
    incoming = batch.withColumn(KEY_RANGE_COLUMN, F.floor(F.col(key) / F.lit(key_range)).cast("long"))
    # A batch touches few ranges; as literals, they prune the partitions to read.
    touched = [r[0] for r in incoming.select(KEY_RANGE_COLUMN).distinct().collect()]
    if not touched:
        return
    rows = incoming.withColumn("arrived", F.lit(1))
    stored = existing_snapshot(spark, path)
    if stored is not None:
        rows = (stored.where(F.col(KEY_RANGE_COLUMN).isin(touched)).withColumn("arrived", F.lit(0))
                .unionByName(rows))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), len(touched) * key_range // KEYS_PER_TASK)
    newest_first = Window.partitionBy(KEY_RANGE_COLUMN, key).orderBy(F.desc("arrived"))
    merged = (rows.repartition(min(tasks, len(touched)), KEY_RANGE_COLUMN)
              .withColumn("place", F.row_number().over(newest_first)).where("place = 1")
              .drop("place", "arrived"))
    _overwrite_partitions(merged, path, KEY_RANGE_COLUMN)


def _read(spark: SparkSession, path: str, extra: str, like: DataFrame | None) -> DataFrame:
    stored = existing_snapshot(spark, path)
    if stored is not None:
        return stored.drop(extra)
    if like is None:
        raise ValueError(f"{path} holds no rows yet; pass a frame that has its columns")
    return spark.createDataFrame([], like.schema)


def read_merged(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """The merged table without its key-range partition column.

    While the table has no rows, its columns are those of ``like``.
    """
    return _read(spark, path, KEY_RANGE_COLUMN, like)


def refresh_by_batch(rows: DataFrame, path: str, batch_id: str) -> bool:
    """Store ``rows`` as the partition of batch ``batch_id``, unless that batch was applied before.

    Returns whether the batch was applied now.  The name is noted after the
    rows are in place: a batch stopped in between is applied again and then
    replaces its own partition.
    """
    spark = rows.sparkSession
    names = f"{path}/{APPLIED_FOLDER}"
    applied = existing_snapshot(spark, names)
    if applied is not None and not applied.where(F.col(BATCH_COLUMN) == batch_id).isEmpty():
        return False
    _overwrite_partitions(rows.withColumn(BATCH_COLUMN, F.lit(batch_id)), path, BATCH_COLUMN)
    spark.range(1).select(F.lit(batch_id).alias(BATCH_COLUMN)).write.mode("append").parquet(names)
    return True


def read_refreshed(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """The refreshed snapshot without its batch partition column.

    While the snapshot has no rows, its columns are those of ``like``.
    """
    return _read(spark, path, BATCH_COLUMN, like)
