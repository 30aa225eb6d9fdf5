"""Stored snapshots of extract results and the shared folders they live in.

A snapshot is a Parquet folder that is always rebuilt in full: writes use
``mode("overwrite")`` so a rerun replaces what an earlier or interrupted run
left behind instead of appending to it.  Spark's file commit protocol stages
task output and only publishes it at job commit, so a stopped run never
leaves a mix of two runs once the rerun has committed.

Locations come from the session, never from a machine-local temporary
folder: snapshots go under ``wardflow.snapshot.root`` when set, otherwise
under the warehouse folder (``spark.sql.warehouse.dir``), which a cluster
points at shared storage.  Checkpoints and streaming progress go under the
session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_ROOT_KEY = "wardflow.snapshot.root"


def snapshot_root(spark: SparkSession) -> str:
    root = spark.conf.get(SNAPSHOT_ROOT_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def snapshot_path(spark: SparkSession, name: str) -> str:
    """Where the snapshot called ``name`` is stored."""
    return f"{snapshot_root(spark)}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Only a local
    session may leave it unset; a folder under the warehouse is then chosen and
    set.  On a cluster that folder might be on each machine's own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{snapshot_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, path: str) -> None:
    """Store ``df`` at ``path``, replacing any earlier snapshot in full."""
    df.write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a stored snapshot; with ``like``, read it with that frame's schema."""
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.schema)
    return reader.parquet(path)


def existing_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None while no write to it was completed with rows."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def rebuild_snapshot(spark: SparkSession, df: DataFrame, name: str,
                     sort_by: list[str] | None = None) -> DataFrame:
    """Rebuild the snapshot ``name`` from ``df`` and return it as stored.

    ``sort_by`` orders the returned rows.  Each stored file is sorted by the
    same keys within itself (no extra shuffle, and tight Parquet min/max
    statistics for filters on those keys); the global order is applied when
    the snapshot is read back, since Parquet files carry no order between them.
    """
    path = snapshot_path(spark, name)
    write_snapshot(df.sortWithinPartitions(*sort_by) if sort_by else df, path)
    stored = read_snapshot(spark, path, like=df)
    return stored.orderBy(*sort_by) if sort_by else stored
