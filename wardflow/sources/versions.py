"""Versioned snapshots: every rebuild is kept, and the latest complete one is current.

A version's rows go to a folder of their own.  Only when all of them are stored
is the version listed in the small table ``published`` beside it, and readers
go by that list.  So a rebuild that stops halfway changes nothing for them, and
what was read for an earlier result can be read again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow.sources.snapshots import existing_snapshot

PUBLISHED = "version long, folder string, columns string"


def latest_version(spark: SparkSession, path: str) -> int:
    """The number of the current version under ``path``, counted from 1; 0 while there is none."""
    published = existing_snapshot(spark, f"{path}/published")
    return 0 if published is None else published.agg({"version": "max"}).first()[0] or 0


def publish_version(df: DataFrame, path: str) -> int:
    """Store ``df`` as the next version under ``path``, make it current and return its number.

    Expects one writer at a time for each ``path``.
    """
    spark, folder = df.sparkSession, f"rows-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    version = latest_version(spark, path) + 1
    entry = spark.createDataFrame([(version, folder, df.schema.json())], PUBLISHED)
    entry.coalesce(1).write.mode("append").parquet(f"{path}/published")
    return version


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The rows of one version, the current one unless ``version`` is given."""
    wanted = version or latest_version(spark, path)
    published = existing_snapshot(spark, f"{path}/published")
    entry = None if published is None else published.where(published.version == wanted).first()
    if entry is None:
        raise ValueError(f"{path} has no version {wanted}")
    return spark.read.schema(StructType.fromJson(json.loads(entry.columns))).parquet(f"{path}/{entry.folder}")
