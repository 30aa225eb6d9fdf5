"""Removing repeated deliveries of events and notes.

A repeated delivery is an exact copy, event id included, so the distinct rows
are the events delivered.  Spark plans this as a hash aggregation, so no row is
sorted.  Whole tables are dealt out by event id first, to more tasks the more
rows they have: a task that reads a large file would otherwise hold nearly all
of its rows in memory, since few of them are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of a whole table that one task compares.
ROWS_PER_TASK = 400_000


def drop_copies(df: DataFrame) -> DataFrame:
    """Each row once."""
    return df.distinct()


def _dealt_by_id(table: DataFrame) -> DataFrame:
    """The rows of a stored table with all copies of an event in one task."""
    tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return table.repartition(max(tasks, table.count() // ROWS_PER_TASK), "row_id")


def dedupe_chartevents(chartevents: DataFrame) -> DataFrame:
    """Chart events with repeated deliveries removed, one row per ``row_id``."""
    return drop_copies(_dealt_by_id(chartevents))


def dedupe_noteevents(noteevents: DataFrame) -> DataFrame:
    """Notes with repeated deliveries removed, one row per ``row_id``."""
    return drop_copies(_dealt_by_id(noteevents))
