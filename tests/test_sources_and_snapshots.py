"""Schema checks on read, and snapshots that a rerun repairs after a stopped write."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from wardflow import jobs
from wardflow.sources import SchemaMismatch, read_table, table_path, tables
from wardflow.sources.snapshots import rebuild_snapshot, snapshot_path


def test_read_rejects_missing_and_mistyped_columns(spark, sf0001):
    events = spark.read.parquet(table_path(sf0001, "chartevents"))
    folder = tempfile.mkdtemp(prefix="schema-")
    events.drop("valuenum").write.parquet(f"{folder}/missing.parquet")
    events.withColumn("itemid", F.col("itemid").cast("string")) \
        .write.parquet(f"{folder}/mistyped.parquet")
    with pytest.raises(SchemaMismatch, match="missing column valuenum"):
        read_table(spark, "chartevents", f"{folder}/missing.parquet")
    with pytest.raises(SchemaMismatch, match="itemid is string"):
        read_table(spark, "chartevents", f"{folder}/mistyped.parquet")


def test_read_keeps_long_texts_byte_for_byte(spark, sf0001):
    import pyarrow.parquet as pq
    want = pq.read_table(table_path(sf0001, "noteevents")).column("text").to_pylist()
    got = [r.text for r in read_table(spark, "noteevents",
                                      table_path(sf0001, "noteevents")).collect()]
    assert sorted(got) == sorted(want)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rerun_replaces_a_snapshot_left_by_a_stopped_write(spark, sf0001):
    clean = _rows(jobs.extract_cohort(spark, sf0001))
    path = snapshot_path(spark, jobs.COHORT_SNAPSHOT)
    # A stopped run: a failing write job, plus a stray part file left in the folder.
    boom = F.udf(lambda h: h // 0, "long")
    failing = jobs.build_cohort(spark, sf0001).withColumn("hadm_id", boom("hadm_id"))
    with pytest.raises(Exception):
        failing.write.mode("overwrite").parquet(path)
    jobs.build_cohort(spark, sf0001).limit(5).write.mode("append").parquet(path)
    assert _rows(jobs.extract_cohort(spark, sf0001)) == clean
    assert _rows(jobs.extract_cohort(spark, sf0001)) == clean


def test_snapshot_is_returned_sorted(spark, sf0001):
    keys = [r.hadm_id for r in jobs.extract_measurements(spark, sf0001).collect()]
    assert keys == sorted(keys)
    keys = [r.hadm_id for r in jobs.extract_notes(spark, sf0001).collect()]
    assert keys == sorted(keys)


def test_rebuild_overwrites_rather_than_appends(spark):
    df = spark.range(10).withColumnRenamed("id", "hadm_id")
    rebuild_snapshot(spark, df, "overwrite_check", ["hadm_id"])
    assert rebuild_snapshot(spark, df, "overwrite_check", ["hadm_id"]).count() == 10


@pytest.mark.parametrize("bad", [lambda df: df.drop("valuenum"),
                                 lambda df: df.withColumn("valuenum", F.col("valuenum").cast("string"))])
@pytest.mark.parametrize("first", [True, False])
def test_a_part_file_that_departs_from_the_schema_fails(spark, sf0001, tmp_path, bad, first):
    events = spark.read.parquet(table_path(sf0001, "chartevents")).limit(50).coalesce(1)
    for part, rows in (("a", bad(events) if first else events), ("b", events if first else bad(events))):
        rows.write.parquet(f"{tmp_path}/{part}")
        (written,) = (tmp_path / part).glob("part-*.parquet")
        (tmp_path / "table").mkdir(exist_ok=True)
        written.rename(tmp_path / "table" / f"part-{part}.parquet")
    with pytest.raises(SchemaMismatch, match="valuenum"):
        read_table(spark, "chartevents", str(tmp_path / "table"))


def test_a_folder_of_good_parts_is_read_whole(spark, sf0001, tmp_path):
    events = spark.read.parquet(table_path(sf0001, "chartevents"))
    events.repartition(3).write.parquet(f"{tmp_path}/table")
    assert read_table(spark, "chartevents", f"{tmp_path}/table").count() == events.count()


def test_stores_of_spark_are_opened_without_it(monkeypatch, tmp_path):
    opened = []
    monkeypatch.setattr(tables.fs, "FileSystem", type("Opener", (), {"from_uri": staticmethod(opened.append)}))
    for uri in ("s3a://records/a b.parquet", "s3n://x/y", "hdfs://n/x", f"file://{tmp_path}"):
        tables.open_store(uri)
    assert opened == ["s3://records/a b.parquet", "s3://x/y", "hdfs://n/x", f"file://{tmp_path}"]
