"""Deduplication of an event stream, over hand-written batches."""

from __future__ import annotations

from wardflow.streaming import extracts as streams


def test_each_id_is_looked_up_once_and_emitted_once(spark, tmp_path):
    """Copies come in the same batch and in a later one; events without an id count as copies."""
    batches = [[1, 2, 2, None], [2, 3, None, 4]]
    for i, ids in enumerate(batches):
        spark.createDataFrame([(x,) for x in ids], "row_id long").coalesce(1).write.parquet(f"{tmp_path}/in/batch={i}")
    arriving = spark.readStream.schema("row_id long").option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
    query = streams.append_to_table(streams.deduplicated_stream(arriving), f"{tmp_path}/out", f"{tmp_path}/progress")
    query.awaitTermination()
    assert sorted(r.row_id or 0 for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [0, 1, 2, 3, 4]
    lookups = [s["customMetrics"]["rocksdbGetCount"] for p in query.recentProgress for s in p["stateOperators"]]
    assert sum(lookups) == sum(map(len, batches))


def test_a_chosen_count_of_state_rows_is_kept(spark):
    key = streams.COUNT_STATE_ROWS_KEY
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        streams.prefer_rocksdb_state(spark)
        assert spark.conf.get(key) == "true"
    finally:
        spark.conf.unset(key)
        if before is not None:
            spark.conf.set(key, before)
