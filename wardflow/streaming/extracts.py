"""Structured Streaming versions of the extracts and of event deduplication.

Chart events and notes arrive as files in a folder; the admission, stay and
patient tables are held fixed.  Under the documented reading every event's
output rows depend only on that event and the fixed tables, so the
streaming extract is a stateless stream-static join against the eligible
observation periods, appended to a Parquet table.  The file sink and the
checkpoint together make each micro-batch land exactly once, so a stopped
query resumes from its recorded progress without losing or repeating rows.

Deduplication keeps every event id seen so far in the state store; no
watermark bounds it, because a resent copy may arrive at any later time.
At scale that state belongs in the RocksDB state store, which these
functions select when the session has no provider configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardflow.functions import dictionary as d
from wardflow.operators.filters import item_allowlist, valid_chart_events, valid_notes
from wardflow.operators.joins import period_join
from wardflow.plans import extracts as ex
from wardflow.sources.schemas import CHARTEVENTS, NOTEEVENTS
from wardflow.sources.snapshots import existing_snapshot

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state on local disk (RocksDB) unless a provider is already chosen.

    RocksDB doesn't count its rows unless the session asks for it: to keep the count,
    it would look up every key once more before writing it.  A stream's progress then
    reports 0 as the total of state rows.
    """
    current = spark.conf.get(STATE_STORE_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
    if spark.conf.get(COUNT_STATE_ROWS_KEY, None) is None:
        spark.conf.set(COUNT_STATE_ROWS_KEY, "false")


def read_stream(spark: SparkSession, folder: str, schema: StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def chartevent_stream(spark: SparkSession, folder: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, folder, CHARTEVENTS, files_per_trigger)


def note_stream(spark: SparkSession, folder: str,
                files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, folder, NOTEEVENTS, files_per_trigger)


def measurement_rows_stream(events: DataFrame, admissions: DataFrame, icustays: DataFrame,
                            patients: DataFrame, rules=d.RULES) -> DataFrame:
    """Documented extract rows of a chart-event stream, in wide form."""
    periods = ex.eligible_periods(admissions, icustays, patients)
    kept = item_allowlist(valid_chart_events(events)) \
        .select("hadm_id", "charttime", "itemid", "valuenum")
    rows = period_join(periods, kept, broadcast=ex.periods_fit_broadcast(icustays))
    classified = rows.select("hadm_id", "charttime", "valuenum",
                             d.var_id("itemid", "valuenum", rules).alias("var_id"))
    return classified.select("hadm_id", F.col("charttime").alias("ce_charttime"),
                             *d.wide_columns("var_id", "valuenum", rules))


def note_rows_stream(notes: DataFrame, admissions: DataFrame, icustays: DataFrame,
                     patients: DataFrame) -> DataFrame:
    """Documented extract rows of a note stream."""
    periods = ex.eligible_periods(admissions, icustays, patients)
    kept = valid_notes(notes).select("hadm_id", "charttime", "category", "description", "text")
    rows = period_join(periods, kept, broadcast=ex.periods_fit_broadcast(icustays))
    return rows.select("hadm_id", "intime", "admittime", F.col("charttime").alias("ne_charttime"),
                       "category", "description", "text")


def deduplicated_stream(events: DataFrame, key: str = "row_id") -> DataFrame:
    """Each event id once, however late its copies arrive (state kept for every id)."""
    prefer_rocksdb_state(events.sparkSession)
    return events.dropDuplicates([key])


def hourly_item_counts_stream(events: DataFrame) -> DataFrame:
    """Running distinct-event counts per admission, hour window and item code.

    Copies are removed first, so each count is of distinct event ids; rows
    without a chart time are ignored.
    """
    unique = deduplicated_stream(events.select("row_id", "hadm_id", "itemid", "charttime"))
    return (unique.where(F.col("charttime").isNotNull())
            .groupBy("hadm_id", F.window("charttime", "1 hour").start.alias("window_start"),
                     "itemid")
            .agg(F.count(F.lit(1)).alias("events")))


def hourly_event_counts(item_counts: DataFrame) -> DataFrame:
    """Per admission and hour window: distinct events and distinct item codes."""
    return (item_counts.groupBy("hadm_id", "window_start")
            .agg(F.sum("events").cast("bigint").alias("events"),
                 F.count(F.lit(1)).alias("items")))


def append_to_table(rows: DataFrame, path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append a stream's rows to the Parquet table at ``path`` with exactly-once progress."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


# With more than 200 receivers, Spark's shuffle would hold all that a task reads in memory.
MOST_TASKS = 200
# Groups of a running aggregation that one task keeps, while that takes at most ``MOST_TASKS`` tasks.
GROUPS_PER_TASK = 1_000_000
PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def state_tasks(spark: SparkSession, groups: int) -> int:
    """How many tasks should share the state of an aggregation that may come to ``groups`` groups."""
    return max(int(spark.conf.get(PARTITIONS_KEY)), min(-(-groups // GROUPS_PER_TASK), MOST_TASKS))


def replace_table_each_batch(rows: DataFrame, path: str, checkpoint: str, finish=None,
                             available_now: bool = True, tasks: int | None = None) -> StreamingQuery:
    """Run a complete-mode aggregation, storing its whole current result after every batch.

    ``finish`` turns the aggregation's result into the stored table.  Each
    write replaces the table in full, so re-running a batch after a failure
    leaves the same table.  ``tasks`` share the groups, by default as many as
    the session's shuffles have; a stream keeps the number of its first start,
    so choose it for all that will arrive (see ``state_tasks``).
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(path)

    writer = (rows.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(store))
    if available_now:
        writer = writer.trigger(availableNow=True)
    # A stream takes over the session's settings as it starts.
    conf = rows.sparkSession.conf
    usual = conf.get(PARTITIONS_KEY)
    conf.set(PARTITIONS_KEY, tasks or usual)
    try:
        return writer.start()
    finally:
        conf.set(PARTITIONS_KEY, usual)


SUBJECT_BUCKET = "subject_bucket"
BATCH_ID = "batch_id"
DEFAULT_SUBJECT_BUCKETS = 64
# Rows that a task sorts to write them by bucket, while that takes at most ``MOST_TASKS`` tasks.
ROWS_PER_TASK = 400_000


def _bucket_of(subject: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(subject)), F.lit(buckets)).cast("int")


def _dealt_by_bucket(rows: DataFrame, by: list[str], largest: int, buckets: int) -> DataFrame:
    """``rows`` with each task holding a part of one patient bucket, of which the largest has ``largest`` rows.

    A write by bucket sorts all rows of a task, however large the files are that it read.
    """
    parts = max(1, min(-(-largest // ROWS_PER_TASK), MOST_TASKS // buckets))
    part = F.pmod(F.xxhash64(*by), F.lit(parts))
    return rows.repartitionById(buckets * parts, (F.col(SUBJECT_BUCKET) * parts + part).cast("int"))


def as_written_measurements_stream(events: DataFrame, admissions: DataFrame,
                                   icustays: DataFrame, patients: DataFrame, events_path: str,
                                   snapshot_path: str, checkpoint: str,
                                   buckets: int = DEFAULT_SUBJECT_BUCKETS,
                                   available_now: bool = True) -> StreamingQuery:
    """Keep the as-written measurement extract current over a chart-event stream.

    Under the as-written reading, "first stay" and "previous admission" are
    judged over the events that have arrived, so a new event can change a
    patient's earlier rows.  A patient's rows depend only on that patient's
    events, so each micro-batch

    1. stores its events, partitioned by patient bucket and batch id (a
       replayed batch overwrites its own partitions, so it is never stored
       twice);
    2. recomputes the extract for the patient buckets the batch touched,
       reading only those buckets' events (partition pruning); and
    3. replaces those buckets of the snapshot.

    A touched bucket whose patients no longer have rows keeps one marker row
    with a NULL ``hadm_id`` so that its old rows are replaced; readers use
    ``read_as_written_snapshot``, which drops it.
    """
    spark = events.sparkSession
    owners = admissions.select("hadm_id", F.col("subject_id").alias("owner"))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        tagged = (batch.join(owners, "hadm_id")
                  .withColumn(SUBJECT_BUCKET, _bucket_of("owner", buckets))
                  .drop("owner").withColumn(BATCH_ID, F.lit(batch_id)))
        # At most ``buckets`` rows come back to the driver.
        arrived = dict(tagged.groupBy(SUBJECT_BUCKET).agg(F.count("*")).collect())
        touched = list(arrived)
        if not touched:
            return
        (_dealt_by_bucket(tagged, ["row_id"], max(arrived.values()), buckets)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(SUBJECT_BUCKET, BATCH_ID).parquet(events_path))
        kept = spark.read.schema(tagged.schema).parquet(events_path).where(F.col(SUBJECT_BUCKET).isin(touched))
        largest = kept.groupBy(SUBJECT_BUCKET).agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
        stored = kept.drop(SUBJECT_BUCKET, BATCH_ID)
        adm = admissions.where(_bucket_of("subject_id", buckets).isin(touched))
        rows = ex.extract_measurements(adm, icustays, stored, patients, mode=ex.AS_WRITTEN,
                                       ordered=False)
        bucket_of_admission = adm.select(
            "hadm_id", _bucket_of("subject_id", buckets).alias(SUBJECT_BUCKET))
        rows = rows.join(bucket_of_admission, "hadm_id")
        markers = spark.createDataFrame([(b,) for b in touched], f"{SUBJECT_BUCKET} int")
        for field in rows.schema.fields:
            if field.name != SUBJECT_BUCKET:
                markers = markers.withColumn(field.name, F.lit(None).cast(field.dataType))
        out = rows.unionByName(markers)
        (_dealt_by_bucket(out, ["hadm_id", "ce_charttime"], largest, buckets)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(SUBJECT_BUCKET).parquet(snapshot_path))

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_as_written_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The streamed as-written extract, without bucket markers or the bucket column.

    It has no rows until the first event of a known admission arrives.
    """
    stored = existing_snapshot(spark, snapshot_path)
    if stored is None:
        variables = [f"{name} double" for name in d.VARIABLE_NAMES]
        return spark.createDataFrame([], ", ".join(["hadm_id long", "ce_charttime timestamp_ntz", *variables]))
    return stored.where(F.col("hadm_id").isNotNull()).drop(SUBJECT_BUCKET)
