"""Cutting a study's own copy out of the source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.schemas import TABLE_SCHEMAS
from wardflow.sources.snapshots import write_snapshot
from wardflow.sources.tables import read_named, read_table, table_path


def cohort_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of each source table that belong to the patients of the cohort list.

    All admissions of these patients count, listed or not, since eligibility
    depends on earlier ones.  Stays, events and notes are kept if they name such
    a patient or such an admission.  Rows and repeats stay as they are.
    """
    admissions = tables["admissions"]
    people = (admissions.join(tables["notes_all_adms"], "hadm_id", "left_semi")
              .select("subject_id").dropna().distinct())
    theirs = admissions.join(people, "subject_id", "left_semi").select("hadm_id").dropna().distinct()

    def of_either(rows: DataFrame) -> DataFrame:
        marked = (rows.join(people.withColumn("of_patient", F.lit(True)), "subject_id", "left")
                  .join(theirs.withColumn("of_admission", F.lit(True)), "hadm_id", "left"))
        return marked.where("of_patient or of_admission").select(*rows.columns)

    return {"patients": tables["patients"].join(people, "subject_id", "left_semi").select(*tables["patients"].columns),
            "admissions": admissions.join(people, "subject_id", "left_semi").select(*admissions.columns),
            "notes_all_adms": tables["notes_all_adms"].join(theirs, "hadm_id", "left_semi"),
            **{name: of_either(tables[name]) for name in ("icustays", "chartevents", "noteevents")}}


def copy_cohort_tables(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Store the cohort's rows of all source tables under ``target``, ready for every job.

    Earlier copies there are replaced.  Returns, per table, how many rows the
    source and the copy have.
    """
    if target.rstrip("/") == data_dir.rstrip("/"):
        raise ValueError("the copies would replace the tables that they are made from")
    tables = dict(zip(TABLE_SCHEMAS, read_named(spark, data_dir, *TABLE_SCHEMAS)))
    counts = []
    for name, rows in cohort_rows(tables).items():
        write_snapshot(rows, table_path(target, name))
        copy = read_table(spark, name, table_path(target, name))
        for table, source, kept in ((tables[name], 1, 0), (copy, 0, 1)):
            n = F.count(F.lit(1))
            counts.append(table.agg((n * source).alias("source_rows"), (n * kept).alias("kept_rows"))
                          .select(F.lit(name).alias("table_name"), "source_rows", "kept_rows"))
    return (reduce(DataFrame.union, counts).groupBy("table_name")
            .agg(F.sum("source_rows").alias("source_rows"), F.sum("kept_rows").alias("kept_rows")))
