"""Reading the raw tables with their declared types.

``read_table`` checks the footer of every part file against the declared
schema before any row is read, so a part that lost a column or changed a type
fails the job instead of quietly yielding NULLs.  A table in one file is checked
on the driver, a folder of many in a distributed job.  The scan then uses the
declared schema; Catalyst still prunes columns and pushes filters into the
reader.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wardflow.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when a stored table does not carry its declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of one table: one Parquet file or folder per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    """Fail when a declared column is missing or stored with another type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


#: Schemes of Hadoop's connectors, by the name that pyarrow has for the same store.
NATIVE_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI that Spark uses, and the path in it, without Spark."""
    scheme, mark, rest = uri.partition("://")
    return fs.FileSystem.from_uri(NATIVE_SCHEMES.get(scheme, scheme) + mark + rest)


def _footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file's schema as JSON; null where only Spark can open the store."""
    for batch in batches:
        schemas = []
        for path in batch.column(0).to_pylist():
            try:
                store, inner = open_store(path)
            except pa.ArrowInvalid:
                schemas.append(None)
                continue
            with store.open_input_file(inner) as file:
                schemas.append(from_arrow_schema(parquet.read_schema(file), True).json())
        yield pa.record_batch([batch.column(0), pa.array(schemas, pa.string())], ["path", "schema"])


def part_schemas(stored: DataFrame) -> list[tuple[str, StructType]]:
    """A file of each schema that occurs among the part files of a Parquet table."""
    spark, files = stored.sparkSession, stored.inputFiles()
    if len(files) < 2:
        return [(path, stored.schema) for path in files]
    found = (spark.createDataFrame([(path,) for path in files], "path string").repartition(len(files) // 50 + 1)
             .mapInArrow(_footers, "path string, schema string"))
    known = found.where("schema is not null").groupBy("schema").agg(F.min("path").alias("path")).collect()
    unread = len(files) if not known else 0
    return [(row["path"], StructType.fromJson(json.loads(row["schema"]))) for row in known] + [
        (path, spark.read.parquet(path).schema) for path in files[:unread]]


def read_table(spark: SparkSession, name: str, location: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one input table at ``location`` with its declared schema.

    ``name`` selects the declared schema unless ``schema`` is given.
    """
    declared = schema if schema is not None else TABLE_SCHEMAS[name]
    stored = spark.read.parquet(location)
    check_schema(stored.schema, declared, f"{name} at {location}")
    for path, found in part_schemas(stored):
        check_schema(found, declared, f"{name} at {path}")
    return spark.read.schema(declared).parquet(location)


def read_named(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Open only the named input tables under ``data_dir``."""
    return [read_table(spark, n, table_path(data_dir, n)) for n in names]
