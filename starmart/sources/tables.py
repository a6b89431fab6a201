"""Readers for operational tables stored as `<table>.parquet` in a source directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import SCHEMAS, validate_schema


def source_path(source_dir: str, table: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{source_dir}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(SCHEMAS[table]).parquet(source_path(source_dir, table))


def read_sources(spark: SparkSession, source_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_source(spark, source_dir, table) for table in tables]


def list_source_files(
    spark: SparkSession, source_dir: str, table: str
) -> dict[str, int]:
    """Return a table's file sizes in bytes, keyed by path relative to `source_dir`."""
    files_df = spark.read.format("binaryFile").load(source_path(source_dir, table))
    table_suffix = source_path("", table)
    return {
        path[f"{path}/".rindex(f"{table_suffix}/") + 1 :]: size
        for path, size in files_df.select("path", "length").collect()
    }


def read_source_files(
    spark: SparkSession, source_dir: str, table: str, relative_paths: Iterable[str]
) -> DataFrame:
    """Read selected files from `list_source_files` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        *(f"{source_dir}/{path}" for path in relative_paths)
    )


def read_checked_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a table after validating its Parquet schema, keeping any undeclared columns."""
    path = source_path(source_dir, table)
    return spark.read.schema(
        validate_schema(table, spark.read.parquet(path).schema)
    ).parquet(path)


def stream_source(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table with its declared schema, picking up new files as they arrive."""
    # By default, Spark skips new files that are over a week older than the latest file seen.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a plain path to a single file but accepts it as a glob.
    return reader.parquet(source_path(source_dir, f"{{{table}}}"))
