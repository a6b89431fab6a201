"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starmart.storage import files

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A folder for intermediate tables.

    A written table survives executor loss and, unlike a checkpoint, gives Spark accurate size
    statistics, so later joins broadcast it only when it really is small.
    """

    def __init__(self, folder: str):
        self._folder = folder

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize `rows` to Parquet and return a DataFrame backed by the written files."""
        path = f"{self._folder}/{label}-{uuid4().hex[:8]}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def store_and_measure(
        self, rows: DataFrame, label: str, metric: Column
    ) -> tuple[DataFrame, Any]:
        """Like `store`, but also return the aggregate `metric` observed during the write."""
        observation = Observation()
        stored_df = self.store(
            rows.observe(observation, metric.alias("measure")), label
        )
        return stored_df, observation.get["measure"]

    def store_in_buckets(
        self, rows: DataFrame, label: str, key: str, buckets: int
    ) -> DataFrame:
        """Like `store`, but bucket by `key` so that aggregations and joins on it avoid a shuffle.

        Spark reads bucketing metadata only from the catalog, so the table is briefly registered.
        """
        spark = rows.sparkSession
        table_name = f"starmart_scratch_{uuid4().hex}"
        path = f"{self._folder}/{label}-{uuid4().hex[:8]}"
        writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        options = {
            "path": files.qualify_path(spark, path),
            "compression": files.get_compression_codec(spark),
        }
        writer.saveAsTable(table_name, "parquet", **options)
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a `Scratch` whose tables are deleted when the `with` block exits.

    Steps in the block pass data through those tables, so Spark is configured to delete each step's
    shuffle files as soon as it finishes. Call `materialize` on any result that outlives the block.
    """
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with files.temporary_folder(spark, _shared_folder(spark), "scratch") as folder:
            yield Scratch(folder)
    finally:
        # With nested or concurrent blocks, only the one that enabled cleanup may restore it.
        if previous_cleanup != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_cleanup)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a temporary table that lasts until the application ends, and read it back."""
    return _create_application_scratch(rows.sparkSession, label).store(rows, "rows")


def materialize_and_measure(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return the aggregate `metric` observed during the write."""
    return _create_application_scratch(rows.sparkSession, label).store_and_measure(
        rows, "rows", metric
    )


def materialize_bucketed(
    rows: DataFrame, label: str, key: str, buckets: int
) -> DataFrame:
    """Like `materialize`, but bucket by `key` so aggregations and joins on it avoid a shuffle."""
    return _create_application_scratch(rows.sparkSession, label).store_in_buckets(
        rows, "rows", key, buckets
    )


def resolve_output_folder(spark: SparkSession, target_dir: str | None) -> str:
    """Return `target_dir` if set, or a temporary folder that lasts until the application ends."""
    return str(
        target_dir
        or files.make_temporary_folder(spark, _shared_folder(spark), "warehouse")
    )


def _create_application_scratch(spark: SparkSession, label: str) -> Scratch:
    return Scratch(files.make_temporary_folder(spark, _shared_folder(spark), label))


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="starmart-")
