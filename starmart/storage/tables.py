"""Write plain Parquet tables by overwriting whole tables or partitions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from starmart.storage import files
from starmart.storage.scratch import scratch_space
from starmart.storage.sizing import bounded_tasks, is_large

_MAX_CONCURRENT_JOBS = 8
_COMPLETE, _PENDING = "_SUCCESS", "_PENDING"


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Create or overwrite the table at `path` with `rows`, and read it back.

    An existing table is not modified until all new rows have been computed. If the folder contains
    anything other than Spark output, it is left untouched and `FileExistsError` is raised.
    """
    spark = rows.sparkSession
    spark_prefixes = ("_", "part-", f"{partition_by}=")
    existing_names = files.list_names(spark, path)
    if unexpected_names := [
        name for name in existing_names if not name.startswith(spark_prefixes)
    ]:
        raise FileExistsError(
            f"{path} is not a table that can be replaced: it holds {unexpected_names[0]}"
        )
    if _COMPLETE in existing_names:
        with scratch_space(spark) as scratch:
            _overwrite(scratch.store(rows, "replacement"), path, partition_by, "static")
    else:
        _overwrite(rows, path, partition_by, "static")
    if partition_by and not any("=" in name for name in files.list_names(spark, path)):
        # An empty partitioned write produces no file for readers to infer the schema from.
        empty_partition = f"{path}/{partition_by}=__HIVE_DEFAULT_PARTITION__"
        rows.drop(partition_by).limit(0).write.parquet(empty_partition)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def rewrite_table(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite a table, or just the partitions present in `rows`, with data derived from it.

    The rows are staged next to the table first, so `finish_rewrite` can resume after a failure.
    """
    spark = rows.sparkSession
    staging_path = _staging_path(path)
    _overwrite(rows, staging_path, None, "static")
    manifest = {
        "partition_by": partition_by,
        "files": files.list_names(spark, staging_path),
    }
    files.publish_json(spark, f"{staging_path}/{_PENDING}", manifest)
    finish_rewrite(spark, path)


def finish_rewrite(spark: SparkSession, path: str) -> None:
    """Complete a pending or interrupted `rewrite_table`, if there is one."""
    staging_path = _staging_path(path)
    staged_names = files.list_names(spark, staging_path)
    if _PENDING in staged_names:
        manifest = files.read_json(spark, f"{staging_path}/{_PENDING}")
        # Staged files can only be missing if the rewrite was applied and cleanup had started.
        if set(manifest["files"]) <= set(staged_names):
            _overwrite(
                spark.read.parquet(staging_path),
                path,
                manifest["partition_by"],
                "dynamic",
            )
        _overwrite(spark.range(0), staging_path, None, "static")


def _staging_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/.revisions/{name}"


def _overwrite(rows: DataFrame, path: str, partition_by: str | None, mode: str) -> None:
    options = {"partitionOverwriteMode": mode}
    if partition_by and is_large(rows):
        options["compression"] = files.get_compression_codec(rows.sparkSession)
    elif partition_by:
        # Rebalance so that tasks do not each write a small file to every partition. Large tables
        # skip this: their files are big enough, and rebalancing would be their widest shuffle.
        rows = rows.hint("rebalance", partition_by)
    writer = rows.write.mode("overwrite").options(**options)
    with bounded_tasks(rows) if partition_by else nullcontext():
        writer.parquet(path, partitionBy=partition_by)


def replace_partition(rows: DataFrame, path: str, column: str, value: int) -> DataFrame:
    """Overwrite only the `column=value` partition with its `rows`, and read the table back.

    The old files stay in place until the new ones are completely written.
    """
    observation = Observation()
    partition_df = rows.filter(col(column) == value).observe(
        observation, count("*").alias("rows")
    )
    writer = partition_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    with bounded_tasks(rows):
        writer.parquet(path, partitionBy=column)
    partition_path = f"{path}/{column}={value}"
    if not observation.get["rows"] and files.exists(rows.sparkSession, partition_path):
        # A dynamic overwrite only replaces the partitions for which it has rows.
        write_table(rows.drop(column).limit(0), partition_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` has the `_SUCCESS` marker of a completed write."""
    return files.exists(spark, f"{path}/{_COMPLETE}")


def for_each_table(
    spark: SparkSession, action: Callable[[str], object], names: Iterable[str]
) -> None:
    """Run `action` on the tables concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        ]
    for future in futures:
        future.result()
