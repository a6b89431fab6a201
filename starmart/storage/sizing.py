"""Bound task size so that larger inputs produce more tasks rather than larger ones.

Spark sizes tasks by compressed bytes. A ticket takes under 20 bytes compressed but several hundred
in hash tables and sort buffers, so with Spark's defaults a task holds gigabytes and spills.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from starmart.storage import files
from starmart.storage.scratch import materialize, materialize_bucketed

TASK_BYTES_SETTING = "spark.starmart.taskBytes"
_DEFAULT_TASK_BYTES = 32 * 2**20
_FEW_TASKS = 4
# Tasks that join, aggregate and sort buffer each row several times, so get fewer rows than scans.
_PARTITIONS_PER_SCAN = 6
_SHARE_OF_SCAN_BYTES = 0.25
_BUCKETS_PER_SCAN = 3

_SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SKEW_BYTES_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"

_lock = Lock()
_active_sessions: list[SparkSession] = []
_original_settings: dict[SparkSession, dict[str, str | None]] = {}
# Maps each bucket file to its share of the original input bytes. Bucket files are smaller on disk,
# but their rows cost just as much to process.
_input_bytes: dict[str, int] = {}


def estimate_scan_tasks(rows: DataFrame) -> int:
    """Estimate how many tasks of `spark.starmart.taskBytes` it takes to scan the input files."""
    return ceil(_get_input_bytes(rows) / _get_task_bytes(rows.sparkSession))


def is_large(rows: DataFrame) -> bool:
    """Return whether scanning `rows` takes more than a few tasks.

    Callers use this only to choose an execution plan; it must never affect results.
    """
    return estimate_scan_tasks(rows) > _FEW_TASKS


@contextmanager
def bounded_tasks(rows: DataFrame, growth: int = 1) -> Iterator[None]:
    """Temporarily tune partition sizes for processing `rows` with a fan-out factor of `growth`.

    Settings that already give smaller tasks are kept. The session's original settings are restored
    when its last active block exits.
    """
    spark = rows.sparkSession
    num_tasks = estimate_scan_tasks(rows)
    if num_tasks <= _FEW_TASKS:
        yield
        return
    with _lock:
        conf_keys = (
            _SCAN_BYTES_SETTING,
            _SHUFFLE_BYTES_SETTING,
            _SKEW_BYTES_SETTING,
            _INITIAL_PARTITIONS_SETTING,
        )
        _original_settings.setdefault(
            spark, {key: spark.conf.get(key, None) for key in conf_keys}
        )
        _active_sessions.append(spark)
    try:
        with _lock:
            _tune_partition_settings(
                spark, ceil(_get_task_bytes(spark) / growth), num_tasks * growth
            )
        yield
    finally:
        with _lock:
            _active_sessions.remove(spark)
            if spark not in _active_sessions:
                _restore_settings(spark, _original_settings.pop(spark))


def materialize_if_large(rows: DataFrame, label: str, growth: int = 1) -> DataFrame:
    """Materialize `rows` under `bounded_tasks` if the input is large; otherwise leave it lazy."""
    if not is_large(rows):
        return rows
    with bounded_tasks(rows, growth):
        return materialize(rows, label)


def bucket_by_task_size(rows: DataFrame, label: str, key: str) -> DataFrame:
    """Shuffle `rows` once into task-sized buckets for reuse by jobs that group by `key`."""
    max_buckets = int(rows.sparkSession.conf.get(_MAX_BUCKETS_SETTING))
    num_buckets = min(
        max(estimate_scan_tasks(rows), 1) * _BUCKETS_PER_SCAN, max_buckets
    )
    with bounded_tasks(rows):
        bucketed_df = materialize_bucketed(rows, label, key, num_buckets)
    if bucket_files := bucketed_df.inputFiles():
        _input_bytes.update(
            dict.fromkeys(
                bucket_files, ceil(_get_input_bytes(rows) / len(bucket_files))
            )
        )
    return bucketed_df


def _get_input_bytes(rows: DataFrame) -> int:
    spark = rows.sparkSession
    paths = rows.inputFiles()
    return sum(
        _input_bytes.get(path) or files.size(spark, unquote(path)) for path in paths
    )


def _get_task_bytes(spark: SparkSession) -> int:
    return _parse_bytes(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))


def _parse_bytes(size: str) -> int:
    """Parse a size string such as '4096', '4096b' or '64MB' into a number of bytes."""
    size = size.strip().lower().removesuffix("b")
    return (
        int(size)
        if size.isdigit()
        else int(size[:-1]) * 1024 ** ("kmgtp".index(size[-1]) + 1)
    )


def _tune_partition_settings(spark: SparkSession, scan_bytes: int, scans: int) -> None:
    shuffle_bytes = ceil(scan_bytes * _SHARE_OF_SCAN_BYTES)
    size_limits = {
        _SCAN_BYTES_SETTING: scan_bytes,
        _SHUFFLE_BYTES_SETTING: shuffle_bytes,
        _SKEW_BYTES_SETTING: shuffle_bytes,
    }
    for key, limit in size_limits.items():
        spark.conf.set(key, min(limit, _parse_bytes(spark.conf.get(key))))
    current_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_SETTING, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(
        _INITIAL_PARTITIONS_SETTING,
        max(scans * _PARTITIONS_PER_SCAN, int(current_partitions)),
    )


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
