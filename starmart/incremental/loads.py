"""Batching of newly delivered source files by load timestamp."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import count, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, when

from starmart.functions.dates import timestamp_ntz_literal
from starmart.sources.tables import read_source_files, list_source_files
from starmart.storage import files
from starmart.storage.versioned import VersionedTable

# By default, all rows loaded before this timestamp form the initial batch.
FIRST_CUTOFF = datetime(2014, 1, 1)


@dataclass(frozen=True)
class LoadBatch:
    """A batch to commit as `version`, with the `loadedat` high watermark of all earlier batches."""

    version: int
    rows: DataFrame
    latest_before: datetime | None


def iter_pending_loads(
    spark: SparkSession,
    source_dir: str,
    source_name: str,
    table: VersionedTable,
    first_cutoff: datetime = FIRST_CUTOFF,
    period: str = "year",
) -> Iterator[LoadBatch]:
    """Yield the source batches that have not yet been applied to `table`, in order.

    The new files found in a run form one delivery, regardless of `loadedat`. Its rows loaded before
    `first_cutoff` form one batch, and later rows one batch per `period` ('year', 'quarter', 'month'
    or 'week'). The files and batch watermarks are logged with the table before any batch is applied,
    so an interrupted run resumes with identical batches. Delivered files must not be modified.
    """
    if period not in ("year", "quarter", "month", "week"):
        raise ValueError(f"unknown period {period!r}")
    log_dir = f"{table.path}/_deliveries"
    loaded_at = col("loadedat")
    logged_ids = range(len(files.list_names(spark, log_dir)))
    deliveries = [
        files.read_json(spark, f"{log_dir}/{delivery_id}") for delivery_id in logged_ids
    ]
    if new_files := _find_new_files(
        list_source_files(spark, source_dir, source_name), deliveries
    ):
        batch_key = when(
            loaded_at >= timestamp_ntz_literal(first_cutoff),
            trunc(loaded_at.cast("date"), period),
        )
        df = read_source_files(spark, source_dir, source_name, new_files)
        watermarks = sorted(
            watermark
            for _, watermark in df.groupBy(batch_key).agg(F.max(loaded_at)).collect()
        )
        deliveries.append(
            {
                "files": new_files,
                "marks": [watermark.isoformat() for watermark in watermarks],
            }
        )
        files.publish_json(spark, f"{log_dir}/{len(logged_ids)}", deliveries[-1])

    versions, high_watermark = count(), None
    for delivery in deliveries:
        for prev_watermark, watermark in pairwise(
            [None, *map(datetime.fromisoformat, delivery["marks"])]
        ):
            if not table.is_applied(version := next(versions)):
                df = read_source_files(
                    spark, source_dir, source_name, delivery["files"]
                )
                df = (
                    df.filter(loaded_at > timestamp_ntz_literal(prev_watermark))
                    if prev_watermark
                    else df
                )
                yield LoadBatch(
                    version,
                    df.filter(loaded_at <= timestamp_ntz_literal(watermark)),
                    high_watermark,
                )
            high_watermark = max(high_watermark or watermark, watermark)


def _find_new_files(
    file_sizes: dict[str, int], deliveries: list[dict]
) -> dict[str, int]:
    logged_sizes = {
        name: size
        for delivery in deliveries
        for name, size in delivery["files"].items()
    }
    if changed := [
        name
        for name, size in file_sizes.items()
        if logged_sizes.get(name, size) != size
    ]:
        raise ValueError(
            f"{changed[0]} has changed since it was loaded; deliver new files instead"
        )
    return {name: size for name, size in file_sizes.items() if name not in logged_sizes}
