"""A versioned Parquet table with atomic batch commits whose cost scales with the batch size.

Each batch writes its changes to new folders, then publishes a small manifest listing the active
folders. Readers use the latest manifest, so they never see a partial batch, and a batch whose
manifest exists is not applied again. Only one writer at a time is supported.

The table is range-partitioned by a key. A partition is split when it outgrows its target size, and
its small folders are compacted as they accumulate. The target size, and hence the folder count,
grows with the square root of the table's row count, regardless of the table's initial size.
"""

from bisect import bisect_right
from collections.abc import Callable, Collection, Iterable
from math import isqrt
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit
from pyspark.sql.types import StructType

from starmart.functions.numbers import range_index
from starmart.storage import files
from starmart.storage.scratch import scratch_space
from starmart.storage.sizing import bounded_tasks, is_large

# Maps each partition's lower bound to its folders and their row counts.
Layout = dict[int, dict[str, int]]

_PARTITION_COLUMN = "part"
_MIN_KEY = -(2**63)
_LEAST_TARGET_ROWS = 100
_TARGET_ROWS_PER_ROOT = 16
_MAX_SMALL_FOLDERS = 6
_SAMPLED_KEYS_PER_PARTITION = 64
# Parquet v2 delta-encodes integers and timestamps, and the deltas are small when sorted by key.
_DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}


class VersionedTable:
    """A snapshot of the table at `path` when opened, plus batches committed through this instance.

    `versions` lists the committed batch IDs, which the writer assigns in increasing order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str = "null",
        prune: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        """Open the table. `schema` is a DDL column list, `key` an integer SQL expression over it.

        Rows with the same key always share a partition, and an existing table keeps its own key.
        `prune` is applied to rows during compaction and may drop obsolete ones.
        """
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._key = key
        self._prune = prune
        self._layout: Layout = {_MIN_KEY: {}}
        self.versions = sorted(map(int, files.list_names(spark, f"{path}/_commits")))
        if self.versions:
            manifest = files.read_json(spark, f"{path}/_commits/{self.versions[-1]}")
            self._key = manifest["key"]
            self._layout = {
                int(bound): folders for bound, folders in manifest["layout"].items()
            }

    def is_applied(self, version: int) -> bool:
        """Return whether `version` is already committed. Raise `ValueError` if it was skipped."""
        if version not in self.versions and version < max(
            self.versions, default=version
        ):
            raise ValueError(f"{self.path} is already past batch {version}")
        return version in self.versions

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the partitions that the keys of `rows` map to, identified by lower bound."""
        return self.partitions_between(rows, expr(self._key), expr(self._key))

    def partitions_between(
        self, rows: DataFrame, min_key: Column, max_key: Column
    ) -> list[int]:
        """Return the partitions that may overlap `[min_key, max_key]` for any row in `rows`."""
        bounds = sorted(self._layout)
        if not self._is_divided():
            return bounds
        index_ranges = rows.select(
            range_index(min_key, bounds), range_index(max_key, bounds)
        ).distinct()
        matched_bounds = (
            bounds[start : end + 1] for start, end in index_ranges.collect()
        )
        return sorted(set().union(*matched_bounds))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        bounds = self._layout if partitions is None else partitions
        return self._read(folder for bound in bounds for folder in self._layout[bound])

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the distinct `rows` not already in the table, using null-safe equality."""
        return rows.select(self._schema.names).subtract(
            self.read(self.partitions_of(rows))
        )

    def make_room(self, rows: DataFrame) -> None:
        """Pre-split the key range above the stored maximum into empty partitions for a large batch.

        This avoids writing the batch to the last partition and rewriting it when that splits.
        Only the keys of `rows` are read, but twice, so they should be cheap to compute.
        """
        if not is_large(rows):
            return
        key = expr(self._key).cast("long")
        last_bound = max(self._layout)
        (max_key,) = (
            self.read([last_bound]).agg(greatest(F.max(key), lit(last_bound))).first()
        )
        above_max_df = rows.filter(key > max_key)
        stored_count = sum(sum(folders.values()) for folders in self._layout.values())
        split_points = self._cuts(
            above_max_df, _target_rows(stored_count + above_max_df.count())
        )
        self._layout = self._layout | {split_point: {} for split_point in split_points}

    def commit(
        self, version: int, rows: DataFrame, replacing: Collection[int] = ()
    ) -> None:
        """Append `rows` and drop the old rows in `replacing` partitions. Idempotent per version."""
        if self.is_applied(version):
            return
        layout = {bound: dict(folders) for bound, folders in self._layout.items()}
        layout.update({bound: {} for bound in replacing})
        self._reshape(layout, self._write(rows, layout, version), version)
        manifest = {"key": self._key, "layout": layout}
        files.publish_json(self._spark, f"{self.path}/_commits/{version}", manifest)
        self._layout = layout
        self.versions.append(version)

    def merge(
        self,
        version: int,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions affected by `changes` with `merge_fn(existing_rows, changes)`."""
        if self.is_applied(version):
            return
        with scratch_space(self._spark) as scratch:
            if self._is_divided():
                # Materialize so that partition selection and the write see the same rows.
                changes = scratch.store(changes, "changes")
            partitions = self.partitions_of(changes)
            self.commit(
                version, merge_fn(self.read(partitions), changes), replacing=partitions
            )

    def superseded_folders(self) -> list[str]:
        """List folders left by earlier versions or failed attempts, for a retention job to expire.

        The table never deletes them itself, since older versions may still have active readers.
        """
        active_folders = {
            folder for folders in self._layout.values() for folder in folders
        }
        return sorted(
            f"{self.path}/data/{batch_dir}/{name}"
            for batch_dir in files.list_names(self._spark, f"{self.path}/data")
            if int(batch_dir.partition("-")[0]) in self.versions
            for name in files.list_names(self._spark, f"{self.path}/data/{batch_dir}")
            if name.startswith(_PARTITION_COLUMN)
            and f"data/{batch_dir}/{name}" not in active_folders
        )

    def _is_divided(self) -> bool:
        """Return whether partition pruning can help: the table has data and multiple partitions."""
        return len(self._layout) > 1 and any(self._layout.values())

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        df = self._spark.read.schema(self._schema).parquet(*paths)
        # The optimizer needs limit(0) to detect an empty relation and eliminate joins against it.
        return df if paths else df.limit(0)

    def _write(self, rows: DataFrame, layout: Layout, version: int) -> list[int]:
        """Write `rows` to new folders, add those to `layout` and return the affected partitions."""
        batch_dir = f"data/{version}-{uuid4().hex[:8]}"
        bounds = sorted(layout)
        typed_df = rows.select(
            [col(field.name).cast(field.dataType) for field in self._schema]
        )
        key = expr(self._key)
        partitioned_df = typed_df.withColumn(
            _PARTITION_COLUMN, range_index(key, bounds)
        )
        if len(bounds) > 1:
            partitioned_df = partitioned_df.hint(
                "rebalance", _PARTITION_COLUMN
            ).sortWithinPartitions(_PARTITION_COLUMN, key)
        writer = partitioned_df.write.options(
            compression=files.get_compression_codec(self._spark),
            **_DELTA_ENCODING_OPTIONS,
        )
        with bounded_tasks(rows):
            writer.parquet(f"{self.path}/{batch_dir}", partitionBy=_PARTITION_COLUMN)
        written_df = self._spark.read.schema(partitioned_df.schema).parquet(
            f"{self.path}/{batch_dir}"
        )
        row_counts = dict(written_df.groupBy(_PARTITION_COLUMN).count().collect())
        for index, count in row_counts.items():
            layout[bounds[index]][f"{batch_dir}/{_PARTITION_COLUMN}={index}"] = count
        return [bounds[index] for index in row_counts]

    def _reshape(
        self, layout: Layout, updated_partitions: list[int], version: int
    ) -> None:
        """Split oversized partitions and compact small folders among `updated_partitions`."""
        row_counts = {bound: sum(folders.values()) for bound, folders in layout.items()}
        target = _target_rows(sum(row_counts.values()))
        folders_to_split = [
            name
            for bound in updated_partitions
            if row_counts[bound] > 2 * target
            for name in layout[bound]
        ]
        split_points = (
            self._cuts(self._read(folders_to_split), target) - set(layout)
            if folders_to_split
            else set()
        )
        bounds = sorted(layout)
        stale_folders = {
            bound: _select_folders_to_compact(layout[bound], target)
            for bound in updated_partitions
        }
        for split_point in split_points:
            bound = bounds[bisect_right(bounds, split_point) - 1]
            stale_folders[bound], layout[split_point] = list(layout[bound]), {}
        for bound, folders in stale_folders.items():
            for folder in folders:
                del layout[bound][folder]
        if folders_to_rewrite := [
            folder for folders in stale_folders.values() for folder in folders
        ]:
            self._write(self._prune(self._read(folders_to_rewrite)), layout, version)

    def _cuts(self, rows: DataFrame, target: int) -> set[int]:
        """Sample the keys of `rows` to find split points for ranges of about `target` rows."""
        step = min(_SAMPLED_KEYS_PER_PARTITION, target)
        keys = rows.select(expr(self._key).cast("long").alias("key")).dropna()
        sampled_keys = sorted(
            key for (key,) in keys.sample(step / target, seed=0).collect()
        )
        return set(sampled_keys[step::step])


def _target_rows(total_rows: int) -> int:
    return max(_LEAST_TARGET_ROWS, _TARGET_ROWS_PER_ROOT * isqrt(total_rows))


def _select_folders_to_compact(folder_sizes: dict[str, int], target: int) -> list[str]:
    """Return the small folders to compact, skipping the largest while it exceeds the rest combined."""
    candidates = sorted(
        (name for name, count in folder_sizes.items() if count < target),
        key=folder_sizes.get,
    )
    if len(candidates) <= _MAX_SMALL_FOLDERS:
        return []
    while len(candidates) > 2 and folder_sizes[candidates[-1]] > sum(
        map(folder_sizes.get, candidates[:-1])
    ):
        candidates.pop()
    return candidates
