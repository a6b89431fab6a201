"""Run streaming queries that write micro-batches to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available_batches(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], folder: str
) -> None:
    """Call `process_batch(batch_df, batch_id)` on all new data since the last run, then return.

    The checkpoint is stored under `folder`. On restart Spark replays the unfinished batch with the
    same ID, which a `VersionedTable` commits only once, so no rows are lost or duplicated.
    """
    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    query = writer.option("checkpointLocation", f"{folder}/_progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
