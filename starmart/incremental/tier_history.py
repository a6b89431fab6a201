"""SCD Type 2 history of each passenger's membership type.

The passengers in a batch span many partitions, so rewriting those would rewrite most of the table.
Revised histories are appended instead and supersede earlier revisions at read time (merge-on-read).
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_sub,
    inline,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from starmart.incremental.loads import FIRST_CUTOFF, iter_pending_loads
from starmart.operators.frames import alias_columns
from starmart.operators.sequences import with_run_numbers
from starmart.storage.scratch import resolve_output_folder
from starmart.storage.versioned import VersionedTable

# Each version stores its deduplicated records (at most one per day) so that a late-arriving record
# can split it.
_SCHEMA = """
    passid bigint, version_number int, membershiptypeid string, valid_from date, valid_to date,
    current_flag string, records array<struct<joindate: date, loadedat: timestamp_ntz>>,
    revision bigint
"""


def tier_history_table(spark: SparkSession, target_dir: str) -> VersionedTable:
    """Return the table keyed by passenger, version and revision. Read it via `latest_revisions`."""
    path = f"{target_dir}/current/tier_history"
    return VersionedTable(spark, path, _SCHEMA, "passid", prune=latest_revisions)


def latest_revisions(stored: DataFrame) -> DataFrame:
    """Return the rows of each passenger's latest revision."""
    latest = stored.groupBy("passid").agg(F.max("revision").alias("revision"))
    return stored.join(latest, ["passid", "revision"], "left_semi").select(
        stored.columns
    )


def build_tier_versions(records: DataFrame) -> DataFrame:
    """Build each passenger's history, starting a new version whenever the membership type changes.

    The latest loaded record per day is kept, with ties broken by the greatest type id. This
    deduplication uses an aggregation, so a passenger's window sorts at most one row per day.
    """
    deduplicated = (
        records.groupBy("passid", "joindate")
        .agg(F.max(struct("loadedat", "membershiptypeid")).alias("winner"))
        .select("passid", "joindate", "winner.*")
    )
    versioned = with_run_numbers(
        deduplicated,
        "passid",
        ["joindate"],
        lambda previous, current: previous["membershiptypeid"]
        == current["membershiptypeid"],
        "version_number",
    )
    version_records = sort_array(collect_list(struct("joindate", "loadedat")))
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("passid").orderBy("valid_from")
    )
    return (
        versioned.groupBy("passid", "version_number", "membershiptypeid")
        .agg(*alias_columns(valid_from=F.min("joindate"), records=version_records))
        .withColumn("valid_to", date_sub(next_valid_from, 1))
        .withColumn("current_flag", when(col("valid_to").isNull(), "Y").otherwise("N"))
    )


def merge_tier_records(table: VersionedTable, version: int, records: DataFrame) -> None:
    """Apply one batch, recomputing the history of only the affected passengers."""
    valid_records = records.select(
        "passid", "membershiptypeid", "joindate", "loadedat"
    ).dropna()
    stored = table.read(table.partitions_of(valid_records))
    affected_ids = valid_records.select("passid").distinct()
    affected_history = latest_revisions(
        stored.join(affected_ids, "passid", "left_semi")
    )
    existing_records = affected_history.select(
        "passid", "membershiptypeid", inline("records")
    )
    revised_history = build_tier_versions(existing_records.unionByName(valid_records))
    table.commit(version, revised_history.withColumn("revision", lit(version)))


def merge_membership_tier_history(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    first_cut: datetime = FIRST_CUTOFF,
    period: str = "year",
) -> DataFrame:
    """Merge all pending batches into the tier history, applying late records by effective date."""
    table = tier_history_table(spark, resolve_output_folder(spark, target_dir))
    for batch in iter_pending_loads(
        spark, source_dir, "membershipjoinrecords", table, first_cut, period
    ):
        merge_tier_records(table, batch.version, batch.rows)
    return latest_revisions(table.read()).drop("records", "revision")
