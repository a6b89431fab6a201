"""An append-only ledger of ticket sales with a monthly close.

Closed months are immutable. An amended sale is reversed and reposted in the month the amendment
arrives, so its entries always sum to its current payment.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from starmart.functions.dates import month_start, timestamp_ntz_literal
from starmart.incremental.loads import iter_pending_loads
from starmart.incremental.ticket_versions import (
    PRECEDENCE_COLUMNS,
    current_tickets_table,
    upsert_tickets,
)
from starmart.operators.frames import alias_columns, union_all
from starmart.operators.sieve import split_by_duplicates
from starmart.storage.scratch import resolve_output_folder
from starmart.storage.versioned import VersionedTable

_LEDGER_SCHEMA = """
    transactionid bigint, close_month date, entry string, flightid bigint, passid bigint,
    bookedat timestamp_ntz, amount decimal(18,2)
"""


def build_ledger_entries(
    posted: DataFrame, incoming: DataFrame, closed_through: datetime | None = None
) -> DataFrame:
    """Build ledger entries for `incoming` rows, given the `posted` version of each earlier sale.

    Rows loaded in or before the month of `closed_through` are posted to the first open month.
    """
    close_month = month_start(col("loadedat"))
    if closed_through:
        close_month = greatest(
            close_month,
            add_months(month_start(timestamp_ntz_literal(closed_through)), 1),
        )
    versions = union_all([posted, incoming.withColumn("close_month", close_month)])
    return split_by_duplicates(
        versions, "transactionid", _single_version_entries, _multi_version_entries
    )


def _single_version_entries(versions: DataFrame) -> DataFrame:
    """Build entries for sales with a single version, skipping those already posted."""
    entries = array(_entry_struct("sale", struct(*PRECEDENCE_COLUMNS)))
    unposted = versions.dropna(subset="close_month")
    return unposted.select("transactionid", "close_month", inline(entries))


def _multi_version_entries(versions: DataFrame) -> DataFrame:
    """Build sale, reversal and correction entries for sales with multiple versions.

    Versions are first deduplicated by aggregation, so each sale's window has one row per month.
    """
    sale_window = Window.partitionBy("transactionid").orderBy("close_month")
    old = col("old").dropFields("loadedat")
    new = col("new").dropFields("loadedat")
    entries = when(col("old").isNull(), array(_entry_struct("sale", new))).when(
        (col("new") > col("old")) & (new != old),
        array(_entry_struct("reversal", old), _entry_struct("correction", new)),
    )
    return (
        versions.groupBy("transactionid", "close_month")
        .agg(F.max(struct(*PRECEDENCE_COLUMNS)).alias("new"))
        .withColumn(
            "old",
            F.max("new").over(sale_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .dropna(subset="close_month")
        .select("transactionid", "close_month", inline(entries))
    )


def _entry_struct(entry_type: str, version: Column) -> Column:
    details = {name: version[name] for name in ("flightid", "passid", "bookedat")}
    amount = -version["totalpaid"] if entry_type == "reversal" else version["totalpaid"]
    return struct(*alias_columns(entry=lit(entry_type), **details, amount=amount))


def close_sales_ledger(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Close every month with loaded data, posting sales, reversals and corrections to the ledger.

    The latest month is also closed, so schedule this job to run once a month is complete.
    """
    folder = f"{resolve_output_folder(spark, target_dir)}/ledger"
    ledger = VersionedTable(spark, f"{folder}/entries", _LEDGER_SCHEMA)
    tickets = current_tickets_table(spark, folder)
    for batch in iter_pending_loads(spark, source_dir, "ticket_transactions", tickets):
        # Commit the entries first, since they depend on the state of the tickets before the upsert.
        posted = tickets.read(tickets.partitions_of(batch.rows))
        ledger.commit(
            batch.version, build_ledger_entries(posted, batch.rows, batch.latest_before)
        )
        upsert_tickets(tickets, batch.version, batch.rows)
    return ledger.read()
