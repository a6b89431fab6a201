"""Incremental sales aggregates over the ticket and membership streams."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, year

from starmart.functions.dates import month_start
from starmart.functions.numbers import UNROUNDED_MONEY_TYPE, sum_or_zero
from starmart.operators.frames import alias_columns, union_all
from starmart.operators.windows import running_total
from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import read_source, stream_source
from starmart.storage.scratch import resolve_output_folder
from starmart.storage.versioned import VersionedTable
from starmart.streaming.runner import process_available_batches

_DAILY_SALES_SCHEMA = """
    booking_date date, airlineid bigint, tickets bigint, total_paid decimal(38,2),
    total_agent_profit decimal(38,2), late_tickets bigint
"""
_MONTHLY_SALES_SCHEMA = """
    membershiptypeid string, month_start date, new_members bigint, monthly_sales decimal(38,6),
    cumulative_sales decimal(38,6)
"""


def compute_daily_contributions(
    transactions: DataFrame, flights: DataFrame, grace_period: timedelta
) -> DataFrame:
    """Return each ticket's contribution to daily airline totals. `flights` must have `airlineid`.

    A ticket loaded more than `grace_period` after booking counts only toward `late_tickets`.
    Lateness is derived from the row itself, so the totals do not depend on arrival order.
    """
    is_on_time = col("loadedat") - col("bookedat") <= lit(grace_period)
    return (
        transactions.join(flights, "flightid")
        .dropna(subset=["bookedat", "airlineid"])
        .select(
            "airlineid",
            *alias_columns(
                booking_date=col("bookedat").cast("date"),
                tickets=is_on_time.cast("long"),
                total_paid=when(is_on_time, col("totalpaid")),
                total_agent_profit=when(is_on_time, col("totalpaid") - col("fare")),
                late_tickets=(~is_on_time).cast("long"),
            ),
        )
    )


def _aggregate_daily_totals(*contributions: DataFrame) -> DataFrame:
    totals = alias_columns(
        tickets=F.sum("tickets"),
        total_paid=sum_or_zero("total_paid"),
        total_agent_profit=sum_or_zero("total_agent_profit"),
        late_tickets=F.sum("late_tickets"),
    )
    return union_all(contributions).groupBy("booking_date", "airlineid").agg(*totals)


def compute_monthly_contributions(sales: DataFrame) -> DataFrame:
    """Return each sale's contribution to monthly membership type totals, skipping null dates."""
    return sales.dropna(subset="joindate").select(
        "membershiptypeid",
        *alias_columns(
            month_start=month_start(col("joindate")),
            new_members=lit(1),
            monthly_sales=col("net_fee"),
        ),
    )


def _aggregate_monthly_totals(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("membershiptypeid", "month_start").agg(
        F.sum("new_members").alias("new_members"),
        sum_or_zero("monthly_sales", UNROUNDED_MONEY_TYPE).alias("monthly_sales"),
    )


def _merge_monthly_totals(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Merge in `totals` and recompute year-to-date sales. `stored` must contain whole years."""
    type_and_year = ["membershiptypeid", year("month_start")]
    year_to_date = running_total("monthly_sales", "month_start", type_and_year)
    return _aggregate_monthly_totals(union_all([stored, totals])).withColumn(
        "cumulative_sales", year_to_date
    )


def stream_daily_airline_sales(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
    grace_hours: int = 168,
) -> DataFrame:
    """Maintain daily ticket sales and profit per airline, counting late tickets separately."""
    folder = f"{resolve_output_folder(spark, target_dir)}/streams/daily_airline_sales"
    daily_sales = VersionedTable(
        spark, f"{folder}/days", _DAILY_SALES_SCHEMA, "unix_date(booking_date)"
    )
    warehouse = Warehouse.over(spark, source_dir)
    flights = warehouse.cleaned["flights"].join(warehouse.raw["routes"], "routeid")
    grace_period = timedelta(hours=grace_hours)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_sales.merge(
            batch_id,
            _aggregate_daily_totals(
                compute_daily_contributions(batch_df, flights, grace_period)
            ),
            _aggregate_daily_totals,
        )

    process_available_batches(
        stream_source(spark, source_dir, "ticket_transactions", files_per_batch),
        process_batch,
        folder,
    )
    return daily_sales.read()


def stream_membership_sales(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain monthly and year-to-date membership sales per type, including late records."""
    folder = f"{resolve_output_folder(spark, target_dir)}/streams/membership_sales"
    monthly_sales = VersionedTable(
        spark, f"{folder}/months", _MONTHLY_SALES_SCHEMA, "year(month_start)"
    )
    static_tables = {
        name: read_source(spark, source_dir, name)
        for name in ("membershiptype", "promotion", "passengers")
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales = Warehouse(
            spark, {**static_tables, "membershipjoinrecords": batch_df}
        ).membership_sales()
        monthly_sales.merge(
            batch_id,
            _aggregate_monthly_totals(compute_monthly_contributions(sales)),
            _merge_monthly_totals,
        )

    process_available_batches(
        stream_source(spark, source_dir, "membershipjoinrecords", files_per_batch),
        process_batch,
        folder,
    )
    return monthly_sales.read()
