"""Monthly reports for a single membership type and year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month

from starmart.functions.numbers import format_amount
from starmart.operators.frames import alias_columns
from starmart.operators.windows import moving_average, running_total
from starmart.plans.warehouse import Warehouse
from starmart.warehouse.rules import ADULT, Level, age_band

# Default membership type and years for the standard reports.
REPORTED_TYPE = "M3"
NEW_MEMBERS_YEAR = 2014
TREND_YEAR = 2009

_MOVING_AVERAGE_ROWS = {Level.AGGREGATED: 2, Level.DETAILED: 3}


def new_members(
    warehouse: Warehouse,
    level: Level,
    year: int = NEW_MEMBERS_YEAR,
    membership_type: str = REPORTED_TYPE,
) -> DataFrame:
    """Count memberships sold to adults per month, omitting months with none."""
    band = col("categoryid") if level == Level.AGGREGATED else age_band(col("age"))
    return (
        _sales_by_month(warehouse, level, year, membership_type)
        .filter(band == ADULT)
        .groupBy("month")
        .agg(F.sum("total_members").alias("new_members"))
        .orderBy("month")
    )


def membership_trend(
    warehouse: Warehouse,
    level: Level,
    year: int = TREND_YEAR,
    membership_type: str = REPORTED_TYPE,
) -> DataFrame:
    """Return monthly sales with a running total and moving average, formatted for display.

    The moving average spans two months at the aggregated level and three at the detailed level,
    counting only months with sales.
    """
    monthly_sales = (
        _sales_by_month(warehouse, level, year, membership_type)
        .groupBy("month")
        .agg(F.sum("total_membershipsales").alias("sales"))
    )
    measures = {
        "total_membershipsales": col("sales"),
        "cumulative_sales": running_total("sales", "month"),
        "moving_sales_avg": moving_average(
            "sales", "month", _MOVING_AVERAGE_ROWS[level]
        ),
    }
    trend = monthly_sales.select("month", *alias_columns(**measures))
    return trend.withColumns({name: format_amount(col(name)) for name in measures})


def _sales_by_month(
    warehouse: Warehouse, level: Level, year: int, membership_type: str
) -> DataFrame:
    matches_year_and_type = (col("join_year") == year) & (
        col("membershiptypeid") == membership_type
    )
    # The year filter prunes a stored fact's partitions, but only a date range is pushed down to a
    # source scan.
    in_date_range = col("joindate").between(date(year, 1, 1), date(year, 12, 31))
    sales = warehouse.fact("membership", level).filter(
        matches_year_and_type & in_date_range
    )
    return sales.withColumn("month", month("joindate"))


def aggregated_new_members(
    spark: SparkSession,
    source_dir: str,
    year: int = NEW_MEMBERS_YEAR,
    membership_type: str = REPORTED_TYPE,
) -> DataFrame:
    """Count new adult members per month for one type and year, from the aggregated fact."""
    return new_members(
        Warehouse.over(spark, source_dir), Level.AGGREGATED, year, membership_type
    )


def detailed_new_members(
    spark: SparkSession,
    source_dir: str,
    year: int = NEW_MEMBERS_YEAR,
    membership_type: str = REPORTED_TYPE,
) -> DataFrame:
    """Count new adult members per month for one type and year, from the detailed fact."""
    return new_members(
        Warehouse.over(spark, source_dir), Level.DETAILED, year, membership_type
    )


def aggregated_membership_trend(
    spark: SparkSession,
    source_dir: str,
    year: int = TREND_YEAR,
    membership_type: str = REPORTED_TYPE,
) -> DataFrame:
    """Return one type's sales trend with a two-month moving average, from the aggregated fact."""
    warehouse = Warehouse.over(spark, source_dir)
    return membership_trend(warehouse, Level.AGGREGATED, year, membership_type)


def detailed_membership_trend(
    spark: SparkSession,
    source_dir: str,
    year: int = TREND_YEAR,
    membership_type: str = REPORTED_TYPE,
) -> DataFrame:
    """Return one type's sales trend with a three-month moving average, from the detailed fact."""
    warehouse = Warehouse.over(spark, source_dir)
    return membership_trend(warehouse, Level.DETAILED, year, membership_type)
