"""Membership analytics: continuous periods, monthly snapshots, retention and tier at flight date.

A term runs from its join date through its end date, inclusive. A null end date means open-ended.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    lag,
    last_day,
    least,
    lit,
    make_date,
    nullif,
    sequence,
    struct,
    unix_date,
    when,
)

from starmart.functions.dates import to_month_index, month_index_to_date
from starmart.functions.numbers import safe_divide, sum_or_zero
from starmart.operators.frames import alias_columns, union_all
from starmart.operators.intervals import merge_intervals
from starmart.operators.windows import running_total
from starmart.sources.tables import read_source, read_sources

# Default year range for snapshots.
FIRST_YEAR, LAST_YEAR = 2005, 2014

# An epoch day later than any valid date.
_OPEN_END_SENTINEL = 2**40
# Retention uses a 64-bit mask with one bit per year.
_MAX_RETENTION_YEARS = 64


def filter_valid_terms(records: DataFrame) -> DataFrame:
    """Drop records with a null passenger id or join date, or an end date before the join date."""
    has_valid_end = col("enddate").isNull() | (col("enddate") >= col("joindate"))
    return records.dropna(subset=["passid", "joindate"]).filter(has_valid_end)


def _first_uncovered_day() -> Column:
    return date_add("enddate", 1)


def merge_membership_periods(records: DataFrame) -> DataFrame:
    """Merge each passenger's terms into continuous periods, regardless of membership type."""
    day_intervals = filter_valid_terms(records).select(
        "passid",
        *alias_columns(
            first=unix_date("joindate").cast("long"),
            last=coalesce(unix_date("enddate"), lit(_OPEN_END_SENTINEL)),
            terms=lit(1),
        ),
    )
    periods = merge_intervals(
        day_intervals, ["passid"], "first", "last", gap=lit(1), sums=["terms"]
    )
    start_day, end_day = col("first"), col("last")
    previous_end_day = lag(end_day).over(
        Window.partitionBy("passid").orderBy(start_day)
    )
    return periods.select(
        "passid",
        *alias_columns(
            spell_start=date_from_unix_date(start_day),
            spell_end=date_from_unix_date(nullif(end_day, lit(_OPEN_END_SENTINEL))),
            terms=col("terms"),
            gap_days=(start_day - previous_end_day - 1).cast("int"),
        ),
    )


def monthly_snapshot(
    records: DataFrame,
    membership_types: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Count active, gained and lost members per membership type at each month end.

    Each run of consecutive active month ends emits one gain and one loss event. The active count is
    the running total of those events, which avoids exploding terms into one row per month.
    """
    first_month = first_year * 12
    last_month = last_year * 12 + 11
    opening_month = first_month - 1
    month_intervals = filter_valid_terms(records).select(
        "passid",
        "membershiptypeid",
        greatest(to_month_index("joindate"), lit(opening_month)).alias("first"),
        least(to_month_index(_first_uncovered_day()) - 1, lit(last_month)).alias(
            "last"
        ),
    )
    periods = merge_intervals(
        month_intervals.filter("first <= last"),
        ["passid", "membershiptypeid"],
        "first",
        "last",
        lit(1),
    )
    gain_event = struct(*alias_columns(month=col("first"), change=lit(1)))
    loss_event = struct(*alias_columns(month=col("last") + 1, change=lit(-1)))
    changes = periods.select("membershiptypeid", inline(array(gain_event, loss_event)))
    report_months = explode(sequence(lit(first_month), lit(last_month))).alias("month")
    calendar = membership_types.select(
        "membershiptypeid", report_months, lit(True).alias("reported")
    )
    active_members = running_total(
        col("gained") - col("lost"), "month", ["membershiptypeid"]
    )
    return (
        union_all([changes, calendar])
        .groupBy("membershiptypeid", "month")
        .agg(
            *alias_columns(
                gained=count_if(col("change") > 0),
                lost=count_if(col("change") < 0),
                reported=bool_or("reported"),
            )
        )
        .withColumn("active_members", active_members)
        .filter("reported")
        .withColumn("month_end", last_day(month_index_to_date(col("month"))))
        .select("membershiptypeid", "month_end", "active_members", "gained", "lost")
    )


def cohort_retention(
    records: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute year-end retention for cohorts defined by the year each member first joined."""
    if not 0 <= last_year - first_year < _MAX_RETENTION_YEARS:
        raise ValueError(f"retention covers 1 to {_MAX_RETENTION_YEARS} years")
    low_bit = F.year("joindate") - first_year
    high_bit = least(F.year(_first_uncovered_day()) - 1, lit(last_year)) - first_year
    mask_from_low = call_function("shiftleft", lit(-1).cast("long"), low_bit)
    mask_above_high = call_function("shiftleft", lit(-2).cast("long"), high_bit)
    year_end_mask = when(
        low_bit.between(0, high_bit), mask_from_low.bitwiseXOR(mask_above_high)
    )
    mask_counts = (
        filter_valid_terms(records)
        .groupBy("passid")
        .agg(
            *alias_columns(
                cohort_year=F.year(F.min("joindate")), year_ends=bit_or(year_end_mask)
            )
        )
        .filter(col("cohort_year").between(first_year, last_year))
        .groupBy("cohort_year", "year_ends")
        .count()
    )
    is_member = bit_get("year_ends", col("year") - first_year)
    return (
        mask_counts.withColumn("year", explode(sequence("cohort_year", lit(last_year))))
        .groupBy("cohort_year", (col("year") - col("cohort_year")).alias("years_later"))
        .agg(
            F.sum("count").alias("cohort_size"),
            sum_or_zero(col("count") * is_member, "long").alias("retained"),
        )
        .withColumn("retention", safe_divide(col("retained"), col("cohort_size")))
    )


def sales_by_tier(
    transactions: DataFrame, flights: DataFrame, records: DataFrame
) -> DataFrame:
    """Aggregate ticket sales by year and the passenger's membership type as of the flight date.

    Overlapping terms are resolved by latest join date, then highest type id. Before the range join,
    tickets are pre-aggregated per passenger and day, and terms are split at year boundaries and
    deduplicated per date range with the same precedence. The number of days in a year therefore
    bounds the work for any one passenger and year.
    """
    flight_dates = flights.select(
        "flightid", "flightdate", F.year("flightdate").alias("flight_year")
    )
    flight_dates = flight_dates.dropna()
    passenger_year_keys = ["passid", "flight_year"]
    daily_sales = (
        transactions.filter(col("passid").isNotNull())
        .join(flight_dates, "flightid")
        .groupBy(*passenger_year_keys, "flightdate")
        .agg(*alias_columns(tickets=count("*"), paid=F.sum("totalpaid")))
    )
    yearly_terms = _explode_terms_by_year(records, flight_dates.select("flight_year"))
    join_condition = (
        (col("passid") == col("member"))
        & (col("flight_year") == col("year"))
        & col("flightdate").between(col("first"), col("last"))
    )
    return (
        daily_sales.join(yearly_terms, join_condition, "left")
        .groupBy(*daily_sales.columns)
        .agg(F.max("term")["membershiptypeid"].alias("membershiptypeid"))
        .groupBy(*passenger_year_keys, "membershiptypeid")
        .agg(*alias_columns(tickets=F.sum("tickets"), paid=F.sum("paid")))
        .groupBy("flight_year", "membershiptypeid")
        .agg(
            *alias_columns(
                tickets=F.sum("tickets"),
                travellers=count("*"),
                total_paid=sum_or_zero("paid"),
            )
        )
    )


def _explode_terms_by_year(records: DataFrame, years: DataFrame) -> DataFrame:
    year_range = years.agg(
        struct(*alias_columns(first=F.min(years[0]), last=F.max(years[0])))
    ).scalar()
    year = col("year")
    return (
        filter_valid_terms(records)
        .filter(col("membershiptypeid").isNotNull())
        .withColumn("from_year", greatest(F.year("joindate"), year_range["first"]))
        .withColumn("to_year", least(F.year("enddate"), year_range["last"]))
        .filter("from_year <= to_year")
        .withColumn("year", explode(sequence("from_year", "to_year")))
        .groupBy(
            col("passid").alias("member"),
            year,
            greatest("joindate", make_date(year, lit(1), lit(1))).alias("first"),
            least("enddate", make_date(year, lit(12), lit(31))).alias("last"),
        )
        .agg(F.max(struct("joindate", "membershiptypeid")).alias("term"))
    )


def membership_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each passenger's overlapping and adjacent terms into continuous membership periods."""
    return merge_membership_periods(
        read_source(spark, source_dir, "membershipjoinrecords")
    )


def active_members_by_month(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Build a month-end snapshot of active, gained and lost members per membership type."""
    records, membership_types = read_sources(
        spark, source_dir, "membershipjoinrecords", "membershiptype"
    )
    return monthly_snapshot(records, membership_types, first_year, last_year)


def membership_cohort_retention(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute year-end retention rates for each yearly cohort of new members."""
    records = read_source(spark, source_dir, "membershipjoinrecords")
    return cohort_retention(records, first_year, last_year)


def tier_at_flight_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate ticket revenue by membership type as of the flight date."""
    tables = ("ticket_transactions", "flights", "membershipjoinrecords")
    return sales_by_tier(*read_sources(spark, source_dir, *tables))
