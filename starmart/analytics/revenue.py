"""Revenue recognition for membership fees: billed, earned and deferred amounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    dayofmonth,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    unix_date,
)

from starmart.functions.dates import to_month_index, month_index_to_date
from starmart.functions.numbers import UNROUNDED_MONEY_TYPE, total, sum_or_zero
from starmart.operators.frames import alias_columns, union_all
from starmart.operators.windows import running_total
from starmart.plans.warehouse import Warehouse

# Use decimals so that a term's addition to a balance and its later reversal cancel exactly.
_BALANCE_TYPES = {
    "rate": "decimal(38,22)",
    "rate_days": "decimal(38,16)",
    "part": "decimal(38,20)",
}


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Compute `billed`, `earned` and month-end `deferred` fees per membership type and month.

    A fee is billed on its join date and recognised straight-line through its end date, or
    immediately if the end date is null or before the join date. Each term emits a daily rate
    increase at its start and a matching decrease at its end, which avoids exploding it into days
    or months.
    """
    terms = (
        sales.dropna(subset=["joindate", "net_fee"])
        .groupBy(
            "membershiptypeid",
            "joindate",
            greatest("joindate", "enddate").alias("last"),
        )
        .agg(total("net_fee", UNROUNDED_MONEY_TYPE).alias("fee"))
    )
    daily_rate = col("fee").cast("double") / (datediff("last", "joindate") + 1)
    start_event = _rate_change("joindate", col("fee"), daily_rate, days_on_date=1)
    end_event = _rate_change(
        "last", lit(0).cast(UNROUNDED_MONEY_TYPE), -daily_rate, days_on_date=0
    )
    changes = _sum_changes_by_month(
        terms.select("membershiptypeid", inline(array(start_event, end_event)))
    )
    month_ranges = changes.groupBy("membershiptypeid").agg(
        sequence(F.min("month"), F.max("month")).alias("months")
    )
    calendar = month_ranges.select("membershiptypeid", explode("months").alias("month"))

    closing_rate, rate_days = (
        running_total(name, "month", ["membershiptypeid"]).cast("double")
        for name in ("rate", "rate_days")
    )
    first_day = month_index_to_date(col("month"))
    last_day = F.last_day(first_day)
    opening_rate = closing_rate - col("rate").cast("double")
    return _sum_changes_by_month(union_all([changes, calendar])).select(
        "membershiptypeid",
        *alias_columns(
            month_start=first_day,
            billed=col("billed"),
            earned=opening_rate * dayofmonth(last_day) + col("part").cast("double"),
            deferred=rate_days - closing_rate * unix_date(last_day),
        ),
    )


def _rate_change(
    date_column: str, billed: Column, rate: Column, days_on_date: int
) -> Column:
    """Build a daily `rate` change event; `part` is its effect on that month's earned revenue."""
    days_remaining = datediff(F.last_day(date_column), date_column) + days_on_date
    amounts = {
        "rate": rate,
        "rate_days": rate * unix_date("last"),
        "part": rate * days_remaining,
    }
    decimal_amounts = {
        name: amount.cast(_BALANCE_TYPES[name]) for name, amount in amounts.items()
    }
    return struct(
        *alias_columns(
            month=to_month_index(date_column), billed=billed, **decimal_amounts
        )
    )


def _sum_changes_by_month(changes: DataFrame) -> DataFrame:
    column_types = {"billed": UNROUNDED_MONEY_TYPE, **_BALANCE_TYPES}
    sums = (
        sum_or_zero(name, data_type).alias(name)
        for name, data_type in column_types.items()
    )
    return changes.groupBy("membershiptypeid", "month").agg(*sums)


def recognise_membership_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amortise membership fees over their terms into monthly billed, earned and deferred totals."""
    return monthly_revenue(Warehouse.over(spark, source_dir).membership_sales())
