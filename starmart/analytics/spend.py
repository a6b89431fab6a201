"""Cumulative and rolling spend per passenger as of each ticket."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    floor,
    inline,
    lit,
    struct,
)

from starmart.functions.dates import time_bucket
from starmart.functions.numbers import MONEY_TYPE, coalesce_zero
from starmart.operators.frames import alias_columns
from starmart.operators.sequences import with_running_totals
from starmart.operators.skew import find_hot_keys, apply_with_skew_handling
from starmart.sources.tables import read_source

_MICROSECOND = timedelta(microseconds=1)
_MOVING_WINDOW_MICROS = timedelta(days=30) // _MICROSECOND
_SLICE_MICROS = timedelta(hours=1) // _MICROSECOND


def running_spend(transactions: DataFrame) -> DataFrame:
    """Compute the passenger's cumulative count, cumulative spend and 30-day spend for each ticket.

    Tickets with a null passenger id or booking time are dropped. The rest are ordered by booking
    time and transaction id; rows that tie on both are included in each other's totals.
    """
    tickets = (
        transactions.dropna(subset=["passid", "bookedat"])
        .select("passid", "transactionid", "bookedat", "totalpaid")
        .withColumn("tick", time_bucket(col("bookedat"), _MICROSECOND))
    )
    hot_keys = find_hot_keys(transactions, "passid")
    return apply_with_skew_handling(
        tickets, hot_keys, _spend_by_window, _spend_by_ledger
    ).drop("tick")


def _spend_by_window(tickets: DataFrame) -> DataFrame:
    time_window = Window.partitionBy("passid").orderBy("tick")
    sale_window = time_window.orderBy("tick", "transactionid")

    def sum_paid_until(lag_micros: int) -> Column:
        frame = time_window.rangeBetween(Window.unboundedPreceding, -lag_micros)
        return coalesce_zero(F.sum("totalpaid").over(frame))

    # Spark recomputes a sliding frame for every row. Subtract two expanding frames instead, which
    # each cost one addition per row.
    return tickets.withColumns(
        {
            "tickets_so_far": count("*").over(sale_window),
            "paid_so_far": coalesce_zero(F.sum("totalpaid").over(sale_window)),
            "paid_30_days": (
                sum_paid_until(0) - sum_paid_until(_MOVING_WINDOW_MICROS)
            ).cast(MONEY_TYPE),
        }
    )


def _spend_by_ledger(tickets: DataFrame) -> DataFrame:
    """Compute spend for hot keys as running totals over a ledger sorted in hourly buckets.

    Each sale emits three entries: the sale itself, one that adds its payment to the moving sum and
    one that subtracts it when it leaves the window. The last two have a null transaction id, so
    they sort before all sales with the same timestamp.
    """
    sale_keys = ["passid", "tick", "transactionid"]
    tick = col("tick")
    paid = col("paid")
    null = lit(None)

    def build_delta_entry(entry_tick: Column, amount: Column) -> Column:
        return struct(
            *alias_columns(
                tick=entry_tick,
                transactionid=null,
                copies=null,
                paid=null,
                moving=amount,
            )
        )

    entries = array(
        struct("tick", "transactionid", "copies", "paid", null.alias("moving")),
        build_delta_entry(tick, paid),
        build_delta_entry(tick + _MOVING_WINDOW_MICROS, -paid),
    )
    sales = tickets.groupBy(*sale_keys).agg(
        *alias_columns(copies=count("*"), paid=F.sum("totalpaid"))
    )
    ledger = with_running_totals(
        sales.select("passid", inline(entries)),
        {
            "tickets_so_far": col("copies"),
            "paid_so_far": paid,
            "paid_30_days": col("moving"),
        },
        order=["tick", asc_nulls_first("transactionid")],
        slice_of=floor(tick / _SLICE_MICROS),
        within=["passid"],
    )
    return tickets.join(ledger, sale_keys).select(
        *tickets.columns,
        "tickets_so_far",
        *alias_columns(
            paid_so_far=coalesce_zero("paid_so_far"),
            paid_30_days=coalesce_zero("paid_30_days"),
        ),
    )


def passenger_running_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each passenger's cumulative and 30-day spend per ticket, with skew handling."""
    return running_spend(read_source(spark, source_dir, "ticket_transactions"))
