"""Reconciliation of fact table fare classes with the class implied by each ticket's payment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.functions.numbers import total
from starmart.operators.frames import alias_columns
from starmart.operators.skew import (
    find_hot_keys,
    regrouping_key,
    apply_with_skew_handling,
)
from starmart.plans.warehouse import Warehouse
from starmart.storage.sizing import materialize_if_large
from starmart.warehouse.rules import Level, fare_class

_AGGREGATED_GRAIN = ["flightid", "age", "nationality"]
_DETAILED_GRAIN = [*_AGGREGATED_GRAIN, "passid"]


def class_reconciliation(
    transactions: DataFrame, passengers: DataFrame, flights: DataFrame
) -> DataFrame:
    """Sum tickets and payments by per-ticket, detailed and aggregated fare class."""
    ticket_class = fare_class(col("totalpaid"), col("fare"))
    measures = alias_columns(tickets=lit(1), total_paid=col("totalpaid"))
    hot_keys = find_hot_keys(transactions, "flightid")

    def enrich_tickets(df: DataFrame, flights_df: DataFrame) -> DataFrame:
        joined_df = df.join(passengers, "passid").join(flights_df, "flightid")
        return joined_df.select(
            *_DETAILED_GRAIN, "fare", ticket_class.alias("own_class"), *measures
        )

    def classify_unskewed(df: DataFrame) -> DataFrame:
        return _with_l2_class(_with_l0_class(enrich_tickets(df, flights))).drop(
            "passid"
        )

    def classify_skewed(df: DataFrame) -> DataFrame:
        """Pre-aggregate hot keys by class, capping window partitions at 4 (L0) and 16 (L2) rows."""
        common_keys = ["age", "nationality", "fare", "own_class"]
        booking_keys = map(regrouping_key, ("flightid", "passid"))
        bookings = _sum_ticket_measures(
            enrich_tickets(df, flights.join(hot_keys, "flightid")),
            *common_keys,
            *booking_keys
        )
        return _with_l2_class(
            _sum_ticket_measures(
                _with_l0_class(bookings), *common_keys, "flightid", "l0_class"
            )
        )

    classified_df = apply_with_skew_handling(
        transactions, hot_keys, classify_unskewed, classify_skewed
    )
    return materialize_if_large(
        _sum_ticket_measures(classified_df, "own_class", "l0_class", "l2_class"),
        "fare-classes",
    )


def _with_l0_class(df: DataFrame) -> DataFrame:
    total_paid = F.sum("total_paid").over(Window.partitionBy(*_DETAILED_GRAIN))
    return df.withColumn(
        "l0_class", fare_class(total_paid, col("fare"), Level.DETAILED)
    )


def _with_l2_class(df: DataFrame) -> DataFrame:
    total_paid = F.sum("total_paid").over(Window.partitionBy(*_AGGREGATED_GRAIN))
    return df.withColumn(
        "l2_class", fare_class(total_paid, col("fare"), Level.AGGREGATED)
    )


def _sum_ticket_measures(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *alias_columns(tickets=F.sum("tickets"), total_paid=total("total_paid"))
    )


def reconcile_fare_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many tickets each fact level classifies differently than their payment implies."""
    return class_reconciliation(*Warehouse.over(spark, source_dir).ticket_inputs())
