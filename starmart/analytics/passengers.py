"""Passenger lifetime value and distinct traveller counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from starmart.functions.numbers import UNROUNDED_MONEY_TYPE, coalesce_zero
from starmart.operators.frames import alias_columns
from starmart.operators.olap import SUBTOTAL_MASK, explode_cube_cells
from starmart.operators.sequences import with_global_rank
from starmart.operators.skew import repartition_for_fanout
from starmart.plans.warehouse import Warehouse
from starmart.storage.scratch import materialize
from starmart.storage.sizing import materialize_if_large


def passenger_values(warehouse: Warehouse) -> DataFrame:
    """Compute ticket profit, membership sales and total value for each cleaned passenger record."""
    transactions, passengers, flights = warehouse.ticket_inputs()
    profits = (
        transactions.join(flights, "flightid")
        .groupBy("passid")
        .agg(F.sum(col("totalpaid") - col("fare")).alias("profit"))
    )
    fees = (
        warehouse.priced_memberships()
        .groupBy("passid")
        .agg(F.sum("net_fee").alias("fees"))
    )
    profit = coalesce_zero("profit")
    sales = coalesce_zero("fees", UNROUNDED_MONEY_TYPE)
    return (
        passengers.select("passid")
        .join(profits, "passid", "left")
        .join(fees, "passid", "left")
        .select(
            "passid",
            *alias_columns(ticket_profit=profit, membership_sales=sales),
            (profit + sales).cast(UNROUNDED_MONEY_TYPE).alias("total_value"),
        )
    )


def traveller_cube(
    transactions: DataFrame, passengers: DataFrame, flights: DataFrame
) -> DataFrame:
    """Cube ticket, traveller and repeat traveller counts by year, source and destination country.

    Distinct counts are not additive across cells, so tickets are cubed per passenger first. Repeat
    travellers are detected by comparing the min and max flight id, which avoids collecting a set.
    """
    dimensions = ["flight_year", "source_country", "destination_country"]
    base_aggregates = (
        transactions.join(flights, "flightid")
        .withColumnRenamed("dest_country", "destination_country")
        .groupBy("passid", *dimensions)
        .agg(
            *alias_columns(
                tickets=count("*"), lowest=F.min("flightid"), highest=F.max("flightid")
            )
        )
    )
    # There is now one row per passenger and cell. After repartitioning by passenger, the
    # per-passenger cube needs no further shuffle.
    by_passenger = repartition_for_fanout(
        base_aggregates, "passid", growth=2 ** len(dimensions)
    )
    cells = (
        explode_cube_cells(
            by_passenger.join(passengers.select("passid"), "passid"), dimensions
        )
        .groupBy("passid", *dimensions, SUBTOTAL_MASK)
        .agg(
            *alias_columns(
                tickets=F.sum("tickets"), repeats=F.min("lowest") != F.max("highest")
            )
        )
        .groupBy(*dimensions, SUBTOTAL_MASK)
        .agg(
            F.sum("tickets").alias("tickets"),
            count("*").alias("travellers"),
            count_if("repeats").alias("repeat_travellers"),
        )
    )
    return materialize_if_large(cells, "traveller-cube")


def passenger_value_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all passengers by value, with a cumulative total to show value concentration."""
    values = materialize(
        passenger_values(Warehouse.over(spark, source_dir)), "passenger-values"
    )
    return with_global_rank(
        values, "total_value", rank="value_rank", cumulative="cumulative_value"
    )


def distinct_traveller_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube of exact distinct traveller counts by year, source and destination country."""
    return traveller_cube(*Warehouse.over(spark, source_dir).ticket_inputs())
