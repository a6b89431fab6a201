"""Performance metrics for airlines, routes and services.

All metrics start from sales pre-aggregated per flight, which avoids ticket-level joins.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    lead,
    sequence,
    when,
)

from starmart.functions.dates import to_month_index, month_index_to_date
from starmart.functions.numbers import (
    MONEY_TYPE,
    coalesce_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from starmart.operators.frames import alias_columns
from starmart.operators.windows import moving_average, running_total, top_k_with_ties
from starmart.plans.warehouse import Warehouse
from starmart.storage.scratch import materialize
from starmart.warehouse.facts import AIRPORT_ROLES
from starmart.warehouse.rules import Level


def allocate_sales_to_services(
    flight_sales: DataFrame, airlines: DataFrame, bridge: DataFrame, services: DataFrame
) -> DataFrame:
    """Allocate yearly tickets and profit to services using each airline's bridge weight factor."""
    yearly_sales = flight_sales.groupBy("airlineid", "flight_year").agg(
        *alias_columns(
            tickets=F.sum("total_passengers"), profit=F.sum("total_agent_profit")
        )
    )
    airline_services = (
        bridge.groupBy("airlineid", "serviceid").count().join(airlines, "airlineid")
    )
    weight = col("count") * col("weight_factor")
    measures = {
        "allocated_tickets": sum_or_zero(col("tickets") * weight, "double"),
        "allocated_profit": sum_or_zero(col("profit") * weight, "double"),
    }
    return (
        yearly_sales.join(airline_services, "airlineid")
        .groupBy("flight_year", "serviceid")
        .agg(*alias_columns(**measures))
        .join(services, "serviceid", "left")
        .select(
            "flight_year", "serviceid", col("name").alias("service_name"), *measures
        )
    )


def compare_route_cost_to_profit(
    route_fact: DataFrame, flight_sales: DataFrame
) -> DataFrame:
    """Join the aggregated route fact to ticket sales at the same grain to avoid join fan-out."""
    grain = ["airlineid", *AIRPORT_ROLES]
    route_sales = flight_sales.groupBy(*grain).agg(
        *alias_columns(
            tickets=F.sum("total_passengers"),
            flights=count("*"),
            profit=F.sum("total_agent_profit"),
        )
    )
    cost = coalesce_zero("total_servicecost")
    profit = coalesce_zero("profit")
    return route_fact.join(route_sales, grain, "left").select(
        *grain,
        *alias_columns(
            number_of_routes=col("total_number_of_routes"),
            total_servicecost=cost,
            tickets=coalesce_zero("tickets", "long"),
            flights_sold=coalesce_zero("flights", "long"),
            total_agent_profit=profit,
            profit_to_cost=safe_divide(profit, cost),
        ),
    )


def monthly_revenue_trend(flight_sales: DataFrame) -> DataFrame:
    """Compute revenue and trend metrics for each month from an airline's first sale to its last."""
    monthly_sales = (
        flight_sales.filter(col("flightdate").isNotNull())
        .groupBy("airlineid", to_month_index("flightdate").alias("sold_month"))
        .agg(
            *alias_columns(
                tickets=F.sum("total_passengers"), total_paid=F.sum("total_paid_ticket")
            )
        )
    )
    # Fill gaps: each month with sales also generates the missing months before the next one.
    sold_month = col("sold_month")
    next_sold_month = lead(sold_month).over(
        Window.partitionBy("airlineid").orderBy(sold_month)
    )
    has_sales = col("month") == sold_month
    gap_filled = (
        monthly_sales.withColumn("until", coalesce(next_sold_month - 1, sold_month))
        .withColumn("month", explode(sequence(sold_month, "until")))
        .withColumn("tickets", coalesce_zero(when(has_sales, col("tickets")), "long"))
        .withColumn("total_paid", coalesce_zero(when(has_sales, col("total_paid"))))
    )
    month_window = Window.partitionBy("airlineid").orderBy("month")
    year = floor(col("month") / 12)
    paid = col("total_paid")
    # Widen the scale first: Spark's decimal average adds only four decimal places.
    moving_avg = moving_average(paid.cast("decimal(38,14)"), "month", 3, ["airlineid"])
    trend_columns = alias_columns(
        year_to_date=running_total(paid, "month", ["airlineid", year]).cast(MONEY_TYPE),
        moving_average=moving_avg.cast("double"),
        paid_year_before=lag(paid, 12).over(month_window),
    )
    month_start = month_index_to_date(col("month")).alias("month_start")
    return gap_filled.select(
        "airlineid", month_start, "tickets", "total_paid", *trend_columns
    )


def most_profitable_routes(flight_sales: DataFrame, top: int = 3) -> DataFrame:
    """Return the top routes by profit per airline and year, including ties, with profit share."""
    group_keys = ["airlineid", "flight_year"]
    valid_sales = flight_sales.dropna(subset=["flight_year", "total_agent_profit"])
    route_profits = valid_sales.groupBy(*group_keys, "routeid").agg(
        *alias_columns(
            tickets=F.sum("paid_tickets"),
            total_agent_profit=total("total_agent_profit"),
        )
    )
    route_profits = materialize(route_profits, "route-profits")
    airline_totals = route_profits.groupBy(*group_keys).agg(
        F.sum("total_agent_profit").alias("airline_profit")
    )
    airline_profit = col("airline_profit")
    profit_share = when(
        airline_profit > 0, safe_divide(col("total_agent_profit"), airline_profit)
    )
    return (
        top_k_with_ties(
            route_profits, "total_agent_profit", top, "profit_rank", within=group_keys
        )
        .join(airline_totals, group_keys)
        .withColumn("profit_share", profit_share)
        .drop("airline_profit")
    )


def allocate_profit_to_services(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate agent profit to airline services without double counting."""
    warehouse = Warehouse.over(spark, source_dir)
    dimensions = (
        warehouse.dimensions[name] for name in ("airline", "service_bridge", "service")
    )
    return allocate_sales_to_services(warehouse.flight_sales(), *dimensions)


def route_profit_drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare service cost with ticket profit for each airline and airport pair."""
    warehouse = Warehouse.over(spark, source_dir)
    return compare_route_cost_to_profit(
        warehouse.fact("route", Level.AGGREGATED), warehouse.flight_sales()
    )


def airline_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly revenue per airline with YTD, moving average and prior-year values."""
    return monthly_revenue_trend(Warehouse.over(spark, source_dir).flight_sales())


def top_routes_per_airline(
    spark: SparkSession, source_dir: str, top: int = 3
) -> DataFrame:
    """Return each airline's most profitable routes per year."""
    return most_profitable_routes(Warehouse.over(spark, source_dir).flight_sales(), top)
