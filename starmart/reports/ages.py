"""Passenger age reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from starmart.functions.numbers import decimal_divide, safe_divide
from starmart.functions.text import decode_labels
from starmart.operators.frames import alias_columns
from starmart.operators.olap import SUBTOTAL_MASK, label_subtotals, rollup
from starmart.operators.windows import top_k_with_ties
from starmart.plans.warehouse import Warehouse
from starmart.reports.star_joins import with_countries
from starmart.storage.sizing import materialize_if_large
from starmart.warehouse.rules import (
    ADULT,
    BUSINESS,
    CHILD,
    ELDER,
    HOME_COUNTRY,
    TEENAGER,
    Level,
    age_band,
    fare_class,
)

# Labels specific to the age rollup: the youngest band is plural, and all subtotals share a label.
_PASSENGER_TYPES = {
    CHILD: "Children",
    TEENAGER: "Teenager",
    ADULT: "Adult",
    ELDER: "Elder",
}
_ANY = "Any"


def oldest_business(
    warehouse: Warehouse, level: Level, country: str = HOME_COUNTRY, top: int = 3
) -> DataFrame:
    """Return a country's top departure airports by average business-class passenger age.

    Airports are grouped by name.
    """
    if level == Level.AGGREGATED:
        booked_class = col("classid")
    else:
        booked_class = fare_class(col("total_paid_ticket"), col("fare"))
    airports = warehouse.airport_lookup("sourceairportid").filter(
        col("country") == country
    )
    airport_totals = (
        warehouse.departures(level, airports)
        .filter(booked_class == BUSINESS)
        .groupBy("name")
        .agg(*alias_columns(**_age_measures(level)))
    )
    airport_totals = warehouse.ticket_summary(level, airport_totals)
    return _rank_by_average_age(airport_totals, top).select(
        "name", "average_age", "age_rank"
    )


def oldest_business_all_countries(warehouse: Warehouse, top: int = 3) -> DataFrame:
    """Compute `oldest_business` for all countries, classifying and averaging at ticket grain."""
    is_business = fare_class(col("totalpaid"), col("fare")) == BUSINESS
    airport_totals = (
        warehouse.tickets()
        .filter(is_business & col("age").isNotNull())
        .join(warehouse.airport_lookup("sourceairportid"), "sourceairportid")
        .groupBy("country", "name")
        .agg(*alias_columns(ages=F.sum("age"), tickets=count("*")))
    )
    return _rank_by_average_age(
        materialize_if_large(airport_totals, "business-ages"), top, "country"
    ).drop("ages")


def age_rollup(warehouse: Warehouse, level: Level) -> DataFrame:
    """Roll up average age per nationality over age band, source country and destination country.

    Passengers of unknown age form a separate band that has the same label as a subtotal.
    """
    band = col("categoryid") if level == Level.AGGREGATED else age_band(col("age"))
    fact = with_countries(warehouse.fact("transaction", level), warehouse).withColumn(
        "passenger_type", decode_labels(band, _PASSENGER_TYPES, _ANY)
    )
    # Without the payment columns, twice as many tickets fit in the same shuffle size.
    rollup_df = warehouse.ticket_summary(
        level, _roll_up_ages(fact, _age_measures(level)), growth=2
    )
    return rollup_df.drop(SUBTOTAL_MASK).orderBy(asc_nulls_last("nationality"))


def age_rollup_by_ticket(warehouse: Warehouse) -> DataFrame:
    """Build the age rollup with a unique key, averaging only over tickets with a known age."""
    tickets = warehouse.tickets().withColumns(
        {
            "passenger_type": decode_labels(age_band(col("age")), _PASSENGER_TYPES),
            "destination_country": col("dest_country"),
        }
    )
    rollup_df = _roll_up_ages(tickets, {"ages": F.sum("age"), "tickets": count("age")})
    return materialize_if_large(rollup_df, "age-rollup")


def _roll_up_ages(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    hierarchy = ["passenger_type", "source_country", "destination_country"]
    rollup_df = rollup(df, hierarchy, measures, within=["nationality"])
    average_age = safe_divide(col("ages"), col("tickets")).alias(
        "average_passenger_age"
    )
    labelled_df = label_subtotals(rollup_df, dict.fromkeys(hierarchy, _ANY))
    return labelled_df.select("nationality", *hierarchy, SUBTOTAL_MASK, average_age)


def _age_measures(level: Level) -> dict[str, Column]:
    """Return the age sum and ticket count aggregations for a fact level.

    The detailed fact stores age once per row regardless of ticket count, which lowers its averages.
    """
    age_col = "total_flight_ages" if level == Level.AGGREGATED else "age"
    return {"ages": F.sum(age_col), "tickets": F.sum("total_passengers")}


def _rank_by_average_age(totals: DataFrame, top: int, *within: str) -> DataFrame:
    age_sum = col("ages")
    ticket_count = col("tickets")
    averages = totals.withColumn("average_age", safe_divide(age_sum, ticket_count))
    return top_k_with_ties(
        averages, decimal_divide(age_sum, ticket_count), top, "age_rank", within
    )


def aggregated_oldest_business(
    spark: SparkSession, source_dir: str, country: str = HOME_COUNTRY, top: int = 3
) -> DataFrame:
    """Return the top departure airports by average business-class age, from the aggregated fact."""
    return oldest_business(
        Warehouse.over(spark, source_dir), Level.AGGREGATED, country, top
    )


def detailed_oldest_business(
    spark: SparkSession, source_dir: str, country: str = HOME_COUNTRY, top: int = 3
) -> DataFrame:
    """Return the top departure airports by average business-class age, from the detailed fact."""
    return oldest_business(
        Warehouse.over(spark, source_dir), Level.DETAILED, country, top
    )


def oldest_business_by_country(
    spark: SparkSession, source_dir: str, top: int = 3
) -> DataFrame:
    """Return each country's top departure airports by average business-class ticket holder age."""
    return oldest_business_all_countries(Warehouse.over(spark, source_dir), top)


def aggregated_age_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average passenger age per nationality with subtotals, from the aggregated fact."""
    return age_rollup(Warehouse.over(spark, source_dir), Level.AGGREGATED)


def detailed_age_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average passenger age per nationality with subtotals, from the detailed fact."""
    return age_rollup(Warehouse.over(spark, source_dir), Level.DETAILED)


def corrected_age_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average passenger age per nationality, unbiased by repeat tickets or unknown ages."""
    return age_rollup_by_ticket(Warehouse.over(spark, source_dir))
