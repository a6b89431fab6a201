"""Approximate aggregations that scan the tickets once and shuffle only sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    month,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    year,
)

from starmart.operators.frames import alias_columns
from starmart.sources.views import read_routed_tickets
from starmart.storage.scratch import resolve_output_folder
from starmart.storage.tables import write_table

_AIRLINE_MONTH_KEYS = ["airlineid", "flight_year", "flight_month"]
# A sketch retains the 2**13 lowest hashes (at most 64 KiB). It is exact up to that many travellers,
# with a standard error of 1.1% beyond. It depends only on the set of passengers, not on row order.
_SKETCH_LG_NOM_ENTRIES = 13

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000

_SKETCHES_PER_MERGE = 256


def build_traveller_sketches(tickets: DataFrame) -> DataFrame:
    """Count tickets and build a mergeable passenger theta sketch per airline and flight month."""
    return (
        tickets.dropna(subset=["passid", "flightdate", "airlineid"])
        .withColumns(
            {"flight_year": year("flightdate"), "flight_month": month("flightdate")}
        )
        .groupBy(*_AIRLINE_MONTH_KEYS)
        .agg(
            *alias_columns(
                tickets=count("*"),
                sketch=theta_sketch_agg("passid", _SKETCH_LG_NOM_ENTRIES),
            )
        )
    )


def roll_up_travellers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct travellers per month, year, airline and overall."""
    merged_sketch = theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES)
    return sketches.rollup(*_AIRLINE_MONTH_KEYS).agg(
        *alias_columns(
            tickets=F.sum("tickets"),
            approx_travellers=theta_sketch_estimate(merged_sketch),
        )
    )


def payment_percentiles(tickets: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of payments per airline and flight year."""
    estimates = percentile_approx(
        "totalpaid", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        tickets.dropna(subset=["totalpaid", "flightdate", "airlineid"])
        .groupBy("airlineid", year("flightdate").alias("flight_year"))
        .agg(*alias_columns(tickets=count("*"), estimates=estimates))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(_PERCENTILES)}
        )
        .drop("estimates")
    )


def find_heavy_hitters(
    tickets: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find the values in each column whose relative frequency is at least `share`.

    Values with a frequency below `share / 2` are never returned. Each task builds a frequent-items
    sketch per column. The sketches are merged in two stages so that no single task receives all of
    them. The count error is less than `share / 4` of the total row count.
    """
    # A sketch that tracks m items has a count error of at most 3.5 / m of the total row count.
    max_items_tracked = ceil(16 / share)
    top_k = ceil(2 / share)

    def build_sketch_aggs(function_name: str) -> list:
        return [
            expr(f"{function_name}(`{name}`, {max_items_tracked})").alias(name)
            for name in columns
        ]

    merge_group = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    merged_sketches = (
        tickets.select(*columns, merge_group.alias("_group"))
        .groupBy("_group")
        .agg(count("*").alias("_rows"), *build_sketch_aggs("approx_top_k_accumulate"))
        # Group by a constant: a global aggregate would also run on empty input, and Spark cannot
        # merge zero sketches.
        .groupBy(lit("all"))
        .agg(
            F.sum("_rows").alias("total_tickets"),
            *build_sketch_aggs("approx_top_k_combine"),
        )
    )
    top_k_estimates = {
        name: expr(f"approx_top_k_estimate(`{name}`, {top_k})") for name in columns
    }
    return (
        merged_sketches.withColumns(top_k_estimates)
        .unpivot("total_tickets", list(columns), "key_column", "top")
        .select(
            "key_column",
            inline("top").alias("key_value", "approx_tickets"),
            "total_tickets",
        )
        .filter(col("key_value").isNotNull())
        .filter(col("approx_tickets") >= col("total_tickets") * (0.75 * share))
    )


def approx_distinct_travellers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write a traveller sketch per airline and month, and roll them up into distinct estimates."""
    path = f"{resolve_output_folder(spark, target_dir)}/summaries/travellers"
    sketches = build_traveller_sketches(read_routed_tickets(spark, source_dir))
    return roll_up_travellers(write_table(sketches, path))


def approx_payment_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of payments per airline and year."""
    return payment_percentiles(read_routed_tickets(spark, source_dir))


def approx_heavy_keys(
    spark: SparkSession, source_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the passengers, routes and destinations that account for a large share of tickets."""
    columns = ["passid", "routeid", "destairportid"]
    return find_heavy_hitters(read_routed_tickets(spark, source_dir), columns, share)
