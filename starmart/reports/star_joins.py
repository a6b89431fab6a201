"""Joins from a fact table to the two airport dimensions."""

from pyspark.sql import DataFrame

from starmart.operators.dimensional import join_role_playing_dimension
from starmart.plans.warehouse import Warehouse


def with_airports(
    fact: DataFrame, warehouse: Warehouse, source_prefix: str, dest_prefix: str
) -> DataFrame:
    """Add prefixed name, city and country columns for the source and destination airports."""
    for key, prefix in {
        "sourceairportid": source_prefix,
        "destairportid": dest_prefix,
    }.items():
        fact = join_role_playing_dimension(
            fact, warehouse.airport_lookup(key), key, {key: prefix}
        )
    return fact


def with_countries(ticket_fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `source_country` and `destination_country` from the dimensions to a ticket fact."""
    return with_airports(
        ticket_fact.drop("source_country"), warehouse, "source_", "destination_"
    )
