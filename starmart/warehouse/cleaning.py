"""Cleaning rules for the operational source tables.

Nulls never cause a row to be dropped, duplicates are preserved, and all columns are kept.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from starmart.operators.frames import alias_columns, row_counts, union_all
from starmart.operators.quality import (
    append_default_member,
    delete_where,
    drop_orphans,
    fill_default,
)

# Default member for "no promotion", so that joins to promotions do not drop memberships.
NO_PROMOTION = {
    "promotionid": "P6",
    "discount": 0,
    "startdate": date(2005, 1, 1),
    "enddate": date(2014, 12, 31),
}

# Predicates for invalid rows that are both reported by the audit and removed by cleaning.
BAD_WAKE_CATEGORY = "wakecategory NOT IN ('L', 'M', 'H')"
NEGATIVE_AIRLINE_ID = "airlineid < 0"
NEGATIVE_FARE = "fare < 0"
NEGATIVE_AGE = "age < 0"


@dataclass(frozen=True)
class CleaningRule:
    """Cleaning configuration for one table."""

    drop_where: str | None = None
    # Maps a foreign key to its parent table. Values must exist in the cleaned parent's column of
    # the same name.
    parents: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    added_rows: tuple[Mapping[str, object], ...] = ()


RULES = {
    "airports": CleaningRule(drop_where="airportid < 0"),
    "airlines": CleaningRule(
        drop_where=f"{NEGATIVE_AIRLINE_ID} OR active NOT IN ('Y', 'N')"
    ),
    "routes": CleaningRule(drop_where="routeid < 0"),
    "aircrafts": CleaningRule(drop_where=BAD_WAKE_CATEGORY),
    "flights": CleaningRule(drop_where=NEGATIVE_FARE),
    "passengers": CleaningRule(drop_where=NEGATIVE_AGE),
    "ticket_transactions": CleaningRule(parents={"flightid": "flights"}),
    "airline_services": CleaningRule(),
    "provides": CleaningRule(),
    "promotion": CleaningRule(added_rows=(NO_PROMOTION,)),
    "membershiptype": CleaningRule(),
    "membershipjoinrecords": CleaningRule(
        defaults={"promotion": NO_PROMOTION["promotionid"]}
    ),
}


def clean_table(raw: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Return `raw[name]` with its cleaning rule applied."""
    rule, df = RULES[name], raw[name]
    if rule.drop_where:
        df = delete_where(df, expr(rule.drop_where))
    for foreign_key, parent in rule.parents.items():
        df = drop_orphans(df, foreign_key, clean_table(raw, parent), foreign_key)
    for column, default in rule.defaults.items():
        df = fill_default(df, column, default)
    for default_member in rule.added_rows:
        df = append_default_member(df, default_member)
    return df


def summarize_cleaning(
    raw: Mapping[str, DataFrame], cleaned: Mapping[str, DataFrame]
) -> DataFrame:
    """Return input, dropped, added, changed and output row counts for each cleaned table."""
    input_stats = union_all(
        raw[name].agg(
            *alias_columns(
                table_name=lit(name),
                rows_in=count("*"),
                rows_added=lit(len(RULES[name].added_rows)).cast("long"),
                rows_changed=count_if(_needs_default(RULES[name])),
            )
        )
        for name in cleaned
    )
    dropped_count = col("rows_in") + col("rows_added") - col("rows_out")
    return (
        input_stats.join(row_counts(cleaned, "table_name", "rows_out"), "table_name")
        .withColumn("rows_dropped", dropped_count)
        .select(
            "table_name",
            "rows_in",
            "rows_dropped",
            "rows_added",
            "rows_changed",
            "rows_out",
        )
    )


def _needs_default(rule: CleaningRule) -> Column:
    has_null = lit(False)
    for column in rule.defaults:
        has_null |= col(column).isNull()
    return has_null
