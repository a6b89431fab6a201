"""Registry of the standard reports, and jobs that run them on stored fact tables."""

from functools import partial
from inspect import signature
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from starmart.operators.frames import alias_columns, union_all
from starmart.plans.builds import write_tables
from starmart.plans.layer import Layer
from starmart.plans.warehouse import AIRPORT_DIMENSIONS, Warehouse
from starmart.reports import ages, memberships, profit, routes
from starmart.storage.scratch import resolve_output_folder
from starmart.warehouse.rules import HOME_COUNTRY, Level

REPORTS = {
    "oldest_business": ages.oldest_business,
    "new_members": memberships.new_members,
    "transaction_cube": profit.transaction_cube,
    "airport_profit": profit.airport_profit,
    "membership_trend": memberships.membership_trend,
    "city_rank": routes.city_rank,
    "route_cube": routes.route_cube,
    "age_rollup": ages.age_rollup,
}

# Generic output columns used to union reports with different schemas.
_TEXT_COLUMNS = "text1", "text2", "text3", "text4"
_NUMBER_COLUMNS = "number1", "number2", "number3"


def build_standard_reports(warehouse: Warehouse) -> Layer:
    """Return every report at both levels with default parameters, named like 'city_rank_l2'."""
    builders = {
        f"{name}_l{level:d}": partial(report, warehouse, level)
        for name, report in REPORTS.items()
        for level in Level
    }
    return Layer(warehouse.spark, builders, lambda name: builders[name]())


def stored_report(
    spark: SparkSession,
    target_dir: str,
    report: str,
    level: Level = Level.AGGREGATED,
    country: str | None = None,
    year: int | None = None,
    membership_type: str | None = None,
) -> DataFrame:
    """Run a standard report using only the stored fact and dimension tables.

    `country` applies to 'oldest_business', and `year` and `membership_type` apply to the two
    membership reports. Omitted options fall back to the report's defaults.
    """
    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; choose from {', '.join(REPORTS)}")
    options = {"country": country, "year": year, "membership_type": membership_type}
    overrides = {name: value for name, value in options.items() if value is not None}
    if unsupported := overrides.keys() - signature(REPORTS[report]).parameters.keys():
        raise ValueError(f"{report} takes no {' or '.join(sorted(unsupported))}")
    return REPORTS[report](Warehouse.stored_in(spark, target_dir), level, **overrides)


def reports_from_stored_facts(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the facts once, then run a batch of reports at both levels on the stored tables only.

    The 'default' request runs all standard reports. The 'other' request uses a different year and
    membership type, and the foreign country with the most airports. Reports are numbered from 1,
    and their string and numeric columns are mapped by position to a common schema.
    """
    output_dir = resolve_output_folder(spark, target_dir)
    warehouse = Warehouse.over(spark, source_dir, checked=True, both_levels=True)
    write_tables(
        warehouse, [*warehouse.facts, *AIRPORT_DIMENSIONS.values()], output_dir
    )
    foreign_airports = warehouse.raw["airports"].filter(col("country") != HOME_COUNTRY)
    top_country_rows = (
        foreign_airports.groupBy("country")
        .count()
        .orderBy(desc("count"), "country")
        .head(1)
    )
    requests = [
        *(("default", report, {}) for report in REPORTS),
        *(
            ("other", "oldest_business", {"country": country})
            for country, _ in top_country_rows
        ),
        ("other", "new_members", {"membership_type": "M1", "year": 2009}),
        ("other", "membership_trend", {"membership_type": "M2", "year": 2014}),
    ]
    stored_warehouse = Warehouse.stored_in(spark, output_dir)
    return union_all(
        _to_common_schema(
            REPORTS[report](stored_warehouse, level, **options), request, report, level
        )
        for request, report, options in requests
        for level in Level
    )


def _to_common_schema(
    df: DataFrame, request: str, report: str, level: Level
) -> DataFrame:
    report_number = list(REPORTS).index(report) + 1
    string_columns = [col(name) for name, dtype in df.dtypes if dtype == "string"]
    numeric_columns = [col(name) for name, dtype in df.dtypes if dtype != "string"]
    column_groups = (_TEXT_COLUMNS, string_columns, "string"), (
        _NUMBER_COLUMNS,
        numeric_columns,
        "double",
    )
    value_columns = (
        column.cast(dtype).alias(name)
        for names, columns, dtype in column_groups
        for name, column in zip_longest(names, columns, fillvalue=lit(None))
    )
    label_columns = alias_columns(
        request=lit(request), report=lit(report_number), fact_level=lit(int(level))
    )
    return df.select(*label_columns, *value_columns)
