"""The warehouse and its four table layers: raw, cleaned, dimensions and facts."""

from collections.abc import Callable, Mapping
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.operators.frames import literal_table
from starmart.plans.layer import Layer
from starmart.sources.schemas import SCHEMAS
from starmart.sources.tables import read_checked_source, read_source
from starmart.storage.sizing import materialize_if_large
from starmart.warehouse import cleaning, dimensions, facts
from starmart.warehouse.rules import AGE_CATEGORIES, FLIGHT_CLASSES, FLIGHT_TYPES, Level

STARS = ("route", "membership", "transaction")
AIRPORT_DIMENSIONS = {
    "sourceairportid": "source_airport",
    "destairportid": "dest_airport",
}


def fact_name(star: str, level: Level) -> str:
    """Return the fact table name for a star schema and level, such as 'route_l2'."""
    return f"{star}_l{level:d}"


class Warehouse:
    """All warehouse tables, each read from storage if stored and otherwise derived from `raw`."""

    def __init__(
        self,
        spark: SparkSession,
        raw: Mapping[str, DataFrame],
        both_levels: bool = False,
    ):
        """Set `both_levels` when building both ticket fact levels so they share computation."""
        self.spark = spark
        self.raw = raw
        self.cleaned = Layer(spark, cleaning.RULES, partial(cleaning.clean_table, raw))
        self.dimensions = Layer(
            spark, _DIMENSION_BUILDERS, lambda name: _DIMENSION_BUILDERS[name](self)
        )
        self.facts = Layer(
            spark,
            _FACT_BUILDERS,
            lambda name: _FACT_BUILDERS[name](self),
            _FACT_PARTITION_COLUMNS,
        )
        self._both_levels = both_levels
        self._ticket_facts: dict[Level, DataFrame] = {}
        self._ticket_facts_lock = Lock()

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        source_dir: str,
        checked: bool = False,
        both_levels: bool = False,
    ) -> "Warehouse":
        """Create a warehouse from a source directory.

        Jobs that write copies of the sources set `checked`, which validates source schemas and
        preserves undeclared columns.
        """
        reader = read_checked_source if checked else read_source
        return cls(
            spark,
            Layer(spark, SCHEMAS, partial(reader, spark, source_dir)),
            both_levels,
        )

    @classmethod
    def stored_in(cls, spark: SparkSession, target_dir: str) -> "Warehouse":
        """Load a warehouse written by `rebuild_warehouse`. Source tables are not required."""
        warehouse = cls(spark, {})
        for layer_name, layer in warehouse.layers().items():
            for name in layer:
                layer.attach(f"{target_dir}/{layer_name}", name)
        return warehouse

    def layers(self) -> dict[str, Layer]:
        """Return the derived layers in dependency order, keyed by output subdirectory."""
        return {
            "cleaned": self.cleaned,
            "dimensions": self.dimensions,
            "facts": self.facts,
        }

    def fact(self, star: str, level: Level) -> DataFrame:
        """Return the fact table for one of the `STARS` at the given level."""
        return self.facts[fact_name(star, level)]

    def derive_ticket_fact(self, level: Level) -> DataFrame:
        """Derive the ticket fact from its inputs, ignoring any stored copy."""
        if not self._both_levels:
            return facts.TICKET_FACTS[level](*self.ticket_inputs())
        with self._ticket_facts_lock:
            if not self._ticket_facts:
                self._ticket_facts = facts.build_ticket_facts(*self.ticket_inputs())
        return self._ticket_facts[level]

    def ticket_summary(
        self, level: Level, summary_df: DataFrame, growth: int = 1
    ) -> DataFrame:
        """Return a ticket fact aggregate, bounding task size if the fact has to be derived."""
        if self.facts.is_stored(fact_name("transaction", level)):
            return summary_df
        return materialize_if_large(summary_df, "ticket-summary", growth)

    def departures(self, level: Level, airports: DataFrame) -> DataFrame:
        """Join the ticket fact to `airports` on `sourceairportid`.

        Each fact row belongs to a single flight, so when the fact is not stored, the airport
        filter is pushed down to the transactions before the fact is derived.
        """
        if self.facts.is_stored(fact_name("transaction", level)):
            return self.fact("transaction", level).join(airports, "sourceairportid")
        transactions, passengers, flights = self.ticket_inputs()
        flights = flights.join(airports, "sourceairportid", "left_semi")
        matched_transactions = transactions.join(flights, "flightid", "left_semi")
        fact_df = facts.TICKET_FACTS[level](matched_transactions, passengers, flights)
        return fact_df.join(airports, "sourceairportid")

    def airport_lookup(self, join_key: str) -> DataFrame:
        """Return name, city and country keyed by 'sourceairportid', 'destairportid' or 'airportid'.

        Airport keys in the facts come from routes, so when the airport dimensions are not stored,
        there is no need to rescan the routes to determine airport roles.
        """
        if not all(map(self.dimensions.is_stored, AIRPORT_DIMENSIONS.values())):
            return dimensions.select_airport_attributes(
                self.cleaned["airports"], join_key
            )
        if join_key in AIRPORT_DIMENSIONS:
            return self.dimensions[AIRPORT_DIMENSIONS[join_key]]
        return self.airports_in_any_role()

    def operated_routes(self) -> DataFrame:
        """Return the routes included in the route facts."""
        return facts.operated_routes(self.cleaned["routes"], self.cleaned["airlines"])

    def scheduled_flights(self) -> DataFrame:
        """Return the flights whose tickets are eligible for the ticket facts."""
        routes = facts.join_route_countries(
            self.operated_routes(), self.cleaned["airports"]
        )
        return facts.scheduled_flights(self.cleaned["flights"], routes)

    def ticket_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the transactions, passengers and scheduled flights used to build ticket facts.

        The join to flights drops every row that cleaning would, so raw transactions are used to
        save a shuffle, unless the cleaned table is already stored.
        """
        name = "ticket_transactions"
        transactions = (
            self.cleaned[name] if self.cleaned.is_stored(name) else self.raw[name]
        )
        return transactions, self.cleaned["passengers"], self.scheduled_flights()

    def tickets(self) -> DataFrame:
        """Return one row per ticket included in the ticket facts."""
        return facts.tickets(*self.ticket_inputs())

    def flight_sales(self) -> DataFrame:
        """Return per-flight totals of the tickets included in the ticket facts."""
        return facts.flight_sales(*self.ticket_inputs())

    def priced_memberships(self) -> DataFrame:
        """Return membership records with a known type and promotion."""
        table_names = ("membershipjoinrecords", "membershiptype", "promotion")
        return facts.priced_memberships(*(self.cleaned[name] for name in table_names))

    def membership_inputs(self) -> tuple[DataFrame, DataFrame]:
        """Return the priced memberships and passengers used to build membership facts."""
        return self.priced_memberships(), self.cleaned["passengers"]

    def membership_sales(self) -> DataFrame:
        """Return one row per sale included in the membership facts."""
        return facts.membership_sales(*self.membership_inputs())

    def airports_in_any_role(self) -> DataFrame:
        """Combine the source and destination airport dimensions."""
        return dimensions.airports_in_any_role(
            self.dimensions["source_airport"], self.dimensions["dest_airport"]
        )


TableBuilder = Callable[[Warehouse], DataFrame]


def _make_copy_builder(table: str, *columns: str) -> TableBuilder:
    return lambda w: w.cleaned[table].select(*columns or "*")


def _make_lookup_builder(
    key_column: str, label_column: str, labels: Mapping[int, str]
) -> TableBuilder:
    return lambda w: literal_table(w.spark, [key_column, label_column], labels.items())


def _make_airport_builder(role: str) -> TableBuilder:
    return lambda w: dimensions.build_airport_dimension(
        w.cleaned["airports"], w.cleaned["routes"], role
    )


def _make_country_builder(role: str, column: str) -> TableBuilder:
    return (
        lambda w: _make_airport_builder(role)(w)
        .select(col("country").alias(column))
        .distinct()
    )


_DIMENSION_BUILDERS: dict[str, TableBuilder] = {
    "source_airport": _make_airport_builder("sourceairportid"),
    "dest_airport": _make_airport_builder("destairportid"),
    "source_country": _make_country_builder("sourceairportid", "source_country"),
    "dest_country": _make_country_builder("destairportid", "dest_country"),
    "airport": _make_copy_builder(
        "airports", "airportid", "name", "city", "country", "dst"
    ),
    "route": _make_copy_builder("routes", "routeid", "distance", "servicecost"),
    "airline": lambda w: dimensions.build_airline_dimension(
        w.cleaned["airlines"], w.cleaned["provides"]
    ),
    "service": _make_copy_builder("airline_services"),
    "service_bridge": _make_copy_builder("provides"),
    "flight": _make_copy_builder("flights", "flightid", "flightdate", "fare"),
    "flight_date_l0": lambda w: dimensions.build_flight_date_dimension(
        w.cleaned["flights"]
    ).select("flightdate"),
    "flight_date_l2": lambda w: dimensions.build_flight_date_dimension(
        w.cleaned["flights"]
    ).drop("flightdate"),
    "flight_type": _make_lookup_builder("flighttypeid", "name", FLIGHT_TYPES),
    "flight_class": _make_lookup_builder("classid", "name", FLIGHT_CLASSES),
    "passenger": _make_copy_builder("passengers"),
    "nationality": lambda w: w.cleaned["passengers"].select("nationality").distinct(),
    "age_category": _make_lookup_builder("categoryid", "category_name", AGE_CATEGORIES),
    # Despite its name, this dimension holds membership join records, not membership types.
    "membership_type": _make_copy_builder("membershipjoinrecords"),
    "membership_history": lambda w: dimensions.membership_history(
        w.priced_memberships()
    ),
}

_FACT_BUILDERS: dict[str, TableBuilder] = {
    "transaction_l2": lambda w: w.derive_ticket_fact(Level.AGGREGATED),
    "transaction_l0": lambda w: w.derive_ticket_fact(Level.DETAILED),
    "membership_l2": lambda w: facts.aggregated_membership_fact(*w.membership_inputs()),
    "membership_l0": lambda w: facts.detailed_membership_fact(*w.membership_inputs()),
    "route_l2": lambda w: facts.aggregated_route_fact(w.operated_routes()),
    "route_l0": lambda w: facts.detailed_route_fact(w.operated_routes()),
}

_FACT_PARTITION_COLUMNS = {
    "transaction_l2": "flight_year",
    "transaction_l0": "flight_year",
    "membership_l2": "join_year",
    "membership_l0": "join_year",
}
