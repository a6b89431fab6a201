"""Ingestion of flights from the source system's CSV extracts."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructField

from starmart.functions.dates import parse_date
from starmart.sources.schemas import SCHEMAS
from starmart.storage.scratch import scratch_space
from starmart.storage.tables import write_table

# RFC 4180 with a header. A null is an empty field, and an empty string is a pair of quotes.
EXTRACT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FLIGHTS_SCHEMA = SCHEMAS["flights"]
_CORRUPT_RECORD_COLUMN = "malformed_record"


def read_flight_extract(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read all fields as strings, also keeping the raw record if its field count is wrong."""
    schema = ", ".join(
        f"{name} string" for name in (*_FLIGHTS_SCHEMA.names, _CORRUPT_RECORD_COLUMN)
    )
    reader = spark.read.schema(schema).options(
        **EXTRACT_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        # Use a random null sentinel, since Spark's default would read empty strings as null.
        nullValue=uuid4().hex,
    )
    return reader.csv(extract_dir)


def parse_flights(raw_df: DataFrame) -> DataFrame:
    """Cast extract or quarantine records to the flights schema. Unparseable values become null."""
    return raw_df.select(
        [_parse_field(field).alias(field.name) for field in _FLIGHTS_SCHEMA]
    )


def load_flights(spark: SparkSession, extract_dir: str, target_dir: str) -> DataFrame:
    """Write valid records to a typed table and quarantine the rest as raw strings.

    Returns all records in the flights schema, with a `status` of 'loaded' or 'rejected'.
    """
    parse_errors = (
        when(
            col(field.name).isNotNull() & _parse_field(field).isNull(),
            f"bad {field.name}",
        )
        for field in _FLIGHTS_SCHEMA
    )
    reason = coalesce(
        when(col(_CORRUPT_RECORD_COLUMN).isNotNull(), "wrong field count"),
        *parse_errors,
    )
    records = read_flight_extract(spark, extract_dir).withColumn("reason", reason)
    is_valid = col("reason").isNull()
    with scratch_space(spark) as scratch:
        records = scratch.store(records, "parsed-extract")
        flights = parse_flights(records.filter(is_valid))
        loaded_df = write_table(flights, f"{target_dir}/loaded/flights")
        rejected_df = write_table(
            records.filter(~is_valid), f"{target_dir}/quarantine/flights"
        )
    return loaded_df.withColumn("status", lit("loaded")).unionByName(
        parse_flights(rejected_df).withColumn("status", lit("rejected"))
    )


def _parse_field(field: StructField) -> Column:
    raw_col = col(field.name)
    return (
        parse_date(raw_col)
        if field.name == "flightdate"
        else raw_col.try_cast(field.dataType)
    )
