"""Declared schemas of the twelve operational tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()
_AMOUNT = DecimalType(18, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "ticket_transactions": _schema(
        transactionid=_ID,
        flightid=_ID,
        passid=_ID,
        totalpaid=_AMOUNT,
        bookedat=_TIME,
        loadedat=_TIME,
    ),
    "membershipjoinrecords": _schema(
        passid=_ID,
        membershiptypeid=_TEXT,
        joindate=_DATE,
        enddate=_DATE,
        promotion=_TEXT,
        loadedat=_TIME,
    ),
    "passengers": _schema(
        passid=_ID, age=IntegerType(), nationality=_TEXT, fullname=_TEXT, remarks=_TEXT
    ),
    "flights": _schema(
        flightid=_ID, routeid=_ID, aircraftid=_TEXT, flightdate=_DATE, fare=_AMOUNT
    ),
    "routes": _schema(
        routeid=_ID,
        airlineid=_ID,
        sourceairportid=_ID,
        destairportid=_ID,
        distance=_AMOUNT,
        servicecost=_AMOUNT,
    ),
    "airports": _schema(
        airportid=_ID,
        name=_TEXT,
        city=_TEXT,
        country=_TEXT,
        iata_faacode=_TEXT,
        icao=_TEXT,
        latitude=DoubleType(),
        longitude=DoubleType(),
        dst=_TEXT,
    ),
    "airlines": _schema(
        airlineid=_ID,
        name=_TEXT,
        iatacode=_TEXT,
        icao=_TEXT,
        callsign=_TEXT,
        country=_TEXT,
        active=_TEXT,
    ),
    "provides": _schema(airlineid=_ID, serviceid=_ID),
    "aircrafts": _schema(iatacode=_TEXT, model=_TEXT, wakecategory=_TEXT),
    "airline_services": _schema(serviceid=_ID, name=_TEXT),
    "promotion": _schema(
        promotionid=_TEXT, discount=DecimalType(5, 4), startdate=_DATE, enddate=_DATE
    ),
    "membershiptype": _schema(
        membershiptypeid=_TEXT, membershipname=_TEXT, membershipfee=_AMOUNT
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def validate_schema(table: str, actual_schema: StructType) -> StructType:
    """Validate `actual_schema` and return the declared schema followed by any extra columns."""
    remaining_fields = {field.name.lower(): field for field in actual_schema}
    errors = []
    for expected in SCHEMAS[table]:
        field = remaining_fields.pop(expected.name, None)
        if field is None:
            errors.append(f"{expected.name} is missing")
        elif field.dataType != expected.dataType:
            errors.append(
                f"{expected.name} is {field.dataType.simpleString()}, "
                f"not {expected.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return StructType([*SCHEMAS[table], *remaining_fields.values()])
