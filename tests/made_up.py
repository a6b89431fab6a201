"""Small source tables for tests. All names, sales and data quality issues are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.sources.schemas import SCHEMAS
from starmart.sources.tables import source_path

Tables = dict[str, list[dict]]


def deliver(source_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a source table. Columns missing from a row are null."""
    path = Path(source_path(str(source_dir), table))
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))
    pq.write_table(arrow_table, path / f"{len(list(path.iterdir())):04d}.parquet")


def write_sources(source_dir: Path, tables: Tables) -> str:
    """Write all twelve source tables. Those missing from `tables` are written empty."""
    for table in SCHEMAS:
        deliver(source_dir, table, tables.get(table, []))
    return str(source_dir)


def read_tables(source_dir: str) -> Tables:
    """Read all source tables as records that a test can modify and write back."""
    return {
        table: pq.read_table(source_path(source_dir, table)).to_pylist()
        for table in SCHEMAS
    }


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated names in `columns`."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def worked_example() -> Tables:
    """Return source tables small enough to verify every fact table and report by hand."""
    return {
        "airports": make_records(
            "airportid name city country icao",
            (1, "Sydney Intl", "Sydney", "Australia", "S"),
            (2, "Melbourne Intl", "Melbourne", "Australia", "M"),
            (3, "Auckland Intl", "Auckland", "New Zealand", "A"),
            (4, "Goroka", "Goroka", "PNG", "G"),
            (-1, "Goroka", "Goroka", "PNG", "G"),
        ),
        "airlines": make_records(
            "airlineid name active",
            (10, "Alpha", "Y"),
            (20, "Beta", None),
            (30, "Gamma", "n"),
            (-1, "Delta", "Y"),
        ),
        "provides": make_records("airlineid serviceid", (10, 10), (10, 2)),
        "routes": make_records(
            "routeid airlineid sourceairportid destairportid distance servicecost",
            (100, 10, 1, 2, 700, 50),
            (101, 10, 1, 2, 720, 60),
            (102, 20, 2, 3, 2600, 200),
            (103, 30, 1, 3, 2200, 150),
            (-1, 10, 1, 3, -5, 1),
        ),
        "flights": make_records(
            "flightid routeid flightdate fare",
            (1, 100, date(2009, 3, 5), 100),
            (2, 102, date(2009, 7, 1), 200),
            (3, 100, date(2009, 3, 6), -1),
        ),
        "passengers": make_records(
            "passid age nationality",
            (1, 30, "AU"),
            (2, 30, "AU"),
            (3, 10, "AU"),
            (4, 61, "NZ"),
            (5, -2, "AU"),
        ),
        "ticket_transactions": make_records(
            "transactionid flightid passid totalpaid",
            (1, 1, 1, 110),
            (2, 1, 2, 120),
            (3, 1, 3, 200),
            (4, 2, 4, 160),
            (5, 2, 4, 160),
            (6, 3, 1, 50),
            (7, 1, 5, 100),
        ),
        "membershiptype": make_records(
            "membershiptypeid membershipname membershipfee", ("M3", "Gold", 1000)
        ),
        "promotion": make_records("promotionid discount", ("P1", Decimal("0.1"))),
        "membershipjoinrecords": make_records(
            "passid membershiptypeid joindate enddate promotion",
            (1, "M3", date(2009, 1, 10), date(2014, 1, 10), "P1"),
            (2, "M3", date(2009, 1, 10), date(2010, 1, 10), None),
            (3, "M3", date(2009, 2, 1), date(2010, 2, 1), None),
            (4, "M3", date(2009, 5, 1), None, "P1"),
            (1, "M3", date(2014, 3, 1), date(2015, 3, 1), None),
        ),
    }


def make_edge_case_tables(seed: int = 0) -> Tables:
    """Sample source tables from small value pools to get many nulls, ties and boundary values."""
    pick = Random(seed).choice
    large_id = 2**53 + 1

    def make_table(key: str, ids: list, **choices: list) -> list[dict]:
        return [
            {key: id_, **{name: pick(pool) for name, pool in choices.items()}}
            for id_ in ids
        ]

    def make_foreign_keys(ids: list) -> list:
        return [*ids, *ids, None, 987_654]

    airports = [-1, *range(24), large_id]
    airlines = [-1, *range(5), large_id]
    routes = [-1, *range(90), large_id]
    flights = [-1, *range(160), large_id]
    passengers = [-1, *range(60), large_id - 1, large_id]
    # Cover month and year ends, dates 21 and 30 days apart, and the start of DST in New York.
    base_dates = [
        (2004, 12, 31),
        (2009, 1, 31),
        (2009, 9, 30),
        (2012, 12, 1),
        (2014, 3, 9),
    ]
    days = [
        date(*day) + timedelta(offset)
        for day in base_dates
        for offset in (0, 1, 21, 22, 30, 31)
    ]
    airport_names = [
        "Goroka",
        "Goroka",
        " goroka",
        "Île  Sud",
        "île sud ",
        "Hub",
        "Bay",
        " ",
        None,
    ]
    amounts = [None, -5, 0, 100, 100, 100, 200, 200, 300]

    tickets = make_table(
        "transactionid",
        [pick([*range(900), large_id]) for _ in range(1500)],
        flightid=make_foreign_keys(flights) + [3] * 80,
        passid=make_foreign_keys(passengers) + [1] * 60,
        totalpaid=[
            None,
            -40,
            0,
            75,
            100,
            100,
            Decimal("149.99"),
            150,
            150,
            200,
            300,
            400,
            9000,
        ],
    )
    for ticket in tickets:
        time_offset = timedelta(
            minutes=pick([0, 120, 150, 180, 210]), microseconds=pick([0, 0, 1])
        )
        booked_at = datetime.combine(pick(days), datetime.min.time()) + time_offset
        ticket["bookedat"] = pick([booked_at] * 20 + [None])
        load_delay = timedelta(
            hours=pick([0, 1, 168, 9000]), microseconds=pick([0, 0, 1])
        )
        ticket["loadedat"] = booked_at + load_delay
    amended = [
        {**ticket, pick(["totalpaid", "flightid", "passid"]): None}
        for ticket in tickets
    ]

    memberships = make_table(
        "passid",
        [pick(make_foreign_keys(passengers) + [1] * 60) for _ in range(400)],
        membershiptypeid=["M1", "M3", "M3", "M3", "M5", "m3", "M3 ", "É", None],
        promotion=[None, None, None, "P1", "P2", "P6", "P7", "p1"],
    )
    for record in memberships:
        join_date = pick(days)
        end_date = join_date + timedelta(pick([-1, 0, 20, 29, 30, 364, 365, 900]))
        record["joindate"] = pick([join_date] * 20 + [None])
        record["enddate"] = pick([end_date] * 30 + [None, date(9999, 12, 31)])
        record["loadedat"] = datetime(pick([2009, 2013, 2014, 2015]), pick([1, 7]), 1)

    return {
        "airports": make_table(
            "airportid",
            airports,
            name=airport_names,
            city=["Alpha", "Beta", "Any City", None],
            country=["Australia"] * 4 + ["australia", "Fiji", "Any Country", None],
            iata_faacode=["AAA", None],
            icao=["AAAA", "AAAA", None],
            latitude=[0.0] * 5 + [0.007, 0.014, 1.8, 91.0, float("nan"), None],
            longitude=[
                179.998,
                179.998,
                179.998,
                -179.997,
                -179.997,
                -179.99,
                180.0,
                181.0,
                None,
            ],
        ),
        "airlines": make_table(
            "airlineid",
            airlines,
            name=["Wing", None],
            country=["Unknown", "unknown", None],
            callsign=["WING", None],
            active=["Y"] * 6 + ["N", None, "y", "Y "],
        ),
        "provides": make_table(
            "airlineid", [0, 0, 0, 0, 1, 1, 2, -1, 77, None], serviceid=[2, 10, None]
        ),
        "airline_services": make_records("serviceid name", (2, "Meal"), (3, "Lounge")),
        "aircrafts": make_table(
            "iatacode",
            ["A", "A", "B", "C"],
            model=["Jet", None],
            wakecategory=["L", "l", None],
        ),
        "routes": make_table(
            "routeid",
            routes,
            airlineid=make_foreign_keys(airlines),
            sourceairportid=make_foreign_keys(airports),
            destairportid=make_foreign_keys(airports),
            distance=amounts,
            servicecost=amounts,
        ),
        "flights": make_table(
            "flightid",
            flights,
            routeid=make_foreign_keys(routes),
            aircraftid=["A", "B", "a", "A ", "", None],
            flightdate=[*days, None],
            fare=amounts + [100] * 6,
        ),
        "passengers": make_table(
            "passid",
            passengers,
            age=[None, -3, 0, 10, 11, 17, 18, 18, 18, 60, 60, 61],
            nationality=["Elbonian", "Elbonian", " elbonian", "Any", "", None],
            fullname=["Zoë Test", "ZOË  TEST ", "Zoe Test", "Zoë\tTest", "  ", None],
            remarks=[None, "", 'a "quote",\nand a second line'],
        ),
        "ticket_transactions": tickets + tickets[:100] + amended[50:200],
        "membershipjoinrecords": memberships + memberships[:40],
        "membershiptype": make_records(
            "membershiptypeid membershipname membershipfee",
            ("M1", "Basic", Decimal("189.50")),
            ("M2", "Unsold", 1),
            ("M3", None, Decimal("689.99")),
            ("M5", "Guest", None),
        ),
        "promotion": make_records(
            "promotionid discount startdate enddate",
            ("P1", Decimal("0.3333"), date(2009, 1, 31), date(2009, 9, 30)),
            ("P2", Decimal("1.25"), None, date(2012, 12, 1)),
            ("P7", None, date(2012, 12, 2), None),
        ),
    }
