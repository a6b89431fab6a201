"""Tests for loading CSV extracts. All test data, including the malformed rows, is synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from starmart.sources.extracts import EXTRACT_CSV_OPTIONS, load_flights
from tests.compare import sorted_rows

HEADER = "flightid,routeid,aircraftid,flightdate,fare\n"


def load(spark, tmp_path, csv_text):
    (tmp_path / "flights.csv").write_bytes(csv_text.encode())
    return sorted_rows(
        load_flights(spark, str(tmp_path / "flights.csv"), str(tmp_path / "out"))
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_date_format_is_inferred_per_value(spark, tmp_path, line_end):
    csv_text = (
        HEADER + '1,7,A,05-03-09,1.50\n2,,"",05/03/99,\n3,7,,05031999,-2\n4,7,A,,0\n'
    )
    assert load(spark, tmp_path, csv_text.replace("\n", line_end)) == [
        (1, 7, "A", date(2009, 3, 5), Decimal("1.5"), "loaded"),
        (2, None, "", date(2099, 3, 5), None, "loaded"),
        (3, 7, None, date(1999, 3, 5), -2, "loaded"),
        (4, 7, "A", None, 0, "loaded"),
    ]


def test_malformed_records_are_quarantined_with_raw_values(spark, tmp_path):
    csv_text = HEADER + "1,7,A,31-02-09,5\n2,7,A,05-03-09,free\n3,7\n4,7,A,05-03-09,5\n"
    assert [row[-1] for row in load(spark, tmp_path, csv_text)] == ["rejected"] * 3 + [
        "loaded"
    ]
    quarantine = pq.read_table(tmp_path / "out/quarantine/flights")
    assert sorted_rows(
        quarantine.select(["flightid", "flightdate", "fare", "reason"])
    ) == [
        ("1", "31-02-09", "5", "bad flightdate"),
        ("2", "05-03-09", "free", "bad fare"),
        ("3", None, None, "wrong field count"),
    ]
    assert pq.read_table(tmp_path / "out/loaded/flights").num_rows == 1


def test_reordered_columns_fail_header_validation(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        load(spark, tmp_path, "routeid,flightid,aircraftid,flightdate,fare\n1,2,A,,3\n")


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b',
        '"a",b',
        "\\",
        '\\"',
        "\\N",
        "null",
        "#a",
        "窓",
    ]
    values += [
        "a\nb",
        "\n",
        "a\r\nb",
        "a\rb",
        "\r",
        "\t",
        "a\0b",
        "\ufeffa",
        "x" * 100_000,
    ]
    rows = [
        (flight_id, None, value, None, None) for flight_id, value in enumerate(values)
    ]
    schema = (
        "flightid long, routeid long, aircraftid string, flightdate string, fare string"
    )
    spark.createDataFrame(rows, schema).write.options(**EXTRACT_CSV_OPTIONS).csv(
        f"{tmp_path}/in"
    )
    loaded_df = load_flights(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert sorted_rows(loaded_df) == [(*row, "loaded") for row in rows]
