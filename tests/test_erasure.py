"""Tests for erasing inactive passengers from stored tables."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest

from starmart.incremental.erasure import erase_inactive_passengers
from starmart.plans.warehouse import Warehouse
from starmart.storage import tables
from tests.compare import list_parquet_files, sorted_rows

RETAIN_ALL_CUTOFF = date(2009, 1, 1)
EXPECTED_ONLY_PASSENGER_1 = [
    ("membership_fact", None, 3, 3),
    ("membership_fact", 1, 2, 2),
    ("passenger", 1, 1, 0),
    ("ticket_fact", None, 3, 4),
    ("ticket_fact", 1, 1, 1),
]


def test_erasure_purges_ids_from_all_files_and_preserves_facts(
    spark, example_dir, tmp_path
):
    assert (
        sorted_rows(erase_inactive_passengers(spark, example_dir, tmp_path))
        == EXPECTED_ONLY_PASSENGER_1
    )
    written_files = list_parquet_files(tmp_path)
    stored_ids = {
        row["passid"]
        for file in written_files
        for row in pq.read_table(file).to_pylist()
    }
    assert stored_ids == {1, None}
    stored = Warehouse.stored_in(spark, tmp_path)
    derived = Warehouse.over(spark, example_dir)
    for name in ("transaction_l0", "membership_l0"):
        erased_df, original_df = (
            warehouse.facts[name].drop("passid") for warehouse in (stored, derived)
        )
        assert sorted_rows(erased_df) == sorted_rows(original_df)

    assert (
        sorted_rows(erase_inactive_passengers(spark, example_dir, tmp_path))
        == EXPECTED_ONLY_PASSENGER_1
    )
    assert list_parquet_files(tmp_path) == written_files


@pytest.mark.parametrize("stop_at", [2, 3, 8])
def test_rerun_completes_interrupted_erasure(
    spark, monkeypatch, example_dir, tmp_path, stop_at
):
    erase_inactive_passengers(spark, example_dir, tmp_path, RETAIN_ALL_CUTOFF)
    original_overwrite = tables._overwrite
    write_counter = count(1)

    def overwrite_or_fail(df, *args):
        if next(write_counter) == stop_at:
            raise InterruptedError
        original_overwrite(df, *args)

    monkeypatch.setattr(tables, "_overwrite", overwrite_or_fail)
    with pytest.raises(InterruptedError):
        erase_inactive_passengers(spark, example_dir, tmp_path)
    assert (
        sorted_rows(erase_inactive_passengers(spark, example_dir, tmp_path))
        == EXPECTED_ONLY_PASSENGER_1
    )
