"""Verify that every job with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from importlib.resources import files
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from starmart.analytics.spend import passenger_running_spend
from starmart.analytics.trips import passenger_trips
from starmart.definitions import sql_definition
from starmart.jobs import JOBS
from starmart.operators.skew import HOT_KEY_ROWS_SETTING
from starmart.quality.duplicates import resolve_duplicate_airports
from starmart.quality.fare_classes import reconcile_fare_classes
from starmart.quality.outliers import payment_outliers
from tests.compare import assert_matches_sql
from tests.made_up import write_sources
from tests.plans import assert_scalable_plan

JOBS_WITH_SQL = [job for job in JOBS.values() if sql_definition(job)]
SOURCES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def checked_writes():
    """Validate the query plan of every Parquet write, since reading it back shows only a scan."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def comparisons(spark, request, checked_writes):
    """Yield a future for each selected SQL comparison, running them concurrently to save time."""

    def compare_with_sql(job, source_dir):
        result_df = job(spark, source_dir)
        assert_scalable_plan(result_df)
        assert_matches_sql(result_df, source_dir, sql_definition(job))

    selected_cases = [
        (item.callspec.params["job"], item.callspec.params["sources"])
        for item in request.session.items
        if item.function is test_job_matches_its_statement
    ]
    pool = ThreadPoolExecutor(6)
    futures = {}
    for job, sources in selected_cases:
        with suppress(pytest.skip.Exception):
            futures[job, sources] = pool.submit(
                compare_with_sql, job, request.getfixturevalue(sources)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("sources", SOURCES)
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_its_statement(comparisons, request, job, sources):
    request.getfixturevalue(sources)
    comparisons[job, sources].result()


@pytest.mark.parametrize("hot_from", [1, 100])
@pytest.mark.parametrize(
    "job",
    [
        passenger_running_spend,
        passenger_trips,
        payment_outliers,
        reconcile_fare_classes,
    ],
)
def test_hot_key_splitting_preserves_results(
    spark, configure, awkward_dir, job, hot_from
):
    configure({HOT_KEY_ROWS_SETTING: hot_from})
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql_definition(job))


def test_deduplicates_airports_across_grid_cells_poles_and_antimeridian(
    spark, tmp_path
):
    uniform = Random(8).uniform
    areas = [
        ((89.96, 90), (-180, 180)),
        ((-0.03, 0.03), (179.97, 180.03)),
        ((9, 9.06), (9, 9.06)),
    ]
    airports = [
        {
            "airportid": airport_id,
            "name": "Field",
            "latitude": uniform(*lat_range),
            "longitude": (uniform(*lon_range) + 180) % 360 - 180,
        }
        for airport_id, (lat_range, lon_range) in enumerate(areas * 45)
    ]
    source_dir = write_sources(tmp_path, {"airports": airports})
    result_df = resolve_duplicate_airports(spark, source_dir)
    assert 10 < result_df.select("master_airportid").distinct().count() < 70
    assert_matches_sql(
        result_df, source_dir, sql_definition(resolve_duplicate_airports)
    )


def test_no_unused_sql_files():
    used_sql = "".join(map(sql_definition, JOBS_WITH_SQL))
    packages = {
        Path(str(files(job.__module__.rpartition(".")[0]))) for job in JOBS.values()
    }
    sql_files = (path for package in packages for path in package.glob("sql/*.sql"))
    assert [path.name for path in sql_files if path.read_text() not in used_sql] == []
