"""Check sketch estimates and samples against exact counts."""

from collections import Counter, defaultdict
from math import ceil, floor, sqrt
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length

from starmart.analytics.estimates import (
    approx_distinct_travellers,
    approx_heavy_keys,
    approx_payment_percentiles,
    find_heavy_hitters,
    roll_up_travellers,
    build_traveller_sketches,
)
from starmart.quality.sampling import sample_tickets_by_airline, stratified_sample
from tests.compare import sorted_rows, run_sql

ROUTED_TICKETS_SQL = (
    "ticket_transactions JOIN flights USING (flightid) JOIN routes USING (routeid)"
)
DATED_TICKETS_SQL = (
    f"{ROUTED_TICKETS_SQL} WHERE flightdate IS NOT NULL AND airlineid IS NOT NULL"
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_travellers_are_exact_at_low_cardinality(spark, source_dir):
    exact_sql = f"""
        SELECT airlineid, year(flightdate) AS y, month(flightdate) AS m,
               count(*), count(DISTINCT passid)
        FROM {DATED_TICKETS_SQL} AND passid IS NOT NULL
        GROUP BY ROLLUP (airlineid, y, m) HAVING count(*) > 0
    """
    estimates_df = approx_distinct_travellers(spark, source_dir)
    assert sorted_rows(estimates_df) == sorted_rows(run_sql(source_dir, exact_sql))


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    tickets_df = spark.range(300_000).selectExpr(
        "id % 200000 AS passid",
        "1 AS airlineid",
        "make_date(2010, 1 + id div 150000, 1) AS flightdate",
    )
    sketches_df = build_traveller_sketches(tickets_df)
    dup_sketches_df = build_traveller_sketches(
        tickets_df.union(tickets_df.filter("passid > 7")).repartition(5)
    )
    estimates = [row[-1] for row in sorted_rows(roll_up_travellers(sketches_df))]
    assert estimates == pytest.approx([200_000] * 3 + [150_000] * 2, rel=0.04)
    assert [
        row[-1] for row in sorted_rows(roll_up_travellers(dup_sketches_df))
    ] == estimates
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 66_000


def test_percentiles_are_within_rank_error(spark, source_dir):
    payments_sql = f"""
        SELECT airlineid, year(flightdate), list_sort(list(totalpaid))
        FROM {DATED_TICKETS_SQL} AND totalpaid IS NOT NULL GROUP BY ALL
    """
    exact = sorted_rows(run_sql(source_dir, payments_sql))
    result = sorted_rows(approx_payment_percentiles(spark, source_dir))
    assert [row[:3] for row in result] == [
        (*group, len(payments)) for *group, payments in exact
    ]
    for (_, _, group_size, *estimates), (*_, payments) in zip(result, exact):
        for estimate, quantile in zip(estimates, [0.5, 0.9, 0.99], strict=True):
            min_rank = max(floor((quantile - 0.005) * group_size), 1)
            max_rank = min(ceil((quantile + 0.005) * group_size), group_size)
            assert payments[min_rank - 1] <= estimate <= payments[max_rank - 1]


def test_heavy_hitters_are_within_error_bounds(spark, source_dir):
    tickets = run_sql(
        source_dir, f"SELECT passid, routeid, destairportid FROM {ROUTED_TICKETS_SQL}"
    )
    total = tickets.num_rows
    cells = (cell for row in tickets.to_pylist() for cell in row.items())
    exact = Counter((column, value) for column, value in cells if value is not None)
    result = sorted_rows(approx_heavy_keys(spark, source_dir))
    assert {row[:2] for row in result} >= {
        key for key, n in exact.items() if n >= 0.002 * total
    }
    for column, value, estimate, total_tickets in result:
        assert exact[column, value] >= 0.001 * total
        assert abs(estimate - exact[column, value]) <= 0.0005 * total
        assert total_tickets == total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 WHEN id % 3 > 0 THEN id END"
    df = spark.range(1_000_000, numPartitions=3).selectExpr(f"{key_expr} AS key")
    ((_, value, estimate, total),) = sorted_rows(
        find_heavy_hitters(df, ["key"], share=0.002)
    )
    assert (value, total) == (-1, 1_000_000) and abs(estimate - 2_000) <= 500


def test_stratified_sample_is_unbiased_with_correct_sizes_and_weights(
    spark, source_dir
):
    population_sql = f"""
        SELECT airlineid, list_sort(list(DISTINCT transactionid))
        FROM {ROUTED_TICKETS_SQL} WHERE airlineid IS NOT NULL GROUP BY ALL
    """
    populations = dict(sorted_rows(run_sql(source_dir, population_sql)))
    samples, relative_ranks = defaultdict(list), []
    for airline, txn_id, size, weight in sorted_rows(
        sample_tickets_by_airline(spark, source_dir)
    ):
        assert (size, weight) == (len(populations[airline]), size / min(size, 100))
        samples[airline].append(txn_id)
        relative_ranks.append((populations[airline].index(txn_id) + 0.5) / size)
    for airline, population in populations.items():
        assert (
            len(samples[airline])
            == len(set(samples[airline]))
            == min(len(population), 100)
        )
    assert not relative_ranks or abs(fmean(relative_ranks) - 0.5) <= 1 / sqrt(
        len(relative_ranks)
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(2_000).selectExpr("id % 3 AS stratum", "id")
    sample = sorted_rows(stratified_sample(df, "stratum", "id", 10, seed=1))
    reordered_df = df.union(df).orderBy(desc("id"))
    assert (
        sorted_rows(stratified_sample(reordered_df, "stratum", "id", 10, seed=1))
        == sample
    )
    assert sorted_rows(stratified_sample(df, "stratum", "id", 10, seed=2)) != sample
