"""Test the generic relational operators on edge cases and against brute-force results."""

from fractions import Fraction
from itertools import accumulate
from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import col, count, desc, floor, lit

from starmart.operators.dimensional import (
    bridge_summary,
    join_any_key,
    join_role_playing_dimension,
    union_missing,
    with_version_key,
)
from starmart.operators.frames import literal_table
from starmart.operators.intervals import merge_intervals
from starmart.operators.olap import cube, label_subtotals, rollup
from starmart.operators.quality import (
    append_default_member,
    delete_where,
    drop_orphans,
    find_duplicate_groups,
    find_orphans,
)
from starmart.operators.quantiles import with_quantiles
from starmart.operators.sequences import (
    with_global_rank,
    with_row_numbers,
    with_run_numbers,
    with_running_totals,
)
from starmart.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys
from starmart.operators.windows import top_k_with_ties
from tests.compare import assert_same_rows, sorted_rows
from tests.plans import physical_plan, shuffled_rows_per_task


@pytest.fixture
def table(spark):
    """Build a DataFrame of long columns from space-separated column names and rows."""

    def create_df(columns, rows):
        return spark.createDataFrame(
            list(rows), ", ".join(f"{c} long" for c in columns.split())
        )

    return create_df


def test_delete_keeps_rows_whose_condition_is_null(table):
    remaining_df = delete_where(table("x", zip([-1, 0, None])), col("x") < 0)
    assert sorted_rows(remaining_df) == [(None,), (0,)]


@pytest.mark.parametrize(
    ("parent_keys", "orphaned", "kept"),
    [
        ([1, 1], [2], [None, 1, 1]),
        ([1, None], [], [None, 1, 1, 2]),
        ([], [None, 1, 1, 2], []),
    ],
)
def test_orphan_detection_follows_sql_not_in_semantics(
    table, parent_keys, orphaned, kept
):
    child_df = table("fk", zip([1, 1, 2, None]))
    parent_df = table("pk", zip(parent_keys))
    assert sorted_rows(find_orphans(child_df, "fk", parent_df, "pk")) == list(
        zip(orphaned)
    )
    assert sorted_rows(drop_orphans(child_df, "fk", parent_df, "pk")) == list(zip(kept))


def test_duplicate_groups_require_two_non_null_values(table):
    df = table("key code", [(1, 5), (1, None), (None, 5), (None, 5)])
    assert sorted_rows(find_duplicate_groups(df, ["key"], "code")) == [(None, 2)]


def test_default_member_leaves_other_columns_null(table):
    assert sorted_rows(append_default_member(table("a b", [(1, 2)]), {"a": 0})) == [
        (0, None),
        (1, 2),
    ]


def test_join_role_playing_dimension(table):
    trips_df = table("a b", [(1, 2), (1, 3)])
    places_df = table("id size", [(1, 10), (2, 20)])
    joined_df = join_role_playing_dimension(
        trips_df, places_df, "id", {"a": "from_", "b": "to_"}, "left"
    )
    assert sorted_rows(joined_df.select("from_size", "to_size")) == [
        (10, None),
        (10, 20),
    ]


def test_join_any_key_matches_equal_keys_once(table):
    trips_df = table("a b", [(1, 1), (1, 2), (None, 3)])
    places_df = table("id", zip([1, 2]))
    joined_df = join_any_key(trips_df, ["a", "b"], places_df, "id")
    assert sorted_rows(joined_df) == [(1, 1, 1), (1, 1, 2), (2, 1, 2)]


def test_union_missing_keeps_base_row_on_key_conflict(table):
    merged_df = union_missing(
        table("k v", [(1, 1)]), table("k v", [(1, 9), (2, 9)]), "k"
    )
    assert sorted_rows(merged_df) == [(1, 1), (2, 9)]


def test_bridge_counts_null_members_but_does_not_list_them(table):
    bridge_df = table("owner member", [(1, 10), (1, 2), (1, 2), (1, None), (2, None)])
    summary_df = bridge_summary(bridge_df, "owner", "member")
    assert sorted_rows(summary_df) == [(1, 0.25, "2_2_10"), (2, 1.0, None)]


def test_version_key_sorts_null_dates_last(table):
    versioned_df = with_version_key(
        table("k d", [(7, None), (7, 5), (7, 5), (7, 9)]), "k", "d"
    )
    assert sorted_rows(versioned_df) == [
        ("7_1", 5),
        ("7_1", 5),
        ("7_2", 9),
        ("7_3", None),
    ]


def test_cube_distinguishes_null_values_from_subtotals(table):
    cube_df = cube(
        table("year a", [(1, None), (1, 5)]), ["a"], {"n": count("*")}, within=["year"]
    )
    expected = [(1, None, 0, 1), (1, "5", 0, 1), (1, "All", 1, 2)]
    assert sorted_rows(label_subtotals(cube_df, {"a": "All"})) == expected


def test_rollup_aggregates_rightmost_dimension_first(table):
    rollup_df = rollup(table("a b", [(1, 2)]), ["a", "b"], {"n": count("*")})
    assert sorted_rows(rollup_df) == [(None, None, 3, 1), (1, None, 1, 1), (1, 2, 0, 1)]


def test_top_k_keeps_ties_and_applies_limit_before_shuffle(table):
    top_df = top_k_with_ties(table("x", zip([None, 8, 7, 7, 6])), "x", 3, "rank")
    assert (
        "Partial"
        in physical_plan(top_df).partition(") WindowGroupLimit")[2].partition("\n\n")[0]
    )
    assert sorted_rows(top_df) == [(None, 1), (7, 3), (7, 3), (8, 2)]


def test_literal_table(spark):
    rows = [(1, "a"), (2, None)]
    assert sorted_rows(literal_table(spark, ["code", "label"], rows)) == rows


def test_find_hot_keys(table, configure):
    configure({HOT_KEY_ROWS_SETTING: 3})
    df = table("k n", [(1, 1)] * 3 + [(2, 5)] + [(None, 1)] * 4)
    assert sorted_rows(find_hot_keys(df, "k")) == [(1,)]
    assert sorted_rows(find_hot_keys(df, "k", copies="n")) == [(1,), (2,)]
    assert find_hot_keys(df.distinct(), "k") is None


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_running_totals_are_independent_of_bucket_width(table, slice_width):
    rng = Random(slice_width)
    rows = [(rng.choice([1, 2, None]), rng.randint(-30, 30), n) for n in range(150)]
    bucket = floor(col("t") / slice_width)
    totals_df = with_running_totals(
        table("k t x", rows), {"sum": col("x")}, ["t"], bucket, ["k"]
    )
    expected = [
        (k, t, x, sum(y for j, s, y in rows if j == k and s <= t)) for k, t, x in rows
    ]
    assert_same_rows(sorted_rows(totals_df), expected)


def test_global_rank(table):
    values = Random(1).choices(
        [-5000, -1, 0, 0, 0, 1, 999_999, 1_000_000, 10**15], k=60
    )
    ranked_df = with_global_rank(table("x", zip(values)), "x", "rank", "sum")
    expected = [
        (x, 1 + sum(y > x for y in values), sum(y for y in values if y >= x))
        for x in values
    ]
    assert_same_rows(sorted_rows(ranked_df), expected)


@pytest.mark.parametrize("slice_width", [None, 1, 5])
def test_runs_continue_across_bucket_boundaries(table, slice_width):
    times = sorted(Random(2).sample(range(120), 70))
    run_numbers = accumulate(
        int(curr - prev > 2) for prev, curr in zip([-9, *times], times)
    )
    numbered_df = with_run_numbers(
        table("k t", [(key, time) for key in (1, 2) for time in times]),
        "k",
        ["t"],
        lambda previous, row: row["t"] - previous["t"] <= 2,
        "run",
        slice_width and floor(col("t") / slice_width),
    )
    expected = [
        (key, time, run) for time, run in zip(times, run_numbers) for key in (1, 2)
    ]
    assert_same_rows(sorted_rows(numbered_df), expected)


@pytest.mark.parametrize("hot", [[], [4, 21]])
def test_exact_quantiles(table, hot):
    rng = Random(3)
    groups = {
        size: sorted(rng.choices(range(-20, 20), k=size)) for size in (1, 4, 20, 21)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    hot_keys_df = table("k", zip(hot)) if hot else None
    result_df = with_quantiles(
        table("k x", rows), "k", "x", {"q": Fraction(3, 4)}, hot_keys_df
    )
    expected = [
        (size, x, size, groups[size][ceil(0.75 * size) - 1]) for size, x in rows
    ]
    assert_same_rows(sorted_rows(result_df), expected)


def test_merges_nested_and_adjacent_intervals(table):
    spans = [(1, 1, 20), (1, 2, 3), (1, 2, 3), (1, 21, 22), (1, 24, 24), (2, 5, 6)]
    intervals = [(*span, 1) for span in spans]
    merged_df = merge_intervals(
        table("k a b n", intervals), ["k"], "a", "b", lit(1), sums=["n"]
    )
    assert sorted_rows(merged_df) == [(1, 1, 22, 4), (1, 24, 24, 1), (2, 5, 6, 1)]


def test_row_numbers_are_consecutive_and_ties_are_split_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 7, id) AS value"
    )
    with shuffled_rows_per_task(spark) as rows_per_task:
        numbered_df, row_count = with_row_numbers(df, [desc("value")], "number")
    values = sorted((value for (value,) in sorted_rows(df)), reverse=True)
    assert sorted_rows(numbered_df.select("number", "value")) == list(enumerate(values))
    assert row_count == 3000 and max(rows_per_task) < 750
