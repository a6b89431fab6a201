"""Tests that the permutation is bijective and shards are balanced, reproducible and written in order."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from starmart.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.compare import sorted_rows
from tests.llm import corpus
from tests.llm.corpus import make_documents, edge_case_rows, collect_records


def many_rows():
    return [*edge_case_rows(), *((doc_id, f"text {doc_id}") for doc_id in range(400))]


@pytest.mark.parametrize("size", [1, 2, 5, 49, 50, 2026])
def test_permutation_is_bijective(spark, size):
    positions = spark.range(size).select(
        FeistelPermutation(size, seed=size).position_of(col("id"))
    )
    assert sorted_rows(positions) == [(position,) for position in range(size)]


@pytest.mark.parametrize("size", [2026, 10**13 + 7])
def test_permuted_positions_are_uncorrelated_and_invertible(spark, size):
    permutation = FeistelPermutation(size)
    permuted_df = spark.range(2026).withColumn(
        "position", permutation.position_of(col("id"))
    )
    inverse_col = permutation.number_at(col("position"))
    ids, positions, recovered_ids = np.array(
        sorted_rows(permuted_df.select("*", inverse_col))
    ).T
    assert np.array_equal(ids, recovered_ids) and positions.max() < size
    assert abs(np.corrcoef(ids, positions)[0, 1]) < 0.1
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.1


def test_shards_are_balanced_with_contiguous_slots(spark):
    docs = corpus.with_conflicting_columns(
        make_documents(spark, many_rows()), "_row_number_in_task", "slot"
    )
    sharded = assign_shards(docs, 40)
    corpus.assert_columns_preserved(docs, collect_records(sharded), replaced=["slot"])
    assert sorted_rows(sharded.select("doc_id", "text")) == sorted_rows(
        docs.select("doc_id", "text")
    )
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted_rows(sharded.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert list(slots_by_shard) == list(range(40))
    assert all(
        slots in (list(range(10)), list(range(11))) for slots in slots_by_shard.values()
    )


def test_shard_assignment_depends_on_seed_not_input_order_or_partitioning(spark):
    docs = make_documents(spark, many_rows())
    baseline = sorted_rows(assign_shards(docs, 7))
    assert (
        sorted_rows(
            assign_shards(make_documents(spark, many_rows()[::-1]).repartition(5), 7)
        )
        == baseline
    )
    assert sorted_rows(assign_shards(docs, 7, seed=1)) != baseline


def test_shards_are_written_in_slot_order(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(
        assign_shards(make_documents(spark, many_rows()), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        parts = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for part in parts for slot in pq.read_table(part)["slot"].to_pylist()
        ]
        assert len(parts) > 1 and slots == list(range(len(many_rows()) // 3))
