"""Tests for sequence packing: token preservation, lower bounds and cross-partition exchanges."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import tokens
from starmart.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_pieces,
)
from starmart.llm.tokens import tokenize_into_pieces
from tests.compare import sorted_rows
from tests.llm import corpus
from tests.llm.corpus import make_documents, edge_case_rows, collect_records


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {(*loads, first)} | {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(optimal_bin_count(rest, capacity, candidate) for candidate in candidates)


def assert_valid(packed, capacity):
    sequences = defaultdict(list)
    partitions = defaultdict(set)
    for row in packed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"] or 0))
        partitions[row["partition_id"]].add(row["sequence_id"])
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == np.cumsum([0, *lengths[:-1]]).tolist()
            and sum(lengths) <= capacity
        )
    for row in packed:
        sequence_count = len(partitions[row["partition_id"]])
        assert row["partition_bound"] <= row["partition_sequences"] == sequence_count
    return len(sequences)


@settings(deadline=None, database=None)
@given(capacity=st.integers(1, 30), data=st.data())
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, data):
    unsorted_lengths = data.draw(st.lists(st.integers(0, capacity), max_size=7))
    lengths = np.array(sorted(unsorted_lengths, reverse=True), np.int64)
    bins = best_fit_decreasing(lengths, capacity)
    assert np.bincount(bins, lengths).max(initial=0) <= capacity
    optimum = optimal_bin_count(lengths.tolist(), capacity)
    assert (
        lengths.sum() / capacity
        <= bin_count_lower_bound(lengths, capacity)
        <= optimum
        <= len(set(bins))
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([34] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([70] * 4 + [31] * 3), 100) == 5


def test_best_fit_selects_tightest_bin():
    assert best_fit_decreasing(np.array([7, 4, 4, 2]), 10).tolist() == [0, 1, 1, 1]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_document_tokens(
    spark, monkeypatch, tokenizer_dir, vocabulary
):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 64)
    monkeypatch.setattr(tokens, "_CACHED_IDS", 100)
    path = str(tokenizer_dir / vocabulary)
    capacity = 512
    rows = [*edge_case_rows(), (1, "It's ΟΔΟΣ e\u0301 \u0301x<|endoftext|>y İ  1984")]
    column_names = "_pieces", "_row", "row", "item", "length", "offset"
    docs = corpus.with_conflicting_columns(
        make_documents(spark, rows).coalesce(1), *column_names
    )
    packed = pack_pieces(tokenize_into_pieces(docs, path, capacity, end_id=1), capacity)
    corpus.assert_columns_preserved(
        docs, collect_records(packed), replaced=["length", "offset"]
    )
    assert_valid(collect_records(packed), capacity)

    actual = Counter()
    for sequence in collect_records(assemble_sequences(packed)):
        ids = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        for piece in sequence["pieces"]:
            piece_tokens = ids[piece["offset"] : piece["offset"] + piece["length"]]
            actual[piece["doc_id"], piece["start"], *piece_tokens] += 1
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            expected[doc_id, start, *ids[start : start + capacity]] += 1
    assert actual == expected


def test_exchanges_reduce_sequence_count_regardless_of_input_partitioning(spark):
    rng = random.Random(3)
    lengths = sorted((rng.randint(15, 70) for _ in range(1200)), reverse=True)
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    packed = pack_pieces(pieces, 100, partition_pieces=40)
    baseline_count = sum(
        len(set(best_fit_decreasing(np.array(lengths[n::30]), 100))) for n in range(30)
    )
    assert assert_valid(collect_records(packed), 100) < baseline_count
    assert sorted_rows(
        pack_pieces(pieces.repartition(3), 100, partition_pieces=40)
    ) == sorted_rows(packed)


def test_accepts_null_lengths_and_rejects_oversized_pieces(spark):
    pieces = spark.createDataFrame(
        [(1, None), (None, 10), (2, 0)], "doc_id long, length long"
    )
    assert assert_valid(collect_records(pack_pieces(pieces, 10)), 10) == 1
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces, 9)
