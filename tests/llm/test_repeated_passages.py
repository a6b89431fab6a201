"""Tests for sparse suffix array deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from starmart.llm.repeated_passages import drop_repeated_passages
from tests.compare import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    collect_records,
    split_words,
)


def brute_force(texts, length):
    word_lists = [split_words(text) for text in texts]
    windows = [
        [tuple(w[i : i + length]) for i in range(len(w) - length + 1)]
        for w in word_lists
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    for doc_words, doc_windows in zip(word_lists, windows):
        repeated, removed = set(), set()
        for i, window in enumerate(doc_windows):
            repeated.update(range(i, i + length) if counts[window] > 1 else ())
            removed.update(range(i, i + length) if window in seen else ())
            seen.add(window)
        remaining_words = [word for i, word in enumerate(doc_words) if i not in removed]
        yield remaining_words, len(repeated), len(removed), sorted(removed)


def assert_equals_brute_force(spark, texts, length, anchor):
    result = collect_records(
        drop_repeated_passages(make_documents(spark, enumerate(texts)), length, anchor)
    )
    result.sort(key=lambda row: row["doc_id"])
    for row, expected in zip(result, brute_force(texts, length), strict=True):
        removed_positions = [
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["stop"])
        ]
        assert (
            split_words(row["text"]),
            row["repeated_words"],
            row["removed_words"],
            removed_positions,
        ) == expected


@pytest.mark.parametrize("batch_rows", [10_000, 7])
def test_deduplicates_quoted_passages(spark, configure, batch_rows):
    # Small batches split most minimisers' suffixes across batches, as happens with hot keys.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(1)
    source = split_words(generate_text(0, 300))
    starts = [rng.randrange(200) for _ in range(40)]
    quotes = [" ".join(source[start : start + rng.randint(45, 90)]) for start in starts]
    texts = [
        f"{generate_text(n + 1, n)} {quote}\n{generate_text(n + 99, n % 7)}"
        for n, quote in enumerate(quotes)
    ]
    texts += [
        replace_random_words(generate_text(500, 400), 4, seed) for seed in range(6)
    ] + ["ha " * 130, "a b c " * 60]
    assert_equals_brute_force(spark, texts, 50, 8)


@pytest.mark.parametrize(("length", "anchor"), [(9, 2), (6, 6), (12, 1)])
def test_matches_brute_force_with_small_vocabulary(spark, length, anchor):
    rng = random.Random(length)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(40)]
    assert_equals_brute_force(spark, texts, length, anchor)


def test_handles_edge_cases_and_column_conflicts(spark):
    row_with_quote = (9100, f" Before\t\n{generate_text(9007, 60)}\r\nafter é ")
    column_names = "rank", "key", "spans", "_cut", "removed_words"
    docs = corpus.with_conflicting_columns(
        make_documents(spark, [*edge_case_rows(), row_with_quote]), *column_names
    )
    result = collect_records(drop_repeated_passages(docs))
    corpus.assert_columns_preserved(docs, result, replaced=["removed_words"])
    null_id_duplicate = None, generate_text(9009, 80)
    expected = [
        (*row[:2], 0) for row in edge_case_rows() if row[:2] != null_id_duplicate
    ]
    expected += [(None, "", 80), (9100, " Before\t\nafter é ", 60)]
    actual = [(row["doc_id"], row["text"], row["removed_words"]) for row in result]
    assert_same_rows(actual, expected)
