"""Tests for Order MinHash sensitivity and its accuracy against the exact collision probability."""

from collections import Counter
from itertools import combinations
from math import comb

import pytest
from pyspark.sql.functions import col

from starmart.llm.fingerprints import OrderMinHash, with_fingerprints
from tests.llm import corpus
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    collect_records,
)


def likeness(spark, pairs, minhash=OrderMinHash()):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    similarity = minhash.likeness(
        minhash.fingerprint(col("one")), minhash.fingerprint(col("other"))
    )
    return [value for (value,) in pairs_df.select(similarity).collect()]


def collision_probability(left_text, right_text, k=8):
    """Return the fraction of occurrence-numbered k-mer pairs found in both texts in the same order."""

    def index_kmers(text):
        occurrences = Counter()
        for position in range(len(text) - k + 1):
            occurrences[kmer := text[position : position + k]] += 1
            yield (kmer, occurrences[kmer]), position

    left_kmers = dict(index_kmers(left_text))
    right_kmers = dict(index_kmers(right_text))
    positions = [right_kmers[kmer] for kmer in left_kmers if kmer in right_kmers]
    return sum(a < b for a, b in combinations(positions, 2)) / comb(
        len(left_kmers | right_kmers), 2
    )


def test_similarity_approximates_exact_collision_probability(spark):
    a = generate_text(1, 150)
    b = generate_text(2, 150)
    pairs = [
        (a + b, replace_random_words(a + b, num_edits, 0))
        for num_edits in (0, 3, 15, 60)
    ]
    pairs += [(a + b, b + a), (a, a + a), (a, b)]
    expected = [collision_probability(*pair) for pair in pairs]
    assert likeness(spark, pairs, OrderMinHash(entries=1024)) == pytest.approx(
        expected, abs=0.06
    )


def test_order_sensitivity_requires_tuple_size_above_one(spark):
    swapped = [
        (
            generate_text(1, 300) + generate_text(2, 300),
            generate_text(2, 300) + generate_text(1, 300),
        )
    ]
    assert likeness(spark, swapped, OrderMinHash(tuple_size=1))[0] > 0.95
    assert likeness(spark, swapped, OrderMinHash(tuple_size=3))[0] < 0.4


def test_handles_short_texts_and_does_not_truncate_long_texts(spark):
    prefix = generate_text(1, 60_000)
    pairs = [
        (None, ""),
        ("a", "a"),
        ("a", "a\0"),
        ("", "b"),
        (prefix, prefix + generate_text(2, 60_000)),
    ]
    *short_similarities, long_similarity = likeness(spark, pairs)
    assert short_similarities == [1, 1, 0, 0]
    assert 0.1 < long_similarity < 0.4


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = corpus.with_conflicting_columns(
        make_documents(spark, edge_case_rows()), "fingerprint"
    )
    result = collect_records(with_fingerprints(docs))
    corpus.assert_columns_preserved(docs, result, replaced=["fingerprint"])
    assert len(result) == len(edge_case_rows())
    for left, right in combinations(result, 2):
        same_text = (left["text"] or "") == (right["text"] or "")
        assert (left["fingerprint"] == right["fingerprint"]) == same_text
    assert collect_records(with_fingerprints(make_documents(spark, []))) == []
