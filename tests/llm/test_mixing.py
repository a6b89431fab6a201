"""Tests for source mixing: target sizes, upsampling and Pareto sampling."""

import random

import numpy as np
import pytest

from starmart.llm.mixing import mix_sources, repeat_copies, word_count
from starmart.llm.queries import rotating_weights
from tests.compare import sorted_rows
from tests.llm import corpus
from tests.llm.corpus import make_documents, edge_case_rows, collect_records


def run_mixing(spark, sizes, weights, **options):
    rows = [(source, size) for source, doc_sizes in sizes.items() for size in doc_sizes]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame(list(weights.items()), "source string, weight int")
    result = collect_records(mix_sources(docs, weights, identity=["doc_id"], **options))
    return {
        source: [row for row in result if row["source"] == source] for source in sizes
    }


def reference_capped_shares(sizes, weights, cap=3):
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            s: cap * sizes[s] for s, share in shares.items() if share > cap * sizes[s]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def test_redistributes_capped_shares_and_meets_targets(spark):
    rng = random.Random(1)
    counts = {
        "hot": 900,
        "middle": 150,
        "small": 70,
        "tiny": 3,
        None: 200,
        "unweighted": 9,
    }
    sizes = {
        source: [rng.randrange(300) for _ in range(n)] for source, n in counts.items()
    }
    sizes["wordless"] = [0, None]
    weights = {
        "hot": 1,
        "middle": 2,
        "small": 2,
        "tiny": 3,
        None: 1,
        "wordless": 3,
        "absent": 5,
    }
    totals = {
        source: sum(size or 0 for size in doc_sizes)
        for source, doc_sizes in sizes.items()
    }
    targets = reference_capped_shares(totals, weights | {"unweighted": 0})
    for source, rows in run_mixing(spark, sizes, weights).items():
        assert len(rows) == len(sizes[source])
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert {row["source_size"] for row in rows} == {totals[source]}
        sampled_size = sum(row["copies"] * (row["size"] or 0) for row in rows)
        assert abs(sampled_size - targets[source]) <= 150
        full_copies = targets[source] // max(totals[source], 1)
        for row in rows:
            assert row["copies"] in (
                (full_copies, min(full_copies + 1, 3)) if row["size"] else (0,)
            )


def test_fixed_count_sampling_matches_inclusion_probabilities(spark):
    sizes = {"only": [1] * 3000 + [4] * 3000 + [50] * 10}
    # Inclusion probabilities of 0.1, 0.4 and 1 (capped) select 5,600 of the 15,500 words.
    options = {
        "budget": 5600 / 15_500,
        "importance": lambda size: size,
        "fixed_count": True,
    }
    rows = run_mixing(spark, sizes, {"only": 1}, **options)["only"]
    assert sum(row["copies"] for row in rows) == 300 + 1200 + 10
    rates = [
        np.mean([row["copies"] for row in rows if row["size"] == n]) for n in (1, 4, 50)
    ]
    assert rates == pytest.approx([0.1, 0.4, 1], abs=0.02)


def test_handles_edge_cases_column_conflicts_and_repartitioning(spark):
    docs = corpus.with_conflicting_columns(
        make_documents(spark, edge_case_rows()), "rank", "rate", "weight", "copies"
    )
    weights = rotating_weights(docs)
    assert sorted_rows(weights) == [
        (None, 2),
        ("Z", 1),
        ("news", 2),
        ("web", 3),
        ("é", 1),
    ]
    mixed_df = mix_sources(docs.withColumn("size", word_count()), weights)
    result = collect_records(mixed_df)
    corpus.assert_columns_preserved(docs, result, replaced=["copies"])
    assert [row["size"] for row in result] == [
        len(corpus.split_words(row["text"])) for row in result
    ]
    assert repeat_copies(mixed_df).count() == sum(row["copies"] for row in result)
    rerun_df = mix_sources(
        docs.repartition(3).withColumn("size", word_count()), weights
    )
    assert len(result) == len(edge_case_rows()) and sorted_rows(
        rerun_df
    ) == sorted_rows(mixed_df)
