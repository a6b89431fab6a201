"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from starmart.llm import jaccard_join as module
from starmart.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.compare import assert_same_rows, sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    collect_records,
    split_words,
)
from tests.plans import physical_plan, shuffled_rows_per_task

COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"


def brute_force(rows, ngram, threshold):
    tokenized_docs = [
        split_words((row[1] or "").encode().lower().decode()) for row in rows
    ]
    shingle_sets = [
        {
            tuple(words[i : i + ngram])
            for i in range(max(len(words) - ngram + 1, min(len(words), 1)))
        }
        for words in tokenized_docs
    ]
    link_counts = [0] * len(rows)
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    doc_ids = [row[0] for row in rows]
    component_ids = [
        min({doc_ids[member] for member in component} - {None}, default=None)
        for component in components
    ]
    return list(zip(doc_ids, map(len, shingle_sets), component_ids, link_counts))


def make_overlapping_texts():
    """Generate near-duplicates around each threshold, a chain, prefixes and small-vocabulary texts."""
    rng = random.Random(1)
    texts = [
        replace_random_words(generate_text(base_seed, 150), seed % 5, seed)
        for base_seed in range(4)
        for seed in range(25)
    ]
    chain_words = split_words(generate_text(10, 400))
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)]
    texts += [
        " ".join(split_words(generate_text(11, 60))[:length]) for length in range(1, 60)
    ]
    texts += [" ".join(rng.choices("abcdAB", k=rng.randint(1, 9))) for _ in range(80)]
    texts += [
        f"{generate_text(12, 100)} {generate_text(100 + seed, seed)}"
        for seed in range(30)
    ]
    # Variants with unique suffixes that link directly, only through their base text, or not at all.
    for base_seed, suffix_length in enumerate([1, 8, 8, 18, 18, 40], 20):
        texts += [
            f"{generate_text(base_seed, 100)} {replace_random_words('x ' * suffix_length, suffix_length, 100 * base_seed + n)}"
            for n in range(4)
        ]
        texts += [generate_text(base_seed, 100)] * (base_seed % 2) + texts[-1:]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("ngram", "threshold", "fragments", "cell_sets"),
    [(3, 0.9, 4, 256), (5, 0.8, 7, 3), (1, 0.5, 1, 16)],
)
def test_matches_brute_force(
    spark, monkeypatch, ngram, threshold, fragments, cell_sets
):
    monkeypatch.setattr(module, "_CELL_SETS", cell_sets)
    rows = [
        *enumerate(make_overlapping_texts()),
        *edge_case_rows(),
        (9100, replace_random_words(generate_text(9007, 120_000), 900, 1)),
    ]
    joined = jaccard_join(make_documents(spark, rows), ngram, threshold, fragments)
    assert_same_rows(
        sorted_rows(joined.select(*COLUMNS)), brute_force(rows, ngram, threshold)
    )


def test_threshold_is_inclusive(spark):
    letters = "a b c d e f g h i j".split()
    rows = [
        (1, " ".join(letters)),
        (2, " ".join(letters[:9])),
        (3, " ".join(letters[2:])),
    ]
    joined = jaccard_join(make_documents(spark, rows), ngram=1, threshold=0.9)
    assert sorted_rows(joined.select(*COLUMNS)) == [
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 8, 3, 0),
    ]


def test_large_near_duplicate_cluster_avoids_quadratic_shuffle(spark, monkeypatch):
    monkeypatch.setattr(module, "_CELL_SETS", 2)
    rows = [
        (doc_id, f"{generate_text(1, 30)} visitor{doc_id}") for doc_id in range(3000)
    ]
    with shuffled_rows_per_task(spark) as shuffle_row_counts:
        joined = jaccard_join(make_documents(spark, rows))
    assert sorted_rows(joined.select("component_id", "n_links").distinct()) == [
        (0, 2999)
    ]
    assert sum(shuffle_row_counts) < 5 * 30 * len(rows)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_deduplication_keeps_one_row_per_component(
    spark, monkeypatch, configure, broadcast_rows
):
    monkeypatch.setattr(module, "_BROADCAST_ROWS", broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        *edge_case_rows(),
        *(
            (seed, replace_random_words(generate_text(1, 200), 1, seed))
            for seed in (7, 3, 5)
        ),
    ]
    docs = corpus.with_conflicting_columns(
        make_documents(spark, rows), "_first", "size", "set", "component_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert ("BroadcastHashJoin" in physical_plan(deduplicated)) == bool(broadcast_rows)
    deduplicated = collect_records(deduplicated)
    corpus.assert_columns_preserved(docs, deduplicated)
    expected = [3, 9001, 9002, 9003, 9004, 9006, 9007, 9008, 9009, 9009, None, -(2**63)]
    assert sorted(str(row["doc_id"]) for row in deduplicated) == sorted(
        map(str, expected)
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(make_documents(spark, []), threshold=0)
