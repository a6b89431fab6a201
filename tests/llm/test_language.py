"""Tests for Kneser-Ney models against a reference, and language identification on synthetic text."""

import math
from collections import Counter

import numpy as np
import pytest

from starmart.llm.kneser_ney import KneserNey, estimate_entries
from starmart.llm.language import identify_language, train_language_models
from tests.llm import corpus
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    edge_case_rows,
    generate_text,
    collect_records,
)

LANGUAGES = {
    "one": SYLLABLES,
    "two": [*SYLLABLES[:8], *"ré eau ç oi que ment".split()],
    "three": "ка ло ми ны ра ст ов".split(),
}


def make_multilingual_documents(spark, seeds):
    languages = list(LANGUAGES)
    rows = [
        (
            n,
            generate_text(n, 20 + n % 60, LANGUAGES[languages[n % 3]]),
            languages[n % 3],
        )
        for n in seeds
    ]
    return make_documents(spark, rows)


def to_code_points(strings):
    return np.array(
        [[ord(character) for character in text] for text in strings], np.uint32
    )


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / 0x110000
    lower_order_prob = reference_probability(
        Counter(gram[1:] for gram in counts), ngram[1:]
    )
    successor_counts = [
        count for gram, count in counts.items() if gram[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    discounted_count = max(counts[ngram] - discount, 0)
    return (
        discounted_count + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def trigrams(text):
    return [text[i : i + 3] for i in range(len(text) - 2)]


def test_probabilities_match_reference_and_sum_to_one(spark):
    text = generate_text(1, 200)
    counts = Counter(trigrams(text))
    rows = [("x", ngram.encode("utf-32-le"), count) for ngram, count in counts.items()]
    counts_df = spark.createDataFrame(rows, "lang string, ngram binary, count long")
    model = KneserNey.load(
        estimate_entries(counts_df, 3), 3, max_resident=10_000
    ).resident
    query_ngrams = trigrams(generate_text(2, 15, LANGUAGES["two"]))
    expected = [
        math.log(reference_probability(counts, ngram)) for ngram in query_ngrams
    ]
    assert model.log_probabilities(to_code_points(query_ngrams))[0] == pytest.approx(
        expected, abs=1e-5
    )
    for context in ("ba", "a ", "??"):
        continuations = to_code_points(
            context + character for character in [*set(text), "ж"]
        )
        *seen_probs, unseen_prob = np.exp(model.log_probabilities(continuations)[0])
        assert sum(seen_probs) + unseen_prob * (
            0x110000 - len(seen_probs)
        ) == pytest.approx(1)


def test_cross_entropy_is_per_character_of_normalised_text(spark):
    models = train_language_models(
        make_documents(spark, [(1, "Abba, BAB!  12 ab", "x")]), order=3
    )
    (row,) = collect_records(
        identify_language(make_documents(spark, [(2, "-- Bab\nCab")]), models)
    )
    counts = Counter(trigrams("  abba bab ab "))
    expected = [
        -math.log(reference_probability(counts, ngram))
        for ngram in trigrams("  bab cab ")
    ]
    assert row["cross_entropy"] == pytest.approx(np.mean(expected), abs=1e-5)


@pytest.mark.parametrize("max_resident", [1_000_000, 1500])
def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, max_resident):
    models = train_language_models(
        make_multilingual_documents(spark, range(3000)), 4, 0.05, max_resident
    )
    predictions = collect_records(
        identify_language(make_multilingual_documents(spark, range(5000, 5900)), models)
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in predictions]) > 0.99
    assert 0.005 < np.mean([row["rejected"] for row in predictions]) < 0.09
    unknown_language_rows = [
        (n, generate_text(n, 40, "yx jü qq wr ck sz".split())) for n in range(30)
    ]
    assert (
        identify_language(make_documents(spark, unknown_language_rows), models)
        .filter("NOT rejected")
        .isEmpty()
    )


@pytest.mark.parametrize("max_resident", [0, 700])
def test_results_are_independent_of_max_resident(spark, max_resident):
    def sort_by_id_and_text(rows):
        return sorted(rows, key=lambda row: repr((row["doc_id"], row["text"])))

    docs = corpus.with_conflicting_columns(
        make_multilingual_documents(spark, range(500, 530)).union(
            make_documents(spark, edge_case_rows())
        ),
        "nats",
        "_costs",
    )
    fully_resident = train_language_models(
        make_multilingual_documents(spark, range(240)), rejection_rate=0.2
    )
    partially_resident = train_language_models(
        make_multilingual_documents(spark, range(240)), 4, 0.2, max_resident
    )
    resident_sizes = [
        models.characters.resident.size
        for models in (partially_resident, fully_resident)
    ]
    assert max_resident / 2 <= resident_sizes[0] <= max_resident < resident_sizes[1]
    assert partially_resident.characters.entries.count() == resident_sizes[1]
    assert partially_resident.misfit_limits == fully_resident.misfit_limits != {}
    expected = sort_by_id_and_text(
        collect_records(identify_language(docs, fully_resident))
    )
    assert sort_by_id_and_text(
        collect_records(identify_language(docs, partially_resident))
    ) == list(map(pytest.approx, expected))
    assert collect_records(identify_language(docs.limit(0), partially_resident)) == []


def test_breaks_language_ties_alphabetically(spark):
    docs = make_documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    result = collect_records(identify_language(docs, train_language_models(docs)))
    assert [(row["lang_pred"], row["confidence"]) for row in result] == [("a", 0.5)] * 2


def test_does_not_truncate_long_texts(spark):
    models = train_language_models(make_multilingual_documents(spark, range(90)))
    text = generate_text(1, 50_000) + generate_text(2, 200_000, LANGUAGES["three"])
    (row,) = collect_records(
        identify_language(make_documents(spark, [(1, text)]), models)
    )
    assert row["lang_pred"] == "three"


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = corpus.with_conflicting_columns(
        make_documents(spark, edge_case_rows()), "calibrates", "ngram", "rejected"
    )
    result = collect_records(identify_language(docs, train_language_models(docs)))
    corpus.assert_columns_preserved(docs, result, replaced=["rejected"])
    assert len(result) == len(edge_case_rows())
    for row in result:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (("en", "fr") if has_letter else ("und",))
        assert (0.5 <= row["confidence"] <= 1) if has_letter else row["confidence"] == 0


def test_language_is_undetermined_without_training_labels(spark):
    docs = make_documents(spark, [(1, "some words"), (2, None)])
    result = collect_records(identify_language(docs, train_language_models(docs)))
    assert [(row["lang_pred"], row["rejected"]) for row in result] == [
        ("und", True)
    ] * 2
