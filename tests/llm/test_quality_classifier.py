"""Tests for the positive-unlabelled classifier, using clean and deliberately corrupted synthetic text."""

import numpy as np
import pytest

from starmart.llm import quality_classifier as module
from starmart.llm.quality_classifier import (
    score_quality,
    train_quality_model,
    with_features,
)
from tests.llm import corpus
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    collect_records,
    split_words,
)


def make_text(seed, is_good):
    clean = generate_text(seed, 40 + seed % 200)
    corrupted = (
        clean.upper(),
        clean.replace(" ", " | "),
        " ".join(split_words(clean)[:4] * 30),
    )
    return clean if is_good else corrupted[seed % 3]


def make_feature_df(spark, rows):
    return with_features(make_documents(spark, rows))


def make_mixed_quality_df(spark, seeds, good_tenths):
    return make_feature_df(
        spark, [(seed, make_text(seed, seed % 10 < good_tenths)) for seed in seeds]
    )


@pytest.mark.parametrize("good_tenths", [3, 8])
def test_estimates_prior_and_classifies_held_out_documents(
    spark, monkeypatch, good_tenths
):
    monkeypatch.setattr(module, "_ROWS_PER_FIT", 1000)
    positive_df = make_mixed_quality_df(spark, range(1000), 10)
    unlabelled_df = make_mixed_quality_df(spark, range(1000, 4000), good_tenths)
    model = train_quality_model(positive_df, unlabelled_df, max_positives=900)
    assert model.prior == pytest.approx(good_tenths / 10, abs=0.06)
    held_out = collect_records(
        score_quality(make_mixed_quality_df(spark, range(5000, 5300), 5), model)
    )
    assert (
        np.mean([(row["score"] >= 0.7) == (row["doc_id"] % 10 < 5) for row in held_out])
        > 0.97
    )


def test_positive_examples_determine_which_documents_score_high(spark):
    syllable_sets = corpus.SYLLABLES, "qué ña ci ón ar ez".split()
    docs = make_feature_df(
        spark, [(n, generate_text(n, 100, syllable_sets[n % 2])) for n in range(300)]
    )
    for parity in (0, 1):
        model = train_quality_model(
            docs.filter(f"doc_id % 2 = {parity} AND doc_id < 150"), docs
        )
        scored = collect_records(score_quality(docs.filter("doc_id >= 150"), model))
        assert all(
            (row["score"] > 0.5) == (row["doc_id"] % 2 == parity) for row in scored
        )


def test_negative_risk_estimate_reverses_gradient():
    positive = np.array([0.9, 0.9])
    baseline_gradients = module._pu_risk_gradients(
        positive, np.array([0.9, 0.5]), prior=0.5
    )
    overfit_gradients = module._pu_risk_gradients(
        positive, np.array([0.1, 0.1]), prior=0.5
    )
    assert np.sign(baseline_gradients).tolist() == [[-1, -1], [1, 1]]
    assert np.sign(overfit_gradients).tolist() == [[1, 1], [-1, -1]]


def test_handles_edge_cases_column_conflicts_and_repartitioning(spark):
    raw_docs = corpus.with_conflicting_columns(
        make_documents(spark, edge_case_rows()), "features", "share", "score"
    )
    docs = with_features(raw_docs)
    model = train_quality_model(docs.filter("doc_id > 9006"), docs, prior=0.5)
    retrained_model = train_quality_model(
        docs.filter("doc_id > 9006"), docs.repartition(3), prior=0.5
    )
    assert np.array_equal(model.weights, retrained_model.weights)
    result = collect_records(score_quality(docs, model))
    corpus.assert_columns_preserved(raw_docs, result, replaced=["features", "score"])
    assert len(result) == len(edge_case_rows())
    assert all(0 <= row["score"] <= 1 for row in result)


def test_scores_are_one_half_without_positive_examples(spark):
    docs = make_feature_df(spark, edge_case_rows())
    scored = collect_records(
        score_quality(docs, train_quality_model(make_feature_df(spark, []), docs))
    )
    assert {row["score"] for row in scored} == {0.5}
