"""Tests for quality signals, the label model and filtering, using clean and corrupted synthetic text."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from starmart.llm import quality_rules as module
from starmart.llm.quality_rules import (
    Rule,
    fit_label_model,
    apply_quality_rules,
    with_quality_signals,
)
from tests.llm import corpus
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    collect_records,
    split_words,
)
from tests.plans import physical_plan


def brute_force(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_letters": sum(map(str.isalpha, text or "")),
    }


def make_random_rows():
    rng = random.Random(1)
    parts = ["a", "b", "A", "é", "🙂", "<#>", " ", " ", " ", "\n", "\n", "\r", "\t"]
    return [(n, "".join(rng.choices(parts, k=rng.randrange(150)))) for n in range(200)]


def test_quality_signals_match_brute_force(spark):
    column_names = "_words", "_ranked", "_lines", "_rest", "n_words", "kept"
    docs = corpus.with_conflicting_columns(
        make_documents(spark, [*edge_case_rows(), *make_random_rows()]), *column_names
    )
    signals = with_quality_signals(docs)
    assert "Python" not in physical_plan(signals) and "Exchange" not in physical_plan(
        signals
    )
    result = collect_records(apply_quality_rules(signals))
    corpus.assert_columns_preserved(docs, result, replaced=["n_words", "kept"])
    assert len(result) == docs.count()
    for row in result:
        expected = brute_force(row["text"])
        assert {name: row[name] for name in expected} == expected
        failed = row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        assert row["base_failed"] == failed and not (failed and row["kept"])


def test_hash_collisions_do_not_count_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(module, "_position_mask", lambda _: lit(2**62 - 1))
    for row in collect_records(
        with_quality_signals(make_documents(spark, make_random_rows()))
    ):
        assert row["n_repeat_words"] == brute_force(row["text"])["n_repeat_words"]


def test_label_model_estimates_rule_accuracies_without_labels(spark):
    rng = random.Random(1)
    accuracies = [0.95, 0.85, 0.7, 0.6, 0.9]

    def simulate_votes(label):
        return [
            (rng.random() < 0.7) * (label if rng.random() < a else -label)
            for a in accuracies
        ]

    rows = [simulate_votes(1 if rng.random() < 0.65 else -1) for _ in range(20_000)]
    rules = {name: Rule(bad=f"{name} < 0", good=f"{name} > 0") for name in "abcde"}
    model = fit_label_model(spark.createDataFrame(rows, list(rules)), rules)
    assert model.good_share == pytest.approx(0.65, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_rejects_corrupted_text_but_tolerates_one_failed_rule(spark):
    good = [generate_text(seed, 100) for seed in range(60)]
    good.append("\n".join([generate_text(99, 200), *["Read more."] * 5]))
    corrupted = [
        text.replace(" ", separator)
        for text in good[:4]
        for separator in ("### ", " | ")
    ]
    corrupted += [text.upper().replace(" ", "!! ") for text in good[:4]]
    result = collect_records(
        apply_quality_rules(
            with_quality_signals(make_documents(spark, enumerate(good + corrupted)))
        )
    )
    assert not any(row["base_failed"] for row in result)
    assert {row["doc_id"] for row in result if row["kept"]} == set(range(len(good)))
