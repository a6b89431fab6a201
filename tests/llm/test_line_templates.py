"""Tests for boilerplate line detection and removal. All page footers are synthetic."""

import random

import pytest

from starmart.llm.line_templates import drop_template_lines
from tests.compare import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    collect_records,
)


def cleaned(spark, texts, **options):
    result = collect_records(
        drop_template_lines(make_documents(spark, enumerate(texts)), **options)
    )
    return [row["text"] for row in sorted(result, key=lambda row: row["doc_id"])]


def name(seed):
    return "".join(random.Random(seed).choices("abcdefghij", k=8))


def test_removes_templates_with_variable_fields_and_preserves_other_lines(spark):
    def make_page(seed):
        body = [
            generate_text(seed, 60),
            "",
            f"The word {name(seed)}",
            f"{seed} {seed * 7} 1.5",
        ]
        if seed < 4:
            body.append("Only four pages have this line")
        boilerplate = [
            "Accept all cookies",
            f"Posted by {name(seed)} in the forum on {['Mon', 'Fri', 'Sun'][seed % 3]} night",
            f"{2000 + seed}-01-0{seed % 9}  page {seed} of {seed + 3}\r",
        ]
        return "\n".join([boilerplate[0], *body, *boilerplate[1:]]), "\n".join(body)

    pages, bodies = zip(*map(make_page, range(9)))
    assert cleaned(spark, pages) == list(bodies)


def test_duplicate_documents_and_repeats_within_a_document_count_once(spark):
    texts = [f"{generate_text(1, 30)}\n{generate_text(2, 30)}"] * 9 + [
        "\n".join(["over and over"] * 9)
    ]
    assert cleaned(spark, texts) == texts


def test_preserves_first_near_duplicate_document(spark):
    texts = [
        f"{generate_text(1, 50)}\n{name(seed)}\n{generate_text(2, 50)}"
        for seed in range(6)
    ]
    assert cleaned(spark, texts) == [texts[0], *map(name, range(1, 6))]


@pytest.mark.parametrize("leaf_capacity", [4, 1000])
def test_parses_oversized_leaf_in_chunks(spark, leaf_capacity):
    bodies = [generate_text(seed, 40) for seed in range(64)]
    texts = [f"{body}\nWritten by {name(body)} for the daily paper" for body in bodies]
    assert cleaned(spark, texts, leaf_capacity=leaf_capacity) == bodies


def test_detects_rare_template_among_unrelated_lines_in_oversized_leaf(spark):
    bodies = [
        f"Written by {generate_text(seed, 10)}\n{generate_text(seed + 500, 40)}"
        for seed in range(400)
    ]
    byline_template = "\nWritten by {} for the daily paper and then checked by {}"
    texts = [
        body + byline_template.format(generate_text(n, 1), name(n)) * (n < 6)
        for n, body in enumerate(bodies)
    ]
    assert cleaned(spark, texts, leaf_capacity=20) == bodies


@pytest.mark.parametrize("leaf_capacity", [16, 1000])
def test_detects_templates_regardless_of_leaf_size_and_variable_positions(
    spark, leaf_capacity
):
    def generate_template_lines(seed, num_variables):
        """Yield five 20-word lines that differ at `num_variables` positions; a template allows six."""
        # With a variable word in each quarter of the line, sorting is unlikely to group the lines.
        spread_positions = [2, 5, 10, 15] if seed % 2 else []
        other_positions = [i for i in range(2, 20) if i not in spread_positions]
        variable_positions = spread_positions + random.Random(seed).sample(
            other_positions, num_variables - len(spread_positions)
        )
        for variant in range(5):
            words = (
                name(f"{seed} {i} {variant * (i in variable_positions)}")
                for i in range(2, 20)
            )
            yield " ".join(["Written by", *words])

    def generate_unrelated_line(seed):
        """Return a random line with every seventh word fixed, so that these lines skew one bucket."""
        words = ("the" if i % 7 == 0 else name(f"{seed} {i}") for i in range(2, 20))
        return " ".join(["Written by", *words])

    boilerplate_lines = [
        line
        for seed in range(30)
        for line in generate_template_lines(seed, num_variables=6)
    ]
    content_lines = [
        line
        for seed in range(30, 40)
        for line in generate_template_lines(seed, num_variables=7)
    ]
    content_lines += map(generate_unrelated_line, range(200))
    bodies = [
        generate_text(seed, 40)
        for seed in range(len(boilerplate_lines + content_lines))
    ]
    texts = [
        f"{body}\n{line}"
        for body, line in zip(bodies, boilerplate_lines + content_lines)
    ]
    expected = bodies[: len(boilerplate_lines)] + texts[len(boilerplate_lines) :]
    assert cleaned(spark, texts, leaf_capacity=leaf_capacity) == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows_with_footer = [
        (seed or None, f"{generate_text(seed, 20)}\nAll rights reserved")
        for seed in range(6)
    ]
    conflicting_columns = "lines", "line", "template", "lines_removed"
    docs = corpus.with_conflicting_columns(
        make_documents(
            spark, [*edge_case_rows(), *rows_with_footer, *rows_with_footer]
        ),
        *conflicting_columns,
    )
    result = collect_records(drop_template_lines(docs))
    corpus.assert_columns_preserved(docs, result, replaced=["lines_removed"])
    expected = [(row[0], row[1], 0) for row in edge_case_rows()]
    expected += 2 * [(seed or None, generate_text(seed, 20), 1) for seed in range(6)]
    actual = [(row["doc_id"], row["text"], row["lines_removed"]) for row in result]
    assert_same_rows(actual, expected)
