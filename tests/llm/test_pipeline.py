"""Tests for the pipeline from raw documents to packed sequences. All documents are synthetic."""

from collections import Counter
from math import ceil

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.llm.queries import SEQUENCE_TOKENS, tokenize_documents
from tests.llm import corpus
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    collect_records,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [
        (n, f"{generate_text(n, 200)}\nSee shop page {n}", "en", "ab"[n % 2])
        for n in range(40)
    ]
    corrupted_text = generate_text(101, 200).replace(" ", "### ")
    rejected = [(100, "Too short.", "en", "b"), (101, corrupted_text, "en", "b")]
    duplicates = [
        (102, clean[1][1], "en", "b"),
        (103, replace_random_words(generate_text(3, 200), 1, 0), "en", "b"),
    ]
    pq.write_table(
        corpus.table(clean + rejected + duplicates), tmp_path / "documents.parquet"
    )
    packed = collect_records(corpus_pipeline.run(spark, str(tmp_path)))

    copy_counts = Counter(row["doc_id"] for row in packed)
    assert max(copy_counts) < 40
    # The source weights split a budget of 40 equally sized documents in a 1:2 ratio.
    assert sorted(copy_counts[n] for n in range(0, 40, 2)) == [0] * 7 + [1] * 13
    assert sorted(copy_counts[n] for n in range(1, 40, 2)) == [1] * 13 + [2] * 7
    tokenized_df = tokenize_documents(
        make_documents(spark, [(n, generate_text(n, 200)) for n in copy_counts])
    )
    expected = {
        row["doc_id"]: row["token_ids"] for row in collect_records(tokenized_df)
    }
    assert all(row["token_ids"] == expected[row["doc_id"]] for row in packed)
    min_sequences = ceil(sum(row["length"] for row in packed) / SEQUENCE_TOKENS)
    assert len({row["sequence_id"] for row in packed}) in (
        min_sequences,
        min_sequences + 1,
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_column_conflicts_and_empty_input(spark, name, stage):
    column_names = (
        "kept",
        "n_words",
        "lines_removed",
        "size",
        "copies",
        "copy",
        "length",
        "_aside",
    )
    docs = corpus.with_conflicting_columns(
        make_documents(spark, edge_case_rows()), *column_names
    )
    result_df = stage(spark, docs, "")
    empty_df = stage(spark, docs.limit(0), "")
    assert collect_records(empty_df) == [] and empty_df.dtypes == result_df.dtypes
    rows = collect_records(result_df)
    has_null_text_row = any(row["doc_id"] == 9001 for row in rows)
    assert has_null_text_row == (name not in ("quality_rules", "source_mix"))
    if name != "packing":
        assert result_df.dtypes == docs.dtypes
        corpus.assert_columns_preserved(docs, rows)
