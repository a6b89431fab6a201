"""Tests that run the corpus jobs on Parquet tables with production settings."""

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from starmart.llm import queries
from tests.compare import assert_same_rows, sorted_rows
from tests.llm.corpus import collect_records
from tests.plans import assert_scalable_plan

PER_DOCUMENT_QUERIES = [
    queries.near_duplicate_groups,
    queries.texts_without_boilerplate,
    queries.texts_without_repeats,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.shard_manifest,
    queries.source_mix,
    queries.document_languages,
]


def column_by_id(source_dir, table, column):
    arrow_table = pq.read_table(f"{source_dir}/{table}.parquet")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize("job", [*PER_DOCUMENT_QUERIES, queries.packing_manifest])
def test_jobs_handle_edge_cases_and_empty_input(
    spark, odd_corpus_dir, empty_corpus_dir, job
):
    result_df = job(spark, odd_corpus_dir)
    empty_df = job(spark, empty_corpus_dir)
    assert collect_records(empty_df) == [] and empty_df.dtypes == result_df.dtypes
    assert_scalable_plan(result_df)
    ids = [
        (row["doc_id"],) for row in collect_records(result_df) if not row.get("piece")
    ]
    assert_same_rows(
        ids, sorted_rows(queries.read_documents(spark, odd_corpus_dir).select("doc_id"))
    )


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{sample_dir}/documents.parquet"))
        expected = conn.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_rows(
        sorted_rows(queries.near_duplicate_groups(spark, sample_dir)),
        sorted_rows(expected),
    )


def test_quality_predictions_match_held_out_labels(spark, sample_dir):
    labels = column_by_id(sample_dir, "labels", "quality")
    scored = collect_records(
        queries.quality_scores(spark, sample_dir).filter("held_out")
    )
    for label in (0, 1):
        predicted = [
            row["predicted"] for row in scored if labels.get(row["doc_id"]) == label
        ]
        assert np.mean(np.equal(predicted, label)) >= 0.9


def test_quality_rules_match_labels(spark, sample_dir):
    labels = column_by_id(sample_dir, "labels", "quality")
    rule_results = collect_records(
        queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    )
    for label in (0, 1):
        predicted = [
            row["kept"] for row in rule_results if labels.get(row["doc_id"]) == label
        ]
        assert np.mean(np.equal(predicted, label)) >= 0.95


def test_language_predictions_match_held_out_labels(spark, sample_dir):
    languages = column_by_id(sample_dir, "documents", "lang")
    predictions = collect_records(
        queries.document_languages(spark, sample_dir).filter("held_out")
    )
    assert (
        np.mean([row["lang_pred"] == languages[row["doc_id"]] for row in predictions])
        > 0.95
    )
