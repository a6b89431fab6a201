"""Jobs that run the operators with production settings on a directory of Parquet tables.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars) and, for the
quality classifier, `labels.parquet` (doc_id, quality).
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, when

from starmart.llm.documents import text_or_empty
from starmart.llm.jaccard_join import jaccard_join
from starmart.llm.language import identify_language, train_language_models
from starmart.llm.line_templates import drop_template_lines
from starmart.llm.mixing import mix_sources, word_count
from starmart.llm.packing import pack_pieces
from starmart.llm.quality_classifier import (
    score_quality,
    train_quality_model,
    with_features,
)
from starmart.llm.quality_rules import apply_quality_rules, with_quality_signals
from starmart.llm.repeated_passages import drop_repeated_passages
from starmart.llm.sharding import assign_shards
from starmart.llm.tokens import tokenize_into_pieces
from starmart.operators.frames import alias_columns
from starmart.operators.sequences import with_row_numbers
from starmart.sources.tables import source_path
from starmart.storage.scratch import materialize

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# DuckDB equivalent of `near_duplicate_groups`, run against a view of the documents.
NEAR_DUPLICATE_GROUPS_SQL = (
    files(__package__) / "sql" / "near_duplicate_groups.sql"
).read_text()


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the documents table from `source_dir`."""
    return spark.read.parquet(source_path(source_dir, "documents"))


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3 round-robin to the sources in code point order, nulls last."""
    sources_df = docs.select("source").distinct()
    numbered_df, _ = with_row_numbers(
        sources_df, [col("source").asc_nulls_last()], "number"
    )
    return numbered_df.select("source", (col("number") % 3 + 1).alias("weight"))


def tokenize_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit one sequence, each with an `ids_crc32` checksum.

    The tokenizer defaults to `word_bpe_49k.json` in the `TOKENIZER_DIR` directory.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    pieces_df = tokenize_into_pieces(
        docs.select("doc_id", "text"), path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces_df.withColumn("ids_crc32", crc32("token_ids"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a 90% Jaccard similarity threshold on word trigrams."""
    components_df = jaccard_join(
        read_documents(spark, source_dir), ngram=3, threshold=0.9
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def texts_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across the corpus."""
    return drop_template_lines(
        read_documents(spark, source_dir).select("doc_id", "text")
    )


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence."""
    return drop_repeated_passages(
        read_documents(spark, source_dir).select("doc_id", "text")
    )


def quality_scores(
    spark: SparkSession, source_dir: str, least_score: float = 0.7
) -> DataFrame:
    """Score all documents with a model trained using the positive labels in three of four folds."""
    features_df = with_features(read_documents(spark, source_dir)).select(
        "doc_id", "features"
    )
    docs = materialize(features_df, "features")
    is_held_out = _in_fold(2, folds=4)
    labels_df = spark.read.parquet(source_path(source_dir, "labels"))
    positives_df = docs.join(
        labels_df.filter((col("quality") == 1) & ~is_held_out), "doc_id", "left_semi"
    )
    prediction = (col("score") >= least_score).cast("int").alias("predicted")
    scored_df = score_quality(docs, train_quality_model(positives_df, docs))
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds. Rejected predictions score 0."""
    docs = read_documents(spark, source_dir).withColumn(
        "held_out", _in_fold(1, folds=3)
    )
    predictions_df = identify_language(
        docs, train_language_models(docs.filter("NOT held_out"))
    )
    score = when(col("rejected"), 0.0).otherwise(col("confidence")).alias("score")
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", score, "cross_entropy", "rejected"
    )


def packing_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, without token ids."""
    pieces_df = tokenize_documents(read_documents(spark, source_dir))
    return pack_pieces(pieces_df.drop("token_ids"), SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted quality rules."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = apply_quality_rules(with_quality_signals(docs).drop("text"))
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def shard_manifest(spark: SparkSession, source_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's shard and slot, plus a size and checksum for readers to verify."""
    record_header_bytes = 16
    sharded_df = assign_shards(
        read_documents(spark, source_dir).select("doc_id", "text"), shards
    )
    return sharded_df.select(
        "doc_id",
        *alias_columns(
            size=octet_length(text_or_empty()).cast("long") + record_header_bytes,
            text_crc32=crc32(text_or_empty()),
            law=lit("rows"),
        ),
        "shard",
        "slot",
        # Row-balanced sharding does not guarantee a row's placement when a shard is added.
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized source mix."""
    docs = read_documents(spark, source_dir)
    mixed_df = mix_sources(
        docs.withColumn("size", word_count()), rotating_weights(docs)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
