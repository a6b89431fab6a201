"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py SOURCE_DIR OUTPUT

Each stage consumes the full output of the previous one, and all but the last preserve the document
schema. Stage outputs are persisted as Parquet, so losing an executor recomputes at most one stage.
The first stage drops null and empty texts and the third drops duplicate rows, but every stage
accepts them, as well as null ids and sources, extra columns and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from starmart.llm.documents import stash_columns
from starmart.llm.jaccard_join import drop_near_duplicates
from starmart.llm.line_templates import drop_template_lines
from starmart.llm.mixing import mix_sources, repeat_copies, word_count
from starmart.llm.packing import pack_pieces
from starmart.llm.quality_rules import apply_quality_rules, with_quality_signals
from starmart.llm.queries import (
    SEQUENCE_TOKENS,
    read_documents,
    rotating_weights,
    tokenize_documents,
)
from starmart.session import build_session
from starmart.storage.scratch import materialize, scratch_space


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null and empty texts."""
    narrow_df, restore_columns = stash_columns(docs, but=["text"])
    return restore_columns(
        apply_quality_rules(with_quality_signals(narrow_df)).filter("kept")
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines and drop documents that become blank as a result.

    `n_chars` is recomputed for modified texts. Other rows, including null and empty texts, pass
    through unchanged.
    """
    narrow_df, restore_columns = stash_columns(docs, but=["doc_id", "text", "n_chars"])
    is_unchanged = col("lines_removed") == 0
    cleaned = drop_template_lines(narrow_df).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return restore_columns(cleaned.withColumn("n_chars", n_chars))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Documents match at 80% Jaccard similarity of five-word shingles. Null texts and texts with no
    words never match and are retained.
    """
    return drop_near_duplicates(docs, ngram=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source matches its target weight.

    A null source is treated as a source of its own. Upsampled copies are identical rows. Null texts
    and texts with no words contribute nothing and are dropped.
    """
    narrow_df, restore_columns = stash_columns(docs, but=["doc_id", "text", "source"])
    mixed = mix_sources(
        narrow_df.withColumn("size", word_count()), rotating_weights(docs)
    )
    return restore_columns(repeat_copies(mixed))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids, sequence and position.

    Every copy of a document is packed. A null or empty text yields a single end-of-document token.
    """
    return pack_pieces(tokenize_documents(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks."""
    *upstream_stages, (last_name, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with scratch_space(spark) as scratch:
        for name, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.source_dir).write.parquet(options.output)
