"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
SYLLABLES = "ba do ki lum ner os pra sti tu ven wa zo el fi gor ha".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, length: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate `length` random words, grouped into ten-word sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    ]
    return " ".join(
        f"{' '.join(words[i : i + 10]).capitalize()}." for i in range(0, length, 10)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with new tokens."""
    words = split_words(text)
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, duplicate rows and IDs, and unusual characters."""
    return [
        (9001, None, None, None),
        (9002, "", "en", "web"),
        (9003, " \t\r\n\x0b\x0c ", "en", "web"),
        (9004, "one", "en", None),
        (9005, "ONE", None, "web"),
        (9006, "Été\u00a0ÉTÉ 日本語 🙂 a\x00b\x1cc\u2028d\r\n", "fr", "é"),
        (9007, generate_text(9007, 120_000), "en", "web"),
        (9008, "x" * 5000, "en", "web"),
        (9009, generate_text(9009, 80), "en", "web"),
        (9009, generate_text(9009, 80), "en", "web"),
        (9009, generate_text(9010, 80), "en", "news"),
        (None, generate_text(9009, 80), "en", "web"),
        (None, generate_text(9011, 80), "en", "web"),
        (-(2**63), "12 34 ... !!", "en", "Z"),
    ]


def table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents from rows of ID, text and optional language and source."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(rows))


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that may conflict with internal helper columns, each filled with its own name."""
    default_columns = "_found", "_fields", "count", "Text_Key", "a.b `c`"
    return docs.withColumns(
        {name: lit(name) for name in (*default_columns, *extra_columns)}
    )


def assert_columns_preserved(
    input_df: DataFrame, output_rows: list[dict], replaced: Sequence[str] = ()
) -> None:
    """Assert that columns from `with_conflicting_columns` are unchanged, except those in `replaced`."""
    assert output_rows
    for name in set(input_df.columns) - set(DOCUMENTS_SCHEMA.names):
        assert all(
            (row[name] == name) != (name in replaced) for row in output_rows
        ), name


def collect_records(result: DataFrame) -> list[dict]:
    assert len(set(result.columns)) == len(result.columns)
    return result.toArrow().to_pylist()
