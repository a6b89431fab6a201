"""Shared fixtures for directories of documents and labels."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import edge_case_rows, generate_text, table


def _write(directory: Path, rows: list[tuple], labels: list[tuple]) -> str:
    pq.write_table(table(rows), directory / "documents.parquet")
    schema = pa.schema({"doc_id": "int64", "quality": "int32"})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, directory / "labels.parquet")
    return str(directory)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    rows = [
        *edge_case_rows(),
        *((seed, generate_text(seed, 90), "en", "news") for seed in range(12)),
    ]
    labels = [
        (None, 1),
        (9001, 1),
        (9009, None),
        (9009, 0),
        *((n // 2, 1) for n in range(20)),
    ]
    return _write(tmp_path_factory.mktemp("odd-corpus"), rows, labels)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write(tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the vocabularies")
    return Path(os.environ["TOKENIZER_DIR"])
