"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart import cli
from starmart.jobs import JOBS
from tests.compare import sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_readme_describes_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_options_are_passed_to_job(example_dir, tmp_path):
    cli.main(
        [
            "detailed_new_members",
            example_dir,
            "--year",
            "2009",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert sorted_rows(pq.read_table(tmp_path / "out")) == [(1, 2)]


def test_results_are_printed_by_default(example_dir, capsys):
    cli.main(["corrected_route_cube", example_dir, "--level", "0"])
    assert "Melbourne" in capsys.readouterr().out
