"""Reference SQL queries that define the expected output of the jobs.

If a job's result can be expressed in SQL, its package contains `sql/<job>.sql`. Aggregated and
detailed jobs that must return the same result share one file, named without the level prefix. The
queries run on DuckDB against views named after the source tables. They favour readability over
performance, and the tests compare each job's output with its reference query.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def sql_definition(job: Callable) -> str | None:
    """Return the self-contained reference query for a job, or None if it has none."""
    sql_dir = files(job.__module__.rpartition(".")[0]) / "sql"
    shared_views = files("starmart.warehouse") / "sql" / "shared_views.sql"
    for name in (job.__name__, re.sub("^(aggregated|detailed)_", "", job.__name__)):
        sql_file = sql_dir / f"{name}.sql"
        if sql_file.is_file():
            return f"{shared_views.read_text()}SELECT * FROM (\n{sql_file.read_text()})"
    return None
