"""Helpers for inspecting Spark query plans and task metrics."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def physical_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    parse_mode = (
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString
    )
    return df._jdf.queryExecution().explainString(parse_mode("formatted"))


def subplans(df: DataFrame) -> Iterator[str]:
    """Yield every subtree of the optimised logical plan as a string."""
    nodes = [df._jdf.queryExecution().optimizedPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        yield node.toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(df)
    )


@contextmanager
def shuffled_rows_per_task(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the shuffle read row count of each task in the block."""
    row_counts = []
    with task_metrics(spark) as tasks:
        yield row_counts
    row_counts += [
        task["Shuffle Read Metrics"]["Total Records Read"] if task else 0
        for task in tasks
    ]


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[list[dict | None]]:
    """Yield a list populated on exit with the metrics (or None) of each task in the block."""
    sc = spark.sparkContext
    event_log = next(
        Path(sc.getConf().get("spark.eventLog.dir")).glob(f"{sc.applicationId}*")
    )

    def get_flushed_log_size() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return event_log.stat().st_size

    start, tasks = get_flushed_log_size(), []
    yield tasks
    end = get_flushed_log_size()
    with event_log.open("rb") as events:
        events.seek(start)
        for line in events.read(end - start).splitlines():
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                tasks.append(json.loads(line).get("Task Metrics"))
