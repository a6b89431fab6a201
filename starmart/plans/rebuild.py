"""Resumable job that rebuilds the whole warehouse, from raw sources to reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmart.functions.numbers import UNROUNDED_MONEY_TYPE, sum_or_zero
from starmart.operators.frames import alias_columns, union_all
from starmart.plans.layer import Layer
from starmart.plans.warehouse import STARS, Warehouse
from starmart.quality.audit import build_audit_findings
from starmart.reports.catalog import build_standard_reports
from starmart.sources.tables import source_path
from starmart.storage import files
from starmart.storage.scratch import resolve_output_folder
from starmart.storage.tables import for_each_table, is_complete
from starmart.warehouse.rules import Level

# The (unit count, monetary amount) fact columns used for each star schema's control totals.
_CONTROL_COLUMNS = {
    "route": ("total_number_of_routes", "total_servicecost"),
    "membership": ("total_members", "total_membershipsales"),
    "transaction": ("total_passengers", "total_paid_ticket"),
}


def rebuild_warehouse(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Audit and clean the sources, write all star schemas and reports, and return control totals.

    Resuming an interrupted run skips the tables it completed. If the previous run finished or the
    sources have changed, every table is rewritten.
    """
    warehouse = Warehouse.over(spark, source_dir, checked=True, both_levels=True)
    # Reading a source validates its schema, so invalid input fails before anything is written.
    for_each_table(spark, warehouse.raw.get, warehouse.raw)

    fingerprints = {
        name: files.fingerprint(spark, source_path(source_dir, name))
        for name in warehouse.raw
    }
    checkpoint = _RunCheckpoint(
        spark, resolve_output_folder(spark, target_dir), fingerprints
    )
    stages = {
        "audit": build_audit_findings(warehouse),
        **warehouse.layers(),
        "reports": build_standard_reports(warehouse),
    }
    for stage, layer in stages.items():
        checkpoint.deliver(stage, layer)
    checkpoint.finish()
    return compute_control_totals(warehouse)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, total units and total amount of each fact table.

    Units and amount must match between the two levels of a star schema.
    """

    def compute_fact_totals(star: str, level: Level) -> DataFrame:
        units_column, amount_column = _CONTROL_COLUMNS[star]
        return warehouse.fact(star, level).agg(
            *alias_columns(
                star=lit(star),
                fact_level=lit(int(level)),
                fact_rows=count("*"),
                units=sum_or_zero(units_column, "long"),
                amount=sum_or_zero(amount_column, UNROUNDED_MONEY_TYPE),
            )
        )

    return union_all(
        compute_fact_totals(star, level) for star in STARS for level in Level
    )


class _RunCheckpoint:
    """Tracks the progress of one rebuild with marker files in `<target>/_runs/<number>/`."""

    def __init__(self, spark: SparkSession, target: str, fingerprints: dict):
        self._spark = spark
        self._target = target
        last_run_id = max(
            map(int, files.list_names(spark, f"{target}/_runs")), default=0
        )
        self._markers = f"{target}/_runs/{last_run_id}"
        if not self._can_resume(fingerprints):
            self._markers = f"{target}/_runs/{last_run_id + 1}"
            self._mark("sources", fingerprints)

    def deliver(self, stage: str, layer: Layer) -> None:
        stage_dir = f"{self._target}/{stage}"

        def write_or_attach(name: str) -> None:
            marker = f"{stage}.{name}"
            if not self._has(marker):
                layer.store(stage_dir, name)
                self._mark(marker)
            elif is_complete(self._spark, f"{stage_dir}/{name}"):
                layer.attach(stage_dir, name)
            else:
                layer.store(stage_dir, name)

        for_each_table(self._spark, write_or_attach, layer)

    def finish(self) -> None:
        self._mark("finished")

    def _can_resume(self, fingerprints: dict) -> bool:
        if self._has("finished") or not self._has("sources"):
            return False
        return files.read_json(self._spark, f"{self._markers}/sources") == fingerprints

    def _has(self, marker: str) -> bool:
        return files.exists(self._spark, f"{self._markers}/{marker}")

    def _mark(self, marker: str, content: dict | None = None) -> None:
        files.publish_json(self._spark, f"{self._markers}/{marker}", content)
