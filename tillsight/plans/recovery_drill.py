"""Test recovery from the worst-case failure: after the scored table is written but before it is exported."""

from pyspark.sql import DataFrame

from tillsight.operators.relational import create_local_df
from tillsight.plans import stages
from tillsight.sources.files import Folder
from tillsight.sources.published import CsvExport
from tillsight.sources.warehouse import Warehouse


class SimulatedFailure(Exception):
    """The failure injected during a recovery drill."""


class _FailingExport(CsvExport):
    def replace(self, df: DataFrame, origin: str = "rows") -> CsvExport:
        raise SimulatedFailure(self.folder.path)


def run_recovery_drill(source: Folder, output: Folder, attempts: int = 3) -> DataFrame:
    """Inject a failure into the first run, rerun the job and return each stage's outcome per attempt.

    Each attempt creates a new ``Warehouse``, so recovery relies only on persisted state.
    """
    rows = []
    for attempt in range(1, attempts + 1):
        warehouse = Warehouse(output.spark, output.path)
        if attempt == 1:
            warehouse.export = _FailingExport(warehouse.export.folder)
        try:
            for result in stages.run_stages(source, warehouse, quarantine=True):
                rows.append((attempt, *result))
        except SimulatedFailure:
            rows.append(
                (attempt, "scored", "stopped", stages.stored_rows("scored", warehouse))
            )
    return create_local_df(
        output.spark,
        rows,
        "attempt int, stage string, action string, stored_rows bigint",
    )
