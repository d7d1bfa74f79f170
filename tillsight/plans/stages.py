"""The four pipeline stages from CSV ingestion to scored customers, and their orchestration."""

import logging
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillsight.concurrency import run_in_parallel
from tillsight.operators import cleaning, rfm, segmentation
from tillsight.plans.publishing import (
    BUSINESS_QUESTIONS,
    publish_and_log,
    publish_reports,
)
from tillsight.reports.quality import MAX_DROPPED_PCT
from tillsight.sources import invoice_csv
from tillsight.sources.files import Folder
from tillsight.sources.published import PublishedTable
from tillsight.sources.tables import Table
from tillsight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("raw", "clean", "rfm", "scored")


class StageResult(NamedTuple):
    stage: str
    action: str
    stored_rows: int


def load_raw(source: Folder, warehouse: Warehouse, quarantine: bool = False) -> int:
    """Load the CSV files if the raw table is empty and return the number of rows loaded.

    A file with an unexpected column count fails the load before anything is written, unless ``quarantine``
    is set, in which case the file is quarantined. Malformed records are always quarantined.
    """
    if warehouse.landing.count():
        log.info("raw: has rows already, nothing loaded")
        return 0
    write_id = f"load-{uuid.uuid4().hex[:8]}"
    warehouse.landing.append(
        invoice_csv.read_records(source, strict=not quarantine), write_id
    )
    record_counts = (
        warehouse.landing.table.read_write(write_id)
        .groupBy("file_name", "reason")
        .count()
    )
    loaded_count, rejected_file_count, quarantined_count = record_counts.selectExpr(
        "sum(if(reason IS NULL, count, 0))",
        "count_if(reason = 'refused')",
        "sum(if(reason IS NULL, 0, count))",
    ).first()
    if quarantined_count:
        log.warning(
            "raw: %d refused files and %d records in all are in quarantine",
            rejected_file_count,
            quarantined_count,
        )
    return _log_row_count("raw", loaded_count or 0)


def build_clean(
    raw: DataFrame, warehouse: Warehouse, source_version: str = "rows"
) -> int:
    """Overwrite the clean table and the quarantine table of unparseable lines. Return the clean row count."""
    warehouse.unreadable.replace(cleaning.unparseable_lines(raw))
    return _log_row_count(
        "clean",
        warehouse.clean.replace(
            cleaning.clean_transactions(raw), source_version
        ).count(),
    )


def build_rfm(
    clean: DataFrame, warehouse: Warehouse, source_version: str = "rows"
) -> int:
    """Overwrite the RFM table and return the customer count."""
    return _log_row_count(
        "rfm", warehouse.rfm.replace(rfm.rfm_table(clean), source_version).count()
    )


def quarantine_undated_customers(customers: DataFrame, warehouse: Warehouse) -> int:
    """Quarantine customers with no purchase date, who cannot be scored, and return their count."""
    count = warehouse.undated.replace(rfm.filter_undated_customers(customers)).count()
    if count:
        log.warning(
            "%d customers have no dated purchase and are set aside unscored", count
        )
    return count


def build_scored(
    customers: DataFrame, warehouse: Warehouse, source_version: str = "rows"
) -> int:
    """Segment customers and overwrite the scored table, model and fit reports. The export is written last."""
    result = segmentation.segment_customers(customers)
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.scored.replace(result.scored, source_version),
        lambda: quarantine_undated_customers(customers, warehouse),
        lambda: warehouse.model("segments").replace(
            result.model.to_frame(warehouse.spark)
        ),
        lambda: publish_and_log(
            result.candidates, warehouse.report("cluster_candidates")
        ),
        lambda: publish_and_log(result.profile, warehouse.report("cluster_profile")),
        lambda: warehouse.report("label_checks").replace(
            segmentation.label_checks(result.profile)
        ),
    )
    warehouse.export.replace(warehouse.scored.read(), warehouse.scored.version())
    return _log_row_count("scored", warehouse.scored.count())


def stored_rows(stage: str, warehouse: Warehouse) -> int:
    """Return a stage's output row count. The scored stage counts as empty if its export is missing or stale."""
    if stage == "scored" and (
        not warehouse.export.exists() or _is_stale(warehouse.export, warehouse.scored)
    ):
        return 0
    return (
        warehouse.landing.count()
        if stage == "raw"
        else getattr(warehouse, stage).count()
    )


def run_stages(
    source: Folder, warehouse: Warehouse, quarantine: bool = False
) -> Iterator[StageResult]:
    """Run pending stages, yielding a result for every stage and stopping at the first error.

    What runs depends only on persisted state: a stage is built if it is empty or its upstream table has
    changed since the last build. All stages are skipped once the final output is complete and up to date.
    """
    landing = warehouse.landing
    clean = warehouse.clean
    customers = warehouse.rfm
    upstream_tables = {"clean": landing.table, "rfm": clean, "scored": customers}
    builders = {
        "raw": lambda: load_raw(source, warehouse, quarantine),
        "clean": lambda: build_clean(
            landing.lines(), warehouse, landing.table.version()
        ),
        "rfm": lambda: build_rfm(clean.read(), warehouse, clean.version()),
        "scored": lambda: build_scored(
            customers.read(), warehouse, customers.version()
        ),
    }

    def is_stale(stage: str) -> bool:
        return stage in upstream_tables and _is_stale(
            getattr(warehouse, stage), upstream_tables[stage]
        )

    is_complete = (
        stored_rows("scored", warehouse) and clean.exists() and customers.exists()
    )
    is_up_to_date = is_complete and not any(map(is_stale, STAGES))
    for stage in STAGES:
        row_count = stored_rows(stage, warehouse)
        if is_up_to_date or (row_count and not is_stale(stage)):
            log.info("%s: skipped, %d rows stored", stage, row_count)
            yield StageResult(stage, "skipped", row_count)
        else:
            yield StageResult(stage, "built", builders[stage]())


def csv_to_segments(
    source: Folder, warehouse: Warehouse, quarantine: bool = False
) -> list[StageResult]:
    """Load, clean, aggregate, score, cluster, label and export. Idempotent, so safe to rerun at any time."""
    raw, clean, *_ = results = list(run_stages(source, warehouse, quarantine))
    if (
        clean.action == "built"
        and 100 * (raw.stored_rows - clean.stored_rows)
        > MAX_DROPPED_PCT * raw.stored_rows
    ):
        log.warning(
            "Cleaning dropped over %d%% of the lines. Are the columns in the right order?",
            MAX_DROPPED_PCT,
        )
    return results


def rebuild(raw: DataFrame, warehouse: Warehouse) -> list[StageResult]:
    """Run a full refresh from raw lines and republish the export and the business reports."""
    row_counts = [
        _log_row_count("raw", raw.count()),
        build_clean(raw, warehouse),
        build_rfm(warehouse.clean.read(), warehouse, warehouse.clean.version()),
        build_scored(warehouse.rfm.read(), warehouse, warehouse.rfm.version()),
    ]
    publish_reports(BUSINESS_QUESTIONS, warehouse)
    return [
        StageResult(stage, "built", row_count)
        for stage, row_count in zip(STAGES, row_counts)
    ]


def _is_stale(table: PublishedTable, upstream: PublishedTable | Table) -> bool:
    return table.exists() and upstream.exists() and table.origin() != upstream.version()


def _log_row_count(stage: str, row_count: int) -> int:
    log.info("%s: %d rows stored", stage, row_count)
    return row_count
