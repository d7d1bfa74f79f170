"""Monthly incremental load: append deliveries, refresh customers and update the label history."""

import logging
from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillsight import schemas
from tillsight.concurrency import run_in_parallel
from tillsight.functions.calendar import month_start
from tillsight.operators import cleaning, snapshots
from tillsight.plans.ledger import SalesLedger
from tillsight.sources.tables import Table, UpsertTable

log = logging.getLogger(__name__)


class DeliveryStats(NamedTuple):
    """Received, guest and appended row counts for a delivery, and the raw table's row count after the append."""

    delivery: str
    rows_received: int
    guest_rows: int
    rows_appended: int
    table_rows: int


DELIVERY_STATS_SCHEMA = "delivery string, rows_received bigint, guest_rows bigint, rows_appended bigint, table_rows bigint"


def split_feed_by_month(feed: DataFrame) -> dict[str, DataFrame]:
    """Split the feed's raw lines by ``received_at`` month, keyed by ``YYYY-MM`` in chronological order."""
    deliveries = {}
    for (start_date,) in sorted(
        feed.select(month_start("received_at")).distinct().collect()
    ):
        end_date = (start_date + timedelta(days=31)).replace(day=1)
        month_df = feed.filter(
            f"received_at >= TIMESTAMP_NTZ '{start_date}' AND received_at < TIMESTAMP_NTZ '{end_date}'"
        )
        deliveries[f"{start_date:%Y-%m}"] = month_df.select(
            *schemas.columns(schemas.RAW_TRANSACTIONS)
        )
    return deliveries


def append_delivery(raw: Table, name: str, delivery: DataFrame) -> DeliveryStats:
    """Atomically append a delivery, excluding guest rows. The append is idempotent on ``name``."""
    raw.create().append(cleaning.drop_guest_rows(delivery), name)
    guest_rows, rows_appended, table_rows = run_in_parallel(
        delivery.sparkSession,
        delivery.filter("customer_id IS NULL").count,
        raw.read_write(name).count,
        raw.count,
    )
    stats = DeliveryStats(
        name, guest_rows + rows_appended, guest_rows, rows_appended, table_rows
    )
    log.info("%s", stats)
    return stats


def refresh_customers(
    ledger: SalesLedger, deliveries: Mapping[str, DataFrame]
) -> list[str]:
    """Clean and merge deliveries in order, returning the names of those that changed the ledger. Replays are no-ops."""
    return [
        name
        for name, raw in deliveries.items()
        if ledger.merge(cleaning.purchase_lines(raw), name)
    ]


def merge_snapshot(history: UpsertTable, snapshot: DataFrame) -> None:
    """Upsert the latest monthly snapshot into the SCD Type 2 history, expiring changed rows and inserting new ones."""
    history.upsert(snapshots.compute_history_changes(history.read_or_empty(), snapshot))
