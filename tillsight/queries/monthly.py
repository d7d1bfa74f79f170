"""Queries for monthly snapshots, segment migration and incremental refreshes."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cluster_studies, snapshots
from tillsight.plans import refresh
from tillsight.plans.ledger import SalesLedger
from tillsight.queries.shop import Shop
from tillsight.sources.warehouse import Warehouse


def rfm_monthly_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return month-end snapshots of each customer's RFM values, scores and label."""
    monthly_snapshots = snapshots.build_monthly_snapshots(Shop(spark, data_dir).clean)
    return Warehouse(spark, output).snapshots.replace_months(monthly_snapshots).read()


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and spend for each month-over-month segment transition."""
    return snapshots.segment_migration(
        snapshots.build_monthly_snapshots(Shop(spark, data_dir).clean)
    )


def segment_history_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the SCD Type 2 label history for all but the latest month, then merge that month twice."""
    warehouse = Warehouse(spark, output)
    snapshot_table = warehouse.snapshots.replace_months(
        snapshots.build_monthly_snapshots(Shop(spark, data_dir).clean)
    )
    months = snapshot_table.months()
    history = warehouse.label_history
    history.replace(snapshots.build_label_history(snapshot_table.read(months[:-1])))
    refresh.merge_snapshot(history, snapshot_table.read(months[-1:]))
    refresh.merge_snapshot(history, snapshot_table.read(months[-1:]))
    return history.read()


def monthly_cluster_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cluster sizes, labels and membership changes across month ends."""
    return cluster_studies.track_monthly_clusters(
        snapshots.compute_monthly_rfm(Shop(spark, data_dir).clean)
    )


def monthly_refresh_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge monthly feed batches into the history, replay the last batch and return the customer table."""
    shop = Shop(spark, data_dir)
    ledger = SalesLedger(Warehouse(spark, output).folder / "ledger")
    ledger.start(shop.clean)
    batches = refresh.split_feed_by_month(shop.feed)
    refresh.refresh_customers(ledger, batches)
    refresh.refresh_customers(ledger, dict(list(batches.items())[-1:]))
    return ledger.customers()
