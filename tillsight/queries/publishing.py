"""Queries for published outputs: reports, CSV exports and dashboard data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.concurrency import run_in_parallel
from tillsight.operators import cleaning, rfm, segmentation
from tillsight.plans import mart, publishing
from tillsight.queries.shop import Shop
from tillsight.reports import dashboard
from tillsight.sources.published import CsvExport
from tillsight.sources.scratch import checkpoint_to_parquet
from tillsight.sources.warehouse import Warehouse, read_scored_csv


def _publish_stages_and_reports(
    spark: SparkSession, data_dir: str, output: str | None, reports: dict
) -> dict[str, DataFrame]:
    """Write the history's clean, RFM and scored tables using the standard model, then publish the given reports."""
    warehouse = Warehouse(spark, output)
    orders = checkpoint_to_parquet(
        rfm.order_totals(warehouse.clean.replace(Shop(spark, data_dir).clean).read())
    )
    customers = rfm.rfm_table(orders)
    run_in_parallel(
        spark,
        lambda: warehouse.rfm.replace(customers),
        lambda: warehouse.scored.replace(segmentation.label_by_profiles(customers)),
    )
    return publishing.publish_reports(reports, warehouse, orders)


def business_questions_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the seven business reports with the standard model's labels and return their unpivoted metrics."""
    results = _publish_stages_and_reports(
        spark, data_dir, output, publishing.BUSINESS_QUESTIONS
    )
    return publishing.unpivot_reports(
        results, publishing.BUSINESS_QUESTIONS, ["row_key"]
    )


def segment_insights_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the insight reports and return unpivoted metrics for all but the per-customer ``rule_segments``."""
    results = _publish_stages_and_reports(
        spark, data_dir, output, publishing.SEGMENT_INSIGHTS
    )
    del results["rule_segments"]
    return publishing.unpivot_reports(
        results, publishing.SEGMENT_INSIGHTS, ["key_1", "key_2"]
    )


def scored_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export scored customers to CSV, overwrite the export and read it back."""
    scored = Shop(spark, data_dir).by_cluster
    warehouse = Warehouse(spark, output)
    warehouse.export.replace(scored)
    return Warehouse(spark, warehouse.folder.path).export.replace(scored).read()


def segment_audience_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the three CRM audiences to CSV and read them back."""
    shop = Shop(spark, data_dir)
    return publishing.publish_audiences(
        shop.by_rule, cleaning.purchase_lines(shop.raw), Warehouse(spark, output)
    )


def bi_sales_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the mart and return sales enriched with customer country, label, product description and month."""
    warehouse = Warehouse(spark, output)
    mart.publish_mart(Shop(spark, data_dir).raw, warehouse)
    return mart.read_enriched_sales(warehouse)


def dashboard_panels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build dashboard panels from CSV exports with and without segment labels."""
    scored = Shop(spark, data_dir).by_cluster
    warehouse = Warehouse(spark, output)
    labelled_export = warehouse.export.replace(scored)
    unlabelled_export = CsvExport(warehouse.folder / "exports" / "numbered").replace(
        scored.drop("segment_label")
    )
    panels_by_label = publishing.publish_dashboard(labelled_export.folder, warehouse)
    panels_by_segment_id = dashboard.segment_panels(
        read_scored_csv(unlabelled_export.folder)
    )
    return panels_by_label.union(panels_by_segment_id).orderBy(
        "grouped_by", F.desc("avg_monetary"), "segment_name"
    )


def customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's customer count per segment, using the standard model's labels."""
    return dashboard.customers_per_segment(Shop(spark, data_dir).by_cluster)


def revenue_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's revenue per segment, using the standard model's labels."""
    return dashboard.revenue_per_segment(Shop(spark, data_dir).by_cluster)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's mean RFM values per segment, using the standard model's labels."""
    return dashboard.segment_profile(Shop(spark, data_dir).by_cluster)


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each staff lookup request, adding the matching customer's rule-based scores and label."""
    shop = Shop(spark, data_dir)
    return dashboard.resolve_lookups(shop.lookup_requests, shop.by_rule)
