"""Data quality checks for the transaction history and its segmentation."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cleaning, rfm
from tillsight.queries.shop import Shop
from tillsight.reports import quality


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage."""
    return quality.stage_row_counts(Shop(spark, data_dir).raw)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines by cleaning outcome: kept, or the rule that dropped them."""
    return quality.cleaning_audit(Shop(spark, data_dir).raw)


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines have conflicting customers, dates or countries."""
    return quality.invoice_conflicts(Shop(spark, data_dir).clean)


def label_threshold_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standard model's segment labels across recency thresholds."""
    shop = Shop(spark, data_dir)
    return quality.label_threshold_review(shop.standard_model.assign(shop.scores))


def rule_vs_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule-based labels with the standard model's cluster labels."""
    shop = Shop(spark, data_dir)
    return quality.rule_vs_cluster_labels(shop.by_rule, shop.by_cluster)


def rfm_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure RFM distribution drift against the historical quintiles after adding the feed."""
    shop = Shop(spark, data_dir)
    raw_with_feed = shop.raw.unionByName(shop.feed.select(shop.raw.columns))
    return quality.rfm_drift(
        shop.rfm, rfm.rfm_table(cleaning.clean_transactions(raw_with_feed))
    )
