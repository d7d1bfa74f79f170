"""Queries for the individual cleaning, RFM aggregation and scoring steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.labels import AT_RISK
from tillsight.operators import cleaning, rfm, scoring
from tillsight.plans import stages
from tillsight.queries.shop import Shop
from tillsight.sources.warehouse import Warehouse


def drop_guest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines that have a customer ID."""
    return cleaning.drop_guest_rows(Shop(spark, data_dir).raw)


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines that have a customer ID, invoice number and stock code."""
    return cleaning.drop_missing_keys(Shop(spark, data_dir).raw)


def drop_returns_and_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines with a positive quantity and price."""
    return cleaning.drop_returns_and_adjustments(Shop(spark, data_dir).raw)


def drop_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines, excluding cancellation invoices."""
    return cleaning.drop_cancellations(Shop(spark, data_dir).raw)


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all parseable raw lines to the clean schema."""
    return cleaning.normalize_types(Shop(spark, data_dir).raw)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all typed lines, including non-purchases."""
    return cleaning.dedup_lines(normalize_types(spark, data_dir))


def clean_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the clean table for the transaction history."""
    warehouse = Warehouse(spark, output)
    stages.build_clean(Shop(spark, data_dir).raw, warehouse)
    return warehouse.clean.read()


def clean_inferred_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the clean table for the transaction history loaded with an inferred schema."""
    warehouse = Warehouse(spark, output)
    stages.build_clean(Shop(spark, data_dir).inferred, warehouse)
    return warehouse.clean.read()


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last purchase date, order count and total spend."""
    return rfm.aggregate_customer_orders(Shop(spark, data_dir).clean)


def rfm_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the recency, frequency and monetary value (RFM) table."""
    warehouse = Warehouse(spark, output)
    stages.build_rfm(Shop(spark, data_dir).clean, warehouse)
    return warehouse.rfm.read()


def latest_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country of each customer's most recent purchase."""
    return Shop(spark, data_dir).countries


def rfm_quantile_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute exact quintile scores, quarantining customers with no purchase date."""
    shop = Shop(spark, data_dir)
    stages.quarantine_undated_customers(shop.rfm, Warehouse(spark, output))
    return shop.scores


def rfm_ntile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all customers using equal-sized ntile buckets."""
    return scoring.rfm_ntile_scores(Shop(spark, data_dir).rfm)


def rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ntile scores, their total and the rule-based label, ordered by total descending."""
    return scoring.rule_segments(Shop(spark, data_dir).rfm)


def country_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label customers within each country."""
    shop = Shop(spark, data_dir)
    return scoring.country_rfm_scores(shop.rfm, shop.countries)


def approx_quintile_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score customers by approximate quintile thresholds, saving the thresholds for scoring new customers."""
    customers = Shop(spark, data_dir).rfm
    thresholds = (
        Warehouse(spark, output)
        .model("score_thresholds")
        .replace(scoring.approx_thresholds(customers))
    )
    return scoring.score_by_thresholds(customers, thresholds.read())


def spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a spend decile."""
    return scoring.with_spend_decile(Shop(spark, data_dir).rfm)


def frequency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to an order-count bucket."""
    return scoring.with_frequency_bucket(Shop(spark, data_dir).rfm)


def filter_segments(
    spark: SparkSession, data_dir: str, segments: Sequence[str] = (AT_RISK,)
) -> DataFrame:
    """Return customers with the given rule-based labels."""
    return scoring.filter_segments(Shop(spark, data_dir).by_rule, segments)
