"""Business report queries over historical transactions. Segment reports use rule-based labels unless noted."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cleaning, rfm, scoring
from tillsight.queries.shop import Shop
from tillsight.reports import concentration, sales, segments
from tillsight.sources.scratch import checkpoint_to_parquet
from tillsight.sources.warehouse import Warehouse


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue share of each customer spend decile."""
    return concentration.revenue_concentration(Shop(spark, data_dir).rfm)


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend and compute the cumulative revenue share."""
    return concentration.customer_spend_ranking(Shop(spark, data_dir).rfm)


def top_fraction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue share of the top 10% of customers, with exact totals."""
    return concentration.top_fraction_share(Shop(spark, data_dir).rfm)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: customer count, total revenue and top 10% revenue share."""
    return concentration.headline_kpis(Shop(spark, data_dir).rfm)


def approx_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue share of the top 10%, 20% and 30% of customers."""
    return concentration.approx_revenue_concentration(Shop(spark, data_dir).rfm)


def frequency_bucket_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and revenue shares per order frequency bucket."""
    return concentration.frequency_bucket_shares(Shop(spark, data_dir).rfm)


def typical_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean and median spend per order frequency bucket."""
    return concentration.typical_customer_value(Shop(spark, data_dir).rfm)


def segment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, revenue share and average RFM metrics per segment."""
    return segments.segment_breakdown(Shop(spark, data_dir).by_rule)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, average RFM metrics and exact revenue per segment."""
    return segments.segment_summary(Shop(spark, data_dir).by_rule)


def segment_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's share of revenue with its share of customers."""
    return segments.segment_contribution(Shop(spark, data_dir).by_rule)


def compare_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the Champions and Lost / Churned segments."""
    return segments.compare_segments(Shop(spark, data_dir).by_rule)


def recency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact recency quartiles per segment."""
    return segments.recency_percentiles(Shop(spark, data_dir).by_rule)


def approx_segment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate recency, frequency and monetary percentiles per segment."""
    return segments.approx_segment_percentiles(Shop(spark, data_dir).by_rule)


def top_customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by spend per segment, including ties."""
    return segments.top_customers_per_segment(Shop(spark, data_dir).by_rule)


def rf_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and mean spend by recency and frequency quintile score."""
    return segments.rf_score_matrix(Shop(spark, data_dir).scores)


def country_segment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down segments by each customer's latest country."""
    shop = Shop(spark, data_dir)
    return segments.country_segment_breakdown(
        shop.by_rule, cleaning.purchase_lines(shop.raw)
    )


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales history grouped by each customer's current segment."""
    orders = Shop(spark, data_dir).orders
    return segments.segment_monthly_revenue(
        scoring.label_by_rules(rfm.rfm_table(orders)), orders
    )


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue per segment, including ties."""
    transactions = checkpoint_to_parquet(Shop(spark, data_dir).clean)
    return segments.segment_top_products(
        scoring.label_by_rules(rfm.rfm_table(transactions)), transactions
    )


def segment_returns_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's revenue before and after refunds."""
    shop = Shop(spark, data_dir)
    return segments.segment_returns_exposure(
        shop.by_rule, cleaning.return_lines(shop.raw)
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers, orders and revenue per month."""
    return sales.monthly_revenue(Shop(spark, data_dir).clean)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by revenue."""
    return sales.top_countries(Shop(spark, data_dir).clean)


def country_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's share of monthly revenue."""
    return sales.country_monthly_share(Shop(spark, data_dir).clean)


def approx_active_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist activity sketches and use them to estimate distinct customers and orders by month and country."""
    sketch_table = Warehouse(spark, output).report("activity_sketches")
    sketch_table.replace(
        sales.activity_sketches(rfm.order_totals(Shop(spark, data_dir).clean))
    )
    return sales.approx_active_customers(sketch_table.read())
