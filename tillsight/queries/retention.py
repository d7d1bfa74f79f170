"""Customer retention and win-back queries: contact lists, alerts, A/B tests and predictions."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.models import baskets, outlook, uplift
from tillsight.operators import cleaning, rfm, scoring, segmentation
from tillsight.plans.publishing import publish_prediction
from tillsight.queries.shop import Shop
from tillsight.reports import cohorts, retention, trials
from tillsight.sources.scratch import checkpoint_to_parquet
from tillsight.sources.warehouse import Warehouse


def winback_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical revenue of At Risk customers and the value of recovering part of it."""
    return retention.winback_value(Shop(spark, data_dir).by_rule)


def winback_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-priority At Risk customers to contact."""
    return retention.winback_list(Shop(spark, data_dir).by_rule)


def high_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 At Risk customers by spend among those with above-average spend."""
    return retention.high_value_at_risk(Shop(spark, data_dir).by_rule)


def reengagement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers inactive for at least the median recency of the At Risk segment."""
    return retention.reengagement_alerts(Shop(spark, data_dir).by_rule)


def inactivity_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer reactivation rates for five inactivity thresholds."""
    return retention.inactivity_return_rates(
        cleaning.purchase_lines(Shop(spark, data_dir).raw)
    )


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers as of 90 days before the latest sale and summarise their subsequent purchases."""
    return retention.segment_backtest(Shop(spark, data_dir).orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and cumulative revenue per customer for each acquisition cohort."""
    return cohorts.cohort_retention(Shop(spark, data_dir).clean)


def repeat_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return second- and third-order conversion and median days between orders for each monthly cohort."""
    return cohorts.repeat_order_funnel(
        cleaning.purchase_lines(Shop(spark, data_dir).raw)
    )


def cross_sell_offers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist association rules and recommend up to five products to each recent, low-frequency customer."""
    transactions = checkpoint_to_parquet(Shop(spark, data_dir).clean)
    rules = (
        Warehouse(spark, output)
        .model("basket_rules")
        .replace(baskets.association_rules(transactions))
        .read()
    )
    customers = rfm.rfm_table(transactions)
    clustered = segmentation.SegmentModel.from_profiles(customers).assign(customers)
    return baskets.recommend_items(
        transactions,
        clustered.filter(f"segment = {segmentation.NEW_CUSTOMER_SEGMENT}"),
        rules,
    )


def winback_test_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split At Risk customers into offer and control groups and persist the assignments."""
    assignments = trials.split_into_arms(Shop(spark, data_dir).by_rule)
    return Warehouse(spark, output).report("winback_arms").replace(assignments).read()


def _build_trial_outcomes(shop: Shop) -> DataFrame:
    return trials.trial_outcomes(shop.contacts, cleaning.purchase_lines(shop.feed))


def winback_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed reactivation rates and lift for each win-back trial."""
    return trials.trial_results(_build_trial_outcomes(Shop(spark, data_dir)))


def winback_uplift_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank customers who are lapsed at the end of the feed by predicted reactivation uplift from an offer."""
    shop = Shop(spark, data_dir)
    orders = checkpoint_to_parquet(
        rfm.order_totals(cleaning.clean_transactions(shop.raw_with_feed))
    )
    participants = uplift.rfm_at_assignment(_build_trial_outcomes(shop), orders)
    prediction = uplift.uplift_call_list(
        participants, scoring.label_by_rules(rfm.rfm_table(orders))
    )
    return publish_prediction("uplift", prediction, Warehouse(spark, output))


def churn_probability(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each customer's churn probability as of 90 days before the latest sale, with the actual outcome."""
    prediction = outlook.churn_probability(Shop(spark, data_dir).orders)
    return publish_prediction("churn", prediction, Warehouse(spark, output))


def customer_value_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each customer's spend in the last 90 days from earlier data and return it with the actual spend."""
    prediction = outlook.forecast_spend(Shop(spark, data_dir).orders)
    return publish_prediction("spend", prediction, Warehouse(spark, output))
