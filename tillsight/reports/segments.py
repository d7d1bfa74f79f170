"""Segment behaviour and revenue reports.

``scored`` is any customer table with RFM values and a rule-based or cluster-based ``segment_label``.
Label cardinality is low, so windows over rows aggregated by label stay small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import exact, labels
from tillsight.operators import ranking, scoring
from tillsight.operators.relational import salted_join_customers
from tillsight.operators.rfm import get_latest_country, with_revenue
from tillsight.reports.sales import sales_activity, with_month
from tillsight.schemas import MONEY
from tillsight.sources.scratch import checkpoint

NO_PURCHASE = "No purchase"


def segment_breakdown(scored: DataFrame) -> DataFrame:
    """Return size, revenue share and RFM means per segment, ordered by revenue descending."""
    return (
        scored.groupBy("segment_label")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("sum(monetary) AS spend"),
            exact.mean("recency_days", 0).cast("int").alias("avg_recency_days"),
            exact.mean("frequency", 1, 20).alias("avg_orders"),
            exact.mean("monetary", 0).alias("avg_spend"),
        )
        .select(
            "segment_label",
            "customers",
            exact.share_of_total("customers", 1).alias("pct_of_customers"),
            exact.round_to_integer("spend").alias("total_revenue"),
            exact.share_of_total("spend", 1).alias("pct_of_revenue"),
            "avg_recency_days",
            "avg_orders",
            "avg_spend",
        )
        .orderBy(F.desc("total_revenue"), "segment_label")
    )


def segment_summary(scored: DataFrame) -> DataFrame:
    """Return size, RFM means and exact revenue per segment, ordered by revenue descending."""
    return (
        scored.groupBy("segment_label")
        .agg(
            F.expr("count(*) AS customer_count"),
            exact.mean("recency_days", 1, 20).alias("avg_recency_days"),
            exact.mean("frequency", 1, 20).alias("avg_frequency"),
            exact.mean("monetary", 2).alias("avg_monetary"),
            exact.exact_sum("monetary").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), "segment_label")
    )


def compare_segments(
    scored: DataFrame, segments: Sequence[str] = (labels.CHAMPIONS, labels.LOST)
) -> DataFrame:
    """Return customer counts and RFM means for the selected segments."""
    return segment_summary(scoring.filter_segments(scored, segments)).selectExpr(
        "segment_label",
        "customer_count AS customers",
        "avg_recency_days AS avg_recency",
        "avg_frequency",
        "avg_monetary",
    )


def _aggregate_count_and_revenue(customers: DataFrame, *group_cols: str) -> DataFrame:
    return customers.groupBy(*group_cols).agg(
        F.expr("count(*) AS customer_count"),
        exact.exact_sum("monetary").alias("segment_revenue"),
    )


def segment_contribution(scored: DataFrame) -> DataFrame:
    """Return each segment's share of revenue and share of customers."""
    shares = {
        "pct_of_total_revenue": exact.share_of_total("segment_revenue", 2),
        "pct_of_customers": exact.share_of_total("customer_count", 2),
    }
    by_label = _aggregate_count_and_revenue(scored, "segment_label")
    return by_label.withColumns(shares).orderBy(
        F.desc("segment_revenue"), "segment_label"
    )


def country_segment_breakdown(scored: DataFrame, sales: DataFrame) -> DataFrame:
    """Break down segments by country, attributing all of a customer's spend to their latest country."""
    with_country = scored.join(get_latest_country(sales), "customer_id")
    return _aggregate_count_and_revenue(
        with_country, "country", "segment_label"
    ).orderBy(F.asc_nulls_last("country"), F.desc("segment_revenue"), "segment_label")


def recency_percentiles(scored: DataFrame) -> DataFrame:
    """Return the exact minimum, quartiles and maximum of ``recency_days`` per segment.

    ``percentile`` keeps one counter per distinct value, so memory use is bounded by the date range.
    """
    return (
        scored.groupBy("segment_label")
        .agg(F.expr("percentile(recency_days, array(0, 0.25, 0.5, 0.75, 1)) AS days"))
        .selectExpr(
            "segment_label",
            *(
                f"int(round(days[{index}])) AS {name}_days"
                for index, name in enumerate(("min", "p25", "median", "p75", "max"))
            ),
        )
        .orderBy(F.asc_nulls_last("median_days"), "segment_label")
    )


def approx_segment_percentiles(
    scored: DataFrame,
    pcts: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate RFM percentiles per segment in one pass, with a relative rank error of at most ``1 / accuracy``."""
    fractions = ", ".join(str(pct / 100) for pct in pcts)
    return (
        scoring.unpivot_measures(scored, "segment_label")
        .filter("value IS NOT NULL")
        .groupBy("segment_label", "measure")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr(
                f"percentile_approx(value, array({fractions}), {accuracy}) AS estimates"
            ),
        )
        .selectExpr(
            "*", f"posexplode(array({', '.join(map(str, pcts))})) AS (slot, pct)"
        )
        .selectExpr(
            "segment_label",
            "measure",
            "pct",
            "customers",
            "estimates[slot] AS estimate",
        )
        .orderBy("segment_label", "measure", "pct")
    )


def top_customers_per_segment(scored: DataFrame, count: int = 10) -> DataFrame:
    """Return the top spenders per segment. Ties share a rank, so a segment can have more than ``count`` rows."""
    customers = scored.select(
        "customer_id", "segment_label", "monetary", "frequency", "recency_days"
    )
    return (
        ranking.top_n_with_ties(customers, ["segment_label"], "monetary", count)
        .withColumnRenamed("rank", "rank_in_segment")
        .orderBy("segment_label", "rank_in_segment", "customer_id")
    )


def rf_score_matrix(scored: DataFrame) -> DataFrame:
    """Return customer count and mean spend for each observed pair of recency and frequency scores."""
    return (
        scored.groupBy("r_score", "f_score")
        .agg(
            F.expr("count(*) AS customer_count"),
            exact.mean("monetary", 2).alias("avg_monetary"),
        )
        .orderBy(F.desc("r_score"), F.desc("f_score"))
    )


def segment_monthly_revenue(scored: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate stored order totals by month and each customer's current segment."""
    customer_labels = scored.select("customer_id", "segment_label")
    labelled = salted_join_customers(
        with_month(orders), customer_labels, spread_by=["invoice_no", "invoice_date"]
    )
    return (
        sales_activity(labelled, "month", "segment_label")
        .withColumn("pct_of_month", exact.share_of_total("revenue", 1, within="month"))
        .orderBy(F.asc_nulls_last("month"), "segment_label")
    )


def segment_top_products(
    scored: DataFrame, clean: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top products by revenue per segment.

    Lines are pre-aggregated to one row per customer and product to limit skew in the join.
    """
    customer_products = (
        with_revenue(clean)
        .groupBy("customer_id", "stock_code")
        .agg(F.expr("sum(revenue) AS revenue"), F.expr("sum(quantity) AS units"))
    )
    segment_products = (
        customer_products.join(
            scored.select("customer_id", "segment_label"), "customer_id"
        )
        .groupBy("segment_label", "stock_code")
        .agg(
            exact.exact_sum("revenue").alias("revenue"),
            F.expr("sum(units) AS units"),
            F.expr("count(*) AS buyers"),
        )
    )
    return (
        ranking.top_n_with_ties(
            checkpoint(segment_products), ["segment_label"], "revenue", count
        )
        .withColumnRenamed("rank", "rank_in_segment")
        .orderBy("segment_label", "rank_in_segment", "stock_code")
    )


def segment_returns_exposure(scored: DataFrame, returns: DataFrame) -> DataFrame:
    """Return gross revenue, refunds and net revenue per segment.

    Cleaning drops returns without netting them against sales, which overstates segment revenue.
    """
    refunds = (
        with_revenue(returns)
        .groupBy("customer_id")
        .agg(F.expr("-sum(revenue) AS refund"))
    )
    return (
        scored.join(refunds, "customer_id", "full")
        .groupBy(F.expr(f"coalesce(segment_label, '{NO_PURCHASE}') AS segment_label"))
        .agg(
            exact.exact_sum("monetary").alias("gross_revenue"),
            exact.exact_sum("refund").alias("refunds"),
            F.expr("count(refund) AS customers_with_returns"),
        )
        .selectExpr(
            "segment_label",
            "gross_revenue",
            "refunds",
            f"CAST(gross_revenue - refunds AS {MONEY}) AS net_revenue",
            "customers_with_returns",
        )
    )
