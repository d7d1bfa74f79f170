"""Sales reports by month and country. ``sales`` holds either cleaned invoice lines or their order totals.

Null and empty-string countries are separate groups, and undated sales are grouped under a null month.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import exact
from tillsight.functions.calendar import month_start
from tillsight.operators.relational import join_group_summary
from tillsight.operators.rfm import with_revenue
from tillsight.sources.scratch import checkpoint

# A HyperLogLog (HLL) sketch of 2 ** 14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14


def with_month(sales: DataFrame) -> DataFrame:
    """Add ``revenue`` and ``month`` columns."""
    return with_revenue(sales).withColumn("month", month_start("invoice_date"))


def sales_activity(invoices: DataFrame, *group_cols: str) -> DataFrame:
    """Return distinct customer count, distinct invoice count and revenue per group."""
    return invoices.groupBy(*group_cols).agg(
        F.expr("count(DISTINCT customer_id) AS active_customers"),
        F.expr("count(DISTINCT invoice_no) AS orders"),
        exact.exact_sum("revenue").alias("revenue"),
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return active customers, orders and revenue for each calendar month that has sales."""
    # Two distinct counts expand the input threefold, so pre-aggregate lines to invoices.
    invoices = (
        with_month(sales)
        .groupBy("month", "customer_id", "invoice_no")
        .agg(F.expr("sum(revenue) AS revenue"))
    )
    return sales_activity(invoices, "month").orderBy(F.asc_nulls_last("month"))


def top_countries(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top countries by revenue. Shares are relative to all countries, including those not returned."""
    country_totals = checkpoint(
        with_revenue(sales)
        .groupBy("country")
        .agg(
            F.expr("count(DISTINCT customer_id) AS customers"),
            F.expr("sum(revenue) AS sold"),
        )
    )
    return (
        join_group_summary(
            country_totals, country_totals.selectExpr("sum(sold) AS sold_anywhere")
        )
        .select(
            "country",
            "customers",
            exact.round_to_integer("sold").alias("revenue"),
            exact.percent("sold", "sold_anywhere", 1).alias("pct_of_revenue"),
        )
        .orderBy(F.desc("revenue"), F.asc_nulls_last("country"))
        .limit(count)
    )


def country_monthly_share(sales: DataFrame) -> DataFrame:
    """Return each country's monthly revenue and its share of the monthly and all-time totals."""
    totals = checkpoint(
        with_month(sales)
        .groupBy("month", "country")
        .agg(exact.exact_sum("revenue").alias("revenue"))
    )
    monthly_totals = totals.groupBy("month").agg(F.expr("sum(revenue) AS in_month"))
    return (
        join_group_summary(
            totals,
            monthly_totals.selectExpr("*", "sum(in_month) OVER () AS in_all"),
            ["month"],
        )
        .select(
            *totals.columns,
            exact.percent("revenue", "in_month", 2).alias("pct_of_month"),
            exact.percent("revenue", "in_all", 2).alias("pct_of_total"),
        )
        .orderBy(F.asc_nulls_last("month"), F.desc("revenue"), "country")
    )


def activity_sketches(sales: DataFrame) -> DataFrame:
    """Return bounded-size, mergeable HLL sketches and exact revenue per month and country."""
    return (
        with_month(sales)
        .groupBy("month", "country")
        .agg(
            F.expr(f"hll_sketch_agg(customer_id, {SKETCH_BITS}) AS customer_sketch"),
            # HLL sketches ignore empty strings, which are valid invoice numbers, so hash the values first.
            F.expr(
                f"hll_sketch_agg(xxhash64(invoice_no), {SKETCH_BITS}) AS order_sketch"
            ),
            exact.exact_sum("revenue").alias("revenue"),
        )
    )


def approx_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders at four grains, using only the output of :func:`activity_sketches`."""
    return (
        sketches.cube("month", "country")
        .agg(
            F.expr(
                "array('month_country', 'month', 'country', 'all')[int(grouping_id())] AS grain"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(customer_sketch)) AS customers"),
            F.expr("hll_sketch_estimate(hll_union_agg(order_sketch)) AS orders"),
            exact.exact_sum("revenue").alias("revenue"),
        )
        .select("grain", "month", "country", "customers", "orders", "revenue")
    )
