"""Aggregate sales into per-customer recency, frequency and monetary (RFM) values.

``sales`` is either the clean invoice lines or their :func:`order_totals`. Every step aggregates with
a map-side combine, so even an account with a third of all lines is never sent whole to a single task.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight import schemas
from tillsight.functions import exact
from tillsight.functions.calendar import elapsed_days, period_index, timestamp_literal
from tillsight.sources.scratch import checkpoint


def with_revenue(sales: DataFrame) -> DataFrame:
    """Add ``revenue`` to invoice lines. Order totals already have it and are returned unchanged."""
    return (
        sales
        if "revenue" in sales.columns
        else sales.selectExpr("*", "quantity * unit_price AS revenue")
    )


def order_totals(clean_lines: DataFrame) -> DataFrame:
    """Aggregate lines to order level. The result is several times smaller and supports all but product reports."""
    return (
        with_revenue(clean_lines)
        .groupBy("customer_id", "invoice_no", "invoice_date", "country")
        .agg(
            F.expr("count(*) AS line_count"),
            exact.exact_sum("revenue").alias("revenue"),
        )
    )


def aggregate_customer_orders(sales: DataFrame) -> DataFrame:
    """Return each customer's last purchase date, distinct invoice count and total spend."""
    return (
        with_revenue(sales)
        .groupBy("customer_id")
        .agg(
            F.expr("max(invoice_date) AS last_purchase_date"),
            F.expr("count(DISTINCT invoice_no) AS frequency"),
            exact.exact_sum("revenue").alias("monetary"),
        )
    )


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the latest timestamp in ``column``, or None if it has no non-null values."""
    return df.agg(F.max(column)).first()[0]


def with_recency(customers: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add ``recency_days`` after ``last_purchase_date``.

    Recency is relative to ``as_of``, which defaults to the latest purchase of any customer, never the current time.
    """
    as_of = as_of or get_max_timestamp(customers, "last_purchase_date")
    columns = customers.columns
    position = columns.index("last_purchase_date") + 1
    recency = elapsed_days("last_purchase_date", timestamp_literal(as_of)).alias(
        "recency_days"
    )
    return customers.select(*columns[:position], recency, *columns[position:])


def compute_rfm_values(
    customers: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Derive the four RFM table columns from the output of :func:`aggregate_customer_orders`."""
    return with_recency(customers, as_of).select(*schemas.columns(schemas.RFM))


def rfm_table(sales: DataFrame) -> DataFrame:
    """Compute RFM values per customer. Recency is null for customers with no invoice dates.

    Sales are scanned once, eagerly, and the aggregates are checkpointed, so the result is cheap to reuse.
    """
    return compute_rfm_values(checkpoint(aggregate_customer_orders(sales)))


def filter_dated_customers(rfm: DataFrame) -> DataFrame:
    """Return customers with a non-null recency, which scoring and clustering require."""
    return rfm.filter("recency_days IS NOT NULL")


def filter_undated_customers(rfm: DataFrame) -> DataFrame:
    """Return customers excluded from scoring because none of their lines has an invoice date."""
    return rfm.filter("recency_days IS NULL")


def get_latest_country(sales: DataFrame) -> DataFrame:
    """Return the country on each customer's most recent line.

    A null invoice date counts as the most recent. Ties are broken by country in ascending code point
    order, nulls last.
    """
    country_recency = sales.groupBy("customer_id", "country").agg(
        F.expr("every(invoice_date IS NOT NULL) AS dated"),
        F.expr("TIMESTAMP_NTZ '1970-01-01' - max(invoice_date) AS age"),
    )
    latest_expr = "min(struct(dated, if(dated, age, NULL), country IS NULL, country))"
    return country_recency.groupBy("customer_id").agg(
        F.expr(f"{latest_expr}.country AS country")
    )


def customer_outcomes_as_of(
    sales: DataFrame, cutoff: datetime | None, horizon_days: int
) -> DataFrame:
    """Return the :func:`aggregate_customer_orders` totals as of ``cutoff``, with each customer's later outcomes.

    ``bought_again`` and ``later_revenue`` cover the following ``horizon_days``, end inclusive.
    Undated sales are ignored.
    """
    up_to_cutoff = f"invoice_date <= {timestamp_literal(cutoff)}"
    return (
        with_revenue(sales)
        .filter(f"{up_to_cutoff} + INTERVAL {horizon_days} DAYS")
        .groupBy("customer_id")
        .agg(
            F.expr(
                f"max(if({up_to_cutoff}, invoice_date, NULL)) AS last_purchase_date"
            ),
            F.expr(
                f"count(DISTINCT if({up_to_cutoff}, invoice_no, NULL)) AS frequency"
            ),
            exact.exact_sum(f"if({up_to_cutoff}, revenue, NULL)").alias("monetary"),
            F.expr(f"NOT every({up_to_cutoff}) AS bought_again"),
            exact.exact_sum(f"if({up_to_cutoff}, NULL, revenue)").alias(
                "later_revenue"
            ),
        )
        .filter("frequency > 0")
    )


def purchase_bounds_by_period(sales: DataFrame, period_days: int) -> DataFrame:
    """Return each customer's first and last purchase timestamp per ``period_days`` period with purchases.

    A purchase gap of at least ``period_days`` cannot fit inside one period, so all such gaps are preserved.
    Rows per customer are bounded by the number of periods, which makes per-customer windows safe from skew.
    """
    return (
        sales.filter("invoice_date IS NOT NULL")
        .groupBy(
            "customer_id", period_index("invoice_date", period_days).alias("period")
        )
        .agg(
            F.expr("min(invoice_date) AS first_purchase_date"),
            F.expr("max(invoice_date) AS last_purchase_date"),
        )
        .drop("period")
    )
