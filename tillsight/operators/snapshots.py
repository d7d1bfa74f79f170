"""Month-end customer snapshots and segment label history.

Windows are partitioned by customer or invoice and run on monthly aggregates, so partition size is
bounded by the number of months regardless of purchase volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight import schemas
from tillsight.functions import exact
from tillsight.functions.calendar import elapsed_days, month_start
from tillsight.operators.relational import join_group_summary
from tillsight.operators.rfm import with_revenue
from tillsight.operators.scoring import label_by_rules
from tillsight.session import default_partition_count
from tillsight.sources.scratch import checkpoint

NEW_CUSTOMER = "New"

_CUSTOMER_WINDOW = "OVER (PARTITION BY customer_id ORDER BY month)"


def _running_totals(sales: DataFrame) -> DataFrame:
    """Compute cumulative totals per customer and purchase month, along with the next purchase month."""
    invoices = (
        with_revenue(sales)
        .filter("invoice_date IS NOT NULL")
        .groupBy(
            "customer_id", "invoice_no", month_start("invoice_date").alias("month")
        )
        .agg(
            F.expr("max(invoice_date) AS invoice_date"),
            F.expr("sum(revenue) AS revenue"),
        )
        .selectExpr(
            "*",
            "month = min(month) OVER (PARTITION BY customer_id, invoice_no) AS is_new",
        )
    )
    return (
        invoices.groupBy("customer_id", "month")
        .agg(
            F.expr("max(invoice_date) AS last_purchase_date"),
            F.expr("count_if(is_new) AS orders"),
            F.expr("sum(revenue) AS revenue"),
        )
        # These rows are exploded downstream, so pin the partition count to prevent AQE from coalescing.
        .repartition(default_partition_count(sales.sparkSession), "customer_id")
        .selectExpr(
            "customer_id",
            "month AS bought_in",
            f"lead(month) {_CUSTOMER_WINDOW} AS next_bought_in",
            "last_purchase_date",
            f"sum(orders) {_CUSTOMER_WINDOW} AS frequency",
            f"CAST(sum(revenue) {_CUSTOMER_WINDOW} AS {schemas.MONEY}) AS monetary",
        )
    )


def compute_monthly_rfm(sales: DataFrame) -> DataFrame:
    """Compute RFM values for each month with sales, covering every customer seen up to that month.

    Sales are scanned once. Each customer's totals are forward-filled until their next purchase,
    and recency is relative to each month's latest sale. Undated sales are ignored.
    """
    totals = checkpoint(_running_totals(sales))
    calendar = (
        totals.groupBy(F.expr("bought_in AS month"))
        .agg(F.expr("max(last_purchase_date) AS anchor"))
        .selectExpr("sort_array(collect_list(struct(month, anchor))) AS calendar")
    )
    start = "int(array_position(calendar.month, bought_in))"
    end = "int(coalesce(array_position(calendar.month, next_bought_in), size(calendar) + 1))"
    return (
        join_group_summary(totals, calendar)
        .selectExpr("*", f"inline(slice(calendar, {start}, {end} - {start}))")
        .withColumn("recency_days", elapsed_days("last_purchase_date", "anchor"))
        .select("month", *schemas.columns(schemas.RFM))
    )


def build_monthly_snapshots(sales: DataFrame) -> DataFrame:
    """Return :func:`compute_monthly_rfm` with point-in-time scores and rule-based labels for each month."""
    return label_by_rules(compute_monthly_rfm(sales), ["month"])


def segment_migration(snapshots: DataFrame) -> DataFrame:
    """Aggregate customer count and spend by month, previous label and current label."""
    return (
        snapshots.selectExpr(
            "month",
            f"lag(segment_label, 1, '{NEW_CUSTOMER}') {_CUSTOMER_WINDOW} AS from_label",
            "segment_label AS to_label",
            "monetary",
        )
        .groupBy("month", "from_label", "to_label")
        .agg(
            F.expr("count(*) AS customers"),
            exact.exact_sum("monetary").alias("revenue"),
        )
        .withColumn(
            "pct_of_from",
            exact.share_of_total("customers", 1, within="month, from_label"),
        )
        .orderBy("month", "from_label", "to_label")
    )


def build_label_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer and run of consecutive months with the same label."""
    return (
        snapshots.selectExpr("*", f"lag(segment_label) {_CUSTOMER_WINDOW} AS earlier")
        .filter("earlier IS DISTINCT FROM segment_label")
        .selectExpr(
            "customer_id",
            "month AS valid_from",
            f"lead(month) {_CUSTOMER_WINDOW} AS valid_to",
            "segment_label",
        )
        .selectExpr("*", "valid_to IS NULL AS is_current")
    )


def compute_history_changes(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the SCD Type 2 rows to expire and insert for the latest snapshot; empty if it is already merged."""
    current = history.filter("is_current").selectExpr(
        "customer_id", "valid_from AS since", "segment_label AS held"
    )
    return (
        snapshot.join(current, "customer_id", "left")
        .filter("since IS NULL OR (since < month AND held != segment_label)")
        .selectExpr(
            "customer_id",
            "stack(2, since, month, held, month, NULL, segment_label) AS (valid_from, valid_to, segment_label)",
        )
        .filter("valid_from IS NOT NULL")
        .selectExpr("*", "valid_to IS NULL AS is_current")
    )
