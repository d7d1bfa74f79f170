"""Cohort analysis by first-purchase month. Sales with a null invoice date are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import exact
from tillsight.functions.calendar import elapsed_days, month_start
from tillsight.operators.rfm import with_revenue


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return retention and cumulative revenue per customer for each cohort and month up to the latest sale.

    Sales are pre-aggregated by customer and month, so window sizes depend only on the number of months.
    """
    cohort_window = "PARTITION BY cohort_month ORDER BY months_since"
    activity = (
        with_revenue(sales.filter("invoice_date IS NOT NULL"))
        .groupBy("customer_id", month_start("invoice_date").alias("month"))
        .agg(exact.exact_sum("revenue").alias("revenue"))
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month")
        .groupBy("cohort_month", "month")
        .agg(
            F.expr("count(*) AS customers"), exact.exact_sum("revenue").alias("revenue")
        )
        .selectExpr("*", "int(months_between(month, cohort_month)) AS months_since")
    )
    # Fill gaps: each month with sales generates zero-filled rows for the inactive months that follow it.
    max_offset = "int(months_between(max(month) OVER (), cohort_month))"
    filled_activity = (
        activity.selectExpr(
            "*",
            f"coalesce(lead(months_since) OVER ({cohort_window}) - 1, {max_offset}) - months_since AS silent",
        )
        .selectExpr("*", "explode(sequence(0, silent)) AS later")
        .selectExpr(
            "cohort_month",
            "months_since + later AS months_since",
            "if(later = 0, customers, 0) AS active_customers",
            "if(later = 0, revenue, 0) AS revenue",
        )
        .selectExpr(
            "*", f"first(active_customers) OVER ({cohort_window}) AS cohort_customers"
        )
    )
    return filled_activity.select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        exact.percent("active_customers", "cohort_customers", 1).alias("pct_active"),
        "revenue",
        exact.ratio(
            f"sum(revenue) OVER ({cohort_window})", "cohort_customers", 2
        ).alias("value_per_customer"),
    ).orderBy("cohort_month", "months_since")


def repeat_order_funnel(sales: DataFrame) -> DataFrame:
    """Return second- and third-order conversion per cohort, with the median days since the previous order.

    Duplicate lines do not affect the result. Spark limits each customer to three orders before the window shuffle.
    """
    first_orders = (
        sales.filter("invoice_date IS NOT NULL")
        .groupBy("customer_id", "invoice_no")
        .agg(F.expr("min(invoice_date) AS placed"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY customer_id ORDER BY placed) AS number",
        )
        .filter("number <= 3")
        .groupBy("customer_id")
        .agg(
            *(
                F.expr(f"min(if(number = {number}, placed, NULL)) AS order_{number}")
                for number in (1, 2, 3)
            )
        )
    )
    steps = {"second": 2, "third": 3}
    median_days = {
        name: F.median(elapsed_days(f"order_{n - 1}", f"order_{n}"))
        for name, n in steps.items()
    }
    funnel = first_orders.groupBy(month_start("order_1").alias("cohort_month")).agg(
        F.expr("count(*) AS customers"),
        *(F.expr(f"count(order_{n}) AS reached_{name}") for name, n in steps.items()),
        *(
            exact.percent(f"count(order_{n})", "count(*)", 1).alias(f"pct_{name}")
            for name, n in steps.items()
        ),
        *(
            days.cast("decimal(20,1)").alias(f"median_days_to_{name}")
            for name, days in median_days.items()
        ),
    )
    return funnel.orderBy("cohort_month")
