"""Retention reports: at-risk customers, win-back value and re-engagement timing."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import exact
from tillsight.functions.calendar import elapsed_days, timestamp_literal
from tillsight.functions.labels import AT_RISK
from tillsight.operators import rfm
from tillsight.operators.relational import join_group_summary
from tillsight.operators.scoring import filter_segments, label_by_rules
from tillsight.reports.segments import recency_percentiles
from tillsight.sources.scratch import checkpoint

# Planning assumptions: the percentages of lapsed revenue that a campaign might win back.
WINBACK_PCTS = (15, 20)
CALL_LIST_SIZE = 50
CANDIDATE_TRIGGER_DAYS = (30, 60, 90, 180, 365)


def winback_value(
    scored: DataFrame, label: str = AT_RISK, pcts: Sequence[int] = WINBACK_PCTS
) -> DataFrame:
    """Return one row with a segment's revenue and projected recovery per win-back rate, or zeros if it is empty."""
    totals = scored.withColumn("member", F.col("segment_label") == label).agg(
        F.expr("count_if(member) AS at_risk_customers"),
        exact.exact_sum("if(member, monetary, NULL)").alias("held"),
        F.expr("sum(monetary) AS revenue"),
    )
    return totals.select(
        "at_risk_customers",
        exact.round_to_integer("held").alias("historical_revenue"),
        F.coalesce(exact.percent("held", "revenue", 1), F.expr("0.0")).alias(
            "pct_of_total_revenue"
        ),
        *(
            exact.ratio(f"held * {pct}", "100", 0).alias(f"recovery_at_{pct}pct")
            for pct in pcts
        ),
    )


def _top_spenders(customers: DataFrame, count: int) -> DataFrame:
    return customers.orderBy(F.desc("monetary"), "customer_id").limit(count)


def winback_list(
    scored: DataFrame, label: str = AT_RISK, count: int = CALL_LIST_SIZE
) -> DataFrame:
    """Return a segment's top customers to contact, ordered by lifetime spend descending."""
    return _top_spenders(filter_segments(scored, label), count).select(
        "customer_id",
        "recency_days",
        "frequency",
        exact.round_to_integer("monetary").alias("lifetime_spend"),
    )


def high_value_at_risk(
    scored: DataFrame, label: str = AT_RISK, count: int = CALL_LIST_SIZE
) -> DataFrame:
    """Return a segment's top spenders whose spend is strictly above the mean of all customers."""
    totals = scored.selectExpr(
        "count(monetary) AS spenders", "sum(monetary) AS revenue"
    )
    above_mean = join_group_summary(filter_segments(scored, label), totals).filter(
        "monetary * spenders > revenue"
    )
    return _top_spenders(above_mean, count).select(
        "customer_id", "recency_days", "frequency", "monetary", "segment_label"
    )


def reengagement_alerts(scored: DataFrame, label: str = AT_RISK) -> DataFrame:
    """Flag customers of any label whose recency reaches the given segment's median (due) or upper quartile (urgent)."""
    thresholds = recency_percentiles(filter_segments(scored, label)).select(
        "median_days", "p75_days"
    )
    return (
        join_group_summary(scored, thresholds)
        .filter("recency_days >= median_days")
        .selectExpr(
            "customer_id",
            "segment_label",
            "recency_days",
            "monetary",
            "if(recency_days >= p75_days, 'urgent', 'due') AS alert_level",
            "recency_days - median_days AS days_overdue",
        )
    )


def inactivity_return_rates(
    sales: DataFrame, trigger_days: Sequence[int] = CANDIDATE_TRIGGER_DAYS
) -> DataFrame:
    """For each threshold, return the share of inactivity gaps of at least that many days that ended in a purchase."""
    purchase_bounds = checkpoint(
        rfm.purchase_bounds_by_period(sales, min(trigger_days))
    )
    end_ts = timestamp_literal(
        rfm.get_max_timestamp(purchase_bounds, "last_purchase_date")
    )
    gaps = purchase_bounds.selectExpr(
        "*",
        "lead(first_purchase_date) OVER (PARTITION BY customer_id ORDER BY last_purchase_date) AS returned_at",
    ).withColumn(
        "days", elapsed_days("last_purchase_date", f"coalesce(returned_at, {end_ts})")
    )
    per_customer = gaps.groupBy("customer_id").agg(
        *(
            F.expr(f"count_if(days >= {days}) AS silences_{days}")
            for days in trigger_days
        ),
        *(
            F.expr(
                f"count_if(days >= {days} AND returned_at IS NOT NULL) AS ended_{days}"
            )
            for days in trigger_days
        ),
    )
    structs_sql = ", ".join(
        f"""struct({days} AS trigger_days, coalesce(sum(silences_{days}), 0) AS silences,
            count_if(silences_{days} > 0) AS customers, coalesce(sum(ended_{days}), 0) AS ended)"""
        for days in trigger_days
    )
    return (
        per_customer.selectExpr(f"array({structs_sql}) AS triggers")
        .selectExpr("inline(triggers)")
        .withColumn("pct_ended", exact.percent("ended", "silences", 1))
    )


def segment_backtest(sales: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Label customers as of ``horizon_days`` before the latest sale, and summarise later purchases by segment."""
    latest_ts = rfm.get_max_timestamp(sales, "invoice_date")
    cutoff = latest_ts and latest_ts - timedelta(days=horizon_days)
    customers = rfm.with_recency(
        checkpoint(rfm.customer_outcomes_as_of(sales, cutoff, horizon_days))
    )
    return (
        label_by_rules(customers)
        .groupBy("segment_label")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count_if(bought_again) AS buyers"),
            exact.percent("count_if(bought_again)", "count(*)", 1).alias("pct_buyers"),
            exact.exact_sum("later_revenue").alias("later_revenue"),
            exact.mean("later_revenue", 2).alias("revenue_per_customer"),
        )
    )
