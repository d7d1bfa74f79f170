"""Revenue concentration reports. ``customers`` is the customer RFM table or any scored version of it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import exact, labels
from tillsight.operators import ranking, scoring
from tillsight.operators.relational import join_group_summary
from tillsight.schemas import MONEY

_SPEND_SORT_KEYS = ["descending_spend", "customer_id"]


def _select_spend_columns(customers: DataFrame) -> DataFrame:
    return customers.selectExpr(
        "customer_id", "monetary", "-monetary AS descending_spend"
    )


def revenue_concentration(customers: DataFrame, groups: int = 10) -> DataFrame:
    """Return revenue and revenue share per customer spend decile, highest spend first."""
    cumulative_pct = exact.percent(
        "sum(spend) OVER (ORDER BY decile)", "sum(spend) OVER ()", 1
    )
    return (
        scoring.with_spend_decile(customers, groups)
        .groupBy("decile")
        .agg(F.expr("count(*) AS customers"), F.expr("sum(monetary) AS spend"))
        .select(
            "decile",
            "customers",
            exact.round_to_integer("spend").alias("revenue"),
            exact.share_of_total("spend", 1).alias("pct_of_revenue"),
            cumulative_pct.alias("cumulative_pct_of_revenue"),
        )
        .orderBy("decile")
    )


def customer_spend_ranking(customers: DataFrame, groups: int = 10) -> DataFrame:
    """Return the full concentration curve: each customer's spend rank, decile and cumulative revenue share."""
    boundary_flags = (
        f"int(rank > {ranking.equal_group_end(group, groups)})"
        for group in range(1, groups)
    )
    return ranking.with_ordinal_rank(
        _select_spend_columns(customers), _SPEND_SORT_KEYS, running="monetary"
    ).select(
        "customer_id",
        "monetary",
        F.expr("rank AS spend_rank"),
        F.expr(" + ".join(["1", *boundary_flags]) + " AS decile"),
        F.expr(f"CAST(running_total AS {MONEY}) AS cumulative_revenue"),
        exact.percent("running_total", "grand_total", 2).alias("cumulative_pct"),
    )


def top_fraction_share(customers: DataFrame, fraction: float = 0.10) -> DataFrame:
    """Return one row with the customer count, total revenue and revenue share of the top ``fraction`` by spend.

    The number of top customers is rounded down, with a minimum of one. The percentage uses half-even rounding.
    """
    cutoff = ranking.select_rows_at_ranks(
        _select_spend_columns(customers),
        _SPEND_SORT_KEYS,
        [f"greatest(1, floor(n * {fraction}BD))"],
    )
    sort_key = f"struct({', '.join(_SPEND_SORT_KEYS)})"
    share = exact.percent(
        f"sum(if({sort_key} <= edge, monetary, 0))", "sum(monetary)", 1, half_even=True
    )
    return join_group_summary(
        _select_spend_columns(customers), cutoff.selectExpr(f"{sort_key} AS edge")
    ).agg(
        F.expr("count(*) AS total_customers"),
        exact.exact_sum("monetary").alias("total_revenue"),
        F.coalesce(share, F.expr("0.0")).alias("top_share"),
    )


def headline_kpis(customers: DataFrame) -> DataFrame:
    """Return the dashboard KPIs: customer count, total revenue and top 10% revenue share."""
    return top_fraction_share(customers).select(
        "total_customers",
        exact.round_to_integer("total_revenue", half_even=True).alias("total_revenue"),
        F.expr("top_share AS top_10pct_share"),
    )


def approx_revenue_concentration(
    customers: DataFrame, top_pcts: Sequence[int] = (10, 20, 30), accuracy: int = 10_000
) -> DataFrame:
    """Estimate the revenue share of each top percentage of customers, using two scans and no ranking.

    Includes all customers above an approximate spend threshold, plus ties at the threshold up to the target
    count. The result is the exact share for a customer count within ``n / accuracy + 1`` of that target.
    """
    quantiles = ", ".join(str((100 - pct) / 100) for pct in top_pcts)
    thresholds = customers.selectExpr(
        f"percentile_approx(double(monetary), array({quantiles}), {accuracy}) AS edges"
    )
    return (
        join_group_summary(customers.select("monetary"), thresholds)
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, top_pcts))})) AS (slot, top_pct)",
        )
        .selectExpr(
            "top_pct",
            "monetary",
            "double(monetary) - edges[slot] AS above",
            "edges[slot] AS edge",
        )
        .groupBy("top_pct", "edge")
        .agg(
            F.expr("greatest(1, count(*) * top_pct DIV 100) AS top_customers"),
            F.expr("count_if(above > 0) AS bigger"),
            F.expr("count_if(above = 0) AS tied"),
            F.expr("double(sum(if(above > 0, monetary, 0))) AS held"),
            F.expr("double(sum(monetary)) AS revenue"),
        )
        .selectExpr(
            "*",
            "greatest(0, least(tied, top_customers - bigger)) * edge AS held_by_tied",
        )
        .selectExpr(
            "top_pct",
            "top_customers",
            "100 * try_divide(held + held_by_tied, revenue) AS pct_of_revenue",
        )
        .orderBy("top_pct")
    )


def frequency_bucket_shares(customers: DataFrame) -> DataFrame:
    """Return customer and revenue shares per order frequency bucket, lowest frequency first."""
    return (
        scoring.with_frequency_bucket(customers)
        .groupBy("frequency_bucket")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("sum(monetary) AS spend"),
            F.expr("min(frequency) AS fewest"),
        )
        .withColumns(
            {
                "pct_of_customers": exact.share_of_total("customers", 1),
                "pct_of_revenue": exact.share_of_total("spend", 1),
            }
        )
        .orderBy("fewest")
        .drop("spend", "fewest")
    )


def typical_customer_value(customers: DataFrame) -> DataFrame:
    """Compare mean spend with the exact median and 90th percentile, per frequency bucket and overall (``All``)."""
    percentiles = {"median_spend": 50, "p90_spend": 90}
    bucket_col = F.explode(F.array(labels.order_bucket(), F.lit("All"))).alias(
        "frequency_bucket"
    )
    bucketed = customers.select("customer_id", "frequency", "monetary", bucket_col)
    ranks = [
        f"least(n, {offset} + (n - 1) * {pct} DIV 100)"
        for pct in percentiles.values()
        for offset in (1, 2)
    ]
    percentile_aggs = []
    for index, (name, pct) in enumerate(percentiles.items()):
        upper_weight = f"(n - 1) * {pct} % 100"
        weight = f"CASE slot WHEN {2 * index} THEN 100 - {upper_weight} WHEN {2 * index + 1} THEN {upper_weight} END"
        percentile_aggs.append(
            exact.ratio(f"sum(monetary * {weight})", "100", 2).alias(name)
        )
    bounding_rows = ranking.select_rows_at_ranks(
        bucketed, ["monetary", "customer_id"], ranks, ["frequency_bucket"]
    )
    means = bucketed.groupBy("frequency_bucket").agg(
        F.expr("count(*) AS customers"),
        exact.mean("monetary", 2).alias("mean_spend"),
        exact.ratio("sum(monetary)", "sum(frequency)", 2).alias("avg_order_value"),
    )
    return means.join(
        bounding_rows.groupBy("frequency_bucket").agg(*percentile_aggs),
        "frequency_bucket",
    ).select(
        "frequency_bucket", "customers", "mean_spend", *percentiles, "avg_order_value"
    )
