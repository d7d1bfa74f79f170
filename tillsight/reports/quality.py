"""Data quality and segmentation checks for validating a pipeline run."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import exact, labels, parsing
from tillsight.operators import cleaning, ranking, scoring, segmentation
from tillsight.operators.relational import join_group_summary, with_pushdown_barrier
from tillsight.operators.rfm import filter_dated_customers, order_totals
from tillsight.sources import invoice_csv

# Dropping more than this percentage of lines during cleaning suggests an incorrect column mapping.
MAX_DROPPED_PCT = 30
UNSCORED = "Unscored"

# Drop reasons and their SQL predicates. The first match takes precedence.
_DROP_REASONS = {
    "guest": "customer_id IS NULL",
    "missing_key": "invoice_no IS NULL OR stock_code IS NULL",
    "bad_quantity": "(quantity > 0) IS NOT TRUE",
    "bad_price": "(unit_price > 0) IS NOT TRUE",
    "cancelled": f"startswith(invoice_no, '{cleaning.CANCELLATION_PREFIX}')",
    "unreadable_id": "typed_id IS NULL",
}

# Reconciles each customer across the four stages, queried by SQL table name. Invalid raw ids are grouped under null.
STAGE_RECONCILIATION = """
    WITH stored(customer_id, stage, amount) AS (
        SELECT if(customer_id >= -pow(2, 63) AND customer_id < pow(2, 63), bigint(round(customer_id)), NULL), 1, NULL
        FROM raw_transactions
        UNION ALL SELECT customer_id, 2, quantity * unit_price FROM clean_transactions
        UNION ALL SELECT customer_id, 3, monetary FROM rfm_table
        UNION ALL SELECT customer_id, 4, monetary FROM rfm_scored)
    SELECT customer_id,
           count_if(stage = 1) AS raw_lines,
           count_if(stage = 2) AS clean_lines,
           CAST(sum(if(stage = 2, amount, 0)) AS DECIMAL(31,2)) AS clean_revenue,
           max(amount) FILTER (WHERE stage = 3) AS rfm_monetary,
           max(amount) FILTER (WHERE stage = 4) AS scored_monetary,
           elt(max(stage), 'raw', 'clean', 'rfm', 'scored') AS last_stage
    FROM stored GROUP BY customer_id"""


def preview_rows(df: DataFrame, count: int = 10) -> DataFrame:
    """Return up to ``count`` arbitrary rows, with the full row count in ``total_rows``."""
    return join_group_summary(df.limit(count), df.selectExpr("count(*) AS total_rows"))


def stage_row_counts(raw: DataFrame) -> DataFrame:
    """Compute each stage's row count from a raw table, without building the downstream stages."""
    raw_counts = raw.selectExpr("count(*) AS raw", "count(customer_id) AS loaded")
    clean_counts = (
        cleaning.clean_transactions(raw)
        .groupBy("customer_id")
        .agg(F.expr("count(*) AS lines"), F.expr("count(invoice_date) AS dated"))
        .selectExpr(
            "coalesce(sum(lines), 0) AS clean",
            "count(*) AS rfm",
            "count_if(dated > 0) AS scored",
        )
    )
    return raw_counts.unpivot([], None, "stage", "row_count").union(
        clean_counts.unpivot([], None, "stage", "row_count")
    )


def cleaning_audit(raw: DataFrame, max_dropped_pct: int = MAX_DROPPED_PCT) -> DataFrame:
    """Count lines by cleaning outcome (kept or drop reason) for a raw table with the declared schema.

    Drop reasons are counted in one scan without buffering lines. Kept lines are counted by running the cleaning
    step, whose task size does not grow with the table. The remaining valid lines are duplicates.
    """
    reason = (
        "CASE "
        + " ".join(
            f"WHEN {predicate} THEN '{name}'"
            for name, predicate in _DROP_REASONS.items()
        )
        + " END"
    )
    typed = with_pushdown_barrier(
        raw, {"typed_id": parsing.id_from_text("customer_id")}
    )
    outcomes = typed.selectExpr(f"{reason} AS outcome").union(
        cleaning.clean_transactions(raw).selectExpr("'kept'")
    )
    counts = {name: f"count_if(outcome = '{name}')" for name in _DROP_REASONS}
    kept_sql = "count_if(outcome = 'kept')"
    counts |= {
        "duplicate": f"count_if(outcome IS NULL) - {kept_sql}",
        "kept": kept_sql,
        "lines": f"count(*) - {kept_sql}",
    }
    return (
        outcomes.selectExpr(*(f"{expr} AS {name}" for name, expr in counts.items()))
        .selectExpr(
            "*", f"100 * (lines - kept) > {max_dropped_pct} * lines AS too_many_dropped"
        )
        .unpivot(["lines", "too_many_dropped"], None, "outcome", "line_count")
        .select(
            "outcome",
            "line_count",
            exact.percent("line_count", "greatest(lines, 1)", 2).alias("pct_of_lines"),
            "too_many_dropped",
        )
    )


def csv_file_audit(records: DataFrame) -> DataFrame:
    """Return each input file's acceptance status and record counts by outcome."""
    return records.groupBy("file_name").agg(
        F.expr("every(accepted) AS accepted"),
        F.expr("count_if(outcome != 'header') AS records"),
        *(
            F.expr(f"count_if(outcome = '{name}') AS {name}_records")
            for name in invoice_csv.OUTCOMES
        ),
    )


def invoice_conflicts(clean: DataFrame) -> DataFrame:
    """Find invoices with conflicting customers, dates or countries, which distort order counts and country reports."""
    return (
        order_totals(clean)
        .groupBy("invoice_no")
        .agg(
            F.expr("count(DISTINCT customer_id) AS customers"),
            F.expr("count(DISTINCT CAST(invoice_date AS DATE)) AS sale_days"),
            F.expr("count(DISTINCT country) AS countries"),
            F.expr("sum(line_count) AS line_count"),
            exact.exact_sum("revenue").alias("revenue"),
        )
        .filter("greatest(customers, sale_days, countries) > 1")
    )


def label_threshold_review(
    clustered: DataFrame,
    recent_from: Sequence[float] = (3.0, 3.5, 4.0),
    quiet_below: Sequence[float] = (2.5, 2.75, 3.0),
) -> DataFrame:
    """Return segment sizes and revenue after relabelling the same clusters with each pair of recency thresholds."""
    threshold_pairs = ", ".join(
        f"struct({recent}, {inactive})"
        for recent, inactive in product(recent_from, quiet_below)
    )
    array_type = "array<struct<recent_from: decimal(3,2), quiet_below: decimal(3,2)>>"
    return (
        segmentation.cluster_means(clustered)
        .selectExpr("*", f"inline(CAST(array({threshold_pairs}) AS {array_type}))")
        .withColumn("segment_label", labels.cluster_label("recent_from", "quiet_below"))
        .groupBy("recent_from", "quiet_below", "segment_label")
        .agg(
            F.expr("int(count(*)) AS clusters"),
            F.expr("sum(customers) AS customers"),
            exact.exact_sum("revenue").alias("revenue"),
        )
    )


def rule_vs_cluster_labels(by_rule: DataFrame, by_cluster: DataFrame) -> DataFrame:
    """Cross-tabulate rule-based and cluster-based labels, with customer counts, revenue and score mismatches."""
    scores = "struct(r_score, f_score, m_score)"
    rule_labels = by_rule.selectExpr(
        "customer_id", "monetary", "segment_label AS rule_label", f"{scores} AS by_rule"
    )
    cluster_labels = by_cluster.selectExpr(
        "customer_id", "segment_label", f"{scores} AS by_cluster"
    )
    return (
        rule_labels.join(cluster_labels, "customer_id", "left")
        .groupBy(
            "rule_label",
            F.expr(f"coalesce(segment_label, '{UNSCORED}') AS cluster_label"),
        )
        .agg(
            F.expr("count(*) AS customers"),
            exact.exact_sum("monetary").alias("revenue"),
            F.expr("count_if(by_rule != by_cluster) AS scores_differ"),
        )
        .select(
            "rule_label",
            "cluster_label",
            "customers",
            "revenue",
            exact.share_of_total("customers", 1, within="rule_label").alias(
                "pct_of_rule_label"
            ),
            "scores_differ",
        )
    )


def rfm_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compare the distributions of two customer tables, binned by the baseline's exact quintiles.

    A measure's ``drift`` values sum to its population stability index (PSI). Refit if it exceeds about 0.2.
    """
    baseline_long, current_long = (
        scoring.unpivot_measures(filter_dated_customers(df), "customer_id")
        for df in (baseline, current)
    )
    ranks = [
        f"({bin_no} * n + {scoring.NUM_BINS - 1}) DIV {scoring.NUM_BINS}"
        for bin_no in range(1, scoring.NUM_BINS)
    ]
    thresholds = (
        ranking.select_rows_at_ranks(
            baseline_long, ["value", "customer_id"], ranks, ["measure"]
        )
        .groupBy("measure")
        .agg(F.expr("sort_array(collect_list(value)) AS thresholds"))
    )
    combined = baseline_long.selectExpr("*", "true AS in_baseline").union(
        current_long.selectExpr("*", "false")
    )
    baseline_share, current_share = (
        f"(nullif({count_col}, 0) / sum(nullif({count_col}, 0)) OVER (PARTITION BY measure))"
        for count_col in ("baseline_customers", "current_customers")
    )
    return (
        join_group_summary(combined, thresholds, ["measure"])
        .groupBy("measure", scoring.threshold_bin("value", "thresholds").alias("bin"))
        .agg(
            F.expr("count_if(in_baseline) AS baseline_customers"),
            F.expr("count_if(NOT in_baseline) AS current_customers"),
        )
        .selectExpr(
            "*",
            f"({current_share} - {baseline_share}) * ln({current_share} / {baseline_share}) AS drift",
        )
        .orderBy("measure", "bin")
    )
