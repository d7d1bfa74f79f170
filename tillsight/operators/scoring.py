"""RFM scores from 1 to 5, and the rule-based segment labels derived from them.

Exact scoring needs only the customers at the bin boundaries, not a rank for every customer.
The boundaries are computed first, so scoring is a projection and requires no global sort.
Ties are always broken by ascending ``customer_id``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import labels
from tillsight.operators import ranking
from tillsight.operators.relational import join_group_summary
from tillsight.operators.rfm import filter_dated_customers
from tillsight.schemas import MEASURES, MONEY
from tillsight.sources.scratch import checkpoint

NUM_BINS = 5


def unpivot_measures(
    customers: DataFrame, *id_cols: str, value_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Unpivot to one row per customer and measure, with columns ``id_cols``, ``measure`` and ``value``."""
    value_exprs = value_exprs or {name: name for name in MEASURES}
    stack_args = ", ".join(
        f"'{name}', CAST({expr} AS {MONEY})" for name, expr in value_exprs.items()
    )
    return customers.selectExpr(
        *id_cols, f"stack({len(value_exprs)}, {stack_args}) AS (measure, value)"
    )


def _double_sort_keys(expr: str) -> tuple[str, str]:
    """Return SQL for two doubles that sort exactly like the amount, but much faster than a wide decimal.

    The second is the rounding residual of the first. It matters only where doubles lose cent precision.
    """
    amount = f"CAST({expr} AS {MONEY})"
    rounded = f"double({amount})"
    return (
        rounded,
        f"if(abs({rounded}) >= 1e13, double({amount} - CAST({rounded} AS DECIMAL(32,2))), 0D)",
    )


def with_rank_bins(
    customers: DataFrame,
    value_exprs: Mapping[str, str],
    bins: int,
    bin_end: Callable[[int, int], str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in ``value_exprs`` that bins customers by ascending rank on the expression.

    A bin edge is the sort key of the bin's last customer. A row's bin is 1 plus the number of edges below its key.
    """
    if bins < 2:
        raise ValueError(f"Scoring needs at least two bins, not {bins}.")
    passthrough_cols = [name for name in customers.columns if name not in value_exprs]
    sort_keys = [_double_sort_keys(expr) for expr in value_exprs.values()]
    measure_ids = {name: i for i, name in enumerate(value_exprs)}
    key_exprs = (
        f"struct({a} AS value, {b} AS rest, customer_id) AS {name}"
        for name, (a, b) in zip(value_exprs, sort_keys)
    )
    keyed = customers.selectExpr(*passthrough_cols, *key_exprs)
    edge_indices = range(bins - 1)

    def build_edge_agg(name: str, edge_index: int) -> Column:
        condition = f"measure = {measure_ids[name]} AND slot = {edge_index}"
        return F.expr(
            f"any_value(struct(value, rest, customer_id)) FILTER (WHERE {condition}) AS _{name}_{edge_index}"
        )

    def build_bin_expr(name: str) -> str:
        return (
            " + ".join(["1", *(f"int({name} > _{name}_{i})" for i in edge_indices)])
            + f" AS {name}"
        )

    stack_args = ", ".join(
        f"{i}, {value}, {residual}" for i, (value, residual) in enumerate(sort_keys)
    )
    measures = customers.selectExpr(
        *within,
        "customer_id",
        f"stack({len(value_exprs)}, {stack_args}) AS (measure, value, rest)",
    )
    edge_ranks = [bin_end(i + 1, bins) for i in edge_indices]
    edge_rows = ranking.select_rows_at_ranks(
        measures, ["value", "rest", "customer_id"], edge_ranks, [*within, "measure"]
    )
    edges = edge_rows.groupBy(*within).agg(
        *(build_edge_agg(name, i) for name in value_exprs for i in edge_indices)
    )
    return join_group_summary(keyed, edges, within).selectExpr(
        *passthrough_cols, *map(build_bin_expr, value_exprs)
    )


def rfm_quantile_scores(
    rfm: DataFrame, within: Sequence[str] = (), bins: int = NUM_BINS
) -> DataFrame:
    """Score dated customers by the interpolated quantiles of their ranks. Used to label clusters."""
    value_exprs = {
        "r_score": "recency_days",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    binned = with_rank_bins(
        filter_dated_customers(rfm), value_exprs, bins, ranking.quantile_end, within
    )
    return binned.withColumn("r_score", F.expr(f"{bins + 1} - r_score"))


def rfm_ntile_scores(
    rfm: DataFrame, within: Sequence[str] = (), bins: int = NUM_BINS
) -> DataFrame:
    """Score all customers using equal-sized bins, matching ``ntile``. Null recency ranks lowest."""
    value_exprs = {
        "r_score": "-recency_days",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    return with_rank_bins(rfm, value_exprs, bins, ranking.equal_group_end, within)


def with_spend_decile(customers: DataFrame, bins: int = 10) -> DataFrame:
    """Add ``decile``: equal-sized bins by spend, with the highest spenders in bin 1."""
    return with_rank_bins(
        customers, {"decile": "-monetary"}, bins, ranking.equal_group_end
    )


def label_by_rules(rfm: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ntile scores and the rule-based ``segment_label``, producing a scored table without clustering."""
    return rfm_ntile_scores(rfm, within).withColumn(
        "segment_label", labels.rule_label()
    )


def rule_segments(rfm: DataFrame) -> DataFrame:
    """Build the rule-based segmentation report: scores, total score and label, highest total first."""
    return (
        rfm_ntile_scores(rfm)
        .select("*", F.expr("r_score + f_score + m_score AS rfm_total"))
        .withColumn("sql_segment_label", labels.rule_label())
        .orderBy(F.desc("rfm_total"), "customer_id")
    )


def country_rfm_scores(rfm: DataFrame, countries: DataFrame) -> DataFrame:
    """Score and label customers within each country, and include their global label for comparison."""
    customers = checkpoint(rfm.join(countries, "customer_id"))
    counts = customers.groupBy("country").agg(F.expr("count(*) AS country_customers"))
    global_scores = label_by_rules(customers).withColumnRenamed(
        "segment_label", "global_label"
    )
    return join_group_summary(
        label_by_rules(global_scores, ["country"]), counts, ["country"]
    ).selectExpr(
        "customer_id",
        "country",
        "country_customers",
        "r_score",
        "f_score",
        "m_score",
        "segment_label AS local_label",
        "global_label",
    )


def approx_thresholds(rfm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute one row of quintile thresholds for all measures in one pass, with relative rank error ``1 / accuracy``."""
    quantiles = ", ".join(str(i / NUM_BINS) for i in range(1, NUM_BINS))
    return filter_dated_customers(rfm).selectExpr(
        *(
            f"percentile_approx({name}, array({quantiles}), {accuracy}) AS {name}_thresholds"
            for name in MEASURES
        )
    )


def threshold_bin(value: str, thresholds: str) -> Column:
    """Return the bin number: 1 plus the number of quintile thresholds strictly below ``value``."""
    return F.expr(
        " + ".join(
            [
                "1",
                *(
                    f"int({value} > get({thresholds}, {i}))"
                    for i in range(NUM_BINS - 1)
                ),
            ]
        )
    )


def score_by_thresholds(rfm: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Score dated customers, including unseen ones, against fixed thresholds. Equal values get equal scores."""
    recency, frequency, monetary = (
        threshold_bin(name, f"{name}_thresholds") for name in MEASURES
    )
    return join_group_summary(filter_dated_customers(rfm), thresholds).select(
        *rfm.columns,
        (NUM_BINS + 1 - recency).alias("r_score"),
        frequency.alias("f_score"),
        monetary.alias("m_score"),
    )


def with_frequency_bucket(customers: DataFrame) -> DataFrame:
    """Add ``frequency_bucket``, ranging from one-time buyers to likely wholesale accounts."""
    return customers.withColumn("frequency_bucket", labels.order_bucket())


def filter_segments(scored: DataFrame, segments: str | Sequence[str]) -> DataFrame:
    """Return customers whose ``segment_label`` exactly matches one of the given labels."""
    return scored.filter(
        F.col("segment_label").isin(
            [segments] if isinstance(segments, str) else list(segments)
        )
    )
