"""Uplift modelling: estimate the incremental effect of an offer from randomised win-back trials.

A single logistic model includes each behaviour feature and its interaction with the treatment indicator.
A customer's uplift is their probability of returning with an offer minus the probability without one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight import schemas
from tillsight.concurrency import run_in_parallel
from tillsight.functions import exact
from tillsight.functions.calendar import elapsed_days
from tillsight.functions.labels import AT_RISK, LOST
from tillsight.models.linear import (
    BEHAVIOUR_FEATURES,
    LinearModel,
    fit_logistic_regression,
)
from tillsight.models.outlook import Prediction
from tillsight.operators import ranking
from tillsight.operators.relational import join_group_summary, salted_join_customers
from tillsight.operators.rfm import filter_dated_customers, with_revenue
from tillsight.operators.scoring import filter_segments
from tillsight.sources.scratch import checkpoint

UPLIFT_FEATURES = (
    *BEHAVIOUR_FEATURES,
    "offered",
    *(f"offered * {term}" for term in BEHAVIOUR_FEATURES),
)

# Hold out 25% of customers by ID hash, so a customer in two campaigns cannot leak across the split.
_HOLDOUT_PREDICATE = f"xxhash64(customer_id) >= {2**62}"


def rfm_at_assignment(outcomes: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute RFM values as of ``assigned_at`` for trial members who had made a purchase by then.

    Undated sales are ignored, since they may have occurred after assignment.
    """
    trial_columns = outcomes.drop("customer_id").columns
    assignments = outcomes.groupBy("customer_id").agg(
        F.collect_list(F.struct(*trial_columns)).alias("entries")
    )
    return (
        salted_join_customers(with_revenue(sales), assignments, ["invoice_no"])
        .select("*", F.inline("entries"))
        .filter("invoice_date <= assigned_at")
        .groupBy("customer_id", *trial_columns)
        .agg(
            elapsed_days("max(invoice_date)", "assigned_at").alias("recency_days"),
            F.expr("count(DISTINCT invoice_no) AS frequency"),
            exact.exact_sum("revenue").alias("monetary"),
        )
    )


def with_uplift(customers: DataFrame, model: LinearModel) -> DataFrame:
    """Add the probabilities of returning with and without an offer, and their difference as ``uplift``."""
    for offered, name in ((1, "return_with_offer"), (0, "return_without_offer")):
        customers = customers.withColumn("offered", F.lit(offered)).withColumn(
            name, model.probability()
        )
    return customers.drop("offered").selectExpr(
        "*", "return_with_offer - return_without_offer AS uplift"
    )


def evaluate_holdout_lift(examples: DataFrame) -> DataFrame:
    """Fit on the training split, then compare predicted and observed lift on the holdout, split at median uplift."""
    model = fit_logistic_regression(
        examples.filter(f"NOT {_HOLDOUT_PREDICATE}"), "returned", UPLIFT_FEATURES
    )
    holdout = with_uplift(examples.filter(_HOLDOUT_PREDICATE), model)
    rate_template = "avg(int(returned)) FILTER (WHERE arm = '{}')"
    return (
        join_group_summary(
            holdout, holdout.selectExpr("percentile_approx(uplift, 0.5) AS middle")
        )
        .groupBy(F.expr("if(uplift > middle, 'upper', 'lower') AS half"))
        .agg(
            F.expr("count(*) AS members"),
            F.expr("avg(uplift) AS predicted_lift"),
            F.expr(
                f"{rate_template.format('offer')} - {rate_template.format('control')} AS measured_lift"
            ),
        )
    )


def uplift_call_list(
    members: DataFrame,
    scored: DataFrame,
    lapsed_segments: Sequence[str] = (AT_RISK, LOST),
) -> Prediction:
    """Train on the output of :func:`rfm_at_assignment` and rank the lapsed customers in ``scored`` by uplift."""
    customers = filter_dated_customers(scored).select(
        *schemas.columns(schemas.RFM), "segment_label"
    )
    examples = checkpoint(members.selectExpr("*", "int(arm = 'offer') AS offered"))
    model, metrics = run_in_parallel(
        scored.sparkSession,
        lambda: fit_logistic_regression(examples, "returned", UPLIFT_FEATURES),
        lambda: evaluate_holdout_lift(examples),
    )
    candidates = with_uplift(filter_segments(customers, lapsed_segments), model)
    ranked = ranking.with_ordinal_rank(
        candidates.selectExpr("*", "-uplift AS loss"), ["loss", "customer_id"]
    )
    return Prediction(
        model, ranked.selectExpr(*candidates.columns, "rank AS call_rank"), metrics
    )
