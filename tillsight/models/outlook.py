"""Customer churn and spend predictions over a 90-day horizon.

Both models use out-of-time validation. They are trained on a customer snapshot taken two horizons before
the latest sale, and evaluated on a snapshot taken one horizon before it.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight import schemas
from tillsight.concurrency import run_in_parallel
from tillsight.models.linear import (
    LinearModel,
    fit_poisson_regression,
    fit_logistic_regression,
)
from tillsight.operators import rfm
from tillsight.operators.relational import join_group_summary
from tillsight.sources.scratch import checkpoint

HORIZON_DAYS = 90

_RFM_COLUMNS = schemas.columns(schemas.RFM)


class Prediction(NamedTuple):
    model: LinearModel
    customers: DataFrame
    quality: DataFrame


def build_training_and_scoring_sets(
    sales: DataFrame, horizon_days: int = HORIZON_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Return customer snapshots at both cutoffs, with recency as of the cutoff and the outcomes after it."""
    latest = rfm.get_max_timestamp(sales, "invoice_date")

    def build_snapshot(horizons_ago: int) -> DataFrame:
        cutoff = latest and latest - timedelta(days=horizons_ago * horizon_days)
        return rfm.with_recency(
            checkpoint(rfm.customer_outcomes_as_of(sales, cutoff, horizon_days)), cutoff
        )

    return tuple(
        run_in_parallel(
            sales.sparkSession, lambda: build_snapshot(2), lambda: build_snapshot(1)
        )
    )


def churn_probability(sales: DataFrame, horizon_days: int = HORIZON_DAYS) -> Prediction:
    """Predict each customer's ``probability`` of no purchase within the horizon, alongside the ``churned`` label."""
    training, scoring = (
        customers.selectExpr(*_RFM_COLUMNS, "NOT bought_again AS churned")
        for customers in build_training_and_scoring_sets(sales, horizon_days)
    )
    model = fit_logistic_regression(training, "churned")
    scored = scoring.withColumn("probability", model.probability())
    auc = None
    if model.coefficients:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        )
        auc = evaluator.evaluate(
            scored.selectExpr("probability", "double(churned) AS label")
        )
    metrics = join_group_summary(
        scored, training.selectExpr("avg(int(churned)) AS usual")
    ).agg(
        F.expr("count(*) AS customers"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.expr("avg(pow(probability - int(churned), 2)) AS squared_error"),
        F.expr("avg(pow(usual - int(churned), 2)) AS squared_error_of_training_rate"),
    )
    return Prediction(model, scored, metrics)


def forecast_spend(sales: DataFrame, horizon_days: int = HORIZON_DAYS) -> Prediction:
    """Forecast each customer's ``predicted_spend`` within the horizon, modelled as a fraction of spend to date."""
    training, scoring = (
        customers.selectExpr(*_RFM_COLUMNS, "later_revenue AS actual_spend")
        for customers in build_training_and_scoring_sets(sales, horizon_days)
    )
    model = fit_poisson_regression(
        training, "actual_spend", base="1 + double(monetary)"
    )
    scored = scoring.withColumn("predicted_spend", model.amount())
    metrics = join_group_summary(
        scored, training.selectExpr("avg(double(actual_spend)) AS usual")
    ).selectExpr(
        "count(*) AS customers",
        "avg(abs(predicted_spend - actual_spend)) AS absolute_error",
        "avg(abs(usual - actual_spend)) AS absolute_error_of_training_mean",
        "try_divide(sum(predicted_spend), sum(actual_spend)) AS predicted_over_actual",
    )
    return Prediction(model, scored, metrics)
