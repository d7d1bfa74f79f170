"""Tests that the predictive models beat their baselines on held-out customers and periods."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.brute_force import area_under_roc
from tests.shops import line
from tests.support import (
    assert_matches_sql,
    customer_frame,
    frame,
    raw_frame,
    rows,
    sql_frame,
)
from tillsight.functions.calendar import timestamp_literal
from tillsight.models import linear, outlook, uplift
from tillsight.operators import cleaning, rfm
from tillsight.operators.relational import create_local_df
from tillsight.plans.publishing import publish_prediction
from tillsight.queries import retention_sql, shop_sql
from tillsight.queries.shop import Shop
from tillsight.sources.warehouse import Warehouse


@pytest.mark.parametrize(
    ("name", "other_outcome"),
    [("churn_probability", "actual_spend"), ("customer_value_forecast", "churned")],
)
def test_features_and_outcomes_at_cutoff_match_sql(run, shop, name, other_outcome):
    result = run(name, shop)
    expected_sql = (
        f"SELECT * EXCLUDE ({other_outcome}) FROM ({retention_sql.SCORING_CUSTOMERS})"
    )
    assert_matches_sql(result.select(result.columns[:-1]), expected_sql, shop)
    predictions = frame(result).iloc[:, -1]
    assert np.isfinite(predictions).all() and (predictions >= 0).all()


def test_churn_model_beats_baselines(run, sample_shop):
    scored = frame(run("churn_probability", sample_shop))
    base_rate = sql_frame(retention_sql.TRAINING_CUSTOMERS, sample_shop).churned.mean()
    assert area_under_roc(scored.probability, scored.churned) >= area_under_roc(
        scored.recency_days, scored.churned
    )
    assert ((scored.probability - scored.churned) ** 2).mean() < (
        (base_rate - scored.churned) ** 2
    ).mean()


def test_spend_model_beats_baselines(run, sample_shop):
    scored = frame(run("customer_value_forecast", sample_shop)).astype(float)
    mean_spend = (
        sql_frame(retention_sql.TRAINING_CUSTOMERS, sample_shop)
        .actual_spend.astype(float)
        .mean()
    )
    rank_correlation = scored.rank().corr().actual_spend
    assert (scored.predicted_spend - scored.actual_spend).abs().mean() < (
        mean_spend - scored.actual_spend
    ).abs().mean()
    assert rank_correlation.predicted_spend >= rank_correlation.monetary
    assert mean_spend / 3 < scored.predicted_spend.mean() < mean_spend * 3


def test_stored_model_has_no_leakage_from_sales_after_scoring_cutoff(
    spark, sample_shop, folder
):
    orders = Shop(spark, sample_shop).orders
    warehouse = Warehouse(spark, folder.path)
    latest = rfm.get_max_timestamp(orders, "invoice_date")
    cutoff = latest - timedelta(outlook.HORIZON_DAYS)
    filtered = orders.filter(
        f"invoice_date <= {timestamp_literal(cutoff)} OR invoice_date = {timestamp_literal(latest)}"
    )
    publish_prediction("churn", outlook.churn_probability(orders), warehouse)
    stored_model = linear.LinearModel.from_frame(warehouse.model("churn").read())
    assert stored_model.coefficients == pytest.approx(
        outlook.churn_probability(filtered).model.coefficients, rel=1e-3
    )
    assert warehouse.report("churn_quality").read().first().area_under_roc > 0.8


def test_stored_spend_model_reproduces_published_forecast(spark, awkward_shop, folder):
    warehouse = Warehouse(spark, folder.path)
    scored = publish_prediction(
        "spend", outlook.forecast_spend(Shop(spark, awkward_shop).orders), warehouse
    )
    rescored = frame(
        scored.withColumn(
            "again",
            linear.LinearModel.from_frame(warehouse.model("spend").read()).amount(),
        )
    )
    assert list(rescored.again) == pytest.approx(list(rescored.predicted_spend))


@pytest.mark.parametrize(
    ("outcome", "expected"), [("true", 1), ("false", 0), ("customer_id = 1", 0.25)]
)
def test_models_predict_mean_outcome_for_constant_features(spark, outcome, expected):
    customers = customer_frame(spark, [(5, 1, 10)] * 4)
    probability = linear.fit_logistic_regression(customers, outcome).probability()
    amount = linear.fit_poisson_regression(
        customers, f"int({outcome})", "monetary"
    ).amount()
    assert rows(customers.select(probability, amount))[0] == pytest.approx(
        (expected, expected), abs=1e-3
    )


def test_models_predict_null_without_training_data(spark):
    customer = customer_frame(spark, [(5, 1, 10)])
    probability = linear.fit_logistic_regression(
        customer.limit(0), "true"
    ).probability()
    amount = linear.fit_poisson_regression(customer.limit(0), "monetary", "1").amount()
    assert rows(customer.select(probability, amount)) == [(None, None)]


def test_uplift_recovers_simulated_treatment_effect(spark):
    """The simulated offer affects only repeat buyers; recent customers return more often in both arms."""
    rng, count = np.random.default_rng(4), 8000
    recency = rng.integers(20, 400, count)
    orders = rng.choice([1, 6], count)
    treated = rng.random(count) < 0.5
    returned = rng.random(count) < 0.05 + 0.3 * (recency < 90) + 0.3 * treated * (
        orders > 1
    )
    scored = customer_frame(
        spark, [(int(r), int(f), 50 * f, "At Risk") for r, f in zip(recency, orders)]
    )
    trial = [
        (i + 1, "offer" if treated[i] else "control", bool(returned[i]))
        for i in range(count)
    ]
    outcomes = create_local_df(
        spark, trial, "customer_id long, arm string, returned boolean"
    )
    prediction = uplift.uplift_call_list(outcomes.join(scored, "customer_id"), scored)
    call_list = frame(prediction.customers).sort_values("call_rank")
    assert (call_list.frequency[:3000] > 1).all()
    assert dict(call_list.groupby("frequency").uplift.mean()) == pytest.approx(
        {1: 0, 6: 0.3}, abs=0.04
    )
    measured_lift = frame(prediction.quality).set_index("half").measured_lift
    assert measured_lift["upper"] > measured_lift["lower"] + 0.15


def test_trial_features_are_computed_as_of_assignment_time(spark):
    lines = [
        line("1", name, f"2024-{month}-01 10:00")
        for name, month in (("A", "01"), ("B", "03"), ("D", "06"))
    ]
    sales = cleaning.clean_transactions(
        raw_frame(spark, [*lines, line("2", "E", "2024-09-01 10:00")])
    )
    assignments = [
        (1, datetime(2024, 1, 11, 10)),
        (1, datetime(2024, 3, 6, 9)),
        (2, datetime(2024, 3, 6)),
    ]
    features = uplift.rfm_at_assignment(
        create_local_df(
            spark, assignments, "customer_id long, assigned_at timestamp_ntz"
        ),
        sales,
    )
    assert sorted(rows(features.drop("assigned_at"))) == [(1, 4, 2, 10), (1, 10, 1, 5)]


def test_call_list_ranks_all_lapsed_customers_after_feed(run, shop):
    result = run("winback_uplift_model", shop)
    current_sql = shop_sql.RULE_LABELLED_CUSTOMERS.replace(
        shop_sql.CLEAN, shop_sql.CLEAN_WITH_FEED
    )
    lapsed_sql = f"""SELECT {shop_sql.RFM_COLUMNS}, segment_label FROM ({current_sql})
                 WHERE segment_label IN ('At Risk', 'Lost / Churned') AND recency_days IS NOT NULL"""
    assert_matches_sql(result.select(result.columns[:5]), lapsed_sql, shop)
    call_list = frame(result).sort_values("call_rank")
    assert (
        list(call_list.call_rank) == list(range(1, len(call_list) + 1))
        and call_list.uplift.is_monotonic_decreasing
    )
