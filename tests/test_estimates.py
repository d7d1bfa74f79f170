"""Tests that approximate and randomized results stay within their documented bounds."""

import math

import numpy as np
import pytest

from tests.brute_force import RFM_COLUMNS
from tests.support import (
    assert_matches_sql,
    customer_frame,
    frame,
    rows,
    sql_frame,
    sql_rows,
)
from tillsight.operators import scoring
from tillsight.queries import reports_sql, shop_sql
from tillsight.reports import concentration, trials


def test_approx_active_customers_within_error_bounds(run, shop):
    exact = {
        row[:3]: row[3:] for row in sql_rows(reports_sql.EXACT_ACTIVE_CUSTOMERS, shop)
    }
    estimates = rows(run("approx_active_customers", shop))
    assert {row[:3]: row[5] for row in estimates} == {
        key: metrics[2] for key, metrics in exact.items()
    }
    exact_counts = np.array([exact[row[:3]][:2] for row in estimates])
    errors = np.abs(np.array([row[3:5] for row in estimates]) - exact_counts)
    assert (errors <= np.maximum(0.05 * exact_counts, 2)).mean() >= 0.99
    assert (errors <= np.maximum(0.15 * exact_counts, 5)).all()


def test_approx_quintile_scores_within_error_bounds(run, shop):
    result = run("approx_quintile_scores", shop)
    assert_matches_sql(
        result.drop("r_score", "f_score", "m_score"), shop_sql.DATED_CUSTOMERS, shop
    )
    scored = frame(result)
    for measure, bins in zip(
        RFM_COLUMNS, (6 - scored.r_score, scored.f_score, scored.m_score)
    ):
        values = scored[measure].astype(float)
        assert ((values.rank(method="min") - 1) / len(values) <= bins / 5 + 0.005).all()
        assert (values.rank(method="max") / len(values) >= (bins - 1) / 5 - 0.005).all()
        assert bins[values.sort_values().index].is_monotonic_increasing


def test_approx_segment_percentiles_within_error_bounds(run, shop):
    customers = sql_frame(shop_sql.RULE_LABELLED_CUSTOMERS, shop)
    estimates = rows(run("approx_segment_percentiles", shop))
    assert len(estimates) == customers.segment_label.nunique() * 15
    for label, measure, pct, count, estimate in estimates:
        values = (
            customers[measure][customers.segment_label == label].dropna().astype(float)
        )
        estimate = float(estimate)
        assert count == len(values) and values.min() <= estimate <= values.max()
        assert (
            100 * (values < estimate).mean() <= pct + 0.5
            and 100 * (values <= estimate).mean() >= pct - 0.5
        )


def assert_shares_within_bounds(estimates, spends):
    count = len(spends)
    shares = 100 * np.cumsum([0, *sorted(spends, reverse=True)]) / sum(spends)
    rank_tolerance = math.ceil(count / 500) + 1
    assert [row[:2] for row in estimates] == [
        (pct, max(1, count * pct // 100)) for pct in (10, 20, 30)
    ]
    for _, top_n, share in estimates:
        assert (
            shares[max(0, top_n - rank_tolerance)] - 1e-9
            <= share
            <= shares[min(count, top_n + rank_tolerance)] + 1e-9
        )


def test_approx_revenue_concentration_within_error_bounds(run, shop):
    spends = sql_frame(shop_sql.RFM, shop).monetary.astype(float)
    assert_shares_within_bounds(
        rows(run("approx_revenue_concentration", shop)), list(spends)
    )


@pytest.mark.parametrize("spends", [[5], [7] * 1000, [1000] * 150 + [0] * 850])
def test_approx_revenue_concentration_with_ties(spark, spends):
    customers_df = customer_frame(spark, [(0, 1, spend) for spend in spends])
    assert_shares_within_bounds(
        rows(concentration.approx_revenue_concentration(customers_df)), spends
    )


def test_trial_arms_cover_segment_and_are_balanced_per_stratum(run, shop):
    arms_df = run("winback_test_split", shop)
    at_risk_sql = f"SELECT customer_id, monetary, m_score FROM ({shop_sql.RULE_LABELLED_CUSTOMERS}) WHERE segment_label = 'At Risk'"
    assert_matches_sql(arms_df.drop("arm"), at_risk_sql, shop)
    sizes = frame(arms_df).groupby(["m_score", "arm"]).size().unstack(fill_value=0)
    assert (
        list(sizes.columns) == ["control", "offer"]
        and (sizes.offer - sizes.control).abs().max() <= 1
    )


def test_trial_arm_assignment_depends_only_on_seed(spark):
    customers_df = scoring.rfm_ntile_scores(
        customer_frame(spark, [(9, 1, i * 37 % 2003, "At Risk") for i in range(2003)])
    )
    baseline, same_seed, different_seed = (
        frame(
            trials.split_into_arms(customers_df.repartition(num_partitions), seed=seed)
        ).sort_values("customer_id")
        for num_partitions, seed in ((1, 42), (5, 42), (5, 43))
    )
    assert list(baseline.arm) == list(same_seed.arm) != list(different_seed.arm)
    for sort_column in ("customer_id", "monetary"):
        arms = baseline.sort_values(sort_column).arm
        assert 0.4 < (arms == arms.shift()).mean() < 0.6
