"""Tests for reports on small inputs with hand-calculated expected values."""

from decimal import Decimal

import pytest

from tests.shops import line
from tests.support import customer_frame, raw_frame, rows
from tillsight.operators import cleaning
from tillsight.reports import (
    concentration,
    dashboard,
    quality,
    retention,
    sales,
    segments,
)


def test_top_ten_percent_size_rounds_down_and_first_decile_rounds_up(spark):
    customers = customer_frame(spark, [(0, 1, spend) for spend in range(1, 16)])
    assert rows(concentration.headline_kpis(customers)) == [(15, 120, Decimal("12.5"))]
    assert rows(concentration.revenue_concentration(customers))[0] == (
        1,
        2,
        29,
        Decimal("24.2"),
        Decimal("24.2"),
    )


def test_percentiles_are_interpolated_then_rounded(spark):
    customers = customer_frame(
        spark, [(days, 1, 1, "a") for days in (1, 2, 4, 10, None)] + [(None, 1, 1, "b")]
    )
    assert rows(segments.recency_percentiles(customers)) == [
        ("a", 1, 2, 3, 6, 10),
        ("b", *[None] * 5),
    ]


def test_reports_round_half_up_and_dashboard_rounds_half_even(spark):
    customers = customer_frame(spark, [(days, 1, 1, "a") for days in (0, 0, 0, 1)])
    assert segments.segment_summary(customers).first().avg_recency_days == Decimal(
        "0.3"
    )
    assert dashboard.segment_profile(customers).first().avg_recency_days == Decimal(
        "0.2"
    )


def test_retention_reports_with_no_at_risk_customers(spark):
    customers = customer_frame(spark, [(500, 1, 10, "Champions")])
    assert rows(retention.winback_value(customers)) == [(0, 0, 0, 0, 0)]
    assert (
        retention.winback_list(customers).isEmpty()
        and retention.reengagement_alerts(customers).isEmpty()
    )


def test_high_value_excludes_customer_at_mean_spend(spark):
    customers = customer_frame(
        spark,
        [(9, 1, 0.1, "Champions"), (9, 1, 0.2, "At Risk"), (9, 1, 0.3, "At Risk")],
    )
    assert [row[0] for row in rows(retention.high_value_at_risk(customers))] == [3]


def test_top_country_shares_use_total_across_all_countries(spark):
    clean = cleaning.clean_transactions(
        raw_frame(spark, [line(country=name) for name in [None, *"kjihgfedcba"]])
    )
    assert rows(sales.top_countries(clean)) == [
        (name, 1, 5, Decimal("8.3")) for name in "abcdefghij"
    ]


@pytest.mark.parametrize(("guests", "flagged"), [(3, False), (4, True)])
def test_audit_flags_drop_rate_only_above_thirty_percent(spark, guests, flagged):
    raw = raw_frame(
        spark,
        [line(None)] * guests + [line(str(customer_id)) for customer_id in range(7)],
    )
    assert {row[-1] for row in rows(quality.cleaning_audit(raw))} == {flagged}


@pytest.mark.parametrize(
    ("text", "answer"),
    [
        ("2.9", ("found", 2, 8)),
        ("3", ("not_found", 3, None)),
        ("abc", ("invalid", None, None)),
        ("", ("empty", None, None)),
    ],
)
def test_single_customer_lookup(spark, text, answer):
    (row,) = rows(
        dashboard.customer_lookup(customer_frame(spark, [(7, 1, 1), (8, 1, 1)]), text)
    )
    assert row[:3] == answer
