"""Boundary-value tests for rounding, parsing, date arithmetic and labelling rules."""

import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import rows
from tillsight.functions import calendar, exact, labels, parsing
from tillsight.operators.relational import create_local_df


def evaluate(spark, schema, inputs, expression):
    inputs = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        value
        for (value,) in rows(create_local_df(spark, inputs, schema).select(expression))
    ]


def assert_expression_cases(spark, schema, expression, cases):
    assert dict(zip(cases, evaluate(spark, schema, cases, expression))) == cases


def test_ratio_avoids_double_rounding(spark):
    pairs = [
        (4_999_996, 100_000_000),
        (1, 4),
        (3, 4),
        (250_000_001, 10**9),
        (-1, 4),
        (1, 0),
    ]
    half_up = evaluate(spark, "a long, b long", pairs, exact.ratio("a", "b", 1))
    half_even = evaluate(
        spark, "a long, b long", pairs, exact.ratio("a", "b", 1, half_even=True)
    )
    assert list(map(str, half_up)) == ["0.0", "0.3", "0.8", "0.3", "-0.3", "None"]
    assert list(map(str, half_even)) == ["0.0", "0.2", "0.8", "0.3", "-0.2", "None"]


cents = st.one_of(st.integers(-2000, 2000), st.integers(-(10**26), 10**26))


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(st.tuples(cents, cents.filter(bool)), min_size=20, max_size=60),
    st.integers(0, 2),
    st.booleans(),
)
def test_ratio_matches_fraction_arithmetic(spark, pairs, places, half_even):
    def expected_ratio(numerator, denominator):
        scaled = abs(Fraction(numerator, denominator)) * 10**places
        rounded = round(scaled) if half_even else math.floor(scaled + Fraction(1, 2))
        return Fraction(
            rounded if numerator * denominator > 0 else -rounded, 10**places
        )

    amounts = [
        (Decimal(f"{numerator}e-2"), Decimal(f"{denominator}e-2"))
        for numerator, denominator in pairs
    ]
    ratio = exact.ratio("a", "b", places, half_even=half_even)
    assert evaluate(spark, "a decimal(31,2), b decimal(31,2)", amounts, ratio) == [
        expected_ratio(*pair) for pair in pairs
    ]


def test_parses_ids_from_text(spark):
    valid = {
        "42.0": 42,
        " 42 ": 42,
        "0042": 42,
        "+42.": 42,
        "4.2e1": 42,
        "2.5": 3,
        "-2.5": -3,
        ".4": 0,
    }
    boundaries = {
        f"{2**63 - 1}.4": 2**63 - 1,
        f"{2**63 - 1}.5": None,
        "9007199254740993.0": 9007199254740993,
    }
    invalid = dict.fromkeys(
        [
            "",
            " ",
            "NaN",
            "Infinity",
            "12,5",
            "4 2",
            "12d",
            "٤٢",
            "1e-999999999",
            "9" * 60,
            None,
        ]
    )
    assert_expression_cases(
        spark, "text string", parsing.id_from_text("text"), valid | boundaries | invalid
    )


def test_parses_timestamps_from_text(spark):
    expected = datetime(2024, 3, 7, 9, 5)
    valid = dict.fromkeys(
        ["2024-03-07 09:05:00", "3/7/2024 9:05", "03/07/2024 09:05"], expected
    )
    invalid = [
        "2024-03-07",
        "2024-03-07T09:05:00",
        "2023-02-29 09:05:00",
        "2024-03-07 24:00:00",
        "13/7/2024 9:05",
    ]
    invalid += [
        "3/7/24 9:05",
        "3/7/2024 9:60",
        "3/7/2024 9:05\n",
        "0000-01-01 00:00:00",
        "2024-03-07 09:05:60",
        "",
    ]
    assert_expression_cases(
        spark,
        "text string",
        parsing.time_from_text("text"),
        valid | dict.fromkeys(invalid),
    )


def test_elapsed_days_counts_whole_days_ignoring_dst(spark):
    cases = {
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 3, 1)): 1,
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11, 2, 30)): 1,
        (datetime(2024, 11, 2, 12, 0, 0, 1), datetime(2024, 11, 3, 12)): 0,
    }
    assert_expression_cases(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        calendar.elapsed_days("a", "b"),
        cases,
    )


def test_cluster_label_boundaries(spark):
    cases = {
        (3.5, 4, 4): "Champions",
        (3.5, 4, 3.99): "Loyal Customers",
        (3.5, 2, 4): "Loyal Customers",
        (3.5, 3, 2.99): "Potential Loyalists",
        (3.49, 5, 5): "Needs Attention",
        (3, 1, 1): "Needs Attention",
        (2.99, 3, 2.99): "Lost / Churned",
        (2.6, 3, 3): "At Risk",
        (1, 5 / 3, 13 / 3): "At Risk",
    }
    assert_expression_cases(
        spark, "r double, f double, m double", labels.cluster_label(), cases
    )


def test_null_scores_are_labelled_lost(spark):
    assert evaluate(
        spark,
        "r_score int, f_score int, m_score int",
        [(None,) * 3],
        labels.rule_label(),
    ) == [labels.LOST]


def test_rule_label_boundaries(spark):
    cases = {
        (4, 4, 4): "Champions",
        (5, 5, 3): "Loyal Customers",
        (3, 5, 5): "Loyal Customers",
        (2, 3, 1): "At Risk",
        (5, 2, 5): "Lost / Churned",
    }
    assert_expression_cases(
        spark, "r_score int, f_score int, m_score int", labels.rule_label(), cases
    )


@pytest.mark.parametrize(
    ("orders", "start"),
    [(1, "1 "), (2, "2-4"), (4, "2-4"), (5, "5-9"), (9, "5-9"), (10, "10+")],
)
def test_order_buckets(spark, orders, start):
    assert evaluate(spark, "frequency long", [orders], labels.order_bucket())[
        0
    ].startswith(start)
