"""Tests for association rules and recommendations: brute-force comparisons and shuffle checks."""

import random
from collections import Counter
from itertools import permutations

import pytest

from tests.support import assert_same_rows, rows
from tillsight.models import baskets
from tillsight.operators.relational import create_local_df

LINE_SCHEMA = "customer_id long, invoice_no string, stock_code string"
RULE_SCHEMA = (
    "because_of string, stock_code string, baskets_together long, confidence double"
)


@pytest.fixture(scope="module")
def invoices():
    """Generate invoices where customer 0 buys every item with rules and customer 1 buys only an item with none."""
    rng = random.Random(1)
    codes = [f"A{n}" for n in range(30)]
    return [
        (0, codes),
        (1, ["lone"]),
        *((2 + n % 40, rng.sample(codes, rng.randint(1, 16))) for n in range(120)),
    ]


@pytest.fixture(scope="module")
def clean(spark, invoices):
    lines = [
        (customer, str(n), code)
        for n, (customer, codes) in enumerate(invoices)
        for code in codes
    ]
    return create_local_df(spark, lines + lines[::3], LINE_SCHEMA)


@pytest.fixture(scope="module")
def rules(invoices):
    item_counts = Counter(code for _, codes in invoices for code in codes)
    pair_counts = Counter(
        pair for _, codes in invoices for pair in permutations(codes, 2)
    )
    return [
        (a, b, count, count / item_counts[a])
        for (a, b), count in pair_counts.items()
        if count >= 3
    ]


def test_association_rules_are_independent_of_partitioning(monkeypatch, clean, rules):
    monkeypatch.setattr(baskets, "ARTICLES_PER_STRIP", 4)
    monkeypatch.setattr(baskets, "ROWS_PER_TASK", 50)
    assert_same_rows(rows(baskets.association_rules(clean)), rules)


def test_recommendations_match_brute_force(spark, invoices, clean, rules):
    expected = []
    for customer in range(40):
        purchased, best_rules = {
            code for buyer, codes in invoices if buyer == customer for code in codes
        }, {}
        for antecedent, consequent, *metrics in sorted(
            rules, key=lambda rule: (-rule[3], rule[1], rule[0])
        ):
            if antecedent in purchased and consequent not in purchased:
                best_rules.setdefault(consequent, (antecedent, *metrics))
        expected += [
            (customer, code, rank, *best_rules[code])
            for rank, code in enumerate(list(best_rules)[:2], 1)
        ]
    customers_df = spark.range(40).toDF("customer_id")
    assert_same_rows(
        rows(
            baskets.recommend_items(
                clean, customers_df, create_local_df(spark, rules, RULE_SCHEMA), 2
            )
        ),
        expected,
    )


def test_first_recommendation_pass_ranks_candidates_without_shuffle(
    spark, monkeypatch, capsys, clean, rules
):
    original_leading_offers = baskets._leading_offers
    plans = []

    def capture_plan(candidates_df, count):
        (offers_df := original_leading_offers(candidates_df, count)).explain()
        plans.append(capsys.readouterr().out)
        return offers_df

    monkeypatch.setattr(baskets, "_leading_offers", capture_plan)
    baskets.recommend_items(
        clean,
        spark.range(1, 2).toDF("customer_id"),
        create_local_df(spark, rules, RULE_SCHEMA),
    )
    plan_after_explode, _ = plans[0].split("Generate inline")
    assert "Exchange" not in plan_after_explode
