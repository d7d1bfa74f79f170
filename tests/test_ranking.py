"""Tests for ranks and scores against Python and pandas references, including with tiny bucket and broadcast limits."""

import random
from decimal import Decimal

import pandas as pd
import pytest

from tests.support import customer_frame, frame, rows
from tillsight.operators import ranking, relational, scoring
from tillsight.operators.relational import create_local_df


@pytest.fixture(params=["roomy", "small bands", "no broadcast"])
def limits(request, monkeypatch):
    if request.param != "roomy":
        monkeypatch.setattr(ranking, "BAND_ROWS", 40)
    if request.param == "no broadcast":
        monkeypatch.setattr(relational, "BROADCAST_ROWS", 2)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: most share one group, a third share one amount, and some values exceed double precision."""
    rng = random.Random(3)
    ids = [*range(1500), *range(2**63 - 200, 2**63), *range(-(2**63), -(2**63) + 100)]

    def random_amount():
        cents = rng.choice(
            [100, 100, rng.randint(-500, 90_000), 10**22 + rng.randint(0, 60), 0, None]
        )
        return cents if cents is None else Decimal(f"{cents}e-2")

    records = [
        (rng.choice(["home"] * 8 + ["", None]), random_amount(), row_id)
        for row_id in ids
    ]
    return create_local_df(
        spark, records, "country string, amount decimal(31,2), id long"
    ).repartition(5)


def sorted_groups(df):
    groups = {}
    for country, amount, row_id in sorted(
        rows(df), key=lambda row: (row[1] is not None, row[1] or 0, row[2])
    ):
        groups.setdefault(country, []).append((amount, row_id))
    return groups


def test_ranks_and_running_totals(skewed, limits):
    expected = {
        (
            country,
            amount,
            row_id,
            rank,
            len(group_rows),
            sum(a or 0 for a, _ in group_rows[:rank]),
        )
        for country, group_rows in sorted_groups(skewed).items()
        for rank, (amount, row_id) in enumerate(group_rows, 1)
    }
    ranked = rows(
        ranking.with_ordinal_rank(
            skewed, ["amount", "id"], ["country"], running="amount"
        )
    )
    assert len(ranked) == len(expected) and {row[:-1] for row in ranked} == expected
    assert {(row[0], row[6]) for row in ranked} == {
        (row[0], row[5]) for row in ranked if row[3] == row[4]
    }


def test_select_rows_at_ranks(skewed, limits):
    selected = ranking.select_rows_at_ranks(
        skewed, ["amount", "id"], ["1", "n DIV 2", "n DIV 2", "n", "n + 1"], ["country"]
    )
    expected = {
        (country, *group_rows[rank - 1], len(group_rows), rank_index)
        for country, group_rows in sorted_groups(skewed).items()
        for rank_index, rank in enumerate(
            [1, len(group_rows) // 2, len(group_rows) // 2, len(group_rows)]
        )
    }
    assert set(rows(selected)) == expected


def test_range_buckets_respect_row_limit(skewed, monkeypatch):
    monkeypatch.setattr(ranking, "BAND_ROWS", 40)
    bucketed = frame(
        ranking._assign_range_buckets(skewed, ["amount", "id"], ["country"])
    )
    assert (
        bucketed.groupby(["country", "_rows_before"], dropna=False).size().max() <= 40
    )


@pytest.mark.parametrize(
    ("by_quantile", "by_equal_groups"),
    [
        ("1", "1"),
        ("15", "12"),
        ("135", "123"),
        ("1123455", "1122345"),
        ("11233455", "11223345"),
    ],
)
def test_quantile_and_ntile_scores_differ_and_break_ties_by_id(
    spark, by_quantile, by_equal_groups
):
    customers = customer_frame(spark, [(3, 1, 10)] * len(by_quantile))
    for scorer, expected in (
        (scoring.rfm_quantile_scores, by_quantile),
        (scoring.rfm_ntile_scores, by_equal_groups),
    ):
        assert (
            "".join(str(row[-1]) for row in sorted(rows(scorer(customers)))) == expected
        )


def test_quantile_scores_match_pandas_qcut(spark, limits):
    rng = random.Random(5)
    values = [
        (rng.randint(0, 40), rng.choice([1, 1, 2, 9]), rng.randint(1, 3000) / 4)
        for _ in range(613)
    ]
    scored = frame(
        scoring.rfm_quantile_scores(customer_frame(spark, values).repartition(3))
    ).sort_values("customer_id")
    bins = (
        scored[["recency_days", "frequency", "monetary"]]
        .astype(float)
        .rank(method="first")
    )
    bins = bins.apply(pd.qcut, q=5, labels=False) + 1
    assert list(scored.r_score) == list(6 - bins.recency_days)
    assert list(scored.f_score) == list(bins.frequency)
    assert list(scored.m_score) == list(bins.monetary)


def test_top_n_keeps_ties_at_cutoff(spark):
    values = [("a", value) for value in (9, 7, 7, 7, 1)] + [
        (None, 2),
        (None, 2),
        (None, 1),
    ]
    top = ranking.top_n_with_ties(
        create_local_df(spark, values, "label string, value int"), ["label"], "value", 2
    )
    assert sorted(rows(top), key=str) == sorted(
        [("a", 9, 1), *[("a", 7, 2)] * 3, *[(None, 2, 1)] * 2], key=str
    )


def test_rank_bins_preserve_cent_precision_at_any_magnitude(spark):
    integer_parts = [
        "-" + "9" * 29,
        "0",
        "9" * 13,
        "1" + "0" * 13,
        "123456789" * 2,
        "9" * 29,
    ]
    amounts = sorted(
        (
            Decimal(f"{integer}.{cents}")
            for integer in integer_parts
            for cents in (97, 98, 99)
        ),
        reverse=True,
    )
    customers = create_local_df(
        spark, enumerate(amounts), "customer_id long, monetary decimal(31,2)"
    )
    binned = scoring.with_rank_bins(
        customers, {"bin": "monetary"}, len(amounts), ranking.equal_group_end
    )
    assert sorted(rows(binned.select("customer_id", "bin"))) == list(
        enumerate(range(len(amounts), 0, -1))
    )
