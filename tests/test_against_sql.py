"""Tests that each query with reference SQL returns the same schema and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, sql_for
from tillsight.queries.catalog import QUERIES

ORDERED_QUERIES = {
    "cluster_profile",
    "country_segment_breakdown",
    "customers_per_segment",
    "dashboard_panels",
    "frequency_bucket_shares",
    "high_value_at_risk",
    "monthly_revenue",
    "recency_percentiles",
    "revenue_concentration",
    "revenue_per_segment",
    "rf_score_matrix",
    "rule_segments",
    "segment_breakdown",
    "segment_contribution",
    "segment_profile",
    "segment_summary",
    "top_countries",
    "top_customers_per_segment",
    "winback_list",
}


@pytest.fixture(scope="module")
def comparisons(run, request):
    """Run the selected comparisons and return their completed futures. Concurrency keeps cores busy on small tables."""

    def compare(name, data_dir):
        assert_matches_sql(
            run(name, data_dir), sql_for(name), data_dir, name in ORDERED_QUERIES
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["shop"]): pool.submit(
                compare, case["name"], request.getfixturevalue(case["shop"])
            )
            for case in cases
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if sql_for(name)])
@pytest.mark.parametrize("shop", ["sample_shop", "awkward_shop", "empty_shop"])
def test_query_matches_reference_sql(comparisons, name, shop):
    comparisons[name, shop].result()
