"""Tests for clustering models against brute-force references: invariants, cost and recovery of known clusters."""

import logging

import numpy as np
import pandas as pd
import pytest

from tests import brute_force as brute
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    customer_frame,
    frame,
    rows,
    sql_frame,
)
from tillsight.operators import features, kmeans, segmentation
from tillsight.operators.relational import create_local_df
from tillsight.queries import monthly_sql, shop_sql

POINT_COLUMNS = list(features.POINT)
PROFILE_LOGS = np.log1p(segmentation.STANDARD_PROFILES)


@pytest.fixture(scope="module")
def customers(shop):
    return sql_frame(f"{shop_sql.DATED_CUSTOMERS} ORDER BY customer_id", shop)


@pytest.fixture(scope="module")
def points(customers):
    return brute.standardize(brute.log_rfm_values(customers))


def point_frame(spark, coordinates, segments=None):
    records = [
        (i, x, 0.0, 0.0, segments[i] if segments else 0)
        for i, x in enumerate(coordinates)
    ]
    return create_local_df(
        spark,
        records,
        f"customer_id long, {' double, '.join(POINT_COLUMNS)} double, segment int",
    )


def assert_cost_near_best(points, segments, k, slack=1.05):
    assert set(segments) == set(range(k))
    assert (
        pd.DataFrame(points)
        .assign(segment=segments)
        .groupby([0, 1, 2])
        .segment.nunique()
        == 1
    ).all()
    assert brute.cost(points, segments) <= slack * brute.best_kmeans_cost(points, k)


def assert_kmeans_invariants(points, centroids):
    """Assert k-means invariants and return each point's segment and squared distance to its centroid."""
    distances = brute.pairwise_distances(points, centroids)
    segments = distances.argmin(axis=1)
    assert_cost_near_best(points, segments, len(centroids))
    for segment, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(points[segments == segment].mean(axis=0) - centroid) <= 0.05
        )
    return segments, distances.min(axis=1) ** 2


def test_kmeans_fit_reports_cluster_sizes_and_costs(run, shop, points):
    fit = frame(run("kmeans_fit", shop)).sort_values("segment")
    segments, costs = assert_kmeans_invariants(points, fit[POINT_COLUMNS].to_numpy())
    assert list(fit.customers) == list(np.bincount(segments))
    assert list(fit.cost) == pytest.approx(np.bincount(segments, costs))


def test_warm_start_matches_reference_lloyd(run, shop, customers, points):
    centroids, iterations = brute.run_lloyd(
        points, brute.standardize(PROFILE_LOGS, brute.log_rfm_values(customers))
    )
    distances = brute.pairwise_distances(points, centroids)
    fit = frame(run("kmeans_warm_start", shop)).sort_values("segment")
    assert fit[POINT_COLUMNS].to_numpy() == pytest.approx(centroids)
    assert list(fit.customers) == list(
        np.bincount(distances.argmin(axis=1), minlength=4)
    )
    assert fit.cost.sum() == pytest.approx((distances.min(axis=1) ** 2).sum())
    assert set(fit.iloc[:, -1]) == {iterations}


def test_choose_cluster_count_scores_candidates_and_selects_best_k(run, shop, points):
    candidates = frame(run("choose_cluster_count", shop))
    assert list(candidates.k) == [3, 4, 5, 6]
    for candidate in candidates.itertuples():
        segments, costs = assert_kmeans_invariants(points, np.vstack(candidate.centres))
        assert candidate.cost == pytest.approx(costs.sum())
        assert candidate.smallest_share == pytest.approx(
            np.bincount(segments).min() / len(points)
        )
        assert candidate.silhouette == pytest.approx(
            brute.silhouette_scores(points, segments).mean(), abs=1e-6
        )
    best = max(
        candidates.itertuples(),
        key=lambda row: (row.smallest_share >= 0.02, row.silhouette),
    )
    assert list(candidates.k[candidates.chosen]) == [best.k]
    assignments = frame(run("cluster_customers", shop)).sort_values("customer_id")
    assert_cost_near_best(points, assignments.segment.to_numpy(), best.k)


@pytest.mark.parametrize(
    ("candidates", "winner"),
    [
        ([(3, 0.40, 0.10), (4, 0.45, 0.02), (5, 0.60, 0.019)], 4),
        ([(3, 0.40, 0.01), (4, 0.50, 0.01)], 4),
        ([(4, 0.50, 0.10), (3, 0.50, 0.10), (5, None, 0.10)], 3),
    ],
)
def test_choose_k(spark, candidates, winner):
    candidates_df = create_local_df(
        spark, candidates, "k int, silhouette double, smallest_share double"
    )
    assert rows(segmentation.choose_k(candidates_df).where("chosen").select("k")) == [
        (winner,)
    ]


def test_segment_customers_matches_reference(run, shop, points):
    result = run("segment_customers", shop)
    assert_matches_sql(
        result.drop("segment", "segment_label"), shop_sql.QUINTILE_SCORES, shop
    )
    scored = frame(result).sort_values("customer_id", ignore_index=True)
    assert_cost_near_best(points, scored.segment.to_numpy(), scored.segment.nunique())
    assert list(scored.segment_label) == list(brute.segment_labels(scored))


def test_kmeans_invariants_hold_for_log_and_raw_features(run, shop, customers, points):
    feature_matrices = {
        "log": points,
        "raw": brute.standardize(customers[brute.RFM_COLUMNS].to_numpy(float)),
    }
    fits = frame(run("feature_transform_comparison", shop)).sort_values("segment")
    for name, matrix in feature_matrices.items():
        fit = fits[fits.features == name]
        segments, _ = assert_kmeans_invariants(matrix, fit[POINT_COLUMNS].to_numpy())
        assert list(fit.share) == pytest.approx(np.bincount(segments) / len(matrix))
    assert list(fits.too_small) == list(fits.share < 0.02)
    assert fits[fits.features == "raw"].too_small.any()


def test_cluster_stability_counts_label_agreement_across_seeds(run, shop, points):
    fits = frame(run("cluster_stability", shop)).sort_values(
        ["seed", "customer_id"], ignore_index=True
    )
    assert set(fits.seed) == {42, 43, 44, 45, 46}
    rfm_values = sql_frame(shop_sql.DATED_CUSTOMERS, shop)
    for _, fit in fits.groupby("seed"):
        assert_cost_near_best(points, fit.segment.to_numpy(), 4)
        assert list(fit.segment_label) == list(
            brute.segment_labels(fit.merge(rfm_values))
        )
    assert list(fits.agreeing_fits) == list(
        fits.groupby(["customer_id", "segment_label"]).seed.transform("count")
    )


def test_country_models_require_minimum_distinct_points(run, shop, customers):
    result = run("country_cluster_models", shop)
    countries_sql = f"SELECT customer_id, country FROM ({shop_sql.DATED_CUSTOMERS}) JOIN ({shop_sql.CUSTOMER_COUNTRIES}) USING (customer_id)"
    assert_matches_sql(result.select("customer_id", "country"), countries_sql, shop)
    for _, group in frame(result).merge(customers).groupby("country", dropna=False):
        if len(group.drop_duplicates(brute.RFM_COLUMNS)) < 30:
            assert group[["segment", "segment_label"]].isna().all(axis=None)
        else:
            assert_cost_near_best(
                brute.standardize(brute.log_rfm_values(group)),
                group.segment.to_numpy(int),
                4,
                slack=1.15,
            )
            assert list(group.segment_label) == list(brute.segment_labels(group))


def test_monthly_tracking_matches_independent_monthly_fits(run, shop):
    expected, previous_segments = [], {}
    for month, snapshot in sql_frame(monthly_sql.MONTHLY_RFM, shop).groupby("month"):
        points = brute.standardize(brute.log_rfm_values(snapshot))
        centroids, _ = brute.run_lloyd(
            points, brute.standardize(PROFILE_LOGS, brute.log_rfm_values(snapshot))
        )
        snapshot = snapshot.assign(
            segment=brute.pairwise_distances(points, centroids).argmin(axis=1)
        )
        snapshot = snapshot.assign(
            label=brute.segment_labels(snapshot),
            before=snapshot.customer_id.map(previous_segments),
        )
        for (segment, label), group in snapshot.groupby(["segment", "label"]):
            num_retained = (group.before == segment).sum()
            num_new = group.before.isna().sum()
            transition_counts = (
                num_retained,
                len(group) - num_retained - num_new,
                num_new,
            )
            expected.append(
                (
                    month,
                    segment,
                    label,
                    len(group),
                    group.monetary.sum(),
                    *transition_counts,
                )
            )
        previous_segments = dict(zip(snapshot.customer_id, snapshot.segment))
    assert_same_rows(rows(run("monthly_cluster_tracking", shop)), expected)


def test_silhouette_estimates_are_close_to_exact_scores(run, shop, points):
    estimates = frame(run("approx_customer_silhouette", shop)).sort_values(
        "customer_id"
    )
    exact = brute.silhouette_scores(points, estimates.segment.to_numpy())
    errors = np.abs(estimates.silhouette.to_numpy() - exact)
    assert np.quantile(errors, 0.99) <= 0.05 and errors.max() <= 0.15
    assert rows(run("sampled_silhouette", shop)) == [
        (len(points), pytest.approx(exact.mean(), abs=1e-6))
    ]


def make_clustered_customers(spark):
    rng = np.random.default_rng(2)
    centroids = [(24, 20, 11500), (27, 3, 843), (204, 6, 2100), (391, 1, 345)]
    rfm_values = np.repeat(centroids, 600, axis=0) * rng.uniform(0.9, 1.1, (2400, 3))
    rfm_values[:4, 2] = 300_000
    return customer_frame(spark, [(round(r), round(f), m) for r, f, m in rfm_values])


def test_recovers_known_segments_regardless_of_partitioning(spark):
    customers_df = make_clustered_customers(spark)
    first, second = (
        frame(
            segmentation.segment_customers(
                customers_df.repartition(num_partitions)
            ).scored
        ).sort_values("customer_id")
        for num_partitions in (1, 7)
    )
    assert list(first.segment) == list(np.repeat(range(4), 600)) == list(second.segment)
    assert list(first.segment_label[::600]) == [
        "Champions",
        "Potential Loyalists",
        "At Risk",
        "Lost / Churned",
    ]


def test_fit_returns_no_model_with_fewer_than_k_distinct_points(spark):
    points_df = point_frame(spark, [0, 1, 2] * 50)
    assert kmeans.fit(points_df, [4]) == []
    assert [model.sizes for model in kmeans.fit(points_df, [3])] == [[50, 50, 50]]
    assert segmentation.evaluate_k(points_df).isEmpty()


def test_fit_handles_dense_points_with_distant_outlier(spark):
    coordinates = [i * 1e-6 for i in range(1500)] + [50]
    (model,) = kmeans.fit(point_frame(spark, coordinates), [4])
    assert all(model.sizes) and sum(model.sizes) == 1501
    assert sum(model.costs) <= 1.01 * brute.cost(
        np.array(coordinates), np.arange(1501) // 500
    )


@pytest.mark.parametrize("kind", ["spread", "three_prices"])
def test_fit_is_robust_to_monetary_outlier(spark, kind):
    rng = np.random.default_rng(3)
    recency, spend = rng.choice([0, 30], 3000), rng.lognormal(5, 1, 3000)
    if kind == "three_prices":
        recency, spend = 0 * recency, rng.choice([100, 110, 120], 3000) + rng.uniform(
            0, 5, 3000
        )
    customers_df = customer_frame(
        spark, [*((int(r), 1, m) for r, m in zip(recency, spend)), (0, 1, 20_000_000)]
    )
    points_df = features.standardize_features(customers_df, columns=brute.RFM_COLUMNS)
    (model,) = kmeans.fit(points_df, [4])
    assert_kmeans_invariants(
        frame(points_df)[POINT_COLUMNS].to_numpy(), np.array(model.centres)
    )


def test_warm_start_leaves_empty_cluster_centroid_unchanged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MODELS_PER_PASS", 1)
    initial_models = [
        kmeans.Clustering([[1, 0, 0], [1, 0, 0], [x, 0, 0]]) for x in (99, 3)
    ]
    far_model, near_model = kmeans.refine_clusters(
        point_frame(spark, [0, 1, 5]), initial_models
    )
    assert (far_model.centres[2], far_model.sizes) == ([99, 0, 0], [1, 2, 0])
    assert near_model.centres[2] == [5, 0, 0]


def test_scaling_uses_population_stddev_and_zeroes_constant_features(spark):
    customers_df = customer_frame(
        spark, [(days, 3, 0.1) for days in (0, 1, 4, 6)]
    ).repartition(3)
    scaling = features.fit_scaling(customers_df, brute.RFM_COLUMNS)
    assert scaling.deviations == [pytest.approx(2.384848), 0, 0]
    assert set(
        rows(features.rfm_points(customers_df).select("frequency_z", "monetary_z"))
    ) == {(0, 0)}


def test_labels_are_independent_of_centroid_order(spark):
    customers_df = make_clustered_customers(spark)
    forward, backward = (
        rows(
            segmentation.label_by_profiles(
                customers_df, segmentation.STANDARD_PROFILES[::step]
            ).drop("segment")
        )
        for step in (1, -1)
    )
    assert_same_rows(forward, backward)


def test_label_checks_warn_without_failing(spark, caplog):
    profile_df = create_local_df(
        spark, [(1, "Champions"), (99, "Champions")], "customers long, label string"
    )
    with caplog.at_level(logging.WARNING):
        assert rows(segmentation.label_checks(profile_df)) == [
            (2, 0.01, True, True, True)
        ]
    assert caplog.messages == list(segmentation.WARNINGS.values())


def test_refine_clusters_batches_points_into_blocks(spark, monkeypatch):
    checkpointed_dfs = []
    original_checkpoint = kmeans.checkpoint
    monkeypatch.setattr(
        kmeans,
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[-1],
    )
    feature_exprs = (f"double(id) AS {column}" for column in POINT_COLUMNS)
    points_df = spark.range(0, 40_000, 1, 1).selectExpr(
        "int(id % 2) AS month", *feature_exprs
    )
    fits = kmeans.refine_clusters(
        points_df,
        [kmeans.Clustering([[0, 0, 0]], (month,)) for month in (0, 1)],
        ["month"],
    )
    assert [(fit.sizes, fit.centres) for fit in fits] == [
        ([20_000], [[mean] * 3]) for mean in (19_999, 20_000)
    ]
    assert [blocks_df.count() for blocks_df in checkpointed_dfs] == [4]
