"""Customer clustering: select k, profile the clusters and label them by behaviour."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.concurrency import run_in_parallel
from tillsight.functions import exact, labels
from tillsight.operators import features, kmeans, silhouette
from tillsight.operators.relational import join_group_summary, computed, create_local_df
from tillsight.operators.rfm import filter_dated_customers
from tillsight.operators.scoring import rfm_quantile_scores

log = logging.getLogger(__name__)

# Candidate values of k, and the minimum share of customers a cluster should contain.
CLUSTER_COUNTS = (3, 4, 5, 6)
MIN_CLUSTER_SHARE = 0.02

# Typical (recency_days, frequency, monetary) of champions, potential loyalists, at-risk and lost customers.
STANDARD_PROFILES = ((24, 20, 11500), (27, 3, 843), (204, 5.5, 2100), (391, 1.4, 345))
# Index of the recent, low-frequency profile in STANDARD_PROFILES.
NEW_CUSTOMER_SEGMENT = 1

WARNINGS = {
    "has_tiny_cluster": "A cluster holds too few customers to be a useful segment.",
    "has_shared_label": "Several clusters got the same label; look at their profiles.",
    "lacks_at_risk": f"No cluster is {labels.AT_RISK}, so the win-back reports will be empty.",
}


def evaluate_k(
    points: DataFrame, k_values: Sequence[int] = CLUSTER_COUNTS, seed: int = kmeans.SEED
) -> DataFrame:
    """Fit each k below the number of distinct points and return its silhouette, smallest share, cost and centres."""
    models = kmeans.fit(points, k_values, [seed], spare_points=1)
    rows = []
    if models:
        segment_cols = {
            f"segment_{model.k}": kmeans.nearest_centre(model.centres)
            for model in models
        }
        _, *scores = silhouette.mean_silhouettes(
            points.withColumns(segment_cols), list(segment_cols), seed=seed
        ).first()
        rows = [
            (
                model.k,
                score,
                min(model.sizes) / sum(model.sizes),
                sum(model.costs),
                model.centres,
            )
            for model, score in zip(models, scores)
        ]
    schema = "k int, silhouette double, smallest_share double, cost double, centres array<array<double>>"
    return create_local_df(points.sparkSession, rows, schema)


def choose_k(candidates: DataFrame, min_share: float = MIN_CLUSTER_SHARE) -> DataFrame:
    """Flag the k with the best silhouette as ``chosen``, preferring candidates with no cluster below ``min_share``."""
    is_balanced = F.col("smallest_share") >= min_share
    best = candidates.orderBy(
        is_balanced.desc(), F.desc_nulls_last("silhouette"), "k"
    ).first()
    return candidates.withColumn("chosen", F.col("k") == (best.k if best else None))


def cluster_means(
    clustered: DataFrame, within: Sequence[str] = (), extra_aggs: Sequence[str] = ()
) -> DataFrame:
    """Compute each segment's size, revenue, mean RFM values and mean scores (``r``, ``f``, ``m``), plus ``extra_aggs``."""
    base_aggs = (
        "count(*) AS customers",
        "avg(recency_days) AS avg_recency_days",
        "avg(frequency) AS avg_orders",
        "double(sum(monetary)) / count(*) AS avg_spend",
        "avg(r_score) AS r",
        "avg(f_score) AS f",
        "avg(m_score) AS m",
    )
    revenue = exact.exact_sum("monetary").alias("revenue")
    return clustered.groupBy(*within, "segment").agg(
        *map(F.expr, (*base_aggs, *extra_aggs)), revenue
    )


def label_clusters(means: DataFrame) -> DataFrame:
    """Add ``label``, derived from each cluster's behaviour and independent of its ID."""
    return means.withColumn("label", labels.cluster_label())


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Return each segment's size, means and label, ordered by ascending average recency."""
    return (
        label_clusters(cluster_means(clustered))
        .drop("revenue")
        .orderBy("avg_recency_days", "segment")
    )


def join_segment_labels(
    clustered: DataFrame, profile: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add the label of each customer's segment as ``segment_label``."""
    join_keys = [*within, "segment"]
    return join_group_summary(
        clustered,
        profile.selectExpr(*join_keys, "label AS segment_label"),
        join_keys,
        "left",
    )


def label_customers(clustered: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Label each segment from its customers' scores, and join the labels back to the customers."""
    means = cluster_means(clustered.filter("segment IS NOT NULL"), within)
    return join_segment_labels(clustered, label_clusters(means), within)


def smallest_cluster_share(clustered: DataFrame) -> DataFrame:
    """Return one row with the fraction of customers in the smallest segment."""
    return (
        clustered.groupBy("segment")
        .count()
        .selectExpr("min(count) / sum(count) AS smallest_share")
    )


def label_checks(profile: DataFrame, min_share: float = MIN_CLUSTER_SHARE) -> DataFrame:
    """Return one row of quality flags for a :func:`cluster_profile`, logging a warning for each flag that is set."""
    checks = computed(
        profile.selectExpr(
            "int(count(*)) AS clusters",
            "min(customers) / sum(customers) AS smallest_share",
            f"coalesce(min(customers) < {min_share} * sum(customers), false) AS has_tiny_cluster",
            "count(DISTINCT label) < count(*) AS has_shared_label",
            f"count_if(label = '{labels.AT_RISK}') = 0 AS lacks_at_risk",
        )
    )
    flags = checks.first()
    for flag, warning in WARNINGS.items():
        if flags[flag]:
            log.warning(warning)
    return checks


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters, cluster centres and labels for segmenting customers without refitting."""

    scaling: features.ScalingParams
    centres: Sequence[Sequence[float]]
    labels: Sequence[str | None] = ()

    SCHEMA = "means array<double>, deviations array<double>, centres array<array<double>>, labels array<string>"

    @classmethod
    def from_profiles(
        cls, rfm: DataFrame, profiles: Sequence[Sequence[float]] = STANDARD_PROFILES
    ) -> "SegmentModel":
        """Build a model that uses ``profiles`` as its centres, with scaling fitted on ``rfm``."""
        scaling = features.fit_scaling(
            features.with_log_features(filter_dated_customers(rfm))
        )
        return cls(scaling, [scaling.point(profile) for profile in profiles])

    @classmethod
    def from_frame(cls, df: DataFrame) -> "SegmentModel":
        row = df.first()
        return cls(
            features.ScalingParams(row.means, row.deviations), row.centres, row.labels
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark, [(*self.scaling, self.centres, self.labels)], self.SCHEMA
        )

    def assign(self, rfm: DataFrame) -> DataFrame:
        """Return dated customers with their features, nearest ``segment`` and ``distance``; empty without centres."""
        points = features.rfm_points(rfm, self.scaling)
        if not self.centres:
            return points.selectExpr("*", "0 AS segment", "0D AS distance").limit(0)
        return kmeans.assign_clusters(points, self.centres)

    def named_by(self, profile: DataFrame) -> "SegmentModel":
        """Return a copy of the model with labels from a cluster profile. Empty segments get None."""
        label_by_segment = dict(profile.select("segment", "label").collect())
        return replace(
            self,
            labels=[
                label_by_segment.get(segment) for segment in range(len(self.centres))
            ],
        )

    def named_after(self, scores: DataFrame) -> "SegmentModel":
        """Return a copy of the model with labels derived from the given scored customers."""
        return self.named_by(label_clusters(cluster_means(self.assign(scores))))

    def label(self, rfm: DataFrame) -> DataFrame:
        """Return dated customers with their ``segment`` and the model's ``segment_label``."""
        label_array = F.lit(list(self.labels)).cast("array<string>")
        return self.assign(rfm).select(
            *rfm.columns,
            "segment",
            F.get(label_array, "segment").alias("segment_label"),
        )


def label_by_profiles(
    rfm: DataFrame, profiles: Sequence[Sequence[float]] = STANDARD_PROFILES
) -> DataFrame:
    """Build the full scored table using ``profiles`` as cluster centres instead of fitting k-means."""
    scores, model = run_in_parallel(
        rfm.sparkSession,
        lambda: rfm_quantile_scores(rfm),
        lambda: SegmentModel.from_profiles(rfm, profiles),
    )
    return model.named_after(scores).label(scores)


def fit_best_model(
    rfm: DataFrame, k_values: Sequence[int] = CLUSTER_COUNTS
) -> tuple[SegmentModel, DataFrame]:
    """Return the model for the best k and all candidates. With too few distinct customers, it has no centres."""
    scaling = features.fit_scaling(
        features.with_log_features(filter_dated_customers(rfm))
    )
    candidates = choose_k(evaluate_k(features.rfm_points(rfm, scaling), k_values))
    best = candidates.filter("chosen").first()
    return SegmentModel(scaling, best.centres if best else []), candidates


def cluster_customers(
    rfm: DataFrame, k_values: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Assign each dated customer a ``segment`` using the best k."""
    model, _ = fit_best_model(rfm, k_values)
    return model.assign(rfm).select(*rfm.columns, "segment")


class Segmentation(NamedTuple):
    scored: DataFrame
    model: SegmentModel
    candidates: DataFrame
    profile: DataFrame


def segment_customers(
    rfm: DataFrame, k_values: Sequence[int] = CLUSTER_COUNTS
) -> Segmentation:
    """Score the dated customers, cluster them using the best k and label the clusters."""
    scores, (model, candidates) = run_in_parallel(
        rfm.sparkSession,
        lambda: rfm_quantile_scores(rfm),
        lambda: fit_best_model(rfm, k_values),
    )
    profile = computed(cluster_profile(model.assign(scores)))
    model = model.named_by(profile)
    return Segmentation(model.label(scores), model, candidates, profile)
