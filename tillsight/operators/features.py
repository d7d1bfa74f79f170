"""Clustering features. Each customer is represented as a point of three standardised RFM features."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.relational import join_group_summary
from tillsight.operators.rfm import filter_dated_customers
from tillsight.schemas import MEASURES

LOG_COLUMNS = ("log_recency", "log_frequency", "log_monetary")
POINT = ("recency_z", "frequency_z", "monetary_z")


class ScalingParams(NamedTuple):
    """Means and population standard deviations of the three features. A zero-variance feature scales to 0."""

    means: Sequence[float]
    deviations: Sequence[float]

    def point(self, rfm_values: Sequence[float]) -> list[float]:
        """Log-transform and standardise one customer's recency, frequency and monetary values."""
        logs = (math.log1p(max(value, 0)) for value in rfm_values)
        return [
            (log - mean) / stddev if stddev else 0.0
            for log, mean, stddev in zip(logs, *self)
        ]


def with_log_features(rfm: DataFrame) -> DataFrame:
    """Add log-transformed features, which keep a few wholesale accounts from dominating the distances."""
    log_exprs = (
        f"log1p(if({value} < 0, 0D, double({value}))) AS {name}"
        for value, name in zip(MEASURES, LOG_COLUMNS)
    )
    return rfm.selectExpr("*", *log_exprs)


def compute_scaling_stats(
    features: DataFrame,
    columns: Sequence[str] = LOG_COLUMNS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with the ``means`` and standard ``deviations`` of the columns."""
    means = ", ".join(f"coalesce(avg(double({name})), 0)" for name in columns)
    # Floating-point error can give a constant column a tiny standard deviation, so check min < max.
    stddevs = ", ".join(
        f"if(min({name}) < max({name}), stddev_pop({name}), 0)" for name in columns
    )
    return features.groupBy(*within).agg(
        F.expr(f"array({means}) AS means"), F.expr(f"array({stddevs}) AS deviations")
    )


def fit_scaling(
    features: DataFrame, columns: Sequence[str] = LOG_COLUMNS
) -> ScalingParams:
    return ScalingParams(*compute_scaling_stats(features, columns).first())


def _z_score_exprs(
    columns: Sequence[str], means: Sequence[str], stddevs: Sequence[str]
) -> list[str]:
    return [
        f"if({stddev} = 0, 0D, try_divide(double({column}) - {mean}, {stddev})) AS {name}"
        for column, mean, stddev, name in zip(columns, means, stddevs, POINT)
    ]


def standardize_features(
    features: DataFrame,
    scaling: ScalingParams | None = None,
    columns: Sequence[str] = LOG_COLUMNS,
) -> DataFrame:
    """Add z-score columns, fitting the scaling parameters on ``features`` unless ``scaling`` is given."""
    scaling = scaling or fit_scaling(features, columns)
    means, stddevs = ([f"({value!r}D)" for value in values] for values in scaling)
    return features.selectExpr("*", *_z_score_exprs(columns, means, stddevs))


def standardize_within(
    features: DataFrame, scaling_stats: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Add z-score columns using the per-group statistics from :func:`compute_scaling_stats`."""
    means, stddevs = (
        [f"{name}[{axis}]" for axis in range(len(POINT))]
        for name in ScalingParams._fields
    )
    return join_group_summary(features, scaling_stats, within).selectExpr(
        *features.columns, *_z_score_exprs(LOG_COLUMNS, means, stddevs)
    )


def rfm_points(rfm: DataFrame, scaling: ScalingParams | None = None) -> DataFrame:
    """Return customers that have a purchase date, with log features and z-scores added."""
    return standardize_features(with_log_features(filter_dated_customers(rfm)), scaling)
