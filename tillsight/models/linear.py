"""Generalised linear models, fitted with MLlib and scored with plain SQL.

A model is a small table of terms and coefficients, so it is stored like any other table, can be read
by an analyst, and scores inside whole-stage code generation.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.relational import create_local_df

# Customer features used by the models. The frequency term is bounded, so an account with millions of
# orders is scored like any other frequent buyer instead of causing extreme extrapolation.
BEHAVIOUR_FEATURES = (
    "log1p(recency_days)",
    "sqrt(recency_days)",
    "pow(frequency, -0.5)",
    "log1p(double(monetary) / frequency)",
)

# Approximates an infinite intercept when the training data contains only one outcome.
_SATURATED_LOGIT = 30.0


class LinearModel(NamedTuple):
    """Coefficients by term. A term is an SQL expression over the customer's columns; ``1`` is the intercept."""

    coefficients: Mapping[str, float]

    @classmethod
    def from_frame(cls, df: DataFrame) -> "LinearModel":
        return cls(dict(df.collect()))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark, self.coefficients.items(), "term string, coefficient double"
        )

    def _predictor(self) -> str:
        """Return SQL for the linear predictor, which is null if the model had no training data."""
        return (
            " + ".join(
                f"{weight!r}D * ({term})" for term, weight in self.coefficients.items()
            )
            or "double(NULL)"
        )

    def probability(self) -> Column:
        return F.expr(f"1 / (1 + exp(-({self._predictor()})))")

    def amount(self) -> Column:
        return F.expr(f"exp({self._predictor()})")


def _fit_glm(
    training: DataFrame,
    terms: Sequence[str],
    label: str,
    weight: str,
    family: str,
    ridge: float,
) -> dict:
    """Fit coefficients by iteratively reweighted least squares, which takes a few passes where L-BFGS takes dozens."""
    examples = training.select(
        array_to_vector(F.array(*(F.expr(f"double({term})") for term in terms))).alias(
            "features"
        ),
        F.expr(f"double({label}) AS label"),
        F.expr(f"double({weight}) AS weight"),
    )
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=ridge, tol=1e-3, maxIter=100
    )
    model = regression.fit(examples)
    return {
        "1": model.intercept,
        **dict(zip(terms, model.coefficients.toArray().tolist())),
    }


def fit_logistic_regression(
    training: DataFrame, label: str, terms: Sequence[str] = BEHAVIOUR_FEATURES
) -> LinearModel:
    """Fit a logistic regression on a boolean label, with a ridge penalty inversely proportional to the row count."""
    num_examples, positive_rate = training.selectExpr(
        "count(*)", f"avg(int({label}))"
    ).first()
    if not num_examples:
        return LinearModel({})
    if positive_rate in (0, 1):
        return LinearModel(
            {"1": _SATURATED_LOGIT if positive_rate else -_SATURATED_LOGIT}
        )
    return LinearModel(
        _fit_glm(training, terms, label, "1", "binomial", ridge=1 / num_examples)
    )


def fit_poisson_regression(
    training: DataFrame,
    label: str,
    base: str,
    terms: Sequence[str] = BEHAVIOUR_FEATURES,
) -> LinearModel:
    """Fit a Poisson regression on an amount that is often 0, using a positive ``base`` as the exposure.

    Predictions are non-negative and sum to the training total. The rate ``label / base`` is fitted with
    ``base`` as the weight, because the equivalent fit with an offset is poorly initialised and may not converge.
    """
    mean = training.selectExpr(f"avg(double({label}))").first()[0]
    if not mean:
        return LinearModel({} if mean is None else {"1": -_SATURATED_LOGIT})
    rate_coefficients = _fit_glm(
        training, terms, f"double({label}) / ({base})", base, "poisson", ridge=1e-4
    )
    return LinearModel({**rate_coefficients, f"ln({base})": 1.0})
