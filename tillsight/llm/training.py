"""Shared training utilities for document classifiers: sampling of labelled texts and sparse logistic regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.frames import bounded_sample


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``doc_id, label`` row per document, dropping nulls and non-binary labels. Conflicts resolve to 1."""
    valid = labels.select("doc_id", F.col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    return valid.groupBy("doc_id").agg(F.max("label").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` documents as ``doc_id, text, label``. Ids and labels are broadcast to avoid shuffling text."""
    matched_labels = clean_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(matched_labels, limit, "doc_id")), "doc_id"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    columns: Sequence[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 1.0,
    num_iterations: int = 100,
) -> tuple[float, np.ndarray]:
    """Fit logistic regression to targets in [0, 1] by coordinate descent, returning the intercept and weights.

    Each column is given as its non-zero row indices and values. Penalties are relative to the summed loss.
    """
    columns = [(np.arange(len(targets)), np.ones(len(targets))), *columns]
    weights = np.zeros(len(columns))
    logits = np.zeros(len(targets))
    step_sizes = np.ones(len(columns))
    for iteration in range(num_iterations):
        # Revisit converged weights only every tenth iteration.
        for j in np.flatnonzero((step_sizes > 1e-3) | (iteration % 10 == 0)):
            (rows, values), weight = columns[j], weights[j]
            probs = sigmoid(logits[rows])
            gradient = values @ (probs - targets[rows]) + ridge * weight
            hessian = (values * values) @ (probs * (1 - probs)) + ridge
            newton_weight = weight - gradient / hessian
            soft_thresholded = np.sign(newton_weight) * max(
                abs(newton_weight) - (lasso / hessian if j else 0), 0
            )
            step = min(max(soft_thresholded - weight, -1.0), 1.0)
            weights[j], step_sizes[j] = weight + step, abs(step)
            logits[rows] += step * values
    return float(weights[0]), weights[1:]
