"""Brute-force reference implementations for verifying results that cannot be expressed in SQL."""

import re

import numpy as np
import pandas as pd

from tillsight.sources.invoice_csv import NULL_MARKERS

RFM_COLUMNS = ["recency_days", "frequency", "monetary"]


def standardize(values: np.ndarray, reference: np.ndarray | None = None) -> np.ndarray:
    reference = values if reference is None else reference
    scale = np.where(np.ptp(reference, axis=0) > 0, reference.std(axis=0), np.inf)
    return (values - reference.mean(axis=0)) / scale


def log_rfm_values(customers: pd.DataFrame) -> np.ndarray:
    return np.log1p(customers[RFM_COLUMNS].to_numpy(float))


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def run_lloyd(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centroids and the iteration count."""
    for iteration in range(1, 301):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        updated = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centroids)
            ]
        )
        shift, centroids = ((updated - centroids) ** 2).sum(), updated
        if shift <= 1e-4:
            return centroids, iteration
    return centroids, 300


def cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == i] - points[labels == i].mean(axis=0)) ** 2).sum()
        for i in set(labels)
    )


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            sq_distances = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        costs.append(
            cost(
                points,
                pairwise_distances(points, run_lloyd(points, centroids)[0]).argmin(
                    axis=1
                ),
            )
        )
    return min(costs)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = []
    for point, label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        n_peers = (labels == label).sum() - 1
        intra = distances[labels == label].sum() / max(n_peers, 1)
        inter = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append(
            (inter - intra) / max(intra, inter)
            if n_peers and max(intra, inter)
            else 0.0
        )
    return np.array(scores)


def segment_labels(customers: pd.DataFrame) -> pd.Series:
    """Return each customer's segment label, using pandas rank quintiles computed over the given customers."""
    customers = customers.sort_values("customer_id")
    quintiles = (
        customers[RFM_COLUMNS]
        .astype(float)
        .rank(method="first")
        .apply(pd.qcut, q=5, labels=False)
        + 1
    )
    means = quintiles.groupby(customers["segment"]).transform("mean")
    is_recent = 6 - means.recency_days >= 3.5
    is_inactive = 6 - means.recency_days < 3
    is_high_value = means.frequency + means.monetary >= 6
    is_top_tier = (means.frequency >= 4) & (means.monetary >= 4)
    cases = {
        "Champions": is_recent & is_top_tier,
        "Loyal Customers": is_recent & is_high_value,
        "Potential Loyalists": is_recent,
        "At Risk": is_inactive & is_high_value,
        "Lost / Churned": is_inactive,
    }
    return pd.Series(
        np.select(list(cases.values()), list(cases), "Needs Attention"), customers.index
    ).sort_index()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (~labels).sum()
    )


def split_record(text: str) -> list[str] | None:
    """Parse a CSV record into fields character by character. Return None on an unterminated quote."""
    fields, pos = [], 0
    while True:
        quoted_text = ""
        if text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos >= len(text):
                    return None
                quoted_text += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        end = (text + ",").index(",", pos)
        fields.append(quoted_text + text[pos:end])
        if end == len(text):
            return fields
        pos = end + 1


def _classify(text: str) -> tuple[str, tuple | None]:
    fields = split_record(text)
    if not text:
        return "empty", None
    if len(fields or ()) != 8:
        return "malformed", None
    values = [None if field in NULL_MARKERS else field for field in fields]
    for index, field_type in ((3, int), (5, float), (6, float)):
        if values[index] is not None:
            try:
                values[index] = field_type(
                    re.fullmatch(r"[ 0-9eE.+-]+", values[index])[0]
                )
            except (TypeError, ValueError):
                return "malformed", None
    if not -(2**63) <= (values[3] or 0) < 2**63:
        return "malformed", None
    return "guest" if values[6] is None else "loadable", tuple(values)


def classify_archive(archive: list[tuple]) -> list[tuple]:
    """Return (file_name, accepted, outcome, record, values) for each archived line."""
    result, accepted_by_file = [], {}
    for file_name, _, content in sorted(archive):
        text = content.decode("latin-1")
        if file_name not in accepted_by_file:
            accepted_by_file[file_name] = len(split_record(text) or ()) == 8
            outcome, values = "header", None
        else:
            outcome, values = (
                _classify(text) if accepted_by_file[file_name] else ("refused", None)
            )
        result.append((file_name, accepted_by_file[file_name], outcome, text, values))
    return result
