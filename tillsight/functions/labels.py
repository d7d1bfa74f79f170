"""Labels for segments and order-count buckets, and the rules that assign them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment names, as they appear in exports and reports.
CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
POTENTIAL = "Potential Loyalists"
AT_RISK = "At Risk"
LOST = "Lost / Churned"
NEEDS_ATTENTION = "Needs Attention"

# Mean recency score thresholds: a cluster is active at or above the first, and inactive below the second.
ACTIVE_SCORE_THRESHOLD = 3.5
INACTIVE_SCORE_THRESHOLD = 3.0

# Order-count buckets with inclusive bounds. Any other count is labelled wholesale.
ORDER_BUCKETS = {
    "1 order (one-time)": (1, 1),
    "2-4 orders": (2, 4),
    "5-9 orders": (5, 9),
}
WHOLESALE_BUCKET = "10+ orders (likely wholesale)"


def rule_label() -> Column:
    """Assign one of four segment labels based on a customer's ``r_score``, ``f_score`` and ``m_score``."""
    return F.expr(f"""CASE
            WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN '{CHAMPIONS}'
            WHEN r_score >= 3 AND f_score >= 3 THEN '{LOYAL}'
            WHEN r_score <= 2 AND f_score >= 3 THEN '{AT_RISK}'
            ELSE '{LOST}'
        END""")


def cluster_label(
    active_threshold: float | str = ACTIVE_SCORE_THRESHOLD,
    inactive_threshold: float | str = INACTIVE_SCORE_THRESHOLD,
) -> Column:
    """Assign one of six segment labels based on a cluster's mean scores ``r``, ``f`` and ``m``.

    Recency determines the activity tier, and customer value determines the label within that tier.
    Each threshold can be a number or a column name.
    """
    active = f"r >= {active_threshold}"
    inactive = f"r < {inactive_threshold}"
    high_value = "(f + m) / 2 >= 3"
    return F.expr(f"""CASE
            WHEN {active} AND f >= 4 AND m >= 4 THEN '{CHAMPIONS}'
            WHEN {active} AND {high_value} THEN '{LOYAL}'
            WHEN {active} THEN '{POTENTIAL}'
            WHEN {inactive} AND {high_value} THEN '{AT_RISK}'
            WHEN {inactive} THEN '{LOST}'
            ELSE '{NEEDS_ATTENTION}'
        END""")


def order_bucket(frequency: str = "frequency") -> Column:
    """Return the bucket label for an order count."""
    when_clauses = " ".join(
        f"WHEN {frequency} BETWEEN {low} AND {high} THEN '{label}'"
        for label, (low, high) in ORDER_BUCKETS.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE '{WHOLESALE_BUCKET}' END")
