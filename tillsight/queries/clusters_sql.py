"""DuckDB reference SQL for the standard model queries."""

from tillsight.queries import shop_sql as shop

_FEATURE_COLUMNS = {
    "recency": "recency_days",
    "frequency": "frequency",
    "monetary": "monetary",
}
_PROFILES = """
    FROM (VALUES (0, 24, 20, 11500), (1, 27, 3, 843), (2, 204, 5.5, 2100), (3, 391, 1.4, 345))
         profiles(segment, recency_days, frequency, monetary)"""


def _with_logs(customers_sql: str) -> str:
    log_exprs = ", ".join(
        f"ln(1 + {column}::DOUBLE) AS log_{feature}"
        for feature, column in _FEATURE_COLUMNS.items()
    )
    return f"SELECT *, {log_exprs} FROM ({customers_sql})"


def _with_scaled_features(customers_sql: str) -> str:
    stats_exprs = ", ".join(
        f"avg(log_{feature}) AS mean_{feature}, stddev_pop(log_{feature}) AS spread_{feature}"
        for feature in _FEATURE_COLUMNS
    )
    z_score_exprs = ", ".join(
        f"if(spread_{feature} > 0, (log_{feature} - mean_{feature}) / spread_{feature}, 0) AS {feature}_z"
        for feature in _FEATURE_COLUMNS
    )
    return f"""
        SELECT logs.*, {z_score_exprs}
        FROM ({_with_logs(customers_sql)}) logs, (SELECT {stats_exprs} FROM ({_with_logs(shop.DATED_CUSTOMERS)}))"""


def with_nearest_profile(customers_sql: str) -> str:
    """Build SQL adding each customer's segment and centroid distance under the standard model, scaled on the history."""
    squared_distance = " + ".join(
        f"(points.{feature}_z - centres.{feature}_z) ^ 2"
        for feature in _FEATURE_COLUMNS
    )
    return f"""
        SELECT points.*, first(segment ORDER BY {squared_distance}, segment) AS segment, sqrt(min({squared_distance})) AS distance
        FROM ({_with_scaled_features(customers_sql)}) points, ({_with_scaled_features(_PROFILES)}) centres
        GROUP BY ALL"""


def cluster_label_expr(
    active_threshold: str = "3.5", inactive_threshold: str = "3"
) -> str:
    """Build an aggregate expression that labels a cluster from the exact sums of its customers' scores."""
    is_high_value = "sum(f_score + m_score - 6) >= 0"
    return f"""
        CASE WHEN sum(r_score - {active_threshold}) >= 0
                 THEN if(sum(f_score - 4) >= 0 AND sum(m_score - 4) >= 0, 'Champions',
                         if({is_high_value}, 'Loyal Customers', 'Potential Loyalists'))
             WHEN sum(r_score - {inactive_threshold}) < 0 THEN if({is_high_value}, 'At Risk', 'Lost / Churned')
             ELSE 'Needs Attention' END"""


ASSIGNED_SCORES = with_nearest_profile(shop.QUINTILE_SCORES)

LOG_FEATURES = _with_logs(shop.RFM)
RFM_FEATURES = f"SELECT * EXCLUDE (recency_days, frequency, monetary) FROM ({_with_scaled_features(shop.DATED_CUSTOMERS)})"
ASSIGN_CLUSTERS = f"SELECT customer_id, segment, distance FROM ({with_nearest_profile(shop.DATED_CUSTOMERS)})"

CLUSTER_PROFILE = f"""
    SELECT segment, count(*) AS customers, avg(recency_days) AS avg_recency_days, avg(frequency) AS avg_orders,
           avg(monetary::DOUBLE) AS avg_spend, avg(r_score) AS r, avg(f_score) AS f, avg(m_score) AS m,
           {cluster_label_expr()} AS label
    FROM ({ASSIGNED_SCORES}) GROUP BY segment ORDER BY avg_recency_days, segment"""

LABEL_CHECKS = f"""
    SELECT count(*)::INT AS clusters, min(customers) / sum(customers) AS smallest_share,
           (smallest_share < 0.02) IS TRUE AS has_tiny_cluster, count(DISTINCT label) < clusters AS has_shared_label,
           bool_or(label = 'At Risk') IS NOT TRUE AS lacks_at_risk
    FROM ({CLUSTER_PROFILE})"""

SMALLEST_CLUSTER_SHARE = f"SELECT smallest_share FROM ({LABEL_CHECKS})"

CLUSTER_LABELLED_CUSTOMERS = f"""
    SELECT {shop.RFM_COLUMNS}, {shop.SCORE_COLUMNS}, segment, label AS segment_label
    FROM ({ASSIGNED_SCORES}) JOIN ({CLUSTER_PROFILE}) USING (segment)"""
