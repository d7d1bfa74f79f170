"""DuckDB reference SQL for the transaction history and segmentation quality checks."""

from tillsight.queries import clusters_sql
from tillsight.queries import shop_sql as shop
from tillsight.queries.customers_sql import DROP_GUEST_ROWS

_STAGES = {
    "raw": "FROM retail_transactions",
    "loaded": DROP_GUEST_ROWS,
    "clean": shop.CLEAN,
    "rfm": shop.RFM,
    "scored": shop.QUINTILE_SCORES,
}
STAGE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS row_count FROM ({query})"
    for stage, query in _STAGES.items()
)

CLEANING_AUDIT = f"""
    WITH survivors AS (
        SELECT [count(*), count(customer_id), count(*) FILTER ({shop.HAS_REQUIRED_KEYS}),
                count(*) FILTER ({shop.HAS_REQUIRED_KEYS} AND quantity > 0),
                count(*) FILTER ({shop.HAS_REQUIRED_KEYS} AND quantity > 0 AND unit_price > 0),
                count(*) FILTER ({shop.IS_PURCHASE}), count({shop.TYPED_CUSTOMER_ID}) FILTER ({shop.IS_PURCHASE}),
                (SELECT count(*) FROM ({shop.CLEAN})), 0] AS remaining
        FROM retail_transactions)
    SELECT ['guest', 'missing_key', 'bad_quantity', 'bad_price', 'cancelled', 'unreadable_id', 'duplicate', 'kept']
               [step] AS outcome,
           remaining[step] - remaining[step + 1] AS line_count,
           coalesce({shop.percent("line_count", "remaining[1]", 2)}, 0.0) AS pct_of_lines,
           10 * remaining[8] < 7 * remaining[1] AS too_many_dropped
    FROM survivors, range(1, 9) steps(step)"""

INVOICE_CONFLICTS = f"""
    SELECT invoice_no, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_date::DATE) AS sale_days,
           count(DISTINCT country) AS countries, count(*) AS line_count, {shop.REVENUE} AS revenue
    FROM ({shop.CLEAN}) GROUP BY invoice_no HAVING customers > 1 OR sale_days > 1 OR countries > 1"""

LABEL_THRESHOLD_REVIEW = f"""
    SELECT recent_from, quiet_below, segment_label, count(*)::INT AS clusters, sum(members)::BIGINT AS customers,
           sum(spend)::DECIMAL(31,2) AS revenue
    FROM (SELECT recent_from, quiet_below, count(*) AS members, sum(monetary) AS spend,
                 {clusters_sql.cluster_label_expr("recent_from", "quiet_below")} AS segment_label
          FROM ({clusters_sql.ASSIGNED_SCORES}), (SELECT unnest([3.00, 3.50, 4.00]) AS recent_from),
               (SELECT unnest([2.50, 2.75, 3.00]) AS quiet_below)
          GROUP BY recent_from, quiet_below, segment)
    GROUP BY ALL"""

RULE_VS_CLUSTER_LABELS = f"""
    SELECT rule_label, cluster_label, customers, revenue,
           {shop.share("customers", 1, "PARTITION BY rule_label")} AS pct_of_rule_label, scores_differ
    FROM (SELECT a.segment_label AS rule_label, coalesce(b.segment_label, 'Unscored') AS cluster_label,
                 count(*) AS customers, sum(a.monetary)::DECIMAL(31,2) AS revenue,
                 count(*) FILTER (a.r_score != b.r_score OR a.f_score != b.f_score OR a.m_score != b.m_score)
                     AS scores_differ
          FROM ({shop.RULE_LABELLED_CUSTOMERS}) a LEFT JOIN ({clusters_sql.CLUSTER_LABELLED_CUSTOMERS}) b USING (customer_id)
          GROUP BY ALL)"""

RFM_DRIFT = f"""
    WITH measured AS (
        SELECT is_baseline, unnest(['recency_days', 'frequency', 'monetary']) AS measure,
               unnest([recency_days, frequency, monetary]) AS amount
        FROM (SELECT true AS is_baseline, * FROM ({shop.RFM})
              UNION ALL SELECT false, {shop.RFM_COLUMNS} FROM ({shop.customer_totals(shop.CLEAN_WITH_FEED)}))
        WHERE recency_days IS NOT NULL),
    limits AS (
        SELECT measure, [sorted[ceil(j * len(sorted) / 5)::BIGINT] FOR j IN [1, 2, 3, 4]] AS thresholds
        FROM (SELECT measure, list(amount ORDER BY amount) AS sorted FROM measured WHERE is_baseline GROUP BY ALL)),
    binned AS (
        SELECT measure, 1 + len([t FOR t IN thresholds IF t < amount])::INT AS bin,
               count(*) FILTER (is_baseline) AS baseline_customers,
               count(*) FILTER (NOT is_baseline) AS current_customers
        FROM measured JOIN limits USING (measure) GROUP BY 1, 2)
    SELECT * EXCLUDE (b, c), (c - b) * ln(c / b) AS drift
    FROM (SELECT *, nullif(baseline_customers, 0) / sum(baseline_customers) OVER (PARTITION BY measure) AS b,
                 nullif(current_customers, 0) / sum(current_customers) OVER (PARTITION BY measure) AS c
          FROM binned)"""
