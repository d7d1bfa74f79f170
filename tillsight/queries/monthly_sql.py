"""DuckDB reference SQL for the monthly queries, fully recomputing each month."""

from tillsight.queries import shop_sql as shop

_ANCHOR_DATE = "max(max(invoice_date)) OVER (PARTITION BY month)"
MONTHLY_RFM = f"""
    WITH lines AS (SELECT *, {shop.MONTH} AS sold_in FROM ({shop.CLEAN}))
    SELECT month, customer_id, {shop.days_between("max(invoice_date)", _ANCHOR_DATE)} AS recency_days,
           count(DISTINCT invoice_no) AS frequency, {shop.REVENUE} AS monetary
    FROM lines JOIN (SELECT DISTINCT sold_in AS month FROM lines) ON sold_in <= month
    GROUP BY month, customer_id"""

RFM_MONTHLY_SNAPSHOTS = shop.label_by_rules(MONTHLY_RFM, "PARTITION BY month")

_SEGMENT_TRANSITIONS = f"""
    WITH snapshots AS (SELECT *, dense_rank() OVER (ORDER BY month) AS run FROM ({RFM_MONTHLY_SNAPSHOTS}))
    SELECT later.*, coalesce(earlier.segment_label, 'New') AS from_label
    FROM snapshots later
    LEFT JOIN snapshots earlier ON earlier.customer_id = later.customer_id AND earlier.run = later.run - 1"""

SEGMENT_MIGRATION = f"""
    SELECT *, {shop.share("customers", 1, "PARTITION BY month, from_label")} AS pct_of_from
    FROM (SELECT month, from_label, segment_label AS to_label, count(*) AS customers,
                 sum(monetary)::DECIMAL(31,2) AS revenue
          FROM ({_SEGMENT_TRANSITIONS}) GROUP BY ALL)"""

SEGMENT_HISTORY_MERGE = f"""
    SELECT customer_id, month AS valid_from, lead(month) OVER (PARTITION BY customer_id ORDER BY month) AS valid_to,
           segment_label, valid_to IS NULL AS is_current
    FROM ({_SEGMENT_TRANSITIONS}) WHERE from_label != segment_label"""

MONTHLY_REFRESH_MERGE = f"""
    SELECT *, CASE WHEN customer_id NOT IN (SELECT customer_id FROM ({shop.CLEAN})) THEN 'new'
                   WHEN customer_id IN (SELECT customer_id FROM ({shop.CLEAN_FEED} EXCEPT {shop.CLEAN})) THEN 'updated'
                   ELSE 'unchanged' END AS status
    FROM ({shop.customer_totals(shop.CLEAN_WITH_FEED)})"""
