"""Batch equivalents of the streaming jobs' final output tables, in DuckDB SQL."""

from tillsight.queries import clusters_sql
from tillsight.queries import shop_sql as shop

STREAM_CLEAN_LINES = f"{shop.CLEAN_FEED} EXCEPT {shop.CLEAN}"
STREAM_CUSTOMER_RFM = shop.customer_totals(shop.CLEAN_FEED)
STREAM_MONTHLY_REVENUE = shop.monthly_sales(shop.CLEAN_FEED)

STREAM_DAILY_COUNTRY_REVENUE = f"""
    SELECT invoice_date::DATE AS sale_day, country, count(*) AS line_count,
           count(DISTINCT customer_id) AS customers, {shop.REVENUE} AS revenue
    FROM ({shop.clean_lines("(FROM transaction_feed WHERE received_at <= invoice_date + INTERVAL 72 HOUR)")})
    GROUP BY ALL"""

STREAM_INACTIVITY_ALERTS = f"""
    SELECT customer_id, invoice_date AS last_purchase_date, invoice_date + INTERVAL 76 DAY AS alert_at,
           lead(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS returned_at
    FROM (SELECT DISTINCT customer_id, invoice_date FROM ({shop.CLEAN_FEED}) WHERE invoice_date IS NOT NULL)
    QUALIFY coalesce(returned_at, max(invoice_date) OVER ()) > alert_at"""

STREAM_WINBACK_RETURNS = f"""
    SELECT customer_id, min(invoice_date) AS first_return_at, count(DISTINCT invoice_no) AS orders,
           {shop.REVENUE} AS recovered_revenue, monetary AS historical_spend
    FROM ({shop.CLEAN_FEED}) JOIN ({shop.RULE_LABELLED_CUSTOMERS}) USING (customer_id)
    WHERE segment_label = 'At Risk' AND invoice_date > (SELECT max(invoice_date) FROM ({shop.CLEAN}))
    GROUP BY ALL"""

_FEED_CUSTOMERS = f"""
    FROM ({shop.customer_totals(shop.CLEAN_WITH_FEED)})
    WHERE customer_id IN (SELECT customer_id FROM ({shop.CLEAN_FEED}) WHERE invoice_date IS NOT NULL)"""
STREAM_CLUSTER_SCORING = f"""
    SELECT {shop.RFM_COLUMNS}, segment, label AS segment_label, previous_label
    FROM ({clusters_sql.with_nearest_profile(_FEED_CUSTOMERS)})
    LEFT JOIN ({clusters_sql.CLUSTER_PROFILE}) USING (segment)
    LEFT JOIN (SELECT customer_id, segment_label AS previous_label FROM ({clusters_sql.CLUSTER_LABELLED_CUSTOMERS}))
        USING (customer_id)"""
