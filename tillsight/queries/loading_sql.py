"""DuckDB reference SQL for the tables written by the loading queries."""

from tillsight.queries.customers_sql import DROP_GUEST_ROWS
from tillsight.queries.shop_sql import RFM

LOAD_ONCE = DROP_GUEST_ROWS
DATABASE_RFM_EXCHANGE = RFM

APPEND_RAW_DELIVERIES = """
    SELECT delivery, rows_received, rows_received - rows_appended AS guest_rows, rows_appended,
           (sum(rows_appended) OVER (ORDER BY delivery != 'history', delivery))::BIGINT AS table_rows
    FROM (SELECT 'history' AS delivery, count(*) AS rows_received, count(customer_id) AS rows_appended
          FROM retail_transactions
          UNION ALL
          SELECT strftime(received_at, '%Y-%m'), count(DISTINCT feed_id),
                 count(DISTINCT feed_id) FILTER (customer_id IS NOT NULL)
          FROM transaction_feed GROUP BY 1)"""
