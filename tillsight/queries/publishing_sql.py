"""DuckDB reference SQL for the export and dashboard queries."""

from tillsight.queries import shop_sql as shop
from tillsight.queries.clusters_sql import CLUSTER_LABELLED_CUSTOMERS

SCORED_CSV_EXPORT = CLUSTER_LABELLED_CUSTOMERS

SEGMENT_AUDIENCE_EXPORT = f"""
    SELECT {shop.RFM_COLUMNS}, segment_label, country FROM ({shop.RULE_LABELLED_CUSTOMERS}) JOIN ({shop.CUSTOMER_COUNTRIES}) USING (customer_id)
    WHERE segment_label IN ('Champions', 'Loyal Customers', 'At Risk')"""

DASHBOARD_PANELS = f"""
    SELECT grouped_by, segment_name, count(*) AS customers, sum(monetary)::DECIMAL(31,2) AS revenue,
           {shop.mean("recency_days", 1, 20, half_even=True)} AS avg_recency_days,
           {shop.mean("frequency", 1, 20, half_even=True)} AS avg_frequency,
           {shop.mean("monetary", 1, half_even=True)} AS avg_monetary
    FROM (SELECT *, unnest(['segment_label', 'segment']) AS grouped_by,
                 unnest([segment_label, segment::VARCHAR]) AS segment_name
          FROM ({CLUSTER_LABELLED_CUSTOMERS}))
    GROUP BY ALL ORDER BY grouped_by, avg_monetary DESC, segment_name"""

_BY_LABEL = f"FROM ({DASHBOARD_PANELS}) WHERE grouped_by = 'segment_label'"
CUSTOMERS_PER_SEGMENT = (
    f"SELECT segment_name, customers {_BY_LABEL} ORDER BY customers DESC, 1"
)
REVENUE_PER_SEGMENT = f"SELECT segment_name, revenue {_BY_LABEL} ORDER BY 1"
SEGMENT_PROFILE = f"SELECT segment_name, avg_recency_days, avg_frequency, avg_monetary {_BY_LABEL} ORDER BY 4 DESC, 1"

CUSTOMER_LOOKUP = rf"""
    SELECT request_id,
           CASE WHEN id_text IS NULL OR id_text = '' THEN 'empty' WHEN digits = '' THEN 'invalid'
                WHEN customer_id IS NULL THEN 'not_found' ELSE 'found' END AS outcome,
           wanted AS customer_id, recency_days, frequency, monetary, {shop.SCORE_COLUMNS}, segment_label
    FROM (SELECT *, regexp_extract(id_text, '^[\s\pZ]*({shop.NUMBER_PATTERN})[\s\pZ]*$', 1) AS digits,
                 try_cast(trunc(try_cast(digits AS DOUBLE)) AS BIGINT) AS wanted
          FROM lookup_requests)
    LEFT JOIN ({shop.RULE_LABELLED_CUSTOMERS}) ON customer_id = wanted"""

BI_SALES_MART = f"""
    WITH articles AS (
        SELECT stock_code, first(description ORDER BY lines DESC, description) AS description
        FROM (SELECT stock_code, description, count(*) AS lines
              FROM retail_transactions WHERE description != '' GROUP BY ALL)
        GROUP BY stock_code)
    SELECT sales.*, (quantity::DECIMAL(20,0) * unit_price)::DECIMAL(31,2) AS revenue,
           homes.country AS customer_country, segment_label, description, {shop.MONTH} AS month
    FROM ({shop.CLEAN}) sales JOIN ({shop.CUSTOMER_COUNTRIES}) homes USING (customer_id)
    LEFT JOIN ({CLUSTER_LABELLED_CUSTOMERS}) USING (customer_id) LEFT JOIN articles USING (stock_code)"""
