"""DuckDB reference SQL for the cleaning and scoring queries."""

from tillsight.queries import shop_sql as shop

DROP_GUEST_ROWS = "SELECT * FROM retail_transactions WHERE customer_id IS NOT NULL"
REQUIRE_KEYS = f"SELECT * FROM retail_transactions WHERE {shop.HAS_REQUIRED_KEYS}"
DROP_RETURNS_AND_ADJUSTMENTS = (
    "SELECT * FROM retail_transactions WHERE quantity > 0 AND unit_price > 0"
)
DROP_CANCELLATIONS = (
    "SELECT * FROM retail_transactions WHERE NOT starts_with(invoice_no, 'C')"
)
NORMALIZE_TYPES = shop.typed_lines("retail_transactions", "true")
DEDUP_LINES = f"SELECT DISTINCT * FROM ({NORMALIZE_TYPES})"
CLEAN_TRANSACTIONS = shop.CLEAN

CLEAN_INFERRED_TRANSACTIONS = rf"""
    SELECT DISTINCT id AS customer_id, invoice_no, stock_code, units AS quantity, sold_at AS invoice_date,
           price AS unit_price, country
    FROM (
        SELECT *, try_cast(round(customer_id) AS BIGINT) AS id, try_cast(quantity AS INT) AS units,
               try_cast(unit_price::VARCHAR AS DECIMAL(10,2)) AS price,
               CASE WHEN regexp_full_match(invoice_date, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                        THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
                    WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
                        THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS sold_at,
               invoice_date IS NULL AS undated
        FROM inferred_transactions WHERE {shop.IS_PURCHASE})
    WHERE id IS NOT NULL AND units IS NOT NULL AND price IS NOT NULL AND (undated OR sold_at IS NOT NULL)"""

CUSTOMER_ORDERS = (
    f"SELECT * EXCLUDE (recency_days) FROM ({shop.customer_totals(shop.CLEAN)})"
)
RFM_TABLE = shop.RFM
LATEST_COUNTRY = shop.CUSTOMER_COUNTRIES
RFM_QUANTILE_SCORES = shop.QUINTILE_SCORES
RFM_NTILE_SCORES = f"SELECT {shop.RFM_COLUMNS}, {shop.SCORE_COLUMNS} FROM ({shop.RULE_LABELLED_CUSTOMERS})"
FILTER_SEGMENTS = (
    f"SELECT * FROM ({shop.RULE_LABELLED_CUSTOMERS}) WHERE segment_label = 'At Risk'"
)

RULE_SEGMENTS = f"""
    SELECT {shop.RFM_COLUMNS}, {shop.SCORE_COLUMNS}, r_score + f_score + m_score AS rfm_total, segment_label AS sql_segment_label
    FROM ({shop.RULE_LABELLED_CUSTOMERS}) ORDER BY rfm_total DESC, customer_id"""

_CUSTOMERS_WITH_COUNTRY = f"""
    SELECT {shop.RFM_COLUMNS}, country, segment_label AS global_label
    FROM ({shop.RULE_LABELLED_CUSTOMERS}) JOIN ({shop.CUSTOMER_COUNTRIES}) USING (customer_id)"""
COUNTRY_RFM_SCORES = f"""
    SELECT customer_id, country, count(*) OVER (PARTITION BY country) AS country_customers, {shop.SCORE_COLUMNS},
           segment_label AS local_label, global_label
    FROM ({shop.label_by_rules(_CUSTOMERS_WITH_COUNTRY, "PARTITION BY country")})"""

SPEND_DECILES = f"SELECT *, (ntile(10) OVER (ORDER BY -monetary, customer_id))::INT AS decile FROM ({shop.RFM})"

FREQUENCY_BUCKETS = f"""
    SELECT *, ['1 order (one-time)', '2-4 orders', '5-9 orders', '10+ orders (likely wholesale)']
              [1 + (frequency > 1)::INT + (frequency > 4)::INT + (frequency > 9)::INT] AS frequency_bucket
    FROM ({shop.RFM})"""
