"""The business reports in DuckDB SQL."""

from tillsight.queries import shop_sql as shop
from tillsight.queries.customers_sql import FREQUENCY_BUCKETS, SPEND_DECILES
from tillsight.queries.shop_sql import (
    RULE_LABELLED_CUSTOMERS,
    CLEAN,
    MONTH,
    REVENUE,
    mean,
    percent,
    quotient,
    share,
)

_TOTAL_SPEND = "coalesce(sum(monetary), 0)::DECIMAL(31,2)"
_LABELLED_LINES = f"({CLEAN}) JOIN ({RULE_LABELLED_CUSTOMERS}) USING (customer_id)"

REVENUE_CONCENTRATION = f"""
    SELECT decile, customers, {quotient("spend", "1", 0)} AS revenue, {share("spend", 1)} AS pct_of_revenue,
           {percent("sum(spend) OVER (ORDER BY decile)", "sum(spend) OVER ()", 1)} AS cumulative_pct_of_revenue
    FROM (SELECT decile, count(*) AS customers, {_TOTAL_SPEND} AS spend FROM ({SPEND_DECILES}) GROUP BY ALL)
    ORDER BY decile"""

CUSTOMER_SPEND_RANKING = f"""
    SELECT customer_id, monetary, row_number() OVER by_spend AS spend_rank, decile,
           (sum(monetary) OVER by_spend)::DECIMAL(31,2) AS cumulative_revenue,
           {percent("sum(monetary) OVER by_spend", "sum(monetary) OVER ()", 2)} AS cumulative_pct
    FROM ({SPEND_DECILES}) WINDOW by_spend AS (ORDER BY -monetary, customer_id)"""

TOP_FRACTION_SHARE = f"""
    SELECT count(*) AS total_customers, {_TOTAL_SPEND} AS total_revenue,
           coalesce({percent("sum(monetary) FILTER (is_top)", _TOTAL_SPEND, 1, half_even=True)}, 0.0) AS top_share
    FROM (SELECT *, row_number() OVER (ORDER BY -monetary) <= greatest(1, count(*) OVER () // 10) AS is_top
          FROM ({shop.RFM}))"""

HEADLINE_KPIS = f"""
    SELECT total_customers, {quotient("total_revenue", "1", 0, half_even=True)} AS total_revenue,
           top_share AS top_10pct_share
    FROM ({TOP_FRACTION_SHARE})"""

FREQUENCY_BUCKET_SHARES = f"""
    SELECT frequency_bucket, count(*) AS customers, {share("count(*)", 1)} AS pct_of_customers,
           {share(_TOTAL_SPEND, 1)} AS pct_of_revenue
    FROM ({FREQUENCY_BUCKETS}) GROUP BY frequency_bucket ORDER BY any_value(frequency)"""

TYPICAL_CUSTOMER_VALUE = f"""
    SELECT coalesce(frequency_bucket, 'All') AS frequency_bucket, count(*) AS customers,
           {mean("monetary", 2)} AS mean_spend,
           round(quantile_cont(monetary::DECIMAL(36,7), 0.5), 4)::DECIMAL(31,2) AS median_spend,
           round(quantile_cont(monetary::DECIMAL(36,7), 0.9), 4)::DECIMAL(31,2) AS p90_spend,
           {quotient(_TOTAL_SPEND, "sum(frequency)", 2)} AS avg_order_value
    FROM ({FREQUENCY_BUCKETS}) GROUP BY ROLLUP (frequency_bucket) HAVING count(*) > 0"""

SEGMENT_BREAKDOWN = f"""
    SELECT segment_label, count(*) AS customers, {share("count(*)", 1)} AS pct_of_customers,
           {quotient(_TOTAL_SPEND, "1", 0)} AS total_revenue, {share(_TOTAL_SPEND, 1)} AS pct_of_revenue,
           {mean("recency_days", 0)}::INT AS avg_recency_days, {mean("frequency", 1, 20)} AS avg_orders,
           {mean("monetary", 0)} AS avg_spend
    FROM ({RULE_LABELLED_CUSTOMERS}) GROUP BY 1 ORDER BY total_revenue DESC, 1"""

SEGMENT_SUMMARY = f"""
    SELECT segment_label, count(*) AS customer_count, {mean("recency_days", 1, 20)} AS avg_recency_days,
           {mean("frequency", 1, 20)} AS avg_frequency, {mean("monetary", 2)} AS avg_monetary,
           {_TOTAL_SPEND} AS total_revenue
    FROM ({RULE_LABELLED_CUSTOMERS}) GROUP BY 1 ORDER BY total_revenue DESC, 1"""

SEGMENT_CONTRIBUTION = f"""
    SELECT segment_label, customer_count, total_revenue AS segment_revenue,
           {share("total_revenue", 2)} AS pct_of_total_revenue, {share("customer_count", 2)} AS pct_of_customers
    FROM ({SEGMENT_SUMMARY}) ORDER BY total_revenue DESC, 1"""

COMPARE_SEGMENTS = f"""
    SELECT segment_label, customer_count AS customers, avg_recency_days AS avg_recency, avg_frequency, avg_monetary
    FROM ({SEGMENT_SUMMARY}) WHERE segment_label IN ('Champions', 'Lost / Churned')"""

RECENCY_PERCENTILES = f"""
    SELECT segment_label, days[1]::INT AS min_days, round(days[2])::INT AS p25_days,
           round(days[3])::INT AS median_days, round(days[4])::INT AS p75_days, days[5]::INT AS max_days
    FROM (SELECT segment_label, quantile_cont(recency_days, [0, 0.25, 0.5, 0.75, 1]) AS days
          FROM ({RULE_LABELLED_CUSTOMERS}) GROUP BY ALL)
    ORDER BY median_days NULLS LAST, 1"""

TOP_CUSTOMERS_PER_SEGMENT = f"""
    SELECT customer_id, segment_label, monetary, frequency, recency_days, (rank() OVER by_spend)::INT AS rank_in_segment
    FROM ({RULE_LABELLED_CUSTOMERS}) WINDOW by_spend AS (PARTITION BY segment_label ORDER BY -monetary)
    QUALIFY rank_in_segment <= 10 ORDER BY 2, 6, 1"""

RF_SCORE_MATRIX = f"""
    SELECT r_score, f_score, count(*) AS customer_count, {mean("monetary", 2)} AS avg_monetary
    FROM ({shop.QUINTILE_SCORES}) GROUP BY ALL ORDER BY ALL DESC"""

COUNTRY_SEGMENT_BREAKDOWN = f"""
    SELECT country, segment_label, count(*) AS customer_count, {_TOTAL_SPEND} AS segment_revenue
    FROM ({RULE_LABELLED_CUSTOMERS}) JOIN ({shop.CUSTOMER_COUNTRIES}) USING (customer_id) GROUP BY ALL ORDER BY 1 NULLS LAST, 4 DESC, 2"""

SEGMENT_MONTHLY_REVENUE = f"""
    SELECT *, {share("revenue", 1, "PARTITION BY month")} AS pct_of_month
    FROM (SELECT {MONTH} AS month, segment_label, count(DISTINCT customer_id) AS active_customers,
                 count(DISTINCT invoice_no) AS orders, {REVENUE} AS revenue
          FROM {_LABELLED_LINES} GROUP BY ALL)"""

SEGMENT_TOP_PRODUCTS = f"""
    SELECT *, (rank() OVER (PARTITION BY segment_label ORDER BY -revenue))::INT AS rank_in_segment
    FROM (SELECT segment_label, stock_code, {REVENUE} AS revenue, sum(quantity)::BIGINT AS units,
                 count(DISTINCT customer_id) AS buyers
          FROM {_LABELLED_LINES} GROUP BY ALL)
    QUALIFY rank_in_segment <= 10"""

_RETURNS = shop.typed_lines(
    "retail_transactions",
    f"{shop.HAS_REQUIRED_KEYS} AND quantity < 0 AND unit_price > 0",
)
SEGMENT_RETURNS_EXPOSURE = f"""
    SELECT coalesce(segment_label, 'No purchase') AS segment_label, {_TOTAL_SPEND} AS gross_revenue,
           coalesce(sum(refund), 0)::DECIMAL(31,2) AS refunds,
           (gross_revenue - refunds)::DECIMAL(31,2) AS net_revenue, count(refund) AS customers_with_returns
    FROM ({RULE_LABELLED_CUSTOMERS})
    FULL JOIN (SELECT customer_id, -{REVENUE} AS refund FROM (SELECT DISTINCT * FROM ({_RETURNS})) GROUP BY ALL)
        USING (customer_id)
    GROUP BY 1"""

MONTHLY_REVENUE = shop.monthly_sales(CLEAN)

TOP_COUNTRIES = f"""
    SELECT country, customers, {quotient("sold", "1", 0)} AS revenue, {share("sold", 1)} AS pct_of_revenue
    FROM (SELECT country, {REVENUE} AS sold, count(DISTINCT customer_id) AS customers FROM ({CLEAN}) GROUP BY ALL)
    ORDER BY revenue DESC, country NULLS LAST LIMIT 10"""

COUNTRY_MONTHLY_SHARE = f"""
    SELECT *, {share("revenue", 2, "PARTITION BY month")} AS pct_of_month, {share("revenue", 2)} AS pct_of_total
    FROM (SELECT {MONTH} AS month, country, {REVENUE} AS revenue FROM ({CLEAN}) GROUP BY ALL)"""

# Exact distinct counts, as a baseline for the sketch estimates.
EXACT_ACTIVE_CUSTOMERS = f"""
    SELECT ['month_country', 'month', 'country', 'all'][1 + grouping(month, country)] AS grain, month, country,
           count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS orders, {REVENUE} AS revenue
    FROM (SELECT *, {MONTH} AS month FROM ({CLEAN})) GROUP BY CUBE (month, country) HAVING count(*) > 0"""
