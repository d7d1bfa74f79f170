"""The retention and A/B test reports in DuckDB SQL."""

from tillsight.queries import shop_sql as shop
from tillsight.queries.clusters_sql import ASSIGN_CLUSTERS
from tillsight.queries.reports_sql import RECENCY_PERCENTILES
from tillsight.queries.shop_sql import RULE_LABELLED_CUSTOMERS, CLEAN, percent, quotient

WINBACK_VALUE = f"""
    SELECT members AS at_risk_customers, {quotient("held", "1", 0)} AS historical_revenue,
           coalesce({percent("held", "revenue", 1)}, 0.0) AS pct_of_total_revenue,
           {quotient("15 * held", "100", 0)} AS recovery_at_15pct,
           {quotient("20 * held", "100", 0)} AS recovery_at_20pct
    FROM (SELECT count(*) FILTER (segment_label = 'At Risk') AS members, sum(monetary) AS revenue,
                 coalesce(sum(monetary) FILTER (segment_label = 'At Risk'), 0) AS held
          FROM ({RULE_LABELLED_CUSTOMERS}))"""

WINBACK_LIST = f"""
    SELECT customer_id, recency_days, frequency, {quotient("monetary", "1", 0)} AS lifetime_spend
    FROM ({RULE_LABELLED_CUSTOMERS}) WHERE segment_label = 'At Risk' ORDER BY -monetary, customer_id LIMIT 50"""

HIGH_VALUE_AT_RISK = f"""
    SELECT {shop.RFM_COLUMNS}, segment_label FROM ({RULE_LABELLED_CUSTOMERS})
    QUALIFY monetary * count(*) OVER () > sum(monetary) OVER () AND segment_label = 'At Risk'
    ORDER BY -monetary, customer_id LIMIT 50"""

REENGAGEMENT_ALERTS = f"""
    SELECT customer_id, customers.segment_label, recency_days, monetary,
           if(recency_days >= p75_days, 'urgent', 'due') AS alert_level, recency_days - median_days AS days_overdue
    FROM ({RULE_LABELLED_CUSTOMERS}) customers
    JOIN ({RECENCY_PERCENTILES}) spread ON spread.segment_label = 'At Risk' AND recency_days >= median_days"""

INACTIVITY_RETURN_RATES = f"""
    WITH visits AS (
        SELECT *, lead(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS next_visit,
               max(invoice_date) OVER () AS latest
        FROM (SELECT DISTINCT customer_id, invoice_date FROM ({CLEAN}) WHERE invoice_date IS NOT NULL))
    SELECT trigger_days, count(customer_id) AS silences, count(DISTINCT customer_id) AS customers,
           count(next_visit) AS ended, {percent("count(next_visit)", "count(customer_id)", 1)} AS pct_ended
    FROM (SELECT unnest([30, 60, 90, 180, 365]) AS trigger_days)
    LEFT JOIN visits ON {shop.days_between("invoice_date", "coalesce(next_visit, latest)")} >= trigger_days
    GROUP BY trigger_days"""

_CUTOFF = "(SELECT max(invoice_date) - INTERVAL 90 DAY FROM lines)"
SEGMENT_BACKTEST = f"""
    WITH lines AS ({CLEAN})
    SELECT segment_label, count(*) AS customers, count(later) AS buyers,
           {percent("count(later)", "count(*)", 1)} AS pct_buyers,
           coalesce(sum(later), 0)::DECIMAL(31,2) AS later_revenue,
           {shop.mean("coalesce(later, 0)", 2)} AS revenue_per_customer
    FROM ({shop.label_by_rules(shop.customer_totals(f"FROM lines WHERE invoice_date <= {_CUTOFF}"))})
    LEFT JOIN (SELECT customer_id, {shop.REVENUE} AS later FROM lines WHERE invoice_date > {_CUTOFF} GROUP BY ALL)
        USING (customer_id)
    GROUP BY segment_label"""

WINBACK_TEST_RESULTS = f"""
    WITH contacts AS (
        SELECT campaign, {shop.TYPED_CUSTOMER_ID} AS id, lower(trim(arm, ' ')) AS side, assigned_at, contact_id
        FROM winback_contacts),
    members AS (
        SELECT *, EXISTS (FROM ({shop.CLEAN_FEED}) WHERE customer_id = id AND invoice_date > assigned_at
                          AND invoice_date <= assigned_at + INTERVAL 30 DAY) AS came_back
        FROM contacts WHERE id IS NOT NULL AND assigned_at IS NOT NULL AND side IN ('offer', 'control')
        QUALIFY row_number() OVER (PARTITION BY campaign, id ORDER BY assigned_at, contact_id) = 1)
    SELECT campaign,
           count(*) FILTER (side = 'offer') AS offer_customers,
           count(*) FILTER (side = 'offer' AND came_back) AS offer_returned,
           offer_returned / nullif(offer_customers, 0) AS offer_rate,
           count(*) FILTER (side = 'control') AS control_customers,
           count(*) FILTER (side = 'control' AND came_back) AS control_returned,
           control_returned / nullif(control_customers, 0) AS control_rate,
           offer_rate - control_rate AS lift,
           lift / nullif(sqrt(var_pop(came_back::INT)
               * (1 / nullif(offer_customers, 0) + 1 / nullif(control_customers, 0))), 0) AS z_score
    FROM members GROUP BY campaign"""


def customers_as_of_days_ago(days: int) -> str:
    """Build a query for customer RFM as of ``days`` days before the latest sale, with spend in the next 90 days."""
    return f"""
        WITH lines AS (SELECT *, max(invoice_date) OVER () - INTERVAL {days} DAY AS cutoff FROM ({CLEAN}))
        SELECT {shop.RFM_COLUMNS}, later IS NULL AS churned, coalesce(later, 0) AS actual_spend
        FROM (SELECT customer_id, {shop.days_between("max(invoice_date)", "max(cutoff)")} AS recency_days,
                     count(DISTINCT invoice_no) AS frequency, {shop.REVENUE} AS monetary
              FROM lines WHERE invoice_date <= cutoff GROUP BY ALL)
        LEFT JOIN (SELECT customer_id, {shop.REVENUE} AS later FROM lines
                   WHERE invoice_date > cutoff AND invoice_date <= cutoff + INTERVAL 90 DAY GROUP BY ALL)
            USING (customer_id)"""


TRAINING_CUSTOMERS = customers_as_of_days_ago(180)
SCORING_CUSTOMERS = customers_as_of_days_ago(90)

COHORT_RETENTION = f"""
    WITH lines AS (
        SELECT *, {shop.MONTH} AS month, min({shop.MONTH}) OVER (PARTITION BY customer_id) AS cohort_month,
               date_diff('month', cohort_month, month)::INT AS months_since
        FROM ({CLEAN}) WHERE invoice_date IS NOT NULL),
    months AS (
        SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers,
               unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM lines))))::INT
               AS months_since
        FROM lines GROUP BY cohort_month),
    cells AS (
        SELECT cohort_month, months_since, cohort_customers, count(DISTINCT customer_id) AS active_customers,
               coalesce({shop.REVENUE}, 0) AS revenue
        FROM months LEFT JOIN lines USING (cohort_month, months_since) GROUP BY ALL)
    SELECT cohort_month, months_since, cohort_customers, active_customers,
           {percent("active_customers", "cohort_customers", 1)} AS pct_active, revenue,
           {quotient("so_far", "cohort_customers", 2)} AS value_per_customer
    FROM (SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS so_far FROM cells)"""

REPEAT_ORDER_FUNNEL = f"""
    WITH orders AS (
        SELECT customer_id, min(invoice_date) AS placed
        FROM ({CLEAN}) WHERE invoice_date IS NOT NULL GROUP BY customer_id, invoice_no)
    SELECT date_trunc('month', times[1])::DATE AS cohort_month, count(*) AS customers,
           count(times[2]) AS reached_second, count(times[3]) AS reached_third,
           {percent("count(times[2])", "count(*)", 1)} AS pct_second,
           {percent("count(times[3])", "count(*)", 1)} AS pct_third,
           median({shop.days_between("times[1]", "times[2]")})::DECIMAL(20,1) AS median_days_to_second,
           median({shop.days_between("times[2]", "times[3]")})::DECIMAL(20,1) AS median_days_to_third
    FROM (SELECT list(placed ORDER BY placed) AS times FROM orders GROUP BY customer_id) GROUP BY cohort_month"""

CROSS_SELL_OFFERS = f"""
    WITH items AS (SELECT DISTINCT customer_id, invoice_no, stock_code FROM ({CLEAN})),
    holding AS (SELECT stock_code AS because_of, count(*) AS baskets FROM items GROUP BY ALL),
    rules AS (
        SELECT a.stock_code AS because_of, b.stock_code, count(*) AS baskets_together
        FROM items a JOIN items b USING (customer_id, invoice_no)
        WHERE a.stock_code != b.stock_code GROUP BY ALL HAVING count(*) >= 3),
    bought AS (
        SELECT DISTINCT customer_id, stock_code AS because_of
        FROM items JOIN ({ASSIGN_CLUSTERS}) USING (customer_id) WHERE segment = 1),
    candidates AS (
        SELECT DISTINCT ON (customer_id, stock_code) *, baskets_together / baskets AS confidence
        FROM (FROM bought JOIN rules USING (because_of) JOIN holding USING (because_of))
        ANTI JOIN items USING (customer_id, stock_code) ORDER BY confidence DESC, because_of)
    SELECT customer_id, stock_code,
           (row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, stock_code))::INT AS offer_rank,
           because_of, baskets_together, confidence
    FROM candidates QUALIFY offer_rank <= 5"""
