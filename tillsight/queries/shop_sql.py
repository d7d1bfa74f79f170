"""Reference implementations of the shared stages in DuckDB SQL, using global windows and integer arithmetic."""

RFM_COLUMNS = "customer_id, recency_days, frequency, monetary"
SCORE_COLUMNS = "r_score, f_score, m_score"
MONTH = "date_trunc('month', invoice_date)::DATE"
REVENUE = "sum(quantity::DECIMAL(20,0) * unit_price)::DECIMAL(31,2)"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TYPED_CUSTOMER_ID = (
    rf"if(regexp_full_match(customer_id, '\s*{NUMBER_PATTERN}\s*'), "
    "try_cast(try_cast(customer_id AS DECIMAL(38,0)) AS BIGINT), NULL)"
)
HAS_REQUIRED_KEYS = (
    "customer_id IS NOT NULL AND invoice_no IS NOT NULL AND stock_code IS NOT NULL"
)
IS_PURCHASE = f"{HAS_REQUIRED_KEYS} AND quantity > 0 AND unit_price > 0 AND NOT starts_with(invoice_no, 'C')"


def quotient(
    numerator: str,
    denominator: str,
    scale: int,
    precision: int = 31,
    half_even: bool = False,
) -> str:
    """Build a SQL expression that divides non-negative amounts with exact rounding."""
    dividend = f"((({numerator})::DECIMAL(34,2) * 100)::HUGEINT * {10**scale})"
    divisor = f"nullif((({denominator})::DECIMAL(34,2) * 100)::HUGEINT, 0)"
    unscaled_value = f"(2 * {dividend} + {divisor}) // (2 * {divisor})"
    if half_even:
        unscaled_value += f" - (2 * {dividend} % (4 * {divisor}) = {divisor})::INT"
    return f"(({unscaled_value})::DECIMAL(34,0) * {10**-scale})::DECIMAL({precision},{scale})"


def percent(
    numerator: str, denominator: str, scale: int, half_even: bool = False
) -> str:
    return quotient(f"100 * ({numerator})", denominator, scale, scale + 3, half_even)


def share(measure: str, scale: int, window: str = "") -> str:
    return percent(measure, f"sum({measure}) OVER ({window})", scale)


def mean(expr: str, scale: int, precision: int = 31, half_even: bool = False) -> str:
    return quotient(f"sum({expr})", f"count({expr})", scale, precision, half_even)


def days_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)::INT"


def typed_lines(raw: str, condition: str) -> str:
    return f"""
        SELECT {TYPED_CUSTOMER_ID} AS customer_id, invoice_no, stock_code, quantity, invoice_date, unit_price, country
        FROM {raw} WHERE {condition} AND (customer_id IS NULL OR {TYPED_CUSTOMER_ID} IS NOT NULL)"""


def clean_lines(raw: str) -> str:
    return f"SELECT DISTINCT * FROM ({typed_lines(raw, IS_PURCHASE)})"


def customer_totals(lines_sql: str) -> str:
    return f"""
        SELECT customer_id, max(invoice_date) AS last_purchase_date,
               {days_between("max(invoice_date)", "max(max(invoice_date)) OVER ()")} AS recency_days,
               count(DISTINCT invoice_no) AS frequency, {REVENUE} AS monetary
        FROM ({lines_sql}) GROUP BY customer_id"""


def label_by_rules(customers_sql: str, partition: str = "") -> str:
    sort_keys = {
        "r_score": "-recency_days NULLS FIRST",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    score_exprs = ", ".join(
        f"(ntile(5) OVER ({partition} ORDER BY {key}, customer_id))::INT AS {name}"
        for name, key in sort_keys.items()
    )
    return f"""
        SELECT *, CASE WHEN least({SCORE_COLUMNS}) > 3 THEN 'Champions'
                       WHEN f_score > 2 THEN if(r_score > 2, 'Loyal Customers', 'At Risk')
                       ELSE 'Lost / Churned' END AS segment_label
        FROM (SELECT *, {score_exprs} FROM ({customers_sql}))"""


def monthly_sales(lines_sql: str) -> str:
    return f"""
        SELECT {MONTH} AS month, count(DISTINCT customer_id) AS active_customers,
               count(DISTINCT invoice_no) AS orders, {REVENUE} AS revenue
        FROM ({lines_sql}) GROUP BY ALL ORDER BY month NULLS LAST"""


CLEAN = clean_lines("retail_transactions")
CLEAN_FEED = clean_lines("transaction_feed")
CLEAN_WITH_FEED = f"{CLEAN} UNION {CLEAN_FEED}"
RFM = f"SELECT {RFM_COLUMNS} FROM ({customer_totals(CLEAN)})"
DATED_CUSTOMERS = f"SELECT * FROM ({RFM}) WHERE recency_days IS NOT NULL"
RULE_LABELLED_CUSTOMERS = label_by_rules(RFM)

_QUINTILE = "greatest(1, ceil(5 * (row_number() OVER (ORDER BY {}, customer_id) - 1) / greatest(1, count(*) OVER () - 1)))::INT"
QUINTILE_SCORES = f"""
    SELECT *, 6 - {_QUINTILE.format("recency_days")} AS r_score, {_QUINTILE.format("frequency")} AS f_score,
           {_QUINTILE.format("monetary")} AS m_score
    FROM ({DATED_CUSTOMERS})"""

CUSTOMER_COUNTRIES = f"""
    SELECT customer_id, first(country ORDER BY invoice_date DESC NULLS FIRST, country NULLS LAST) AS country
    FROM ({CLEAN}) GROUP BY customer_id"""
