"""DDL schemas for the tables shared between jobs."""

from pyspark.sql import DataFrame

RAW_TRANSACTIONS = (
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, unit_price decimal(10,2), customer_id string, country string"
)
CSV_RAW = (
    "invoice_no string, stock_code string, description string, quantity bigint, "
    "invoice_date string, unit_price double, customer_id double, country string"
)
FEED = f"feed_id bigint, received_at timestamp_ntz, {RAW_TRANSACTIONS}"
CSV_ARCHIVE = "file_name string, line_no bigint, content binary"
LOOKUP_REQUESTS = "request_id bigint, requested_at timestamp_ntz, id_text string"
CONTACTS = "contact_id bigint, campaign string, customer_id string, arm string, assigned_at timestamp_ntz"

MONEY = "decimal(31,2)"
CLEAN = (
    "customer_id bigint, invoice_no string, stock_code string, quantity int, "
    "invoice_date timestamp_ntz, unit_price decimal(10,2), country string"
)
CUSTOMER_TOTALS = f"customer_id bigint, last_purchase_date timestamp_ntz, frequency bigint, monetary {MONEY}"
RFM = f"customer_id bigint, recency_days int, frequency bigint, monetary {MONEY}"
SCORES = f"{RFM}, r_score int, f_score int, m_score int"
SCORED = f"{SCORES}, segment int, segment_label string"
AUDIENCE = f"{RFM}, segment_label string, country string"
SNAPSHOTS = f"month date, {SCORES}, segment_label string"
LABEL_HISTORY = "customer_id bigint, valid_from date, valid_to date, segment_label string, is_current boolean"

MEASURES = ("recency_days", "frequency", "monetary")


def column_types(schema: str) -> dict[str, str]:
    """Parse a DDL string formatted like those above into an ordered mapping of column name to type."""
    return dict(field.split() for field in schema.split(", "))


def columns(schema: str) -> list[str]:
    """Return the column names of a DDL schema string."""
    return list(column_types(schema))


def enforce_schema(df: DataFrame, schema: str | None, table_name: str) -> DataFrame:
    """Select the schema's columns in order. Raise on missing or mistyped columns, which could not be read back."""
    if not schema:
        return df
    actual = dict(df.dtypes)
    if mismatched := [
        f"{name} {dtype}"
        for name, dtype in column_types(schema).items()
        if actual.get(name) != dtype
    ]:
        raise ValueError(f"{table_name} needs the columns {', '.join(mismatched)}.")
    return df.select(*columns(schema))
