"""Star schema for BI tools: a sales fact table with customer, article and calendar dimensions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.concurrency import run_in_parallel
from tillsight.functions.calendar import month_start
from tillsight.operators import cleaning, rfm, segmentation
from tillsight.operators.relational import join_group_summary, salted_join_customers
from tillsight.schemas import MONEY
from tillsight.sources.warehouse import Warehouse

# Maps each dimension to its primary key and the matching foreign key expression on the sales table.
DIMENSION_KEYS = {
    "customers": ("customer_id", "customer_id"),
    "articles": ("stock_code", "stock_code"),
    "calendar": ("day", "CAST(invoice_date AS DATE)"),
}


def customer_dimension(sales: DataFrame) -> DataFrame:
    """Return each customer's RFM values, latest country and standard-profile label (null for undated customers)."""
    customers = rfm.rfm_table(sales)
    labels = segmentation.label_by_profiles(customers).select(
        "customer_id", "segment_label"
    )
    countries = rfm.get_latest_country(sales).withColumnRenamed(
        "country", "customer_country"
    )
    return customers.join(countries, "customer_id").join(labels, "customer_id", "left")


def article_dimension(sales: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each article sold with its most frequent description in ``raw``, breaking ties in ascending order."""
    counts = (
        raw.filter("description != ''").groupBy("stock_code", "description").count()
    )
    descriptions = counts.groupBy("stock_code").agg(
        F.expr("min_by(description, (-count, description)) AS description")
    )
    return (
        sales.select("stock_code").distinct().join(descriptions, "stock_code", "left")
    )


def calendar_dimension(sales: DataFrame) -> DataFrame:
    """Return one row per day from the first sale to the last, with its month."""
    date_range = sales.selectExpr(
        "date(min(invoice_date)) AS opened", "date(max(invoice_date)) AS closed"
    )
    day_offsets = date_range.selectExpr(
        "opened", "explode(sequence(0, datediff(closed, opened))) AS number"
    )
    return day_offsets.selectExpr("date_add(opened, number) AS day").withColumn(
        "month", month_start("day")
    )


def validate_dimension_keys(name: str, dimension: DataFrame, sales: DataFrame) -> None:
    """Raise ValueError if a dimension key is duplicated or a non-null foreign key in ``sales`` has no match."""
    key, foreign_key_expr = DIMENSION_KEYS[name]
    keys = dimension.selectExpr(key, "1 AS listed").union(
        sales.selectExpr(foreign_key_expr, "0").dropna()
    )
    if (
        violation := keys.groupBy(key)
        .agg(F.expr("sum(listed) AS listed"))
        .filter("listed != 1")
        .first()
    ):
        raise ValueError(
            f"The mart's {name} table lists the {key} {violation[key]!r} {violation.listed} times."
        )


def publish_mart(raw: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the four ``mart`` tables and validate key uniqueness and referential integrity."""
    lines = cleaning.clean_transactions(raw).selectExpr(
        "*", f"CAST(quantity * unit_price AS {MONEY}) AS revenue"
    )
    sales = warehouse.mart("sales").replace(lines).read()
    builders = {
        "customers": customer_dimension,
        "articles": partial(article_dimension, raw=raw),
        "calendar": calendar_dimension,
    }

    def publish_dimension(name: str) -> None:
        validate_dimension_keys(
            name, warehouse.mart(name).replace(builders[name](sales)).read(), sales
        )

    run_in_parallel(
        warehouse.spark, *(partial(publish_dimension, name) for name in builders)
    )


def read_enriched_sales(warehouse: Warehouse) -> DataFrame:
    """Read the sales table enriched with ``customer_country``, ``segment_label``, ``description`` and ``month``."""
    sales, customers, articles, calendar = (
        warehouse.mart(name).read() for name in ("sales", *DIMENSION_KEYS)
    )
    lines = salted_join_customers(sales, customers, ["invoice_no", "stock_code"])
    lines = lines.withColumn("day", F.expr(DIMENSION_KEYS["calendar"][1]))
    lines = join_group_summary(
        join_group_summary(lines, articles, ["stock_code"]), calendar, ["day"], "left"
    )
    return lines.select(
        *sales.columns, "customer_country", "segment_label", "description", "month"
    )
