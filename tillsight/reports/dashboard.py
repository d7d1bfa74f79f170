"""Queries for the segment dashboard's panels and customer lookup.

Panels group by ``segment_label``, or by ``segment`` when an export has no labels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight import schemas
from tillsight.functions import exact, parsing
from tillsight.operators.relational import (
    salted_join_customers,
    create_local_df,
    with_pushdown_barrier,
)


def segment_panels(scored: DataFrame) -> DataFrame:
    """Return customer count, revenue and RFM means per segment, ordered by mean spend. Rounding is half-even."""
    group_col = "segment_label" if "segment_label" in scored.columns else "segment"
    return (
        scored.groupBy(
            F.expr(f"'{group_col}' AS grouped_by"),
            F.expr(f"string({group_col}) AS segment_name"),
        )
        .agg(
            F.expr("count(*) AS customers"),
            exact.exact_sum("monetary").alias("revenue"),
            exact.mean("recency_days", 1, 20, half_even=True).alias("avg_recency_days"),
            exact.mean("frequency", 1, 20, half_even=True).alias("avg_frequency"),
            exact.mean("monetary", 1, half_even=True).alias("avg_monetary"),
        )
        .orderBy(F.desc("avg_monetary"), "segment_name")
    )


def customers_per_segment(scored: DataFrame) -> DataFrame:
    """Return customer counts for the segment size chart, in descending order."""
    return (
        segment_panels(scored)
        .select("segment_name", "customers")
        .orderBy(F.desc("customers"), "segment_name")
    )


def revenue_per_segment(scored: DataFrame) -> DataFrame:
    """Return segment totals for the revenue chart, ordered by segment name."""
    return (
        segment_panels(scored).select("segment_name", "revenue").orderBy("segment_name")
    )


def segment_profile(scored: DataFrame) -> DataFrame:
    """Return RFM means per segment, ordered by mean spend descending."""
    return segment_panels(scored).select(
        "segment_name", "avg_recency_days", "avg_frequency", "avg_monetary"
    )


def _parse_lookup_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's text into a ``customer_id``, setting ``fault`` if it is empty or invalid."""
    return with_pushdown_barrier(
        requests, {"number": parsing.parse_user_number("id_text")}
    ).select(
        "request_id",
        parsing.id_from_double("number", truncate=True).alias("customer_id"),
        F.expr(
            "CASE WHEN coalesce(id_text, '') = '' THEN 'empty' WHEN number IS NULL THEN 'invalid' END AS fault"
        ),
    )


def resolve_lookups(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """Return each request's ``outcome`` (empty, invalid, not_found or found) and matching customer row.

    The text is parsed as a number and truncated, so ``42.9`` matches customer 42.
    """
    parsed = _parse_lookup_requests(requests)
    detail_cols = scored.drop("customer_id").columns
    return salted_join_customers(
        parsed, scored.selectExpr("*", "'found' AS hit"), ["request_id"], "left"
    ).selectExpr(
        "request_id",
        "coalesce(fault, hit, 'not_found') AS outcome",
        "customer_id",
        *detail_cols,
    )


def customer_lookup(scored: DataFrame, id_text: str | None) -> DataFrame:
    """Look up a single customer. For a stored table, the id filter is pushed down to the scan."""
    request = create_local_df(
        scored.sparkSession, [(0, None, id_text)], schemas.LOOKUP_REQUESTS
    )
    customer_id = _parse_lookup_requests(request).first().customer_id
    return resolve_lookups(
        request, scored.filter(F.col("customer_id") == customer_id)
    ).drop("request_id")
