"""Validate, cast and deduplicate raw invoice lines into clean purchase lines.

The raw table may use either the declared schema or one inferred from a CSV file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight import schemas
from tillsight.functions import parsing
from tillsight.operators.relational import with_pushdown_barrier
from tillsight.session import default_partition_count, partition_count_for_rows

# Invoice number prefix that marks a cancellation.
CANCELLATION_PREFIX = "C"

# Minimum line count for an invoice to be treated as a hot key.
HOT_INVOICE_LINES = 5_000
_SAMPLE_FRACTION = 0.01

CLEAN_COLUMNS = schemas.columns(schemas.CLEAN)


def drop_guest_rows(raw: DataFrame) -> DataFrame:
    """Drop lines with a null customer ID."""
    return raw.filter("customer_id IS NOT NULL")


def drop_missing_keys(raw: DataFrame) -> DataFrame:
    """Drop lines with a null customer ID, invoice number or stock code. Date and country may be null."""
    return drop_guest_rows(raw).filter(
        "invoice_no IS NOT NULL AND stock_code IS NOT NULL"
    )


def drop_returns_and_adjustments(raw: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity and price before casting: 0.001 passes and later rounds to 0.00."""
    return raw.filter("quantity > 0 AND unit_price > 0")


def drop_cancellations(raw: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Drop cancellation invoices. The original purchases are kept, without netting."""
    return raw.filter(~F.startswith("invoice_no", F.lit(prefix)))


def _cast_expressions(raw: DataFrame) -> dict[str, Column]:
    """Build a cast for each column whose type differs from the clean schema. Failed casts yield null."""
    source_types = dict(raw.dtypes)
    target_types = schemas.column_types(schemas.CLEAN)
    parsers = {
        ("customer_id", "string"): parsing.id_from_text,
        ("customer_id", "double"): parsing.id_from_double,
        ("invoice_date", "string"): parsing.time_from_text,
    }

    def cast_column(name: str) -> Column:
        if parser := parsers.get((name, source_types[name])):
            return parser(name)
        value = (
            f"round({name})"
            if target_types[name] in ("int", "bigint")
            and source_types[name] != "bigint"
            else name
        )
        return F.expr(f"try_cast({value} AS {target_types[name]})")

    return {
        name: cast_column(name)
        for name in target_types
        if source_types[name] != target_types[name]
    }


def _apply_casts(raw: DataFrame) -> tuple[DataFrame, list[str], str]:
    """Return the lines with cast columns added, the clean projection, and a predicate that all casts succeeded."""
    casts = _cast_expressions(raw)
    if not casts:
        return raw, CLEAN_COLUMNS, "true"
    lines = with_pushdown_barrier(
        raw, {f"_{name}": value for name, value in casts.items()}
    )
    projection = [
        f"_{name} AS {name}" if name in casts else name for name in CLEAN_COLUMNS
    ]
    return (
        lines,
        projection,
        " AND ".join(f"(_{name} IS NOT NULL OR {name} IS NULL)" for name in casts),
    )


def normalize_types(raw: DataFrame) -> DataFrame:
    """Cast to the seven-column clean schema, dropping lines where a cast fails."""
    lines, projection, is_parseable = _apply_casts(raw)
    return lines.filter(is_parseable).selectExpr(*projection)


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines. Map-side aggregation and shuffling on the whole row prevent skew."""
    return lines.distinct()


def _filter_purchases(raw: DataFrame) -> DataFrame:
    return drop_cancellations(drop_returns_and_adjustments(drop_missing_keys(raw)))


def purchase_lines(raw: DataFrame) -> DataFrame:
    """Return valid, typed purchase lines without deduplicating. Requires no shuffle and supports streaming."""
    return normalize_types(_filter_purchases(raw))


def _estimate_invoice_skew(raw: DataFrame) -> tuple[list[str], int]:
    """Return hot invoices (see :func:`find_hot_invoices`) and the estimated count of lines with an invoice number."""
    max_hot_keys = 4 * default_partition_count(raw.sparkSession)
    sampled = (
        raw.select("invoice_no")
        .filter("invoice_no IS NOT NULL")
        .sample(_SAMPLE_FRACTION, seed=0)
    )
    counts = (
        sampled.rollup("invoice_no")
        .count()
        .filter(f"count >= {HOT_INVOICE_LINES * _SAMPLE_FRACTION}")
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(max_hot_keys + 1))
    total = top_counts.pop(None, 0)
    return [
        invoice for invoice, count in top_counts.items() if count * max_hot_keys > total
    ], round(total / _SAMPLE_FRACTION)


def find_hot_invoices(raw: DataFrame) -> list[str]:
    """Return invoice numbers with over a quarter of an average partition's lines, so at most four per partition.

    Counts are estimated from a single-column sample. Sampling error affects only shuffle balance, not results.
    """
    return _estimate_invoice_skew(raw)[0]


def _dedup_by_invoice(lines: DataFrame, estimated_lines: int) -> DataFrame:
    """Repartition by invoice and deduplicate. The partition count scales with the input; AQE sizes small inputs."""
    num_partitions = partition_count_for_rows(lines.sparkSession, estimated_lines)
    is_small = num_partitions == partition_count_for_rows(lines.sparkSession, 0)
    return (
        lines.repartition("invoice_no")
        if is_small
        else lines.repartition(num_partitions, "invoice_no")
    ).distinct()


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Return deduplicated purchase lines. Lines that differ only in description or ID formatting are duplicates.

    Deduplication shuffles by invoice. Counting orders reuses that partitioning instead of shuffling
    all lines again, and the stored table compresses better. Hot invoices, including heavily duplicated
    ones, take a second scan and go through :func:`dedup_lines` instead.
    """
    lines, (hot_invoices, estimated_lines) = purchase_lines(
        raw
    ), _estimate_invoice_skew(raw)
    if not hot_invoices:
        return _dedup_by_invoice(lines, estimated_lines)
    is_hot = F.col("invoice_no").isin(hot_invoices)
    return _dedup_by_invoice(lines.filter(~is_hot), estimated_lines).union(
        dedup_lines(lines.filter(is_hot))
    )


def unparseable_lines(raw: DataFrame) -> DataFrame:
    """Return the purchase lines rejected because of a failed cast, with their raw values."""
    lines, _, is_parseable = _apply_casts(_filter_purchases(raw))
    return lines.filter(f"NOT ({is_parseable})").select(*raw.columns)


def return_lines(raw: DataFrame) -> DataFrame:
    """Select deduplicated, typed product returns, with or without the cancellation prefix."""
    return dedup_lines(
        normalize_types(
            drop_missing_keys(raw).filter("quantity < 0 AND unit_price > 0")
        )
    )
