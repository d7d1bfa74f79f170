"""General DataFrame helpers: null-safe joins, size-checked broadcasts and per-group summaries."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.session import default_partition_count
from tillsight.sources.scratch import checkpoint

# Broadcast limits: maximum rows of a narrow summary, and maximum number of 64-bit keys.
BROADCAST_ROWS = 50_000
BROADCAST_KEYS = 2_000_000

# Joins salt customers with at least this share of the rows, using one salt per partition (minimum MIN_SALTS).
HOT_SHARE = 0.002
MIN_SALTS = 128


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local DataFrame from a few rows, such as model parameters. Uses Arrow to avoid a Spark job."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_pushdown_barrier(
    df: DataFrame, expressions: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier.

    Catalyst would inline a plain projection into each downstream filter, but does not inline generator output.
    """
    fields = F.struct(*(expr.alias(name) for name, expr in expressions.items()))
    return df.select("*", F.inline(F.array(fields)))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def find_skewed_customer_ids(rows: DataFrame) -> list[int]:
    """Return the IDs that account for at least ``HOT_SHARE`` of the rows with a non-null customer ID.

    Counts are exact, and an ID also needs at least ``MIN_SALTS`` rows. At most ``1 / HOT_SHARE`` IDs qualify.
    """
    counts = (
        rows.select("customer_id")
        .where("customer_id IS NOT NULL")
        .rollup("customer_id")
        .count()
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(round(1 / HOT_SHARE) + 1))
    total = top_counts.pop(None, 0)
    return [
        customer_id
        for customer_id, count in top_counts.items()
        if count >= max(HOT_SHARE * total, MIN_SALTS)
    ]


def salted_join_customers(
    rows: DataFrame, customers: DataFrame, spread_by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with one row per customer, salting skewed join keys.

    Rows with a null ID or an ID from :func:`find_skewed_customer_ids` are salted by a hash of ``spread_by``.
    Only the skewed customers are replicated on the ``customers`` side.
    """
    is_skewed = f"customer_id IN ({', '.join(map(str, find_skewed_customer_ids(rows))) or 'NULL'})"
    num_salts = max(MIN_SALTS, default_partition_count(rows.sparkSession))
    row_salt = f"if(customer_id IS NULL OR {is_skewed}, pmod(hash({', '.join(spread_by)}), {num_salts}), 0) AS _salt"
    customer_salts = (
        f"explode(sequence(0, if({is_skewed}, {num_salts - 1}, 0))) AS _salt"
    )
    joined = rows.selectExpr("*", row_salt).join(
        customers.selectExpr("*", customer_salts), ["customer_id", "_salt"], how
    )
    return joined.drop("_salt")


def computed(summary: DataFrame) -> DataFrame:
    """Checkpoint a narrow summary and collect it to the driver if it has at most ``BROADCAST_ROWS`` rows.

    A DataFrame that is already local, such as one from :func:`create_local_df`, is returned unchanged.
    """
    if summary.isLocal():
        return summary
    checkpointed = checkpoint(summary)
    rows = checkpointed.limit(BROADCAST_ROWS + 1).toArrow()
    return (
        checkpointed
        if len(rows) > BROADCAST_ROWS
        else summary.sparkSession.createDataFrame(rows, summary.schema)
    )


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Broadcast a :func:`computed` summary if it is local. Larger summaries fall back to a shuffle join."""
    return F.broadcast(summary) if summary.isLocal() else summary


def join_group_summary(
    df: DataFrame, summary: DataFrame, within: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join the per-group ``summary`` to ``df`` on the ``within`` columns.

    Without grouping columns, the summary is a single row and is added as literals instead of joined.
    """
    if within:
        return join_null_safe(df, broadcast_if_small(computed(summary)), within, how)
    row = summary.select(
        F.to_json(F.struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    ).first()
    constants = F.from_json(F.lit(row[0] if row else "{}"), summary.schema)
    return df.withColumn("_summary", constants).select(*df.columns, "_summary.*")


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``rows`` to those that may match ``keys_df`` on its columns, without shuffling ``rows``.

    The Bloom filter is capped at ``BROADCAST_KEYS`` 64-bit words regardless of the number of keys.
    With ten million keys, the false positive rate is about 1 in 90.
    """
    row_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = f"pmod(shiftright({row_hash}, 18), {max(BROADCAST_KEYS, 1)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({row_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_df),
        F.expr(f"{word_index} = _word AND ({mask} | _bits) = _bits"),
        "left_semi",
    )


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows of ``incoming`` that are not in ``existing``.

    A Bloom filter prunes ``existing`` during the scan to avoid shuffling a large table for a single
    delivery. The anti-join then compares the actual values.
    """
    candidates = bloom_prefilter(existing.select(*incoming.columns), incoming)
    return join_null_safe(incoming, candidates, incoming.columns, "left_anti")


def semi_join_customers(
    existing: DataFrame, incoming: DataFrame, incoming_count: int
) -> DataFrame:
    """Filter ``existing`` to the customers in ``incoming``, broadcasting their IDs if ``incoming`` is small."""
    ids = incoming.select("customer_id")
    ids = F.broadcast(ids) if incoming_count <= BROADCAST_KEYS else ids.distinct()
    return existing.join(ids, "customer_id", "left_semi")
