"""Exact ranking without sorting a whole table, or a whole group, in a single task.

Rows are counted in range buckets. A row's rank is the number of rows in preceding buckets, taken from
that histogram, plus its row number within its bucket. An oversized bucket, such as all one-time buyers,
is split again: by value while its values differ, then by the tie-breaker. No sampling is used, so
bucket assignment is deterministic across task retries.

``order_by`` lists numeric columns that sort ascending and together uniquely identify a row in its group.
The first may contain nulls, which sort first. The input is read once per histogram and once for the
result, so it should be stored or checkpointed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.relational import (
    join_group_summary,
    broadcast_if_small,
    computed,
    join_null_safe,
)

# Maximum rows per bucket, which bounds the size of each sort.
BAND_ROWS = 250_000

# Initial buckets are log-scaled and 0.4% wide, so monetary values span a few thousand of them.
BANDS_PER_LOG_UNIT = 256
MAX_CUTS = 4_096

# Columns a bucket inherits from its parent, as (parent's column, default for top-level buckets).
_INHERITED = {
    "_parent": ("_rows_before", "0L"),
    "_parent_amount": ("_amount_before", "0"),
    "_known_n": ("n", "bigint(NULL)"),
    "_known_total": ("grand_total", "int(NULL)"),
}


def _build_bucket_histogram(
    bucketed: DataFrame, order_by: Sequence[str], within: Sequence[str], amount: str
) -> DataFrame:
    """Compute each bucket's row count, value bounds, preceding row count and amount, and group totals."""
    bounds = {
        f"_{bound}_{name}": f"{bound}({name})"
        for name in order_by
        for bound in ("min", "max")
    }
    agg_exprs = {"_rows": "count(*)", "_amount": f"sum({amount})", **bounds}
    parent_window = f"PARTITION BY {', '.join([*within, '_parent'])}"
    return (
        bucketed.groupBy(*within, *_INHERITED, "_band")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
        .selectExpr(
            *(*within, "_parent", "_band", "_rows", *bounds),
            f"_parent + sum(_rows) OVER ({parent_window} ORDER BY _band) - _rows AS _rows_before",
            f"_parent_amount + sum(_amount) OVER ({parent_window} ORDER BY _band) - _amount AS _amount_before",
            f"coalesce(_known_n, sum(_rows) OVER ({parent_window})) AS n",
            f"coalesce(_known_total, sum(_amount) OVER ({parent_window})) AS grand_total",
        )
    )


def _sub_bucket_expr(order_by: Sequence[str]) -> str:
    """Return SQL for a row's sub-bucket on the first column that varies in its bucket. Differences use exact decimals."""
    cases = " ".join(
        f"WHEN _min_{name} < _max_{name} "
        f"THEN double({name} * 1BD - _min_{name}) / double(_max_{name} * 1BD - _min_{name})"
        for name in order_by
    )
    return f"floor(CASE {cases} END * least({MAX_CUTS}, 8 * _rows DIV {BAND_ROWS}))"


def _assign_range_buckets(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str],
    amount: str = "0",
    keep: str = "true",
) -> DataFrame:
    """Bucket the rows and join their :func:`_build_bucket_histogram` statistics, pruning buckets that fail ``keep``."""
    is_splittable = " OR ".join(f"_min_{name} < _max_{name}" for name in order_by)
    needs_split = f"_rows > {BAND_ROWS} AND ({is_splittable})"
    bucketed = df.selectExpr(
        "*",
        f"floor(sign({order_by[0]}) * log1p(abs(double({order_by[0]}))) * {BANDS_PER_LOG_UNIT}) AS _band",
        *(f"{default} AS {name}" for name, (_, default) in _INHERITED.items()),
    )
    while True:
        histogram = computed(
            _build_bucket_histogram(bucketed, order_by, within, amount).filter(keep)
        )
        joined = join_null_safe(
            bucketed, broadcast_if_small(histogram), [*within, "_parent", "_band"]
        )
        if histogram.filter(needs_split).isEmpty():
            return joined
        bucketed = joined.selectExpr(
            *df.columns,
            f"if({needs_split}, {_sub_bucket_expr(order_by)}, 0) AS _band",
            *(f"{column} AS {name}" for name, (column, _) in _INHERITED.items()),
        )


def _bucket_window_spec(order_by: Sequence[str], within: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join([*within, '_rows_before'])} ORDER BY {', '.join(order_by)}"


def with_ordinal_rank(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    running: str | None = None,
) -> DataFrame:
    """Add a 1-based ``rank`` without gaps or ties within each group, and the group size ``n``.

    If ``running`` is given, also add that column's ``running_total`` up to the row, and its ``grand_total``.
    """
    window_spec = _bucket_window_spec(order_by, within)
    amount = f"coalesce({running}, 0)" if running else "0"
    output_exprs = [f"_rows_before + row_number() OVER ({window_spec}) AS rank", "n"]
    if running:
        output_exprs += [
            f"_amount_before + sum({amount}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS running_total"
        ]
        output_exprs += ["grand_total"]
    return _assign_range_buckets(df, order_by, within, amount).selectExpr(
        *df.columns, *output_exprs
    )


def select_rows_at_ranks(
    df: DataFrame,
    order_by: Sequence[str],
    ranks: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Select each group's rows at the given ranks, which are SQL expressions over the group size ``n``.

    Adds ``n`` and ``slot``, the index of the matching entry in ``ranks``. Only the few buckets that contain
    a requested rank are split further, shuffled and sorted.
    """
    contains_rank = " OR ".join(
        f"({rank}) - _rows_before BETWEEN 1 AND _rows" for rank in ranks
    )
    return (
        _assign_range_buckets(df, order_by, within, keep=contains_rank)
        .selectExpr(
            *df.columns,
            "n",
            f"_rows_before + row_number() OVER ({_bucket_window_spec(order_by, within)}) AS _rank",
        )
        .selectExpr("*", f"posexplode(array({', '.join(ranks)})) AS (slot, _wanted)")
        .filter("_rank = _wanted")
        .drop("_rank", "_wanted")
    )


def equal_group_end(group: int, groups: int) -> str:
    """Return SQL for a group's last rank when ``n`` rows split evenly. As in ``ntile``, early groups take the remainder."""
    return f"{group} * (n DIV {groups}) + least({group}, n % {groups})"


def quantile_end(group: int, groups: int) -> str:
    """Return SQL for the last rank at or below the interpolated ``group / groups`` quantile of ranks 1 to ``n``."""
    return f"1 + {group} * (n - 1) DIV {groups}"


def top_n_with_ties(
    df: DataFrame, within: Sequence[str], value_column: str, count: int
) -> DataFrame:
    """Return each group's top ``count`` rows by ``value_column``, including ties, which share a ``rank``.

    Each task keeps only ``count`` values per group, and the input is joined back to the top values. A plain
    ``rank()`` would send all rows tied at the top through a single task.
    """
    join_keys = [*within, value_column]
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(within)} ORDER BY {value_column} DESC)"
    top_values = (
        df.selectExpr(*join_keys, f"{row_number_expr} AS place")
        .filter(f"place <= {count}")
        .groupBy(*join_keys)
        .agg(F.expr("min(place) AS rank"))
    )
    return join_group_summary(df, top_values, join_keys)
