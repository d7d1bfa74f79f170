"""Decimal arithmetic for money and percentages that avoids double rounding.

Spark rounds a high-precision decimal quotient to six places before ``round`` is applied, which turns
0.0499996 into 0.1. Quotients here are truncated instead, with a sticky digit marking a non-zero remainder.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.schemas import MONEY


def ratio(
    numerator: str,
    denominator: str,
    scale: int,
    precision: int = 31,
    half_even: bool = False,
) -> Column:
    """Return ``numerator / denominator`` as ``decimal(precision, scale)``, or null if the denominator is 0.

    Both operands must be counts or amounts in whole cents. Ties round away from zero unless ``half_even`` is set.
    """
    scaled = f"CAST(CAST({numerator} AS DECIMAL(33,2)) * {10 ** (scale + 1)} AS DECIMAL(36,2))"
    divisor = f"CAST({denominator} AS DECIMAL(36,2))"
    remainder = f"try_mod({scaled}, {divisor})"
    truncated = f"CAST(try_divide({scaled} - {remainder}, {divisor}) AS DECIMAL(32,0))"
    sticky_digit = f"CAST(sign({remainder}) * sign({divisor}) AS INT)"
    quotient = f"({truncated} * 10 + {sticky_digit}) * 1E-{scale + 2}BD"
    round_func = "bround" if half_even else "round"
    return F.expr(
        f"CAST({round_func}({quotient}, {scale}) AS DECIMAL({precision},{scale}))"
    )


def percent(part: str, total: str, scale: int, half_even: bool = False) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return ratio(f"100 * CAST({part} AS {MONEY})", total, scale, scale + 3, half_even)


def share_of_total(measure: str, scale: int, within: str | None = None) -> Column:
    """Return each row's percentage of the total ``measure``, optionally partitioned by ``within``.

    This uses a window function and is intended for data already aggregated to a few labels, buckets or deciles.
    """
    partition_clause = f"PARTITION BY {within}" if within else ""
    return percent(measure, f"sum({measure}) OVER ({partition_clause})", scale)


def mean(
    value: str, scale: int, precision: int = 31, half_even: bool = False
) -> Column:
    """Aggregate function: return the mean of the non-null values."""
    return ratio(f"sum({value})", f"count({value})", scale, precision, half_even)


def exact_sum(amount: str) -> Column:
    """Aggregate function: return the exact sum of an amount, or 0 if there are no non-null values."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {MONEY})")


def round_to_integer(amount: str, half_even: bool = False) -> Column:
    """Round an amount to zero decimal places."""
    return F.expr(
        f"CAST({'bround' if half_even else 'round'}({amount}, 0) AS DECIMAL(31,0))"
    )
