"""Strict parsers for ids, numbers and timestamps. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
NUMBER_PATTERN = _DECIMAL_PATTERN + r"(?:[eE][+-]?+[0-9]++)?+"
INTEGER_PATTERN = r"[+-]?+[0-9]++"

# Decimal arithmetic expands exponents in full, so limit their length to guard against malformed ids.
_ID_PATTERN = _DECIMAL_PATTERN + r"(?:[eE][+-]?+[0-9]{1,4})?+"

# The two timestamp formats in retail exports: ISO (2024-03-07 09:05:00) and month-first (3/7/2024 9:05).
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MONTH_FIRST_TIMESTAMP_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\z"

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"


def id_from_text(text: str) -> Column:
    """Parse a 64-bit id, rounding half away from zero. ``'42.0'``, ``' 42'`` and ``'0042'`` all parse to 42."""
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'\A\s*+{_ID_PATTERN}\s*+\z' "
        f"THEN try_cast(try_cast({text} AS DECIMAL(20,0)) AS BIGINT) END"
    )


def id_from_double(number: str, truncate: bool = False) -> Column:
    """Cast a double to a 64-bit id, rounding half away from zero unless ``truncate`` is set."""
    id_expr = number if truncate else f"round({number})"
    return F.expr(
        f"CASE WHEN {number} >= -pow(2, 63) AND {number} < pow(2, 63) THEN bigint({id_expr}) END"
    )


def time_from_text(text: str) -> Column:
    """Parse a timestamp in ISO or month-first format."""
    return F.expr(f"""try_cast(CASE
            WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN {text}
            WHEN {text} RLIKE r'{_MONTH_FIRST_TIMESTAMP_PATTERN}'
                THEN regexp_replace({text}, r'{_MONTH_FIRST_TIMESTAMP_PATTERN}', '$3-$1-$2 $4:00')
        END AS TIMESTAMP_NTZ)""")


def parse_user_number(text: str) -> Column:
    """Parse a user-entered number, ignoring surrounding whitespace. ``nan``, ``inf`` and ``12d`` return null."""
    pattern = rf"\A{_WHITESPACE_PATTERN}({NUMBER_PATTERN}){_WHITESPACE_PATTERN}\z"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN double(regexp_extract({text}, r'{pattern}')) END"
    )
