"""Date arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime | None) -> str:
    """Return a TIMESTAMP_NTZ SQL literal. ``lit`` would interpret the value in the local time zone."""
    return (
        f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"
        if timestamp
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def elapsed_days(start: str, end: str) -> Column:
    """Count the full 24-hour periods between two timestamps: 23:00 on the 1st to 01:00 on the 3rd is 1."""
    return F.expr(f"extract(DAY FROM ({end}) - ({start}))")


def month_start(timestamp: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.expr(f"trunc(CAST({timestamp} AS DATE), 'month')")


def period_index(timestamp: str, period_days: int) -> Column:
    """Return the index of the ``period_days``-day period containing the timestamp, counted from the Unix epoch."""
    return F.expr(f"floor(unix_date(CAST({timestamp} AS DATE)) / {period_days})")
