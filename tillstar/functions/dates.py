"""Date and timestamp expressions that do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def order_month() -> Column:
    """Truncate ``order_date`` to the first day of its month, aliased as ``order_month``."""
    return expr("trunc(order_date, 'month') AS order_month")


def utc_midnight(column: str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return expr(f"timestamp_seconds(unix_date(`{column}`) * 86400L)")


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``F.lit`` alone would use the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def next_midnight(column: str) -> Column:
    """Return the first date that starts at or after a TIMESTAMP_NTZ value."""
    return expr(f"date_add(CAST(`{column}` - INTERVAL 1 MICROSECOND AS DATE), 1)")


def next_month_start(column: str) -> Column:
    """Return the earliest month start at or after a TIMESTAMP_NTZ value, as a date."""
    return expr(
        f"date_add(last_day(CAST(`{column}` - INTERVAL 1 MICROSECOND AS DATE)), 1)"
    )
