"""Calendar period and load timestamp helpers, all independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

GRAINS = ("day", "week", "month", "quarter", "year")


def period_start(column: str, grain: str) -> Column:
    """Truncate a date or timestamp column to the first day of its period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    date_sql = f"CAST({column} AS DATE)"
    return expr(date_sql if grain == "day" else f"trunc({date_sql}, '{grain}')")


def truncate_date(day: date, grain: str) -> date:
    """Truncate a Python date to the first day of its period, like ``period_start``."""
    if months := {"month": 1, "quarter": 3, "year": 12}.get(grain):
        return date(day.year, day.month - (day.month - 1) % months, 1)
    return day - timedelta(day.weekday() if grain == "week" else 0)


def shipment_month() -> Column:
    """Return ``shipment_date`` truncated to the first day of the month."""
    return period_start("shipment_date", "month").alias("shipment_month")


def utc_now() -> datetime:
    """Return the current time as a naive load timestamp, in UTC so DST never moves it backwards."""
    return datetime.now(UTC).replace(tzinfo=None)


def add_microseconds(timestamp: datetime, column: str) -> Column:
    """Add ``column`` microseconds to ``timestamp``, so a run's files get unique, ordered versions."""
    return expr(
        f"TIMESTAMP_NTZ '{timestamp.isoformat()}' + {column} * INTERVAL 1 MICROSECOND"
    )
