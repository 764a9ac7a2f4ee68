"""Calendar parts of a timestamp, in the session time zone (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def calendar_parts(ts: Column, prefix: str = "transaction") -> list[Column]:
    """Date key, year, month, day, hour and day of week (1 = Sunday ... 7 = Saturday)."""
    return [
        F.to_date(ts).alias(f"{prefix}_date_key"),
        F.year(ts).cast("int").alias(f"{prefix}_year"),
        F.month(ts).cast("int").alias(f"{prefix}_month"),
        F.dayofmonth(ts).cast("int").alias(f"{prefix}_day"),
        F.hour(ts).cast("int").alias(f"{prefix}_hour"),
        F.dayofweek(ts).cast("int").alias(f"{prefix}_day_of_week"),
    ]


def iso_weekday(ts: Column) -> Column:
    """Weekday number with Monday as 1 and Sunday as 7."""
    return (F.weekday(ts) + 1).cast("int")


def weekday_name(iso_number: Column) -> Column:
    """English name of an ISO weekday number."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), iso_number)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (truncated toward zero)."""
    return F.timestamp_diff("DAY", start, end).cast("bigint")
