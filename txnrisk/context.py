"""Run context and business policy.

``RunContext`` carries everything a run takes from the outside world: the
processing day, the clock, the as-of instant used for recency, and the run id.
Taking them as values instead of reading the wall clock makes every rerun
reproducible.

``Policy`` holds the business constants: conversion rates, risk thresholds,
watchlist rules, composite weights and alert limits.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def utc(*args: int) -> dt.datetime:
    """A timezone-aware UTC datetime."""
    return dt.datetime(*args, tzinfo=UTC)


def as_utc(value: dt.datetime) -> dt.datetime:
    """Treat a naive datetime as UTC; convert an aware one to UTC."""
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


@dataclass(frozen=True)
class RunContext:
    """What one run of a job is: which day, at what time, under which id.

    ``clock`` is the run's notion of "now" (ingestion and load stamps);
    ``as_of`` is the instant that recency is measured against.
    """

    processing_date: dt.date
    clock: dt.datetime
    as_of: dt.datetime
    run_id: str = "run-1"

    def __post_init__(self) -> None:
        object.__setattr__(self, "clock", as_utc(self.clock))
        object.__setattr__(self, "as_of", as_utc(self.as_of))

    @property
    def clock_millis(self) -> int:
        """The clock in whole epoch milliseconds."""
        return (self.clock - EPOCH) // dt.timedelta(milliseconds=1)

    @property
    def batch_id(self) -> str:
        """Batch id stamped on every row of a load: ``batch_<day>_<clock ms>``."""
        return f"batch_{self.processing_date.isoformat()}_{self.clock_millis}"

    @property
    def execution_id(self) -> str:
        """Audit id of an ingestion run: ``ingestion_<clock ms>``."""
        return f"ingestion_{self.clock_millis}"

    def for_day(self, day: dt.date, run_offset: dt.timedelta | None = None) -> "RunContext":
        """The context of a scheduled run for ``day``: the clock is the day plus
        ``run_offset`` (by default the next day at 02:00 UTC)."""
        offset = run_offset if run_offset is not None else SCHEDULED_RUN_OFFSET
        clock = dt.datetime.combine(day, dt.time(0), tzinfo=UTC) + offset
        return RunContext(day, clock, self.as_of, self.run_id)


# A daily run starts at 02:00 UTC on the day after the day it processes.
SCHEDULED_RUN_OFFSET = dt.timedelta(days=1, hours=2)


@dataclass(frozen=True)
class Policy:
    """Business rules. Defaults are the production values."""

    # USD conversion rates by normalised currency code; any other code,
    # USD included, converts one to one.
    usd_rates: dict = field(default_factory=lambda: {"BRL": Decimal("0.19"), "EUR": Decimal("1.08")})
    # Currencies that convert at a known rate (USD at 1:1 by definition).
    rated_currencies: tuple = ("BRL", "EUR", "USD")
    # Transaction risk level from the upstream score.
    high_risk_score: int = 80
    medium_risk_score: int = 50
    # Manual review: score at or above this, or this exact compliance flag.
    review_score: int = 70
    suspicious_flag: str = "SUSPICIOUS"
    # Watchlist: mean score, high-risk share (percent), or any review / suspicious row.
    watch_avg_score: int = 50
    watch_high_share: int = 20
    # Entity class by rounded high-risk share (percent).
    critical_share: int = 50
    high_share: int = 30
    medium_share: int = 10
    # Composite score weights, in tenths: 0.4, 0.3, 0.2 and 0.1.
    weight_avg_score_tenths: int = 4
    weight_high_share_tenths: int = 3
    weight_reviews_tenths: int = 2
    weight_suspicious_tenths: int = 1
    # Inactivity limit in whole days.
    inactive_days: int = 90
    # High-value thresholds in USD (strictly above).
    high_value_usd: Decimal = Decimal("100000")
    very_high_value_usd: Decimal = Decimal("500000")
    # Score range considered valid.
    min_valid_score: int = 0
    max_valid_score: int = 100


DEFAULT_POLICY = Policy()
