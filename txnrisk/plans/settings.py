"""Default settings of the named jobs in ``txnrisk.plans.jobs``.

The jobs report on one quarter of transactions: a day under review, the span
of the quarter, the clock of the run that loads the day (the next day at
02:00 UTC), the instant recency is measured against, and the run id. Callers
can pass their own ``JobSettings`` to any job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from txnrisk.context import RunContext, utc


@dataclass(frozen=True)
class JobSettings:
    day: dt.date = dt.date(2024, 2, 15)
    clock: dt.datetime = field(default_factory=lambda: utc(2024, 2, 16, 2))
    as_of: dt.datetime = field(default_factory=lambda: utc(2024, 4, 30))
    run_id: str = "run-1"
    span_start: dt.date = dt.date(2024, 1, 1)
    span_end: dt.date = dt.date(2024, 3, 31)
    # A reload of the day runs one day after its first load.
    reload_clock: dt.datetime = field(default_factory=lambda: utc(2024, 2, 17, 2))
    # The scan range of the partition reader.
    scan_start: dt.date = dt.date(2024, 2, 12)
    scan_end: dt.date = dt.date(2024, 2, 18)
    # Change-history snapshots, the as-of read and expiry.
    first_snapshot_at: dt.datetime = field(default_factory=lambda: utc(2024, 4, 1))
    second_snapshot_at: dt.datetime = field(default_factory=lambda: utc(2024, 4, 15))
    read_as_of: dt.datetime = field(default_factory=lambda: utc(2024, 4, 20))
    expiry_now: dt.datetime = field(default_factory=lambda: utc(2024, 5, 20))
    expiry_hours: int = 720
    # When the current table of transactions is brought up to date.
    sync_times: tuple = (utc(2024, 2, 1, 2), utc(2024, 3, 15, 2), utc(2024, 4, 22, 2))
    # When the operations alerts are raised.
    alerts_now: dt.datetime = field(default_factory=lambda: utc(2024, 4, 1))
    # Retention review date.
    retention_as_of: dt.datetime = field(default_factory=lambda: utc(2031, 2, 15))
    # Pseudonymisation and encryption keys (the caller's secrets in production).
    mask_key: bytes = b"mask-key-0001"
    encryption_key: bytes = b"abcdefghijklmnopqrstuvwxyz012345"
    # Rewrite sizes.
    rows_per_file: int = 100_000
    small_file_rows: int = 1_000
    # Days of a backfill in flight at once. With 1, no day is loaded after one that failed.
    parallel_days: int = 1
    # Days that one pass of a backfill by passes loads together.
    days_per_pass: int = 31
    # Destination the ingestion audit records for the raw layer.
    audit_destination: str = "/data/raw"
    # Streaming.
    watermark_delay: str = "1 hour"
    monitor_window: str = "1 hour"

    def context(self) -> RunContext:
        """The run context of the day under review."""
        return RunContext(self.day, self.clock, self.as_of, self.run_id)

    def reload_context(self) -> RunContext:
        return RunContext(self.day, self.reload_clock, self.as_of, self.run_id)

    def span_context(self) -> RunContext:
        """A whole-span load: the span's last day as processing date."""
        return RunContext(self.span_end, self.clock, self.as_of, self.run_id)


DEFAULTS = JobSettings()
