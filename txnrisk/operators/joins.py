"""Sides of a join whose size is measured before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Largest number of rows a measured side may have to be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def measured(small: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a (supposedly) small side in the checkpoint folder and
    count it. The count reads the checkpointed rows, not the input again,
    and the join reads them too. Broadcast it only when the count is at most
    ``BROADCAST_ROW_LIMIT``; beyond that, join with a shuffle."""
    stored = small.checkpoint(eager=True)
    return stored, stored.count()

