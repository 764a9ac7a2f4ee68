"""Anti-money-laundering monitors over staged transactions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.context import DEFAULT_POLICY, Policy

# A busy entity's rows are summed up in slices of this length, each by a task of its own.
SLICE_HOURS = 1


def latest_transactions(staged: DataFrame) -> DataFrame:
    """One row per transaction id: the latest ``updated_at``, then the largest
    amount, the latest date and the greatest entity id (nulls last in each)."""
    latest = F.max(F.struct("updated_at", "amount_usd", "transaction_date", "entity_id"))
    return staged.groupBy("transaction_id").agg(latest.alias("_t")).select("transaction_id", "_t.*")


def running_totals(points: DataFrame, changes: DataFrame, key: str, at: str, totals: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Every point with the totals of its key's changes up to its time ``at``, that instant included.

    ``totals`` names columns of ``changes`` and how to add each up (such as ``F.sum`` or ``F.max``).

    A window over each key would put a busy key into one task. Here the time is
    cut into slices: each starts from the total of all slices before it, and
    only its own rows are put in order. So no task gets more of a key than a slice.
    """
    width = SLICE_HOURS * 3600
    rows = points.withColumn("_point", F.lit(True)).unionByName(changes.withColumn("_point", F.lit(False)), allowMissingColumns=True)
    rows = rows.withColumn("_slice", F.floor(F.unix_seconds(at) / width))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, "_slice").agg(*[add(c).alias(c) for c, add in totals.items()]).withColumns({c: add(c).over(before) for c, add in totals.items()})
    starts = starts.withColumns({at: F.timestamp_seconds(F.col("_slice") * width), "_point": F.lit(False)})
    so_far = Window.partitionBy(key, "_slice").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.unionByName(starts, allowMissingColumns=True).withColumns({c: add(c).over(so_far) for c, add in totals.items()})
    return summed.where("_point").drop("_point", "_slice")


def structuring_alerts(staged: DataFrame, policy: Policy = DEFAULT_POLICY, days: int = 7) -> DataFrame:
    """Entities that move more than the high-value threshold within ``days``
    days in transactions that each stay at or below it.

    One row per entity and UTC day with such a total: how many transactions
    reached it, the first of them, and the largest total. Each transaction id
    counts once; entity types do not split an entity.
    """
    limit = F.lit(policy.high_value_usd)
    small = latest_transactions(staged).where(F.col("transaction_date").isNotNull() & (F.col("amount_usd") > 0) & (F.col("amount_usd") <= limit))
    moved = small.select("entity_id", "transaction_date", F.col("amount_usd").alias("total"))
    # Each amount counts from its own time on and no longer when the week is over.
    over = moved.select("entity_id", F.timestamp_add("DAY", F.lit(days), "transaction_date").alias("transaction_date"), (-F.col("total")).alias("total"))
    hits = running_totals(moved.drop("total"), moved.union(over), "entity_id", "transaction_date", {"total": F.sum})
    hits = hits.withColumn("total", F.col("total").cast("decimal(28,2)")).where(F.col("total") > limit)
    return hits.groupBy("entity_id", F.to_date("transaction_date").alias("alert_day")).agg(
        F.count("*").alias("hits"), F.min("transaction_date").alias("first_hit_at"), F.max("total").alias("peak_amount_usd")
    )
