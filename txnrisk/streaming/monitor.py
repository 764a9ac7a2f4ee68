"""Streaming data-quality monitor: per tumbling window of publish time, the
number of messages, undecodable ones, and staging-rule violations.

The aggregate runs in update mode: each micro-batch emits the windows it
changed, with their full running counts, and the sink stores them per batch
under ``epoch_id=<n>``, overwriting that folder on a replay, so a restart
neither loses nor repeats counts. The current value of a window is its row in
the latest epoch (``read_windows``). State is one row per window, so a large
watermark delay, which keeps late messages counting, costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.context import DEFAULT_POLICY, Policy
from txnrisk.functions.risk import invalid_score, negative_amount
from txnrisk.functions.text import is_blank
from txnrisk.sources.topic import decode_messages

MONITOR_COLUMNS = [
    "window_start",
    "window_end",
    "messages",
    "undecodable",
    "invalid_id",
    "invalid_entity_id",
    "negative_amount",
    "invalid_risk_score",
]


def window_counts(messages: DataFrame, width: str = "1 hour", delay: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Counts per tumbling window of the message timestamp (UTC-aligned).

    Without a ``delay`` windows never close and every message counts, however
    late; the state is one row per window. With it, windows close that long
    after the newest message.
    """
    if delay:
        messages = messages.withWatermark("timestamp", delay)
    decoded = decode_messages(messages, keep=("timestamp",))
    ok = F.col("corrupt_record").isNull()
    agg = decoded.groupBy(F.window("timestamp", width).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~ok).alias("undecodable"),
        F.count_if(ok & is_blank("id")).alias("invalid_id"),
        F.count_if(ok & is_blank("entity_id")).alias("invalid_entity_id"),
        F.count_if(ok & negative_amount(F.col("amount"))).alias("negative_amount"),
        F.count_if(ok & invalid_score(F.col("risk_score"), policy)).alias("invalid_risk_score"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *[F.col(c).cast("bigint") for c in MONITOR_COLUMNS[2:]],
    )


def epoch_writer(path: str):
    """A ``foreachBatch`` function that stores each epoch's updated windows
    idempotently under ``<path>/epoch_id=<n>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch_id={epoch_id}")

    return write


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """The current count of every window: its row from the latest epoch."""
    stored = spark.read.parquet(path)
    latest = stored.groupBy("window_start").agg(F.max_by(F.struct(*MONITOR_COLUMNS), F.col("epoch_id")).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in MONITOR_COLUMNS])

