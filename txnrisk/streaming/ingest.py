"""Streaming decode, enrich and stage of the transaction topic.

A message whose trimmed id is non-blank and equals that of an earlier message
at most ``delay`` older (in publish time) is a redelivery and is dropped.
Spark's ``dropDuplicatesWithinWatermark`` measures the window from the first
copy only, so the rule is kept exactly with a small stateful operator. Ids are
hashed into buckets; each bucket's state maps its recently seen ids to the
publish time of their latest copy, and an entry is evicted once the watermark
has passed that time plus the delay. The operator runs once per bucket and
micro-batch, vectorised with pandas over Arrow batches. Only the raw message
columns pass through it; decoding and staging stay in the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txnrisk.context import DEFAULT_POLICY, Policy, RunContext
from txnrisk.functions.json import is_json_object_text
from txnrisk.functions.text import is_blank, trim_spaces
from txnrisk.operators.enrich import enrich_columns
from txnrisk.operators.staging import stage
from txnrisk.sources.topic import decode_messages

_PASSED = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)
_STATE = T.StructType(
    [
        T.StructField("ids", T.ArrayType(T.StringType())),
        T.StructField("last_seen_us", T.ArrayType(T.LongType())),
    ]
)

# The state function is the only Python that runs on executors; ship it by
# value so that executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _interval_micros(delay: str) -> int:
    amount, unit = delay.split()
    per = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s").lower()]
    return int(float(amount) * per * 1_000_000)


def _redelivery_filter(delay_us: int):
    """State function of one bucket of ids: drops redeliveries, vectorised
    over the bucket's rows of the micro-batch.

    State: for each id of the bucket seen recently, the publish time of its
    latest message. An entry is evicted once the watermark has passed that
    time plus the delay, since no later message can then be within the delay.
    """

    def keep_first_copies(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches), ignore_index=True)
        rows["_t"] = rows["timestamp"].to_numpy().astype("datetime64[us]").astype("int64")
        rows = rows.sort_values(["_key", "_t", "partition", "offset"], kind="stable").reset_index(drop=True)
        known = dict(zip(state.get[0], state.get[1])) if state.exists else {}
        prev = rows.groupby("_key", sort=False)["_t"].shift(1)
        first = prev.isna()
        prev[first] = rows.loc[first, "_key"].map(known)
        keep = prev.isna() | (rows["_t"] - prev > delay_us)
        latest = rows.groupby("_key", sort=False)["_t"].max()
        if known:
            latest = pd.concat([latest, pd.Series(known, dtype="int64")]).groupby(level=0).max()
        watermark_us = state.getCurrentWatermarkMs() * 1000
        latest = latest[latest + delay_us >= watermark_us]
        if len(latest):
            state.update((list(latest.index), [int(t) for t in latest.to_numpy()]))
            state.setTimeoutTimestamp(int(latest.max()) // 1000 + delay_us // 1000 + 1)
        elif state.exists:
            state.remove()
        yield rows.loc[keep.to_numpy(), list(_PASSED.fieldNames())]

    return keep_first_copies


def drop_redeliveries(messages: DataFrame, delay: str = "1 hour", buckets: int = 256) -> DataFrame:
    """Messages without redeliveries, as defined above. Messages whose id is
    null or blank pass through: they are never redeliveries.

    Ids are hashed into ``buckets`` state groups, so the Python state function
    runs once per bucket and micro-batch (not once per id), on Arrow batches.
    """
    text = F.col("value").cast("string")
    ok = is_json_object_text(text)
    # The id as decoding reads it: only a JSON string is an id.
    id_value = F.try_variant_get(F.when(ok, F.try_parse_json(text)), "$.id", "variant")
    raw_id = F.when(F.schema_of_variant(id_value) == F.lit("STRING"), F.try_variant_get(id_value, "$", "string"))
    keyed = messages.withWatermark("timestamp", delay).select(
        "partition", "offset", "timestamp", "value", F.when(~is_blank(raw_id), trim_spaces(raw_id)).alias("_key")
    )
    blank = keyed.where(F.col("_key").isNull()).select(*_PASSED.fieldNames())
    candidates = keyed.where(F.col("_key").isNotNull()).withColumn("_bucket", F.pmod(F.xxhash64("_key"), F.lit(buckets)))
    kept = candidates.groupBy("_bucket").applyInPandasWithState(
        _redelivery_filter(_interval_micros(delay)),
        outputStructType=_PASSED,
        stateStructType=_STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    return kept.unionByName(blank)


def stage_stream(messages: DataFrame, ctx: RunContext, delay: str = "1 hour", policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """(staged rows, quarantined messages) of a message stream.

    Each message that survives redelivery dropping is decoded, enriched and
    staged, with its processing date the UTC date of its publish time; null
    or blank ids and entity ids are dropped by staging as in batch.
    """
    unique = drop_redeliveries(messages, delay)
    decoded = decode_messages(unique, keep=("partition", "offset", "timestamp"))
    quarantine = decoded.where(F.col("corrupt_record").isNotNull()).select("partition", "offset", "timestamp", "corrupt_record")
    records = decoded.where(F.col("corrupt_record").isNull())
    stamped = records.withColumns(
        {
            "batch_id": F.concat(F.lit("stream_"), F.date_format(F.to_date("timestamp"), "yyyy-MM-dd")),
            "processing_date": F.to_date("timestamp"),
            "ingestion_timestamp": F.current_timestamp(),
        }
    )
    staged = stage(enrich_columns(stamped, policy), ctx, policy).withColumn("loaded_at", F.current_timestamp())
    return staged, quarantine

