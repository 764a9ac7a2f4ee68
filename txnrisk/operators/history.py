"""Change history (SCD type 2) of transactions and of the entity lookup.

A history holds every version of a key with ``valid_from``, ``valid_to``
(null while open) and ``is_current``. Applying a snapshot closes the open
version of each key whose tracked values changed and opens a new one. Reading
"as of" an instant and expiring old versions are filters on the interval.

Maps cannot be compared or grouped in Spark, so tracked values are compared
with maps turned into their entries sorted by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions.text import is_blank
from txnrisk.operators.joins import BROADCAST_ROW_LIMIT, measured
from txnrisk.sources.lookup import parse_time

# Transaction columns whose change opens a new version: the source columns
# other than id, updated_at and batch_id.
TRACKED_COLUMNS = [
    "transaction_date",
    "entity_id",
    "entity_type",
    "transaction_type",
    "amount",
    "currency",
    "status",
    "risk_score",
    "compliance_flags",
    "metadata",
    "created_at",
    "source_system",
]

HISTORY_COLUMNS = ["id", *TRACKED_COLUMNS, "updated_at", "valid_from", "valid_to", "is_current"]


def comparable(df: DataFrame, name: str) -> Column:
    """A column in a form that can be compared: a map as its entries sorted by key."""
    if isinstance(df.schema[name].dataType, T.MapType):
        return F.array_sort(F.map_entries(F.col(name)))
    return F.col(name)


def latest_per_key(df: DataFrame, key: str = "id", columns: list[str] = TRACKED_COLUMNS) -> DataFrame:
    """Per non-blank key, the row with the latest ``updated_at`` (null oldest),
    ties going to the greatest ``status`` and then to the greatest remaining
    values. An aggregate (``max_by``), so a key with many rows is combined
    map-side rather than sorted in one task."""
    rows = df.where(~is_blank(key))
    value = F.struct(*[F.col(c) for c in [*columns, "updated_at"]])
    order = F.struct(
        F.col("updated_at"),
        F.col("status"),
        *[comparable(df, c).alias(f"_o_{c}") for c in columns if c != "status"],
    )
    picked = rows.groupBy(key).agg(F.max_by(value, order).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in [*columns, "updated_at"]])


def open_history(snapshot: DataFrame, at: dt.datetime) -> DataFrame:
    """A first history: one open version per key of the snapshot."""
    return snapshot.select(
        "id",
        *TRACKED_COLUMNS,
        "updated_at",
        F.lit(at).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def _fingerprint(df: DataFrame) -> Column:
    return F.struct(*[comparable(df, c).alias(c) for c in TRACKED_COLUMNS])


def apply_snapshot(history: DataFrame, snapshot: DataFrame, at: dt.datetime) -> DataFrame:
    """Apply a snapshot (one row per key) taken at ``at`` to a history.

    A key whose tracked values differ (null equals null; maps as entry sets)
    has its open version closed at ``at`` and a new version opened; a new key
    opens a version; keys absent from the snapshot or unchanged keep theirs.
    Closed versions pass through. Applying the same snapshot again changes
    nothing. One join, one-to-one on the key (one open version per key), gives all.
    """
    now, never = F.lit(at).cast("timestamp"), F.lit(None).cast("timestamp")
    row = F.struct(*HISTORY_COLUMNS).alias("_row")
    # Closed versions pass through the same join: no snapshot row matches them.
    old = history.select("id", "is_current", row, _fingerprint(history).alias("_old"))
    values = ["id", *TRACKED_COLUMNS, "updated_at"]
    new = snapshot.select("id", F.lit(True).alias("is_current"), F.struct(*values).alias("_snap"), _fingerprint(snapshot).alias("_new"))
    joined = old.join(new, on=["id", "is_current"], how="full_outer")

    def version(source: str, start: Column, end: Column, is_current: Column) -> Column:
        kept = [F.col(f"{source}.{c}").alias(c) for c in values]
        return F.struct(*kept, start.alias("valid_from"), end.alias("valid_to"), is_current.alias("is_current"))

    superseded = version("_row", F.col("_row.valid_from"), now, F.lit(False))
    opened = version("_snap", now, never, F.lit(True))
    changed = F.col("_row").isNotNull() & F.col("_snap").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))
    versions = F.when(changed, F.array(superseded, opened)).when(F.col("_row").isNull(), F.array(opened)).otherwise(F.array("_row"))
    return joined.select(F.inline(versions)).select(*HISTORY_COLUMNS)


def as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The versions valid at ``at``, without the validity columns."""
    t = F.lit(at).cast("timestamp")
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.where(valid).drop("valid_from", "valid_to", "is_current")


def expire(history: DataFrame, now: dt.datetime, hours: int = 720) -> DataFrame:
    """The history without versions closed before ``now - hours``."""
    cutoff = F.lit(now - dt.timedelta(hours=hours)).cast("timestamp")
    return history.where(F.col("valid_to").isNull() | (F.col("valid_to") >= cutoff))


class ConflictingVersionsError(ValueError):
    """Two different rows claim the same key and version time."""


def lookup_history(seed: DataFrame) -> DataFrame:
    """Versioned history of the entity lookup: one validity interval per
    version, ordered by ``updated_at``.

    Rows with an unparsable ``updated_at`` are left out; exact repeats count
    once, and two different rows with the same entity and time raise
    ``ConflictingVersionsError``. The next version's time closes each interval
    (``lead`` over each entity's few versions).
    """
    typed = seed.select(
        "entity_id",
        "entity_type",
        "legal_name",
        "country_code",
        "segment",
        F.col("created_at").alias("_created_at"),
        parse_time(F.col("updated_at")).alias("valid_from"),
    ).where(F.col("valid_from").isNotNull())
    # Rows are copies only when every column agrees, creation time included.
    versions = typed.distinct()
    clash = versions.groupBy("entity_id", "valid_from").count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise ConflictingVersionsError(f"entity {clash[0]['entity_id']} has conflicting rows at {clash[0]['valid_from']}")
    w = Window.partitionBy("entity_id").orderBy("valid_from")
    return versions.select(
        "entity_id",
        "entity_type",
        "legal_name",
        "country_code",
        "segment",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def join_as_of(events: DataFrame, versions: DataFrame, key: str, at: str, columns: list[str]) -> DataFrame:
    """Every event with the ``columns`` of the version of its ``key`` that was
    valid at its time ``at``; null where none was.

    ``versions`` has ``valid_from`` and ``valid_to`` (null while open), and the
    intervals of one key do not overlap, so the row count is kept. The versions
    are sent to every task only when they are measured to be few; otherwise
    adaptive execution splits the events of a busy key.
    """
    stored, rows = measured(versions.select(F.col(key).alias("_key"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), F.struct(*columns).alias("_version")))
    if rows <= BROADCAST_ROW_LIMIT:
        stored = F.broadcast(stored)
    valid = (F.col(key) == F.col("_key")) & (F.col("_from") <= F.col(at)) & (F.col("_to").isNull() | (F.col("_to") > F.col(at)))
    return events.join(stored, valid, "left").select(*[events[c] for c in events.columns], *[F.col(f"_version.{c}").alias(c) for c in columns])


def snapshot_changes(old: DataFrame, new: DataFrame, key: str = "id", columns: list[str] = TRACKED_COLUMNS) -> DataFrame:
    """For keys present in both snapshots (one row per key each), how many
    changed in each tracked column (null equals null; maps as entry sets).
    One row per column: ``column_name``, ``changed_ids``, ``compared_ids``.

    The join is one-to-one on the key; the counts are one aggregate."""
    o = old.select(key, *[comparable(old, c).alias(c) for c in columns])
    n = new.select(key, *[comparable(new, c).alias(f"_new_{c}") for c in columns])
    joined = o.join(n, on=key, how="inner")
    counts = joined.agg(
        F.count(F.lit(1)).alias("compared_ids"),
        *[F.count_if(~F.col(c).eqNullSafe(F.col(f"_new_{c}"))).alias(f"_changed_{i}") for i, c in enumerate(columns)],
    )
    pairs = ", ".join(f"'{c}', _changed_{i}" for i, c in enumerate(columns))
    return counts.select(
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, changed_ids)"), "compared_ids"
    ).select("column_name", F.col("changed_ids").cast("bigint"), F.col("compared_ids").cast("bigint"))
