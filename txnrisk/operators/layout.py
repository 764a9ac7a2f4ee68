"""Physical layout: clustering rows on a Z-order (bit-interleaved) key.

Rows close in entity and time share files, so Parquet's per-file and
per-row-group min/max statistics let filters on either column skip data.

The key interleaves the bits of two 32-bit coordinates, both computed with
built-in expressions: an order-preserving coordinate of the entity id (its
numeric tail, or else its leading bytes) and the transaction time in minutes.
Spark range-partitions on the key (sampling to find balanced bounds) and sorts
each partition by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _spread_bits(x: Column) -> Column:
    """Spread the low 32 bits of ``x`` to the even bit positions of a long."""
    x = x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = F.shiftleft(x, shift).bitwiseOR(x).bitwiseAND(F.lit(mask))
    return x


def text_coordinate(c: Column) -> Column:
    """An order-preserving 32-bit coordinate of text: its first four bytes."""
    padded = F.rpad(F.coalesce(c, F.lit("")), 4, "\u0000")
    b = F.encode(F.substring(padded, 1, 4), "UTF-8")
    return F.conv(F.hex(F.substring(b, 1, 4)), 16, 10).cast("long")


def time_coordinate(ts: Column) -> Column:
    """A 32-bit coordinate of a time: minutes since the epoch."""
    return F.coalesce(F.floor(F.unix_seconds(ts) / 60), F.lit(0)).cast("long")


def z_order_key(x: Column, y: Column) -> Column:
    """Interleave two 32-bit coordinates into one 64-bit key."""
    return _spread_bits(x).bitwiseOR(F.shiftleft(_spread_bits(y), 1))


def entity_time_coordinates(entity: Column, ts: Column) -> tuple[Column, Column]:
    """Coordinates for entity ids of the form prefix-plus-digits: the numeric
    tail when there is one (so that ids spread over the whole range), else the
    leading bytes; and minutes since the epoch."""
    digits = F.regexp_extract(F.coalesce(entity, F.lit("")), r"(\d+)$", 1)
    tail = F.when(digits != "", F.substring(digits, -9, 9).cast("long"))
    return F.coalesce(tail, text_coordinate(entity)), time_coordinate(ts)


def cluster_by(df: DataFrame, entity: str = "entity_id", ts: str = "transaction_date", partitions: int | None = None) -> DataFrame:
    """Range-partition and sort rows by the Z-order key of entity and time.
    The key column is dropped again; only the row order changes."""
    x, y = entity_time_coordinates(F.col(entity), F.col(ts))
    keyed = df.withColumn("_z", z_order_key(x, y))
    spread = keyed.repartitionByRange(partitions, "_z") if partitions else keyed.repartitionByRange("_z")
    return spread.sortWithinPartitions("_z").drop("_z")


def clustered_rewrite(df: DataFrame, dst: str, partition_by: tuple[str, ...] = ("processing_date", "entity_type"), rows_per_file: int = 100_000, partitions: int | None = None) -> None:
    """Write ``df`` to a new location keeping its partitioning, with rows
    ordered by the Z-order key inside each partition and files capped at
    ``rows_per_file`` rows."""
    x, y = entity_time_coordinates(F.col("entity_id"), F.col("transaction_date"))
    keyed = df.withColumn("_z", z_order_key(x, y))
    spread = keyed.repartitionByRange(partitions, *partition_by, "_z") if partitions else keyed.repartitionByRange(*partition_by, "_z")
    ordered = spread.sortWithinPartitions(*partition_by, "_z").drop("_z")
    ordered.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).partitionBy(*partition_by).parquet(dst)
