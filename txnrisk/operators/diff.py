"""Multiset comparison of two tables, ignoring row and column order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that one side holds more often than the other.

    Rows are equal when all columns are equal, null equal to null, maps
    compared as sets of entries and lists in order. Output: the columns,
    ``side`` ('left' or 'right') and ``copies``, the excess count on that side.
    Empty exactly when the tables are equal as multisets.

    Both sides are tagged and counted in one aggregate, which Spark combines
    map-side, so a row repeated very often ships as one partial count per task.
    """
    cols = left.columns
    right = right.select(*cols)
    maps = {f.name for f in left.schema.fields if isinstance(f.dataType, T.MapType)}

    def comparable(df: DataFrame, weight: int) -> DataFrame:
        return df.select(
            *[F.array_sort(F.map_entries(F.col(c))).alias(c) if c in maps else F.col(c) for c in cols],
            F.lit(weight).alias("_w"),
        )

    both = comparable(left, 1).unionByName(comparable(right, -1))
    net = both.groupBy(*cols).agg(F.sum("_w").alias("_net")).where(F.col("_net") != 0)
    return net.select(
        *[F.map_from_entries(F.col(c)).alias(c) if c in maps else F.col(c) for c in cols],
        F.when(F.col("_net") > 0, F.lit("left")).otherwise(F.lit("right")).alias("side"),
        F.abs(F.col("_net")).cast("bigint").alias("copies"),
    )
