"""Stored layers: partitioned Parquet written and read by processing day.

Layout: ``<root>/processing_date=<day>/entity_type=<type>/part-*.parquet``.
A day is written by overwriting its own ``processing_date=<day>`` folder, so a
rerun replaces the whole day, including entity-type partitions that the new
data no longer has, and leaves every other day untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.schema import RAW_SCHEMA


def day_path(root: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/processing_date={day.isoformat()}"


def write_day(
    df: DataFrame,
    root: str,
    day: dt.date,
    sub_partition: str | None = "entity_type",
    max_records_per_file: int | None = None,
    observation: tuple | None = None,
) -> None:
    """Replace one processing day of a layer with ``df``'s rows.

    The rows are written to a new folder first. Only when that has succeeded
    does it take the day's place (see ``swap_day``); a failed write leaves the
    stored day as it was.

    The rows are rebalanced on the sub-partition column before the write, so
    each partition gets files of the adaptive advisory size instead of one
    file per input task: the day is written compacted.

    ``observation`` is an ``(Observation, metric columns)`` pair measured in
    the writing stage itself, after the shuffle: metrics of the final stage
    of an action are counted once per task even when tasks or earlier stages
    are rerun after an executor is lost.
    """
    data = df.drop("processing_date")
    if sub_partition:
        data = data.hint("rebalance", sub_partition)
    if observation:
        obs, metrics = observation
        data = data.observe(obs, *metrics)
    writer = data.write
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if sub_partition:
        writer = writer.partitionBy(sub_partition)
    new = f"{root.rstrip('/')}/_new/{uuid.uuid4().hex}"
    writer.parquet(new)
    swap_day(df.sparkSession, root, day, new)


def replace_days(df: DataFrame, root: str, days: list[dt.date], sub_partition: str | None = "entity_type") -> None:
    """Replace several processing days of a layer with ``df``'s rows of those
    days, written in one job. A day without rows is left empty."""
    swap_days(df.sparkSession, root, days, prepare_days(df, root, days, sub_partition))


def prepare_days(df: DataFrame, root: str, days: list[dt.date], sub_partition: str | None = "entity_type") -> str:
    """Write ``df``'s rows of some days beside a layer, in one job, and return
    the folder. It is read like a layer; ``swap_days`` lets it take their place."""
    keys = ["processing_date", *([sub_partition] if sub_partition else [])]
    new = f"{root.rstrip('/')}/_new/{uuid.uuid4().hex}"
    df.where(F.col("processing_date").isin(days)).hint("rebalance", *keys).write.partitionBy(*keys).parquet(new)
    return new


def swap_days(spark: SparkSession, root: str, days: list[dt.date], new: str) -> None:
    """Let the days written by ``prepare_days`` take their place in the layer."""
    for day in days:
        swap_day(spark, root, day, day_path(new, day))


def swap_day(spark: SparkSession, root: str, day: dt.date, new: str) -> None:
    """Let a completely written folder take a day's place.

    The folder first moves to ``_ready``: from then on the day is replaced,
    even if the run stops before the old day has moved to ``_replaced`` and the
    new one to its place. ``finish_swap`` completes that at the next run.
    """
    finish_swap(spark, root, day)
    ready = f"{root.rstrip('/')}/_ready/{day.isoformat()}"
    if path_exists(spark, new):
        move(spark, new, ready)
    else:
        make_folder(spark, ready)
    finish_swap(spark, root, day)


def finish_swap(spark: SparkSession, root: str, day: dt.date) -> None:
    """Complete the replacement of a day that a stopped run left halfway."""
    root = root.rstrip("/")
    ready, path = f"{root}/_ready/{day.isoformat()}", day_path(root, day)
    if path_exists(spark, ready):
        if path_exists(spark, path):
            move(spark, path, f"{root}/_replaced/{day.isoformat()}-{uuid.uuid4().hex}")
        move(spark, ready, path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder, on whatever file system it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def write_days(
    df: DataFrame,
    root: str,
    partition_by: tuple[str, ...] = ("processing_date", "entity_type"),
    max_records_per_file: int | None = None,
) -> None:
    """Write rows of many days into a new layer in one job, partitioned by
    ``partition_by`` and rebalanced on those columns."""
    writer = df.hint("rebalance", *partition_by).write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.partitionBy(*partition_by).parquet(root)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, on whatever file system holds it."""
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    files = old.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(new.getParent())
    if not files.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path))


def read_layer(
    spark: SparkSession,
    root: str,
    start: dt.date,
    end: dt.date | None = None,
    schema: T.StructType = RAW_SCHEMA,
) -> DataFrame:
    """Rows of a stored layer whose ``processing_date`` lies in ``[start, end]``
    (only ``start`` when ``end`` is None).

    Only the folders of those days are listed and read: the day folders are
    named directly, so neither the listing nor the scan touches other days,
    however many the layer holds. The partition columns come from the folder
    names, as for any partitioned read.
    """
    last = end or start
    return read_days(spark, root, [start + dt.timedelta(days=i) for i in range((last - start).days + 1)], schema)


def read_days(spark: SparkSession, root: str, days: list[dt.date], schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Rows of some days of a stored layer; other days are neither listed nor read."""
    paths = [day_path(root, d) for d in days if path_exists(spark, day_path(root, d))]
    if not paths:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", root).parquet(*paths)
    return df.select(*schema.fieldNames())


def read_day(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """One stored day of a layer, with its partition columns."""
    return spark.read.option("basePath", root).parquet(day_path(root, day))


def read_all(spark: SparkSession, root: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Every row of a stored layer, in the schema's column order."""
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def partition_summary(df: DataFrame, keys: tuple[str, ...] = ("processing_date", "entity_type")) -> DataFrame:
    """Rows and files per partition of a stored layer, from the files' names."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
    )


class DuplicateKeyError(ValueError):
    """A merge source holds two different rows under one key."""


def _comparable(df: DataFrame) -> list:
    """Columns in a form that can be grouped and compared: maps as their
    entries sorted by key."""
    return [
        F.array_sort(F.map_entries(F.col(f.name))).alias(f.name) if isinstance(f.dataType, T.MapType) else F.col(f.name)
        for f in df.schema.fields
    ]


def _restored(df_schema: T.StructType) -> list:
    return [
        F.map_from_entries(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.MapType) else F.col(f.name)
        for f in df_schema.fields
    ]


def _no_null(keys: list[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def distinct_source(source: DataFrame, keys: list[str]) -> DataFrame:
    """The merge source with exact copies removed; raises ``DuplicateKeyError``
    when two different rows share a non-null key (the merge would be ambiguous)."""
    unique_rows = source.select(*_comparable(source)).distinct()
    clash = unique_rows.where(_no_null(keys)).groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise DuplicateKeyError(f"merge source holds different rows for key {[clash[0][k] for k in keys]}")
    return unique_rows.select(*_restored(source.schema))


def upsert(target: DataFrame, source: DataFrame, keys: list[str], stamps: tuple[str, ...] = ()) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys`` (SCD type 1).

    Each target row whose key equals a source key is replaced whole by that
    source row (a key held twice in the target yields two copies); other
    target rows stay; unmatched source rows are inserted once. Keys compare
    exactly. Repeated identical source rows count once; two different source
    rows under one key raise ``DuplicateKeyError``. ``updated_at`` is not
    compared: the source always wins.

    A null key matches no other row. Such a source row is inserted unless the
    target already holds the very same row, so merging again changes nothing.
    ``stamps`` names columns that tell loads apart, not rows, such as load times.
    """
    cols = target.columns
    content = [c for c in cols if c not in stamps]

    def keyed(df: DataFrame, side: str) -> DataFrame:
        # Rows without a key are known by all their values.
        whole = F.when(~_no_null(keys), F.struct(*_comparable(df.select(*content)))).alias(f"_{side}_whole")
        return df.select(F.struct(*cols).alias(f"_{side}"), *[F.col(k).alias(f"_{side}_{k}") for k in keys], whole)

    # One full join gives the kept, the replaced and the inserted rows.
    same = F.lit(True)
    for name in [*keys, "whole"]:
        same = same & F.col(f"_old_{name}").eqNullSafe(F.col(f"_new_{name}"))
    merged = keyed(target, "old").join(keyed(distinct_source(source, keys), "new"), same, "full_outer")
    return merged.select(F.coalesce("_new", "_old").alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def append_evolving(df: DataFrame, path: str) -> None:
    """Append a batch that may bring new columns; existing files are not
    rewritten. Readers merge the schemas (see ``read_evolving``)."""
    df.write.mode("append").parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose files differ in columns; missing columns read as null."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def compact(
    spark: SparkSession,
    src: str,
    dst: str,
    rows_per_file: int,
    partition_by: tuple[str, ...] = ("processing_date", "entity_type"),
    schema: T.StructType = RAW_SCHEMA,
) -> None:
    """Rewrite a partitioned layer into fewer, larger files at a new location,
    without changing any row.

    Each partition gets at most ``ceil(rows / rows_per_file)`` files of about
    equal size. Its rows are counted first (which reads no column) and dealt by
    their place in the source files to that many buckets; a bucket is written
    by one task, so a large partition is shared by many.
    """
    df = spark.read.schema(schema).parquet(src)
    sizes = df.groupBy(*partition_by).agg(F.ceil(F.count("*") / rows_per_file).alias("_files")).checkpoint()
    total = sizes.agg(F.sum("_files")).first()[0] or 1
    # Partition values may be null.
    same = F.lit(True)
    for c in partition_by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    sizes = sizes.select(*[F.col(c).alias(f"_{c}") for c in partition_by], "_files")
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    placed = df.withColumn("_place", place).join(sizes, same).withColumn("_file", F.pmod("_place", "_files"))
    spread = placed.repartition(int(total), *partition_by, "_file").select(*df.columns)
    spread.write.mode("errorifexists").partitionBy(*partition_by).parquet(dst)


def publish(df: DataFrame, name: str, kind: str, path: str | None = None) -> None:
    """Publish a layer for SQL access: a temporary view, or a table saved at
    ``path`` (replaced when it exists)."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return
    if kind != "table":
        raise ValueError(f"unknown kind {kind!r}")
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
