"""Keep one current table of a changing source by loading only what changed.

Each run reads the rows changed since the last one and stores the latest of
each id as a new part; reading the table merges the parts. When there are many
parts, a run merges them into one, so a run's work follows the size of its
changes and the whole table is rewritten only now and then.

A run counts once its row stands in the log of runs, which also says how far it
got and which parts the table has. Parts of a run that stopped before that are
never read, so it can simply run again. One run at a time may write.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txnrisk.context import as_utc
from txnrisk.functions.text import is_blank
from txnrisk.operators.history import comparable
from txnrisk.schema import SOURCE_COLUMNS, SOURCE_SCHEMA
from txnrisk.sources.layers import path_exists

RUN_SCHEMA = "run_at timestamp, changed_since timestamp, rows_changed long, rows_merged long, rows_set_aside long, parts array<string>"


def changed_between(since: dt.datetime | None, until: dt.datetime) -> Column:
    """Rows whose change time (``updated_at``, or else ``created_at``) is in ``[since, until)``.

    Without ``since``, also those without a change time. Plain comparisons, so that a columnar source can skip data.
    """

    def within(name: str) -> Column:
        early = F.col(name) < F.lit(until)
        return early if since is None else early & (F.col(name) >= F.lit(since))

    changed = within("updated_at") | (F.col("updated_at").isNull() & within("created_at"))
    return changed | (F.col("updated_at").isNull() & F.col("created_at").isNull()) if since is None else changed


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per id, the whole row with the latest change time, then the greatest
    status (nulls lowest), then the greatest other values."""
    order = F.struct(F.coalesce("updated_at", "created_at").alias("_changed"), "status", *[comparable(rows, c).alias(f"_{c}") for c in SOURCE_COLUMNS])
    return rows.groupBy("id").agg(F.max_by(F.struct(*SOURCE_COLUMNS), order).alias("_r")).select("_r.*")


def last_run(spark: SparkSession, root: str) -> Row | None:
    """The latest finished run, or None before the first."""
    if not path_exists(spark, f"{root}/runs"):
        return None
    return read_runs(spark, root).orderBy(F.desc("run_at")).first()


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished run: when, since when, how many rows, and the table's parts."""
    return spark.read.schema(RUN_SCHEMA).parquet(f"{root}/runs")


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The table after the last run: one row per id."""
    last = last_run(spark, root)
    if last is None:
        return spark.createDataFrame([], SOURCE_SCHEMA)
    rows = spark.read.schema(SOURCE_SCHEMA).parquet(*[f"{root}/parts/{p}" for p in last.parts])
    return rows if len(last.parts) == 1 else latest_rows(rows)


def sync_changes(spark: SparkSession, source: DataFrame, root: str, now: dt.datetime, most_parts: int = 24) -> None:
    """Merge the rows of ``source`` that changed since the last run and before ``now`` into the table at ``root``.

    Rows without a usable id are set aside under ``<root>/set_aside``. A run at or before the last run's time does nothing.
    """
    root, now, last = root.rstrip("/"), as_utc(now), last_run(spark, root.rstrip("/"))
    since = as_utc(last.run_at.astimezone()) if last else None
    if since and now <= since:
        return
    changed = source.select(*SOURCE_COLUMNS).where(changed_between(since, now))
    part = uuid.uuid4().hex
    changed.where(is_blank("id")).write.parquet(f"{root}/set_aside/{part}")
    usable = changed.where(~is_blank("id"))
    latest_rows(usable).write.parquet(f"{root}/parts/{part}")
    merged, aside = (spark.read.parquet(f"{root}/{kind}/{part}").count() for kind in ("parts", "set_aside"))
    parts = [*(last.parts if last else []), part]
    if len(parts) > most_parts:
        whole = uuid.uuid4().hex
        latest_rows(spark.read.schema(SOURCE_SCHEMA).parquet(*[f"{root}/parts/{p}" for p in parts])).write.parquet(f"{root}/parts/{whole}")
        parts = [whole]
    row = (now, since, usable.count() + aside, merged, aside, parts)
    spark.createDataFrame([row], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/runs")
