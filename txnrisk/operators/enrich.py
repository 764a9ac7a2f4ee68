"""Ingestion checks and enrichment: source rows to the 20-column raw layer.

All operators are row-level projections; they also accept streaming
DataFrames. ``enrich`` applies stamping, code normalisation, USD conversion,
risk level and review flag in one ``select``, which Catalyst collapses into a
single projection over the scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.context import DEFAULT_POLICY, Policy, RunContext
from txnrisk.functions.numeric import usd_amount
from txnrisk.functions.risk import review_flag, risk_level
from txnrisk.functions.text import normalize_code
from txnrisk.schema import CODE_COLUMNS, RAW_COLUMNS, REQUIRED_COLUMNS, SOURCE_SCHEMA

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """A transaction input lacks required columns."""


def column_presence(df: DataFrame, names: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column: ``column_name`` and ``present`` (exact,
    case-sensitive name match). Looks only at the schema."""
    present = set(df.schema.fieldNames())
    rows = [(name, name in present) for name in names]
    schema = "column_name string, present boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def require_columns(df: DataFrame, names: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or raise when a required column is missing."""
    present = set(df.schema.fieldNames())
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df


def null_profile(df: DataFrame, names: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Null count per column in one pass: ``column_name``, ``null_count``,
    ``total_rows``. Empty or blank strings are not null."""
    counts = [F.count_if(F.col(n).isNull()).alias(f"n{i}") for i, n in enumerate(names)]
    wide = df.agg(F.count(F.lit(1)).alias("total_rows"), *counts)
    pairs = ", ".join(f"'{n}', n{i}" for i, n in enumerate(names))
    return wide.select(
        F.expr(f"stack({len(names)}, {pairs}) as (column_name, null_count)"),
        "total_rows",
    ).select("column_name", F.col("null_count").cast("bigint"), F.col("total_rows").cast("bigint"))


def warn_on_nulls(profile_rows: list) -> list[str]:
    """Log a warning for each column that holds nulls; returns the columns."""
    flagged = [r["column_name"] for r in profile_rows if r["null_count"]]
    for r in profile_rows:
        if r["null_count"]:
            log.warning("required column %s holds %d null values", r["column_name"], r["null_count"])
    return flagged


def _to_decimal_text(text: Column, target: T.DecimalType) -> Column:
    # One digit beyond the scale decides the rounding; further ones are cut first, so that nothing is rounded twice.
    text = F.regexp_replace(text, rf"^(\s*[+-]?\d*\.\d{{{target.scale + 1}}})\d+(\s*)$", "$1$2")
    wide = text.try_cast(T.DecimalType(38, 10))
    return F.round(wide, target.scale).try_cast(target)


def coerce(df: DataFrame, schema: T.StructType = SOURCE_SCHEMA) -> DataFrame:
    """Cast loosely typed fields to the source types; a bad value becomes null.

    Text amounts are read as decimals rounded half up; text scores go through
    a decimal and are truncated toward zero ('79.9' gives 79); times are ISO
    text read as UTC. Absent optional columns are added as typed nulls.
    Columns outside the schema are kept as they are, after the schema's.
    """
    names = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name not in names:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        source_type = df.schema[f.name].dataType
        if source_type == f.dataType:
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, T.DecimalType):
            cols.append(_to_decimal_text(c.cast("string"), f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
            text = F.regexp_replace(c.cast("string"), r"^(\s*[+-]?\d+)\.\d*(\s*)$", "$1$2")
            whole = text.try_cast(T.DecimalType(38, 10))
            truncated = F.when(whole >= 0, F.floor(whole)).otherwise(F.ceil(whole))
            cols.append(truncated.try_cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(c.cast("string").try_cast(T.TimestampType()).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    extras = [F.col(n) for n in df.columns if n not in schema.fieldNames()]
    return df.select(*cols, *extras)


def stamp_batch(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Overwrite ``batch_id`` with the run's batch id; add ``processing_date``
    and ``ingestion_timestamp``."""
    return df.withColumns(
        {
            "batch_id": F.lit(ctx.batch_id),
            "processing_date": F.lit(ctx.processing_date),
            "ingestion_timestamp": F.lit(ctx.clock).cast("timestamp"),
        }
    )


def stamp_scheduled_days(df: DataFrame, run_offset_hours: int = 26) -> DataFrame:
    """Stamp each row as its own day's scheduled load: the processing date is
    the row's UTC transaction date, and the clock that day plus the offset
    (by default the next day at 02:00). Equal to running ``stamp_batch`` once
    per day, in a single pass."""
    day = F.to_date("transaction_date")
    clock = F.timestamp_add("HOUR", F.lit(run_offset_hours), day.cast("timestamp"))
    return df.withColumns(
        {
            "batch_id": F.concat(F.lit("batch_"), day.cast("string"), F.lit("_"), F.unix_millis(clock).cast("string")),
            "processing_date": day,
            "ingestion_timestamp": clock,
        }
    )


def normalize_codes(df: DataFrame, cols: list[str] = CODE_COLUMNS) -> DataFrame:
    """Trim spaces from, and upper-case, the code columns. Idempotent."""
    return df.withColumns({c: normalize_code(c) for c in cols})


def to_usd(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``amount_usd`` (double): amount times the rate of the (normalised)
    currency, or the amount itself for any other code."""
    return df.withColumn("amount_usd", usd_amount(F.col("amount"), F.col("currency"), policy).cast("double"))


def with_risk_level(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``risk_level`` from ``risk_score``."""
    return df.withColumn("risk_level", risk_level(F.col("risk_score"), policy))


def with_review_flag(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``requires_review`` from the score and the compliance flags."""
    return df.withColumn("requires_review", review_flag(F.col("risk_score"), F.col("compliance_flags"), policy))


def enrich_columns(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Normalise codes and add USD amount, risk level and review flag, keeping
    the stamps already present; keeps exactly the 20 raw columns."""
    out = df.transform(normalize_codes).transform(to_usd, policy)
    out = out.transform(with_risk_level, policy).transform(with_review_flag, policy)
    return out.select(*RAW_COLUMNS)


def enrich(df: DataFrame, ctx: RunContext, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Source rows to the raw layer: stamps, normalised codes, USD amount,
    risk level and review flag. One output row per input row; any column
    outside the 20 raw columns is dropped."""
    return enrich_columns(stamp_batch(df, ctx), policy)


def enrich_by_day(df: DataFrame, policy: Policy = DEFAULT_POLICY, run_offset_hours: int = 26) -> DataFrame:
    """Enrich rows of many days at once, each stamped as its own day's load."""
    return enrich_columns(stamp_scheduled_days(df, run_offset_hours), policy)
