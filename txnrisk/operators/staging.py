"""Staging: clean the raw layer, flag bad values, drop unusable keys.

Staging keeps every row whose id and entity id are usable, repeats included;
negative amounts and out-of-range scores stay and are flagged. It is one
projection and one filter, so it streams as well as it batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.context import DEFAULT_POLICY, Policy, RunContext
from txnrisk.functions.numeric import usd_cents
from txnrisk.functions.risk import invalid_score, negative_amount
from txnrisk.functions.text import is_blank, normalize_code, trim_spaces
from txnrisk.schema import CLEAN_COLUMNS, STAGED_COLUMNS


def clean(df: DataFrame, policy: Policy = DEFAULT_POLICY, carry: list[str] | None = None) -> DataFrame:
    """Rename ``id`` to ``transaction_id``; trim ids and ``source_system``;
    renormalise codes; recast types; ``amount_usd`` recomputed exactly from
    the amount and rounded half away from zero to cents. Nothing is dropped.

    ``carry`` names extra input columns to pass through (for lineage).
    """
    currency = normalize_code("currency")
    out = df.select(
        trim_spaces("id").alias("transaction_id"),
        trim_spaces("entity_id").alias("entity_id"),
        trim_spaces("batch_id").alias("batch_id"),
        F.col("transaction_date").cast("timestamp"),
        F.col("created_at").cast("timestamp"),
        F.col("updated_at").cast("timestamp"),
        F.col("processing_date").cast("date"),
        normalize_code("entity_type").alias("entity_type"),
        normalize_code("transaction_type").alias("transaction_type"),
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        currency.alias("currency"),
        usd_cents(F.col("amount").cast("decimal(18,2)"), currency, policy).alias("amount_usd"),
        normalize_code("status").alias("status"),
        F.col("risk_score").cast("int"),
        normalize_code("risk_level").alias("risk_level"),
        F.col("compliance_flags"),
        F.col("requires_review").cast("boolean"),
        F.col("metadata"),
        trim_spaces("source_system").alias("source_system"),
        F.col("ingestion_timestamp").cast("timestamp"),
        *[F.col(c) for c in (carry or [])],
    )
    return out


def quality_flags(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The four never-null quality flags of raw rows, with the ids as stored."""
    return df.select(
        "id",
        "entity_id",
        is_blank("id").alias("has_invalid_id"),
        is_blank("entity_id").alias("has_invalid_entity_id"),
        negative_amount(F.col("amount")).alias("has_negative_amount"),
        invalid_score(F.col("risk_score"), policy).alias("has_invalid_risk_score"),
    )


def valid_rows(cleaned: DataFrame) -> DataFrame:
    """Keep rows whose (already trimmed) transaction and entity ids are
    non-null and non-empty; other defects stay."""
    return cleaned.where(~is_blank("transaction_id") & ~is_blank("entity_id"))


def stage(raw: DataFrame, ctx: RunContext, policy: Policy = DEFAULT_POLICY, carry: list[str] | None = None) -> DataFrame:
    """Raw layer to staging: clean, drop unusable keys, flag negative amounts
    and bad scores, and stamp the load time and run id. Does not deduplicate."""
    cleaned = valid_rows(clean(raw, policy, carry))
    staged = cleaned.withColumns(
        {
            "has_negative_amount": negative_amount(F.col("amount")),
            "has_invalid_risk_score": invalid_score(F.col("risk_score"), policy),
            "loaded_at": F.lit(ctx.clock).cast("timestamp"),
            "run_id": F.lit(ctx.run_id),
        }
    )
    return staged.select(*STAGED_COLUMNS, *(carry or []))


def stage_by_day(raw: DataFrame, ctx: RunContext, policy: Policy = DEFAULT_POLICY, run_offset_hours: int = 26) -> DataFrame:
    """Stage rows of many processing days at once; each day's rows carry its
    own scheduled load time (the day plus the offset)."""
    staged = stage(raw, ctx, policy)
    loaded = F.timestamp_add("HOUR", F.lit(run_offset_hours), F.col("processing_date").cast("timestamp"))
    return staged.withColumn("loaded_at", loaded)


__all__ = ["CLEAN_COLUMNS", "clean", "quality_flags", "valid_rows", "stage", "stage_by_day"]
