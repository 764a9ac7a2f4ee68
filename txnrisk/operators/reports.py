"""Reports over profiles and staged rows: entity dimension, alert feed, top
entities, amount outliers and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.numeric import percentage_2dp
from txnrisk.functions.text import is_blank, trim_spaces
from txnrisk.operators.joins import BROADCAST_ROW_LIMIT, measured
from txnrisk.schema import ENTITY_KEYS, PROFILE_COLUMNS

# Alert names of the four profile flags.
ALERTS = {
    "is_critical_risk": "CRITICAL_RISK",
    "has_pending_reviews": "PENDING_REVIEWS",
    "has_suspicious_activity": "SUSPICIOUS_ACTIVITY",
    "is_inactive_entity": "INACTIVE",
}


def entity_dimension(profiles: DataFrame) -> DataFrame:
    """The latest stored profile of each entity across daily loads.

    An aggregate (``max_by`` on the processing date) rather than a ranking
    window: an entity with many daily profiles is combined map-side."""
    latest = profiles.groupBy(*ENTITY_KEYS).agg(
        F.max_by(F.struct(*[F.col(c) for c in PROFILE_COLUMNS]), F.col("processing_date")).alias("_p")
    )
    return latest.select(*[F.col(f"_p.{c}").alias(c) for c in PROFILE_COLUMNS])


def risk_alerts(profile: DataFrame) -> DataFrame:
    """One row per entity and raised alert flag, with class and composite."""
    raised = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(name)) for flag, name in ALERTS.items()]))
    return profile.select(
        *ENTITY_KEYS, F.explode(raised).alias("alert"), "entity_risk_classification", "composite_risk_score"
    )


def top_entities(profile: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` entities with the largest USD volume (ties to the smaller
    entity id, then entity type with nulls last), ranked 1 to n.

    ``orderBy(...).limit(n)`` is a top-k: each task keeps its own n best rows
    and only those meet in a single task."""
    ranked = (
        profile.where(F.col("total_amount_usd").isNotNull())
        .orderBy(F.col("total_amount_usd").desc(), F.col("entity_id").asc_nulls_last(), F.col("entity_type").asc_nulls_last())
        .limit(n)
    )
    w = Window.orderBy(F.col("total_amount_usd").desc(), F.col("entity_id").asc_nulls_last(), F.col("entity_type").asc_nulls_last())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        *ENTITY_KEYS,
        "total_amount_usd",
        "total_transactions",
        "composite_risk_score",
    )


def outliers(df: DataFrame, value: str = "amount_usd", by: str = "transaction_type", k: float = 3.0) -> DataFrame:
    """Rows whose value lies strictly more than ``k`` sample deviations from
    their group's mean (null is a group). Groups with fewer than two values or
    no spread give no rows.

    Group statistics are one aggregate (a row per group), materialised and
    counted, then broadcast back to the rows when the count is small, so the
    rows are never shuffled on the (few, hot) group keys.
    """
    v = F.col(value).cast("double")
    stats = df.groupBy(F.col(by).alias("_g")).agg(
        F.avg(v).alias("group_mean"), F.stddev_samp(v).alias("group_stddev"), F.count(v).alias("_n")
    ).where((F.col("_n") >= 2) & (F.col("group_stddev") > 0))
    stored, groups = measured(stats)
    side = F.broadcast(stored) if groups <= BROADCAST_ROW_LIMIT else stored
    joined = df.join(side, df[by].eqNullSafe(side["_g"]), "inner")
    z = (F.col(value).cast("double") - F.col("group_mean")) / F.col("group_stddev")
    return joined.where(F.col(value).isNotNull() & (F.abs(z) > F.lit(k))).select(
        "transaction_id", "entity_id", F.col(by), F.col(value), "group_mean", "group_stddev", z.alias("z_score")
    )


def daily_distinct_entities(source: DataFrame, relative_error: float = 0.008) -> DataFrame:
    """Per UTC day: exact rows and an estimate (HyperLogLog++) of distinct
    entity ids, compared after trimming spaces, blank ones left out."""
    day = F.to_date("transaction_date")
    entity = F.when(~is_blank("entity_id"), trim_spaces("entity_id"))
    return (
        source.where(F.col("transaction_date").isNotNull())
        .groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(entity, rsd=relative_error).cast("double").alias("distinct_entities_estimate"),
        )
    )


def amount_quantiles(staged: DataFrame, value: str = "amount_usd", by: str = "transaction_type", accuracy: int = 10_000) -> DataFrame:
    """Per group: rows with a value and approximate 50th, 90th and 99th
    percentiles (Greenwald-Khanna summaries, merged across tasks; the rank
    error is at most 1/accuracy of the group's rows)."""
    present = staged.where(F.col(value).isNotNull())
    q = F.percentile_approx(F.col(value), [0.5, 0.9, 0.99], accuracy)
    agg = present.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        by,
        "rows",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
    )


def flag_spellings(source: DataFrame) -> DataFrame:
    """Compliance flags stored in a spelling other than their canonical form
    (trimmed of spaces and upper-cased), with how often each occurs.

    The review and suspicious rules match flags exactly, so a flag such as
    'suspicious' or 'SUSPICIOUS ' is not counted; ``affects_rules`` marks the
    spellings of the flag those rules look for."""
    flags = source.select(F.explode("compliance_flags").alias("flag")).where(F.col("flag").isNotNull())
    canonical = F.upper(trim_spaces("flag"))
    odd = flags.where(F.col("flag") != canonical).groupBy("flag").agg(F.count(F.lit(1)).alias("occurrences"))
    return odd.select(
        "flag",
        F.upper(trim_spaces("flag")).alias("canonical_flag"),
        "occurrences",
        (F.upper(trim_spaces("flag")) == F.lit("SUSPICIOUS")).alias("affects_rules"),
    )


def segment_risk(staged: DataFrame, lookup_versions: DataFrame) -> DataFrame:
    """Risk by customer segment and country of each entity's current lookup
    version; entities missing from the lookup form the null segment.

    Staged rows are first reduced to one row per entity (combined map-side),
    so the join to the lookup is one row per entity on each side and a busy
    entity cannot skew it. Segments are compared trimmed and lower-cased,
    countries upper-cased."""
    per_entity = staged.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount_usd").alias("usd"),
        F.count_if(F.col("risk_level") == F.lit("HIGH")).alias("high"),
        F.count_if(F.coalesce(F.array_contains("compliance_flags", F.lit("SUSPICIOUS")), F.lit(False))).alias("suspicious"),
    )
    current = lookup_versions.where(F.col("is_current")).select(
        "entity_id",
        F.lower(trim_spaces("segment")).alias("segment"),
        F.upper(trim_spaces("country_code")).alias("country_code"),
    )
    joined = per_entity.join(current, on="entity_id", how="left")
    agg = joined.groupBy("segment", "country_code").agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum("rows").alias("transactions"),
        F.sum("usd").cast("decimal(28,2)").alias("total_amount_usd"),
        F.sum("high").alias("_high"),
        F.sum("suspicious").alias("suspicious_transactions"),
    )
    return agg.select(
        "segment",
        "country_code",
        "entities",
        "transactions",
        "total_amount_usd",
        percentage_2dp(F.col("_high"), F.col("transactions")).alias("high_risk_percentage"),
        "suspicious_transactions",
    )
