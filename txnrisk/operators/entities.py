"""Entity risk profile: statistics, risk mix, recency, watchlist, class,
composite score and alert flags per ``(entity_id, entity_type)``.

Everything comes from one ``groupBy`` over staged rows. Spark splits it into a
partial aggregate before the shuffle and a final one after, so a very busy
entity is combined inside each input task and reaches the shuffle as a handful
of partial rows, whatever its share of the data. The watchlist, class and
composite are projections of the aggregate: the watchlist self-join of the
warehouse model becomes a ``when``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.context import DEFAULT_POLICY, Policy, RunContext
from txnrisk.functions.calendar import whole_days_between
from txnrisk.functions.numeric import div_half_up, percentage_hundredths
from txnrisk.functions.risk import has_flag
from txnrisk.schema import ENTITY_KEYS, PROFILE_COLUMNS


def entity_aggregates(staged: DataFrame, policy: Policy = DEFAULT_POLICY, keys: list[str] = ENTITY_KEYS) -> DataFrame:
    """One pass of every per-entity aggregate. Null keys form their own group;
    repeated rows count each time. Also returns the sum and count of non-null
    scores, which the exact composite score needs."""
    score = F.col("risk_score")
    level = F.col("risk_level")
    return staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount_usd").cast("decimal(28,2)").alias("total_amount_usd"),
        F.avg(score).cast("double").alias("avg_risk_score"),
        F.max(score).cast("int").alias("max_risk_score"),
        F.min(score).cast("int").alias("min_risk_score"),
        F.stddev_samp(score).cast("double").alias("stddev_risk_score"),
        F.count_if(level == F.lit("HIGH")).alias("high_risk_count"),
        F.count_if(level == F.lit("MEDIUM")).alias("medium_risk_count"),
        F.count_if(level == F.lit("LOW")).alias("low_risk_count"),
        F.count_if(F.coalesce(F.col("requires_review"), F.lit(False))).alias("requires_review_count"),
        F.count_if(has_flag(F.col("compliance_flags"), policy.suspicious_flag)).alias("suspicious_count"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.sum(score.cast("bigint")).alias("_score_sum"),
        F.count(score).alias("_score_count"),
    )


def _share_hundredths() -> Column:
    return percentage_hundredths(F.col("high_risk_count"), F.col("total_transactions"))


def with_risk_share(agg: DataFrame) -> DataFrame:
    """Add ``high_risk_percentage``: 100 * high / rows, half up to 2 places."""
    return agg.withColumn("_share_hundredths", _share_hundredths()).withColumn(
        "high_risk_percentage", (F.col("_share_hundredths").cast("double") / F.lit(100.0))
    )


def with_recency(agg: DataFrame, ctx: RunContext) -> DataFrame:
    """Add whole days from the last transaction to the as-of instant."""
    as_of = F.lit(ctx.as_of).cast("timestamp")
    return agg.withColumn("days_since_last_transaction", whole_days_between(F.col("last_transaction_date"), as_of))


def watchlist_predicate(policy: Policy = DEFAULT_POLICY) -> Column:
    """High mean score, high share of high-risk rows, or any review or
    suspicious row. A null mean only fails its own test. Never null."""
    return (
        F.coalesce(F.col("avg_risk_score") >= F.lit(policy.watch_avg_score), F.lit(False))
        | F.coalesce(F.col("_share_hundredths") >= F.lit(policy.watch_high_share * 100), F.lit(False))
        | (F.col("requires_review_count") > 0)
        | (F.col("suspicious_count") > 0)
    )


def classification(policy: Policy = DEFAULT_POLICY) -> Column:
    """Class by the rounded high-risk share: CRITICAL, HIGH, MEDIUM, else LOW."""
    share = F.col("_share_hundredths")
    return (
        F.when(share >= F.lit(policy.critical_share * 100), F.lit("CRITICAL"))
        .when(share >= F.lit(policy.high_share * 100), F.lit("HIGH"))
        .when(share >= F.lit(policy.medium_share * 100), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def composite_score(policy: Policy = DEFAULT_POLICY) -> Column:
    """Weighted composite of mean score, rounded share, reviews and suspicious
    rows, computed exactly and rounded half away from zero to 2 places.

    In hundredths, with S and n the sum and count of non-null scores and P the
    share in hundredths: ``(100*wA*S + n*(wP*P + 100*wR*R + 100*wU*U)) / (10*n)``,
    weights in tenths. Null when no score is known. Not clamped.
    """
    s = F.col("_score_sum").cast("decimal(38,0)")
    n = F.col("_score_count").cast("decimal(38,0)")
    p = F.col("_share_hundredths").cast("decimal(38,0)")
    r = F.col("requires_review_count").cast("decimal(38,0)")
    u = F.col("suspicious_count").cast("decimal(38,0)")
    numerator = (
        s * (100 * policy.weight_avg_score_tenths)
        + n * (p * policy.weight_high_share_tenths + r * (100 * policy.weight_reviews_tenths) + u * (100 * policy.weight_suspicious_tenths))
    )
    hundredths = div_half_up(numerator, n * 10)
    return F.when(n > 0, hundredths.cast("double") / F.lit(100.0))


def alert_flags(policy: Policy = DEFAULT_POLICY) -> list[Column]:
    """The four never-null alert flags."""
    return [
        F.coalesce(F.col("_share_hundredths") >= F.lit(policy.critical_share * 100), F.lit(False)).alias("is_critical_risk"),
        F.coalesce(F.col("requires_review_count") > 0, F.lit(False)).alias("has_pending_reviews"),
        F.coalesce(F.col("suspicious_count") > 0, F.lit(False)).alias("has_suspicious_activity"),
        F.coalesce(F.col("days_since_last_transaction") > F.lit(policy.inactive_days), F.lit(False)).alias("is_inactive_entity"),
    ]


def scored_entities(staged: DataFrame, ctx: RunContext, policy: Policy = DEFAULT_POLICY, keys: list[str] = ENTITY_KEYS) -> DataFrame:
    """Aggregates plus share and recency, with the helper columns kept."""
    return with_recency(with_risk_share(entity_aggregates(staged, policy, keys)), ctx)


def entity_profile(
    staged: DataFrame,
    ctx: RunContext,
    policy: Policy = DEFAULT_POLICY,
    by_day: bool = False,
    run_offset_hours: int = 26,
) -> DataFrame:
    """The 26-column entity risk profile.

    Entities on the watchlist (a known entity type and the watchlist rule)
    get their class and composite score (0 when no score is known); all
    others are LOW with 0. The alert flags hold for every entity.

    With ``by_day`` the rows of many processing days are profiled in one pass,
    one profile per day and entity, each stamped with its day's scheduled
    load time; otherwise ``processing_date`` and ``loaded_at`` come from ``ctx``.
    """
    keys = (["processing_date"] if by_day else []) + ENTITY_KEYS
    scored = scored_entities(staged, ctx, policy, keys)
    on_watchlist = F.col("entity_type").isNotNull() & watchlist_predicate(policy)
    if by_day:
        processing_date = F.col("processing_date")
        loaded_at = F.timestamp_add("HOUR", F.lit(run_offset_hours), F.col("processing_date").cast("timestamp"))
    else:
        processing_date = F.lit(ctx.processing_date)
        loaded_at = F.lit(ctx.clock).cast("timestamp")
    profile = scored.select(
        processing_date.alias("processing_date"),
        loaded_at.alias("loaded_at"),
        F.lit(ctx.run_id).alias("run_id"),
        *ENTITY_KEYS,
        "total_transactions",
        "total_amount_usd",
        "avg_risk_score",
        "max_risk_score",
        "min_risk_score",
        "stddev_risk_score",
        "high_risk_count",
        "medium_risk_count",
        "low_risk_count",
        "high_risk_percentage",
        "requires_review_count",
        "suspicious_count",
        "first_transaction_date",
        "last_transaction_date",
        "days_since_last_transaction",
        F.when(on_watchlist, classification(policy)).otherwise(F.lit("LOW")).alias("entity_risk_classification"),
        F.when(on_watchlist, F.coalesce(composite_score(policy), F.lit(0.0))).otherwise(F.lit(0.0)).alias("composite_risk_score"),
        *alert_flags(policy),
    )
    return profile.select(*PROFILE_COLUMNS)


# Views of single aggregate families, one row per entity group.


def entity_statistics(staged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows, USD total and score statistics per entity group."""
    agg = entity_aggregates(staged, policy)
    return agg.select(
        *ENTITY_KEYS,
        "total_transactions",
        "total_amount_usd",
        "avg_risk_score",
        "max_risk_score",
        "min_risk_score",
        "stddev_risk_score",
    )


def entity_risk_mix(staged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Counts by risk level, reviews, suspicious rows and high-risk share per entity group."""
    agg = with_risk_share(entity_aggregates(staged, policy))
    return agg.select(
        *ENTITY_KEYS,
        "high_risk_count",
        "medium_risk_count",
        "low_risk_count",
        "high_risk_percentage",
        "requires_review_count",
        "suspicious_count",
    )


def entity_recency(staged: DataFrame, ctx: RunContext, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First and last transaction and whole days since the last one per entity group."""
    agg = with_recency(entity_aggregates(staged, policy), ctx)
    return agg.select(*ENTITY_KEYS, "first_transaction_date", "last_transaction_date", "days_since_last_transaction")


def watchlist(staged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Entity groups that qualify for attention, null entity types included."""
    agg = with_risk_share(entity_aggregates(staged, policy))
    return agg.where(watchlist_predicate(policy)).select(
        *ENTITY_KEYS, "avg_risk_score", "high_risk_percentage", "requires_review_count", "suspicious_count"
    )


def entity_classes(staged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Class from the rounded high-risk share, per entity group."""
    agg = with_risk_share(entity_aggregates(staged, policy))
    return agg.select(*ENTITY_KEYS, "high_risk_percentage", classification(policy).alias("entity_risk_classification"))


def composite_scores(staged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Composite score of every watchlist entity; null when no score is known."""
    agg = with_risk_share(entity_aggregates(staged, policy))
    return agg.where(watchlist_predicate(policy)).select(*ENTITY_KEYS, composite_score(policy).alias("composite_risk_score"))


def entity_alerts(staged: DataFrame, ctx: RunContext, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The four never-null alert flags per entity group."""
    scored = scored_entities(staged, ctx, policy)
    return scored.select(*ENTITY_KEYS, *alert_flags(policy))
