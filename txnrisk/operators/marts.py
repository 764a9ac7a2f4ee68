"""Fact table, calendar parts, trends and staged-row reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.context import DEFAULT_POLICY, Policy, RunContext
from txnrisk.functions.calendar import calendar_parts, iso_weekday, weekday_name
from txnrisk.functions.numeric import percentage_2dp
from txnrisk.functions.risk import has_flag
from txnrisk.schema import ENTITY_KEYS, FACT_COLUMNS

# Profile columns copied into the fact, under their fact names.
_PROFILE_TO_FACT = {
    "avg_risk_score": "entity_avg_risk_score",
    "max_risk_score": "entity_max_risk_score",
    "high_risk_percentage": "entity_high_risk_percentage",
    "composite_risk_score": "entity_composite_risk_score",
    "is_critical_risk": "is_critical_risk",
    "has_pending_reviews": "has_pending_reviews",
    "has_suspicious_activity": "has_suspicious_activity",
    "is_inactive_entity": "is_inactive_entity",
    "total_transactions": "entity_total_transactions",
    "total_amount_usd": "entity_total_amount_usd",
    "high_risk_count": "entity_high_risk_count",
    "medium_risk_count": "entity_medium_risk_count",
    "low_risk_count": "entity_low_risk_count",
    "requires_review_count": "entity_requires_review_count",
    "suspicious_count": "entity_suspicious_count",
    "entity_risk_classification": "entity_risk_classification",
    "first_transaction_date": "entity_first_transaction_date",
    "last_transaction_date": "entity_last_transaction_date",
    "days_since_last_transaction": "entity_days_since_last_transaction",
}


def with_calendar(df: DataFrame, ts: str = "transaction_date") -> DataFrame:
    """Add date key, year, month, day, hour and day of week (Sunday = 1)."""
    return df.select("*", *calendar_parts(F.col(ts)))


def fact(
    staged: DataFrame, profile: DataFrame, ctx: RunContext, carry: list[str] | None = None, by_day: bool = False, run_offset_hours: int = 26
) -> DataFrame:
    """Each staged row with its calendar parts and its entity's profile.

    With ``by_day`` both sides hold many processing days, and each row takes
    its own day's profile and that day's scheduled load time.

    A left many-to-one equi-join on ``(entity_id, entity_type)``: the row
    count is kept, and a null entity type matches nothing. The profile side
    has one row per entity, so adaptive execution turns the join into a
    broadcast when the measured profile is small, and splits a skewed entity's
    partition otherwise; no side is forced.
    """
    keys = (["processing_date"] if by_day else []) + ENTITY_KEYS
    day = F.col("processing_date") if by_day else F.lit(ctx.processing_date)
    clock = F.timestamp_add("HOUR", F.lit(run_offset_hours), day.cast("timestamp")) if by_day else F.lit(ctx.clock).cast("timestamp")
    prof = profile.select(*keys, *[F.col(k).alias(v) for k, v in _PROFILE_TO_FACT.items()])
    joined = with_calendar(staged).join(prof, on=keys, how="left")
    out = joined.withColumns({"mart_processing_date": day, "mart_loaded_at": clock})
    return out.select(*FACT_COLUMNS, *(carry or []))


def type_risk(staged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Risk and high-value profile per transaction type (null is a group)."""
    usd = F.col("amount_usd")
    high = F.count_if(F.coalesce(usd > F.lit(policy.high_value_usd), F.lit(False)))
    agg = staged.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(usd).cast("decimal(28,2)").alias("total_amount_usd"),
        F.avg("risk_score").cast("double").alias("avg_risk_score"),
        F.avg(usd.cast("double")).alias("avg_amount_usd"),
        high.alias("high_value_count"),
        F.count_if(F.coalesce(usd > F.lit(policy.very_high_value_usd), F.lit(False))).alias("very_high_value_count"),
    )
    return agg.withColumn("high_value_percentage", percentage_2dp(F.col("high_value_count"), F.col("total_transactions")))


def daily_activity(staged: DataFrame) -> DataFrame:
    """Per UTC day of the transaction (null dates form one row): count, USD
    total and mean score."""
    return staged.groupBy(F.to_date("transaction_date").alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("daily_transaction_count"),
        F.sum("amount_usd").cast("decimal(28,2)").alias("daily_amount_usd"),
        F.avg("risk_score").cast("double").alias("daily_avg_risk_score"),
    )


def daily_summary(fact_rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Dashboard summary per UTC day of the transaction."""
    level = F.col("risk_level")
    usd = F.col("amount_usd")
    agg = fact_rows.groupBy(F.to_date("transaction_date").alias("summary_date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(usd).cast("decimal(28,2)").alias("total_amount_usd"),
        F.avg(usd.cast("double")).alias("avg_amount_usd"),
        F.avg("risk_score").cast("double").alias("avg_risk_score"),
        F.count_if(level == F.lit("HIGH")).alias("high_risk_transactions"),
        F.count_if(level == F.lit("MEDIUM")).alias("medium_risk_transactions"),
        F.count_if(level == F.lit("LOW")).alias("low_risk_transactions"),
        F.count_if(F.coalesce(F.col("requires_review"), F.lit(False))).alias("transactions_requiring_review"),
        F.count_if(has_flag(F.col("compliance_flags"), policy.suspicious_flag)).alias("suspicious_transactions"),
        F.count_if(F.coalesce(usd > F.lit(policy.high_value_usd), F.lit(False))).alias("high_value_transactions"),
    )
    return agg.withColumn("high_risk_percentage", percentage_2dp(F.col("high_risk_transactions"), F.col("total_transactions")))


def moving_average(daily: DataFrame, value: str, rows: int, name: str, order: str = "transaction_date") -> DataFrame:
    """Mean of ``value`` over this row and up to ``rows - 1`` preceding rows.

    The frame counts rows, that is days that have data. The input holds one
    row per day, so the unpartitioned window sorts a calendar's worth of rows.
    """
    w = Window.orderBy(order).rowsBetween(-(rows - 1), 0)
    return daily.where(F.col(order).isNotNull()).select(order, value, F.avg(value).over(w).cast("double").alias(name))


def risk_distribution(staged: DataFrame) -> DataFrame:
    """Count and share of rows per risk level. The share's total comes from a
    window over the (at most three) aggregated rows."""
    counts = staged.groupBy("risk_level").agg(F.count(F.lit(1)).alias("transactions"))
    total = F.sum("transactions").over(Window.partitionBy(F.lit(1)))
    return counts.select("risk_level", "transactions", percentage_2dp(F.col("transactions"), total).alias("share_percentage"))


def weekday_volume(staged: DataFrame) -> DataFrame:
    """Row count per weekday, Monday = 1; rows without a date are left out."""
    counts = (
        staged.where(F.col("transaction_date").isNotNull())
        .groupBy(iso_weekday(F.col("transaction_date")).alias("weekday_number"))
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    return counts.select("weekday_number", weekday_name(F.col("weekday_number")).alias("weekday_name"), "transactions")


def high_value(staged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Staged rows strictly above the high-value threshold, very high marked."""
    usd = F.col("amount_usd")
    return staged.where(usd > F.lit(policy.high_value_usd)).select(
        "transaction_id",
        "entity_id",
        "entity_type",
        "transaction_date",
        "transaction_type",
        "currency",
        "amount",
        "amount_usd",
        "risk_score",
        "risk_level",
        "requires_review",
        (usd > F.lit(policy.very_high_value_usd)).alias("very_high_value"),
    )


def unconverted_currencies(staged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Currencies without a conversion rate (null included), which pass to USD
    one to one: rows and amount per staged currency value."""
    rated = F.col("currency").isin(*policy.rated_currencies)
    return (
        staged.where(~F.coalesce(rated, F.lit(False)))
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
    )


def entity_type_conflicts(staged: DataFrame) -> DataFrame:
    """Entities seen under more than one non-null type. ``collect_set`` is
    combined map-side, so a busy entity ships at most its few distinct types."""
    agg = staged.groupBy("entity_id").agg(
        F.sort_array(F.collect_set("entity_type")).alias("entity_types"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.where(F.size("entity_types") > 1)


def late_arrivals(source: DataFrame) -> DataFrame:
    """Rows recorded one or more days after they happened, by transaction day
    and lag in days, with the number of distinct batches they came in."""
    day = F.to_date("transaction_date")
    lag = F.datediff(F.to_date("created_at"), day)
    return (
        source.where(F.col("transaction_date").isNotNull() & F.col("created_at").isNotNull())
        .select(day.alias("transaction_day"), lag.cast("int").alias("lag_days"), "batch_id")
        .where(F.col("lag_days") >= 1)
        .groupBy("transaction_day", "lag_days")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("batch_id").alias("batches"))
    )
