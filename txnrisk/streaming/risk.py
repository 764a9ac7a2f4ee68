"""Entity risk figures of the running day, kept up to date from the topic.

Each micro-batch of staged transactions is reduced to one row of sums per day
and entity, stored under the batch's number. Sums can be added up in any order,
so the figures at any moment are the sums over all stored batches; a batch that
is repeated after a restart replaces its own sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.context import DEFAULT_POLICY, Policy
from txnrisk.functions.numeric import percentage_2dp
from txnrisk.functions.risk import has_flag
from txnrisk.schema import ENTITY_KEYS

DAY_KEYS = ["processing_date", *ENTITY_KEYS]
COUNTS = ["total_transactions", "high_risk_count", "requires_review_count", "suspicious_count"]


def entity_sums(staged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The sums of one batch per day and entity (a null entity type is a group)."""
    return staged.groupBy(*DAY_KEYS).agg(
        F.count("*").alias("total_transactions"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_risk_count"),
        F.count_if("requires_review").alias("requires_review_count"),
        F.count_if(has_flag(F.col("compliance_flags"), policy.suspicious_flag)).alias("suspicious_count"),
        F.sum("amount_usd").cast("decimal(28,2)").alias("total_amount_usd"),
        F.sum("risk_score").alias("score_sum"),
        F.count("risk_score").alias("scores"),
    )


def read_entity_risk(spark: SparkSession, path: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The current figures of every day and entity."""
    total = spark.read.parquet(path).groupBy(*DAY_KEYS).agg(
        *[F.sum(c).alias(c) for c in [*COUNTS, "score_sum", "scores"]], F.sum("total_amount_usd").cast("decimal(28,2)").alias("total_amount_usd")
    )
    share = percentage_2dp(F.col("high_risk_count"), F.col("total_transactions"))
    return total.select(
        *DAY_KEYS,
        "total_transactions",
        "total_amount_usd",
        (F.col("score_sum") / F.nullif("scores", F.lit(0))).alias("avg_risk_score"),
        "high_risk_count",
        share.alias("high_risk_percentage"),
        "requires_review_count",
        "suspicious_count",
        (share >= policy.critical_share).alias("is_critical_risk"),
    )
