"""Row-level risk rules: risk level, review flag and flag matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.context import Policy


def has_flag(flags: Column, flag: str) -> Column:
    """True when the list holds an element exactly equal to ``flag``.

    Case and spaces matter. A null list, or a list whose only nulls stand
    where a match could be, gives false; never null.
    """
    return F.coalesce(F.array_contains(flags, F.lit(flag)), F.lit(False))


def risk_level(score: Column, policy: Policy) -> Column:
    """HIGH at or above the high threshold, MEDIUM at or above the medium one,
    LOW otherwise, including a null score. Never null."""
    return (
        F.when(score >= F.lit(policy.high_risk_score), F.lit("HIGH"))
        .when(score >= F.lit(policy.medium_risk_score), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def review_flag(score: Column, flags: Column, policy: Policy) -> Column:
    """True when the score reaches the review threshold or the flags hold
    the suspicious flag exactly. Never null."""
    by_score = F.coalesce(score >= F.lit(policy.review_score), F.lit(False))
    return by_score | has_flag(flags, policy.suspicious_flag)


def invalid_score(score: Column, policy: Policy) -> Column:
    """True when the score lies outside the valid range; a null score is not flagged."""
    return F.coalesce(
        (score < F.lit(policy.min_valid_score)) | (score > F.lit(policy.max_valid_score)),
        F.lit(False),
    )


def negative_amount(amount: Column) -> Column:
    """True when the amount is below zero; a null amount is not flagged."""
    return F.coalesce(amount < F.lit(0), F.lit(False))
