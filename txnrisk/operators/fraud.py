"""What decided fraud cases say about transactions: training data for fraud
models, and how well the manual-review rule would have caught the fraud.

A transaction is fraud if its latest decision so far is a confirmed fraud or a
chargeback; a case that was reopened counts as last decided. Cases of unknown
transactions count nowhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.context import DEFAULT_POLICY, Policy
from txnrisk.functions.numeric import percentage_2dp
from txnrisk.functions.risk import has_flag
from txnrisk.functions.text import normalize_code
from txnrisk.operators.surveillance import latest_transactions, running_totals

FRAUD_OUTCOMES = ["CONFIRMED_FRAUD", "CHARGEBACK"]


def decisions(cases: DataFrame) -> DataFrame:
    """Each decision: the transaction, when, and whether it says fraud."""
    return cases.select("transaction_id", "decided_at", "case_id", F.coalesce(normalize_code("outcome").isin(FRAUD_OUTCOMES), F.lit(False)).alias("is_fraud"))


def final_fraud(cases: DataFrame) -> DataFrame:
    """The ids of transactions that are fraud by all decisions."""
    last = decisions(cases).groupBy("transaction_id").agg(F.max_by("is_fraud", F.struct("decided_at", "case_id")).alias("is_fraud"))
    return last.where("is_fraud")


def training_table(staged: DataFrame, cases: DataFrame, days: int = 30) -> DataFrame:
    """Each transaction with what was known about its entity just before it.

    The number and sum of the entity's transactions in the ``days`` days before,
    the seconds since the last one, how many of its earlier transactions were known to be fraud
    by then, and whether this one proved to be fraud. Nothing dated at the same time or later counts, so a
    model trained on this table learns only from what it would have known.
    """
    rows = latest_transactions(staged).where(F.col("transaction_date").isNotNull()).select("transaction_id", "entity_id", "transaction_date", "amount_usd")
    at = F.col("transaction_date")
    # A change counts for later times only: one microsecond after it happened.
    later = F.expr("INTERVAL '0.000001' SECOND")
    usd = F.coalesce("amount_usd", F.lit(0)).cast("decimal(28,2)")

    def seen(time, sign: int) -> DataFrame:
        return rows.select("entity_id", (time + later).alias("transaction_date"), F.lit(sign).cast("long").alias("transactions"), (usd * sign).cast("decimal(28,2)").alias("usd"), (at if sign > 0 else F.lit(None).cast("timestamp")).alias("previous"))

    # A decision counts by what it changes: a case that is cleared later is taken back.
    history = Window.partitionBy("transaction_id").orderBy("decided_at", "case_id")
    says = F.col("is_fraud").cast("long")
    turns = decisions(cases).withColumn("known_frauds", says - F.coalesce(F.lag(says).over(history), F.lit(0))).where("known_frauds <> 0")
    known = turns.join(rows.select("transaction_id", "entity_id", "transaction_date"), "transaction_id")
    known = known.select("entity_id", (F.greatest("decided_at", "transaction_date") + later).alias("transaction_date"), "known_frauds")
    window_end = F.timestamp_add("DAY", F.lit(days), at)
    changes = seen(at, 1).unionByName(seen(window_end, -1)).unionByName(known, allowMissingColumns=True)
    out = running_totals(rows, changes, "entity_id", "transaction_date", {"transactions": F.sum, "usd": F.sum, "previous": F.max, "known_frauds": F.sum})
    return out.join(final_fraud(cases), "transaction_id", "left").select(
        "transaction_id",
        "entity_id",
        "transaction_date",
        "amount_usd",
        F.coalesce("transactions", F.lit(0)).alias(f"transactions_{days}d"),
        F.coalesce("usd", F.lit(0)).cast("decimal(28,2)").alias(f"amount_usd_{days}d"),
        ((F.unix_micros(at) - F.unix_micros("previous")) / 1_000_000).alias("seconds_since_previous"),
        F.coalesce("known_frauds", F.lit(0)).alias("known_frauds"),
        F.coalesce("is_fraud", F.lit(False)).alias("is_fraud"),
    )


def review_threshold_curve(staged: DataFrame, cases: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For every score threshold, how much fraud the manual-review rule catches, misses and flags in vain.

    Transactions are first counted by the highest threshold that flags them; the
    curve is a running sum over those 102 rows.
    """
    top = policy.max_valid_score
    suspicious = has_flag(F.col("compliance_flags"), policy.suspicious_flag)
    each = staged.groupBy("transaction_id").agg(F.max("risk_score").alias("score"), F.max("amount_usd").alias("usd"), F.max(suspicious).alias("suspicious"))
    each = each.join(final_fraud(cases), "transaction_id", "left")
    highest = F.when(F.col("suspicious"), top).otherwise(F.least(F.greatest(F.coalesce("score", F.lit(-1)), F.lit(-1)), F.lit(top))).cast("int")
    fraud = F.coalesce("is_fraud", F.lit(False))
    counts = each.groupBy(highest.alias("threshold")).agg(
        F.count("*").alias("flagged"), F.count_if(fraud).alias("frauds"), F.sum(F.when(fraud, F.col("usd"))).cast("decimal(28,2)").alias("usd")
    )
    every = staged.sparkSession.range(-1, top + 1).select(F.col("id").cast("int").alias("threshold"))
    counts = every.join(counts, "threshold", "left").fillna(0, ["flagged", "frauds"]).withColumn("usd", F.coalesce("usd", F.lit(0)).cast("decimal(28,2)"))
    from_here = Window.orderBy(F.desc("threshold"))
    below = Window.orderBy("threshold").rowsBetween(Window.unboundedPreceding, -1)
    caught, missed = F.sum("frauds").over(from_here), F.coalesce(F.sum("frauds").over(below), F.lit(0))
    curve = counts.select(
        "threshold", F.sum("flagged").over(from_here).alias("flagged"), caught.alias("fraud_flagged"), missed.alias("fraud_missed"),
        F.coalesce(F.sum("usd").over(below), F.lit(0)).cast("decimal(28,2)").alias("fraud_usd_missed"),
    )

    def share(whole: Column) -> Column:
        return F.when(whole > 0, percentage_2dp(F.col("fraud_flagged"), whole))

    return curve.where("threshold >= 0").select(
        "*", share(F.col("flagged")).alias("precision_percentage"), share(F.col("fraud_flagged") + F.col("fraud_missed")).alias("recall_percentage")
    )
