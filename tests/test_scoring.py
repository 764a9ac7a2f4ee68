"""The learned risk model: held-out accuracy on rows with a known signal,
every row scored once, and a split that keeps copies together."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.operators import scoring
from txnrisk.plans import jobs

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("transaction_date", T.TimestampType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("entity_type", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount_usd", T.DecimalType(24, 4)),
        T.StructField("status", T.StringType()),
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("compliance_flags", T.ArrayType(T.StringType())),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
        T.StructField("created_at", T.TimestampType()),
    ]
)


def made_up_rows(n: int = 3000, seed: int = 7) -> list[tuple]:
    """Made-up transactions for the test: the SUSPICIOUS flag follows the
    score (likely from 70 up, rare below) and refunds, plus odd rows."""
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        score = rnd.randint(0, 100)
        amount = Decimal(rnd.randint(-500, 50_000)) / 4
        p = 0.8 if score >= 70 else 0.03
        if amount < 0:
            p = min(1.0, p + 0.3)
        flags = ["SUSPICIOUS"] if rnd.random() < p else rnd.choice([[], None, ["PEP"], ["HIGH_VALUE"]])
        when = start + dt.timedelta(minutes=37 * i)
        rows.append(
            (
                f"TX{i:016X}",
                when,
                f"ENT{i % 97:012d}",
                rnd.choice(["PERSON", "COMPANY", None]),
                rnd.choice(["PIX", "PAYMENT", "TRANSFER"]),
                rnd.choice(["BRL", "USD", None]),
                amount,
                rnd.choice(["COMPLETED", "PENDING", None]),
                score,
                flags,
                rnd.choice([{"channel": "app"}, {"channel": " WEB "}, {}, None]),
                when + dt.timedelta(days=rnd.choice([0, 0, 0, 3])),
            )
        )
    odd = [
        # Null score, lower-case spaced flag with a null element, blank id, null map.
        ("   ", None, None, None, None, None, None, None, None, [" suspicious ", None], None, None),
        ("TX00000000000000AA", start, " ENT000000000001 ", "PERSON", "PIX", "GBP", Decimal("-3.5"), "FAILED", 140, None, {"channel": None}, None),
        ("TX00000000000000BB", start, "ENT000000000001", "COMPANY", "PIX", "BRL", None, None, -5, [], {}, start),
    ]
    # Exact copies: every copy must land on the same side of the split.
    return rows + odd + odd + rows[:50]


@pytest.fixture(scope="module")
def made_up(spark):
    return spark.createDataFrame(made_up_rows(), ENRICHED_SCHEMA)


@pytest.fixture(scope="module")
def scored(made_up):
    # Trained once here; each use only applies the model again.
    return scoring.score_transactions(made_up)


def test_every_row_scored_once(made_up, scored):
    assert scored.columns == scoring.SCORED_COLUMNS
    assert scored.count() == made_up.count()
    bad = scored.where(
        F.col("suspicious_probability").isNull()
        | (F.col("suspicious_probability") < 0)
        | (F.col("suspicious_probability") > 1)
        | ~F.col("model_risk_score").between(0, 100)
        | F.col("held_out").isNull()
        | F.col("is_suspicious").isNull()
    )
    assert bad.count() == 0


def test_label_reads_flag_after_trimming_and_upper_casing(scored):
    row = scored.where(F.col("transaction_id") == "   ").select("is_suspicious").distinct().collect()
    assert [r.is_suspicious for r in row] == [True]


def test_copies_share_a_side_of_the_split(scored):
    sides = scored.groupBy("transaction_id", "transaction_date", "entity_id").agg(
        F.countDistinct("held_out").alias("sides")
    )
    assert sides.where(F.col("sides") > 1).count() == 0
    share = scored.where("held_out").count() / scored.count()
    assert 0.12 < share < 0.28


def test_held_out_accuracy_on_known_signal(scored):
    assert scoring.held_out_auc(scored) > 0.85


def test_split_is_the_same_on_every_run(made_up):
    first = scoring.model_features(made_up).select("transaction_id", "held_out")
    second = scoring.model_features(made_up).select("transaction_id", "held_out")
    assert first.exceptAll(second).count() == 0


def test_model_features_take_nothing_else_from_the_flag_list(made_up):
    without_flags = made_up.withColumn("compliance_flags", F.lit(None).cast("array<string>"))
    cols = [f"f_{c}" for c in scoring.CATEGORICAL] + scoring.NUMERIC
    a = scoring.model_features(made_up).select(*cols)
    b = scoring.model_features(without_flags).select(*cols)
    assert a.exceptAll(b).count() == 0


def test_table_job_scores_the_whole_table(spark, medium):
    scored = jobs.risk_model_scoring(spark, medium)
    assert scored.count() == jobs.transactions(spark, medium).count()
    # The flag follows the upstream score only weakly in the tables; the
    # held-out rows must still rank above chance.
    assert scoring.held_out_auc(scored) > 0.5


def test_narrower_training_slice_still_scores_every_row(made_up):
    settings = scoring.ModelSettings(split_buckets=10, held_out_buckets=2, training_buckets=4)
    scored = scoring.score_transactions(made_up, settings)
    assert scored.count() == made_up.count()
    assert scored.where(F.col("suspicious_probability").isNull()).count() == 0
    assert scoring.held_out_auc(scored) > 0.8


def test_stored_model_scores_exactly_as_trained(spark, made_up, tmp_path):
    features = scoring.model_features(made_up)
    model = scoring.train(features)
    path = str(tmp_path / "risk-model")
    scoring.save_model(model, path)
    again = scoring.score(scoring.load_model(path), features)
    first = scoring.score(model, features)
    assert first.exceptAll(again).count() == 0
    assert again.exceptAll(first).count() == 0
