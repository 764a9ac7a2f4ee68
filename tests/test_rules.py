"""Row and entity rules on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from txnrisk.context import RunContext, utc
from txnrisk.operators import enrich, entities, marts
from txnrisk.operators.staging import clean, stage
from txnrisk.schema import SOURCE_SCHEMA

CTX = RunContext(dt.date(2024, 2, 15), utc(2024, 2, 16, 2), utc(2024, 4, 30), "run-1")


_DEFAULT = object()


def txn(i, score=None, flags=None, amount="100.00", currency="USD", entity="ENT1", etype="COMPANY", when=None, tid=_DEFAULT):
    """A source row made up for the test."""
    t = when or dt.datetime(2024, 2, 15, 10, 0)
    return (
        f"T{i:05d}" if tid is _DEFAULT else tid,
        t,
        entity,
        etype,
        "TRANSFER",
        None if amount is None else Decimal(amount),
        currency,
        "COMPLETED",
        score,
        flags,
        {"channel": "web"},
        t,
        t,
        "core",
        "B1",
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMA)


def test_risk_level_vectors(spark):
    scores = [90, 80, 75, 50, 30, 49, 79, None, -5, 120]
    want = ["HIGH", "HIGH", "MEDIUM", "MEDIUM", "LOW", "LOW", "MEDIUM", "LOW", "LOW", "HIGH"]
    df = enrich.with_risk_level(frame(spark, [txn(i, s) for i, s in enumerate(scores)]))
    got = {r["id"]: r["risk_level"] for r in df.collect()}
    assert [got[f"T{i:05d}"] for i in range(len(scores))] == want


def test_review_flag_vectors(spark):
    cases = [
        (75, [], True),
        (50, ["SUSPICIOUS"], True),
        (30, [], False),
        (69, ["OTHER"], False),
        (70, [], True),
        (None, None, False),
        (10, ["suspicious"], False),
        (10, ["Suspicious "], False),
        (None, ["SUSPICIOUS"], True),
        (10, [None], False),
        (10, [None, "SUSPICIOUS"], True),
    ]
    df = enrich.with_review_flag(frame(spark, [txn(i, s, f) for i, (s, f, _) in enumerate(cases)]))
    got = {r["id"]: r["requires_review"] for r in df.collect()}
    assert [got[f"T{i:05d}"] for i in range(len(cases))] == [c[2] for c in cases]


def test_usd_conversion_and_staged_cents(spark):
    rows = [
        txn(0, currency=" brl "),
        txn(1, currency="eur"),
        txn(2, currency="GBP"),
        txn(3, currency=None),
        txn(4, currency="BRL", amount="0.50"),
        txn(5, currency="BRL", amount="-0.50"),
        txn(6, currency="BRL\t"),
        txn(7, currency="BRL", amount=None),
    ]
    raw = enrich.enrich(frame(spark, rows), CTX)
    usd = {r["id"]: r["amount_usd"] for r in raw.collect()}
    assert usd["T00000"] == 19.0 and usd["T00001"] == 108.0 and usd["T00002"] == 100.0 and usd["T00003"] == 100.0
    assert usd["T00006"] == 100.0 and usd["T00007"] is None
    staged = {r["transaction_id"]: r["amount_usd"] for r in clean(raw).collect()}
    assert staged["T00004"] == Decimal("0.10") and staged["T00005"] == Decimal("-0.10")


def test_normalize_codes_trims_spaces_only_and_is_idempotent(spark):
    df = frame(spark, [txn(0, currency="\tbrl ", etype=" person ")])
    once = enrich.normalize_codes(df)
    twice = enrich.normalize_codes(once)
    r = once.first()
    assert r["currency"] == "\tBRL" and r["entity_type"] == "PERSON"
    assert once.collect() == twice.collect()


def test_coerce_text_fields(spark):
    df = spark.createDataFrame(
        [("x", "12.345", "2024-01-01T10:00:00Z"), ("79.9", "1e20", "nope"), ("-3.7", "-0.005", None)],
        "risk_score string, amount string, transaction_date string",
    )
    out = enrich.coerce(df).select("risk_score", "amount", "transaction_date").collect()
    assert out[0]["risk_score"] is None and out[0]["amount"] == Decimal("12.35")
    assert out[0]["transaction_date"] == dt.datetime(2024, 1, 1, 10, 0)
    assert out[1]["risk_score"] == 79 and out[1]["amount"] is None and out[1]["transaction_date"] is None
    assert out[2]["risk_score"] == -3 and out[2]["amount"] == Decimal("-0.01")


def test_stamp_batch_overwrites_batch_id(spark):
    out = enrich.stamp_batch(frame(spark, [txn(0)]), CTX).first()
    assert out["batch_id"] == "batch_2024-02-15_1708048800000"
    assert out["processing_date"] == dt.date(2024, 2, 15)


def test_two_row_sample_profile(spark):
    # The two-row sample: Sunday 29 March 2026, BRL amounts.
    t1, t2 = dt.datetime(2026, 3, 29, 10), dt.datetime(2026, 3, 29, 11)
    rows = [
        txn(1, 25, [], "10000.00", "BRL", "ENT001", "COMPANY", t1, "TXN001"),
        txn(2, 75, ["SUSPICIOUS"], "50000.00", "BRL", "ENT002", "PERSON", t2, "TXN002"),
    ]
    ctx = RunContext(dt.date(2026, 3, 29), utc(2026, 3, 30, 2), utc(2026, 4, 30), "run-1")
    staged = stage(enrich.enrich(frame(spark, rows), ctx), ctx)
    prof = {r["entity_id"]: r for r in entities.entity_profile(staged, ctx).collect()}
    assert prof["ENT001"]["composite_risk_score"] == 0.0 and prof["ENT001"]["entity_risk_classification"] == "LOW"
    assert prof["ENT002"]["composite_risk_score"] == 30.3 and prof["ENT002"]["entity_risk_classification"] == "LOW"
    assert prof["ENT002"]["stddev_risk_score"] is None
    usd = {r["transaction_id"]: r["amount_usd"] for r in staged.collect()}
    assert usd == {"TXN001": Decimal("1900.00"), "TXN002": Decimal("9500.00")}
    fact = marts.fact(staged, entities.entity_profile(staged, ctx), ctx)
    assert {r["transaction_day_of_week"] for r in fact.collect()} == {1}


def test_class_thresholds_use_rounded_share(spark):
    df = spark.createDataFrame([(999,), (1000,), (2999,), (3000,), (5000,)], "_share_hundredths long")
    got = [r[0] for r in df.select(entities.classification()).collect()]
    assert got == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "CRITICAL"]


def test_share_rounds_half_up(spark):
    # 9.996 % rounds to 10.00 and is MEDIUM; 1 of 3 is 33.33; 2 of 3 is 66.67.
    from txnrisk.functions.numeric import percentage_hundredths

    df = spark.createDataFrame([(2499, 25000), (1, 3), (2, 3), (1, 8)], "h long, n long")
    got = [r[0] for r in df.select(percentage_hundredths(F.col("h"), F.col("n"))).collect()]
    assert [int(g) for g in got] == [1000, 3333, 6667, 1250]


def test_composite_is_unclamped(spark):
    rows = [txn(i, 100, []) for i in range(200)]
    staged = stage(enrich.enrich(frame(spark, rows), CTX), CTX)
    r = entities.composite_scores(staged).first()
    assert r["composite_risk_score"] == 110.0


def test_null_scores_and_suspicious_row(spark):
    rows = [txn(0, None, ["SUSPICIOUS"]), txn(1, None, [])]
    staged = stage(enrich.enrich(frame(spark, rows), CTX), CTX)
    p = entities.entity_profile(staged, CTX).first()
    assert p["composite_risk_score"] == 0.0 and p["has_suspicious_activity"] is True
    assert p["avg_risk_score"] is None


def test_null_entity_type_profile_and_fact(spark):
    rows = [txn(0, 90, [], etype=None)]
    staged = stage(enrich.enrich(frame(spark, rows), CTX), CTX)
    profile = entities.entity_profile(staged, CTX)
    p = profile.first()
    assert p["entity_risk_classification"] == "LOW" and p["composite_risk_score"] == 0.0 and p["is_critical_risk"] is True
    f = marts.fact(staged, profile, CTX).first()
    assert f["entity_total_transactions"] is None and f["is_critical_risk"] is None


def test_inactivity_boundary(spark):
    as_of = utc(2024, 4, 30)
    rows = [
        txn(0, 10, [], entity="A", when=dt.datetime(2024, 1, 31)),  # exactly 90 days
        txn(1, 10, [], entity="B", when=dt.datetime(2024, 1, 29, 23, 59)),  # 91 whole days
    ]
    ctx = RunContext(dt.date(2024, 2, 15), utc(2024, 2, 16, 2), as_of)
    staged = stage(enrich.enrich(frame(spark, rows), ctx), ctx)
    days = {r["entity_id"]: r["days_since_last_transaction"] for r in entities.entity_recency(staged, ctx).collect()}
    flags = {r["entity_id"]: r["is_inactive_entity"] for r in entities.entity_alerts(staged, ctx).collect()}
    assert days == {"A": 90, "B": 91} and flags == {"A": False, "B": True}


def test_high_value_threshold(spark):
    rows = [txn(0, amount="100000.00"), txn(1, amount="100000.01"), txn(2, amount=None)]
    staged = stage(enrich.enrich(frame(spark, rows), CTX), CTX)
    assert [r["transaction_id"] for r in marts.high_value(staged).collect()] == ["T00001"]
    r = marts.type_risk(staged).first()
    assert r["high_value_count"] == 1 and r["high_value_percentage"] == 33.33


def test_moving_average_counts_days_with_data(spark):
    rows = [txn(i, when=dt.datetime(2024, 1, 1, 1)) for i in range(2)]
    rows += [txn(10 + i, when=dt.datetime(2024, 1, 20, 1)) for i in range(4)]
    staged = stage(enrich.enrich(frame(spark, rows), CTX), CTX)
    out = marts.moving_average(marts.daily_activity(staged), "daily_transaction_count", 7, "m").orderBy("transaction_date")
    assert [r["m"] for r in out.collect()] == [2.0, 3.0]


def test_staging_drops_only_unusable_keys(spark):
    rows = [
        txn(0, tid=None),
        txn(1, tid="   "),
        txn(2, tid="\t"),
        txn(3, entity=""),
        txn(4, entity=None),
        txn(5, amount="-1.00"),
        txn(6, score=101),
        txn(7, tid=" T7 "),
    ]
    staged = stage(enrich.enrich(frame(spark, rows), CTX), CTX)
    got = {r["transaction_id"]: (r["has_negative_amount"], r["has_invalid_risk_score"]) for r in staged.collect()}
    assert got == {"\t": (False, False), "T00005": (True, False), "T00006": (False, True), "T7": (False, False)}
