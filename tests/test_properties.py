"""Properties checked on many generated rows at once: exact rounding against
Python's decimal arithmetic, the rules against a plain restatement, and
merge and multiset difference against brute-force models."""

from __future__ import annotations

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from txnrisk.context import DEFAULT_POLICY
from txnrisk.functions.numeric import div_half_up, percentage_hundredths
from txnrisk.functions.risk import review_flag, risk_level
from txnrisk.operators.diff import table_diff
from txnrisk.operators.entities import composite_score
from txnrisk.sources.layers import upsert


def _half_up(n: int, d: int) -> int:
    return int((Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def test_div_half_up_matches_decimal_rounding(spark):
    rng = random.Random(7)
    rows = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(3000)]
    rows += [(2 * k + 1, 2) for k in range(-50, 50)] + [(0, 5), (-5, 10), (5, 10), (15, 10), (-15, 10)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select("n", "d", div_half_up(F.col("n"), F.col("d")).alias("q")).collect()
    for r in got:
        assert int(r["q"]) == _half_up(r["n"], r["d"]), (r["n"], r["d"], r["q"])


def test_percentage_matches_decimal_rounding(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(2000):
        total = rng.randint(1, 10**7)
        rows.append((rng.randint(0, total), total))
    df = spark.createDataFrame(rows, "part long, whole long")
    got = df.select("part", "whole", percentage_hundredths(F.col("part"), F.col("whole")).alias("p")).collect()
    for r in got:
        assert int(r["p"]) == _half_up(10000 * r["part"], r["whole"])


def test_composite_matches_decimal_formula(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(2000):
        n = rng.randint(1, 5000)
        s = sum(rng.randint(-5, 120) for _ in range(min(n, 20))) * (n // min(n, 20))
        share = rng.randint(0, 10000)
        rows.append((s, n, share, rng.randint(0, n), rng.randint(0, n)))
    df = spark.createDataFrame(rows, "_score_sum long, _score_count long, _share_hundredths long, requires_review_count long, suspicious_count long")
    got = df.select("*", composite_score().alias("c")).collect()
    for r in got:
        exact = (
            Decimal("0.4") * Decimal(r["_score_sum"]) / Decimal(r["_score_count"])
            + Decimal("0.3") * Decimal(r["_share_hundredths"]) / 100
            + Decimal("0.2") * r["requires_review_count"]
            + Decimal("0.1") * r["suspicious_count"]
        )
        want = float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert r["c"] == want, (tuple(r), exact)


def test_rules_match_restatement(spark):
    rng = random.Random(5)
    flags_pool = [None, [], ["SUSPICIOUS"], ["suspicious"], [None], ["OTHER", "SUSPICIOUS"], ["SUSPICIOUS "], [None, "PEP"]]
    rows = [(rng.choice([None, *range(-10, 130)]), rng.choice(flags_pool)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "risk_score int, compliance_flags array<string>")
    got = df.select(
        "risk_score",
        "compliance_flags",
        risk_level(F.col("risk_score"), DEFAULT_POLICY).alias("level"),
        review_flag(F.col("risk_score"), F.col("compliance_flags"), DEFAULT_POLICY).alias("review"),
    ).collect()
    for r in got:
        score, flags = r["risk_score"], r["compliance_flags"]
        level = "HIGH" if score is not None and score >= 80 else "MEDIUM" if score is not None and score >= 50 else "LOW"
        review = (score is not None and score >= 70) or (flags is not None and "SUSPICIOUS" in flags)
        assert (r["level"], r["review"]) == (level, review)


def test_upsert_and_diff_match_brute_force(spark):
    rng = random.Random(13)
    keys = [None, "a", "b", "c", "d", "e", "f"]

    def row():
        meta = rng.choice([None, {}, {"k": "1"}, {"k": "1", "j": "2"}])
        return (rng.choice(keys), rng.randint(0, 3), meta)

    target = [row() for _ in range(60)]
    # The source: at most one distinct row per non-null key, some delivered twice.
    chosen = {}
    for k in keys[1:]:
        if rng.random() < 0.6:
            chosen[k] = (k, rng.randint(10, 13), rng.choice([None, {"s": "x"}]))
    source = list(chosen.values()) + [v for v in chosen.values() if rng.random() < 0.3]
    schema = "id string, v int, m map<string,string>"

    def norm(r):
        return (r[0], r[1], tuple(sorted(r[2].items())) if r[2] is not None else None)

    # Brute force: replace matched target rows, keep others, insert unmatched keys once.
    want = Counter()
    target_keys = {r[0] for r in target if r[0] is not None}
    for r in target:
        want[norm(chosen[r[0]] if r[0] in chosen else r)] += 1
    for k, r in chosen.items():
        if k not in target_keys:
            want[norm(r)] += 1
    merged = upsert(spark.createDataFrame(target, schema), spark.createDataFrame(source, schema), ["id"])
    got = Counter(norm((r["id"], r["v"], r["m"])) for r in merged.collect())
    assert got == want

    # Brute force multiset difference.
    left, right = Counter(norm(r) for r in target), Counter(norm(r) for r in source)
    expected = {(k, "left", n) for k, n in (left - right).items()} | {(k, "right", n) for k, n in (right - left).items()}
    diff = table_diff(spark.createDataFrame(target, schema), spark.createDataFrame(source, schema))
    got_diff = {(norm((r["id"], r["v"], r["m"])), r["side"], r["copies"]) for r in diff.collect()}
    assert got_diff == expected
