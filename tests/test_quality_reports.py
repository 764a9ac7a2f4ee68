"""Quality rules and gate; reports, including the approximate ones' bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from txnrisk.operators import quality, reports
from txnrisk.plans import jobs


def test_rule_kinds_and_null_handling(spark):
    df = spark.createDataFrame(
        [(None, -1.0, "x", "abc"), ("a", 5.0, "A", ""), ("b", None, None, None), ("c", 101.0, "B", "abcdef")],
        "k string, v double, s string, t string",
    )
    rules = [
        quality.Rule("N", "raw", "k", "not_null", severity="error"),
        quality.Rule("R", "raw", "v", "range", 0, 100, None, "warn"),
        quality.Rule("O", "raw", "v", "range", None, 100, None, "warn"),
        quality.Rule("S", "raw", "s", "in_set", None, None, ("A", "B"), "warn"),
        quality.Rule("L", "raw", "t", "length", 1, 5, None, "warn"),
    ]
    got = {r["rule_id"]: (r["rows_checked"], r["rows_failed"], r["passed"]) for r in quality.evaluate(df, rules).collect()}
    assert got == {"N": (4, 1, False), "R": (4, 2, False), "O": (4, 1, False), "S": (4, 1, False), "L": (4, 2, False)}
    fails = quality.failures(df.withColumnRenamed("k", "id").withColumn("entity_id", F.lit("e")).withColumn("transaction_date", F.lit(None)), [quality.Rule("R", "raw", "v", "range", 0, 100, None, "warn")])
    assert sorted(r["failed_value"] for r in fails.collect()) == ["-1.0", "101.0"]


def test_gate_summary_blocks_later_layers(spark):
    results = spark.createDataFrame(
        [
            ("A", "raw", "c", "not_null", "warn", 10, 1, False),
            ("B", "staging", "c", "not_null", "error", 10, 2, False),
            ("C", "profile", "c", "not_null", "error", 10, 0, True),
        ],
        "rule_id string, layer string, column_name string, kind string, severity string, rows_checked bigint, rows_failed bigint, passed boolean",
    )
    got = [tuple(r) for r in quality.summarize(results).collect()]
    assert got == [
        ("raw", 1, 0, 0.0, 0, True),
        ("staging", 1, 0, 0.0, 1, False),
        ("profile", 1, 1, 100.0, 0, False),
        ("fact", 0, 0, None, 0, False),
    ]


def test_duplicate_keys_pad_collisions(spark):
    df = spark.createDataFrame([("A",), ("A ",), (" ",), ("",), (None,), ("B",)], "id string")
    got = sorted((r["key_value"] or "", r["problem"], r["rows"], r["spellings"]) for r in quality.duplicate_keys(df).collect())
    assert got == [("", "BLANK", 2, 2), ("", "NULL", 1, 0), ("A", "REPEATED", 2, 2)]


def test_top_entities_ties(spark):
    df = spark.createDataFrame(
        [("E2", "P", 10, 1, 0.0), ("E1", None, 10, 1, 0.0), ("E1", "C", 10, 1, 0.0), ("E3", "P", None, 1, 0.0), ("E0", "P", 5, 1, 0.0)],
        "entity_id string, entity_type string, total_amount_usd int, total_transactions bigint, composite_risk_score double",
    )
    got = [(r["rank"], r["entity_id"], r["entity_type"]) for r in reports.top_entities(df, 3).collect()]
    assert got == [(1, "E1", "C"), (2, "E1", None), (3, "E2", "P")]


def test_approx_distinct_within_five_percent(spark, medium):
    est = jobs.daily_distinct_entities_approx(spark, medium)
    src = jobs.transactions(spark, medium).where(F.col("transaction_date").isNotNull())
    ent = F.btrim("entity_id", F.lit(" "))
    exact = src.where(ent != "").groupBy(F.to_date("transaction_date").alias("day")).agg(F.count_distinct(ent).alias("n"))
    joined = est.join(exact, "day", "left").collect()
    for r in joined:
        n = r["n"] or 0
        assert abs(r["distinct_entities_estimate"] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, medium):
    out = {r["transaction_type"]: r for r in jobs.amount_quantiles_approx(spark, medium).collect()}
    staged = jobs.staged_rows(spark, medium).where(F.col("amount_usd").isNotNull())
    for t, r in out.items():
        values = sorted(x["amount_usd"] for x in staged.where(F.col("transaction_type").eqNullSafe(F.lit(t))).select("amount_usd").collect())
        n = len(values)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
