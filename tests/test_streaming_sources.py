"""Streaming restart and redelivery rules; JSON, topic and JDBC sources."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
from pyspark.sql import functions as F

from tests.compare import spark_rows
from txnrisk.operators.diff import table_diff
from txnrisk.session import workspace
from txnrisk.streaming import jobs as stream_jobs
from txnrisk.streaming.monitor import read_windows
from txnrisk.streaming.risk import read_entity_risk

_KEEP = ["transaction_id", "entity_id", "transaction_date", "amount", "amount_usd", "risk_score", "status", "processing_date"]


def _local(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri


def _split_messages(tables_dir: str, folder: str, parts: int) -> list[str]:
    """Write the messages as ``parts`` files in publish-time order."""
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    src = os.path.join(tables_dir, "txn_messages.parquet")
    n = con.execute(f"SELECT count(*) FROM '{src}'").fetchall()[0][0]
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"txn_messages-{i}.parquet")
        con.execute(
            f"""COPY (SELECT * FROM '{src}' ORDER BY "timestamp", "partition", "offset"
                      LIMIT {n // parts + 1} OFFSET {i * (n // parts + 1)}) TO '{path}' (FORMAT parquet)"""
        )
        paths.append(path)
    return paths


def test_streamed_risk_equals_the_staged_rows_with_restarts(spark, small):
    base = _local(workspace(spark, "test-risk"))
    paths = _split_messages(small, f"{base}/all", 3)
    os.makedirs(f"{base}/growing")
    for i, p in enumerate(paths):
        os.link(p, f"{base}/growing/txn_messages-{i}.parquet")
        stream_jobs.run_entity_risk(spark, stream_jobs.message_stream(spark, f"{base}/growing"), f"{base}/risk")
    got = read_entity_risk(spark, f"{base}/risk/sums")
    staged = stream_jobs.stream_ingest(spark, small)
    high, n = F.count_if(F.col("risk_level") == "HIGH"), F.count("*")
    share = F.round(F.lit(100).cast("decimal(20,0)") * high / n, 2).cast("double")
    want = staged.groupBy("processing_date", "entity_id", "entity_type").agg(
        n.alias("total_transactions"), F.sum("amount_usd").cast("decimal(28,2)").alias("total_amount_usd"), F.avg("risk_score").alias("avg_risk_score"),
        high.alias("high_risk_count"), share.alias("high_risk_percentage"), F.count_if("requires_review").alias("requires_review_count"),
        F.count_if(F.array_contains("compliance_flags", "SUSPICIOUS")).alias("suspicious_count"), (share >= 50).alias("is_critical_risk"),
    )
    assert got.columns == want.columns and spark_rows(got) == spark_rows(want)


def test_monitor_counts_every_message(spark, small):
    out = stream_jobs.stream_quality_monitor(spark, small)
    total = spark.read.parquet(os.path.join(small, "txn_messages.parquet")).count()
    assert out.agg(F.sum("messages")).first()[0] == total
    assert out.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0
    assert out.groupBy("window_start").count().where("count > 1").count() == 0


def test_monitor_restart_neither_loses_nor_repeats_counts(spark, small):
    base = _local(workspace(spark, "test-monitor"))
    paths = _split_messages(small, f"{base}/all", 3)
    stream_jobs.run_monitor(spark, stream_jobs.message_stream(spark, f"{base}/all"), f"{base}/single")
    single = read_windows(spark, f"{base}/single/windows")
    os.makedirs(f"{base}/growing", exist_ok=True)
    for i, p in enumerate(paths):
        os.link(p, f"{base}/growing/txn_messages-{i}.parquet")
        stream_jobs.run_monitor(spark, stream_jobs.message_stream(spark, f"{base}/growing"), f"{base}/restart")
    restarted = read_windows(spark, f"{base}/restart/windows")
    assert table_diff(single, restarted).count() == 0
    total = spark.read.parquet(os.path.join(small, "txn_messages.parquet")).count()
    assert restarted.agg(F.sum("messages")).first()[0] == total


def test_monitor_final_windows_are_written_once(spark, small):
    base = _local(workspace(spark, "test-monitor-final"))
    paths = _split_messages(small, f"{base}/all", 3)
    os.makedirs(f"{base}/growing", exist_ok=True)
    for i, p in enumerate(paths):
        os.link(p, f"{base}/growing/txn_messages-{i}.parquet")
        stream_jobs.run_monitor(spark, stream_jobs.message_stream(spark, f"{base}/growing"), f"{base}/m", final_only=True, delay="1 hour")
    final = spark.read.parquet(f"{base}/m/final")
    everything = stream_jobs.stream_quality_monitor(spark, small)
    # Each final window appears once, with its complete counts.
    assert final.groupBy("window_start").count().where("count > 1").count() == 0
    assert table_diff(final, everything.join(final.select("window_start"), "window_start", "left_semi")).count() == 0
    # Windows ending after the watermark (the last publish time minus the delay) are not final yet.
    last = spark.read.parquet(os.path.join(small, "txn_messages.parquet")).agg(F.max("timestamp")).first()[0]
    assert final.where(F.col("window_end") > F.lit(last) - F.expr("INTERVAL 1 HOUR")).count() == 0
    assert final.count() < everything.count()
