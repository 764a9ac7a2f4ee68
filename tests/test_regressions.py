"""Input that arrives late, in parts, or in odd but valid forms is not lost."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from txnrisk.operators.enrich import MissingColumnsError, coerce
from txnrisk.plans import jobs
from txnrisk.session import workspace
from txnrisk.sources.layers import day_path, write_day
from txnrisk.streaming import jobs as streams


def test_streams_read_files_and_folders_in_any_order(spark, small):
    messages = spark.read.parquet(os.path.join(small, "txn_messages.parquet"))
    folder = workspace(spark, "test-parts")
    # The newest messages come first.
    messages.orderBy(F.desc("timestamp")).coalesce(1).write.option("maxRecordsPerFile", 80).parquet(f"{folder}/txn_messages.parquet")
    counted = [streams.stream_quality_monitor(spark, d).agg(F.sum("messages")).first()[0] for d in (small, folder)]
    assert counted == [messages.count()] * 2
    staged = [streams.stream_ingest(spark, d).select("transaction_id").collect() for d in (small, folder)]
    assert sorted(staged[0]) == sorted(staged[1]) and staged[0]


def test_a_failed_write_keeps_the_stored_day(spark):
    root, day = workspace(spark, "test-day"), dt.date(2024, 2, 15)
    write_day(spark.range(100), root, day, sub_partition=None)
    with pytest.raises(Exception, match="stopped on purpose"):
        write_day(spark.range(10).select(F.when(F.col("id") > 5, F.raise_error(F.lit("stopped on purpose"))).otherwise(F.col("id")).alias("id")), root, day, sub_partition=None)
    assert spark.read.parquet(day_path(root, day)).count() == 100
    write_day(spark.range(7), root, day, sub_partition=None)
    assert spark.read.parquet(root).count() == 7


def test_text_numbers_are_rounded_once(spark):
    rows = [("0.00499999999999", "79.99999999999"), ("-1.005", "-0.9999999999999"), ("1.5e1", "12")]
    out = coerce(spark.createDataFrame(rows, "amount string, risk_score string")).select(F.col("amount").cast("string"), "risk_score").collect()
    assert [tuple(r) for r in out] == [("0.00", 79), ("-1.01", 0), ("15.00", 12)]


def test_loads_check_required_columns(spark, small):
    source = spark.read.parquet(os.path.join(small, "txn_source.parquet"))
    folder = workspace(spark, "test-columns")
    source.drop("metadata").write.parquet(f"{folder}/a/txn_source.parquet")
    source.withColumnRenamed("status", "STATUS").write.parquet(f"{folder}/b/txn_source.parquet")
    assert jobs.ingest_job(spark, f"{folder}/a").count() == jobs.ingest_job(spark, small).count()
    with pytest.raises(MissingColumnsError):
        jobs.ingest_job(spark, f"{folder}/b")
