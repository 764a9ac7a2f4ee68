"""Physical plans: pushed filters, pruned columns, shuffles and joins."""

from __future__ import annotations

import re

from txnrisk.operators import entities, enrich, reports
from txnrisk.operators.staging import stage
from txnrisk.plans import jobs
from txnrisk.plans.settings import DEFAULTS


def _plan(df) -> str:
    """The executed plan as text, with scan details (filters, read schema) in full."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def _read_schema(plan: str) -> str:
    """The scan's whole read schema (nested types included)."""
    return re.search(r"ReadSchema: (struct<.*)", plan).group(1)


def test_day_scan_pushes_the_range_and_prunes_columns(spark, medium):
    df = enrich.enrich(jobs.day_transactions(spark, medium, DEFAULTS.day), DEFAULTS.context())
    plan = _plan(df)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(transaction_date" in pushed and "LessThan(transaction_date" in pushed
    read = _read_schema(plan)
    assert "transaction_date:" in read and "batch_id" not in read
    assert "Exchange" not in plan


def test_profile_is_one_shuffle_and_no_join(spark, medium):
    ctx = DEFAULTS.context()
    profile = entities.entity_profile(stage(enrich.enrich(jobs.transactions(spark, medium), ctx), ctx), ctx)
    plan = _plan(profile)
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
    read = _read_schema(plan)
    assert "risk_score:" in read and "compliance_flags:" in read
    for unused in ("metadata", "created_at", "updated_at", "source_system", "status", "batch_id"):
        assert f"{unused}:" not in read


def test_batch_jobs_run_no_python(spark, medium):
    for job in (jobs.entity_profile_range, jobs.daily_summary, jobs.rule_suite, jobs.table_diff, jobs.scd2_snapshot, jobs.topic_decode):
        plan = _plan(job(spark, medium))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_outlier_statistics_are_broadcast(spark, medium):
    plan = _plan(reports.outliers(jobs.staged_rows(spark, medium)))
    assert "BroadcastHashJoin" in plan


def test_history_reads_each_table_once_and_joins_once(spark, medium):
    plan = _plan(jobs.scd2_snapshot(spark, medium)).split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 2
    assert len(re.findall(r"(?:SortMerge|ShuffledHash|BroadcastHash)Join", plan)) == 1


def test_merge_reads_the_target_once(spark, medium):
    plan = _plan(jobs.upsert_by_key(spark, medium)).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet.*txn_source", plan)) == 1
