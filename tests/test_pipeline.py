"""End-to-end jobs: ingestion audit, reload, backfill resume, gated day."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnrisk.operators.diff import table_diff
from txnrisk.operators.quality import Rule
from txnrisk.operators.runs import read_audit
from txnrisk.plans import daily, jobs
from txnrisk.plans.ingest import UnknownSourceError, ingest, read_source, reload_day
from txnrisk.plans.settings import DEFAULTS
from txnrisk.session import workspace
from txnrisk.sources.layers import read_layer


def test_ingest_audits_success_and_failure(spark, small):
    root = daily.Layout.under(workspace(spark, "test-ingest"))
    ctx = DEFAULTS.context()
    result = ingest(spark, "JDBC", lambda: jobs.day_transactions(spark, small, ctx.processing_date), root.raw, root.audit, ctx)
    first_rows = spark.createDataFrame(result.raw.collect(), result.raw.schema)
    with pytest.raises(UnknownSourceError):
        ingest(spark, "ftp", lambda: jobs.day_transactions(spark, small, ctx.processing_date), root.raw, root.audit, ctx)
    with pytest.raises(ValueError):
        ingest(spark, "jdbc", lambda: jobs.day_transactions(spark, small, ctx.processing_date).drop("entity_id"), root.raw, root.audit, ctx)
    audit = sorted((r["status"], r["record_count"], r["source_type"]) for r in read_audit(spark, root.audit).collect())
    assert audit == [("completed", result.record_count, "jdbc"), ("failed", None, "ftp"), ("failed", None, "jdbc")]
    # Loading the day again with the same clock gives the same rows.
    again = ingest(spark, "jdbc", lambda: jobs.day_transactions(spark, small, ctx.processing_date), root.raw, root.audit, ctx)
    assert table_diff(first_rows, again.raw).count() == 0
    assert read_layer(spark, root.raw, ctx.processing_date).count() == result.record_count


def test_reload_is_idempotent(spark, small):
    first = jobs.reload_day_job(spark, small)
    rows = first.collect()
    root = daily.Layout.under(workspace(spark, "test-reload"))
    ctx = DEFAULTS.context()
    ingest(spark, "JDBC", lambda: jobs.day_transactions(spark, small, ctx.processing_date), root.raw, root.audit, ctx)
    reload = jobs.on_day(jobs.read_table(spark, small, "txn_reload").select(*jobs.SOURCE_COLUMNS), ctx.processing_date)
    once = reload_day(spark, "JDBC", lambda: reload, root.raw, root.audit, DEFAULTS.reload_context()).raw
    snapshot = once.collect()
    twice = reload_day(spark, "JDBC", lambda: reload, root.raw, root.audit, DEFAULTS.reload_context()).raw
    assert len(snapshot) == len(rows)
    assert table_diff(spark.createDataFrame(snapshot, once.schema), twice).count() == 0


def test_backfill_resumes_and_matches_single_days(spark, small):
    s = dataclasses.replace(DEFAULTS, span_start=dt.date(2024, 2, 14), span_end=dt.date(2024, 2, 16))
    root = daily.Layout.under(workspace(spark, "test-backfill"))

    def read(day):
        return jobs.day_transactions(spark, small, day)

    partial = daily.backfill(spark, "JDBC", read, root, s.span_start, s.span_end, s.context(), stop_after=1)
    assert {r["processing_date"] for r in partial.select("processing_date").distinct().collect()} == {dt.date(2024, 2, 14)}
    resumed = daily.backfill(spark, "JDBC", read, root, s.span_start, s.span_end, s.context())
    fresh_root = daily.Layout.under(workspace(spark, "test-backfill"))
    full = daily.backfill(spark, "JDBC", read, fresh_root, s.span_start, s.span_end, s.context())
    assert table_diff(resumed, full).count() == 0
    # One audit row per day loaded.
    assert read_audit(spark, root.audit).count() == 3
    # Each day equals the profile job run alone for that day.
    day = dt.date(2024, 2, 15)
    alone = jobs.entity_risk_profile(spark, small, s)
    assert table_diff(full.where(F.col("processing_date") == F.lit(day)), alone).count() == 0


def test_gated_run_blocks_after_error(spark, small):
    root = daily.Layout.under(workspace(spark, "test-gate"))
    # Every known score is below 1,000, so the raw rule fails and blocks.
    rules = [
        Rule("X0", "raw", "id", "length", 1, 1000, None, "warn"),
        Rule("X1", "raw", "risk_score", "range", 1000, None, None, "error"),
        Rule("X2", "staging", "transaction_id", "not_null", severity="error"),
    ]
    out = daily.run_day(spark, "JDBC", lambda: jobs.day_transactions(spark, small, DEFAULTS.day), root, rules, DEFAULTS.context())
    got = {r["rule_id"]: (r["passed"], r["blocking"]) for r in out.collect()}
    assert got == {"X0": (True, False), "X1": (False, True)}
    audit = read_audit(spark, root.audit).where("pipeline_stage = 'daily_run'").first()
    assert audit["result"] == "failure"
    assert spark.read.parquet(root.rule_results).count() == 2


def test_gated_run_writes_fact_when_clean(spark, small):
    root = daily.Layout.under(workspace(spark, "test-gate-ok"))
    rules = [Rule("S1", "staging", "transaction_id", "not_null", severity="error"), Rule("F1", "fact", "transaction_hour", "range", 0, 23, None, "error")]
    out = daily.run_day(spark, "JDBC", lambda: jobs.day_transactions(spark, small, DEFAULTS.day), root, rules, DEFAULTS.context())
    assert out.where("blocking").count() == 0
    fact = spark.read.parquet(root.fact)
    assert fact.count() == jobs.staging_transactions(spark, small).count()


def test_lineage_laws(spark, small):
    out = jobs.lineage_trace(spark, small)
    assert out.where("staging_rows <> fact_rows").count() == 0
    raw_rows = jobs.ingest_job(spark, small).count()
    assert out.agg(F.sum("raw_rows")).first()[0] == raw_rows



def test_parallel_backfill_equals_one_pass_daily_profiles(spark, small):
    s = dataclasses.replace(DEFAULTS, span_start=dt.date(2024, 2, 10), span_end=dt.date(2024, 2, 16))
    root = daily.Layout.under(workspace(spark, "test-backfill-parallel"))

    def read(day):
        return jobs.day_transactions(spark, small, day)

    stored = daily.backfill(spark, "JDBC", read, root, s.span_start, s.span_end, s.context(), parallel_days=3)
    one_pass = jobs.daily_profiles(spark, small, s)
    assert table_diff(stored, one_pass.select(*stored.columns)).count() == 0
    assert read_audit(spark, root.audit).count() == 7


def test_source_name_chooses_the_reader(spark, tmp_path):
    folder = tmp_path / "2024-02-15"
    folder.mkdir()
    # Made-up landing files, one of them cut off on purpose.
    (folder / "a.json").write_text('[{"id": "T1", "amount": 5.25}, {"id": "T2"}]')
    (folder / "b.json").write_text('[{"id": "T3"')
    rows = read_source(spark, " JSON", dt.date(2024, 2, 15), root=str(tmp_path)).collect()
    assert sorted(r.id for r in rows if r.corrupt_record is None) == ["T1", "T2"] and len(rows) == 3
    with pytest.raises(UnknownSourceError):
        read_source(spark, "ftp", dt.date(2024, 2, 15), root=str(tmp_path))
