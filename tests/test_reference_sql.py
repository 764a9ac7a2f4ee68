"""Every job that has reference SQL returns the same multiset of rows as the
SQL run by DuckDB over the same tables, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import diff_summary, duckdb_rows, spark_rows
from txnrisk.plans import jobs
from txnrisk.plans.reference_sql import reference_queries
from txnrisk.streaming import jobs as stream_jobs

# Job functions by the name their reference SQL is registered under.
JOB_FOR = {
    "ingest_job": jobs.ingest_job,
    "ingest_topic": jobs.ingest_topic_job,
    "reload_day": jobs.reload_day_job,
    "stream_quality_monitor": stream_jobs.stream_quality_monitor,
}

CASES = sorted(reference_queries().items())


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, table_set, name, sql):
    tables_dir = os.path.join(data_dir, table_set)
    job = JOB_FOR.get(name) or getattr(jobs, name)
    df = job(spark, tables_dir)
    got = spark_rows(df)
    want = duckdb_rows(tables_dir, sql, df.columns)
    assert got == want, diff_summary(got, want)
