"""Run bookkeeping: audit rows, the scheduler's run history, recent runs,
operational indicators and alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.context import RunContext
from txnrisk.functions.numeric import percentage_2dp
from txnrisk.schema import AUDIT_SCHEMA

# Stages of the daily job, in order.
STAGES = ["ingest", "staging", "staging_tests", "risk_profile", "validation", "fact"]


def audit_values(
    ctx: RunContext,
    record_count: int | None,
    succeeded: bool,
    source_type: str,
    destination: str,
    stage: str = "ingestion",
    dataset: str = "compliance_data",
) -> tuple:
    """The audit record of a run; its id is the stage and the clock in epoch
    milliseconds (``ingestion_<ms>`` for an ingestion)."""
    return (
        execution_id(ctx, stage),
        ctx.processing_date.isoformat(),
        stage,
        dataset,
        "completed" if succeeded else "failed",
        record_count,
        ctx.clock.strftime("%Y-%m-%dT%H:%M:%S"),
        source_type,
        destination,
        "success" if succeeded else "failure",
    )


def audit_row(spark: SparkSession, *values, **named) -> DataFrame:
    """The audit record of one run as a table of one row; see ``audit_values``."""
    record = zip(audit_values(*values, **named), AUDIT_SCHEMA.fields, strict=True)
    return spark.range(0, 1, 1, 1).select(*[F.lit(value).cast(f.dataType).alias(f.name) for value, f in record])


def append_audits(spark: SparkSession, rows: list[tuple], path: str) -> None:
    """Append the audit records of several runs in one write."""
    spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").partitionBy("execution_id").parquet(path)


def execution_id(ctx: RunContext, stage: str = "ingestion") -> str:
    """Audit id of a run of ``stage`` at the context's clock."""
    return f"{stage}_{ctx.clock_millis}"


def append_audit(row: DataFrame, path: str, execution_id: str) -> None:
    """Append to the append-only audit table; earlier rows are never touched.

    Each run's rows go to their own ``execution_id=<id>`` folder, so that runs
    appending at the same time never share a commit folder."""
    row.drop("execution_id").coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/execution_id={execution_id}")


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """The audit table, in its column order."""
    return spark.read.option("basePath", path).parquet(path).select(
        *[F.col(f.name).cast(f.dataType) for f in AUDIT_SCHEMA.fields]
    )


def run_history(events: DataFrame) -> DataFrame:
    """One record per stage try ``(dag_id, run_id, stage, try_number)``.

    Repeated events (same ``event_id``) count once. ``started_at`` is the
    earliest 'started' event, ``ended_at`` the latest other event, whose status
    is the try's status ('running' without one); ``duration_seconds`` has
    fractions. One aggregate per try, with the end event picked by ``max_by``.
    """
    unique = events.dropDuplicates(["event_id"])
    is_start = F.col("status") == F.lit("started")
    end_event = F.when(~is_start, F.struct(F.col("status").alias("status"), F.col("records_processed").alias("records")))
    end_time = F.when(~is_start, F.col("event_time"))
    agg = unique.groupBy("dag_id", "run_id", "stage", "try_number").agg(
        F.max("execution_date").alias("execution_date"),
        F.min(F.when(is_start, F.col("event_time"))).alias("started_at"),
        F.max(end_time).alias("ended_at"),
        F.max_by(end_event, end_time).alias("_end"),
    )
    duration = (F.unix_micros("ended_at") - F.unix_micros("started_at")).cast("double") / F.lit(1_000_000.0)
    return agg.select(
        "dag_id",
        "run_id",
        "stage",
        F.col("try_number").cast("int"),
        "execution_date",
        "started_at",
        "ended_at",
        F.coalesce(F.col("_end.status"), F.lit("running")).alias("status"),
        duration.alias("duration_seconds"),
        F.col("_end.records").cast("bigint").alias("records_processed"),
    )


def runs(history: DataFrame, stages: list[str] = STAGES) -> DataFrame:
    """One row per run ``(dag_id, run_id)`` with its overall outcome: failed if
    any try failed, success if every stage has a successful try, else
    incomplete."""
    ok_stages = F.array_distinct(F.collect_set(F.when(F.col("status") == "success", F.col("stage"))))
    agg = history.groupBy("dag_id", "run_id").agg(
        F.max("execution_date").alias("execution_date"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.max(F.col("status") == "failed").alias("_failed"),
        ok_stages.alias("_ok"),
    )
    all_ok = F.size(F.array_intersect(F.col("_ok"), F.array(*[F.lit(s) for s in stages]))) == F.lit(len(stages))
    status = F.when(F.col("_failed"), F.lit("failed")).when(all_ok, F.lit("success")).otherwise(F.lit("incomplete"))
    return agg.select("dag_id", "run_id", "execution_date", "started_at", "ended_at", status.alias("status"))


def recent_runs(history: DataFrame, n: int = 5, stages: list[str] = STAGES) -> DataFrame:
    """The ``n`` latest runs of each job (ties to the larger run id), with
    ``recency`` 1 for the latest. The rank filter lets Spark keep only the top
    rows per job in each task before the shuffle."""
    w = Window.partitionBy("dag_id").orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc())
    ranked = runs(history, stages).withColumn("recency", F.row_number().over(w))
    return ranked.where(F.col("recency") <= n).select(
        "dag_id", "run_id", "execution_date", "started_at", "ended_at", "status", F.col("recency").cast("int")
    )


def stage_kpis(history: DataFrame, sla_seconds: float = 7200.0) -> DataFrame:
    """Per stage: tries, success rate over tries with an end event, rows
    processed, mean duration, throughput over the tries that report rows, and
    tries longer than the time limit."""
    ended = F.col("status") != F.lit("running")
    with_rows = F.col("records_processed").isNotNull()
    agg = history.groupBy("stage").agg(
        F.count(F.lit(1)).alias("tries"),
        F.count_if(F.col("status") == "success").alias("_ok"),
        F.count_if(ended).alias("_ended"),
        F.sum("records_processed").cast("bigint").alias("rows_processed"),
        F.avg("duration_seconds").alias("mean_duration_seconds"),
        F.sum(F.when(with_rows, F.col("duration_seconds"))).alias("_rows_time"),
        F.count_if(F.coalesce(F.col("duration_seconds") > F.lit(sla_seconds), F.lit(False))).alias("sla_breaches"),
    )
    return agg.select(
        "stage",
        "tries",
        F.when(F.col("_ended") > 0, percentage_2dp(F.col("_ok"), F.col("_ended"))).alias("success_rate"),
        "rows_processed",
        "mean_duration_seconds",
        F.when(F.col("_rows_time") > 0, F.col("rows_processed").cast("double") / F.col("_rows_time")).alias("rows_per_second"),
        "sla_breaches",
    )


def run_alerts(history: DataFrame, rule_results: DataFrame, now: dt.datetime, sla_seconds: int = 7200) -> DataFrame:
    """One row per problem that operators should look at.

    ``RUN_FAILED``: a stage try that failed for good. ``SLA_BREACH``: a try that
    took longer than ``sla_seconds``, or has been running for longer at ``now``.
    ``RULE_FAILED``: a data-quality rule that some rows break, with the rule's
    own severity. Columns of the other kind of alert are null.
    """
    limit = F.make_dt_interval(secs=F.lit(sla_seconds))
    late = F.coalesce("ended_at", F.lit(now).cast("timestamp")) > F.col("started_at") + limit
    raised = F.array(
        F.when(F.col("status") == "failed", F.struct(F.lit("RUN_FAILED").alias("alert"), F.col("ended_at").alias("raised_at"))),
        F.when(late, F.struct(F.lit("SLA_BREACH").alias("alert"), (F.col("started_at") + limit).alias("raised_at"))),
    )
    tries = history.select("*", F.inline(F.array_compact(raised))).withColumn("severity", F.lit("error"))
    broken = rule_results.where("rows_failed > 0").select(F.lit("RULE_FAILED").alias("alert"), "severity", "rule_id", "layer", "rows_failed")
    return tries.unionByName(broken, allowMissingColumns=True).select(
        "alert", "severity", "dag_id", "run_id", "stage", "try_number", "execution_date", "rule_id", "layer", "rows_failed", "raised_at"
    )
