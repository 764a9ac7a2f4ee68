"""The scheduled day and the backfill.

``run_day`` builds raw, staging, profile and fact for one day, evaluating the
configured rules after each layer; an error-level failure stops the run and
leaves the published fact as it was. ``backfill`` loads every day of a span
in date order into one raw table and profiles each day; it skips days that
are already done, so a stopped backfill resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.context import DEFAULT_POLICY, UTC, Policy, RunContext
from txnrisk.operators.enrich import coerce, enrich_by_day, require_columns
from txnrisk.operators.entities import entity_profile
from txnrisk.operators.marts import fact
from txnrisk.operators.quality import Rule, evaluate
from txnrisk.operators.runs import append_audit, append_audits, audit_row, audit_values, execution_id
from txnrisk.operators.staging import stage, stage_by_day
from txnrisk.plans.ingest import LOAD_STAMPS, ingest, source_kind
from txnrisk.schema import ENTITY_KEYS, PROFILE_COLUMNS
from txnrisk.sources.layers import day_path, finish_swap, path_exists, prepare_days, read_days, replace_days, swap_days, upsert, write_day, write_days

# Profile values whose change is reported after a correction.
RESTATED_VALUES = ["total_transactions", "total_amount_usd", "entity_risk_classification", "composite_risk_score"]
GATE_SCHEMA = "layer string, rule_id string, severity string, rows_checked bigint, rows_failed bigint, passed boolean, blocking boolean"


@dataclass(frozen=True)
class Layout:
    """Where a deployment keeps its layers."""

    raw: str
    profile: str
    fact: str
    audit: str
    rule_results: str
    restated: str

    @staticmethod
    def under(root: str) -> "Layout":
        root = root.rstrip("/")
        return Layout(f"{root}/raw", f"{root}/profile", f"{root}/fact", f"{root}/audit", f"{root}/rule_results", f"{root}/restated")


def _gate_rows(results: DataFrame) -> DataFrame:
    blocking = ~F.col("passed") & (F.col("severity") == F.lit("error"))
    return results.select("layer", "rule_id", "severity", "rows_checked", "rows_failed", "passed", blocking.alias("blocking"))


def run_day(
    spark: SparkSession,
    source_name: str,
    read_day: Callable[[], DataFrame],
    layout: Layout,
    rules: list[Rule],
    ctx: RunContext,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build one day's layers in order with a quality check after each.

    Returns one row per evaluated rule with ``blocking`` set for failed
    error-level rules. After a blocking failure, later layers are neither
    built nor checked, and the fact is written only when nothing blocked.
    Rule results are stored, and one audit row records the outcome.
    """
    gathered: list[DataFrame] = []
    stage_rules = {name: [r for r in rules if r.layer == name] for name in ("raw", "staging", "profile", "fact")}

    def check(layer: str, df: DataFrame) -> bool:
        # Results are small (one row per rule); keep them as local rows so
        # that later writes cannot change what was recorded.
        rows = _gate_rows(evaluate(df, stage_rules[layer])).collect()
        gathered.append(spark.createDataFrame(rows, GATE_SCHEMA))
        return not any(r["blocking"] for r in rows)

    ok = False
    try:
        raw = ingest(spark, source_name, read_day, layout.raw, layout.audit, ctx, policy).raw
        if check("raw", raw):
            staged = stage(raw, ctx, policy).checkpoint(eager=True)
            if check("staging", staged):
                profile = entity_profile(staged, ctx, policy)
                write_day(profile, layout.profile, ctx.processing_date, sub_partition=None)
                profile = stored_profiles(spark, layout.profile, ctx.processing_date, ctx.processing_date)
                if check("profile", profile):
                    fact_rows = fact(staged, profile, ctx).checkpoint(eager=True)
                    if check("fact", fact_rows):
                        write_day(fact_rows, layout.fact, ctx.processing_date, sub_partition=None)
                        ok = True
    finally:
        results = _union(spark, gathered)
        results.withColumn("processing_date", F.lit(ctx.processing_date)).withColumn("run_id", F.lit(ctx.run_id)).write.mode(
            "append"
        ).parquet(layout.rule_results)
        append_audit(audit_row(spark, ctx, None, ok, source_name.lower(), layout.fact, stage="daily_run"), layout.audit, execution_id(ctx, "daily_run"))
    return results


def _union(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], GATE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unfinished_days(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> list[dt.date]:
    """Days of ``[start, end]`` that the layer at ``root`` does not hold yet. A
    day's folder is complete when it appears."""
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    for day in days:
        finish_swap(spark, root, day)
    return [day for day in days if not path_exists(spark, day_path(root, day))]


def _load_day(spark: SparkSession, source_name: str, read_day, layout: Layout, day: dt.date, ctx: RunContext, policy: Policy) -> None:
    day_ctx = ctx.for_day(day)
    raw = ingest(spark, source_name, lambda: read_day(day), layout.raw, layout.audit, day_ctx, policy).raw
    profile = entity_profile(stage(raw, day_ctx, policy), day_ctx, policy)
    write_day(profile, layout.profile, day, sub_partition=None)


def split_by_day(source: DataFrame, root: str, start: dt.date, end: dt.date) -> Callable[[dt.date], DataFrame]:
    """Store the source rows of ``[start, end]`` by day under ``root``, in one
    pass, and return what reads one day of them.

    Loads of many days then each read their own rows, not the whole source.
    """
    first, last = (dt.datetime.combine(d, dt.time(0), tzinfo=UTC) for d in (start, end + dt.timedelta(days=1)))
    in_span = source.where((F.col("transaction_date") >= F.lit(first)) & (F.col("transaction_date") < F.lit(last)))
    write_days(in_span.withColumn("processing_date", F.to_date("transaction_date")), root, ("processing_date",))
    schema = T.StructType([*source.schema.fields, T.StructField("processing_date", T.DateType())])
    return lambda day: read_days(source.sparkSession, root, [day], schema).drop("processing_date")


def backfill(
    spark: SparkSession,
    source_name: str,
    read_day: Callable[[dt.date], DataFrame],
    layout: Layout,
    start: dt.date,
    end: dt.date,
    ctx: RunContext,
    policy: Policy = DEFAULT_POLICY,
    resume: bool = True,
    stop_after: int | None = None,
    parallel_days: int = 1,
) -> DataFrame:
    """Load and profile every day of ``[start, end]`` in date order.

    Day ``d`` runs as its own scheduled load (clock ``d + 1 day 02:00``):
    ingestion into the shared raw table keyed by ``(processing_date, id)``,
    with its own audit row, then staging and the entity profile of that day.
    With ``resume``, days whose profile is already committed are skipped, so a
    stopped backfill continues from the first unfinished day; without it every
    day is rerun, each replacing only its own partitions. ``stop_after`` ends
    the run after that many days (to pause a long backfill).

    Days are started in date order. ``parallel_days`` lets that many days be
    in flight at once: each day writes only its own folders, so the days do
    not interfere, and small days no longer wait on one another's job
    overheads. On a cluster where one day fills the executors, 1 is right.

    Returns the stored daily profiles of the span.
    """
    days = unfinished_days(spark, layout.profile, start, end) if resume else [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    if stop_after is not None:
        days = days[:stop_after]
    if parallel_days <= 1:
        for d in days:
            _load_day(spark, source_name, read_day, layout, d, ctx, policy)
    else:
        with ThreadPoolExecutor(max_workers=parallel_days) as pool:
            futures = [pool.submit(_load_day, spark, source_name, read_day, layout, d, ctx, policy) for d in days]
            for f in futures:
                f.result()
    return stored_profiles(spark, layout.profile, start, end)


def backfill_by_pass(
    spark: SparkSession,
    source_name: str,
    source: DataFrame,
    layout: Layout,
    start: dt.date,
    end: dt.date,
    days_per_pass: int,
    ctx: RunContext,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load and profile the days of ``[start, end]``, several in each pass.

    The result is that of ``backfill``: every row carries the stamps of its own
    day's scheduled load. A pass is two jobs however many days it has, where
    ``backfill`` runs several jobs a day. A day counts as done when its profile
    is stored, so a run after a stop starts with the first unfinished day.

    ``source`` holds the source rows of all days. One audit row is written for
    each day. Returns the stored daily profiles of the span.
    """
    kind = source_kind(source_name)
    rows = coerce(require_columns(source))
    days = unfinished_days(spark, layout.profile, start, end)
    for i in range(0, len(days), days_per_pass):
        some = days[i : i + days_per_pass]
        first, last = (dt.datetime.combine(d, dt.time(0), tzinfo=UTC) for d in (some[0], some[-1] + dt.timedelta(days=1)))
        counts, done = {}, False
        try:
            # A range of times, so that a columnar source can skip the other days.
            in_pass = rows.where((F.col("transaction_date") >= F.lit(first)) & (F.col("transaction_date") < F.lit(last)))
            replace_days(enrich_by_day(in_pass, policy), layout.raw, some)
            raw = read_days(spark, layout.raw, some)
            counts = dict(raw.groupBy("processing_date").count().collect())
            replace_days(entity_profile(stage_by_day(raw, ctx, policy), ctx, policy, by_day=True), layout.profile, some, sub_partition=None)
            done = True
        finally:
            append_audits(spark, [audit_values(ctx.for_day(d), counts.get(d, 0), done, kind, layout.raw) for d in some], layout.audit)
    return stored_profiles(spark, layout.profile, start, end)


def correct_days(
    spark: SparkSession,
    source_name: str,
    correction: DataFrame,
    layout: Layout,
    start: dt.date,
    end: dt.date,
    ctx: RunContext,
    policy: Policy = DEFAULT_POLICY,
    run_offset_hours: int = 50,
) -> DataFrame:
    """Merge a correction batch into every stored day of ``[start, end]`` it
    touches, and rebuild those days' profiles and facts.

    Rows go to the day of their ``transaction_date``; matched ids are replaced
    whole, new ones added. All days are merged in one job, and other days are
    neither read nor written. Returns the profiles that were restated: one row
    per day and entity whose volume, class or composite score changed, with the
    values before and after. The report is also kept under ``layout.restated``,
    written before any day is replaced, so that a stop cannot lose it; running
    again after a stop completes the rest.
    """
    kind = source_kind(source_name)
    incoming = enrich_by_day(coerce(require_columns(correction)), policy, run_offset_hours)
    incoming = incoming.where(F.col("processing_date").between(F.lit(start), F.lit(end))).checkpoint()
    # One row per day at most.
    days = sorted(r.processing_date for r in incoming.select("processing_date").distinct().collect())
    for root in (layout.raw, layout.profile, layout.fact):
        for day in days:
            finish_swap(spark, root, day)
    # Each layer is written once, beside the stored one, and the next is built from those files.
    merged = upsert(read_days(spark, layout.raw, days), incoming, ["processing_date", "id"], LOAD_STAMPS)
    new_raw = prepare_days(merged, layout.raw, days)
    staged = stage_by_day(read_days(spark, new_raw, days), ctx, policy)
    profile = entity_profile(staged, ctx, policy, by_day=True)
    new_profile = prepare_days(profile, layout.profile, days, sub_partition=None)
    before, profile = (read_days(spark, root, days, profile.schema) for root in (layout.profile, new_profile))
    report = f"{layout.restated}/{execution_id(ctx, 'correction')}-{uuid.uuid4().hex}"
    restated_profiles(before, profile).write.parquet(report)
    if days:
        new_fact = prepare_days(fact(staged, profile, ctx, by_day=True), layout.fact, days, sub_partition=None)
        for root, new in ((layout.raw, new_raw), (layout.fact, new_fact), (layout.profile, new_profile)):
            swap_days(spark, root, days, new)
        counts = dict(incoming.groupBy("processing_date").count().collect())
        offset = dt.timedelta(hours=run_offset_hours)
        append_audits(spark, [audit_values(ctx.for_day(d, offset), counts[d], True, kind, layout.raw, stage="correction") for d in days], layout.audit)
    return spark.read.parquet(report)


def restated_profiles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Day and entity of every profile whose volume, class or composite score
    differs, with both sides' values (null where a side has no such profile)."""
    keys = ["processing_date", *ENTITY_KEYS]

    def side(df: DataFrame, name: str) -> DataFrame:
        # A null entity type is a group like any other.
        return df.select(*[F.col(k).alias(f"_{name}_{k}") for k in keys], F.struct(*RESTATED_VALUES).alias(name))

    same = reduce(and_, [F.col(f"_before_{k}").eqNullSafe(F.col(f"_after_{k}")) for k in keys])
    joined = side(before, "before").join(side(after, "after"), same, "full_outer").where(~F.col("before").eqNullSafe(F.col("after")))
    values = [F.col(f"{name}.{c}").alias(f"{name}_{c}") for c in RESTATED_VALUES for name in ("before", "after")]
    return joined.select(*[F.coalesce(f"_before_{k}", f"_after_{k}").alias(k) for k in keys], *values)


def stored_profiles(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Daily profiles stored under ``root`` for days in ``[start, end]``."""
    df = spark.read.option("basePath", root).parquet(root)
    return df.where((F.col("processing_date") >= F.lit(start)) & (F.col("processing_date") <= F.lit(end))).select(
        F.col("processing_date").cast("date").alias("processing_date"), *[c for c in PROFILE_COLUMNS if c != "processing_date"]
    )
