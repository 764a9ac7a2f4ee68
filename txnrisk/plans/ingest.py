"""Daily ingestion into the raw layer, with validation, compaction and audit.

One ingestion run reads one day from a source, checks the schema, enriches
the rows and replaces that day of the raw layer, then appends an audit row.
Null counts of the required columns and the batch's row count are taken with
``observe`` during the write itself, so the source is read once.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnrisk.context import DEFAULT_POLICY, Policy, RunContext
from txnrisk.operators.enrich import coerce, enrich, require_columns
from txnrisk.operators.runs import append_audit, audit_row, execution_id
from txnrisk.schema import RAW_SCHEMA, REQUIRED_COLUMNS, SOURCE_COLUMNS
from txnrisk.sources import files, topic
from txnrisk.sources.jdbc import read_jdbc
from txnrisk.sources.layers import read_layer, upsert, write_day

log = logging.getLogger(__name__)

# Source kinds an ingestion run accepts (names compare case-insensitively).
SOURCE_KINDS = ("jdbc", "json", "kafka")
# Columns of a raw row that tell which load wrote it.
LOAD_STAMPS = ("batch_id", "ingestion_timestamp")


class UnknownSourceError(ValueError):
    """The requested source kind is not one the job can read."""


@dataclass
class IngestResult:
    raw: DataFrame
    record_count: int
    null_counts: dict


def source_kind(name: str) -> str:
    kind = (name or "").strip().lower()
    if kind not in SOURCE_KINDS:
        raise UnknownSourceError(f"unknown source {name!r}; expected one of {', '.join(SOURCE_KINDS)}")
    return kind


def read_source(spark: SparkSession, name: str, day: dt.date, **where) -> DataFrame:
    """The source rows that the kind of source called ``name`` holds for ``day``.
    What a file or message holds that cannot be decoded stands in ``corrupt_record``.

    ``where`` locates the source: ``url`` and ``table`` for "jdbc", the landing
    folder ``root`` for "json", ``brokers`` and ``topic`` for "kafka", whose
    messages are read from the earliest to the latest, whatever their day.
    """
    kind = source_kind(name)
    if kind == "jdbc":
        return read_jdbc(spark, day=day, **where)
    if kind == "json":
        return files.read_json_day(spark, day=day, **where)
    return topic.decode_messages(topic.read_topic(spark, **where))


def ingest_sources(
    spark: SparkSession,
    readers: Mapping[str, Callable[[], DataFrame]],
    root: str,
    ctx: RunContext,
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, IngestResult]:
    """Load one day from each named source into a raw layer of its own.

    ``readers`` has, by the source's name in any case, what reads its rows (such as ``read_source``
    with the source's place). An unknown name stops the run before anything is
    written. Rows with a ``corrupt_record`` go to ``<root>/quarantine/<kind>``,
    the others to ``<root>/raw/<kind>``. Each source has its own audit row; one that fails
    ends the run after its row is written.
    """
    kinds = {source_kind(name): read for name, read in readers.items()}
    return {kind: ingest_decoded(spark, kind, read, f"{root}/raw/{kind}", f"{root}/quarantine/{kind}", f"{root}/audit", ctx, policy) for kind, read in sorted(kinds.items())}


def ingest_decoded(
    spark: SparkSession, kind: str, read: Callable[[], DataFrame], dest: str, quarantine: str, audit_path: str, ctx: RunContext, policy: Policy = DEFAULT_POLICY
) -> IngestResult:
    """Load decoded rows as ``ingest`` does, with the undecodable ones set aside.

    The source is read once and its rows stored, so what a live topic brings
    meanwhile cannot miss both the layer and the quarantine.
    """

    def readable() -> DataFrame:
        rows = read()
        if "corrupt_record" not in rows.columns:
            return rows
        stored = rows.checkpoint()
        bad = F.col("corrupt_record").isNotNull()
        stored.where(bad).drop(*SOURCE_COLUMNS).write.mode("append").parquet(quarantine)
        return stored.where(~bad).select(*SOURCE_COLUMNS)

    return ingest(spark, kind, readable, dest, audit_path, ctx, policy)


def _load_metrics() -> list:
    metrics = [F.count(F.lit(1)).alias("record_count")]
    return metrics + [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in REQUIRED_COLUMNS]


def _observed_write(raw: DataFrame, dest: str, ctx: RunContext, name: str) -> dict:
    """Write the day and return its row count and null counts, observed in the
    writing stage. When the write ran no task (an empty input has no
    partitions to observe), the counts come from the written day instead."""
    obs = Observation(name)
    write_day(raw, dest, ctx.processing_date, observation=(obs, _load_metrics()))
    try:
        return obs.get
    except Exception:
        written = read_layer(raw.sparkSession, dest, ctx.processing_date)
        return written.agg(*_load_metrics()).first().asDict()


def ingest(
    spark: SparkSession,
    source_name: str,
    read_day: Callable[[], DataFrame],
    dest: str,
    audit_path: str,
    ctx: RunContext,
    policy: Policy = DEFAULT_POLICY,
    audit_destination: str | None = None,
) -> IngestResult:
    """Load one day into the raw layer at ``dest``.

    ``read_day`` returns the day's source rows (read from the kind of source
    that ``source_name`` names). The run fails on an unknown source name or a
    missing required column; nulls are only counted and logged. The day is
    replaced whole and written compacted. One audit row is appended, also when
    the run fails; it records ``audit_destination`` (by default ``dest``) as
    the destination, for deployments that publish the layer under another name.
    """
    where = audit_destination or dest
    record_count = None
    try:
        kind = source_kind(source_name)
        df = require_columns(read_day())
        raw = enrich(coerce(df), ctx, policy)
        metrics = _observed_write(raw, dest, ctx, f"ingest_{ctx.execution_id}_{id(raw)}")
        record_count = int(metrics["record_count"])
        nulls = {c: int(metrics[f"null_{c}"]) for c in REQUIRED_COLUMNS}
        for c, n in nulls.items():
            if n:
                log.warning("required column %s holds %d null values", c, n)
    except Exception:
        append_audit(audit_row(spark, ctx, record_count, False, (source_name or "").lower(), where), audit_path, ctx.execution_id)
        raise
    append_audit(audit_row(spark, ctx, record_count, True, kind, where), audit_path, ctx.execution_id)
    return IngestResult(read_layer(spark, dest, ctx.processing_date), record_count, nulls)


def reload_day(
    spark: SparkSession,
    source_name: str,
    read_day: Callable[[], DataFrame],
    dest: str,
    audit_path: str,
    ctx: RunContext,
    policy: Policy = DEFAULT_POLICY,
    keys: tuple[str, ...] = ("id",),
) -> IngestResult:
    """Upsert a reload of an already loaded day into the raw layer.

    Matched ids are replaced whole by the reload's rows, new ids inserted,
    other rows kept; then the day is replaced with the merged rows (no row is
    left under an entity type it no longer has). The merge is checkpointed to
    the shared checkpoint folder first, since the day being replaced is also
    being read. Running it twice gives the same rows.
    """
    record_count = None
    try:
        kind = source_kind(source_name)
        incoming = enrich(coerce(require_columns(read_day())), ctx, policy)
        target = read_layer(spark, dest, ctx.processing_date, schema=RAW_SCHEMA)
        merged = upsert(target, incoming, list(keys), LOAD_STAMPS).checkpoint(eager=True)
        metrics = _observed_write(merged, dest, ctx, f"reload_{ctx.execution_id}_{id(merged)}")
        record_count = int(metrics["record_count"])
    except Exception:
        append_audit(audit_row(spark, ctx, record_count, False, (source_name or "").lower(), dest, stage="reload"), audit_path, execution_id(ctx, "reload"))
        raise
    append_audit(audit_row(spark, ctx, record_count, True, kind, dest, stage="reload"), audit_path, execution_id(ctx, "reload"))
    return IngestResult(read_layer(spark, dest, ctx.processing_date), record_count, {})
