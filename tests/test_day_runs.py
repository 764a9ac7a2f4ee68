"""Runs over many days: passes, corrections, sources by name, and what a stop leaves behind."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from txnrisk.operators.runs import read_audit
from txnrisk.plans import daily, jobs
from txnrisk.plans.ingest import UnknownSourceError, ingest_sources
from txnrisk.plans.settings import DEFAULTS
from txnrisk.schema import SOURCE_COLUMNS
from txnrisk.session import workspace
from txnrisk.sources import layers

START, END = dt.date(2024, 1, 1), dt.date(2024, 1, 4)
CTX = DEFAULTS.context()


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def layout(spark, name: str) -> daily.Layout:
    return daily.Layout.under(workspace(spark, name))


def in_passes(spark, source, root, days_per_pass):
    return daily.backfill_by_pass(spark, "jdbc", source, root, START, END, days_per_pass, CTX)


@pytest.fixture(scope="module")
def source(spark, medium):
    return jobs.transactions(spark, medium)


@pytest.fixture(scope="module")
def day_by_day(spark, medium):
    """Profiles and raw rows of the days, loaded one by one."""
    root = layout(spark, "test-days")
    profiles = daily.backfill(spark, "jdbc", lambda d: jobs.day_transactions(spark, medium, d), root, START, END, CTX)
    return spark_rows(profiles), spark_rows(layers.read_layer(spark, root.raw, START, END))


@pytest.mark.parametrize("days_per_pass", [1, 3, 4])
def test_any_pass_length_gives_the_day_by_day_result(spark, source, day_by_day, days_per_pass):
    root = layout(spark, "test-passes")
    assert spark_rows(in_passes(spark, source, root, days_per_pass)) == day_by_day[0]
    assert spark_rows(layers.read_layer(spark, root.raw, START, END)) == day_by_day[1]
    assert read_audit(spark, root.audit).where("status = 'completed'").count() == 4


def test_a_stopped_pass_is_resumed(spark, source, day_by_day, monkeypatch):
    root = layout(spark, "test-stop")
    calls = []

    def stop_late(df, where, *args, **named):
        calls.append(where)
        if len(calls) == 4:
            raise OSError("stopped before the second pass's profiles")
        layers.replace_days(df, where, *args, **named)

    with monkeypatch.context() as stopped:
        stopped.setattr(daily, "replace_days", stop_late)
        with pytest.raises(OSError, match="stopped"):
            in_passes(spark, source, root, 2)
    assert daily.unfinished_days(spark, root.profile, START, END) == [dt.date(2024, 1, 3), END]
    assert spark_rows(in_passes(spark, source, root, 2)) == day_by_day[0]
    assert spark_rows(layers.read_layer(spark, root.raw, START, END)) == day_by_day[1]


def test_a_day_swap_stopped_between_its_moves_is_completed(spark):
    root = workspace(spark, "test-swap")
    day = dt.date(2024, 1, 1)
    for value in ("old", "new"):
        rows = spark.createDataFrame([(day, value)], "processing_date date, v string")
        if value == "old":
            layers.write_day(rows, root, day, sub_partition=None)
        else:
            # As a run leaves it that stops after moving the old day away.
            rows.drop("processing_date").write.parquet(f"{root}/_ready/{day}")
            layers.move(spark, layers.day_path(root, day), f"{root}/_replaced/{day}-x")
    assert daily.unfinished_days(spark, root, day, day) == []
    assert [r.v for r in layers.read_day(spark, root, day).collect()] == ["new"]


def test_corrections_restate_once_and_leave_other_days_alone(spark, small, medium, source):
    root = layout(spark, "test-correction")
    in_passes(spark, source, root, 4)
    reload = spark.read.parquet(f"{medium}/txn_reload.parquet").select(*SOURCE_COLUMNS).where(F.to_date("transaction_date") != dt.date(2024, 1, 2))
    other = sorted(local(layers.day_path(root.raw, dt.date(2024, 1, 2))).rglob("*.parquet"))
    ctx = DEFAULTS.reload_context()
    before = {(r.processing_date, r.entity_id, r.entity_type): r for r in daily.stored_profiles(spark, root.profile, START, END).collect()}
    report = daily.correct_days(spark, "jdbc", reload, root, START, END, ctx).collect()
    after = {(r.processing_date, r.entity_id, r.entity_type): r for r in daily.stored_profiles(spark, root.profile, START, END).collect()}

    def values(side, key):
        return tuple(side[key][c] for c in daily.RESTATED_VALUES) if key in side else (None,) * 4

    changed = {k for k in before.keys() | after.keys() if values(before, k) != values(after, k)}
    assert {(r.processing_date, r.entity_id, r.entity_type) for r in report} == changed and len(changed) > 3
    for r in report:
        key = (r.processing_date, r.entity_id, r.entity_type)
        assert tuple(r[f"before_{c}"] for c in daily.RESTATED_VALUES) == values(before, key) and tuple(r[f"after_{c}"] for c in daily.RESTATED_VALUES) == values(after, key)
    assert sorted(local(layers.day_path(root.raw, dt.date(2024, 1, 2))).rglob("*.parquet")) == other
    facts = spark.read.option("basePath", root.fact).parquet(root.fact)
    assert {r[0] for r in facts.select("processing_date").distinct().collect()} == {k for k in (START, dt.date(2024, 1, 3), END)}
    assert daily.correct_days(spark, "jdbc", reload, root, START, END, ctx).count() == 0
    assert daily.correct_days(spark, "jdbc", reload.limit(0), root, START, END, ctx).count() == 0


def test_a_correction_writes_each_layer_once(spark, medium, source, monkeypatch):
    """Only the correction's own rows are stored in between, not the days it rebuilds."""
    root = layout(spark, "test-correction-once")
    in_passes(spark, source, root, 4)
    kept = []
    checkpoint = type(source).checkpoint
    monkeypatch.setattr(type(source), "checkpoint", lambda df, *args, **named: kept.append(df.count()) or checkpoint(df, *args, **named))
    reload = spark.read.parquet(f"{medium}/txn_reload.parquet").select(*SOURCE_COLUMNS)
    daily.correct_days(spark, "jdbc", reload, root, START, END, DEFAULTS.reload_context())
    assert sum(kept) <= reload.count()


def test_loads_of_many_days_read_their_own_rows_only(spark, medium, source):
    read_day = daily.split_by_day(source, workspace(spark, "test-split"), START, END)
    for day in (START, END):
        rows = read_day(day)
        assert spark_rows(rows) == spark_rows(jobs.day_transactions(spark, medium, day)) != []
        assert all(f"processing_date={day}" in path for path in rows.inputFiles())
    assert read_day(END + dt.timedelta(days=1)).count() == 0


def test_a_backfill_reads_the_source_once(spark, small, monkeypatch):
    scans = []
    monkeypatch.setattr(jobs, "transactions", lambda *args, read=jobs.transactions: scans.append(args) or read(*args))
    jobs.daily_backfill(spark, small, replace(DEFAULTS, span_start=START, span_end=START + dt.timedelta(days=1)))
    assert len(scans) == 1


def test_sources_are_loaded_by_name_alone(spark, small):
    root = workspace(spark, "test-sources")
    readers = {" Kafka": lambda: jobs.topic_decode(spark, small), "JDBC": lambda: jobs.day_transactions(spark, small, DEFAULTS.day)}
    with pytest.raises(UnknownSourceError):
        ingest_sources(spark, {**readers, "csv": lambda: None}, root, CTX)
    assert not layers.path_exists(spark, root)
    loaded = ingest_sources(spark, readers, root, CTX)
    decoded = jobs.topic_decode(spark, small)
    assert loaded["kafka"].record_count == decoded.where("corrupt_record is null").count()
    assert spark.read.parquet(f"{root}/quarantine/kafka").count() == decoded.where("corrupt_record is not null").count() > 0
    broken = {"jdbc": lambda: jobs.day_transactions(spark, small, DEFAULTS.day).drop("id")}
    with pytest.raises(Exception, match="id"):
        ingest_sources(spark, broken, root, CTX)
    rows = read_audit(spark, f"{root}/audit").collect()
    assert sorted((r.source_type, r.status) for r in rows) == [("jdbc", "completed"), ("jdbc", "failed"), ("kafka", "completed")]
