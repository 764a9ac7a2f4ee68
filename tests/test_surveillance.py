"""Monitors, as-of joins and change loads against brute-force versions, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from txnrisk.context import utc
from txnrisk.operators import history, surveillance
from txnrisk.plans import jobs, sync
from txnrisk.session import workspace

STAGED = "transaction_id string, entity_id string, transaction_date timestamp, updated_at timestamp, amount_usd decimal(18,2)"
WEEK = dt.timedelta(days=7)


def test_structuring_alerts_of_a_busy_entity(spark):
    """Bursts, equal instants, gaps, and times exactly a week apart; some ids come twice."""
    rng = random.Random(11)
    start = utc(2024, 1, 1)
    times = [start + dt.timedelta(seconds=rng.randrange(30 * 86400)) for _ in range(300)]
    times += [t + WEEK for t in times[:60]] + times[:20] + [None, start, start + WEEK]
    rows = [(f"T{i}", "busy" if i % 3 else f"E{i % 9}", t, start, Decimal(rng.choice([-50, 0, 900, 9_000, 30_000, 100_000, 100_001]))) for i, t in enumerate(times)]
    rows += [(i, e, t, start - WEEK, Decimal(99_999)) for i, e, t, *_ in rows[:40]]
    got = {(r.entity_id, r.alert_day): (r.hits, r.first_hit_at, r.peak_amount_usd) for r in surveillance.structuring_alerts(spark.createDataFrame(rows, STAGED)).collect()}
    last = {}
    for row in rows:
        last[row[0]] = max(last.get(row[0], row), row, key=lambda r: r[3])
    small = [(e, t, a) for _, e, t, _, a in last.values() if t and 0 < a <= 100_000]
    want = {}
    for entity, at, _ in small:
        total = sum(a for e, t, a in small if e == entity and at - WEEK < t <= at)
        if total > 100_000:
            hits, first, peak = want.get((entity, at.date()), (0, at, total))
            want[entity, at.date()] = hits + 1, min(first, at), max(peak, total)
    assert got == {k: (n, first.replace(tzinfo=None), peak) for k, (n, first, peak) in want.items()} and len(want) > 20


def test_later_versions_do_not_change_earlier_events(spark, monkeypatch):
    versions = [("a", utc(2024, 1, 5), utc(2024, 2, 1), "x"), ("a", utc(2024, 2, 1), None, "y"), ("b", utc(2024, 1, 1), None, None)]
    events = [(i, e, t) for i, (e, t) in enumerate([("a", utc(2024, 1, 4)), ("a", utc(2024, 1, 5)), ("a", utc(2024, 2, 1)), ("a", None), (None, utc(2024, 3, 1)), ("b", utc(2024, 3, 1)), ("c", utc(2024, 3, 1))])]
    events += events[:2]

    def joined(known):
        frame = spark.createDataFrame(known, "entity_id string, valid_from timestamp, valid_to timestamp, segment string")
        out = history.join_as_of(spark.createDataFrame(events, "n long, entity_id string, at timestamp"), frame, "entity_id", "at", ["segment", "valid_from"])
        return Counter((r.n, r.segment) for r in out.collect())

    want = Counter({(0, None): 2, (1, "x"): 2, (2, "y"): 1, (3, None): 1, (4, None): 1, (5, None): 1, (6, None): 1})
    assert joined(versions) == want
    monkeypatch.setattr(history, "BROADCAST_ROW_LIMIT", 0)
    assert joined(versions) == want
    before = joined([("a", utc(2024, 1, 5), None, "x"), versions[2]])
    assert {k: n for k, n in before.items() if k[0] < 2} == {k: n for k, n in want.items() if k[0] < 2}


@pytest.fixture(scope="module")
def whole(spark, small):
    """The table after one run that loads everything."""
    root = workspace(spark, "sync-whole")
    sync.sync_changes(spark, jobs.transactions(spark, small), root, utc(2024, 4, 1))
    return spark_rows(sync.current_rows(spark, root))


@pytest.mark.parametrize("most_parts", [2, 24])
def test_any_runs_give_the_same_table(spark, small, whole, most_parts):
    source, root = jobs.transactions(spark, small), workspace(spark, "sync-runs")
    assert sync.current_rows(spark, root).count() == 0
    for day in (5, 20, 20, 12, 41, 60, 91):
        sync.sync_changes(spark, source, root, utc(2024, 1, 1) + dt.timedelta(days=day), most_parts)
    assert spark_rows(sync.current_rows(spark, root)) == whole
    runs = sync.read_runs(spark, root).orderBy("run_at").collect()
    assert len(runs) == 5 and len(runs[-1].parts) <= most_parts
    assert sum(r.rows_changed for r in runs) == source.where(sync.changed_between(None, utc(2024, 4, 1))).count()
    assert sum(r.rows_set_aside for r in runs) == source.where(F.coalesce(F.trim("id"), F.lit("")) == "").where(sync.changed_between(None, utc(2024, 4, 1))).count()


def test_a_stopped_run_changes_nothing_until_it_runs_again(spark, small, whole, monkeypatch):
    source, root = jobs.transactions(spark, small), workspace(spark, "sync-stopped")
    sync.sync_changes(spark, source, root, utc(2024, 2, 1))
    before = spark_rows(sync.current_rows(spark, root))
    with monkeypatch.context() as stopped:
        stopped.setattr(sync, "RUN_SCHEMA", "no schema")
        with pytest.raises(Exception, match="no schema|PARSE|DATATYPE"):
            sync.sync_changes(spark, source, root, utc(2024, 4, 1))
    assert spark_rows(sync.current_rows(spark, root)) == before
    sync.sync_changes(spark, source, root, utc(2024, 4, 1))
    assert spark_rows(sync.current_rows(spark, root)) == whole
