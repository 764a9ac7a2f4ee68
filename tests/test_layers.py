"""Stored layers: day replacement, merge, schema evolution, compaction,
partition pruning and multiset comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from txnrisk.operators.diff import table_diff
from txnrisk.operators.layout import clustered_rewrite
from txnrisk.session import workspace
from txnrisk.sources import layers


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id string, processing_date date, entity_type string, amount int, meta map<string,string>")


D1, D2 = dt.date(2024, 2, 15), dt.date(2024, 2, 16)


def test_write_day_replaces_whole_day_and_keeps_others(spark):
    root = f"{workspace(spark, 'test-day')}/layer"
    layers.write_day(_rows(spark, [("a", D1, "PERSON", 1, {}), ("b", D1, "COMPANY", 2, {})]), root, D1)
    layers.write_day(_rows(spark, [("c", D2, "COMPANY", 3, {})]), root, D2)
    # The day again, now without any COMPANY row.
    layers.write_day(_rows(spark, [("a", D1, "PERSON", 5, {}), ("n", D1, None, 6, {})]), root, D1)
    back = spark.read.option("basePath", root).parquet(root)
    got = sorted((r["id"], str(r["processing_date"]), r["entity_type"], r["amount"]) for r in back.collect())
    assert got == [("a", "2024-02-15", "PERSON", 5), ("c", "2024-02-16", "COMPANY", 3), ("n", "2024-02-15", None, 6)]
    assert not os.path.exists(layers.day_path(root, D1).replace("file:", "") + "/entity_type=COMPANY")


def test_read_layer_prunes_partitions(spark):
    root = f"{workspace(spark, 'test-prune')}/layer"
    layers.write_days(_rows(spark, [("a", D1, "P", 1, {}), ("b", D2, "P", 2, {})]), root)
    df = spark.read.schema("id string, amount int, processing_date date, entity_type string").option("basePath", root).parquet(root)
    df = df.where(F.col("processing_date") == F.lit(D1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(processing_date" in plan
    assert [r["id"] for r in df.collect()] == ["a"]


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    schema = "id string, v int, m map<string,string>"
    target = spark.createDataFrame([("a", 1, {"x": "1"}), ("a", 1, {"x": "1"}), ("b", 2, None), (None, 3, {})], schema)
    source = spark.createDataFrame([("a", 10, {"y": "2"}), ("c", 30, {}), ("c", 30, {}), (None, 4, {})], schema)
    merged = layers.upsert(target, source, ["id"])
    got = sorted((r["id"] or "", r["v"]) for r in merged.collect())
    assert got == [("", 3), ("", 4), ("a", 10), ("a", 10), ("b", 2), ("c", 30)]
    again = layers.upsert(merged, source, ["id"])
    assert table_diff(merged, again).count() == 0


def test_upsert_of_a_row_without_key_ignores_load_stamps(spark):
    schema = "id string, v int, loaded int"
    target = spark.createDataFrame([(None, 3, 1), (None, 4, 1)], schema)
    merged = layers.upsert(target, spark.createDataFrame([(None, 3, 2), (None, 5, 2)], schema), ["id"], stamps=("loaded",))
    assert sorted((r["v"], r["loaded"]) for r in merged.collect()) == [(3, 2), (4, 1), (5, 2)]


def test_upsert_rejects_two_versions_of_a_key(spark):
    schema = "id string, v int"
    target = spark.createDataFrame([("a", 1)], schema)
    source = spark.createDataFrame([("a", 2), ("a", 3)], schema)
    with pytest.raises(layers.DuplicateKeyError):
        layers.upsert(target, source, ["id"]).collect()


def test_schema_evolving_append(spark):
    path = f"{workspace(spark, 'test-evolve')}/t"
    layers.append_evolving(spark.createDataFrame([("a", 1)], "id string, v int"), path)
    layers.append_evolving(spark.createDataFrame([("b", 2, "web")], "id string, v int, channel string"), path)
    got = sorted(tuple(r) for r in layers.read_evolving(spark, path).select("id", "v", "channel").collect())
    assert got == [("a", 1, None), ("b", 2, "web")]


def test_compact_keeps_rows_and_bounds_files(spark):
    src = f"{workspace(spark, 'test-compact')}/small"
    rows = [(f"r{i}", D1 if i % 3 else D2, "P" if i % 2 else "C", i, {}) for i in range(300)]
    layers.write_days(_rows(spark, rows), src, max_records_per_file=10)
    dst = f"{workspace(spark, 'test-compact')}/big"
    schema = spark.read.parquet(src).schema
    layers.compact(spark, src, dst, 100, schema=schema)
    before = spark.read.parquet(src)
    after = spark.read.parquet(dst)
    assert table_diff(before.select(sorted(before.columns)), after.select(sorted(after.columns))).count() == 0
    for r in layers.partition_summary(after).collect():
        assert 1 <= r["files"] <= math.ceil(r["rows"] / 100)


def test_compact_shares_a_large_partition_between_tasks(spark):
    src, dst = (f"{workspace(spark, 'test-compact')}/{name}" for name in ("small", "big"))
    layers.write_days(_rows(spark, [(f"r{i}", D1, "P", i, {}) for i in range(20_000)]), src, max_records_per_file=900)
    layers.compact(spark, src, dst, 1_000, schema=spark.read.parquet(src).schema)
    files = spark.read.parquet(dst).groupBy("_metadata.file_path").count().collect()
    assert 8 <= len(files) <= 20 and sum(f["count"] for f in files) == 20_000


def test_clustered_rewrite_keeps_rows(spark):
    base = workspace(spark, "test-cluster")
    rows = [(f"T{i}", dt.datetime(2024, 1, 1 + i % 28, i % 24), f"ENT{i % 7:06d}", "P", D1) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, transaction_date timestamp, entity_id string, entity_type string, processing_date date")
    clustered_rewrite(df, f"{base}/out", rows_per_file=50)
    back = spark.read.parquet(f"{base}/out").select(*df.columns)
    assert table_diff(df, back).count() == 0


def test_table_diff_multiset_semantics(spark):
    schema = "id string, m map<string,string>, f array<string>"
    left = spark.createDataFrame([("a", {"x": "1", "y": "2"}, ["p", "q"]), ("a", {"x": "1", "y": "2"}, ["p", "q"]), ("b", None, None)], schema)
    right = spark.createDataFrame([("a", {"y": "2", "x": "1"}, ["p", "q"]), ("b", None, None), ("c", {}, [])], schema)
    got = sorted((r["id"], r["side"], r["copies"]) for r in table_diff(left, right).collect())
    assert got == [("a", "left", 1), ("c", "right", 1)]
    assert table_diff(left, left).count() == 0
