"""Change history laws, lookup versions, retention, masking and encryption."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from txnrisk.context import utc
from txnrisk.operators import governance, history
from txnrisk.operators.diff import table_diff
from txnrisk.plans import jobs
from txnrisk.plans.settings import DEFAULTS
from txnrisk.session import read_table, workspace
from txnrisk.sources.lookup import read_lookup
from txnrisk.schema import SOURCE_COLUMNS


def test_scd2_second_application_changes_nothing(spark, small):
    first, second = jobs._snapshots(spark, small)
    h1 = history.open_history(first, DEFAULTS.first_snapshot_at)
    h2 = history.apply_snapshot(h1, second, DEFAULTS.second_snapshot_at)
    h3 = history.apply_snapshot(h2, second, DEFAULTS.second_snapshot_at)
    assert table_diff(h2, h3).count() == 0
    # One open version per id, and every closed version ends at the snapshot.
    assert h2.where("is_current").groupBy("id").count().where("count > 1").count() == 0
    assert h2.where("NOT is_current AND valid_to <> timestamp'2024-04-15 00:00:00'").count() == 0


def test_as_of_between_snapshots_is_first_snapshot(spark, small):
    first, _ = jobs._snapshots(spark, small)
    h = jobs.scd2_snapshot(spark, small)
    at = history.as_of(h, utc(2024, 4, 10))
    want = first.select(*at.columns)
    assert table_diff(at, want).count() == 0


def test_expiry_keeps_reads_from_cutoff(spark, small):
    h = jobs.scd2_snapshot(spark, small)
    now = utc(2024, 5, 20)
    expired = history.expire(h, now, 720)
    for t in (utc(2024, 4, 20), utc(2024, 5, 1)):
        assert table_diff(history.as_of(h, t), history.as_of(expired, t)).count() == 0


def test_lookup_history_intervals(spark):
    seed = spark.createDataFrame(
        [
            ("E1", "PERSON", "n", "BR", "retail", "", "2023-01-01 00:00:00"),
            ("E1", "PERSON", "n", "BR", "sme", "", "05/06/2023 10:00"),
            ("E1", "PERSON", "n", "BR", "sme", "", "05/06/2023 10:00"),
            ("E2", "COMPANY", "m", None, "corporate", "", "bad"),
        ],
        "entity_id string, entity_type string, legal_name string, country_code string, segment string, created_at string, updated_at string",
    )
    got = [(r["segment"], r["valid_from"], r["valid_to"], r["is_current"]) for r in history.lookup_history(seed).orderBy("valid_from").collect()]
    assert got == [
        ("retail", dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 5, 10), False),
        ("sme", dt.datetime(2023, 6, 5, 10), None, True),
    ]


def test_lookup_history_rejects_conflicting_versions(spark):
    seed = spark.createDataFrame(
        [("E1", "PERSON", "n", "BR", "a", "", "2023-01-01 00:00:00"), ("E1", "PERSON", "n", "BR", "b", "", "2023-01-01T00:00:00")],
        "entity_id string, entity_type string, legal_name string, country_code string, segment string, created_at string, updated_at string",
    )
    with pytest.raises(history.ConflictingVersionsError):
        history.lookup_history(seed)


def test_lookup_history_rejects_versions_differing_in_creation_time(spark):
    seed = spark.createDataFrame(
        [("E1", "PERSON", "n", "BR", "a", "2020-01-01 00:00:00", "2023-01-01 00:00:00"), ("E1", "PERSON", "n", "BR", "a", "", "2023-01-01 00:00:00")],
        "entity_id string, entity_type string, legal_name string, country_code string, segment string, created_at string, updated_at string",
    )
    with pytest.raises(history.ConflictingVersionsError):
        history.lookup_history(seed)


def test_retention_classes(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 2, 14, 23),), (dt.datetime(2024, 2, 15),), (dt.datetime(2030, 2, 15),), (None,)], "transaction_date timestamp"
    )
    got = [r["retention_class"] for r in governance.retention(df, utc(2031, 2, 15)).collect()]
    assert got == ["expired", "archive", "keep", "keep"]


def test_mask_tokens_are_hmac_and_keep_joins(spark, small):
    key = b"mask-key-0001"
    src = read_table(spark, small, "txn_source").select(*SOURCE_COLUMNS)
    masked = governance.mask_columns(src, key)
    r = masked.where(F.col("id").isNotNull()).first()
    original = src.where(F.col("id").isNotNull()).first()
    assert r["id"] == hmac.new(key, original["id"].encode(), hashlib.sha256).hexdigest()
    assert all(v == "****" for v in (r["metadata"] or {}).values())
    # Joining on tokens matches joining on the originals.
    reload = governance.mask_columns(read_table(spark, small, "txn_reload").select(*SOURCE_COLUMNS), key)
    plain = src.join(read_table(spark, small, "txn_reload").select("id"), "id").count()
    assert masked.join(reload.select("id"), "id").count() == plain


def test_encryption_round_trip_and_wrong_key(spark, small):
    out = jobs.encrypt_columns(spark, small)
    src = read_table(spark, small, "txn_source")
    bad = out.join(src.select("id", "amount", "entity_id"), "id").where(
        ~F.col("amount_dec").eqNullSafe(F.col("amount")) | ~F.col("entity_dec").eqNullSafe(F.col("entity_id"))
    )
    assert bad.count() == 0
    plain_inside = out.where(F.col("entity_enc").isNotNull()).where(F.instr(F.col("entity_enc").cast("string"), F.col("entity_dec")) > 0)
    assert plain_inside.count() == 0
    # Decrypting with another key must fail; collecting the values forces
    # every decryption to run.
    wrong = governance.decrypt_columns(out.where(F.col("entity_enc").isNotNull()), b"0" * 32, {"entity_enc": ("x", "string")})
    with pytest.raises(Exception):
        wrong.select("x").collect()


def test_ciphertexts_of_single_characters_do_not_contain_them(spark):
    key = b"0" * 32
    # Made-up values for the test: one character, empty, null.
    values = spark.range(3000).select(F.element_at(F.array(F.lit(" "), F.lit("7"), F.lit("")), (F.col("id") % 3 + 1).cast("int")).alias("v"))
    values = values.unionByName(spark.createDataFrame([(None,)], "v string"))
    sealed = governance.encrypt_columns(values, key, {"v": "enc"})
    rows = governance.decrypt_columns(sealed, key, {"enc": ("dec", "string")}).collect()
    assert len(rows) == 3001 and all(r.dec == r.v for r in rows)
    assert [r.enc for r in rows if r.v is None] == [None]
    assert not [r for r in rows if r.v and r.v.encode() in bytes(r.enc)]


def test_lookup_seed_csv_types_times(spark):
    folder = workspace(spark, "test-seed")
    path = folder.replace("file:", "")
    os.makedirs(path)
    # Made-up seed rows for the test.
    with open(os.path.join(path, "entities.csv"), "w") as fh:
        fh.write("entity_id,entity_type,legal_name,country_code,segment,created_at,updated_at\n")
        fh.write("E1,PERSON,Ana Lima,br, Retail ,2021-10-09 10:12:34,05/06/2023 10:00\n")
        fh.write("E2,COMPANY,Beta Ltda,,sme,,2023-07-31T00:00:00\n")
    rows = sorted(read_lookup(spark, folder).collect(), key=lambda r: r["entity_id"])
    assert rows[0]["created_at"] == dt.datetime(2021, 10, 9, 10, 12, 34)
    assert rows[0]["updated_at"] == dt.datetime(2023, 6, 5, 10, 0)
    assert rows[0]["segment"] == " Retail " and rows[0]["country_code"] == "br"
    assert rows[1]["created_at"] is None and rows[1]["updated_at"] == dt.datetime(2023, 7, 31)
