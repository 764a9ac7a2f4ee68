"""Governance: retention classes, pseudonymisation and column encryption."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.crypto import decrypt_text, encrypt_text, hmac_sha256_hex


def _years_before(at: dt.datetime, years: int) -> dt.datetime:
    try:
        return at.replace(year=at.year - years)
    except ValueError:  # 29 February in a year without it
        return at.replace(year=at.year - years, day=28)


def retention(df: DataFrame, as_of: dt.datetime, archive_years: int = 1, expire_years: int = 7, ts: str = "transaction_date") -> DataFrame:
    """Add ``retention_class``: 'expired' before as-of minus ``expire_years``,
    'archive' before as-of minus ``archive_years``, else 'keep' (also for a
    null time)."""
    expire_at = F.lit(_years_before(as_of, expire_years)).cast("timestamp")
    archive_at = F.lit(_years_before(as_of, archive_years)).cast("timestamp")
    cls = (
        F.when(F.col(ts) < expire_at, F.lit("expired"))
        .when(F.col(ts) < archive_at, F.lit("archive"))
        .otherwise(F.lit("keep"))
    )
    return df.withColumn("retention_class", cls)


def write_by_retention(labelled: DataFrame, path: str) -> DataFrame:
    """Write rows partitioned by retention class, so archive and expired rows
    lie apart from kept ones; returns the count per class for the audit log."""
    labelled.write.mode("errorifexists").partitionBy("retention_class").parquet(path)
    spark = labelled.sparkSession
    return spark.read.parquet(path).groupBy("retention_class").agg(F.count(F.lit(1)).alias("rows"))


def mask_columns(df: DataFrame, secret: bytes, tokenize: tuple[str, ...] = ("id", "entity_id"), redact_maps: tuple[str, ...] = ("metadata",), mask: str = "****") -> DataFrame:
    """Replace identifiers by keyed HMAC-SHA-256 tokens (equal inputs give
    equal tokens, so joins still match) and every value of the chosen maps by
    ``mask``, keeping their keys. Nulls stay null."""
    replaced = {c: hmac_sha256_hex(F.col(c), secret) for c in tokenize}
    replaced.update({c: F.transform_values(F.col(c), lambda k, v: F.lit(mask)) for c in redact_maps})
    return df.withColumns(replaced)


def encrypt_columns(df: DataFrame, key: bytes, columns: dict[str, str]) -> DataFrame:
    """Add AES-GCM ciphertexts: ``columns`` maps a source column to the name
    of its ciphertext column. Values are encrypted as their plain text."""
    return df.withColumns({enc: encrypt_text(F.col(src).cast("string"), key) for src, enc in columns.items()})


def decrypt_columns(df: DataFrame, key: bytes, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Add decrypted columns: ``columns`` maps a ciphertext column to the
    (output name, Spark type) of its plain value."""
    return df.withColumns({out: decrypt_text(F.col(enc), key).cast(typ) for enc, (out, typ) in columns.items()})
