"""Ready-made corpus jobs over a folder of tables.

Each function takes a session and a folder that holds ``documents``,
``labels``, ``benchmark`` and ``conversations`` as ``<name>.parquet``, and applies
one operator to the whole table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from txnrisk.llm import alignment, chat, decontamination, filter_audit, fingerprints, fm_dedup, language_model, line_dedup, mixing, near_dedup, personal_data, quality, suffix_dedup


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table by name."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ratings(labels: DataFrame) -> DataFrame:
    """Grades of labelled documents: 0 toxic, 1 poor, 2 good; none where a label that decides is missing."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))


def n_removed() -> Column:
    """Symbols in the removed ranges of a document."""
    return F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x.stop - x.start).alias("n_removed")


def byte_digests(cleaned: DataFrame) -> DataFrame:
    """Bytes of each document before, bytes and runs removed, and SHA-256 of those left."""
    n_bytes = (F.length("text") + n_removed()).alias("n_bytes")
    return cleaned.select(F.col("doc_id").cast("long"), n_bytes, n_removed(), F.size("removed").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))


def word_digests(cleaned: DataFrame) -> DataFrame:
    """Words of each document before, words removed, and SHA-256 of those left, joined by single spaces."""
    left = F.when(F.col("text") == "", 0).otherwise(F.length("text") - F.length(F.replace("text", F.lit(" "))) + 1)
    return cleaned.select(F.col("doc_id").cast("long"), (left + n_removed()).alias("n_words"), n_removed(), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that the graded-rating model accepts, with their expected grade and chance of the best grade."""
    docs = table(spark, tables_dir, "documents")
    model = quality.train(docs, ratings(table(spark, tables_dir, "labels")))
    return quality.grade(docs.select("doc_id", "source", "text"), model).where("kept").drop("text")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of each document without the 50-byte strings of earlier documents."""
    return byte_digests(suffix_dedup.remove_repeated_bytes(table(spark, tables_dir, "documents")))


def language_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that languages are less uneven."""
    return mixing.mix(table(spark, tables_dir, "documents"), "lang").drop("text")


def documents_without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of each document without the 13-word sequences of earlier documents."""
    return word_digests(fm_dedup.remove_repeated_words(table(spark, tables_dir, "documents")))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, and how alike they are."""
    return fingerprints.compare_edits(table(spark, tables_dir, "documents"))


def participant_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once for each participant, with the ranges to learn."""
    return chat.rotate_views(table(spark, tables_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the runs of lines that stand earlier in the corpus."""
    return line_dedup.remove_repeated_lines(table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document; one in seven, chosen by a checksum of the id, is not learned from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return language_model.score(table(spark, tables_dir, "documents"), held_out)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80% alike."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"), words=2)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's tokens by two tokenizers: how many, how they group and link, and how common their links are."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    aligned = alignment.align(docs, folder / "byte_bpe_50k.json", folder / "piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    scored = alignment.score_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language, step by step, in each of their 120 orders."""
    masks = filter_audit.document_masks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return filter_audit.audit(masks, "ABCDE")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data; counts and digest are of the spans found by their form alone."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text"))
    known = F.filter("spans", lambda s: ~s.by_pattern)
    kinds = F.transform(known, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(written_spans(known), 256).alias("base_sha256"), written_spans(F.col("spans")).alias("spans"))


def written_spans(spans: Column) -> Column:
    """Spans in the form ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
