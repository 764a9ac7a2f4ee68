"""Clean a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept and the folder of
tables, and returns documents; the last one adds how often to use each.
``run`` stores every stage's result as Parquet under the session's checkpoint
folder, so a lost executor or a later failure does not repeat earlier stages.

Defined results: documents with a null or empty text are graded like any other
and stay if the model accepts them. Of rows equal in id and text, one stays. Rows
with a null id, and different texts under one id, are each judged on their own.
An empty table gives an empty result, and without any labels every document
passes the first stage. Other columns are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from txnrisk.llm import decontamination, line_dedup, mixing, near_dedup, quality
from txnrisk.llm.queries import ratings, table
from txnrisk.session import workspace


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that the graded ratings say are toxic or poor."""
    try:
        model = quality.train(docs, ratings(table(spark, tables_dir, "labels")))
    except quality.NothingToLearn:
        return docs
    return quality.select_good(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete runs of lines that stand earlier in the corpus, and count the characters left.

    A document that would lose over four fifths of its words is a copy as a whole; the next stage decides on it.
    """
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return line_dedup.remove_repeated_lines(docs, least_left=0.2).withColumn("n_chars", length)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document, by id, of each group of near-duplicates."""
    place = line_dedup.place_of("doc_id")
    groups = near_dedup.near_duplicates(docs.select(place.alias("doc_id"), "text"))
    # Rows equal in id and text have the same place, and are kept or not together.
    rows = groups.groupBy(F.col("doc_id").alias("_place")).agg(F.first("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1").checkpoint()
    single = docs.join(rows, place == F.col("_place"), "left_anti")
    repeated = docs.join(rows.where("kept"), place == F.col("_place"), "left_semi").dropDuplicates(["doc_id", "text"])
    return single.union(repeated)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that contain a benchmark item."""
    return decontamination.decontaminate(docs, table(spark, tables_dir, "benchmark"))


def balance_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the ``rate`` at which to use each document for a less uneven mix of languages; drop those never used."""
    return mixing.mix(docs, "lang").where("rate > 0")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_leaked),
    ("source mixing", balance_languages),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = table(spark, tables_dir, "documents")
    folder = workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
