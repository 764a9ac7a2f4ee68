"""Fingerprint documents by closed syncmers, with SQL functions only.

A run of three words is a closed syncmer if the word with the smallest hash
stands first or last in it. Whether a run is chosen depends on its own words
alone, so an edit changes only the anchors that touch it. A fingerprint is the
sorted list of a text's smallest anchor hashes; two fingerprints are as alike
as the share of the smallest anchors of both texts together that both have.

Defined results: a null text counts as empty. A text without a syncmer (of fewer
than three words, or three with the smallest in the middle) is one anchor as it
stands. Equal texts have equal fingerprints and are alike to 1.0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

SIZE = 64


def let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with ``value`` computed once, even if it is used for every element of an array."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def anchors(text: Column) -> Column:
    """Hashes of the closed syncmers of a text, in order of position, or of the whole text if it has none."""

    def chosen(words: Column) -> Column:
        def run(first: Column, i: Column) -> Column:
            middle, last = F.get(words, i + 1), F.get(words, i + 2)
            return F.when((middle >= first) | (middle >= last), F.shiftright(F.xxhash64(first, middle, last), 32).cast("int"))

        return F.filter(F.transform(words, run), lambda x: x.isNotNull())

    words = F.transform(F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    whole = F.array(F.shiftright(F.xxhash64(text), 32).cast("int"))
    return let(let(words, chosen), lambda found: F.when(F.size(found) > 0, found).otherwise(whole))


def fingerprint(text: Column) -> Column:
    """The smallest distinct anchor hashes of a text that is not null, sorted."""
    return F.slice(F.sort_array(F.array_distinct(anchors(text))), 1, SIZE)


def likeness(one: Column, other: Column) -> Column:
    """Share of the smallest anchors of both fingerprints that both have: estimates the Jaccard likeness of the anchor sets."""
    smallest = F.slice(F.sort_array(F.array_union(one, other)), 1, SIZE)
    return let(smallest, lambda s: F.size(F.array_intersect(F.array_intersect(s, one), other)) / F.size(s))


def as_text(prints: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each anchor."""
    return F.array_join(F.transform(prints, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Each row with ``next``: the ``columns`` of the row with the next higher ``doc_id``, or of the first row after the last.

    Rows are dealt by ranges of ids, cut at ids that occur, so the row after a
    range's last one is known: it starts the next range. Equal ids follow in the
    order of ``columns``, and null ids come last.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()
    bounds = sorted({cuts[0], *cuts[1]}) if cuts[0] is not None else []
    limits = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<bigint>")
    last = F.lit(max(len(bounds) - 1, 0))
    dealt = docs.withColumn("part", F.when(F.col("doc_id").isNull(), last).otherwise(F.size(F.filter(limits, lambda b: b <= F.col("doc_id"))) - 1))
    in_order = [F.col("doc_id").asc_nulls_last(), *columns]
    # One row for each range.
    firsts = (
        dealt.where(F.col("doc_id").isin(bounds))
        .groupBy(F.pmod(F.col("part") - 1, F.lit(max(len(bounds), 1))).alias("part"))
        .agg(F.min(F.struct(*columns)).alias("first"))
    )
    follower = F.lead(F.struct(*columns)).over(Window.partitionBy("part").orderBy(*in_order))
    return (
        dealt.withColumn("follower", follower)
        .join(F.broadcast(firsts), "part", "left")
        .withColumn("next", F.coalesce("follower", "first"))
        .drop("part", "follower", "first")
    )


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy, whose last quarter comes from the start of the next document.

    Returns the ids, lengths and fingerprints, and how alike a document's
    fingerprint is to that of its edited copy and of the next document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("prints", fingerprint(F.col("text")))
    changed = F.floor(F.col("n_chars") / 4).cast("int")
    edited = (
        with_next(texts, ["text", "prints"])
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn(
            "edited",
            F.concat(
                F.substring("text", F.lit(1), (F.col("n_chars") - changed).cast("int")),
                F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), changed),
            ),
        )
        .withColumn("edited_prints", fingerprint(F.col("edited")))
    )
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("prints")).alias("fingerprint"),
        as_text(F.col("edited_prints")).alias("edited_fingerprint"),
        likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        F.coalesce(likeness(F.col("prints"), F.col("next.prints")), F.lit(0.0)).alias("near_next"),
    )
