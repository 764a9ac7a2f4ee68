"""Delete runs of lines that stand earlier in the corpus.

Every document becomes a sequence of its lines. A distributed suffix array
orders the suffixes of these sequences by prefix doubling: a suffix's rank by
its first lines follows from its rank by half of them and the rank, by the other
half, of the suffix that begins there. Suffixes of equal rank share that prefix
and form an interval of the array; the first of them in the corpus keeps its
lines, and the others' copies are deleted. A suffix that no other shares its
prefix with leaves the array.

A run is deleted if it has at least ``words`` words. Each line of such a run lies
in a part of it that has as many words and no more lines than that, since every
line has a word. So intervals of prefixes of up to ``words`` lines show the whole
of every maximal run, however long it is.

Deleting most of a document's lines would leave a fragment of a near copy. With
``least_left``, documents that would keep a smaller share of their words stay
whole, so that a later comparison of whole documents can drop or keep them.

The order of the corpus is that of ``doc_id``, then of the text, then of the lines.

Defined results: null texts stay null. Documents that lose all their lines have
an empty text. Lines are compared without surrounding spaces; blank lines are
skipped, neither compared nor deleted. Rows with null ids come last. Rows equal
in id and text are one document and are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def ranked(suffixes: DataFrame, *prefix: str) -> DataFrame:
    """Suffixes that share their ``prefix`` with others: the interval's ``rank`` in the array, and its ``first`` suffix."""
    # Partial aggregation finds the first of a frequent line's suffixes without gathering them.
    intervals = suffixes.groupBy(*prefix).agg(F.min(F.struct("row", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    intervals = intervals.orderBy(*prefix).select(*prefix, "first", F.monotonically_increasing_id().alias("rank")).checkpoint()
    return suffixes.join(intervals, list(prefix)).select("row", "line", "size", "places", "first", "rank").checkpoint()


def repeated_lines(lines: DataFrame, words: int) -> DataFrame:
    """``row`` and ``place`` of every line that a later copy of a repeated run covers.

    ``lines`` has a document's key ``row`` (in corpus order), the line's number
    ``line`` without blank lines and its ``places`` (one) with them, the content
    hash ``name`` and the number of words ``size``.
    """
    often = lines.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    by_length = {1: ranked(lines.join(often, "name").distinct().checkpoint(), "name")}
    for length in range(2, words + 1):
        half = 1 << ((length - 1).bit_length() - 1)
        rest = by_length[length - half].select("row", (F.col("line") - half).alias("line"), F.col("rank").alias("next"), F.col("size").alias("more"), F.col("places").alias("after"))
        whole = [(F.col("size") + F.col("more")).alias("size"), F.concat("places", "after").alias("places")]
        longer = by_length[half].join(rest, ["row", "line"]).select("row", "line", *whole, F.col("rank").alias("start"), "next")
        by_length[length] = ranked(longer, "start", "next")
    gone = None
    for suffixes in by_length.values():
        later = suffixes.where((F.struct("row", "line") != F.col("first")) & (F.col("size") >= words))
        covered = later.select("row", F.explode("places").alias("place"))
        gone = covered if gone is None else gone.union(covered)
    return gone.distinct()


def place_of(doc_id: str) -> Column:
    """Where a document stands in the corpus; equal only for equal rows."""
    return F.struct(F.col(doc_id).isNull().alias("last"), F.col(doc_id).alias("id"), F.xxhash64("text").alias("text"))


def remove_repeated_lines(docs: DataFrame, words: int = 5, least_left: float = 0.0) -> DataFrame:
    """Every document, with all its columns, without lines that repeat earlier ones."""
    place = place_of("doc_id")
    numbered = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(F.trim(x).alias("content"), i.alias("place"))), lambda s: s.content != "")
    lines = docs.select(place.alias("row"), F.posexplode(numbered).alias("line", "of")).select("row", "line", "of.*")
    lines = lines.select("row", "line", F.array("place").alias("places"), F.xxhash64("content").alias("name"), F.size(F.split("content", r"\s+")).alias("size"))
    gone = repeated_lines(lines, words).groupBy("row").agg(F.collect_list("place").alias("gone_lines"))
    gone = gone.select(F.col("row").alias("gone_row"), "gone_lines")

    def without_gone(cut: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(cut) - 1), F.col("gone_lines"))
        return F.array_join(F.transform(kept, lambda i: F.get(cut, i)), "\n")

    # The outer transform holds the lines, so that the text is cut once and not for each of them.
    text = F.get(F.transform(F.array(F.split("text", "\n")), without_gone), 0)
    text = F.when(F.trim(F.replace(text, F.lit("\n"))) == "", "").otherwise(text)
    stays = F.col("gone_lines").isNull() | ((word_count(text) < least_left * word_count(F.col("text"))) if least_left else F.lit(False))
    joined = docs.join(gone, place == F.col("gone_row"), "left")
    return joined.select(*(F.when(stays, F.col("text")).otherwise(text).alias("text") if c == "text" else docs[c] for c in docs.columns))


def word_count(text: Column) -> Column:
    """Words of a text, between white space."""
    return F.size(F.array_remove(F.split(text, r"\s+"), ""))
