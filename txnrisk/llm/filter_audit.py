"""Show what each filter of a chain removes, in every order the chain can have.

A document fails some of the filters; which ones, and whether it is good or
toxic, is its mask. The mask alone decides what every step of every order does
to the document, so each mask has one wide integer that holds all outcomes of
all steps in fields of 64 bits (600 steps for five filters). Adding integers
adds all fields at once, and no field can overflow: it counts documents.

Spark counts the documents of each part and mask, so that a part sends one row
per mask to the task that adds its integers, however many documents it has.

Defined results: a null part or text counts as empty. A document fails the copy
filter if a row with a smaller ``doc_id`` has the same text; rows without an id
never do, and rows equal in both count alike. Repeated labels of a document
count once, if any of them is set. An empty table gives no row.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

SPACES = r"[\x20\x09-\x0D]+"
OUTCOMES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
#: Seven filters would already need integers of 1.7 MB for each of 512 masks.
MOST_FILTERS = 6


@lru_cache
def orders_of(filters: int) -> np.ndarray:
    """All orders of the filters' numbers, one a row."""
    return np.array(list(permutations(range(filters))))


@lru_cache(maxsize=256)
def outcomes_of(mask: int, filters: int) -> int:
    """What happens to one document at each step of each order, packed into one integer.

    The lowest bits of the mask are the filters that the document fails; the next two say good and toxic.
    """
    orders = orders_of(filters)
    fails = (mask >> orders) & 1
    gone = np.maximum.accumulate(fails, axis=1)
    removed = gone.copy()
    removed[:, 1:] -= gone[:, :-1]
    alone = fails if (mask & ((1 << filters) - 1)).bit_count() == 1 else np.zeros_like(fails)
    good, toxic = mask >> filters & 1, mask >> (filters + 1) & 1
    fields = np.stack([1 - gone, removed, fails - removed, alone, removed * good, removed * toxic], axis=2)
    return int.from_bytes(fields.astype("<u8").tobytes(), "little")


def audit(masks: DataFrame, filters: str) -> DataFrame:
    """Counts of documents for each ``part``, order of filters and step.

    ``masks`` has ``part`` and ``mask``, one row per document; ``filters`` names the mask's bits, one letter each,
    lowest bit first. ``shapley`` sums over all orders what the step's filter removes.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters can be audited in every order")

    def unpacked(rows: pd.DataFrame) -> pd.DataFrame:
        orders = orders_of(len(filters))
        total = sum(n * outcomes_of(mask, len(filters)) for mask, n in zip(rows["mask"].tolist(), rows["n"].tolist(), strict=True))
        counts = np.frombuffer(total.to_bytes(8 * orders.size * len(OUTCOMES), "little"), "<i8").reshape(-1, len(OUTCOMES))
        out = pd.DataFrame(counts, columns=OUTCOMES)
        names = ["".join(filters[i] for i in order) for order in orders]
        out.insert(0, "step", np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)))
        out.insert(0, "filter_order", np.repeat(names, len(filters)))
        out.insert(0, "part", rows["part"].iloc[0])
        out["shapley"] = out.groupby(orders.ravel())["removed"].transform("sum")
        return out

    counts = ", ".join(f"{name} long" for name in [*OUTCOMES, "shapley"])
    return masks.groupBy("part", "mask").agg(F.count("*").alias("n")).groupBy("part").applyInPandas(unpacked, f"part string, filter_order string, step int, {counts}")


def text_failures(text: Column, least_words: int, least_distinct: int, most_capitals: int, symbols: str) -> list[Column]:
    """Whether a text is too short, repeats its words, has too many capitals (both in percent) or holds a symbol."""
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [
        F.size(words) < least_words,
        100 * F.size(F.array_distinct(words)) < least_distinct * F.size(words),
        100 * capitals > most_capitals * F.length(text),
        text.rlike(symbols),
    ]


def packed(flags: list[Column]) -> Column:
    """One number of all flags, the first as the lowest bit; null counts as false."""
    return sum((F.coalesce(flag, F.lit(False)).cast("int") * (1 << i) for i, flag in enumerate(flags)), F.lit(0))


def document_masks(
    docs: DataFrame, labels: DataFrame, part: str = "lang", least_words: int = 200, least_distinct: int = 50, most_capitals: int = 3, symbols: str = "[#$%&*|]"
) -> DataFrame:
    """``part`` and ``mask`` of every document for five filters: the four of its text, then copies of earlier documents."""
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(text, least_words, least_distinct, most_capitals, symbols)
    # The texts are read once; what is left of them are small rows.
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), packed(failures).alias("fails"), F.sha2(text, 256).alias("text")).checkpoint()
    # A first document is found by its text and id, so the rows of one frequent text spread over all tasks.
    first = rows.groupBy("text").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("first", F.lit(True))
    judged = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    mask = F.col("fails") + 16 * packed([copy, F.col("good"), F.col("toxic")])
    return rows.join(first, ["text", "doc_id"], "left").join(judged, "doc_id", "left").select("part", mask.alias("mask"))
