"""Grade documents with an ordinal regression on hashed text.

Ratings are ordered grades 0, 1, 2, ... The cumulative-link model shares one
weight per hashed feature between all grades and cuts the resulting score at
ordered thresholds: ``P(grade <= k) = sigmoid(threshold_k - score)``. Features
are the distinct lower-case words and runs of symbols of a text, and its shape.

The model is fitted on at most ``max_rows`` rated documents, chosen by a hash
of their id; every document is scored whole.

Defined results: null and empty texts have no feature and get the model's prior.
Ratings without a grade, and those of unknown documents, are left out. With no
rated document at all there is no model and ``train`` raises ``NothingToLearn``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from txnrisk.llm.tokens import blocks, texts_of, words_of

#: 0: letters, digits and all of other alphabets; 1: white space; 2: symbols.
KINDS = np.array([0 if c >= 128 or chr(c).isalnum() else 1 if c in (32, *range(9, 14)) else 2 for c in range(256)], np.uint8)
FEATURES = 1 << 20


class NothingToLearn(ValueError):
    """There are no rated documents of more than one grade."""


class GradeModel(NamedTuple):
    """Weight of each hashed feature, and the thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def features_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each document, and where each document's begin.

    Beside the words, three features give a text's shape: the eighths of its
    words that are symbols, repeat the word before, or are written in capitals.
    """
    texts = texts_of(column)
    words = words_of(texts, lower=True, kinds=KINDS)
    count = np.diff(words.offsets)
    doc = np.repeat(np.arange(len(column)), count)
    again = np.zeros(len(doc), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])
    first, last = texts.data[words.starts], texts.data[words.ends - 1]
    capital = (first >= 65) & (first <= 90) & (last >= 65) & (last <= 90)
    shape = [np.bincount(doc[x], minlength=len(column)) * 8 // np.maximum(count, 1) for x in (KINDS[first] == 2, again, capital)]
    ids = [words.hashes % np.uint64(FEATURES), *((s + 9 * i).astype(np.uint64) for i, s in enumerate(shape))]
    rows = np.concatenate([doc, *[np.flatnonzero(count >= 0)] * len(shape)]).astype(np.uint64)
    pairs = np.unique(rows * np.uint64(FEATURES) + np.concatenate(ids))
    starts = np.searchsorted(pairs, np.arange(len(column) + 1, dtype=np.uint64) * np.uint64(FEATURES))
    return (pairs % np.uint64(FEATURES)).astype(np.int32), starts


def scores_of(features: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each document's features."""
    total = np.append(0.0, np.cumsum(weights[features], dtype=np.float64))
    return total[starts[1:]] - total[starts[:-1]]


def at_least(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of each grade above the lowest, or a better one: one column for each threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - scores[:, None], -50, 50)))


def fit(features: np.ndarray, starts: np.ndarray, grades: np.ndarray, penalty: float = 2e-4, steps: int = 300, least: int = 10) -> GradeModel:
    """Maximise the penalised likelihood by Adam; features in fewer than ``least`` documents stay out."""
    seen = np.bincount(features, minlength=FEATURES)
    names = np.flatnonzero(seen >= least)
    number = np.full(FEATURES, -1, np.int64)
    number[names] = np.arange(len(names))
    row = np.repeat(np.arange(len(grades)), np.diff(starts))[number[features] >= 0]
    column = number[features][number[features] >= 0]
    n, cuts = len(grades), int(grades.max())
    share = np.clip([(grades > k).mean() for k in range(cuts)], 1e-6, 1 - 1e-6)
    first = -np.log(share / (1 - share))
    # The first threshold, then the logarithms of the steps to the next ones, keep the thresholds ordered.
    x = np.concatenate([np.zeros(len(names)), first[:1], np.log(np.maximum(np.diff(first), 1e-3))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        weights, free = x[: len(names)], x[len(names) :]
        gaps = np.exp(free[1:])
        thresholds = free[0] + np.append(0, np.cumsum(gaps))
        scores = np.bincount(row, weights[column], n)
        above = np.hstack([np.ones((n, 1)), at_least(scores, thresholds), np.zeros((n, 1))])
        slope = above * (1 - above)
        here = np.arange(n)
        chance = np.maximum(above[here, grades] - above[here, grades + 1], 1e-9)
        # Gradients of the log-likelihood by the score, and by each threshold.
        by_score = (slope[here, grades] - slope[here, grades + 1]) / chance
        by_cut = np.zeros((n, cuts + 2))
        by_cut[here, grades] -= slope[here, grades] / chance
        by_cut[here, grades + 1] += slope[here, grades + 1] / chance
        cut = by_cut[:, 1:-1].mean(axis=0)
        tail = np.cumsum(cut[::-1])[::-1]
        up = np.concatenate([np.bincount(column, by_score[row], len(names)) / n - penalty * weights, tail[:1], tail[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up * up
        x = x + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(FEATURES, np.float32)
    weights[names] = x[: len(names)]
    free = x[len(names) :]
    return GradeModel(weights, free[0] + np.append(0, np.cumsum(np.exp(free[1:]))))


def train(docs: DataFrame, ratings: DataFrame, max_rows: int = 20_000) -> GradeModel:
    """Fit the model on documents with a rating (``doc_id``, ``grade``), ``max_rows`` at most."""
    rated = ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    share = max_rows / max(rated.count(), 1)
    # At most max_rows small rows, so every task can hold them.
    chosen = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(max_rows)

    def featured(batches):
        for batch in batches:
            features, starts = features_of(batch["text"])
            sets = [features[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(sets, pa.binary())], ["grade", "features"])

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("text", "grade").mapInArrow(featured, "grade int, features binary").toPandas()
    )
    if rows.empty or rows.grade.max() == 0:
        raise NothingToLearn("there are no rated documents of more than one grade to learn from")
    sets = [np.frombuffer(x, np.int32) for x in rows.features]
    return fit(np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets])), rows.grade.to_numpy())


def grade(docs: DataFrame, model: GradeModel, tail: int | None = None, least: float = 0.6) -> DataFrame:
    """Every document with its expected grade, the chance of grade ``tail`` or better, and whether that is enough.

    Adds ``expected_grade``, ``tail_probability`` and ``kept``; columns of these
    names in the input are replaced. ``tail`` is the best grade unless given.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    added = ["expected_grade", "tail_probability", "kept"]
    docs = docs.drop(*added)

    def scored(batches):
        for block in blocks(batches, "text"):
            weights, thresholds = sent.value
            above = at_least(scores_of(*features_of(block["text"]), weights), thresholds)
            best = above[:, (tail or len(thresholds)) - 1]
            new = [pa.array(above.sum(axis=1)), pa.array(best), pa.array(best >= least)]
            yield pa.RecordBatch.from_arrays([*block.columns, *new], [*block.schema.names, *added])

    fields = docs.select("*", *(F.lit(None).cast(t).alias(c) for c, t in zip(added, ("double", "double", "boolean"), strict=True)))
    return docs.mapInArrow(scored, fields.schema)


def select_good(docs: DataFrame, model: GradeModel, least: float = 0.6) -> DataFrame:
    """The documents that probably have the best grade, with their own columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def good(batches):
        for block in blocks(batches, "text"):
            weights, thresholds = sent.value
            best = at_least(scores_of(*features_of(block["text"]), weights), thresholds)[:, -1]
            yield block.filter(pa.array(best >= least))

    return docs.mapInArrow(good, docs.schema)
