"""Weight documents so that a corpus holds each domain in a target share.

A document rarely belongs to one domain only. A multinomial naive Bayes model,
learned from documents whose domain is known, gives every document a soft
membership: its probability of each domain. Projected-gradient least squares
then finds a nonnegative rate for each document, the expected number of times
to use it, so that the expected words of each domain match the targets.

Every step needs only the words gathered in each cell of (rounded) membership,
which Spark sums up; the gradients of the steps taken are all that the driver
keeps, and any task can replay them to find the rate of a membership.

Defined results: null and empty texts have the prior as membership and no
weight in the totals. Documents without a domain are not learned from but get a
rate like any other. A corpus with no domain or no word gets the rate 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from txnrisk.llm.tokens import blocks, texts_of, words_of

FEATURES = 1 << 16
GRID = 1000
#: Words count as if a text had this many at most: neighbouring words are not independent.
EVIDENCE = 50.0


def learn_domains(docs: DataFrame, domain: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Names of the domains, their log shares, and the log chance of each hashed word within each."""

    def counted(batches):
        total: dict[str, np.ndarray] = {}
        for block in blocks(batches, "text"):
            words = words_of(texts_of(block["text"]), lower=True)
            kinds = block["domain"].dictionary_encode()
            of_word = np.repeat(kinds.indices.to_numpy(zero_copy_only=False), np.diff(words.offsets))
            for i, name in enumerate(kinds.dictionary.to_pylist()):
                own = np.bincount((words.hashes[of_word == i] % np.uint64(FEATURES)).astype(np.int64), minlength=FEATURES)
                total[name] = total.get(name, 0) + own
        for name, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen)), pa.array(seen), pa.array(counts[seen])], ["domain", "feature", "n"])

    known = docs.select(F.col(domain).cast("string").alias("domain"), "text").where("domain is not null")
    # One row for each domain and feature at most.
    rows = known.mapInArrow(counted, "domain string, feature long, n long").groupBy("domain", "feature").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(set(rows.domain))
    counts = np.zeros((len(names), FEATURES))
    counts[rows.domain.map({n: i for i, n in enumerate(names)}).to_numpy(int), rows.feature.to_numpy(int)] = rows.n
    total = counts.sum(axis=1, keepdims=True)
    return names, np.log(total[:, 0] / max(total.sum(), 1)), np.log((counts + 0.5) / (total + 0.5 * FEATURES))


def memberships(column: pa.Array, prior: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each document and its membership in each domain, rounded to the grid."""
    words = words_of(texts_of(column), lower=True)
    count = np.diff(words.offsets)
    total = np.zeros((len(count), len(prior)))
    features = (words.hashes % np.uint64(FEATURES)).astype(np.int64)
    for k in range(len(prior)):
        sums = np.append(0, np.cumsum(chances[k][features]))
        total[:, k] = np.diff(sums[words.offsets])
    score = prior + total * np.minimum(1, EVIDENCE / np.maximum(count, 1))[:, None]
    share = np.exp(score - score.max(axis=1, keepdims=True))
    cells = np.round(GRID * share / share.sum(axis=1, keepdims=True))
    return count, cells / cells.sum(axis=1, keepdims=True)


def rates_of(share: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rates after the steps taken so far; all start at 1 and none falls below 0."""
    rate = np.ones(len(share))
    for step in steps:
        rate = np.maximum(0, rate - share @ step)
    return rate


def fit_rates(cells: DataFrame, targets: np.ndarray, tolerance: float = 1e-4, most: int = 100) -> list[np.ndarray]:
    """Steps of the projected gradient until every domain is within ``tolerance`` of all words of its target.

    ``cells`` holds words (``n``) by membership (``share``). Distances are taken
    in coordinates in which the domains' words are uncorrelated, so a step of
    length 1 always descends, however unequal the domains are.
    """

    def summed(batches, steps=()):
        size = len(targets)
        total, square = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            share = np.array(batch["share"].to_pylist()).reshape(-1, size)
            n = batch["n"].to_numpy(zero_copy_only=False)
            total += (n * rates_of(share, steps)) @ share
            square += (share * n[:, None]).T @ share
        yield pa.RecordBatch.from_arrays([pa.array([[*total, *square.ravel()]])], ["sums"])

    steps: list[np.ndarray] = []
    for _ in range(most):
        parts = cells.mapInArrow(lambda x, s=tuple(steps): summed(x, s), "sums array<double>").collect()
        sums = np.sum([p.sums for p in parts], axis=0)
        now, square = sums[: len(targets)], sums[len(targets) :].reshape(len(targets), -1)
        if np.abs(now - targets).max() <= tolerance * targets.sum():
            break
        steps.append(np.linalg.pinv(square) @ (now - targets))
    return steps


def mix(docs: DataFrame, domain: str, targets: dict[str, float] | None = None, smoothing: float = 0.5) -> DataFrame:
    """Every document with its ``rate``, so that domains reach their target shares of all words.

    Without ``targets``, a domain's target is its present share to the power of
    ``smoothing``, which raises small domains. A column ``rate`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("rate")
    names, prior, chances = learn_domains(docs, domain)
    if not names or not np.isfinite(prior).all():
        return docs.withColumn("rate", F.lit(1.0))
    sent = spark.sparkContext.broadcast((prior, chances.astype(np.float32)))

    def celled(batches):
        for block in blocks(batches, "text"):
            count, share = memberships(block["text"], *sent.value)
            unique, cell = np.unique(share, axis=0, return_inverse=True)
            n = np.bincount(cell.ravel(), count, len(unique)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(unique.tolist(), pa.list_(pa.float64())), pa.array(n)], ["share", "n"])

    cells = docs.select("text").mapInArrow(celled, "share array<double>, n long").groupBy("share").agg(F.sum("n").alias("n")).checkpoint()
    words = cells.agg(F.sum("n")).first()[0] or 0
    if not words:
        return docs.withColumn("rate", F.lit(1.0))
    wanted = np.array([(targets or {}).get(n, 0.0) for n in names]) if targets else np.exp(prior * smoothing)
    steps = fit_rates(cells, words * wanted / wanted.sum())

    def rated(batches):
        for block in blocks(batches, "text"):
            _, share = memberships(block["text"], *sent.value)
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(rates_of(share, steps))], [*block.schema.names, "rate"])

    return docs.mapInArrow(rated, docs.withColumn("rate", F.lit(1.0).cast("double")).schema)
