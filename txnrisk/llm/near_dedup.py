"""Group near-duplicate documents with HyperMinHash.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of at least a threshold. Each set is sketched by HyperMinHash: every
register keeps the smallest hash of its share of the shingles, compressed to its
count of leading zeros and the ten bits that follow. Registers without a shingle
borrow from others in a fixed random order. Bands of five registers name the
buckets in which similar sets meet; at a similarity of 0.8 a pair misses all 37
bands with a chance below one in a million.

Small sets have too few shingles to fill five registers apart, and one common
shingle would bring them all together. They meet by their rarest shingles
instead: if sets of n and m shingles must share s of them to be similar, they
share one of the first n - s + 1 and m - s + 1 in any common order. Sets near the
limit meet both ways.

All pairs of a large bucket are never listed. Equal sets count as one. The sets of
a bucket are first compared with one of them, its hub, which joins a group of near
copies in one linear pass. Estimates from the sketches, corrected for chance
collisions, rule out distant pairs, and the full sets confirm the rest.

Sets that are near a large group but not linked to its hub must still be compared
with all they met. Buckets with the same largest component are merged for this, and
their sets are cut into blocks of bounded size: those outside the component meet
the blocks inside it and each other, on full sets, and each pair of blocks returns
no more links than it has sets. Only the sets outside are compared with each other,
so the cost is linear in the copies and quadratic in such stragglers alone.

Defined results: letter case (A-Z) and the kind of white space do not matter. A
text of fewer words than a shingle is one shingle as a whole; a null text or one
without words has none and is linked with nothing. Equal texts are linked
whatever their ids; a null ``doc_id`` does not name a component unless it has no
other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from txnrisk.llm.components import components
from txnrisk.llm.tokens import blocks, mix, texts_of, words_of

BANDS, ROWS = 37, 5
REGISTERS = BANDS * ROWS
SMALL = 48
#: Chance that registers of different hashes agree, with ten bits after the leading zeros.
COLLISION = 0.7 / 1024
#: Six standard errors of an estimate at a similarity of 0.8.
MARGIN = 6 * (0.8 * 0.2 / REGISTERS) ** 0.5
#: Buckets of so many sets or fewer are compared pair by pair.
FEW = 16
#: Shingles in a block of stragglers.
BLOCK = 250_000
LINKS = pa.schema([("a", pa.binary()), ("b", pa.binary())])
PROBES = np.random.default_rng(7).integers(0, REGISTERS, (4096, REGISTERS))


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each document."""
    found = words_of(texts_of(column), lower=True)
    out = []
    for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True):
        own = found.hashes[a:b]
        size = min(words, len(own))
        n = len(own) - size + 1 if size else 0
        hashes = np.full(n, size, np.uint64)
        for i in range(size):
            hashes = mix(hashes + own[i : n + i])
        out.append(np.unique(hashes))
    return out


def name_of(shingles: bytes) -> bytes:
    """A name that only equal sets share."""
    return hashlib.blake2b(shingles, digest_size=12).digest()


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers of each set, one row a set; those of an empty set are 0."""
    count = np.array([len(s) for s in sets])
    out = np.zeros((len(sets), REGISTERS), np.uint16)
    if not count.sum():
        return out
    hashes = np.concatenate(sets)
    cell = np.repeat(np.arange(len(sets)), count) * REGISTERS + (hashes % np.uint64(REGISTERS)).astype(np.int64)
    value = mix(hashes) >> np.uint64(24)
    both = np.sort((cell.astype(np.uint64) << np.uint64(40)) | value)
    cells = (both >> np.uint64(40)).astype(np.int64)
    first = np.append(True, cells[1:] != cells[:-1])
    least = (both[first] & np.uint64((1 << 40) - 1)).astype(np.float64) + 0.5
    fraction, exponent = np.frexp(least)
    zeros = 40 - exponent
    out.ravel()[cells[first]] = ((zeros + 1) << 10) | ((fraction * 2 - 1) * 1024).astype(np.int64)
    filled = out > 0
    row, register = np.nonzero(~filled & (count > 0)[:, None])
    for probe in PROBES:
        if not len(row):
            break
        source = probe[register]
        found = filled[row, source]
        out[row[found], register[found]] = out[row[found], source[found]]
        row, register = row[~found], register[~found]
    return out


def common_shingles(sets: DataFrame, share: float = 0.002) -> np.ndarray:
    """Shingles that at least a set share of all small sets have: not many, since a small set has few shingles."""

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, count = np.unique(np.frombuffer(b"".join(batch["few"].to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count)], ["shingle", "n"])

    small = sets.where(F.col("size") <= SMALL)
    counts = small.select("few").mapInArrow(often, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") >= max(4, share * small.count())).collect()
    return np.sort(np.array([r.shingle for r in rows], np.int64).view(np.uint64))


def rarest(shingles: np.ndarray, common: np.ndarray, threshold: float) -> np.ndarray:
    """Buckets in which a small set meets all similar small sets: its rarest shingles, with both sizes."""
    n = len(shingles)
    order = shingles[np.argsort(np.isin(shingles, common), kind="stable")]
    out = [order[: n - math.ceil(threshold * n - 1e-9) + 1]]
    for other in range(math.ceil(threshold * n - 1e-9), min(int(n / threshold + 1e-9), SMALL) + 1):
        shared = math.ceil(threshold / (1 + threshold) * (n + other) - 1e-9)
        out.append(mix(order[: n - shared + 1] + np.uint64(min(n, other) * 1000 + max(n, other))))
    return np.concatenate(out if n > threshold * SMALL else out[1:])


def signed(docs: DataFrame, words: int) -> DataFrame:
    """Each document's id, number of shingles, name of its set (equal for equal sets), sketch, and shingles if it has few."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = shingle_sets(block["text"], words)
            names = [name_of(s.tobytes()) for s in sets]
            registers = [r.tobytes() for r in sketch(sets)]
            few = [s.tobytes() if len(s) <= SMALL else b"" for s in sets]
            columns = [block["doc_id"], pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, (names, registers, few))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "registers", "few"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n_shingles long, node binary, registers binary, few binary")


def banded(sets: DataFrame, common: Broadcast, threshold: float) -> DataFrame:
    """One row for each set and band, or rare shingle of a small set: the set's name and size, and the bucket."""

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint16).reshape(-1, ROWS, BANDS).astype(np.uint64)
            bucket = np.tile(np.arange(BANDS, dtype=np.uint64), (len(registers), 1))
            for i in range(ROWS):
                bucket = mix(bucket * np.uint64(65537) + registers[:, i])
            large = batch["size"].to_numpy() > threshold * SMALL
            few = [np.frombuffer(x, np.uint64) for x in batch["few"].to_pylist()]
            rare = [rarest(x, common.value, threshold) if len(x) else x for x in few]
            of = np.concatenate([np.repeat(np.flatnonzero(large), BANDS), np.repeat(np.arange(len(large)), [len(x) for x in rare])])
            buckets = np.concatenate([bucket[large].ravel(), *rare]).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(of)) for c in ("node", "size")), pa.array(buckets)], ["node", "size", "bucket"])

    return sets.select("node", "size", "registers", "few").mapInArrow(band, "node binary, size long, bucket long")


def full_sets(docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """Shingles of some sets, computed from a document of each."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = [s.tobytes() for s in shingle_sets(block["text"], words)]
            yield pa.RecordBatch.from_arrays([pa.array(map(name_of, found), pa.binary()), pa.array(found, pa.binary())], ["node", "shingles"])

    # A row that shares an id but not its text brings a set that no pair asks for.
    ids = sets.select(F.col("doc_id").alias("example")).distinct()
    own = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("example")), "left_semi")
    return own.select("text").mapInArrow(full, "node binary, shingles binary")


def confirmed(pairs: DataFrame, sketches: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """Of some pairs of sets (``a``, ``b``), those similar enough."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
            estimate = ((one == other).mean(axis=1) - COLLISION) / (1 - COLLISION)
            yield batch.select(["a", "b"]).filter(pa.array(estimate >= threshold - MARGIN))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["sa"], batch["sb"], strict=True):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                both = np.sort(np.concatenate([one, other]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common >= threshold * (len(both) - common) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    near = pairs.join(sketches.toDF("a", "ra"), "a").join(sketches.toDF("b", "rb"), "b").select("a", "b", "ra", "rb")
    near = near.mapInArrow(likely, "a binary, b binary")
    both = near.join(shingles.toDF("a", "sa"), "a").join(shingles.toDF("b", "sb"), "b").select("a", "b", "sa", "sb")
    return both.mapInArrow(similar, "a binary, b binary").checkpoint()


def block_links(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Compares the sets of one block (``low``) with those of another (``high``) or the same."""

    def compare(both: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in both["shingles"]]
        size = np.array([len(s) for s in sets])
        names, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        numbers = np.split(numbers, np.cumsum(size)[:-1])
        block = both["block"].to_numpy()
        one, other = (np.flatnonzero(block == both[c][0].as_py()) for c in ("low", "high"))
        if not len(one) or not len(other):
            return LINKS.empty_table()
        starts = np.append(0, np.cumsum(size[other])[:-1])
        held, mark = np.concatenate([numbers[i] for i in other]), np.zeros(len(names), np.int32)
        near = np.zeros((len(one), len(other)), bool)
        for row, i in enumerate(one):
            mark[numbers[i]] = 1
            common = np.add.reduceat(mark[held], starts)
            mark[numbers[i]] = 0
            near[row] = common >= threshold * (size[i] + size[other] - common) - 1e-9
        # Each set takes the first label that links reach, so one link a set is enough.
        label = np.arange(len(one))
        while True:
            across = np.where(near, label[:, None], len(one)).min(axis=0)
            new = np.minimum(label, np.where(near, across, len(one)).min(axis=1))
            if (new == label).all():
                break
            label = new
        reached = across < len(one)
        a, b = np.append(one, other[reached]), one[np.append(label, across[reached])]
        return pa.table([both["node"].take(pa.array(x[a != b])) for x in (a, b)], schema=LINKS)

    return compare


def straggler_links(met: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """Links (``a``, ``b``) between sets that share a ``bucket`` but not yet a ``component``."""
    most = F.max(F.struct("n", "component")).getField("component").alias("main")
    mains = met.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(most, F.count("*").alias("parts"))
    groups = met.join(mains.where("parts > 1"), "bucket").select("main", "node", F.expr("component = main").alias("inside"), "size").distinct().checkpoint()
    weight = F.greatest("size", F.lit(BLOCK // 1600))
    count = [F.ceil(F.sum(F.when(F.col("inside") == x, weight).otherwise(0)) / BLOCK).alias(c) for x, c in ((True, "n_inside"), (False, "n_outside"))]
    # Blocks inside the largest component have negative numbers and do not meet each other.
    placed = groups.join(groups.groupBy("main").agg(*count), "main").withColumn(
        "block", F.expr("if(inside, -1 - pmod(xxhash64(node), n_inside), pmod(xxhash64(node), n_outside))")
    )
    partner = F.explode(F.expr("sequence(if(inside, 0, -n_inside), n_outside - 1)")).alias("partner")
    meetings = placed.select("main", "node", "block", partner).select(
        "main", "node", "block", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")
    )
    return meetings.join(shingles, "node").groupBy("main", "low", "high").applyInArrow(block_links(threshold), "a binary, b binary")


def linked(met: DataFrame, sketches: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """Components of the sets (``node``, ``size``) that meet in a ``bucket`` and are similar enough."""
    # One order for all buckets, so that those with the same sets mostly share their hub.
    hub = F.min_by(F.struct("node", "size"), F.xxhash64("node")).alias("hub")
    counts = met.groupBy("bucket").agg(hub, (F.count("*") <= FEW).alias("few"))
    met = met.join(counts, "bucket").checkpoint()
    one, other = (met.where("few").select("bucket", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "size"))) for x in "ab")
    columns = ["node_a", "size_a", "node_b", "size_b"]
    pairs = (
        one.join(other, "bucket").where("node_a < node_b").select(columns)
        .union(met.where("not few and node <> hub.node").select("hub.node", "hub.size", "node", "size"))
        .toDF(*columns)
        .where(F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b") - 1e-9)
        .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()
    )
    found = components(confirmed(pairs, sketches, shingles, threshold)).checkpoint()
    # A hub has been compared with all others, so it need not be met again.
    left = met.where("not few and node <> hub.node").select("bucket", "node", "size")
    if left.isEmpty():
        return found
    left = left.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    more = straggler_links(left, shingles, threshold).checkpoint()
    return found if more.isEmpty() else components(found.toDF("a", "b").union(more)).checkpoint()


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Each document's ``n_shingles``, ``component_id`` (smallest id that links reach) and whether it is the one ``kept``."""
    docs = docs.select("doc_id", "text")
    every = signed(docs, words).checkpoint()
    sets = (
        every.where("n_shingles > 0").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("registers").alias("registers"), F.first("few").alias("few")).checkpoint()
    )
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(sets))
    bands = banded(sets, common, threshold).repartition("bucket")
    shared = bands.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high").select("bucket")
    met = bands.join(shared, "bucket").checkpoint()
    shingles = full_sets(docs, sets.join(met.select("node").distinct(), "node"), words).checkpoint()
    found = linked(met, sets.select("node", "registers"), shingles, threshold)

    placed = sets.select("node", "doc_id").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(least, "component").select("node", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return every.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
