"""Score documents with a probabilistic suffix tree.

The tree predicts a text byte by byte: its lower-case words, each with a separator
after it, and one end. A context of up to seven bytes is kept as a state if it was
seen at least eight times, however large the corpus, and if its next symbols are
distributed differently enough from those of the longest state that it ends with
(their divergence, times the context's count, exceeds a threshold). A state's
distribution is smoothed with that shorter state's, the more the more kinds of
symbols follow it. Each symbol is scored by the longest state that ends before it,
so the chances of all symbols sum to 1 everywhere.

A *window* is a symbol with the seven before it, in one number. Documents are dealt
to buckets, and each bucket's distinct windows to shards by the last three bytes of
their contexts. All longer contexts that end alike so meet in one shard, which grows
that part of the tree and tells every bucket the chances of its own windows. No
machine holds the whole tree; only its states of up to two bytes are sent to all.

Beside this score, every document gets the score of plain word frequencies.

Defined results: null and empty texts consist of the end only. Rows with null or
repeated ids are scored by their own text. Without a document to learn from, all
symbols are equally likely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from txnrisk.llm.repeats import SHARD_BYTES, batch_of, distinct_names, in_order
from txnrisk.llm.tokens import LOWER, MIX, PAD, SPACE as SEPARATES, Texts, blocks, hash_ranges, mix, texts_of

DEPTH = 7
#: UTF-8 has no byte 255, so it can stand for the end.
SPACE, END, KINDS = 32, 255, 256
#: Every byte in lower case, and every separator as a space.
FOLDED = np.where(SEPARATES, np.uint8(SPACE), LOWER)
LEAST, DIVERGENCE = 8, 10.0
#: Bits of a window that hold its symbol and the two bytes before it.
NEAR = np.uint64(0xFFFF0000000000FF)
#: Text split into windows at once: its work arrays take about thirty times as much.
SPLIT_BYTES = 200_000
SENT = "shard int, bucket int, names binary, counts binary, windows binary, seen binary"
COUNTED = "bucket int, shard int, counts binary, chances binary, types long, tokens long"


class Spelled(NamedTuple):
    """Symbols of some documents, with ends before each one's first, and where each one's symbols begin, those ends left out."""

    data: np.ndarray
    offsets: np.ndarray


class Contents(NamedTuple):
    """Distinct words (and the end) of some documents, which of them each token is, and how many tokens each document has; the distinct windows (sorted), how often each occurs, and the symbols, block by block."""

    names: np.ndarray
    tokens: np.ndarray
    count: np.ndarray
    windows: np.ndarray
    times: np.ndarray
    blocks: list[Spelled]


def plain(texts: Texts) -> Texts:
    """Lower-case words with one separator after each."""
    stops = texts.offsets[1:]
    # With a separator after each document, its last word is like the others.
    data = np.insert(FOLDED[texts.data[:-PAD]], stops, SPACE)
    inside = data != SPACE
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    sizes = np.add.reduceat(keep, texts.offsets[:-1] + np.arange(len(stops)), dtype=np.int64)
    return Texts(np.append(data[keep], np.zeros(PAD, np.uint8)), np.append(0, np.cumsum(sizes)))


def spelled(words: Texts) -> Spelled:
    """Plain words with an end after each document."""
    ends = words.offsets
    return Spelled(np.insert(words.data[:-PAD], np.repeat(ends, DEPTH), END), ends + np.arange(len(ends)))


def windows_of(block: Spelled) -> np.ndarray:
    """The window of each symbol: nearest byte first, the symbol last."""
    data, offsets = block
    eight = np.ndarray((len(data) - DEPTH,), "<u8", data, strides=(1,))
    windows = eight << np.uint64(8)
    windows |= eight >> np.uint64(56)
    # Of the ends between two documents, only the first is a symbol.
    between = offsets[1:] + (DEPTH - 1) * np.arange(len(offsets) - 1)
    return np.delete(windows, np.add.outer(between, np.arange(DEPTH - 1)).ravel())


def coded(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of all parts, and which of them each value is."""
    chunks = pa.chunked_array([pa.array(x) for x in parts]).dictionary_encode().chunks
    return chunks[-1].dictionary.to_numpy(), np.concatenate([x.indices.to_numpy() for x in chunks])


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs; sorts ``values`` in place."""
    values.sort()
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[first], np.diff(first, append=len(values))


def contents_of(bucket: pa.Table) -> Contents:
    """Split a bucket's documents, block by block."""
    names, count, found = [], [], []
    for block in blocks(bucket.to_batches(), "text", SPLIT_BYTES):
        words = plain(texts_of(block["text"]))
        stops = np.flatnonzero(words.data == SPACE)
        ends = np.searchsorted(stops, words.offsets)
        names.append(np.insert(hash_ranges(words.data, np.append(0, stops + 1)[:-1], stops), ends[1:], 0))
        count.append(np.diff(ends) + 1)
        found.append(spelled(words))
    names, tokens = coded(names)
    # Windows take eight times the text, so only one copy of them is made, and symbols are kept instead.
    ends = np.cumsum([x.offsets[-1] for x in found])
    windows = np.empty(ends[-1], np.uint64)
    for block, end in zip(found, ends, strict=True):
        windows[end - block.offsets[-1] : end] = windows_of(block)
    return Contents(names, tokens, np.concatenate(count), *distinct(windows), found)


def place_of(windows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Where each window stands in a hash table, whose length is a power of two."""
    return ((windows * MIX[0]) >> np.uint64(65 - len(table).bit_length())).view(np.int64)


def tables_of(windows: np.ndarray, chances: np.ndarray) -> list[np.ndarray]:
    """Hash tables of the chances of some distinct windows.

    Where windows with different chances meet, a table holds no number, and the next
    one has them, scrambled. Lookups need no comparison, as all windows are known.
    With at least four places for each window, few need a second table.
    """
    tables = []
    while len(windows):
        table = np.full(1 << (4 * len(windows)).bit_length(), np.nan, np.float32)
        place = place_of(windows, table)
        table[place] = chances
        table[place[table[place] != chances]] = np.nan
        left = np.flatnonzero(np.isnan(table[place]))
        windows, chances = mix(windows[left]), chances[left]
        tables.append(table)
    return tables


def look_up(tables: list[np.ndarray], windows: np.ndarray) -> np.ndarray:
    """The chance of each window."""
    out = tables[0][place_of(windows, tables[0])]
    left = np.flatnonzero(np.isnan(out))
    windows = windows[left]
    for table in tables[1:]:
        windows = mix(windows)
        found = table[place_of(windows, table)]
        out[left] = found
        again = np.flatnonzero(np.isnan(found))
        left, windows = left[again], windows[again]
    return out


def by_shard(windows: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of sorted distinct windows by shard and value, and where each shard's begin."""
    context = windows >> np.uint64(40)
    first = np.flatnonzero(np.append(True, context[1:] != context[:-1])[: len(context)])
    # Small numbers sort in one pass, and a stable sort keeps the windows in order.
    shard = (mix(context[first]) % np.uint64(shards)).astype(np.min_scalar_type(shards))
    shard = np.repeat(shard, np.diff(first, append=len(context)))
    return np.argsort(shard, kind="stable"), np.append(0, np.cumsum(np.bincount(shard, minlength=shards)))


def packed(values: np.ndarray) -> bytes:
    """Numbers with their bytes of equal weight together, compressed."""
    parts = values.view(np.uint8).reshape(-1, values.itemsize)
    data = np.concatenate([parts[:, i] for i in range(values.itemsize)])
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def opened(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The numbers of each packed value."""
    out = []
    for value in column.to_pylist():
        data = pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd", asbytes=True)
        parts = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
        values = np.empty(parts.shape[::-1], np.uint8)
        for i, part in enumerate(parts):
            values[:, i] = part
        out.append(values.view(kind).ravel())
    return out


def numbered(values: np.ndarray) -> np.ndarray:
    """Equal neighbours get one number, counted from 0."""
    return np.cumsum(np.append(False, values[1:] != values[:-1])[: len(values)])


def grow(windows: np.ndarray, seen: np.ndarray, depths: range, chance: np.ndarray) -> np.ndarray:
    """Chance of each window's symbol in the longest state that ends before it.

    ``windows`` are distinct and sorted, and ``seen`` says how often each was
    learned. ``chance`` holds the chances in states shorter than ``depths``.
    """
    turned = (windows >> np.uint64(8)) | (windows << np.uint64(56))
    order = np.argsort(turned)
    turned = turned[order]
    for depth in depths:
        context = numbered(windows >> np.uint64(8 * (DEPTH + 1 - depth))) if depth else np.zeros(len(windows), np.int64)
        ordered = numbered(turned >> np.uint64(8 * (DEPTH - depth)))
        follows = np.empty(len(windows), np.int64)
        follows[order] = ordered
        count, total = np.bincount(follows, seen), np.bincount(context, seen)
        example = order[np.flatnonzero(np.diff(ordered, prepend=-1))]
        weight = np.maximum(np.bincount(context[example], count > 0, len(total)), 1)
        own = (count[follows] + weight[context] * chance) / (total + weight)[context]
        keep = (total >= LEAST) & (np.bincount(context, seen * np.log(own / chance), len(total)) > DIVERGENCE)
        chance = np.where(keep[context], own, chance)
    return chance


def short_states(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct symbols with the two bytes before them, and their chances in states of up to two bytes."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            symbols = spelled(plain(texts_of(block["text"])))
            found, place = coded([windows_of(symbols) & NEAR])
            learned = np.repeat(~block["held_out"].to_numpy(zero_copy_only=False), np.diff(symbols.offsets))
            seen = np.bincount(place, learned, len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(seen)], ["near", "seen"])

    counts = docs.select("text", "held_out").mapInArrow(near, "near long, seen long").groupBy("near").agg(F.sum("seen").alias("seen")).toArrow()
    found = counts["near"].to_numpy().view(np.uint64)
    order = np.argsort(found)
    return found[order], grow(found[order], counts["seen"].to_numpy()[order], range(3), np.full(len(found), 1 / KINDS))


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every document by a tree learned from those not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (those seen in learning), ``train_tokens``, ``base_score`` (by word frequencies)
    and ``score`` (by the tree), both log10 probabilities of the text.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = shards = math.ceil(size / SHARD_BYTES) + 1
    dealt = docs.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int")).groupBy("bucket")

    short = docs.sparkSession.sparkContext.broadcast(short_states(docs))

    def send(bucket: pa.Table) -> pa.Table:
        """The bucket's distinct words and windows for each shard, and how often each was learned."""
        bucket, number = in_order(bucket), bucket["bucket"][0].as_py()
        learned, own = ~bucket["held_out"].to_numpy(), contents_of(bucket)
        names, begin, place = distinct_names(own.names, shards)
        counts = np.bincount(place[own.tokens], np.repeat(learned, own.count), len(names)).astype(np.int64)
        order, first = by_shard(own.windows, shards)
        unlearned = np.split(~learned, np.cumsum([len(x.offsets) - 1 for x in own.blocks])[:-1])
        found, times = distinct(np.concatenate([windows_of(x)[np.repeat(u, np.diff(x.offsets))] for x, u in zip(own.blocks, unlearned, strict=True)]))
        own.times[np.searchsorted(own.windows, found)] -= times
        windows, seen = own.windows[order], own.times[order]
        out = []
        for s in range(shards):
            word, window = slice(*begin[s : s + 2]), slice(*first[s : s + 2])
            steps = np.diff(windows[window], prepend=np.uint64(0))
            columns = {"names": names[word], "counts": counts[word], "windows": steps, "seen": seen[window]}
            out.append({"shard": s, "bucket": number, **{k: packed(v) for k, v in columns.items()}})
        return batch_of(SENT, out)

    def settle(shard: pa.Table) -> pa.Table:
        """Tell each bucket how often its words were learned, the chances of its windows, and the shard's distinct and all learned words."""
        groups = opened(shard["names"], np.uint64)
        names, place = coded(groups)
        total = np.bincount(place, np.concatenate(opened(shard["counts"], np.int64)), len(names)).astype(np.int64)
        counts = np.split(total[place], np.cumsum([len(x) for x in groups])[:-1])
        groups = [np.cumsum(x, dtype=np.uint64) for x in opened(shard["windows"], np.uint64)]
        windows, place = np.unique(np.concatenate(groups), return_inverse=True)
        seen = np.bincount(place, np.concatenate(opened(shard["seen"], np.int64)), len(windows))
        near, chance = short.value
        chance = grow(windows, seen, range(3, DEPTH + 1), chance[np.searchsorted(near, windows & NEAR)])
        chances = np.split(np.log10(chance).astype(np.float32)[place], np.cumsum([len(x) for x in groups])[:-1])
        columns = [shard["bucket"], shard["shard"], *(pa.array([packed(x) for x in part], pa.binary()) for part in (counts, chances))]
        columns += [pa.array(np.full(len(shard), n)) for n in ((total > 0).sum(), total.sum())]
        return pa.table(columns, [x.split()[0] for x in COUNTED.split(", ")])

    def scored(bucket: pa.Table, counted: pa.Table) -> pa.Table:
        bucket, counted = in_order(bucket), counted.sort_by("shard")
        names, tokens, count, windows, times, found = contents_of(bucket)
        # The tables of chances are large, so what they do not need goes first.
        windows = windows[by_shard(windows, shards)[0]]
        del times
        # Every shard has told its sums to every bucket.
        types, train_tokens = (counted[c].to_numpy().sum() for c in ("types", "tokens"))
        seen = np.concatenate(opened(counted["counts"], np.int64))[distinct_names(names, shards)[2]][tokens]
        first = np.cumsum(count) - count
        base = np.add.reduceat(np.log10(seen + 1), first) - count * math.log10(train_tokens + types + 1)
        chances = tables_of(windows, np.concatenate(opened(counted["chances"], np.float32)))
        tree = np.concatenate([np.add.reduceat(look_up(chances, windows_of(x)), x.offsets[:-1], dtype=float) for x in found])
        columns = [bucket["doc_id"], bucket["held_out"], *map(pa.array, (count, np.add.reduceat((seen > 0).astype(np.int64), first)))]
        columns += [pa.array(np.full(len(tree), train_tokens)), pa.array(base), pa.array(tree)]
        return pa.table(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    counted = dealt.applyInArrow(send, SENT).groupBy("shard").applyInArrow(settle, COUNTED)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.cogroup(counted.groupBy("bucket")).applyInArrow(scored, schema)
