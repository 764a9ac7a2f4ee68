"""Remove text that already stands in a document with a smaller id.

A *window* is a fixed number of neighbouring symbols (bytes or words) of one
document. A symbol is removed if a window that covers it also starts in a
document with a smaller ``doc_id``. This module deals the windows of all
documents out to shards so that equal windows meet; the modules
``suffix_dedup`` and ``fm_dedup`` index a shard and find the earliest document of
each of its windows.

How windows meet: each one is named by the smallest hash among its short
inner runs (grams). Neighbouring windows mostly share that name and travel as
one *segment*, a piece of text with all of them. Equal windows have equal names
and so reach the same shard. It takes two rounds: first the names alone are
dealt out, to find those that several documents have; then only the segments
with such names travel. Documents are dealt to buckets once, and all rounds read
the same shuffled copy.

Hot text is split and gathered early. A name in too many documents of a sample
gives way to the hash of each whole window, which spreads its segments; this only
changes where windows meet, never the result. Copies of a segment within a
bucket are settled there, and only those of the smallest id travel on.

Defined results: null texts are empty. A null ``doc_id`` counts as larger than
any other. Rows with the same id do not remove each other's text, and each
is treated by its own text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructType

from txnrisk.llm.tokens import BLOCK_BYTES, MIX, PAD, Texts, blocks, hash_ranges, mix, texts_of, words_of

LAST = np.iinfo(np.int64).max
SHARD_BYTES = 8_000_000
BUCKET_BYTES = 16_000_000
#: Text cut into segments at once where every byte has its own gram: the work arrays then fit into a processor's cache.
CACHED_BYTES = 128_000
#: Names found in more than this share of the sampled documents are split up.
COMMON = 0.002
#: What is known of a segment: its document's id, bucket and row there, its symbols, and its bytes.
FIELDS = {"docs": np.int64, "buckets": np.int32, "rows": np.int32, "starts": np.int32, "ends": np.int32, "sizes": np.int32}
MARKS = ["rows", "starts", "ends"]
NAMED = "shard int, bucket int, names binary, several binary"
SHARED = "bucket int, shard int, shared binary"
SENT = "shard int, text binary, " + ", ".join(f"{k} binary" for k in FIELDS)
MARKED = "bucket int, rows binary, starts binary, ends binary"


class Unit(NamedTuple):
    """Symbols in a window and in the grams that name it; symbols are words or bytes."""

    window: int
    gram: int
    words: bool


class Symbols(NamedTuple):
    """Hash of the gram at each symbol, the symbols' byte ranges, and where each document's symbols begin."""

    grams: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


#: Given some texts, the document of each, and the unit: where each text's windows begin, and each window's earliest document.
Index = Callable[[Texts, np.ndarray, Unit], tuple[np.ndarray, np.ndarray]]


def symbols_of(texts: Texts, unit: Unit) -> Symbols:
    """Split texts into the unit's symbols and hash the gram at each."""
    if unit.words:
        words = words_of(texts)
        grams = words.hashes.copy()
        for i in range(1, min(unit.gram, len(grams))):
            grams[: len(grams) - i] = grams[: len(grams) - i] * MIX[0] + words.hashes[i:]
        return Symbols(mix(grams), words.starts, words.ends, words.offsets)
    n = len(texts.data) - PAD
    eight = np.ndarray((n + 8,), "<u8", texts.data, strides=(1,))
    grams = eight[:n] * MIX[0]
    grams ^= eight[unit.gram - 8 : n + unit.gram - 8]
    places = np.arange(n)
    return Symbols(mix(grams), places, places + 1, texts.offsets)


def segments_of(symbols: Symbols, unit: Unit, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, first window, last window and name of each segment."""
    names, reach, span = symbols.grams, unit.window - unit.gram + 1, 1
    n = len(names) - unit.window + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    while 2 * span <= reach:
        names = np.minimum(names[:-span], names[span:])
        span *= 2
    if span < reach:
        names = np.minimum(names[: span - reach], names[reach - span :])
    names = names[:n].copy()
    if len(common):
        at = np.flatnonzero(np.isin(names, common))
        own = np.zeros(len(at), np.uint64)
        for i in (*range(0, unit.window - unit.gram, unit.gram), unit.window - unit.gram):
            own = mix(own + symbols.grams[at + i])
        names[at] = own
    begins, ends = symbols.offsets[:-1], symbols.offsets[1:]
    new = np.append(False, names[1:] != names[:-1])
    new[begins[ends - begins >= unit.window]] = True
    first = np.flatnonzero(new)
    doc = np.searchsorted(symbols.offsets, first, side="right") - 1
    inside = first + unit.window <= ends[doc]
    first, doc = first[inside], doc[inside]
    last = np.minimum(np.append(first[1:], n), ends[doc] - unit.window + 1) - 1
    return doc, first, last, names[first]


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Texts:
    """Byte ranges copied one after another."""
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    out = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return Texts(np.concatenate([out, np.zeros(PAD, np.uint8)]), offsets)


def packed(dealt: np.ndarray, fields: dict[str, np.ndarray]) -> Iterator[tuple[int, np.ndarray, dict[str, bytes]]]:
    """Rows grouped by where they are dealt to: the place, the rows, and each column of theirs as one binary value."""
    order = np.argsort(dealt, kind="stable")
    values, begin = np.unique(dealt[order], return_index=True)
    fields = {k: v[order].astype(FIELDS[k], copy=False) for k, v in fields.items()}
    for value, a, b in zip(values, begin, np.append(begin[1:], len(order)), strict=True):
        yield int(value), order[a:b], {k: v[a:b].tobytes() for k, v in fields.items()}


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of a column of packed arrays."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def batch_of(schema: str, found: list[dict]) -> pa.Table:
    """Records as a table with the columns of a schema."""
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.Table.from_pylist(found, pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))]))


def in_order(bucket: pa.Table) -> pa.Table:
    """A bucket's documents in an order that does not depend on how they arrived."""
    return bucket.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def segments(bucket: pa.Table, unit: Unit, common: np.ndarray) -> Iterator[tuple[Texts, dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """For each block of a bucket: its texts, its segments' fields, their first bytes, and their names."""
    row = 0
    for block in blocks(bucket.to_batches(), "text", BLOCK_BYTES if unit.words else CACHED_BYTES):
        texts = texts_of(block["text"])
        symbols = symbols_of(texts, unit)
        doc, first, last, names = segments_of(symbols, unit, common)
        starts, base = symbols.starts[first], symbols.offsets[:-1][doc]
        fields = {
            "docs": block["doc_id"].fill_null(LAST).to_numpy(zero_copy_only=False)[doc],
            "rows": row + doc,
            "starts": first - base,
            "ends": last + unit.window - base,
            "sizes": symbols.ends[last + unit.window - 1] - starts,
        }
        row += len(block)
        yield texts, {k: v.astype(FIELDS[k], copy=False) for k, v in fields.items()}, starts, names


def distinct_names(names: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names sorted by shard, where each shard's begin, and which of them each input has."""
    shard = names % np.uint64(shards)
    order = np.argsort(names)
    # Small numbers sort in one pass, and a stable sort keeps the names in order.
    order = order[np.argsort(shard[order].astype(np.min_scalar_type(shards)), kind="stable")]
    new = np.append(True, np.diff(names[order]) != 0)[: len(order)]
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    found = names[order][new]
    return found, np.searchsorted(found % np.uint64(shards), np.arange(shards + 1, dtype=np.uint64)), place


def send_names(bucket: pa.Table, unit: Unit, shards: int, common: np.ndarray) -> pa.Table:
    """The bucket's distinct names for each shard (40 bits of each), and which of them several of its documents have."""
    number = bucket["bucket"][0].as_py()
    parts = [(names, fields["docs"]) for _, fields, _, names in segments(in_order(bucket), unit, common)]
    found, begin, place = distinct_names(np.concatenate([p[0] for p in parts]), shards)
    docs = np.concatenate([p[1] for p in parts])
    low, high = np.full(len(found), LAST), np.full(len(found), -LAST)
    np.minimum.at(low, place, docs)
    np.maximum.at(high, place, docs)
    short = np.ascontiguousarray(found.view(np.uint8).reshape(-1, 8)[:, 3:])
    out = [
        {"shard": s, "bucket": number, "names": short[a:b].tobytes(), "several": np.packbits(low[a:b] < high[a:b]).tobytes()}
        for s, (a, b) in enumerate(zip(begin[:-1], begin[1:], strict=True))
        if b > a
    ]
    return batch_of(NAMED, out)


def find_shared(shard: pa.Table) -> pa.Table:
    """Tell each bucket which of the names that it sent are found in several documents."""
    short = unpacked(shard["names"], np.uint8).reshape(-1, 5)
    names = np.zeros((len(short), 8), np.uint8)
    names[:, :5] = short
    sizes = np.array([len(x.as_py()) // 5 for x in shard["names"]])
    several = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=n) for x, n in zip(shard["several"], sizes, strict=True)]
    _, place, count = np.unique(names.view(np.uint64).ravel(), return_inverse=True, return_counts=True)
    known = np.bincount(place, np.concatenate(several), len(count)) > 0
    shared = np.split((known | (count > 1))[place], np.cumsum(sizes)[:-1])
    number = shard["shard"][0].as_py()
    return batch_of(SHARED, [{"bucket": b, "shard": number, "shared": np.packbits(x).tobytes()} for b, x in zip(shard["bucket"].to_pylist(), shared, strict=True)])


def send_segments(bucket: pa.Table, shared: pa.Table, unit: Unit, shards: int, common: np.ndarray) -> pa.Table:
    """The bucket's segments with shared names; copies of one from a smaller id go on without text, as settled."""
    if not len(bucket) or not len(shared):
        return batch_of(SENT, [])
    number = bucket["bucket"][0].as_py()
    parts = list(segments(in_order(bucket), unit, common))
    names = np.concatenate([p[3] for p in parts])
    found, begin, place = distinct_names(names, shards)
    known = np.zeros(len(found), bool)
    for shard, bits in zip(shared["shard"].to_pylist(), shared["shared"].to_pylist(), strict=True):
        a, b = begin[shard], begin[shard + 1]
        known[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
    keep = np.split(known[place], np.cumsum([len(p[3]) for p in parts])[:-1])
    fields = {k: np.concatenate([p[1][k][x] for p, x in zip(parts, keep, strict=True)]) for k in parts[0][1]}
    fields["buckets"] = np.full(len(fields["docs"]), number, np.int32)
    texts = np.concatenate([*(gather(p[0].data, p[2][x], p[1]["sizes"][x]).data[:-PAD] for p, x in zip(parts, keep, strict=True)), np.zeros(PAD, np.uint8)])
    shard = (names[known[place]] % np.uint64(shards)).astype(np.int32)
    # What is left travels; the whole bucket's work arrays would double the memory needed.
    del parts, keep, names, found, place
    ends = np.cumsum(fields["sizes"])
    starts = ends - fields["sizes"]
    owner, entry, _ = first_owners(texts, starts, ends, fields["docs"])
    settled = fields["docs"] > owner[entry]
    out = [{"shard": s, **group} for s, _, group in packed(shard[settled], {k: v[settled] for k, v in fields.items()})]
    rest = np.flatnonzero(~settled)
    for s, own, group in packed(shard[rest], {k: v[rest] for k, v in fields.items()}):
        piece = gather(texts, starts[rest][own], fields["sizes"][rest][own]).data[:-PAD]
        out.append({"shard": s, **group, "text": pa.compress(piece.tobytes(), "zstd", asbytes=True)})
    return batch_of(SENT, out)


def first_owners(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest document id of each distinct byte range, the number of each range's, and an example of each."""
    _, example, entry = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
    owner = np.full(len(example), LAST)
    np.minimum.at(owner, entry, docs)
    return owner, entry, example


def settle(shard: pa.Table, unit: Unit, index: Index) -> pa.Table:
    """Marks of all symbols that a shard's windows remove, packed by the documents' bucket."""
    has_text = pc.is_valid(shard["text"])
    settled = shard.filter(pc.invert(has_text))
    found = [{k: unpacked(settled[k], t) for k, t in FIELDS.items()}]
    if pc.any(has_text).as_py():
        found.append(match(shard.filter(has_text), unit, index))
    marks = {k: np.concatenate([f[k] for f in found]) for k in ("buckets", *MARKS)}
    return batch_of(MARKED, [{"bucket": b, **{k: group[k] for k in MARKS}} for b, _, group in packed(marks["buckets"], marks)])


def match(shard: pa.Table, unit: Unit, index: Index) -> dict[str, np.ndarray]:
    """Index a shard's distinct texts and mark the windows that an earlier document has."""
    fields = {k: unpacked(shard[k], t) for k, t in FIELDS.items()}
    sizes = fields["sizes"].astype(np.int64)
    ends = np.cumsum(sizes)
    cuts = ends[np.cumsum([len(x.as_py()) // 4 for x in shard["sizes"]]) - 1]
    pieces = [pa.decompress(x.as_py(), int(n), "zstd", asbytes=True) for x, n in zip(shard["text"], np.diff(cuts, prepend=0), strict=True)]
    data = np.frombuffer(b"".join([*pieces, bytes(PAD)]), np.uint8)
    # Each distinct text stands in the index once, under its earliest document.
    owner, entry, example = first_owners(data, ends - sizes, ends, fields["docs"])
    offsets, earliest = index(gather(data, (ends - sizes)[example], sizes[example]), owner, unit)
    later = fields["docs"] > owner[entry]
    # In the earliest document of a text, only windows that other texts hold earlier go.
    of_window = np.repeat(np.arange(len(owner)), np.diff(offsets))
    gone = earliest < owner[of_window]
    edge = np.ones(len(gone), bool)
    edge[1:] = (gone[1:] != gone[:-1]) | (of_window[1:] != of_window[:-1])
    first = np.flatnonzero(edge)
    last = np.append(first[1:], len(gone))
    first, last = first[gone[first]], last[gone[first]]
    runs = np.searchsorted(of_window[first], np.arange(len(owner) + 1))
    own = np.flatnonzero(~later)
    count = np.diff(runs)[entry[own]]
    copy = np.repeat(own, count)
    run = np.arange(count.sum()) + np.repeat(runs[entry[own]] - (np.cumsum(count) - count), count)
    base = fields["starts"][copy] - offsets[entry[copy]]
    part = {k: fields[k][copy] for k in ("buckets", "rows")} | {"starts": base + first[run], "ends": base + last[run] + unit.window - 1}
    return {k: np.concatenate([fields[k][later], part[k]]) for k in ("buckets", *MARKS)}


def common_names(docs: DataFrame, unit: Unit) -> np.ndarray:
    """Names in more than a set share of a sample of the documents: few, since a document has few names."""

    def named(batches):
        for block in blocks(batches, "text"):
            doc, _, _, names = segments_of(symbols_of(texts_of(block["text"]), unit), unit, np.zeros(0, np.uint64))
            once = np.unique(np.stack([names, doc.astype(np.uint64)]), axis=1)[0]
            found, count = np.unique(once, return_counts=True)
            often = count >= max(2, COMMON * len(block))
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(count[often])], ["name", "n"])

    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(100)) == 0).select("text")
    counts = sample.mapInArrow(named, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
    least = max(8, COMMON * sample.count())
    return np.sort(np.array([r.name for r in counts.where(F.col("n") >= least).collect()], np.int64).view(np.uint64))


def spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])) if len(starts) else []
    return list(zip(starts[new].tolist(), reach[np.append(new[1:], len(starts)) - 1].tolist(), strict=True)) if len(starts) else []


def remove_repeats(docs: DataFrame, unit: Unit, index: Index, keep: Callable[[bytes, list[tuple[int, int]]], bytes], kind: str) -> DataFrame:
    """Every document with all its columns: ``text``, now of type ``kind``, is what ``keep`` leaves of it, and ``removed`` has the ranges of symbols gone."""
    columns = docs.columns
    others = F.struct(*(docs[c] for c in columns if c != "text")).alias("others")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), others)
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards, buckets = math.ceil(2 * size / SHARD_BYTES) + 1, math.ceil(size / BUCKET_BYTES) + 1
    common = docs.sparkSession.sparkContext.broadcast(common_names(docs, unit))
    bucket = F.pmod(F.coalesce("doc_id", F.lit(int(LAST))), F.lit(buckets)).cast("int")
    dealt = docs.withColumn("bucket", bucket).groupBy("bucket")
    shared = (
        dealt.applyInArrow(lambda own: send_names(own, unit, shards, common.value), NAMED)
        .groupBy("shard")
        .applyInArrow(find_shared, SHARED)
    )
    marks = (
        dealt.cogroup(shared.groupBy("bucket"))
        .applyInArrow(lambda own, names: send_segments(own, names, unit, shards, common.value), SENT)
        .groupBy("shard")
        .applyInArrow(lambda own: settle(own, unit, index), MARKED)
    )
    ranges = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def finished(own: pa.Table, marked: pa.Table) -> pa.Table:
        own = in_order(own)
        rows, starts, ends = (unpacked(marked[k], FIELDS[k]) for k in MARKS)
        order = np.argsort(rows, kind="stable")
        begin = np.searchsorted(rows[order], np.arange(len(own) + 1))
        kept, removed = [], []
        for i, text in enumerate(own["text"]):
            mine = order[begin[i] : begin[i + 1]]
            gone = spans(starts[mine], ends[mine])
            kept.append(keep(text.as_py() or b"", gone))
            removed.append([{"start": a, "stop": b} for a, b in gone])
        return pa.table([pa.array(kept, pa.binary()), own["others"], pa.array(removed, ranges)], ["text", "others", "removed"])

    schema = StructType().add("text", "binary").add(docs.schema["others"]).add("removed", ArrayType(StructType().add("start", "integer").add("stop", "integer")))
    out = dealt.cogroup(marks.groupBy("bucket")).applyInArrow(finished, schema)
    return out.select(*(F.col("text").cast(kind).alias(c) if c == "text" else F.col("others")[c].alias(c) for c in columns), "removed")
