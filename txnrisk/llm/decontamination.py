"""Find short benchmark items inside long documents.

A MinHash sketch of a whole document cannot show that it holds one short item,
so containment is searched from the item's side. Items are partitioned by size:
an item of n shingles keeps its ``n - ceil(t * n) + 1`` smallest shingle hashes
as its MinHash sketch, where t is the containment asked for. A document that
holds at least t of an item's shingles must then hold one hash of the sketch,
so the search misses nothing. Each candidate is confirmed on the full shingle
sets. An item of fewer words than a shingle has is one shingle of its own length:
it is found where a document holds exactly its words in a row.

Items are read in blocks of bounded size; each block is sent to every task and
the documents are streamed past it.

Defined results: letter case (A-Z) and the kind of white space do not matter.
Items and documents without a word match nothing.
Equal items are reported once for each ``item_id``. Documents with null or
repeated ids are each searched on their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from txnrisk.llm.tokens import blocks, mix, texts_of, words_of

BLOCK_SHINGLES = 2_000_000


class Item(NamedTuple):
    """An item's id, the words in its shingles, and their distinct hashes in order."""

    name: object
    words: int
    shingles: np.ndarray


class ItemIndex(NamedTuple):
    """Sorted sketch hashes of some items whose shingles have equally many words, and the number of each hash's item."""

    words: int
    probes: np.ndarray
    owners: np.ndarray


def shingles_of(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``words`` words, and where each document's begin."""
    found = words_of(texts_of(column), lower=True)
    n = max(len(found.hashes) - words + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(words):
        out = mix(out + found.hashes[i : n + i])
    counts = np.maximum(np.diff(found.offsets) - words + 1, 0)
    inside = np.ones(n, bool)
    for end in found.offsets[1:-1]:
        inside[max(end - words + 1, 0) : end] = False
    return out[inside], np.append(0, np.cumsum(counts))


def item_indexes(items: list[Item], threshold: float) -> list[ItemIndex]:
    """Sketch each item by its smallest hashes, as many as its size calls for."""
    out = []
    for words in sorted({item.words for item in items}):
        own = [i for i, item in enumerate(items) if item.words == words]
        sketches = [s[: len(s) - math.ceil(threshold * len(s) - 1e-9) + 1] for s in (items[i].shingles for i in own)]
        probes, owners = np.concatenate(sketches), np.repeat(own, [len(s) for s in sketches])
        order = np.argsort(probes, kind="stable")
        out.append(ItemIndex(words, probes[order], owners[order]))
    return out


def contained(column: pa.Array, items: list[Item], indexes: list[ItemIndex], threshold: float) -> Iterator[tuple[int, int, int]]:
    """(document, item, shared shingles) for every item that a document of the batch contains."""
    for index in indexes:
        hashes, offsets = shingles_of(column, index.words)
        first = np.searchsorted(index.probes, hashes)
        hit = np.flatnonzero(index.probes[np.minimum(first, len(index.probes) - 1)] == hashes)
        count = np.searchsorted(index.probes, hashes[hit], side="right") - first[hit]
        probe = np.arange(count.sum()) + np.repeat(first[hit] - (np.cumsum(count) - count), count)
        doc = np.repeat(np.searchsorted(offsets, hit, side="right") - 1, count)
        seen, own = -1, hashes
        for one, item in np.unique(np.stack([doc, index.owners[probe]], axis=1), axis=0).tolist():
            if one != seen:
                seen, own = one, np.unique(hashes[offsets[one] : offsets[one + 1]])
            wanted = items[item].shingles
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            shared = int((own[at] == wanted).sum())
            if shared >= threshold * len(wanted) - 1e-9:
                yield one, item, shared


def item_blocks(items: DataFrame, words: int) -> Iterator[list[Item]]:
    """The items that have words, with a bounded number of shingles at a time."""

    def shingled(batches):
        for batch in batches:
            sizes = np.minimum(np.diff(words_of(texts_of(batch["text"])).offsets), words)
            for size in np.unique(sizes[sizes > 0]).tolist():
                own = batch.filter(pa.array(sizes == size))
                hashes, offsets = shingles_of(own["text"], size)
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([own["item_id"], pa.array(np.full(len(own), size, np.int32)), pa.array(sets, pa.binary())], ["item_id", "words", "shingles"])

    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, words int, shingles binary"
    sets = items.select("item_id", "text").mapInArrow(shingled, schema).distinct()
    total = sets.agg(F.sum(F.length("shingles") / 8)).first()[0] or 0
    parts = math.ceil(total / BLOCK_SHINGLES)
    for part in range(parts):
        rows = sets.where(F.pmod(F.xxhash64("shingles"), F.lit(parts)) == part).collect()
        if rows:
            yield [Item(r.item_id, r.words, np.frombuffer(r.shingles, np.uint64)) for r in rows]


def find_items(docs: DataFrame, items: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document and contained item: ids, the item's shingles, those shared, and their ratio."""
    spark = docs.sparkSession
    kinds = [docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, n_shingles long, n_shared long, containment double"
    found = spark.createDataFrame([], schema)
    for part in item_blocks(items, words):
        sent = spark.sparkContext.broadcast((part, item_indexes(part, threshold)))

        def search(batches, sent=sent):
            part, indexes = sent.value
            for block in blocks(batches, "text"):
                if rows := list(contained(block["text"], part, indexes, threshold)):
                    doc, item, shared = map(np.array, zip(*rows, strict=True))
                    size = np.array([len(part[i].shingles) for i in item])
                    ids = pa.array([part[i].name for i in item])
                    new = [block["doc_id"].take(pa.array(doc)), ids, *map(pa.array, (size, shared, shared / size))]
                    yield pa.RecordBatch.from_arrays(new, ["doc_id", "item_id", "n_shingles", "n_shared", "containment"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def decontaminate(docs: DataFrame, items: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that contain no item, with all their columns."""
    spark = docs.sparkSession
    for part in item_blocks(items, words):
        sent = spark.sparkContext.broadcast((part, item_indexes(part, threshold)))

        def clean(batches, sent=sent):
            for block in blocks(batches, "text"):
                keep = np.ones(len(block), bool)
                keep[[doc for doc, _, _ in contained(block["text"], *sent.value, threshold)]] = False
                yield block.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
