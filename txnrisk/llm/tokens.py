"""Vectorised views of Arrow text columns: bytes, words and their hashes.

Spark hands Python workers Arrow batches. These helpers look at a batch's
texts as one array of UTF-8 bytes, so that splitting and hashing the words of
thousands of documents takes a few numpy passes instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLOCK_BYTES = 2_000_000
PAD = 16


class Texts(NamedTuple):
    """Some documents' bytes (padded at the end) and where each begins; ``offsets`` has one entry more."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of some documents: 64-bit hash, byte range, and where each document's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * MIX[1]
    x = (x ^ (x >> np.uint64(27))) * MIX[2]
    return x ^ (x >> np.uint64(31))


def texts_of(column: pa.Array) -> Texts:
    """The documents of a string or binary column; nulls count as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or offsets[-1] == offsets[0]:
        return Texts(np.zeros(PAD, np.uint8), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return Texts(np.concatenate([data, np.zeros(PAD, np.uint8)]), offsets - offsets[0])


def blocks(batches: Iterator[pa.RecordBatch], text: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text, so that work arrays stay small."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(ends):
            base = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def words_of(texts: Texts, lower: bool = False, kinds: np.ndarray = SPACE) -> Words:
    """Words between separators (spaces, tabs and line ends), each hashed over its exact bytes.

    ``lower`` folds A-Z first. ``kinds`` may name more classes of bytes than
    separators (0: word, 1: separator, 2 and up: other classes); a word then
    also ends where the class changes.
    """
    data, offsets = texts
    n = len(data) - PAD
    kind = kinds[data[:n]]
    inside = kind != 1
    new = np.ones(n, bool)
    new[1:] = kind[1:] != kind[:-1]
    new[offsets[:-1][offsets[:-1] < n]] = True
    edges = np.flatnonzero(new)
    word = inside[edges]
    starts, ends = edges[word], np.append(edges[1:], n)[word]
    return Words(hash_ranges(LOWER[data] if lower else data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, eight bytes a step; ``data`` is padded at the end."""
    eight = np.ndarray((max(len(data) - 7, 0),), "<u8", np.ascontiguousarray(data), strides=(1,))
    length = ends - starts
    out = length.astype(np.uint64) * MIX[0]
    active, at = np.arange(len(starts)), starts
    while len(active):
        left = ends[active] - at
        value = eight[at]
        short = left < 8
        value[short] &= (np.uint64(1) << (left[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        out[active] = mix(out[active] ^ value) + MIX[0]
        more = left > 8
        active, at = active[more], at[more] + 8
    return out
