"""Remove byte strings that stand in an earlier document, by suffix arrays.

Each shard sorts the suffixes of its texts in a suffix array by Larsson and
Sadakane's refinement: suffixes are first sorted by five bytes, then groups
that are still equal are sorted again by the rank of what follows, so that the
compared length doubles each time. Kasai's rule then gives the common prefix of
neighbouring suffixes, and suffixes that share a whole window form an interval,
whose earliest document keeps the window.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from txnrisk.llm.repeats import LAST, Unit, remove_repeats
from txnrisk.llm.tokens import PAD, Texts

#: Bytes of a text that are walked one after another when common prefixes are computed.
WALK = 256


def sorted_places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys in sorted order, and the sorted keys; keys have ``bits`` bits.

    Numbers sort several times faster than an index of them, so the place is
    packed under the key where both fit into 64 bits.
    """
    low = np.uint64(len(keys).bit_length())
    if bits + int(low) > 64:
        order = np.argsort(keys)
        return order, keys[order]
    both = (keys.astype(np.uint64) << low) | np.arange(len(keys), dtype=np.uint64)
    both.sort()
    return (both & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64), both >> low


def suffix_array(keys: np.ndarray, bits: int, length: int) -> np.ndarray:
    """Starts of all suffixes in sorted order; ``keys`` holds the first ``length`` symbols of each as one number."""
    n = len(keys)
    order, ordered = sorted_places(keys, bits)
    # Shards are far smaller than 2 GB, and small numbers stay in the processor's cache.
    order, slots = order.astype(np.int32), np.arange(n, dtype=np.int32)
    rank = np.zeros(n + 1, np.int32)
    while True:
        group = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        size = np.diff(np.append(group, len(slots)))
        rank[order[slots]] = np.repeat(slots[group], size) + 1
        open_ = np.repeat(size > 1, size)
        slots = slots[open_]
        if not len(slots):
            return order
        # Open groups are numbered in order, which keeps each within its own slots.
        number = np.repeat(np.arange((size > 1).sum()), size[size > 1])
        places = order[slots]
        pairs = (number << n.bit_length()) | rank[np.minimum(places + length, n)]
        sort, ordered = sorted_places(pairs, int(number[-1]).bit_length() + n.bit_length())
        order[slots] = places[sort]
        length *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, offsets: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, how many bytes (``most`` at most) it shares with the one sorted before it.

    By Kasai's rule a suffix shares at most one byte less than the suffix one
    byte earlier did. All texts are walked side by side, one byte a step; long
    ones are cut into walks of their own, so that one text does not hold up the
    rest. Bytes are compared eight at a time.
    """
    n = len(order)
    eight = np.ndarray((n + PAD - 7,), "<u8", data, strides=(1,))
    before = np.full(n, -1, order.dtype)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int32)
    walks = -(-np.diff(offsets) // WALK)
    step = np.arange(walks.sum()) - np.repeat(np.cumsum(walks) - walks, walks)
    at = np.repeat(offsets[:-1], walks) + WALK * step
    ends = np.minimum(at + WALK, np.repeat(offsets[1:], walks))
    length = np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        room = np.where(other >= 0, np.minimum(n - np.maximum(at, other), most), 0)
        growing = np.flatnonzero(length < room)
        while len(growing):
            differ = eight[at[growing] + length[growing]] ^ eight[other[growing] + length[growing]]
            # The zero bits below the lowest difference are those of equal bytes.
            same = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) >> 3
            length[growing] += same
            growing = growing[(same == 8) & (length[growing] < room[growing])]
        length = np.minimum(length, room)
        shared[at] = length
        going = at + 1 < ends
        at, ends, length = at[going] + 1, ends[going], np.maximum(length[going] - 1, 0)
    return shared


def earliest_by_suffixes(texts: Texts, docs: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's windows begin in the second array: the earliest document of each window."""
    n = len(texts.data) - PAD
    keys = np.ndarray((n,), ">u8", texts.data, strides=(1,)).astype(np.uint64) >> np.uint64(24)
    order = suffix_array(keys, 40, 5)
    shared = common_prefixes(texts.data, order, texts.offsets, unit.window)
    text = np.repeat(np.arange(len(docs)), np.diff(texts.offsets))
    whole = np.arange(n) + unit.window <= texts.offsets[1:][text]
    owner = np.where(whole, docs[text], LAST)
    begin = np.flatnonzero(shared[order] < unit.window)
    first = np.minimum.reduceat(owner[order], begin)
    earliest = np.empty(n, np.int64)
    earliest[order] = np.repeat(first, np.diff(np.append(begin, n)))
    return np.append(0, np.cumsum(np.diff(texts.offsets) - unit.window + 1)), earliest[whole]


def remove_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every document, with all its columns, without the bytes covered by a ``window`` that also starts in an earlier document.

    ``text`` has the bytes left. It is binary, since a cut can fall inside a
    character; ``make_valid_utf8`` turns it into a string. ``removed`` has the
    ranges of bytes (``start``, ``stop``) that are gone.
    """

    def keep(text: bytes, gone: list[tuple[int, int]]) -> bytes:
        cuts = [0, *(x for span in gone for x in span), len(text)]
        return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))

    return remove_repeats(docs, Unit(window, 16, words=False), earliest_by_suffixes, keep, "binary")
