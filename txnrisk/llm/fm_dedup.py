"""Remove word sequences that stand in an earlier document, by FM-indexes.

Each shard keeps its texts in a compressed FM-index: the Burrows-Wheeler
transform of their words, held in a wavelet tree of bit vectors. The windows of
the documents dealt to the shard are matched against it by backward search,
word by word from their last; a window still matched after its full length has
an interval in the index, and the interval's earliest document keeps it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.llm.repeats import LAST, Unit, remove_repeats
from txnrisk.llm.suffix_dedup import suffix_array
from txnrisk.llm.tokens import Texts, texts_of, words_of


class WaveletTree:
    """Counts a symbol's occurrences in any prefix of a sequence, one bit of the symbol at a time.

    Each level holds one bit of every symbol, after the symbols were stably
    sorted by their higher bits, packed by 64 with running counts.
    """

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.levels = []
        for bit in reversed(range(max(int(kinds - 1).bit_length(), 1))):
            ones = (symbols >> bit) & 1 == 1
            padded = np.zeros((len(ones) // 64 + 1) * 64, np.uint8)
            padded[: len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view("<u8")
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))[:-1]
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.base = self._place(np.arange(kinds), np.zeros(kinds, np.int64))

    def _place(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            word, left = ends >> 6, (ends & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << left) - np.uint64(1)))
            ends = np.where((symbols >> bit) & 1 == 1, zeros + ones, ends - ones)
        return ends

    def count(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        return self._place(symbols, ends) - self.base[symbols]


class FMIndex:
    """Finds every place where a sequence of symbols occurs; symbols run from 1, 0 ends the text."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        ended = np.append(symbols, 0)
        self.order = suffix_array((ended << kinds.bit_length()) | np.append(ended[1:], 0), 2 * kinds.bit_length(), 2)
        self.tree = WaveletTree(ended[self.order - 1], kinds)
        self.first = np.append(0, np.cumsum(np.bincount(ended, minlength=kinds)))[:-1]

    def search(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the sorted suffixes that begin with each window of ``length`` symbols.

        The windows are taken from the indexed text, so one whose interval is
        down to a single place has found itself and is not followed further.
        """
        last = symbols[starts + length - 1]
        low, high = self.first[last], np.append(self.first, len(self.order))[last + 1]
        going = np.arange(len(starts))
        for back in range(2, length + 1):
            going = going[high[going] - low[going] > 1]
            symbol = symbols[starts[going] + length - back]
            low[going] = self.first[symbol] + self.tree.count(symbol, low[going])
            high[going] = self.first[symbol] + self.tree.count(symbol, high[going])
        return low, high


def earliest_by_search(texts: Texts, docs: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's windows begin in the second array: the earliest document of each window."""
    words = words_of(texts)
    names, symbols = np.unique(words.hashes, return_inverse=True)
    index = FMIndex(symbols + 1, len(names) + 1)
    text = np.repeat(np.arange(len(docs)), np.diff(words.offsets))
    whole = np.arange(len(text)) + unit.window <= words.offsets[1:][text]
    windows = np.flatnonzero(whole)
    low, high = index.search(symbols + 1, windows, unit.window)
    owner = np.append(np.where(whole, docs[text], LAST), [LAST, LAST])[np.append(index.order, len(text))]
    earliest = docs[text[windows]]
    # Equal windows have the same interval and others have separate ones, so each minimum is taken once.
    several = np.flatnonzero(high - low > 1)
    if len(several):
        begin, example, interval = np.unique(low[several], return_index=True, return_inverse=True)
        ranges = np.stack([begin, high[several][example]], axis=1).ravel()
        earliest[several] = np.minimum.reduceat(owner, ranges)[::2][interval]
    return np.append(0, np.cumsum(np.diff(words.offsets) - unit.window + 1)), earliest


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Every document, with all its columns, without the words covered by a ``window`` of words that also starts in an earlier document.

    ``text`` has the words left, joined by single spaces, and ``removed`` the ranges
    of words (``start``, ``stop``, counted from 0) that are gone.
    """

    def keep(text: bytes, gone: list[tuple[int, int]]) -> bytes:
        words = words_of(texts_of(pa.array([text], pa.binary())))
        cuts = [0, *(x for span in gone for x in span), len(words.starts)]
        kept = []
        for a, b in zip(cuts[::2], cuts[1::2], strict=True):
            if b > a:
                kept += text[words.starts[a] : words.ends[b - 1]].split()
        return b" ".join(kept)

    return remove_repeats(docs, Unit(window, 4, words=True), earliest_by_search, keep, "string")
