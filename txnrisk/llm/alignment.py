"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes, so every token is an interval of bytes. The
tokens of both, sorted by start, fall into groups: a new one begins where a
token starts at or behind the furthest end so far, which is where tokens of
both tokenizers end together. Within a group, each token is linked with those
of the other tokenizer that share a byte with it. How many documents hold a
linked pair of ids shows which tokens of the two vocabularies correspond.

The first tokenizer is a byte-level BPE, given with a space before the text; the
second is a piece model with byte fallback, which adds that space itself.

Defined results: null and empty texts, and those whose tokens do not give back
their bytes (such as texts that hold the piece model's own space sign), have no
tokens. Special tokens' names in a text are plain text. Every row counts as a
document, also those with null or repeated ids. Columns of the input that have
the name of a new one are replaced.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F

from txnrisk.llm.tokens import blocks

#: How byte-level vocabularies split texts before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs of ids sent to every task, about 50 MB; more are joined by shuffling.
MOST_SENT = 500_000
ALIGNED = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string", "pairs": "array<long>", "times": "array<int>"}


class Tokenizers(NamedTuple):
    """Both tokenizers, with the bytes of each of their ids."""

    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    bytes_a: list[bytes]
    bytes_b: list[bytes]


def byte_signs() -> dict[str, int]:
    """The visible characters that stand for the 256 bytes in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves, the others for the characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load(byte_level: bytes, pieces: bytes) -> Tokenizers:
    """Tokenizers from the contents of a byte-level BPE's JSON file and of a piece model."""
    model, signs = json.loads(byte_level)["model"], byte_signs()
    ranks = {bytes(signs[c] for c in entry): i for entry, i in model["vocab"].items()}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary are not in the order of its merges")
    a = tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    bytes_a = [b""] * (max(ranks.values()) + 1)
    for entry, i in ranks.items():
        bytes_a[i] = entry
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())]
    return Tokenizers(a, b, bytes_a, bytes_b)


def encode(texts: list[str | None], both: Tokenizers) -> tuple[list[list[int]], list[list[int]]]:
    """Ids of each text by both tokenizers; none where they do not give back its bytes."""
    all_a = [both.a.encode_ordinary(" " + t) if t else [] for t in texts]
    all_b = both.b.encode([t or "" for t in texts], num_threads=1)
    for i, text in enumerate(texts):
        whole = b" " + (text or "").encode()
        if b"".join(map(both.bytes_a.__getitem__, all_a[i])) != whole or b"".join(map(both.bytes_b.__getitem__, all_b[i])) != whole:
            all_a[i], all_b[i] = [], []
    return all_a, all_b


def intervals(ids: list[list[int]], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids one after another, with the start and end of each token in all texts' bytes."""
    flat = np.fromiter((i for row in ids for i in row), np.int64)
    ends = np.cumsum(lengths[flat])
    return flat, ends - lengths[flat], ends


def coalesce(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the tokens by group, then side, then place; and the group of each in that order."""
    order = np.lexsort((side, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.cumsum(np.append(False, starts[order][1:] >= reach[:-1])) if len(order) else order
    within = np.argsort(2 * group + side[order], kind="stable")
    return order[within], group[within]


def written(ids: np.ndarray, marks: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Each id in decimal, followed by its mark (0: none), all in one; and where each of them ends."""
    width = len(str(int(ids.max(initial=0))))
    out = np.zeros((len(ids), width + 1), np.uint8)
    for i in range(width):
        out[:, i] = np.where((ids >= 10 ** (width - 1 - i)) | (i == width - 1), ids // 10 ** (width - 1 - i) % 10 + 48, 0)
    out[:, width] = marks
    return out[out > 0].tobytes(), np.cumsum((out > 0).sum(axis=1))


def align_texts(texts: list[str | None], both: Tokenizers, lengths: tuple[np.ndarray, np.ndarray]) -> list[pa.Array]:
    """The columns of ``ALIGNED`` for some texts."""
    all_a, all_b = encode(texts, both)
    n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (all_a, all_b))
    (a, start_a, end_a), (b, start_b, end_b) = (intervals(ids, n) for ids, n in zip((all_a, all_b), lengths, strict=True))
    doc_a, doc_b = (np.repeat(np.arange(len(texts)), n) for n in (n_a, n_b))
    side = np.repeat([0, 1], [len(a), len(b)])
    order, group = coalesce(np.append(start_a, start_b), np.append(end_a, end_b), side)
    doc, side = np.append(doc_a, doc_b)[order], side[order]
    last = np.append(doc[1:] != doc[:-1], True)[: len(doc)]
    closes = np.append(group[1:] != group[:-1], True)[: len(doc)]
    turns = np.append(side[1:] != side[:-1], True)[: len(doc)]
    text, ends = written(np.append(a, b)[order], np.select([last, closes, turns], [0, ord(";"), ord("|")], ord(",")))
    cuts = np.append(0, ends)[np.append(0, np.cumsum(n_a + n_b))]
    groups = [text[i:j].decode() for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
    # Tokens of B that share a byte with a token of A follow one another.
    first = np.searchsorted(end_b, start_a, side="right")
    shared = np.searchsorted(start_b, end_a, side="left") - first
    link = np.arange(shared.sum()) - np.repeat(np.cumsum(shared) - shared, shared)
    pair = np.repeat(a, shared) * len(both.bytes_b) + b[np.repeat(first, shared) + link]
    # Numbers of a document and of a pair fit into 64 bits: a block has far fewer than 2^31 texts.
    size = len(both.bytes_a) * len(both.bytes_b)
    keys, times = np.unique(np.repeat(doc_a, shared) * size + pair, return_counts=True)
    offsets = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * size), pa.int32())
    id_a, id_b = np.divmod(keys % size, len(both.bytes_b))
    return [
        pa.array(n_a), pa.array(n_b), pa.array(np.bincount(doc[closes], minlength=len(texts))), pa.array(np.bincount(doc_a, shared, len(texts)).astype(np.int64)),
        pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, pa.array((id_a << 32) + id_b)), pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
    ]


def align(docs: DataFrame, byte_level: str | Path, pieces: str | Path) -> DataFrame:
    """Every document with its tokens' groups and links.

    Adds the numbers of tokens, groups and links; ``groups`` in the form ``a1,a2|b1;a3|b2,b3``; and the distinct linked
    ``pairs`` (id of A in the upper 32 bits, id of B in the lower) with the ``times`` each is linked. The two files are read
    here and sent to the tasks, so executors need no copy.
    """
    files = docs.sparkSession.sparkContext.broadcast((Path(byte_level).read_bytes(), Path(pieces).read_bytes()))
    docs = docs.drop(*ALIGNED)

    def aligned(batches):
        both = load(*files.value)
        lengths = tuple(np.array([len(x) for x in entries]) for entries in (both.bytes_a, both.bytes_b))
        for block in blocks(batches, "text", 500_000):
            yield pa.RecordBatch.from_arrays([*block.columns, *align_texts(block["text"].to_pylist(), both, lengths)], [*block.schema.names, *ALIGNED])

    return docs.mapInArrow(aligned, docs.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in ALIGNED.items())).schema)


def score_links(aligned: DataFrame) -> DataFrame:
    """Aligned documents with ``n_best`` and ``count_sum``, and without the pairs.

    A pair's count is the number of documents that hold it linked. ``count_sum`` adds the counts of all links;
    ``n_best`` counts the links whose count is the highest of their token of A, ties included.
    """
    added = ["n_best", "count_sum"]
    rows = aligned.drop(*added, "row").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    counts = links.groupBy("pairs").agg(F.count("*").alias("count")).withColumn("a", F.shiftright("pairs", 32))
    best = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = counts.join(best, "a").select("pairs", "count", (F.col("count") == F.col("most")).alias("best")).checkpoint()
    if counts.count() <= MOST_SENT:
        counts = F.broadcast(counts)
    n = F.col("times").cast("long")
    sums = links.join(counts, "pairs").groupBy("row").agg(F.sum(F.when(F.col("best"), n).otherwise(0)).alias("n_best"), F.sum(n * F.col("count")).alias("count_sum"))
    return rows.join(sums, "row", "left").drop("row", "pairs", "times").fillna(0, added)
