"""Find personal data by its form, and by the words that stand before it elsewhere.

E-mail and IP addresses, payment cards and phone numbers are found by their
form. These are the seeds: the two words before them become patterns. A pattern
is trusted as far as seeds follow it whenever it occurs, and a piece of text
that looks like an identifier (it has several digits or an @) is trusted as far
as trusted patterns precede it. Spark passes this trust back and forth over the
graph of patterns and identifiers; identifiers that end up trusted are added.

How often a pattern occurs is counted over all texts, but only for patterns
that precede enough different identifiers to matter. A bitmap of fixed size
tells them from others, so what every task is sent does not grow.

Defined results: null and empty texts hold nothing. Each row is searched on its
own, whatever its id. Places count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from txnrisk.llm.tokens import blocks, mix, texts_of, words_of

KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?+[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A run of identifier characters with a digit or @, and further groups of digits behind it.
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9@._%+-])(?=[A-Za-z._%+-]*+[0-9@])[A-Za-z0-9@._%+-]++(?:\x20[0-9]{2,}+)*+")
LEAST_DIGITS = 5
BITMAP_BITS = 1 << 23
FOUND = "array<struct<kind:string, start:int, stop:int, value:string, before:long>>"


class Span(NamedTuple):
    """A piece of a text; ``kind`` is None for identifiers of no known form."""

    kind: str | None
    start: int
    stop: int


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, looking around each @ so that long words cost no more than short ones."""
    begin, at = 0, text.find("@")
    while at >= 0:
        size = LOCAL_PART.match(text[begin:at][::-1]).end()
        domain = DOMAIN.match(text, at + 1) if size else None
        begin = domain.end() if domain else at + 1
        if domain:
            yield at - size, begin
        at = text.find("@", begin)


def is_ip(text: str) -> bool:
    """Whether no part is above 255."""
    return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in text.split("."))


def is_card(text: str) -> bool:
    """Whether these are 14 to 19 digits whose check digit is right."""
    digits = [int(c) for c in text if c.isdigit()] if len(text) < 40 else []
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0


def known_forms(text: str) -> list[Span]:
    """All e-mail and IP addresses, cards and phone numbers of a text; those of one kind do not overlap."""
    found = [Span("email", *span) for span in emails(text)]
    found += [Span("ip", *m.span()) for m in IP.finditer(text) if is_ip(m.group())]
    found += [Span("card", *m.span()) for m in CARD.finditer(text) if is_card(m.group())]
    found += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m.group()) <= 15]
    return found


def other_identifiers(text: str, known: list[Span]) -> Iterator[Span]:
    """Pieces that look like identifiers and share no character with a known one."""
    taken = sorted((s.start, s.stop) for s in known)
    at = 0
    for m in IDENTIFIER.finditer(text):
        value = m.group().rstrip("._%+-")
        start, stop = m.start(), m.start() + len(value)
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if (at == len(taken) or taken[at][0] >= stop) and ("@" in value or sum(c.isdigit() for c in value) >= LEAST_DIGITS):
            yield Span(None, start, stop)


def patterns_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: where it starts, and a hash of the two words before it in its text (0: there are not two).

    Also where each text's words begin, and the texts' first bytes are counted from the first text on.
    """
    words = words_of(texts_of(column), lower=True)
    before = np.zeros(len(words.hashes), np.int64)
    before[2:] = mix(words.hashes[:-2] * np.uint64(3) + words.hashes[1:-1]).view(np.int64)
    for i in (0, 1):
        first = words.offsets[:-1] + i
        before[first[first < words.offsets[1:]]] = 0
    return words.starts, before, words.offsets


def found_in(column: pa.Array) -> list[list[dict]]:
    """Everything that looks like an identifier in each text, with the pattern before it."""
    texts = column.to_pylist()
    spans = [[*(known := known_forms(t)), *other_identifiers(t, known)] if t else [] for t in texts]
    out: list[list[dict]] = [[] for _ in texts]
    holders = [i for i, found in enumerate(spans) if found]
    if not holders:
        return out
    starts, before, offsets = patterns_of(column.take(pa.array(holders)))
    base = 0
    for k, i in enumerate(holders):
        text, at, place = texts[i], 0, base
        own = starts[offsets[k] : offsets[k + 1]]
        for span in sorted(spans[i], key=lambda s: s.start):
            place, at = place + len(text[at : span.start].encode()), span.start
            word = offsets[k] + np.searchsorted(own, place, side="right") - 1
            out[i].append({"kind": span.kind, "start": span.start, "stop": span.stop, "value": text[span.start : span.stop].lower(), "before": int(before[word]) or None})
        base = place + len(text[at:].encode())
    return out


def count_patterns(docs: DataFrame, wanted: DataFrame) -> DataFrame | None:
    """How often each ``wanted`` pattern (``before``) occurs in all texts; None if none is wanted."""
    place = F.pmod("before", F.lit(BITMAP_BITS)) + 1
    # At most 256 rows of 4 KB, whatever the number of patterns.
    parts = wanted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    if not parts:
        return None
    size = len(parts[0].bits)
    bits = np.zeros(BITMAP_BITS // 8 + size, np.uint8)
    for part in parts:
        # Places count from 1, and so do the buckets that hold them.
        bits[part.part * size : (part.part + 1) * size] = np.frombuffer(part.bits, np.uint8)
    sent = docs.sparkSession.sparkContext.broadcast(bits)
    shift = 8 * size

    def counted(batches):
        for block in blocks(batches, "text"):
            _, before, _ = patterns_of(block["text"])
            place = before % BITMAP_BITS + shift
            hit = (sent.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1
            names, n = np.unique(before[(hit == 1) & (before != 0)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(n)], ["before", "n"])

    return docs.select("text").mapInArrow(counted, "before long, n long").groupBy("before").agg(F.sum("n").alias("total"))


def trusted_values(edges: DataFrame, seeds: DataFrame, totals: DataFrame, rounds: int, support: int, least: float) -> DataFrame:
    """``value``, ``kind`` and ``trust`` of the identifiers that trusted patterns precede.

    ``edges`` counts (``n``) how often each ``value`` follows each pattern (``before``); ``seeds`` has the values of
    known kinds; ``totals`` says how often each pattern occurs at all.
    """
    sure = seeds.withColumn("trust", F.lit(1.0))
    values = sure
    for _ in range(rounds):
        follows = edges.join(values, "value").groupBy("before", "kind").agg(F.sum(F.col("n") * F.col("trust")).alias("n"), F.count("*").alias("values"))
        patterns = follows.where(F.col("values") >= support).join(totals, "before").select("before", "kind", (F.col("n") / F.col("total")).alias("trust"))
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
        learned = edges.join(patterns.where(F.col("trust") >= least), "before").groupBy("value", "kind").agg((1 - doubt).alias("trust"))
        learned = learned.join(seeds.select("value"), "value", "left_anti")
        values = sure.unionByName(learned)
    return learned.where(F.col("trust") >= least)


def find_personal_data(docs: DataFrame, rounds: int = 3, support: int = 3, least: float = 0.8) -> DataFrame:
    """Every document without its text, but with ``spans``: where personal data stands, of which kind, and whether by pattern.

    A pattern must precede ``support`` different trusted identifiers, and must be followed by such in a share of
    ``least`` of its places; an identifier needs the trust ``least``. A column ``spans`` of the input is replaced.
    """
    columns = [c for c in docs.columns if c not in ("text", "spans")]

    def searched(batches):
        for block in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([*(block[c] for c in columns), pa.array(found_in(block["text"]), found_type)], [*columns, "spans"])

    found_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("value", pa.string()), ("before", pa.int64())]))
    schema = docs.select(*columns, F.lit(None).cast(FOUND).alias("spans")).schema
    # One row per document, with little more than the places of its identifiers.
    rows = docs.select(*columns, "text").mapInArrow(searched, schema).select(F.struct(*columns).alias("doc"), "spans", F.monotonically_increasing_id().alias("row")).checkpoint()
    known = F.transform(F.filter("spans", lambda s: s.kind.isNotNull()), lambda s: span_of(s.kind, s.start, s.stop, F.lit(False)))
    found = rows.select("row", F.inline("spans"))
    edges = found.where("before is not null").groupBy("before", "value").agg(F.count("*").alias("n"))
    totals = count_patterns(docs, edges.groupBy("before").agg(F.count("*").alias("values")).where(F.col("values") >= support))
    if totals is None:
        return rows.select("doc.*", F.array_sort(known).alias("spans"))
    seeds = found.where("kind is not null").select("value", "kind").distinct()
    values = trusted_values(edges.checkpoint(), seeds.checkpoint(), totals.checkpoint(), rounds, support, least)
    best = values.groupBy("value").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))
    learned = found.where("kind is null").drop("kind").join(best, "value").groupBy("row").agg(F.collect_list(span_of(F.col("kind"), F.col("start"), F.col("stop"), F.lit(True))).alias("learned"))
    spans = F.array_sort(F.concat(known, F.coalesce("learned", F.array().cast(SPANS))))
    return rows.join(learned, "row", "left").select("doc.*", spans.alias("spans"))


SPANS = "array<struct<start:int, rank:int, kind:string, stop:int, by_pattern:boolean>>"


def span_of(kind: Column, start: Column, stop: Column, by_pattern: Column) -> Column:
    """A span that sorts by its start, then by kind."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int")
    return F.struct(start.alias("start"), rank.alias("rank"), kind.alias("kind"), stop.alias("stop"), by_pattern.alias("by_pattern"))
