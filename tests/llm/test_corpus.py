"""Corpus operators against brute-force versions, on small documents made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import chat, decontamination, fingerprints, fm_dedup, language_model, line_dedup, mixing, near_dedup, quality, queries, suffix_dedup
from txnrisk.llm.tokens import texts_of

SPACES = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, node string, bucket int"


def made_up() -> list[tuple]:
    """Random texts with copies, near copies, shared passages, and odd rows; the last columns clash with names used inside."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    texts += [t + " tail" for t in texts[:15]] + texts[5:10]
    passage = " ".join(rng.choices(words, k=30))
    texts += [f"{t}\n{passage}\n{t[:40]}" for t in texts[20:30]]
    texts += [None, "", " \t\n", "one", "ONE", "two words", "z" * 3000, "z" * 400, "a b " * 200]
    ids = list(range(0, 3 * len(texts), 3))
    rng.shuffle(ids)
    return [(i, t, "x", 1) for i, t in zip(ids, texts, strict=True)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def without_earlier(rows, split, window):
    """Symbols of each document that no window of an earlier document covers."""
    seen, out = {}, {}
    for i, text, *_ in sorted(rows):
        symbols = split(text or "")
        gone = [False] * len(symbols)
        for j in range(len(symbols) - window + 1):
            key = tuple(symbols[j : j + window])
            if seen.setdefault(key, i) < i:
                gone[j : j + window] = [True] * window
        out[i] = (len(symbols), sum(gone), [s for s, g in zip(symbols, gone, strict=True) if not g])
    return out


def test_repeated_bytes(docs, rows, empty):
    want = without_earlier(rows, lambda t: list(t.encode()), 50)
    cleaned = suffix_dedup.remove_repeated_bytes(docs)
    assert cleaned.columns == [*docs.columns, "removed"] and cleaned.count() == len(rows)
    source = {i: (t or "").encode() for i, t, *_ in rows}
    for r in cleaned.collect():
        text = bytearray(source[r.doc_id])
        for span in reversed(r.removed):
            del text[span.start : span.stop]
        assert (bytes(r.text), r.node, r.bucket) == (bytes(want[r.doc_id][2]), "x", 1) and text == r.text
    for r in queries.byte_digests(cleaned).collect():
        n, gone, kept = want[r.doc_id]
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (n, gone, hashlib.sha256(bytes(kept)).hexdigest())
    assert suffix_dedup.remove_repeated_bytes(empty).count() == 0


def test_repeated_words(docs, rows, empty):
    want = without_earlier(rows, lambda t: re.findall(SPACES, t), 13)
    cleaned = fm_dedup.remove_repeated_words(docs)
    assert cleaned.columns == [*docs.columns, "removed"] and cleaned.count() == len(rows)
    source = {i: re.findall(SPACES, t or "") for i, t, *_ in rows}
    for r in cleaned.collect():
        words = source[r.doc_id]
        for span in reversed(r.removed):
            del words[span.start : span.stop]
        assert (r.text, r.node, r.bucket) == (" ".join(want[r.doc_id][2]), "x", 1) and " ".join(words) == r.text
    for r in queries.word_digests(cleaned).collect():
        n, gone, kept = want[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, gone, hashlib.sha256(" ".join(kept).encode()).hexdigest())
    assert fm_dedup.remove_repeated_words(empty).count() == 0


def test_rows_without_or_with_equal_ids_keep_their_own_text(spark):
    text = "some words that are long enough to fill more than one window of fifty bytes"
    found = spark.createDataFrame([(None, text), (7, text), (7, "other " + text), (None, None)], "doc_id long, text string")
    out = sorted((r.doc_id or 99, r.n_bytes, r.n_removed) for r in queries.byte_digests(suffix_dedup.remove_repeated_bytes(found)).collect())
    assert out == [(7, 75, 0), (7, 81, 0), (99, 0, 0), (99, 75, 75)]


def near_groups(rows):
    """Shingle set size and smallest linked id of each document, by comparing all pairs."""

    def shingles(text):
        words = re.findall(SPACES, (text or "").lower())
        return frozenset(zip(words, words[1:], strict=False)) if len(words) > 1 else frozenset(words)

    sets = {i: shingles(t) for i, t, *_ in rows}
    links = {a: [b for b in sets if (both := len(sets[a] & sets[b])) and 100 * both >= 80 * len(sets[a] | sets[b])] for a in sets}
    root, before = {i: i for i in sets}, None
    while root != before:
        before, root = root, {i: min([root[i], *(root[b] for b in links[i])]) for i in sets}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_duplicates(docs, rows, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, words=2).collect()}
    assert got == near_groups(rows)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_common_shingles_are_counted_over_all_small_sets(spark):
    """Every fifth set has shingle 1, the others have shingles of their own; the large set does not count."""
    small = [(2, np.array([1 if i % 5 == 0 else 100 + i, 1000 + i], np.uint64).tobytes()) for i in range(20)]
    sets = spark.createDataFrame([*small, (near_dedup.SMALL + 1, b"")], "size long, few binary").repartition(4)
    assert near_dedup.common_shingles(sets).tolist() == [1]
    assert near_dedup.common_shingles(sets, share=0.25).tolist() == []


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 5_000])
def test_near_duplicates_around_a_large_group(spark, monkeypatch, block):
    """Copies with ever more changes: most are linked, the rest lie just outside and must all be compared."""
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = rng.choices(words, k=150)
    texts = []
    for i in range(400):
        copy = list(base)
        for at in rng.sample(range(150), i // 24):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()}
    want = near_groups(rows)
    assert got == want and 20 < sum(kept for *_, kept in want.values()) < 300


def without_repeated_runs(texts, words=5):
    """Texts without the lines of every maximal run that also stands earlier, found by comparing all pairs of lines."""
    lines = [[(i, x.strip(" ")) for i, x in enumerate((t or "").split("\n")) if x.strip(" ")] for t in texts]
    out = []
    for d, text in enumerate(texts):
        gone = set()
        for p in range(len(lines[d])):
            for e in range(d + 1):
                for q in range(len(lines[e]) if e < d else p):
                    n = 0
                    while p + n < len(lines[d]) and q + n < len(lines[e]) and lines[d][p + n][1] == lines[e][q + n][1]:
                        n += 1
                    if sum(len(x.split()) for _, x in lines[d][p : p + n]) >= words:
                        gone |= {i for i, _ in lines[d][p : p + n]}
        left = [x for i, x in enumerate((text or "").split("\n")) if i not in gone]
        out.append(None if text is None else "" if gone and len(gone) == len(lines[d]) else "\n".join(left))
    return out


def test_repeated_lines(spark, empty):
    """Runs of any number of short lines, across blank lines, overlapping, and within one document."""
    rng = random.Random(12)
    lines = ["a", "b", "c d", "e f g", " h i j k l ", "", " ", "m", "n", "o p"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(60)]
    texts += ["p q\nr s\nt u", "v\np q\nr s\nt u", "p q\n\nr s\n\nt u\nw", None, "", "\n\n", "\n".join(f"{i} x" for i in range(40)), "\n".join(f"{i} x" for i in range(40))]
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("line", F.lit(1))
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(found).collect()}
    assert [out[i] for i in range(len(texts))] == without_repeated_runs(texts)
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_repeated_rows_and_mostly_repeated_documents(spark):
    long = "\n".join(f"line {i} of a long text" for i in range(40))
    rows = [(1, long), (1, long), (2, long + "\none more line"), (3, "line 3 of a long text\n" + " ".join(map(str, range(30)))), (None, long)]
    found = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted((r.doc_id or 9, r.text) for r in line_dedup.remove_repeated_lines(found).collect())
    assert out == [(1, long), (1, long), (2, "one more line"), (3, " ".join(map(str, range(30)))), (9, "")]
    out = sorted((r.doc_id or 9, r.text) for r in line_dedup.remove_repeated_lines(found, least_left=0.2).collect())
    assert out == [(1, long), (1, long), (2, long + "\none more line"), (3, " ".join(map(str, range(30)))), (9, long)]


def test_word_scores(docs, empty):
    out = language_model.score(docs, F.col("doc_id") % 7 == 2).collect()
    assert len(out) == docs.count()
    assert all(r.n_known <= r.n_tokens and r.score < 0 for r in out)
    assert language_model.score(empty, F.lit(False)).count() == 0


def test_held_out_gain_where_words_follow_from_the_one_before(spark):
    """Word frequencies cannot see the order of words; the gain must be most of what the order tells."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(60)]
    after = {w: rng.sample(words, 3) for w in words}
    texts = []
    for _ in range(140):
        text = [rng.choice(words)]
        while len(text) < 80:
            text.append(rng.choice(after[text[-1]]))
        texts.append(" ".join(text))
    out = language_model.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") % 7 == 2).collect()
    held = [r for r in out if r.held_out]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.5 * math.log10(60 / 3)


def test_splitting_a_bucket_takes_memory_for_its_distinct_windows_only():
    rng = np.random.default_rng(3)
    words = rng.integers(97, 123, (300, 6), np.uint8)
    words[:, 5] = 32
    texts = words[rng.integers(0, 300, (8_000, 100))].reshape(8_000, -1)
    bucket = pa.table({"text": [t.tobytes().decode() for t in texts]})
    tracemalloc.start()
    try:
        language_model.contents_of(bucket)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 18 * texts.size


def test_every_window_finds_its_own_chance():
    """Among so many windows, thousands meet in one place of the first table."""
    rng = np.random.default_rng(5)
    windows = np.unique(np.append(rng.integers(0, 2**64, 50_000, np.uint64), np.arange(1_000, dtype=np.uint64)))
    chances = -rng.random(len(windows), np.float32)
    tables = language_model.tables_of(windows, chances)
    asked = rng.integers(0, len(windows), 200_000)
    assert np.isnan(tables[0][language_model.place_of(windows, tables[0])]).sum() > 1_000
    assert (language_model.look_up(tables, windows[asked]) == chances[asked]).all()


def test_few_windows_need_a_second_table():
    rng = np.random.default_rng(6)
    windows = np.unique(rng.integers(0, 2**64, 60_000, np.uint64))
    first = language_model.tables_of(windows, -rng.random(len(windows), np.float32))[0]
    assert np.isnan(first[language_model.place_of(windows, first)]).mean() < 0.25


def test_plain_words_and_windows():
    texts = [" Ab\t\ncd ", None, "", "x", " \n", "\x0bÉ\r\nf", "g"]
    words = language_model.plain(texts_of(pa.array(texts)))
    want = [b"".join(w + b" " for w in (t or "").encode().lower().split()) for t in texts]
    assert [words.data[a:b].tobytes() for a, b in pairwise(words.offsets)] == want
    steps = [b"\xff" * 7 + w + b"\xff" for w in want]
    found = language_model.windows_of(language_model.spelled(words))
    assert [int(w) for w in found] == [int.from_bytes(s[i + 7 : i + 8] + s[i : i + 7], "little") for s in steps for i in range(len(s) - 7)]


def tree_score(learned, text):
    """Log10 chance of a text, from counts of every context of up to seven bytes."""

    def steps(text):
        data = b"\xff" * 7 + b"".join(w.lower().encode() + b" " for w in text.split()) + b"\xff"
        return [(data[i - 7 : i], data[i]) for i in range(7, len(data))]

    follows = {}
    for before, symbol in (s for t in learned for s in steps(t)):
        for depth in range(8):
            counts = follows.setdefault(before[7 - depth :], {})
            counts[symbol] = counts.get(symbol, 0) + 1

    def chances(before):
        chance = [1 / 256] * 256
        for depth in range(8):
            counts = follows.get(before[7 - depth :], {})
            total = sum(counts.values())
            own = [(counts.get(s, 0) + len(counts) * chance[s]) / (total + len(counts)) for s in range(256)] if counts else chance
            if total >= 8 and sum(n * math.log(own[s] / chance[s]) for s, n in counts.items()) > 10:
                chance = own
        assert abs(sum(chance) - 1) < 1e-9
        return chance

    return sum(math.log10(chances(before)[symbol]) for before, symbol in steps(text))


def test_scores_are_those_of_the_longest_states(spark):
    """Letters of several scripts, in a corpus too small for a sample of it to show them all."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdéжшя猫犬", k=rng.randint(2, 6))) for _ in range(30)]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(20)] + ["", "unseen Words", words[0]]
    out = {r.doc_id: r.score for r in language_model.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") >= 15).collect()}
    for i in (0, 15, 16, 20, 21, 22):
        assert out[i] == pytest.approx(tree_score(texts[:15], texts[i]), rel=1e-5)


def test_fingerprints(docs, rows, empty):
    ordered = sorted((i, t or "") for i, t, *_ in rows)
    out = {r.doc_id: r for r in fingerprints.compare_edits(docs).collect()}
    prints = {}
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert out[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, out[i].fingerprint) == out[i].fingerprint
        assert 0 <= out[i].near_next <= 1
        assert edited != text or out[i].near_edited == 1
    assert fingerprints.compare_edits(empty).count() == 0


def test_benchmark_items_inside_documents(spark, docs, rows, empty):
    words = rows[25][1].split() + rows[26][1].split()
    item = " ".join((words * 5)[:20])
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, " ".join(str(i) for i in range(30)))], "item_id long, text string")
    holder = spark.createDataFrame([(1000, "before " + "".join(c.upper() if c.isascii() else c for c in item).replace(" ", "\n") + " after", "x", 1)], SCHEMA)
    both = docs.union(holder)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(both, items).collect()}
    assert (1000, 1) in found and {i for _, i in found} == {1}
    clean = decontamination.decontaminate(both, items)
    assert clean.columns == both.columns and clean.count() == both.count() - len({d for d, _ in found})
    assert decontamination.find_items(docs, items.limit(0)).count() == 0 and decontamination.decontaminate(empty, items).count() == 0


def test_contained_items_match_brute_force(spark):
    random.seed(11)

    def text(most):
        return " ".join(random.choice("abc") for _ in range(random.randint(0, most)))

    texts, wanted = [*(text(60) for _ in range(60)), None, "", "a", "a b"], [*(text(12) for _ in range(40)), None, " ", "B", "c\tA", "c a"]

    def runs(t, size):
        words = (t or "").lower().split()
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}

    want = set()
    for j, item in enumerate(wanted):
        size = min(5, len((item or "").split()))
        own = runs(item, size) if size else set()
        want |= {(i, j, len(own), n) for i, t in enumerate(texts) if own and 10 * (n := len(own & runs(t, size))) >= 8 * len(own)}
    docs, items = (spark.createDataFrame(list(enumerate(x)), f"{name} long, text string") for name, x in (("doc_id", texts), ("item_id", wanted)))
    found = decontamination.find_items(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.n_shingles, r.n_shared) for r in found} == want and len(found) == len(want)
    left = {r.doc_id for r in decontamination.decontaminate(docs, items.where("length(text) > 8")).collect()}
    assert left == set(range(len(texts))) - {i for i, j, *_ in want if len(wanted[j] or "") > 8}


def test_grades_of_held_out_documents(spark):
    rng = random.Random(1)
    common = [f"w{i}" for i in range(200)]
    # "vile" and "####" stand for insults and junk in these made-up texts.
    marks = {0: "vile", 1: "####", 2: "fine"}
    data = [(i, " ".join(rng.sample(common, 20) + [marks[i % 3]]), i % 3) for i in range(600)]
    frame = spark.createDataFrame(data, "doc_id long, text string, grade int")
    model = quality.train(frame.drop("grade"), frame.where("doc_id < 400").select("doc_id", "grade"))
    out = quality.grade(frame.where("doc_id >= 400"), model).collect()
    assert sum(r.kept == (r.grade == 2) for r in out) > 0.95 * len(out)
    assert model.thresholds[0] < model.thresholds[1]
    with pytest.raises(ValueError, match="no rated documents"):
        quality.train(frame, frame.select("doc_id", "grade").limit(0))


def test_rates_reach_target_shares(spark, empty):
    data = [(i, ("le chat noir " if i % 5 == 0 else "the black cat ") * (1 + i % 4), "fr" if i % 5 == 0 else "en") for i in range(200)]
    frame = spark.createDataFrame([*data, (900, None, "en"), (901, "the cat", None)], "doc_id long, text string, lang string")
    out = mixing.mix(frame, "lang", {"fr": 0.5, "en": 0.5}).collect()
    words = {k: sum(r.rate * len(r.text.split()) for r in out if r.text and ("le" in r.text.split()) == k) for k in (True, False)}
    assert len(out) == 202 and min(r.rate for r in out) >= 0
    assert abs(words[True] / sum(words.values()) - 0.5) < 0.02
    assert mixing.mix(empty, "node").count() == 0


def test_views_of_a_dialogue(spark):
    # Made-up chat turns of three speakers.
    turns = [(1, 0, "ann", "hi"), (1, 1, "bob", "hello"), (1, 2, None, None), (1, 3, "ann", "bye"), (None, None, "eve", "?")]
    out = {(r.conv_id, r.assistant): r for r in chat.rotate_views(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert set(out) == {(1, "ann"), (1, "bob"), (1, "someone"), (None, "eve")}
    ann = out[1, "ann"]
    assert [ann.text[s.start : s.stop] for s in ann.learned] == ["hi<|end|>", "bye<|end|>"]
    assert "<|user name=bob|>\nhello<|end|>" in ann.text and ann.n_turns == 4


def test_tables_of_very_few_words(spark):
    for text in ("one", "one two", "one two three"):
        found = spark.createDataFrame([(1, text)], "doc_id long, text string")
        assert [r.text for r in fm_dedup.remove_repeated_words(found).collect()] == [text]


def test_common_prefixes_of_long_and_short_texts():
    random.seed(5)
    texts = ["".join(random.choice("ab") for _ in range(n)).encode() for n in (700, 3, 1, 60, 257, 0, 256)]
    column = texts_of(pa.array([*texts, texts[0][100:500]], pa.binary()))
    whole = b"".join([*texts, texts[0][100:500]])
    order = suffix_dedup.suffix_array(np.frombuffer(whole, np.uint8).astype(np.uint64), 8, 1)
    assert order.tolist() == sorted(range(len(whole)), key=lambda i: whole[i:])
    shared = suffix_dedup.common_prefixes(column.data, order, column.offsets, 50)
    for one, other in zip(order[:-1], order[1:], strict=True):
        assert shared[other] == min(50, len(os.path.commonprefix([whole[one:], whole[other:]])))
