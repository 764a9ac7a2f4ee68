"""Token alignment, filter audits and personal data against brute-force versions, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from txnrisk.llm import alignment, filter_audit, personal_data, queries

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return folder / "byte_bpe_50k.json", folder / "piece_bpe_32k.model"


def aligned_slowly(texts, files):
    """Tokens, groups and links of each text, token by token, with the first tokenizer's own library."""
    import tokenizers

    whole = tokenizers.Tokenizer.from_file(str(files[0]))
    whole.encode_special_tokens = True
    both = alignment.load(*(f.read_bytes() for f in files))
    out = []
    for text in texts:
        data = b" " + (text or "").encode()
        ids = [whole.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)] if text else [[], []]
        pieces = [[both.bytes_a[i] for i in ids[0]], [both.bytes_b[i] for i in ids[1]]]
        if not text or b"".join(pieces[0]) != data or b"".join(pieces[1]) != data:
            out.append((0, 0, 0, Counter(), ""))
            continue
        spans = []
        for own in pieces:
            ends = [sum(map(len, own[: i + 1])) for i in range(len(own))]
            spans.append(list(zip([0, *ends], ends, strict=False)))
        shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = []
        for start, stop in zip([0, *shared], shared, strict=False):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids[k], spans[k], strict=True) if start <= s and e <= stop) for k in (0, 1)))
        links = Counter((a, b) for a, (s, e) in zip(ids[0], spans[0], strict=True) for b, (t, f) in zip(ids[1], spans[1], strict=True) if s < f and t < e)
        out.append((len(ids[0]), len(ids[1]), len(groups), links, ";".join(groups)))
    return out


@pytest.mark.parametrize("most_sent", [alignment.MOST_SENT, 0])
def test_token_alignment(spark, files, monkeypatch, most_sent):
    monkeypatch.setattr(alignment, "MOST_SENT", most_sent)
    rng = random.Random(2)
    words = ["alignment", "naïve", "  ", "\n\n\t", "12345", "東京都", "🙂🙃", "don't", "<0x41>", "<|endoftext|>", "<s>", "x" * 40, "Ünïcödé", "é", "...", "\r\n"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(40)] + [None, "", " ", "a", "has ▁ in it", "nul \0 byte", "long " * 3000]
    texts += texts[:5]
    want = aligned_slowly(texts, files)
    counts = Counter(pair for *_, links, _ in want for pair in links)
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    got = {r.doc_id: r for r in alignment.score_links(alignment.align(docs, *files)).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, n_groups, links, groups) in enumerate(want):
        sums = sum(n for p, n in links.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in links.items())
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) == (n_a, n_b, n_groups, links.total(), groups, *sums), texts[i]
    assert sum(n > 0 for n, *_ in want) > 40 and want[44][0] == 0
    assert alignment.score_links(alignment.align(docs.limit(0), *files)).count() == 0


def audited_slowly(rows, labels):
    """Counts for each part, order and step, by running every order over every document."""
    judged = {i: (q == 1, t == 1) for i, q, t in labels}
    ids = defaultdict(list)
    for i, text, _ in rows:
        ids[text or ""].append(i)
    total = defaultdict(Counter)
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": min(ids[text]) < i,
        }
        good, toxic = judged.get(i, (False, False))
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                out = total[part or "", "".join(order), step]
                here = fails[name] and not gone
                out["redundant"] += fails[name] and gone
                out["unique_fails"] += fails[name] and sum(fails.values()) == 1
                gone = gone or fails[name]
                out["removed"] += here
                out["kept"] += not gone
                out["good_lost"] += here and good
                out["toxic_lost"] += here and toxic
    shapley = Counter()
    for (part, order, step), out in total.items():
        shapley[part, order[step - 1]] += out["removed"]
    return {k: (*(v[c] for c in filter_audit.OUTCOMES), shapley[k[0], k[1][k[2] - 1]]) for k, v in total.items()}


def test_filter_orders(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words[: rng.choice([20, 400])], k=rng.choice([150, 199, 200, 260])) + rng.choice([[], ["#"], ["CAPITALS" * 9]])) for _ in range(60)]
    texts += texts[:20] + [None, "", " \v\f ", "É ÀB"]
    rows = [(7 * i % 101, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 90, 2)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, mask int").repartition(3)
    judged = spark.createDataFrame(labels + labels[:5], LABELS)
    got = filter_audit.audit(filter_audit.document_masks(docs, judged), "ABCDE").collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == audited_slowly(rows, labels)
    assert len(got) == 3 * 600
    assert filter_audit.audit(filter_audit.document_masks(docs.limit(0), judged), "ABCDE").count() == 0


def test_copies_without_or_with_equal_ids(spark):
    docs = spark.createDataFrame([(5, "x", "en"), (5, "x", "en"), (None, "x", "en"), (6, "x", "en")], "doc_id long, text string, lang string")
    masks = filter_audit.document_masks(docs, spark.createDataFrame([], LABELS))
    assert sorted(r.mask >> 4 for r in masks.collect()) == [0, 0, 0, 1]


def forms_slowly(text):
    """Spans of the known forms by plain regular expressions, with places in code points."""
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind, value):
        digits = [int(c) for c in value if c in "0123456789"]
        luhn = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(p.isdigit() and int(p) <= 255 for p in value.split(".")) if kind == "ip" else True, "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    return sorted((m.start(), list(plain).index(kind), kind, m.end()) for kind, p in plain.items() for m in re.finditer(p, text or "") if right(kind, m.group()))


def test_known_forms_of_personal_data(spark):
    # Made-up addresses and numbers, and random runs of the characters they are made of.
    rng = random.Random(9)
    texts = ["".join(rng.choices("@.a1+ -(é9", k=rng.randint(1, 60))) for _ in range(3000)] + ["".join(rng.choices("0123456789. -", [9] * 10 + [4, 1, 1], k=80)) for _ in range(500)]
    texts += [None, "", "a@b.c_d@e.f@g.h", "card 4111 1111 1111 1111, 4111111111111112", "1.2.3.4.5.6.7.8 0001.2.3.255 1.2.3.256", "é +1 (743) 555-3824 x", "7" * 5000, "a" * 3000 + "@", "1." * 5000]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [(s.start, s.rank - 1, s.kind, s.stop) for s in r.spans if not s.by_pattern] == forms_slowly(texts[r.doc_id]), texts[r.doc_id]


def test_patterns_find_unknown_identifiers(spark):
    # Made-up support notes: the same words precede full phone numbers and, elsewhere, short ones of no known form.
    texts = [f"note {i}: please call me at +1 (212) 555-{1000 + i} today" for i in range(20)]
    texts += ["é please call me at 555-0199 today", "order number 5550199 of item 77001234", "nothing to call me about", None]
    texts += [f"order number 88{i}000 shipped" for i in range(9)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, value string").repartition(3)
    out = {r.doc_id: [texts[r.doc_id][s.start : s.stop] for s in r.spans if s.by_pattern] for r in personal_data.find_personal_data(docs).collect()}
    assert {i: v for i, v in out.items() if v} == {20: ["555-0199"]} and len(out) == len(texts)
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_written_spans(spark):
    found = personal_data.find_personal_data(spark.createDataFrame([(1, "a@b.io 10.0.0.1"), (2, "")], "doc_id long, text string"))
    out = {r.doc_id: r.s for r in found.select("doc_id", queries.written_spans(F.col("spans")).alias("s")).collect()}
    assert out == {1: "email:0:6,ip:7:15", 2: ""} and hashlib.sha256(b"").hexdigest().startswith("e3b0")
