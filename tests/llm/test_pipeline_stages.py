"""The corpus pipeline's stages on a small corpus made up for these tests, with copies, leaks, bad texts and odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, line int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Rows by what they are: 300 clean texts, then copies of some, poor and toxic texts, and leaks."""
    rng = random.Random(3)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(500)] for lang, letters in {"en": "abcdefgh", "de": "mnopqrst"}.items()}

    def text(lang, lines=12):
        return "\n".join(" ".join(rng.choices(words[lang], k=15)) for _ in range(lines))

    clean = [(i, lang := "en" if i % 4 else "de", text(lang)) for i in range(300)]
    rows = [(i, t, lang) for i, lang, t in clean]
    item = " ".join(rng.choices(words["en"], k=25))
    rows += [(1000 + i, clean[i][2], clean[i][1]) for i in range(20)]
    rows += [(1100 + i, clean[i][2].replace("\n", f"\nadded{i} ", 1), clean[i][1]) for i in range(20, 40)]
    rows += [(1200 + i, f"{text("en", 3)}\nbefore{i} {item} after{i}\n{text("en", 3)}", "en") for i in range(10)]
    # "vile" and "####" stand for insults and junk.
    rows += [(2000 + i, text("en").replace(" ", " vile " if i % 2 else " #### ", 40), "en") for i in range(200)]
    rows += [(5, clean[5][2], "de" if 5 % 4 == 0 else "en"), (None, text("en"), "en"), (None, clean[7][2], "en"), (7, text("en"), "en"), (3000, None, None), (3001, "", "en")]
    folder = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or ""), 0) for i, t, lang in rows], DOCS)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(300)] + [(2000 + i, 0, i % 2) for i in range(0, 150)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_does_its_own_part(spark, tables):
    docs, left = spark.read.parquet(f"{tables}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == columns if name != "source mixing" else [*columns, "rate"]
        left.append([r.doc_id for r in docs.collect()])
    good, lines, single, unleaked, mixed = left
    # The last fifty of the 200 bad texts have no label.
    assert sum(i is not None and 2000 <= i < 2200 for i in good) < 15 and set(range(300)) <= set(good)
    assert len(lines) == len(good)
    # Exact and near copies go, whatever their ids; the first of each stays, once.
    assert not [i for i in single if i and 1000 <= i < 1200] and set(range(300)) <= set(single)
    assert single.count(5) == 1 and single.count(7) == 2 and single.count(None) == good.count(None) - 1
    assert not [i for i in unleaked if i and 1200 <= i < 1300] and set(range(300)) <= set(unleaked)
    assert set(mixed) <= set(unleaked) and len(mixed) > 200


def test_empty_tables_give_empty_results(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
