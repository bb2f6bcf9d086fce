"""Every step of the corpus pipeline on rows without id, repeated rows and columns named like those it adds. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

NAMES = ["doc_id", "text", "source", "lang", "copies", "col", "accepted", "words", "_score", "size", "identity", "kept"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents of random words, labels that trust them, and one benchmark item."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(20, 60))) for _ in range(60)]
    rows = [(k if k % 3 else None, text, "ab"[k % 2]) for k, text in enumerate(texts)]
    rows += [rows[1], rows[1], rows[3], (100, texts[2], "a"), (101, texts[3] + " end", "b"), (None, None, None), (102, "", "a"), (103, "word " + texts[5], "a")]
    rows = [(*row, "en", *[f"{name} {k}" for name in NAMES[4:]]) for k, row in enumerate(rows)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, " + ", ".join(f"{n} string" for n in NAMES[4:])).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1) for k in range(60)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, texts[5], ""), (2, texts[6], "")], "item_id long, text string, answer string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def changed(before, after):
    """Rows that went and rows that came, told apart by the column that numbers them."""
    had, has = Counter(r["copies"] for r in before.collect()), Counter(r["copies"] for r in after.collect())
    assert after.columns == NAMES
    return sorted(int(c.split()[1]) for c in (had - has).elements()), sorted(int(c.split()[1]) for c in (has - had).elements())


def test_only_rows_without_words_are_rejected_among_trusted_texts(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert changed(docs, pipeline.reject_low_quality(spark, docs, tables)) == ([65, 66], [])


def test_near_copies_go_and_rows_without_id_are_compared_too(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    # 3 has no id, so its near copy 64 with id 101 stays and both rows with the text of 3 go
    assert changed(docs, pipeline.drop_near_duplicates(spark, docs, tables)) == ([3, 62, 63, 67], [])


def test_leaks_go_with_and_without_id(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert changed(docs, pipeline.drop_benchmark_leaks(spark, docs, tables)) == ([5, 6, 67], [])


def test_mix_takes_every_row_as_often_as_planned(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    mixed = pipeline.mix_to_targets(spark, docs, tables)
    planned = pipeline.mix_sources(docs.select("doc_id", "text", "source"))
    assert mixed.columns == NAMES
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in planned.collect())
    assert max(Counter(r["copies"] for r in mixed.collect()).values()) <= 2
    assert mixed.where("doc_id is null").count() > 0


def test_all_steps_in_a_row_and_on_no_documents(spark, tables, tmp_path):
    assert pipeline.run(spark, tables).count() > 0
    none = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, step in pipeline.STAGES:
        assert step(spark, none, tables).count() == 0
