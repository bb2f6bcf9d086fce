"""Leaks don't depend on how many items one index holds. All texts are made up for the test."""

from __future__ import annotations

import random

from ledgerhawk.llm.benchmark_leaks import find_leaks


def test_scores_are_the_same_for_any_number_of_indexes(spark):
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(150)]
    items = [" ".join(draw.choices(vocabulary, k=draw.randint(4, 40))) for _ in range(60)] + [None, "", "?!"]
    noise = [" ".join(draw.choices(vocabulary, k=200)) for _ in range(20)]
    texts = [f"{draw.choice(noise)} {t} {draw.choice(noise)}" for t in items] + noise
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    whole, parts = ({(r.doc_id, r.item_id): round(r.score, 9) for r in find_leaks(docs, table, size).collect()} for size in (1000, 13))
    assert whole == parts and {(k, k) for k in range(60)} <= set(whole)
