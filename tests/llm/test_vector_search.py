"""Vector search against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerhawk.llm import vector_search
from ledgerhawk.llm.vector_search import nearest_vectors


def all_pairs(rows, k, every):
    """The exact answer, with sums taken from the first component on."""
    found = {}
    for query, x in rows:
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y)), other) for other, y in rows if other != query)
            found[query] = [(other, -score) for score, other in scores[:k]]
    return found


def search(spark, rows, k, every, dtype="array<double>"):
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows], f"vec_id long, embedding {dtype}, rank int, query string").repartition(4)
    found = {}
    for r in nearest_vectors(frame, F.col("vec_id") % every == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_small_tables_are_searched_exactly_with_ties_by_id(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-3, 4, (150, 6)).astype(float)
    vectors[::7] = vectors[1] = [1, 2, 0, 0, 1, 3]  # many copies
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors) if v.any()]
    assert search(spark, rows + rows[:20], 12, 5) == all_pairs(rows, 12, 5)
    assert search(spark, rows[:6], 12, 1) == all_pairs(rows[:6], 12, 1)


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [3.0, -1.0])]
    odd = [(4, None), (5, [0.0, 0.0]), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [1.0]), (10, []), (None, [1.0, 1.0])]
    assert search(spark, rows + odd, 5, 1) == all_pairs(rows, 5, 1)
    assert search(spark, odd[:4], 5, 1) == {}
    assert search(spark, [], 5, 1) == {}


@pytest.mark.parametrize("equal_lengths", [True, False])
def test_recall_where_only_a_share_is_reranked(spark, monkeypatch, equal_lengths):
    monkeypatch.setattr(vector_search, "LEAST_RERANKED", 50)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(6000, 24)) + 2 * draw.normal(size=(12, 24))[draw.integers(0, 12, 6000)]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None] if equal_lengths else 4
    found = search(spark, [(i, v.tolist()) for i, v in enumerate(vectors)], 20, 60)
    scores = vectors[::60] @ vectors.T
    scores[np.arange(100), np.arange(100) * 60] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    hits = sum(len({v for v, _ in found[i * 60]} & set(best[i].tolist())) for i in range(100))
    assert hits >= 0.9 * 2000
