"""The quality model against a plain Kneser-Ney model, and on spoilt texts. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgerhawk.llm.text_quality import fit_ngrams, judge_quality


def plain_model(sequences, size):
    """Interpolated modified Kneser-Ney, order 3, straight from its definition; returns a function of (u, v, w)."""
    start = size - 1
    three = Counter(t for s in sequences for t in zip([start, start, *s], [start, *s], s))
    two = Counter((v, w) for _, v, w in three)
    one = Counter((w,) for _, w in two)

    def level(counts, lower):
        n = [sum(c == k for c in counts.values()) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        cut = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k) if n[k - 1] else 0.5 for k in (1, 2, 3)]
        cut[0] = min(cut[0], 0.95)

        def probability(*gram):
            own = [c for g, c in counts.items() if g[:-1] == gram[:-1]]
            if not own:
                return lower(*gram[1:])
            c, rest = counts[gram], sum(cut[min(c, 3) - 1] for c in own) / sum(own)
            return (c - cut[min(c, 3) - 1] if c else 0) / sum(own) + rest * lower(*gram[1:])

        return probability

    return level(three, level(two, level(one, lambda *_: 1 / size)))


def test_probabilities_equal_a_plain_model_and_add_up(spark):
    draw, size = random.Random(1), 40
    sequences = [[min(38, int(draw.expovariate(0.12))) for _ in range(draw.randint(1, 30))] for _ in range(25)]
    counts = Counter(t for s in sequences for t in zip([39, 39, *s], [39, *s], s))
    model = fit_ngrams(spark.createDataFrame([(*t, n) for t, n in counts.items()], "u long, v long, w long, n long"), size)
    plain = plain_model(sequences, size)
    for before in [(39, 39), (39, 0), (0, 1), (10, 10), (7, 9), (2, 0), (38, 38)]:
        # one short text per symbol that may follow the pair
        found = np.array([[*before, w] for w in range(size)])
        got = model.log_probability(found.ravel(), np.arange(0, 3 * size + 1, 3))[2::3]
        assert np.exp(got) == pytest.approx([plain(*before, w) for w in range(size)], rel=1e-5)
        assert math.fsum(np.exp(got)) == pytest.approx(1, rel=1e-5)


def test_random_letters_and_repeats_are_rejected_and_new_words_are_not(spark):
    draw = random.Random(2)
    syllables = ["".join(p) for p in zip("bdfgklmnprst" * 5, "aaaaaaaaaaaaeeeeeeeeeeeeiiiiiiiiiiiioooooooooooouuuuuuuuuuuu")]

    def text(word):
        return " ".join(word() for _ in range(draw.randint(20, 80)))

    vocabulary = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(300)]

    def usual():
        return draw.choice(vocabulary) if draw.random() < 0.8 else "".join(draw.choices(syllables, k=4))

    def letters():
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 8)))

    clean, random_letters = [text(usual) for _ in range(700)], [text(letters) for _ in range(20)]
    repeats = [f"{usual()} " * 200 for _ in range(20)]
    rows = [(k, t, "en") for k, t in enumerate(clean + random_letters + repeats)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    trusted = spark.range(600).selectExpr("id as doc_id", "1 as quality")
    found = {r.doc_id: r.accepted for r in judge_quality(docs, trusted, keep_text=False).collect()}
    assert sum(found[k] for k in range(600, 700)) >= 98 and not any(found[k] for k in range(700, 740))


def test_long_texts_and_clashing_columns(spark):
    rows = [(1, "a" * 2_000_000, "en", 7), (2, "word " * 300_000, None, 8), (3, "some plain words", "en", 9), (3, "some plain words", "en", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, words int")
    found = judge_quality(docs, spark.createDataFrame([(3, 1)], "doc_id long, quality int")).select("doc_id", "words").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 300_000), (3, 3), (3, 3)]
