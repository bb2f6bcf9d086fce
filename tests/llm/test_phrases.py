"""Phrase mining against counting every phrase of every length. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row

from ledgerhawk.llm.phrases import mine_phrases

LOWER = {c: c + 32 for c in range(65, 91)}


def count_all(rows, least, longest, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and frequent.get(p[i:j]) == a}
        rows = []
        for p in frequent.keys() - inner:
            score, cut = min((1000 * count[p] * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -count[p], " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    names = ["new york", "the end of the line", "a b a b a", "Été à Paris", "x y z"]
    rows = []
    for lang in ("en", "EN", None, "und", "fr"):
        for _ in range(60):
            words = [draw.choice(names) if draw.random() < 0.2 else draw.choice(["the", "of", "a", "b", "line", "york", "rare%d" % draw.randint(0, 50)])
                     for _ in range(draw.randint(0, 60))]
            rows.append((lang, "".join(w + draw.choice(["  ", " ", "\t", " ", ", ", "\n"]) for w in words)))
    return rows + [("en", None), ("en", ""), (None, None), ("fr", " \t"), ("en", "to be " * 40_000)] + rows[:9]


@pytest.mark.parametrize("least, longest, top", [(5, 5, 2000), (20, 3, 7)])
def test_phrases_match_counting_everything(spark, texts, least, longest, top):
    docs = spark.createDataFrame([(*t, 1, 2) for t in texts], "lang string, text string, n int, phrase int").repartition(5)
    found = sorted(tuple(r) for r in mine_phrases(docs, least, longest, top).collect())
    assert found == count_all(texts, least, longest, top)


def test_scores_are_exact_beyond_64_bits(spark):
    from ledgerhawk.llm.phrases import _COUNTED, _scored

    a, n = 3_000_000_019, 9_000_000_000_000_037
    rows = [Row("en", "", 0, n), Row("en", "p", 1, a + 4), Row("en", "q", 1, a + 8), Row("en", "p q", 2, a)]
    row = _scored(spark.createDataFrame(rows, _COUNTED), 10).first()
    assert row["score"] == 1000 * a * n // ((a + 4) * (a + 8))


def test_no_texts_give_no_phrases(spark):
    for rows in ([], [("en", None)], [("en", " ")]):
        found = mine_phrases(spark.createDataFrame(rows, "lang string, text string"))
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert found.count() == 0


def test_a_shared_bit_does_not_pass_for_a_counted_phrase():
    """The bit of "b c d" was set by another phrase before "b c" was frequent, so "a b c d" has not been counted yet."""
    import numpy as np
    import pyarrow as pa

    from ledgerhawk.llm import phrases

    batch = pa.record_batch({"lang": ["en"], "text": ["a b c d"]})
    (words, lang, _, codes), = phrases._texts([batch])
    every = phrases._phrases(words, codes[lang], 4, lambda length, place, _: (np.full(len(place), True),) * 2)
    bits = {(length, i): int(h) % phrases.TABLE_BITS for length, place, hashes in every for i, h in zip(place.tolist(), hashes)}

    def table(held):
        out = np.zeros(phrases.TABLE_BITS // 8, dtype=np.uint8)
        for key in held:
            out[bits[key] // 8] |= 1 << bits[key] % 8
        return out

    shorter = [key for key in bits if key[0] < 4]
    for missing, counted in (([], 0), ([(2, 1)], 3)):
        before = table(key for key in shorter if key not in missing)
        found = sum(b.num_rows for b in phrases._count_active([batch], False, table(shorter), before, 4))
        assert found == counted


def test_many_small_inputs_do_not_multiply_the_counts(spark):
    import numpy as np

    from ledgerhawk.llm.phrases import TABLE_BITS, named_phrases

    cores = spark.sparkContext.defaultParallelism
    docs = spark.createDataFrame([("en", "a b c")] * 20 * cores, "lang string, text string").repartition(5 * cores)
    every = spark.sparkContext.broadcast(np.full(TABLE_BITS // 8, 255, dtype=np.uint8))
    rows = named_phrases(docs, every, 3).collect()
    assert len(rows) <= 7 * cores      # six phrases and the number of words
    assert sum(r["n"] for r in rows if r["phrase"] == "b c") == 20 * cores
