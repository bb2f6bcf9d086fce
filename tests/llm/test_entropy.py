"""Entropy windows of random strings against plain Python. All strings are made up for the tests."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerhawk.llm.secret_scan import ALPHABET, most_bits, scan_secrets


def test_entropy_of_the_best_window(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices(ALPHABET[:draw.randint(1, 65)], k=draw.randint(16, 80))) for _ in range(100)]

    def bits(window):
        return -sum(n / 16 * math.log2(n / 16) for n in Counter(window).values())

    for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", most_bits(F.col("t")).alias("bits")).collect():
        assert r.bits == pytest.approx(max(bits(r.t[k:k + 16]) for k in range(len(r.t) - 15)))


def test_a_long_random_string_ends_soon(spark):
    draw = random.Random(5)
    long = "".join(draw.choices(ALPHABET[:62], k=300_000))
    began = time.monotonic()
    found = scan_secrets(spark.createDataFrame([(1, f"image {long} end")], "doc_id long, text string")).first()
    assert [(m.start, m.end) for m in found.entropy] == [(6, 300_006)]
    assert time.monotonic() - began < 60
