"""Runs of repeated words against trying every period at every word. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from ledgerhawk.llm.periodic_runs import collapse_runs


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def texts():
    draw = random.Random(2)
    for size in (3, 3, 30, 90):
        for _ in range(60):
            words = []
            for _ in range(draw.randint(0, 5)):
                part = [draw.choice("abAé") for _ in range(draw.randint(1, size))]
                words += (part * draw.randint(1, 9))[:draw.randint(1, 600)] + [draw.choice("abcdef") for _ in range(draw.randint(0, 3))]
            yield draw.choice(["", " ", "\n"]) + draw.choice([" ", "  ", "\t\r\n"]).join(words) + draw.choice(["", "\x0b"])
    yield from (None, "", " \t ", "one", "a a a a a", "a a a a a a", "a b " * 3, "a b " * 4)


def test_runs_and_collapsed_texts_match_a_plain_search(spark):
    rows = list(enumerate(texts())) + [(0, "x " * 9), (None, "y " * 9)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, runs string, collapsed int")
    found = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect()), key=str)
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert found == sorted(expected, key=str)


def test_long_texts_end_soon(spark):
    draw = random.Random(4)
    prose = " ".join(draw.choices(["the", "of", "and", *map(str, range(3000))], k=300_000))
    rows = [(0, "a b c " * 200_000), (1, prose), (2, f"{prose} " * 4), (3, "x" * 2_000_000)]
    found = {r["doc_id"]: r for r in collapse_runs(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [tuple(x) for x in found[0]["runs"]] == [(0, 600_000, 3)] and found[0]["collapsed"] == "a b c"
    assert (0, 1_200_000, 300_000) in [tuple(x) for x in found[2]["runs"]]
    assert found[3]["collapsed"] == rows[3][1]


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
