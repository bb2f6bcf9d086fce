"""Secrets in texts: assignments, cloud access keys, hex strings, and strings that look random.

Runs on DataFrame functions only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.spans import add_matches, apart, spans

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
WINDOW, SHORTEST = 16, 20
#: Whole strings of key characters, with or without digits.
RANDOM = rf"(?:\G|(?<![A-Za-z0-9+/_=-]))[A-Za-z0-9+/_=-]{{{SHORTEST},}}+"
#: Bits per character that a window of 16 must reach: 16 random hex digits have 3.2 on average, prose and names stay below.
LEAST_BITS = {"hex": 2.9, "base64": 3.4, "one case": 3.2}
#: Letters of one case have no more to tell a long word from a key than their vowels: most words have about 40 %, German compounds 26 %, random letters 19 %.
ONE_CASE, MOST_VOWELS = r"^(?:[A-Z]?[a-z]+|[A-Z]+)$", 0.25
#: Names of joined words: small letters follow each capital, at least two of them except in some short words.
NAME = r"[a-z]*+(?:[A-Z]++[a-z]{2,}+|(?:An|As|At|Be|By|Do|Go|Id|If|In|Is|It|Me|My|No|Of|On|Op|Or|So|To|Up|Us|We)(?![a-z]))*+[A-Z]*+"
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
#: Strings that look random but are no secrets: unique ids, plain numbers, dates and times, and names, file paths and words joined by signs.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"[0-9+/_=-]+", r"[0-9]{4}-[0-9]{2}-[0-9]{2}[A-Za-z0-9_-]*",
    rf"{NAME}(?:[/_=+-]++(?:[0-9]{{1,8}}+(?![A-Za-z0-9])|{NAME}))*+",
)


def most_bits(text: Column) -> Column:
    """The highest Shannon entropy of any 16 characters in a row, in bits per character.

    The counts of the window move along with it: each step takes one character out and one in, and
    changes the sum of ``n * log2(n)`` by these two counts alone.
    """
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    none = ord("A")     # counts are letters of a string, one per character of the alphabet: A for none, B for one

    def count(counts: Column, code: Column) -> Column:
        return F.ascii(F.substring(counts, code, F.lit(1))) - none

    def changed(counts: Column, code: Column, by: int) -> Column:
        return F.overlay(counts, F.char(count(counts, code) + none + by), code, F.lit(1))

    def take_out(state: Column, pair: Column) -> Column:
        n = count(state["counts"], pair["out"])
        return F.when(pair["out"] > 0, F.struct(changed(state["counts"], pair["out"], -1).alias("counts"), (
            state["total"] - F.element_at(weight, n + 1) + F.element_at(weight, n)).alias("total"))).otherwise(F.struct(state["counts"].alias("counts"), state["total"].alias("total")))

    def put_in(state: Column, code: Column, at: Column, least: Column) -> Column:
        n = count(state["counts"], code)
        total = state["total"] + F.element_at(weight, n + 2) - F.element_at(weight, n + 1)
        return F.struct(changed(state["counts"], code, 1).alias("counts"), total.alias("total"), (at + 1).alias("at"),
                        F.when(at + 1 >= WINDOW, F.least(least, total)).otherwise(least).alias("least"))

    def step(state: Column, pair: Column) -> Column:
        # a list of one entry gives the state between the two changes a name, so that it is computed once
        return F.transform(F.array(take_out(state, pair)), lambda between: put_in(between, pair["into"], state["at"], state["least"]))[0]

    codes = F.transform(F.split(text, ""), lambda c: F.position(c, F.lit(ALPHABET)))
    leaving = F.slice(F.concat(F.array_repeat(F.lit(0), WINDOW), codes), F.lit(1), F.size(codes))
    pairs = F.zip_with(codes, leaving, lambda into, out: F.struct(into.alias("into"), out.alias("out")))
    start = F.struct(F.lit(chr(none) * len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("at"), F.lit(1e9).alias("least"))
    return F.aggregate(pairs, start, step, lambda s: math.log2(WINDOW) - s["least"] / WINDOW)


def scan_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Find secrets in every whole text.

    ``docs`` needs ``doc_id`` and ``text``; NULL counts as the empty text and other columns are ignored.
    Returns one row per input row with ``doc_id`` and these lists of matches (``start``, ``end``, ``found``,
    ``before``): ``assign`` (a value of 12 or more characters given to a password, secret, token or key),
    ``access`` (cloud access keys), ``hex`` (16 or more lower-case hex digits) and ``entropy`` (other strings of
    20 or more characters with a window of high entropy). ``allowed`` patterns suppress ``entropy`` matches that
    they fit as a whole; letters of one case are judged by their vowels instead, so a random string with many vowels is missed. ``base_spans`` lists the first three kinds by place, ``spans`` all four.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = add_matches(rows, "text", {
        "assign": (ASSIGNED, ""), "access": (r"AKIA[A-Z0-9]{14,}+", "AKIA"), "hex": (r"[0-9a-f]{16,}+", ""), "entropy": (RANDOM, "")})
    rows = rows.withColumn("assign", F.filter("assign", lambda m: F.length(F.regexp_extract(m["found"], ASSIGNED, 1)) >= 12))
    base = spans({kind: F.col(kind) for kind in ("assign", "access", "hex")})
    harmless = "^(?:" + "|".join(allowed) + ")$"

    def random(m: Column) -> Column:
        one_case = m["found"].rlike(ONE_CASE)
        vowels = F.length(F.regexp_replace(m["found"], "[^aeiouAEIOU]", "")) / F.length(m["found"])
        bits = F.when(m["found"].rlike("^[0-9a-fA-F]+$"), LEAST_BITS["hex"]).when(one_case, LEAST_BITS["one case"]).otherwise(LEAST_BITS["base64"])
        known = F.when(one_case, vowels > MOST_VOWELS).otherwise(m["found"].rlike(harmless))
        return F.when(known, False).otherwise(most_bits(m["found"]) >= bits)

    rows = rows.withColumn("base_spans", base)
    rows = rows.withColumn("entropy", F.filter(apart(F.col("entropy"), F.col("base_spans")), random))
    everything = spans({kind: F.col(kind) for kind in ("assign", "access", "hex", "entropy")})
    return rows.select("doc_id", "assign", "access", "hex", "entropy", "base_spans", everything.alias("spans"))
