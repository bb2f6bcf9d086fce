"""Where patterns match in whole texts, with DataFrame functions only.

Offsets count code points; ends are exclusive. Texts are first reduced to their matches and
the gaps between them, so only texts with matches pay for offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHES = "array<struct<start:int,end:int,found:string,before:string>>"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
#: Characters of the text before a match that are kept with it.
CONTEXT = 80


def add_matches(df: DataFrame, text: str, patterns: dict[str, tuple[str, str]]) -> DataFrame:
    """Add one column per entry of ``patterns`` with all matches of a pattern, left to right.

    An entry is a column name with a pattern and a character every match contains; texts
    without that character aren't searched ('' searches all).
    """
    names = list(patterns)
    for name in names:
        pattern, needed = patterns[name]
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        if needed:
            found = F.when(F.contains(F.col(text), F.lit(needed)), found).otherwise(F.array().cast("array<string>"))
        df = df.withColumn(name, found)
    for name in names:
        df = df.withColumn(f"{name}_gaps", F.when(F.size(name) > 0, F.split(text, patterns[name][0], -1)))
    return df.select(*[c for c in df.columns if c not in names and c.removesuffix("_gaps") not in names],
                     *[_placed(F.col(n), F.col(f"{n}_gaps")).alias(n) for n in names])


def _placed(found: Column, gaps: Column) -> Column:
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.array().cast(MATCHES).alias("out"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        before = F.right(F.concat(state["tail"], pair["gap"]), F.lit(CONTEXT))
        match = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"), before.alias("before"))
        return F.struct(end.alias("at"), F.right(F.concat(before, pair["found"]), F.lit(CONTEXT)).alias("tail"), F.concat(state["out"], F.array(match)).alias("out"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
    placed = F.aggregate(pairs, start, step, lambda state: state["out"])
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(MATCHES))


def spans(kinds: dict[str, Column]) -> Column:
    """All matches of several kinds as one list, by start and then by the order of ``kinds``."""
    def tagged(column: Column, rank: int, kind: str) -> Column:
        return F.transform(column, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    each = [tagged(column, rank, kind) for rank, (kind, column) in enumerate(kinds.items())]
    return F.array_sort(F.concat(*each))


def span_text(column: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def apart(matches: Column, others: Column) -> Column:
    """The matches that overlap none of ``others``."""
    return F.filter(matches, lambda m: ~F.exists(others, lambda o: (o["start"] < m["end"]) & (m["start"] < o["end"])))
