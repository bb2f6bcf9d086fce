"""Mix sources to target weights, to the word.

Documents are counted by source and exact length. For each source, the words still missing
after whole copies of it are fitted by dynamic programming over those lengths, and seeded
random documents of the chosen lengths fill them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.llm.storage import prepare, stored
from ledgerhawk.llm.words import WORD_PATTERN

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
#: The last words of a budget, which dynamic programming fits exactly.
EXACT_WORDS = 50_000
SLOTS = 1024
#: Up to this many sources, their plans go to every task; beyond it Spark chooses how to join them.
BROADCAST_SOURCES = 100_000


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Choose how many documents of each length to take so that they add up to ``budget``.

    At most ``counts`` of each length are taken. All lengths first give their even share, then the longest ones
    that fit, and bounded-knapsack dynamic programming places the last words. If a gap is left, the last 50,000 words are
    placed anew without even shares. The sum is never above the budget.
    """
    even = _fit_after_share(lengths, counts, budget, budget)
    if np.dot(even, lengths) == budget:
        return even
    free = _fit_after_share(lengths, counts, budget, max(0, budget - EXACT_WORDS))
    return max(even, free, key=lambda taken: np.dot(taken, lengths))


def _fit_after_share(lengths: np.ndarray, counts: np.ndarray, budget: int, shared: int) -> np.ndarray:
    order = np.argsort(-lengths, kind="stable")
    lengths, counts = lengths[order].astype(object), counts[order].astype(object)
    everything = sum(lengths * counts)
    taken = np.array([int(c) * shared // everything if everything else 0 for c in counts], dtype=object)
    left = budget - sum(lengths * taken)
    for k, length in enumerate(lengths):
        if left <= EXACT_WORDS:
            break
        more = min(counts[k] - taken[k], (left - EXACT_WORDS) // length)
        taken[k] += more
        left -= more * length
    limit = (1 << (left + 1)) - 1
    steps = [(0, 0, 1)]  # length index, documents in this step, sums reachable so far as bits
    for k in range(len(lengths) - 1, -1, -1):
        free, size = min(counts[k] - taken[k], left // lengths[k]), 1
        while free > 0 and not steps[-1][2] >> left & 1:
            size = min(size, free)
            reach = steps[-1][2]
            steps.append((k, size, (reach | reach << (size * int(lengths[k]))) & limit))
            free, size = free - size, size * 2
    at = steps[-1][2].bit_length() - 1
    for (k, size, _), (_, _, before) in zip(steps[:0:-1], steps[-2::-1], strict=True):
        if not before >> at & 1:
            taken[k] += size
            at -= size * int(lengths[k])
    result = np.zeros(len(lengths), dtype=np.int64)
    result[order] = taken.astype(np.int64)
    return result


def _fit(groups: Iterator[pd.DataFrame]) -> pd.DataFrame:
    rows = groups
    rows["take"] = fit_lengths(rows["size"].to_numpy(), rows["n"].to_numpy(), int(rows["budget"].iloc[0]))
    return rows[["source_no", "size", "take"]]


def _targets(sized: DataFrame) -> DataFrame:
    """Per source: its size, weight and target. There is one row per source, so few rows are ordered."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") % len(WEIGHTS) + 1).cast("int"))
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("weight", weight).withColumn("most", F.col("source_size") * MOST_COPIES))
    everyone = Window.partitionBy()
    early = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    earlier, later = early.rowsBetween(Window.unboundedPreceding, -1), early.rowsBetween(0, Window.unboundedFollowing)
    total = TOTAL_SHARE * F.sum("source_size").over(everyone)
    sources = sources.withColumn("total", total)
    # sources are filled in the order in which they reach their limit; the rest share what is left
    level = (F.col("total") - F.coalesce(F.sum("most").over(earlier), F.lit(0))) / F.sum("weight").over(later)
    sources = sources.withColumn("full", F.col("most") <= level * F.col("weight"))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everyone)
    taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everyone), F.lit(0))
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise((F.col("total") - taken) * F.col("weight") / open_weight)
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, seed: int = 17, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decide how often each document is taken so that sources reach their target shares.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Sources in code point order (NULL last) weigh 5, 2
    and 1 in turn, and share one and a half times all words. No source and no document is taken more
    than twice; what a full source can't use goes to the others by weight. Returns one row per input
    row: its columns ``doc_id`` and ``source``, ``size`` (words; NULL text has none), ``source_size``,
    ``target`` (of its source), ``copies`` (0 to 2) and ``taken`` (words). The choice depends on ``seed``
    and doc_id only, so reruns agree; an empty source has target 0. ``keep`` names more columns of ``docs`` to return, which
    spares a join when documents are to be copied; they must not have the names of new columns.
    """
    prepare(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")))
    targets = stored(_targets(sized))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole).withColumnRenamed("source", "_named")
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    draw = F.xxhash64("doc_id", F.lit(seed))

    def placed(documents: DataFrame) -> DataFrame:
        """Documents with the plan of their source, and a slot by which equally long ones are split."""
        joined = documents.join(targets, F.col("source").eqNullSafe(F.col("_named"))).drop("_named")
        return joined.withColumn("draw", draw).withColumn("slot", F.pmod("draw", F.lit(SLOTS)))

    rows = placed(sized)
    budget = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    slots = rows.groupBy("source_no", "size", "slot").agg(F.count("*").alias("n"), F.first(budget).alias("budget"))
    slots = stored(slots.where("size > 0 and budget > 0"))
    fitted = (slots.groupBy("source_no", "size").agg(F.sum("n").alias("n"), F.first("budget").alias("budget"))
              .groupBy("source_no").applyInPandas(_fit, "source_no int, size long, take long"))
    # a slot is taken whole, in part or not at all, so only documents of one slot need an order
    earlier = Window.partitionBy("source_no", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(fitted, ["source_no", "size"])
    slots = stored(slots.select("source_no", "size", "slot", (F.col("take") - F.col("before")).alias("places")).where("places > 0"))
    rank = F.row_number().over(Window.partitionBy("source_no", "size", "slot").orderBy("draw", "doc_id"))
    chosen = F.when(F.col("rank") <= F.col("places"), 1).otherwise(0)
    copies = (F.col("whole") + chosen).cast("int")
    if keep:
        rows = placed(docs.select("doc_id", "source", size.alias("size"), *keep))
    return (rows.withColumn("rank", rank).join(slots, ["source_no", "size", "slot"], "left")
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"), *keep))
