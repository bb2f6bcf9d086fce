"""Splits, folds and class weights.

Every split is a function of the data and a seed only: temporal splits rank rows
on (time, key), random ones rank rows inside their class by a seeded hash of the
row key. Ranking uses the range-partitioned rank, so neither a hot class nor the
global order is ever gathered into one task, and the result does not depend on
input order or partitioning. Exact per-class quotas replace ``sampleBy``, which
only matches a fraction in expectation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.functions import uniform_hash
from ledgerhawk.operators.ordering import rank_rows


def temporal_split(df: DataFrame, order_cols: list, train_fraction: float = 0.8,
                   out: str = "split") -> DataFrame:
    """The first floor(train_fraction * n) rows in ``order_cols`` order are 'train', the rest 'test'."""
    n = df.count()
    cut = int(math.floor(train_fraction * n))
    ranked = rank_rows(df, order_cols, out="__r")
    return ranked.withColumn(out, F.when(F.col("__r") < cut, F.lit("train")).otherwise(F.lit("test"))).drop("__r")


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    return {int(r[label]): int(r["count"]) for r in df.groupBy(label).count().collect()}


def stratified_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """ceil(test_size * n) test rows shared so each class gets floor or ceil of its share."""
    n = sum(counts.values())
    total = int(math.ceil(test_size * n))
    share = {c: total * k / n for c, k in counts.items()} if n else {}
    quota = {c: int(math.floor(s)) for c, s in share.items()}
    rest = total - sum(quota.values())
    for c in sorted(share, key=lambda c: (-(share[c] - quota[c]), c))[:rest]:
        quota[c] += 1
    return quota


def _hash_rank(df: DataFrame, label: str, seed: int, key_cols: list[str], draw: str) -> DataFrame:
    u = uniform_hash(seed, draw, *key_cols)
    keyed = df.withColumn("__u", u)
    return rank_rows(keyed, ["__u", *key_cols], group_cols=[label], out="__r").drop("__u")


def stratified_split(df: DataFrame, label: str, key_cols: list[str], test_size: float = 0.2,
                     seed: int = 42, out: str = "split") -> DataFrame:
    """Seeded random holdout of exactly ceil(test_size * n) rows with class shares kept."""
    quota = stratified_quotas(class_counts(df, label), test_size)
    ranked = _hash_rank(df, label, seed, key_cols, "split")
    limit: Column = F.lit(0)
    for c, q in quota.items():
        limit = F.when(F.col(label) == c, F.lit(q)).otherwise(limit)
    return ranked.withColumn(out, F.when(F.col("__r") < limit, F.lit("test")).otherwise(F.lit("train"))).drop("__r")


def stratified_folds(df: DataFrame, label: str, key_cols: list[str], k: int = 5, seed: int = 42,
                     out: str = "fold") -> DataFrame:
    """Shuffled k folds: rank inside the class by seeded hash, fold = rank mod k."""
    ranked = _hash_rank(df, label, seed, key_cols, "folds")
    return ranked.withColumn(out, (F.col("__r") % F.lit(k)).cast("int")).drop("__r")


def balanced_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: rows and weight n / (2 n_c), so weights times counts sum to n."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("__n"))
    return (counts.crossJoin(F.broadcast(total))
            .select(F.col(label).cast("int").alias(label), "rows",
                    (F.col("__n") / (F.lit(2.0) * F.col("rows"))).alias("weight")))


def weights_from_counts(counts: dict[int, int]) -> dict[int, float]:
    n = sum(counts.values())
    return {c: n / (2.0 * k) for c, k in counts.items() if k}
