"""Distributed global order: ranks, running sums and exact quantiles.

``Window.orderBy`` without a partition key sends every row to one task, and a
window partitioned by a hot key (one busy customer, one class label) does the
same for that key. The operators here range-partition on the full sort key
instead, so even a single group is spread over many tasks, then repair the
per-partition positions with a small table of partition totals:

1. ``repartitionByRange`` on (group, order) and sort inside each partition;
2. tag each row with its partition and its position in the partition;
3. total each (partition, group) - a table of at most partitions + groups rows;
4. a prefix sum over partitions gives each (partition, group) its offset, which
   is joined back (AQE broadcasts it when it is small).

The range-partitioned rows are written once, with their partition and position
stored as columns, and read back before the totals are taken: range bounds come
from sampling, so two separate computations of the same exchange could disagree
on where a partition starts. Reading the stored table keeps both sides of the
repair consistent and cuts the lineage for executor loss. Rows that tie on every
sort key are interchangeable and receive consecutive ranks in either order.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.sources.sinks import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _as_sort(col) -> Column:
    return F.col(col).asc_nulls_last() if isinstance(col, str) else col


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    return left.join(renamed, cond, "inner").drop(*[f"__r_{k}" for k in keys])


def _ranged(df: DataFrame, group_cols: list[str], order_cols: list, num_partitions: int | None):
    sort_exprs = [F.col(g).asc_nulls_last() for g in group_cols] + [_as_sort(c) for c in order_cols]
    # without an explicit count AQE may merge neighbouring ranges of a small input
    ranged = df.repartitionByRange(num_partitions, *sort_exprs) if num_partitions else \
        df.repartitionByRange(*sort_exprs)
    ranged = (ranged
              .sortWithinPartitions(*sort_exprs)
              .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("__pid", F.shiftright(F.col("__mid"), _LOCAL_BITS))
    return materialize(ranged, "ordering"), sort_exprs


def range_sorted(df: DataFrame, group_cols: list[str], order_cols: list, num_partitions: int | None = None) -> DataFrame:
    """Stored rows in global order: ``__pid`` numbers the partitions, ``__mid`` grows with the order."""
    return _ranged(df, group_cols, order_cols, num_partitions)[0]


def rank_rows(df: DataFrame, order_cols: list, group_cols: list[str] | None = None,
              out: str = "rank0", num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group in sort order.

    ``order_cols`` are column names (ascending, NULLs last) or sort expressions such
    as ``F.desc("score")``. Every row gets a distinct position.
    """
    group_cols = list(group_cols or [])
    ranged, _ = _ranged(df, group_cols, order_cols, num_partitions)
    stats = ranged.groupBy("__pid", *group_cols).agg(
        F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__cnt"))
    before = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1) \
        if group_cols else Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__offset", F.coalesce(F.sum("__cnt").over(before), F.lit(0)))
    joined = _null_safe_join(ranged, stats.select("__pid", *group_cols, "__first", "__offset"),
                             ["__pid", *group_cols])
    return (joined.withColumn(out, (F.col("__offset") + F.col("__mid") - F.col("__first")).cast("long"))
            .drop("__mid", "__pid", "__first", "__offset"))


def running_sums(df: DataFrame, order_cols: list, sum_cols: list[str],
                 group_cols: list[str] | None = None, suffix: str = "_cum",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``<col><suffix>``: the inclusive running sum of each ``sum_cols`` within its group.

    The sort key should be unique within a group (e.g. distinct scores after an
    aggregation); rows tied on it would get arbitrary partial sums.
    """
    group_cols = list(group_cols or [])
    ranged, sort_exprs = _ranged(df, group_cols, order_cols, num_partitions)
    local_w = (Window.partitionBy("__pid", *group_cols).orderBy("__mid")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for c in sum_cols:
        ranged = ranged.withColumn(f"__loc_{c}", F.sum(c).over(local_w))
    totals = ranged.groupBy("__pid", *group_cols).agg(*[F.sum(c).alias(f"__tot_{c}") for c in sum_cols])
    before = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()) \
        .orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    for c in sum_cols:
        totals = totals.withColumn(f"__off_{c}", F.coalesce(F.sum(f"__tot_{c}").over(before), F.lit(0)))
    totals = totals.select("__pid", *group_cols, *[f"__off_{c}" for c in sum_cols])
    joined = _null_safe_join(ranged, totals, ["__pid", *group_cols])
    for c in sum_cols:
        joined = joined.withColumn(f"{c}{suffix}", F.col(f"__off_{c}") + F.col(f"__loc_{c}"))
    return joined.drop("__mid", "__pid", *[f"__loc_{c}" for c in sum_cols],
                       *[f"__off_{c}" for c in sum_cols])


def exact_quantile(df: DataFrame, col: str, q: float, accuracy: int = 10000) -> float | None:
    """Linearly interpolated quantile (position q (n - 1)) of the non-NULL values of ``col``.

    Exact, without sorting or buffering the column: an approximate sketch brackets the two
    order statistics needed, and the bracket is narrowed by further sketches until it holds
    at most ``accuracy`` distinct values. Their counts give the answer. One sketch holds
    for up to tens of millions of distinct values, each further one for thousands of times as many.
    """
    v = F.col("v")
    values = df.select(F.col(col).cast("double").alias("v")).where(v.isNotNull())
    window, share, spread, n = values, q, 0.01, None
    while True:
        near = F.array(F.lit(max(share - spread, 0.0)), F.lit(min(share + spread, 1.0)))
        size, least, most, (lo, hi) = window.agg(F.count(v), F.min(v), F.max(v), F.coalesce(
            F.percentile_approx("v", near, accuracy), F.array(F.lit(0.0), F.lit(0.0)))).first()
        if n is None:
            if not size:
                return None
            n = size
            first = math.floor(q * (n - 1))
            last = min(first + 1, n - 1)
        lo, hi = least if share <= spread else lo, most if share + spread >= 1 else hi
        # one group for all values below the bracket, one for each value inside
        counts = values.where(v <= hi).groupBy(F.when(v >= lo, v).alias("v")).count().limit(accuracy + 2).collect()
        if len(counts) == accuracy + 2:
            window = values.where(v.between(lo, hi))
            share = (first - values.where(v < lo).count()) / window.count()
            spread = 3.0 / accuracy
            continue
        below = sum(r["count"] for r in counts if r["v"] is None)
        inside = sorted((r["v"], r["count"]) for r in counts if r["v"] is not None)
        ends = list(accumulate((c for _, c in inside), initial=below))
        if below <= first and last < ends[-1]:
            break
        window, share, spread = values, q, 8 * spread
    x0, x1 = (inside[bisect_right(ends, k) - 1][0] for k in (first, last))
    # the same two-sided linear interpolation as NumPy's default percentile
    part = q * (n - 1) - first
    if part >= 0.5:
        return x1 - (x1 - x0) * (1.0 - part)
    return x0 + (x1 - x0) * part


def group_medians(df: DataFrame, value: str, group_cols: list[str], out: str = "median") -> DataFrame:
    """The exact median of the non-NULL values of each group, without gathering a group in one task."""
    rows = df.select(*group_cols, value).where(F.col(value).isNotNull())
    sizes = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n"))
    ranked = _null_safe_join(rank_rows(rows, [value], group_cols=group_cols, out="__r"), sizes, group_cols)
    middle = (F.col("__r") == F.floor((F.col("__n") - 1) / 2)) | (F.col("__r") == F.floor(F.col("__n") / 2))
    return ranked.where(middle).groupBy(*group_cols).agg(F.avg(value).alias(out))


def approx_quantile(df: DataFrame, col: str, q: float, accuracy: int = 10000) -> float | None:
    """``percentile_approx``: rank error at most n / accuracy, for inputs too large to rank."""
    row = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(F.col(col).cast("double"), q, accuracy).alias("v")).first()
    return None if row["v"] is None else float(row["v"])
