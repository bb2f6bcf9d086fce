"""Distributed ranks, running sums and exact quantiles against brute-force answers."""

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerhawk.operators.ordering import exact_quantile, group_medians, rank_rows, running_sums


def _rows(n, groups, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        g = None if i % 17 == 0 else f"g{min(rng.randrange(groups), rng.randrange(groups))}"
        out.append((g, rng.randrange(50), f"k{i:05d}", float(rng.randrange(1000)) / 10))
    return out


def test_rank_matches_row_number(spark):
    df = spark.createDataFrame(_rows(3000, 5), "g string, t int, k string, v double").repartition(7)
    got = rank_rows(df, ["t", "k"], group_cols=["g"], num_partitions=6)
    w = Window.partitionBy("g").orderBy("t", "k")
    exp = df.withColumn("rn", F.row_number().over(w) - 1)
    diff = got.join(exp, ["k"]).where(F.col("rank0") != F.col("rn")).count()
    assert diff == 0
    assert got.count() == 3000


def test_global_rank_is_permutation(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (0,)], "x int")
    got = [(r["x"], r["rank0"]) for r in rank_rows(df, ["x"], num_partitions=3).collect()]
    ranks = sorted(r for _, r in got)
    assert ranks == [0, 1, 2, 3, 4]
    by_rank = {r: x for x, r in got}
    assert by_rank[0] == 0 and by_rank[4] is None


def test_running_sums_match_window(spark):
    rows = [(f"m{i % 3}", float(i), i % 2) for i in range(500)]
    df = spark.createDataFrame(rows, "m string, s double, y int")
    got = running_sums(df, [F.desc("s")], ["y"], group_cols=["m"], num_partitions=5)
    w = Window.partitionBy("m").orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, 0)
    exp = df.withColumn("e", F.sum("y").over(w))
    bad = got.join(exp, ["m", "s"]).where(F.col("y_cum") != F.col("e")).count()
    assert bad == 0


def test_exact_quantile_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.lognormal(3, 1, 4001), 2)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "a double")
    for q in (0.5, 0.95, 0.0, 1.0):
        assert abs(exact_quantile(df, "a", q) - float(np.percentile(vals, q * 100))) < 1e-9
    tied = np.where(rng.random(4001) < 0.9, 7.5, vals)
    for q in (0.02, 0.5, 0.951, 0.99):
        got = exact_quantile(spark.createDataFrame([(float(v),) for v in tied], "a double"), "a", q)
        assert abs(got - float(np.percentile(tied, q * 100))) < 1e-9
    assert exact_quantile(df.where("a is null"), "a", 0.5) is None
    small = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (100.0,)], "a double")
    assert abs(exact_quantile(small, "a", 0.95) - 89.5) < 1e-9


def test_layout_does_not_change_windows_or_splits(spark, odd_dir):
    from ledgerhawk.operators import features as feat
    from ledgerhawk.operators import sampling
    from ledgerhawk.plans.common import typed_payments

    typed = typed_payments(spark, odd_dir)
    keys = ["transaction_id", "received_at"]
    cols = [*keys, *feat.velocity_columns()]
    a = feat.add_velocity(typed.repartition(3)).select(*cols).toPandas().drop_duplicates(keys)
    b = feat.add_velocity(typed.repartition(11)).select(*cols).toPandas().drop_duplicates(keys)
    a, b = (x.sort_values(keys).reset_index(drop=True) for x in (a, b))
    assert a.equals(b)
    order = [F.col("event_time").asc_nulls_last(), "transaction_id", "received_at"]
    s1 = sampling.temporal_split(typed.where("is_fraud is not null").repartition(2), order)
    s2 = sampling.temporal_split(typed.where("is_fraud is not null").repartition(9), order)
    p1 = s1.select(*keys, "split").toPandas().sort_values(keys + ["split"]).reset_index(drop=True)
    p2 = s2.select(*keys, "split").toPandas().sort_values(keys + ["split"]).reset_index(drop=True)
    assert p1.equals(p2)


def test_exact_quantile_narrows_to_few_distinct_values(spark):
    df = spark.range(30_000).selectExpr("double(pmod(id * 7919, 30011)) as a")
    values = np.array([r["a"] for r in df.collect()])
    for q in (0.0, 0.3, 0.5, 0.95, 1.0):
        assert exact_quantile(df, "a", q, accuracy=300) == float(np.percentile(values, 100 * q))


def test_group_medians(spark):
    draw = np.random.default_rng(3)
    rows = [("a", float(x)) for x in draw.integers(0, 9, 40)] + [("b", 1.0), (None, 2.0), (None, 4.0), ("c", None)]
    found = dict(group_medians(spark.createDataFrame(rows, "g string, x double"), "x", ["g"]).collect())
    assert found == {"a": float(np.median([x for g, x in rows if g == "a"])), "b": 1.0, None: 3.0}
