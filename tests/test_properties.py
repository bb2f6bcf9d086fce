"""Property tests: ranks and exact quantiles against brute force on generated inputs."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerhawk.operators.ordering import exact_quantile, rank_rows

rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                                   st.one_of(st.none(), st.integers(-5, 5)),
                                   st.integers(0, 10_000)), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_rank_is_the_sorted_position(spark, rows, parts):
    rows = [(g, v, f"k{i:03d}-{u}") for i, (g, v, u) in enumerate(rows)]
    df = spark.createDataFrame(rows, "g string, v int, k string").repartition(parts)
    got = {r["k"]: r["rank0"] for r in rank_rows(df, ["v", "k"], group_cols=["g"], num_partitions=parts).collect()}
    for group in {g for g, _, _ in rows}:
        members = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1] is None, r[1] or 0, r[2]))
        assert [got[r[2]] for r in members] == list(range(len(members)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=80),
       q=st.sampled_from([0.0, 0.02, 0.5, 0.95, 1.0]))
def test_quantile_selection_matches_numpy(spark, values, q):
    df = spark.createDataFrame([(v,) for v in values], "x double").withColumn("x", F.col("x"))
    expected = float(np.percentile(values, q * 100))
    got = exact_quantile(df, "x", q, accuracy=50)
    assert abs(got - expected) <= 1e-9 * max(1.0, abs(expected))
