"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

MLlib has no isolation forest. Fitting never multiplies the training table by
the number of trees:

1. a pool of at most ``n_trees * max_samples`` rows is drawn by seeded hash (a
   distributed top-k);
2. each tree draws ``max_samples`` pool positions without replacement from a
   generator seeded by (seed, tree), a narrow table of trees x samples pairs
   joined to the pool;
3. ``groupBy("tree_id").applyInPandas`` grows one tree per group on the
   executors, each group holding only its own sample.

The forest is a node table of at most ``n_trees * (2 * max_samples - 1)`` rows,
the model-sized object that reaches the driver. Scoring walks every tree for a
whole Arrow batch at once, one tree level per step, inside a Pandas UDF.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerhawk.functions import uniform_hash
from ledgerhawk.operators.forest import WALKED_ROWS, values_at
from ledgerhawk.operators.ordering import exact_quantile
from ledgerhawk.session import ship_package
from ledgerhawk.sources.sinks import checkpointed, materialize

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
])


def average_path_length(n) -> np.ndarray:
    """c(n) = 2 (ln(n - 1) + gamma) - 2 (n - 1) / n, with c(2) = 1 and c(1) = c(0) = 0."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """One isolation tree as (node_id, feature, threshold, left, right, size, depth) rows."""
    nodes: list[list] = []
    stack = [(np.arange(x.shape[0]), 0, -1, False)]
    while stack:
        idx, depth, parent, is_right = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, int(idx.size), depth])
        if parent >= 0:
            nodes[parent][4 if is_right else 3] = node_id
        if idx.size <= 1 or depth >= max_depth:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            continue
        f = int(usable[rng.integers(usable.size)])
        cut = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= cut
        nodes[node_id][1], nodes[node_id][2] = f, cut
        stack.append((idx[~go_left], depth + 1, node_id, True))
        stack.append((idx[go_left], depth + 1, node_id, False))
    return [tuple(n) for n in nodes]


@dataclass
class IsolationForestModel:
    """Node arrays of every tree, the sample size and the decision offset.

    ``training_range`` holds the lowest and highest decision of the training rows after a fit; it isn't saved.
    """

    nodes: pd.DataFrame
    max_samples: int
    offset: float
    n_features: int
    training_range: tuple[float, float] | None = None

    def _tables(self) -> tuple:
        """Root of each tree, and for each node its feature, threshold, children and path length.

        Nodes have even numbers, and ``child[node]`` is the right child, ``child[node + 1]`` the left one. Leaves lead to themselves.
        """
        nodes = self.nodes.sort_values(["tree_id", "node_id"])
        column = {name: nodes[name].to_numpy() for name in nodes.columns}
        tree, own, inner = column["tree_id"], np.arange(len(nodes)), column["feature"] >= 0
        roots = np.flatnonzero(column["node_id"] == 0)
        first = roots[np.searchsorted(tree[roots], tree)]
        child = np.stack([np.where(inner, first + column[side], own) for side in ("right", "left")], axis=1).ravel() * 2
        length = column["depth"] + average_path_length(column["size"])
        return (roots * 2, np.repeat(np.where(inner, column["feature"], 0), 2).astype(np.int64), np.repeat(column["threshold"], 2), child,
                np.repeat(length, 2), int(column["depth"].max()))

    def score_samples_column(self, features: Column) -> Column:
        """-2^(-mean path length / c(max_samples)); lower is more anomalous."""
        ship_package(SparkSession.getActiveSession())
        roots, feature, threshold, child, length, depth = self._tables()
        norm = float(average_path_length([self.max_samples])[0]) or 1.0

        @F.pandas_udf("double")
        def score(batch: pd.Series) -> pd.Series:
            total = np.zeros(len(batch))
            for at in range(0, len(batch), WALKED_ROWS):
                x = np.vstack(batch.iloc[at:at + WALKED_ROWS].to_numpy())
                values, start = x.ravel(), np.arange(len(x)) * x.shape[1]
                for root in roots:
                    node = np.full(len(x), root)
                    for _ in range(depth):
                        left = values_at(values, start + values_at(feature, node)) <= values_at(threshold, node)
                        node = values_at(child, node + left)
                    total[at:at + len(x)] += values_at(length, node)
            return pd.Series(-np.power(2.0, -(total / len(roots)) / norm))

        return score(features)

    def decision_column(self, features: Column) -> Column:
        """Raw decision: score_samples minus the fitted offset; negative means outlier."""
        return self.score_samples_column(features) - F.lit(self.offset)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.nodes, NODE_SCHEMA).write.mode("overwrite").parquet(f"{path}/nodes")
        meta = {"max_samples": self.max_samples, "offset": self.offset, "n_features": self.n_features}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite") \
            .text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        nodes = spark.read.parquet(f"{path}/nodes").toPandas()
        nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
        return cls(nodes, int(meta["max_samples"]), float(meta["offset"]), int(meta["n_features"]))


def fit_isolation_forest(df: DataFrame, features: str, key: Column, n_trees: int = 200,
                         max_samples: int = 256, contamination: float = 0.02,
                         seed: int = 42) -> IsolationForestModel:
    """Fit on the ``features`` array column; ``key`` identifies rows for the seeded draws."""
    ship_package(df.sparkSession)
    keyed = df.select(F.col(features).alias("x"), key.cast("string").alias("k"))
    n = keyed.count()
    if n == 0:
        raise ValueError("isolation forest needs at least one training row")
    psi = min(max_samples, n)
    pool_size = min(n, n_trees * psi)
    pool = (keyed.withColumn("__u", uniform_hash(seed, "pool", "k"))
            .orderBy("__u", "k").limit(pool_size))
    # the pool is bounded by n_trees * max_samples rows, so one ordered window over it is small
    pool = pool.withColumn("idx", F.row_number().over(Window.orderBy("__u", "k")) - 1).drop("__u")
    pool = materialize(pool, "isolation_pool")
    # each tree draws its psi pool positions without replacement from a generator seeded by
    # (seed, tree): a table of n_trees * psi (tree, position) pairs, never n_trees * pool rows
    def draw_positions(batches):
        for pdf in batches:
            parts = [pd.DataFrame({"tree_id": np.full(psi, t, dtype="int32"),
                                   "idx": np.random.default_rng([seed, int(t), 7]).choice(
                                       pool_size, psi, replace=False).astype("int64")})
                     for t in pdf["tree_id"]]
            yield pd.concat(parts) if parts else pd.DataFrame({"tree_id": pd.Series(dtype="int32"),
                                                                "idx": pd.Series(dtype="int64")})

    trees = df.sparkSession.range(n_trees).select(F.col("id").cast("int").alias("tree_id"))
    chosen = trees.mapInPandas(draw_positions, "tree_id int, idx long")
    samples = chosen.join(pool.select("idx", "x"), "idx")
    max_depth = int(math.ceil(math.log2(max(psi, 2))))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        tree_id = int(pdf["tree_id"].iloc[0])
        x = np.vstack(pdf["x"].to_numpy())
        rng = np.random.default_rng([seed, tree_id])
        rows = grow_tree(x, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node_id", "feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "tree_id", tree_id)
        return out.astype({"tree_id": "int32", "node_id": "int32", "feature": "int32", "left": "int32",
                           "right": "int32", "size": "int32", "depth": "int32"})

    nodes = samples.groupBy("tree_id").applyInPandas(build, NODE_SCHEMA).toPandas()
    nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    n_features = len(keyed.select("x").first()[0])
    model = IsolationForestModel(nodes, psi, 0.0, n_features)
    scored = checkpointed(df.select(model.score_samples_column(F.col(features)).alias("s")))
    model.offset = float(exact_quantile(scored, "s", contamination))
    lowest, highest = scored.agg(F.min("s"), F.max("s")).first()
    model.training_range = lowest - model.offset, highest - model.offset
    return model
