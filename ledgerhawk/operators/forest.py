"""Random forest (Breiman, 2001) for two classes, grown level by level on Spark.

Each feature is cut into at most 32 bins, and the rows are stored once as blocks of bytes. One
job per level grows all trees: every task counts its own rows by node, feature, bin
and class, the counts of a node are added up in one task, and the best cut is chosen
there. A task drops a row from a tree as soon as it reaches a leaf, so later levels only
touch rows that are still undecided. Each tree draws its rows with replacement: how often a row counts
follows from the seed, the tree and the block. The driver holds the nodes, never rows.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.session import ship_package
from ledgerhawk.sources.sinks import checkpointed

BINS = 32
BLOCK_ROWS = 1 << 16
#: Rows that walk down the trees together; their features fit into a core's cache.
WALKED_ROWS = 1 << 11
#: Rows that are counted together; what is computed for them fits into a core's cache.
COUNTED_ROWS = 1 << 14
#: Nodes whose counts travel together.
NODE_GROUP = 256
#: Counts that leave a task in one batch.
SENT_BYTES = 1 << 22
# how often a row is drawn, for each of 65,536 equally likely numbers (Poisson with mean 1)
_TIMES = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
_DRAWN_FROM = int(np.argmax(_TIMES > 0))
_SPLITS = "slot int, n0 long, n1 long, feature int, cut int, gain double, left0 long, left1 long"


def values_at(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``table[places]`` without the check for places outside the table, which takes longer than the look-up."""
    return table.take(places, mode="clip")


@dataclass
class RandomForestModel:
    """Nodes of all trees; the first ``n_trees`` are the roots, and a right child follows its left one."""

    nodes: dict[str, np.ndarray]  # tree, feature (-1 in leaves), threshold, left, probability of class 1, gain
    n_trees: int
    n_features: int

    def probability_column(self, features: Column) -> Column:
        """Mean over the trees of the share of class 1 in the row's leaf."""
        spark = SparkSession.getActiveSession()
        ship_package(spark)
        inner = self.nodes["feature"] >= 0
        # leaves lead to themselves, so that all rows take the same steps
        tables = (np.where(inner, self.nodes["feature"], 0), np.where(inner, self.nodes["threshold"], np.inf),
                  np.where(inner, self.nodes["left"], np.arange(len(inner))), self.nodes["probability"])
        shared = spark.sparkContext.broadcast(tables)
        n_trees = self.n_trees

        @F.pandas_udf("double")
        def probability(batch: pd.Series) -> pd.Series:
            feature, threshold, left, share = shared.value
            total = np.zeros(len(batch))
            for at in range(0, len(batch), WALKED_ROWS):
                x = np.vstack(batch.iloc[at:at + WALKED_ROWS].to_numpy())
                values, start = x.ravel(), np.arange(len(x)) * x.shape[1]
                for tree in range(n_trees):
                    node, before = np.full(len(x), tree), None
                    while not np.array_equal(node, before):
                        before = node
                        right = values_at(values, start + values_at(feature, node)) > values_at(threshold, node)
                        node = values_at(left, node) + right
                    total[at:at + len(x)] += values_at(share, node)
            return pd.Series(total / n_trees)

        return probability(features)

    def importances(self) -> np.ndarray:
        """Mean share of each feature in the impurity that a tree removes; sums to 1."""
        inner = self.nodes["feature"] >= 0
        gains = np.zeros((self.n_trees, self.n_features))
        np.add.at(gains, (self.nodes["tree"][inner], self.nodes["feature"][inner]), self.nodes["gain"][inner])
        gains = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
        return gains.sum(axis=0) / max(gains.sum(), 1e-300)

    def save(self, spark: SparkSession, path: str) -> None:
        size = len(self.nodes["tree"])
        table = pa.table({"node": np.arange(size), **self.nodes, "n_trees": np.full(size, self.n_trees), "n_features": np.full(size, self.n_features)})
        spark.createDataFrame(table).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RandomForestModel":
        table = spark.read.parquet(path).toArrow().sort_by("node")
        nodes = {name: table[name].to_numpy() for name in table.column_names}
        return cls({k: nodes[k] for k in ("tree", "feature", "threshold", "left", "probability", "gain")},
                   int(nodes["n_trees"][0]), int(nodes["n_features"][0]))


def _blocks(batches, width: int):
    """Features and labels of about 65,536 rows at a time."""
    held, size = [], 0
    for batch in batches:
        held.append((batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width), batch.column("y").to_numpy(zero_copy_only=False)))
        size += batch.num_rows
        if size >= BLOCK_ROWS:
            yield tuple(np.concatenate(part) for part in zip(*held))
            held, size = [], 0
    if size:
        yield tuple(np.concatenate(part) for part in zip(*held))


def bin_edges(rows: DataFrame, width: int) -> list[np.ndarray]:
    """At most 31 thresholds per feature: all values if there are few, else values spread over the quantiles.

    Every block of rows gives 1001 quantiles of each feature, which are merged by the size of their blocks.
    """
    def summarise(batches):
        for x, y in _blocks(batches, width):
            values = np.sort(x, axis=0)[np.linspace(0, len(y) - 1, 1001).astype(int)]
            yield pa.record_batch({"feature": pa.array(range(width), pa.int32()), "size": [len(y)] * width, "found": [v.tobytes() for v in values.T]})

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        values = np.concatenate([np.frombuffer(v) for v in pdf["found"]])
        order = np.argsort(values, kind="stable")
        ends = np.cumsum(np.repeat(pdf["size"].to_numpy(dtype=float), 1001)[order])
        edges = np.unique(values[order][np.searchsorted(ends, np.linspace(0, ends[-1], 1001)).clip(max=len(values) - 1)])[:-1]
        if len(edges) >= BINS:
            edges = edges[np.linspace(0, len(edges) - 1, BINS - 1).astype(int)]
        return pd.DataFrame({"feature": [pdf["feature"].iloc[0]], "edges": [edges.tolist()]})

    summaries = rows.mapInArrow(summarise, "feature int, size long, found binary")
    merged = summaries.groupBy("feature").applyInPandas(merge, "feature int, edges array<double>").collect()
    return [np.array(edges, dtype=float) for _, edges in sorted(merged, key=lambda r: r[0])]


def _packed(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """Blocks of rows: the bins of one row after the other, and the labels."""
    def pack(batches):
        for x, y in _blocks(batches, len(edges)):
            if not np.isin(y, (0, 1)).all():
                raise ValueError("the labels of a forest must be 0 or 1")
            bins = np.stack([np.searchsorted(e, x[:, i]).astype(np.uint8) for i, e in enumerate(edges)])
            yield pa.record_batch({"number": [zlib.crc32(bins)], "bins": [bins.T.tobytes()], "labels": [y.astype(np.uint8).tobytes()]})

    return checkpointed(rows.mapInArrow(pack, "number long, bins binary, labels binary"))


def _chosen(seed: int, level: int, tree: int, nodes: int, n_features: int, tried: int) -> np.ndarray:
    """The features that each node of a tree's level may be cut by."""
    return np.argsort(np.random.default_rng([seed, level, tree]).random((nodes, n_features)), axis=1)[:, :tried]


def _count_level(blocks, nodes, level: int, n_trees: int, n_features: int, tried: int, seed: int):
    """Counts of a task's rows by undecided node, tried feature, class and bin."""
    feature, cut, left, slots, first = nodes
    held, ready, waiting = [], [], 0
    for batch in blocks:
        for number, bins, labels in zip(*(batch.column(name).to_pylist() for name in ("number", "bins", "labels"))):
            held.append((number, np.frombuffer(bins, np.uint8), np.frombuffer(labels, np.uint8)))
    for tree in range(n_trees):
        size = int(first[tree + 1] - first[tree])
        if not size or not held:
            continue
        chosen = _chosen(seed, level, tree, size, n_features, tried)
        features, counts = np.ascontiguousarray(chosen.T), np.zeros((tried, size * BINS * 2))
        for number, bins, labels in held:
            draws = np.random.default_rng([seed, tree, number]).integers(0, 1 << 16, len(labels), dtype=np.uint16)
            parts = []
            for at in range(0, len(labels), COUNTED_ROWS):
                drawn = draws[at:at + COUNTED_ROWS]
                rows = np.flatnonzero(drawn >= _DRAWN_FROM)
                times = values_at(_TIMES, values_at(drawn, rows))
                rows += at
                start, node = rows * n_features, np.full(len(rows), tree)
                for depth in range(1, level + 1):
                    place = values_at(feature, node)
                    place += start
                    right = values_at(bins, place) > values_at(cut, node)
                    node = values_at(left, node)
                    node += right
                    if depth % 3 == 0 or depth == level:  # rows in leaves are done
                        undecided = np.flatnonzero(values_at(slots, node) > -2)
                        if len(undecided) < len(node):
                            node, start, rows, times = (values_at(a, undecided) for a in (node, start, rows, times))
                slot = values_at(slots, node)
                slot -= first[tree]
                parts.append((slot, start, slot * (2 * BINS) + values_at(labels, rows) * BINS, times.astype(float)))
            if counts.shape[1] > COUNTED_ROWS:  # many nodes: adding up their counts takes longer than counting
                parts = [tuple(np.concatenate(part) for part in zip(*parts))]
            for slot, start, begin, times in parts:
                for k in range(tried):
                    place = values_at(features[k], slot)
                    place += start
                    np.add(begin, values_at(bins, place), out=place)
                    counts[k] += np.bincount(place, times, counts.shape[1])
        counts = counts.reshape(tried, size, BINS * 2).astype(np.int32)
        for at in range(0, size, NODE_GROUP):
            ready.append((tree, at, np.ascontiguousarray(counts[:, at:at + NODE_GROUP]).tobytes()))
            waiting += len(ready[-1][2])
            if waiting > SENT_BYTES:
                yield _sent(ready)
                ready, waiting = [], 0
    if ready:
        yield _sent(ready)


def _sent(ready: list[tuple]) -> pa.RecordBatch:
    tree, at, counts = zip(*ready)
    return pa.record_batch({"tree": pa.array(tree, pa.int32()), "at": pa.array(at, pa.int32()), "counts": pa.array(counts, pa.binary())})


def _summed(batches):
    """Tree, first node and added up counts of each group of nodes; the rows of a group follow each other."""
    key, total = None, None
    for batch in batches:
        for tree, at, counts in zip(*(batch.column(name).to_pylist() for name in ("tree", "at", "counts"))):
            counts = np.frombuffer(counts, np.int32)
            if key == (tree, at):
                total += counts
                continue
            if key:
                yield *key, total
            key, total = (tree, at), counts.astype(np.int64)
    if key:
        yield *key, total


def _best_splits(counts: np.ndarray, weights: np.ndarray, least: int) -> dict[str, np.ndarray]:
    """The cut of each node that lowers the Gini impurity most; ``counts`` by feature, node, bin and class."""
    below = counts.cumsum(axis=2)
    total = below[:, :, -1:]
    below = below[:, :, :-1]
    above = total - below

    def purity(part):
        part = part * weights
        size = part.sum(axis=-1)
        return np.divide((part ** 2).sum(axis=-1), size, out=np.zeros_like(size), where=size > 0)

    gain = purity(below) + purity(above) - purity(total)
    gain[(below.sum(axis=-1) < least) | (above.sum(axis=-1) < least)] = 0
    gain = gain.transpose(1, 0, 2).reshape(counts.shape[1], -1)
    best = gain.argmax(axis=1)
    node, (tried, cut) = np.arange(len(best)), np.divmod(best, BINS - 1)
    left = below[tried, node, cut]
    return {"n0": total[0, :, 0, 0], "n1": total[0, :, 0, 1], "tried": tried, "cut": cut, "gain": gain[node, best], "left0": left[:, 0], "left1": left[:, 1]}


def grow_forest(df: DataFrame, features: str, label: str, class_weights: dict | None = None, n_trees: int = 200,
                max_depth: int = 15, min_instances: int = 2, seed: int = 42) -> RandomForestModel:
    """Gini forest with bootstrap and square-root feature sampling on an array column; labels are 0 and 1.

    The layout of ``df`` decides which rows a tree draws, so a fixed layout gives the same forest again.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = df.select(F.col(features).cast("array<double>").alias("x"), F.col(label).cast("int").alias("y"))
    some = rows.first()
    if some is None:
        raise ValueError("a forest needs at least one training row")
    n_features = len(some["x"])
    edges = bin_edges(rows, n_features)
    blocks = _packed(rows, edges)
    tried = max(1, math.ceil(math.sqrt(n_features)))
    weights = np.array([float((class_weights or {}).get(c, 1.0)) for c in (0, 1)])
    splits = {name: {"int": pa.int32(), "long": pa.int64(), "double": pa.float64()}[kind] for name, kind in (c.split() for c in _SPLITS.split(", "))}

    tree = np.arange(n_trees)
    feature, cut, left = np.full(n_trees, -1), np.zeros(n_trees, int), np.full(n_trees, -1)
    share, gain, open_nodes = np.zeros(n_trees), np.zeros(n_trees), np.arange(n_trees)
    for level in range(max_depth):
        if not len(open_nodes):
            break
        inner = feature >= 0
        slots = np.where(inner, -1, -2)  # -2 in leaves, which lead to themselves
        slots[open_nodes] = np.arange(len(open_nodes))
        first = np.searchsorted(tree[open_nodes], np.arange(n_trees + 1))
        nodes = spark.sparkContext.broadcast((np.where(inner, feature, 0), np.where(inner, cut, 255).astype(np.uint8),
                                              np.where(inner, left, np.arange(len(tree))), slots, first))

        def count(batches, level=level, nodes=nodes):
            return _count_level(batches, nodes.value, level, n_trees, n_features, tried, seed)

        def choose(batches, level=level, first=first):
            for tree, at, counts in _summed(batches):
                counts = counts.reshape(tried, -1, 2, BINS).swapaxes(2, 3)
                found, slot = _best_splits(counts, weights, min_instances), first[tree] + at + np.arange(counts.shape[1])
                which = _chosen(seed, level, tree, int(first[tree + 1] - first[tree]), n_features, tried)[at:at + len(slot)]
                found["slot"], found["feature"] = slot, np.where(found["gain"] > 1e-9, which[np.arange(len(slot)), found["tried"]], -1)
                yield pa.record_batch({name: pa.array(found[name], kind) for name, kind in splits.items()})

        # the groups of nodes are dealt to all cores: their counts are small, but choosing cuts takes time
        counts = blocks.mapInArrow(count, "tree int, at int, counts binary").repartition(spark.sparkContext.defaultParallelism, "tree", "at")
        found = counts.sortWithinPartitions("tree", "at").mapInArrow(choose, _SPLITS).toArrow().sort_by("slot")
        nodes.destroy()
        found = {name: found[name].to_numpy() for name in found.column_names}
        if not level:
            share = weights[1] * found["n1"] / np.maximum(weights[0] * found["n0"] + weights[1] * found["n1"], 1e-300)
        found = {name: values[found["feature"] >= 0] for name, values in found.items()}
        parents = open_nodes[found["slot"]]
        feature[parents], cut[parents], gain[parents] = found["feature"], found["cut"], found["gain"]
        left[parents] = len(tree) + 2 * np.arange(len(parents))
        zeros = np.stack([found["left0"], found["n0"] - found["left0"]], axis=1).ravel()
        ones = np.stack([found["left1"], found["n1"] - found["left1"]], axis=1).ravel()
        open_nodes = len(tree) + np.flatnonzero((zeros > 0) & (ones > 0) & (zeros + ones >= 2 * min_instances))
        tree = np.append(tree, np.repeat(tree[parents], 2))
        feature, left = (np.append(a, np.full(len(zeros), -1)) for a in (feature, left))
        cut, gain = np.append(cut, np.zeros(len(zeros), int)), np.append(gain, np.zeros(len(zeros)))
        share = np.append(share, weights[1] * ones / (weights[0] * zeros + weights[1] * ones))
    threshold = np.array([edges[f][c] if f >= 0 else 0.0 for f, c in zip(feature, cut)])
    return RandomForestModel({"tree": tree, "feature": feature, "threshold": threshold, "left": left, "probability": share, "gain": gain}, n_trees, n_features)
