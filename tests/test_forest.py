"""The random forest on made-up rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerhawk.operators import forest as fo
from ledgerhawk.operators.forest import RandomForestModel, _best_splits, grow_forest


def gini(counts):
    return 1 - sum((c / sum(counts)) ** 2 for c in counts)


def test_best_split_matches_trying_every_cut():
    counts = np.random.default_rng(3).integers(0, 4, (3, 7, 32, 2))
    counts[:, :, 0] += counts[0].sum(axis=1) + 100 - counts.sum(axis=2)  # every feature sees the same rows
    weights, least = np.array([0.5, 3.0]), 2
    found = _best_splits(counts, weights, least)
    for node in range(7):
        total, gains = counts[0, node].sum(axis=0), []
        for feature in range(3):
            for cut in range(31):
                left = counts[feature, node, :cut + 1].sum(axis=0)
                parts = [p * weights for p in (left, total - left) if p.sum() >= least]
                if len(parts) == 2:
                    gains.append(sum(total * weights) * gini(total * weights) - sum(sum(p) * gini(p) for p in parts))
        assert found["gain"][node] == pytest.approx(max(gains))


def test_counts_of_all_trees_leave_a_task_in_one_batch_and_match_a_plain_count():
    draw, n, n_trees = np.random.default_rng(5), 40_000, 30
    bins, labels = draw.integers(0, 32, (n, 4), dtype=np.uint8), draw.integers(0, 2, n, dtype=np.uint8)
    block = pa.record_batch({"number": [9], "bins": [bins.tobytes()], "labels": [labels.tobytes()]})
    # every root is cut at bin 11 of feature 1; only the right children are undecided
    left = np.concatenate([n_trees + 2 * np.arange(n_trees), n_trees + np.arange(2 * n_trees)])
    feature, cut = np.repeat([1, 0], [n_trees, 2 * n_trees]), np.repeat([11, 255], [n_trees, 2 * n_trees]).astype(np.uint8)
    slots = np.concatenate([np.full(n_trees, -1), np.stack([np.full(n_trees, -2), np.arange(n_trees)], axis=1).ravel()])
    sent = list(fo._count_level([block], (feature, cut, left, slots, np.arange(n_trees + 1)), 1, n_trees, 4, 2, 42))
    assert len(sent) == 1 and sent[0].num_rows == n_trees
    for tree, at, counts in fo._summed(sent):
        times = fo._TIMES[np.random.default_rng([42, tree, 9]).integers(0, 1 << 16, n, dtype=np.uint16)]
        expected, right = np.zeros((2, 2, 32), int), bins[:, 1] > 11
        for k, f in enumerate(fo._chosen(42, 1, tree, 1, 4, 2)[0]):
            np.add.at(expected[k], (labels[right], bins[right, f]), times[right])
        assert at == 0 and np.array_equal(counts, expected.ravel())


def test_forest_learns_repeats_itself_and_survives_saving(spark, tmp_path):
    x, y = F.col("id") % 17 / 17.0, F.floor(F.col("id") / 17) % 13 / 13.0
    rows = spark.range(0, 4000, 1, 3).select(F.array(x, y, F.lit(1.0)).alias("features"), ((x > 0.5) != (y > 0.5)).cast("int").alias("label"))
    forest = grow_forest(rows, "features", "label", {0: 1.0, 1: 2.0}, n_trees=12, max_depth=6)
    again = grow_forest(rows, "features", "label", {0: 1.0, 1: 2.0}, n_trees=12, max_depth=6)
    assert all(np.array_equal(forest.nodes[k], again.nodes[k]) for k in forest.nodes)
    assert forest.importances().sum() == pytest.approx(1) and forest.importances()[2] == 0
    forest.save(spark, str(tmp_path / "forest"))
    saved = RandomForestModel.load(spark, str(tmp_path / "forest"))
    scored = rows.select("label", forest.probability_column(F.col("features")).alias("p"), saved.probability_column(F.col("features")).alias("q")).toPandas()
    assert (scored["p"] == scored["q"]).all()
    assert ((scored["p"] > 0.5) == (scored["label"] == 1)).mean() > 0.95


def test_leaves_keep_their_least_size_and_one_class_gives_single_leaves(spark):
    rows = spark.range(40).select(F.array(F.col("id").cast("double")).alias("features"), (F.col("id") == 3).cast("int").alias("label"))
    forest = grow_forest(rows, "features", "label", n_trees=20, min_instances=100)
    assert len(forest.nodes["tree"]) == 20
    alike = grow_forest(rows.withColumn("label", F.lit(1)), "features", "label", n_trees=5)
    assert len(alike.nodes["tree"]) == 5 and (alike.nodes["probability"] == 1).all()
    with pytest.raises(ValueError):
        grow_forest(rows.limit(0), "features", "label")


def test_both_forests_score_rows_like_a_plain_walk_down_each_tree(spark):
    from ledgerhawk.operators.forest import WALKED_ROWS
    from ledgerhawk.operators.isolation import average_path_length, fit_isolation_forest

    draw = np.random.default_rng(3)
    x = draw.integers(0, 9, (WALKED_ROWS + 50, 3)).astype(float)
    rows = [(i, r.tolist(), int(r[0] > 5 or r[1] == 2)) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "id int, x array<double>, y int").coalesce(1)
    forest = grow_forest(df, "x", "y", n_trees=4, max_depth=5)
    isolation = fit_isolation_forest(df, "x", F.col("id"), n_trees=4, max_samples=64)
    odd = [[float("nan"), 1.0, 2.0], [float("inf"), float("-inf"), 4.0]]
    df = df.select("x").union(spark.createDataFrame([(o,) for o in odd], "x array<double>"))
    found = df.select("x", forest.probability_column(F.col("x")), isolation.score_samples_column(F.col("x"))).collect()
    nodes, trees = forest.nodes, [t.set_index("node_id").to_dict("index") for _, t in isolation.nodes.groupby("tree_id")]

    def share(row, node):
        while nodes["feature"][node] >= 0:
            node = nodes["left"][node] + int(row[nodes["feature"][node]] > nodes["threshold"][node])
        return nodes["probability"][node]

    def length(row, tree):
        node = tree[0]
        while node["feature"] >= 0:
            node = tree[node["left"] if row[node["feature"]] <= node["threshold"] else node["right"]]
        return node["depth"] + average_path_length([node["size"]])[0]

    assert len(found) == len(x) + 2
    for row, probability, score in found[::40] + found[-2:]:
        assert probability == pytest.approx(np.mean([share(row, t) for t in range(4)]))
        assert score == pytest.approx(-2 ** -(np.mean([length(row, t) for t in trees]) / average_path_length([64])[0]))
