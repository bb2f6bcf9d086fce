"""Model operators: isolation forest, SMOTE, splits, saved models and the generators."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from ledgerhawk.operators import sampling
from ledgerhawk.operators.isolation import fit_isolation_forest
from ledgerhawk.operators.model import TransactionModel
from ledgerhawk.session import new_run_dir


def test_isolation_forest_ranks_planted_outliers_first(spark):
    rng = np.random.default_rng(0)
    normal = rng.normal(0, 1, (400, 3)).tolist()
    outliers = (rng.normal(0, 1, (5, 3)) + 9.0).tolist()
    rows = [(i, [float(v) for v in x], 0) for i, x in enumerate(normal)] + \
           [(1000 + i, [float(v) for v in x], 1) for i, x in enumerate(outliers)]
    df = spark.createDataFrame(rows, "k long, features array<double>, planted int")
    model = fit_isolation_forest(df, "features", F.col("k"), n_trees=50, max_samples=128, seed=3)
    scored = df.withColumn("raw", model.decision_column(F.col("features"))).toPandas()
    worst = scored.sort_values("raw").head(5)
    assert set(worst["planted"]) == {1}
    assert (scored["raw"] < 0).mean() < 0.1
    again = fit_isolation_forest(df.repartition(5), "features", F.col("k"), n_trees=50, max_samples=128, seed=3)
    assert again.nodes.equals(model.nodes)


def test_stratified_split_and_folds(spark):
    rows = [(f"T{i:04d}", dt.datetime(2024, 1, 1), 1 if i % 10 == 0 else 0) for i in range(503)]
    df = spark.createDataFrame(rows, "transaction_id string, received_at timestamp_ntz, is_fraud int")
    split = sampling.stratified_split(df, "is_fraud", ["transaction_id", "received_at"], 0.2, 42)
    counts = {(r["is_fraud"], r["split"]): r["count"] for r in split.groupBy("is_fraud", "split").count().collect()}
    assert counts[(0, "test")] + counts[(1, "test")] == 101
    assert counts[(1, "test")] in (10, 11)
    shuffled = sampling.stratified_split(df.repartition(7), "is_fraud", ["transaction_id", "received_at"], 0.2, 42)
    a = {r["transaction_id"] for r in split.where("split = 'test'").collect()}
    b = {r["transaction_id"] for r in shuffled.where("split = 'test'").collect()}
    assert a == b
    folds = sampling.stratified_folds(df, "is_fraud", ["transaction_id", "received_at"], 5, 42)
    sizes = folds.groupBy("is_fraud", "fold").count().toPandas()
    for _, grp in sizes.groupby("is_fraud"):
        assert grp["count"].max() - grp["count"].min() <= 1 and len(grp) == 5


def test_temporal_split_counts(spark):
    rows = [(f"T{i:03d}", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), i % 2) for i in range(11)]
    rows.append(("T999", None, 0))
    df = spark.createDataFrame(rows, "transaction_id string, event_time timestamp_ntz, is_fraud int")
    out = sampling.temporal_split(df, [F.col("event_time").asc_nulls_last(), "transaction_id"])
    train = {r["transaction_id"] for r in out.where("split = 'train'").collect()}
    assert len(train) == 9 and "T999" not in train and "T010" not in train


def _payments(spark, n=240):
    rng = np.random.default_rng(5)
    cats, places = ["grocery", "fuel", "jewelry"], ["Harrowgate", "Dunmere", "Foreign-North"]
    rows = []
    for i in range(n):
        fraud = 1 if i % 12 == 0 else 0
        rows.append((f"TXN-{i:012d}", f"CUST-{i % 9:07d}", float(round(rng.lognormal(4, 1) * (6 if fraud else 1), 2)),
                     dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i), cats[i % 3], "purchase",
                     "online" if fraud else "pos", places[2] if fraud else places[i % 2],
                     dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i, minutes=1), fraud))
    return spark.createDataFrame(rows, "transaction_id string, customer_id string, amount double, "
                                       "event_time timestamp_ntz, merchant_category string, transaction_type string, "
                                       "channel string, location string, received_at timestamp_ntz, is_fraud int")


def test_saved_model_scores_identically(spark):
    df = _payments(spark)
    model = TransactionModel.fit(df, n_trees=8, max_depth=5, iso_trees=10, max_samples=64)
    path = new_run_dir(spark, "test_model")
    model.save(path)
    loaded = TransactionModel.load(spark, path)
    a = model.score(df).select("transaction_id", "fraud_probability", "anomaly_raw", "hybrid_score")
    b = loaded.score(df).select("transaction_id", F.col("fraud_probability").alias("p2"),
                                F.col("anomaly_raw").alias("r2"), F.col("hybrid_score").alias("h2"))
    joined = a.join(b, "transaction_id")
    assert joined.count() == df.count()
    assert joined.where((F.col("fraud_probability") != F.col("p2")) | (F.col("anomaly_raw") != F.col("r2"))
                        | (F.col("hybrid_score") != F.col("h2"))).count() == 0
    scores = a.toPandas()
    assert scores["fraud_probability"].between(0, 1).all() and scores["hybrid_score"].between(0, 1).all()


def test_single_row_scoring_with_training_range(spark):
    df = _payments(spark)
    model = TransactionModel.fit(df, n_trees=4, max_depth=4, iso_trees=8, max_samples=32)
    one = model.score(df.limit(1), anomaly="range").first()
    assert 0.0 <= one["anomaly_score"] <= 1.0 and one["risk_level"] in ("low", "medium", "high", "critical")
