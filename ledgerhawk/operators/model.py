"""Random forest training and the saved transaction model (features + both forests).

The random forest is grown by :mod:`ledgerhawk.operators.forest` with balanced class
weights. Its bootstrap depends on the row layout, so
training rows are laid out by a hash of their key and sorted inside each
partition first: the same rows then give the same forest.

``TransactionModel`` bundles the fitted feature state, the forest, the isolation
forest and the raw-decision range seen in training, and saves all of it, so a
model read back scores exactly like the one in memory.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhawk.functions import contributing_factors, risk_level
from ledgerhawk.operators import transaction_features as pipe
from ledgerhawk.operators import sampling
from ledgerhawk.operators.forest import RandomForestModel, grow_forest
from ledgerhawk.operators.isolation import IsolationForestModel, fit_isolation_forest
from ledgerhawk.operators.scoring import ScoreSettings, add_anomaly_score, add_anomaly_score_fixed, add_hybrid_score
from ledgerhawk.sources.sinks import checkpointed, materialize


def stable_layout(df: DataFrame, key: Column, num_partitions: int | None = None) -> DataFrame:
    """Hash-partition by ``key`` and sort inside partitions: a layout fixed by the data alone."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return (df.withColumn("__layout", key.cast("string"))
            .repartition(n, "__layout").sortWithinPartitions("__layout").drop("__layout"))


def add_forest_probability(df: DataFrame, model: RandomForestModel, features: str = "features",
                           out: str = "fraud_probability") -> DataFrame:
    """Class-1 probability of the forest."""
    return df.withColumn(out, model.probability_column(F.col(features)))


def feature_importance(model: RandomForestModel, names: list[str]) -> DataFrame:
    """Impurity importance per feature (sums to 1), ranked descending, ties by name."""
    spark = SparkSession.getActiveSession()
    values = model.importances().tolist()
    df = spark.createDataFrame([(n, float(v)) for n, v in zip(names, values)], "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    # one row per feature: the window runs over the fixed-size feature list
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def transaction_key() -> Column:
    return F.concat_ws("|", F.col("transaction_id"), F.col("received_at").cast("string"))


def training_features(train: DataFrame, state: pipe.FeatureState) -> DataFrame:
    """Keys, label and feature vector of the training rows, stored in a layout fixed by the data."""
    feats = pipe.transform_features(train, state).select(
        "transaction_id", "received_at", "is_fraud", pipe.feature_array(state.feature_columns))
    return materialize(stable_layout(feats, transaction_key()), "training_features")


def train_balanced_forest(feats: DataFrame, label: str = "is_fraud", **params) -> RandomForestModel:
    """A forest in which both classes weigh the same."""
    weights = sampling.weights_from_counts(sampling.class_counts(feats, label))
    return grow_forest(feats, "features", label, weights, **params)


@dataclass
class TransactionModel:
    """Fitted features, random forest, isolation forest and the training decision range."""

    state: pipe.FeatureState
    forest: RandomForestModel
    isolation: IsolationForestModel
    raw_lo: float
    raw_hi: float
    class_weights: dict

    @classmethod
    def fit(cls, train: DataFrame, n_trees: int = 200, max_depth: int = 15, min_instances: int = 2,
            iso_trees: int = 200, max_samples: int = 256, contamination: float = 0.02,
            seed: int = 42, balanced: bool = True) -> "TransactionModel":
        """Fit every statistic on ``train`` (typed, labelled rows) only."""
        state = pipe.fit_feature_state(train)
        feats = training_features(train, state)
        weights = sampling.weights_from_counts(sampling.class_counts(feats, "is_fraud")) if balanced else None
        forest = grow_forest(feats, "features", "is_fraud", weights, n_trees, max_depth, min_instances, seed)
        iso = fit_isolation_forest(feats, "features", transaction_key(), n_trees=iso_trees,
                                   max_samples=max_samples, contamination=contamination, seed=seed)
        return cls(state, forest, iso, *iso.training_range, weights or {})

    def features(self, batch: DataFrame) -> DataFrame:
        """Feature rows of a typed batch: keys, label, flags for reasons and the array."""
        df = pipe.transform_features(batch, self.state)
        df = pipe.add_missing_features(df, self.state.feature_columns)
        return df.withColumn("features", pipe.feature_array(self.state.feature_columns))

    def score(self, batch: DataFrame, anomaly: str = "batch", settings: ScoreSettings = ScoreSettings()) -> DataFrame:
        """The batch with probability, raw decision, rescaled anomaly, hybrid, level and reasons per row.

        ``anomaly='batch'`` rescales decisions with the batch's own min and max; 'range'
        uses the range seen in training, clipped to [0, 1], so one row does not get 1.
        """
        df = self.features(batch).select(*batch.columns, contributing_factors().alias("contributing_factors"), "features")
        df = add_forest_probability(df, self.forest)
        df = df.withColumn("anomaly_raw", self.isolation.decision_column(F.col("features"))).drop("features")
        if anomaly == "batch":
            df = add_anomaly_score(checkpointed(df))  # its bounds need all rows, which are scored once
        else:
            df = add_anomaly_score_fixed(df, self.raw_lo, self.raw_hi)
        df = add_hybrid_score(df, settings.forest_weight, settings.isolation_weight)
        return df.withColumn("risk_level", risk_level("hybrid_score", settings.cuts))

    def save(self, path: str) -> None:
        spark = self.state.category_means.sparkSession
        self.state.save(f"{path}/features")
        self.forest.save(spark, f"{path}/forest")
        self.isolation.save(spark, f"{path}/isolation")
        meta = {"raw_lo": self.raw_lo, "raw_hi": self.raw_hi,
                "class_weights": {str(k): v for k, v in self.class_weights.items()},
                "feature_columns": self.state.feature_columns}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite") \
            .text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TransactionModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        state = pipe.FeatureState.load(spark, f"{path}/features")
        forest = RandomForestModel.load(spark, f"{path}/forest")
        iso = IsolationForestModel.load(spark, f"{path}/isolation")
        return cls(state, forest, iso, float(meta["raw_lo"]), float(meta["raw_hi"]),
                   {int(k): v for k, v in meta["class_weights"].items()})


def model_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/meta")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
