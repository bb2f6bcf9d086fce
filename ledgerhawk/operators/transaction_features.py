"""The 32-feature transaction pipeline: fitted state, transform and feature matrix.

``fit_feature_state`` learns everything that must come from training rows only:
scaler moments, category codes, the high-amount percentile, category means and
customer place profiles. ``transform_features`` applies that state to any batch;
batch statistics (median fill, z-score, per-customer counts and windows) are
taken from the batch itself, as a scorer sees it. The state saves to and loads
from Parquet plus a small JSON document, so a reloaded model scores identically.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.functions import amount_log
from ledgerhawk.operators import features as feat
from ledgerhawk.operators import preprocess as pre
from ledgerhawk.operators.ordering import exact_quantile
from ledgerhawk.sources.sinks import materialize as store
from ledgerhawk.sources.transactions import complete_transactions

BASE_FEATURES = [
    "amount_normalized", "hour_of_day", "day_of_week", "is_weekend", "is_night_transaction",
    "transaction_frequency", "amount_deviation", "amount_log", "amount_zscore",
    "merchant_category_encoded", "transaction_type_encoded", "channel_encoded",
]


def behaviour_features(windows=feat.DEFAULT_WINDOWS) -> list[str]:
    return feat.velocity_columns(windows) + [
        "location_count", "is_new_location", "amount_is_round", "amount_above_p95",
        "amount_ratio_to_category_mean", "hour_sin", "hour_cos", "transactions_same_hour",
        "rapid_succession", "high_amount_night", "risk_score_heuristic",
    ]


FEATURE_COLUMNS = BASE_FEATURES + behaviour_features()

# Features that would take a missing column for the value 'unknown'; they are 0 if the whole column is absent.
# All others are NULL without their column, and so 0 in the feature vector.
FEATURES_OF_COLUMN = {
    "merchant_category": ["merchant_category_encoded", "amount_ratio_to_category_mean"],
    "transaction_type": ["transaction_type_encoded"],
    "channel": ["channel_encoded"],
    "location": ["location_count", "is_new_location"],
}


@dataclass
class FeatureState:
    """Everything the transform needs from the fit rows."""

    amount_mean: float
    amount_std: float
    p95: float | None
    codes: dict[str, DataFrame]
    category_means: DataFrame
    location_pairs: DataFrame
    windows: tuple = feat.DEFAULT_WINDOWS
    percentile: float = 95.0
    feature_columns: list[str] = field(default_factory=lambda: list(FEATURE_COLUMNS))

    def save(self, path: str) -> None:
        spark = self.category_means.sparkSession
        meta = {"amount_mean": self.amount_mean, "amount_std": self.amount_std, "p95": self.p95,
                "windows": list(self.windows), "percentile": self.percentile,
                "feature_columns": self.feature_columns, "code_columns": list(self.codes)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite") \
            .text(f"{path}/meta")
        for col, table in self.codes.items():
            table.write.mode("overwrite").parquet(f"{path}/codes_{col}")
        self.category_means.write.mode("overwrite").parquet(f"{path}/category_means")
        self.location_pairs.write.mode("overwrite").parquet(f"{path}/location_pairs")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureState":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        codes = {c: spark.read.parquet(f"{path}/codes_{c}") for c in meta["code_columns"]}
        return cls(amount_mean=meta["amount_mean"], amount_std=meta["amount_std"], p95=meta["p95"],
                   codes=codes, category_means=spark.read.parquet(f"{path}/category_means"),
                   location_pairs=spark.read.parquet(f"{path}/location_pairs"),
                   windows=tuple(meta["windows"]), percentile=meta["percentile"],
                   feature_columns=meta["feature_columns"])


def clean_batch(typed: DataFrame, median: float | None = None) -> DataFrame:
    """Median-filled amount and 'unknown' for missing categoricals (customer_id untouched)."""
    return pre.impute_categoricals(pre.impute_amount(typed, median=median))


def fit_feature_state(history: DataFrame, windows=feat.DEFAULT_WINDOWS, percentile: float = 95.0,
                      materialize: bool = True) -> FeatureState:
    """Fit on typed history rows (after the same cleaning the transform applies)."""
    clean = clean_batch(complete_transactions(history)[0])
    scaler = pre.fit_scaler(clean, "amount")
    p95 = exact_quantile(clean, "amount", percentile / 100.0)
    codes = pre.fit_label_code_tables(clean, pre.ENCODED_COLUMNS)
    means = feat.fit_category_means(clean)
    pairs = feat.fit_location_profile(clean)
    if materialize:
        codes = {c: store(t, f"codes_{c}") for c, t in codes.items()}
        means = store(means, "category_means")
        pairs = store(pairs, "location_pairs")
    return FeatureState(scaler.mean, scaler.std, p95, codes, means, pairs, tuple(windows), percentile,
                        BASE_FEATURES + behaviour_features(windows))


def add_base_features(df: DataFrame, scaler: pre.ScalerState, codes: dict[str, DataFrame],
                      batch: DataFrame | None = None) -> DataFrame:
    """The twelve base features of cleaned rows; ``batch`` may name a stored copy of them for the statistics."""
    df = pre.add_calendar(df)
    df = pre.add_customer_batch_features(df, stats=pre.customer_batch_stats(df if batch is None else batch))
    df = df.withColumn("amount_log", amount_log("amount"))
    df = pre.add_amount_zscore(df, batch=batch)
    df = pre.apply_scaler(df, "amount", scaler, "amount_normalized")
    for col, table in codes.items():
        df = pre.apply_label_codes(df, col, table, f"{col}_encoded")
    return df


def transform_features(typed: DataFrame, state: FeatureState, median: float | None = None) -> DataFrame:
    """All features of a batch of typed rows; keys and raw columns are kept alongside.

    Columns may be absent; the features that need them are then 0 or NULL. The cleaned rows are
    stored once, in customer and time order, and every statistic of the batch is taken from there.
    """
    typed, absent = complete_transactions(typed)
    rows = feat.order_by_customer(clean_batch(typed, median))
    df = feat.velocity_windows(rows, state.windows)
    df = add_base_features(df, pre.ScalerState(state.amount_mean, state.amount_std), state.codes, batch=rows)
    df = feat.add_new_location(df, state.location_pairs)
    df = feat.add_amount_patterns(df, state.p95)
    df = feat.add_category_ratio(df, state.category_means)
    df = feat.add_time_patterns(df)
    df = feat.add_same_hour_count(df, batch=rows)
    df = df.withColumns({f: F.lit(0) for c in absent for f in FEATURES_OF_COLUMN.get(c, [])})
    return feat.add_risk_indicators(df)


def feature_array(feature_columns: list[str], out: str = "features") -> F.Column:
    """The ordered feature values as array<double>; NULL, NaN and +-infinity become 0."""
    def safe(c: str):
        v = F.col(c).cast("double")
        return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(0.0)).otherwise(v)
    return F.array(*[safe(c) for c in feature_columns]).alias(out)


def add_missing_features(df: DataFrame, feature_columns: list[str]) -> DataFrame:
    """Pad features a batch cannot produce with 0, keeping the training order."""
    for c in feature_columns:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(0.0))
    return df

