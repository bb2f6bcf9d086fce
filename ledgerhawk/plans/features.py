"""Jobs over the payment feed: cleaning, calendar parts, per-customer and fitted features.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Batch jobs use all
payments rows (repeated deliveries included); fitted jobs fit on the history part
and transform the recent part, see ``plans.common.split_history_recent``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhawk.functions import (amount_is_round, amount_log, contributing_factors, day_of_week, hour_cos,
                                  hour_of_day, hour_sin, is_night, is_weekend, risk_level)
from ledgerhawk.operators import features as feat
from ledgerhawk.operators import transaction_features as pipe
from ledgerhawk.operators import preprocess as pre
from ledgerhawk.operators.ordering import approx_quantile, exact_quantile
from ledgerhawk.operators.sessions import add_session
from ledgerhawk.plans.common import KEY_COLUMNS, split_history_recent, typed_payments
from ledgerhawk.session import new_run_dir
from ledgerhawk.sources.sinks import write_parquet
from ledgerhawk.sources.tables import read_payments
from ledgerhawk.sources.transactions import typed_transactions

KEYS = list(KEY_COLUMNS)


def ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the feed with its declared schema, parse times per row, write the typed table."""
    typed = typed_transactions(read_payments(spark, tables_dir))
    return write_parquet(typed, new_run_dir(spark, "ingest_transactions"))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_payments(spark, tables_dir)
    typed = typed_transactions(raw, keep_text=True)
    return typed.select(*KEYS, "timestamp", "event_time")


def impute_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = pre.impute_amount(typed_payments(spark, tables_dir), out="amount_filled")
    return df.select(*KEYS, "amount_filled")


def approx_impute_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = pre.impute_amount(typed_payments(spark, tables_dir), out="amount_filled", approximate=True)
    return df.select(*KEYS, "amount_filled")


def impute_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = pre.impute_categoricals(typed_payments(spark, tables_dir))
    return df.select(*KEYS, "customer_id", "merchant_category", "transaction_type", "channel", "location")


def amount_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = typed_payments(spark, tables_dir)
    return df.select(*KEYS, amount_log("amount").alias("amount_log"))


def amount_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pre.add_amount_zscore(typed_payments(spark, tables_dir)).select(*KEYS, "amount_zscore")


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = typed_payments(spark, tables_dir)
    return df.select(*KEYS, hour_of_day("event_time").alias("hour_of_day"),
                     day_of_week("event_time").alias("day_of_week"))


def weekend_night_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = typed_payments(spark, tables_dir)
    return df.select(*KEYS, is_weekend("event_time").alias("is_weekend"),
                     is_night("event_time").alias("is_night_transaction"))


def cyclical_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = typed_payments(spark, tables_dir)
    return df.select(*KEYS, hour_sin("event_time").alias("hour_sin"), hour_cos("event_time").alias("hour_cos"))


def round_amount_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = typed_payments(spark, tables_dir)
    return df.select(*KEYS, amount_is_round("amount").alias("amount_is_round"))


def transaction_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = pre.add_customer_batch_features(typed_payments(spark, tables_dir))
    return df.select(*KEYS, "customer_id", "transaction_frequency")


def amount_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = pre.add_customer_batch_features(typed_payments(spark, tables_dir))
    return df.select(*KEYS, "amount_deviation")


def location_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = pre.add_customer_batch_features(typed_payments(spark, tables_dir))
    return df.select(*KEYS, "location_count")


def rapid_succession_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = pre.add_customer_batch_features(typed_payments(spark, tables_dir))
    return df.select(*KEYS, "rapid_succession")


def same_hour_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feat.add_same_hour_count(typed_payments(spark, tables_dir))
    return df.select(*KEYS, "transactions_same_hour")


def velocity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feat.add_velocity(typed_payments(spark, tables_dir).select(*KEYS, "customer_id", "event_time", "amount"))
    return df.select(*KEYS, *feat.velocity_columns())


def amount_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    p95 = exact_quantile(typed_payments(spark, tables_dir), "amount", 0.95)
    return spark.createDataFrame([(p95,)], "amount_p95 double")


def approx_amount_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    p95 = approx_quantile(typed_payments(spark, tables_dir), "amount", 0.95, accuracy=10000)
    return spark.createDataFrame([(p95,)], "amount_p95_approx double")


def category_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean and sample std of amounts per category; std 1 for a one-row category."""
    df = typed_payments(spark, tables_dir).where(F.col("merchant_category").isNotNull())
    agg = df.groupBy("merchant_category").agg(F.count(F.lit(1)).alias("rows"), F.avg("amount").alias("amount_mean"),
                                              F.stddev_samp("amount").alias("amount_std"))
    return agg.select("merchant_category", "rows", "amount_mean",
                      F.when(F.col("rows") == 1, F.lit(1.0)).otherwise(F.col("amount_std")).alias("amount_std"))


def customer_location_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct places per customer; the set is built from distinct pairs only."""
    df = pre.impute_categoricals(typed_payments(spark, tables_dir), ["location"])
    pairs = feat.fit_location_profile(df)
    return pairs.groupBy("customer_id").agg(F.array_sort(F.collect_list("location")).alias("locations"))


def _recent_with_history(spark: SparkSession, tables_dir: str):
    return split_history_recent(typed_payments(spark, tables_dir))


def standard_scale_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, recent = _recent_with_history(spark, tables_dir)
    scaler = pre.fit_scaler(pre.impute_amount(history), "amount")
    out = pre.apply_scaler(pre.impute_amount(recent), "amount", scaler, "amount_normalized")
    return out.select(*KEYS, "amount_normalized")


def label_encode_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, recent = _recent_with_history(spark, tables_dir)
    history = pre.impute_categoricals(history, pre.ENCODED_COLUMNS)
    recent = pre.impute_categoricals(recent, pre.ENCODED_COLUMNS)
    codes = pre.fit_label_code_tables(history, pre.ENCODED_COLUMNS)
    for col in pre.ENCODED_COLUMNS:
        recent = pre.apply_label_codes(recent, col, codes[col], f"{col}_encoded")
    return recent.select(*KEYS, *[f"{c}_encoded" for c in pre.ENCODED_COLUMNS])


def high_amount_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, recent = _recent_with_history(spark, tables_dir)
    p95 = exact_quantile(history, "amount", 0.95)
    return feat.add_amount_patterns(recent, p95).select(*KEYS, "amount_above_p95")


def high_amount_night(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, recent = _recent_with_history(spark, tables_dir)
    p95 = exact_quantile(history, "amount", 0.95)
    out = feat.add_risk_indicators(feat.add_amount_patterns(recent, p95).withColumn(
        "is_new_location", F.lit(0)).withColumn("rapid_succession", F.lit(0)))
    return out.select(*KEYS, "high_amount_night")


def new_location_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, recent = _recent_with_history(spark, tables_dir)
    history = pre.impute_categoricals(history, ["location"])
    recent = pre.impute_categoricals(recent, ["location"])
    out = feat.add_new_location(recent, feat.fit_location_profile(history))
    return out.select(*KEYS, "is_new_location")


def category_amount_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, recent = _recent_with_history(spark, tables_dir)
    out = feat.add_category_ratio(recent, feat.fit_category_means(history))
    return out.select(*KEYS, "amount_ratio_to_category_mean")


def recent_risk_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent rows with the rule-based flags, score, deviation and category ratio.

    Both parts are median-filled on their own and places and categories default to
    'unknown'; percentile, category means and place profiles come from history.
    """
    history, recent = _recent_with_history(spark, tables_dir)
    history, recent = pipe.clean_batch(history), pipe.clean_batch(recent)
    p95 = exact_quantile(history, "amount", 0.95)
    df = pre.add_customer_batch_features(recent)
    df = df.withColumn("is_night_transaction", is_night("event_time"))
    df = feat.add_new_location(df, feat.fit_location_profile(history))
    df = feat.add_amount_patterns(df, p95)
    df = feat.add_category_ratio(df, feat.fit_category_means(history))
    df = feat.add_risk_indicators(df)
    return df.withColumn("contributing_factors", contributing_factors())


def heuristic_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_risk_rows(spark, tables_dir).select(*KEYS, "customer_id", "risk_score_heuristic")


def contributing_factors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_risk_rows(spark, tables_dir).select(*KEYS, "contributing_factors")


def riskiest_recent_transactions(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` recent rows by rule-based score, with level and reasons."""
    rows = recent_risk_rows(spark, tables_dir).withColumn("__s", F.round("risk_score_heuristic", 6))
    order = [F.desc("__s"), F.asc_nulls_last("transaction_id"), F.asc_nulls_last("received_at")]
    best = rows.orderBy(*order).limit(top)
    # the window runs over the ``top`` rows kept by the distributed top-k only
    ranked = best.withColumn("__r", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("__r").cast("int").alias("rank"), "transaction_id", "customer_id",
                         "received_at", "risk_score_heuristic",
                         risk_level("risk_score_heuristic").alias("risk_level"), "contributing_factors")


def _fitted_recent(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, pipe.FeatureState]:
    history, recent = _recent_with_history(spark, tables_dir)
    state = pipe.fit_feature_state(history)
    return pipe.transform_features(recent, state), state


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty behavioural features of each recent row, fitted on history."""
    df, _ = _fitted_recent(spark, tables_dir)
    return df.select(*KEYS, "customer_id", *pipe.behaviour_features())


def preprocess_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve base features of each recent row, scaler and codes fitted on history."""
    history, recent = map(pipe.clean_batch, _recent_with_history(spark, tables_dir))
    codes = pre.fit_label_code_tables(history, pre.ENCODED_COLUMNS)
    df = pipe.add_base_features(recent, pre.fit_scaler(history, "amount"), codes)
    return df.select(*KEYS, "customer_id", *pipe.BASE_FEATURES)


def transaction_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered 32-value vector of each recent row, NULL / NaN / infinity as 0."""
    df, state = _fitted_recent(spark, tables_dir)
    return df.select(*KEYS, "customer_id", pipe.feature_array(state.feature_columns))


def latest_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction: its latest delivery by received_at (corrections win over copies)."""
    typed = typed_payments(spark, tables_dir)
    cols = [c for c in typed.columns if c != "transaction_id"]
    latest = typed.groupBy("transaction_id").agg(
        F.max_by(F.struct(*cols), F.col("received_at")).alias("row"), F.count(F.lit(1)).alias("deliveries"))
    return latest.select("transaction_id", "row.*", "deliveries")


def customer_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, over the latest delivery of each payment: payments, labelled fraud rate, amount statistics, places and night share."""
    df = latest_payments(spark, tables_dir).where(F.col("customer_id").isNotNull())
    return df.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count("is_fraud").alias("labelled"),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"),
        F.avg("amount").alias("mean_amount"),
        F.max("amount").alias("max_amount"),
        F.count_distinct("location").alias("places"),
        F.avg(is_night("event_time").cast("double")).alias("night_share"))


def card_testing_bursts(spark: SparkSession, tables_dir: str, most_amount: float = 100.0, pause_seconds: int = 60,
                        least_charges: int = 3) -> DataFrame:
    """Runs of small online purchases on one account with short pauses, and the fraud known among them."""
    small = (F.col("transaction_type") == "purchase") & (F.col("channel") == "online") & F.col("amount").between(0, most_amount)
    charges = latest_payments(spark, tables_dir).where(small & F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    charges = charges.select("customer_id", "event_time", "amount", "is_fraud")
    pause = F.make_dt_interval(secs=F.lit(pause_seconds))
    bursts = add_session(charges, "customer_id", "event_time", pause).groupBy("customer_id", "session").agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"), F.count(F.lit(1)).alias("charges"),
        F.sum("amount").alias("total_amount"), F.count_if(F.col("is_fraud") == 1).alias("fraud"),
        F.count_if(F.col("is_fraud") == 0).alias("legitimate"))
    return bursts.where(F.col("charges") >= least_charges).drop("session")
