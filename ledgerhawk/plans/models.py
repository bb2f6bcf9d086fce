"""Model jobs on the payment feed: splits, forests, importances, training, scoring, round trip.

Labelled payments are split in time: ordered by parsed event time (NULL last),
transaction_id and received_at, the first 80% train. All feature state is fitted
on the training rows only; batch features of the test rows come from the test
batch itself. A trained model is saved under the shared folder, keyed by the
input table, and later scoring jobs load it instead of refitting.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.functions import parse_event_time
from ledgerhawk.operators import evaluation as ev
from ledgerhawk.operators import transaction_features as pipe
from ledgerhawk.operators import sampling
from ledgerhawk.operators.alerts import generate_alerts
from ledgerhawk.operators.model import (TransactionModel, add_forest_probability, feature_importance,
                                        model_exists, stable_layout, train_balanced_forest,
                                        training_features, transaction_key)
from ledgerhawk.operators.drift import feature_shift
from ledgerhawk.operators.ordering import rank_rows
from ledgerhawk.operators.scoring import ScoreSettings, score_statistics
from ledgerhawk.operators.smote import smote
from ledgerhawk.plans.alerts import current_alerts
from ledgerhawk.plans.common import KEY_COLUMNS, RECENT_FROM, labelled, typed_payments
from ledgerhawk.session import new_run_dir, path_fingerprint, stable_dir
from ledgerhawk.sources.sinks import intermediates_removed, materialize, write_parquet
from ledgerhawk.plans.features import latest_payments
from ledgerhawk.sources.tables import read_payments, table_path
from ledgerhawk.sources.transactions import read_transactions_csv, typed_transactions


def leaves_no_intermediates(job):
    """For jobs that return rows from the driver or a written table: all other stored tables go at the end."""
    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with intermediates_removed(spark):
            return job(spark, *args, **kwargs)
    return run


def time_order():
    return [F.col("event_time").asc_nulls_last(), F.col("transaction_id").asc_nulls_last(),
            F.col("received_at").asc_nulls_last()]


def split_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled payments with split 'train' / 'test' in time order, stored once per run."""
    return materialize(sampling.temporal_split(labelled(typed_payments(spark, tables_dir)), time_order()),
                       "temporal_split")


def temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled(typed_payments(spark, tables_dir)).select(*KEY_COLUMNS, "event_time", "is_fraud")
    return sampling.temporal_split(rows, time_order()).select(*KEY_COLUMNS, "is_fraud", "split")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = labelled(typed_payments(spark, tables_dir)).select(*KEY_COLUMNS, "is_fraud")
    out = sampling.stratified_split(df, "is_fraud", KEY_COLUMNS, test_size=0.2, seed=42)
    return out.select(*KEY_COLUMNS, "is_fraud", "split")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = labelled(typed_payments(spark, tables_dir)).select(*KEY_COLUMNS, "is_fraud")
    out = sampling.stratified_folds(df, "is_fraud", KEY_COLUMNS, k=5, seed=42)
    return out.select(*KEY_COLUMNS, "is_fraud", "fold")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = split_labelled(spark, tables_dir).where(F.col("split") == "train")
    return sampling.balanced_class_weights(train, "is_fraud")


def model_dir(spark: SparkSession, tables_dir: str, split_kind: str = "temporal") -> str:
    kind = "transaction" if split_kind == "temporal" else f"transaction-{split_kind}"
    return stable_dir(spark, "models", kind, path_fingerprint(spark, table_path(tables_dir, "payments")))


def random_split_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled payments with a seeded stratified 80 / 20 split, stored once per run."""
    df = labelled(typed_payments(spark, tables_dir))
    return materialize(sampling.stratified_split(df, "is_fraud", KEY_COLUMNS, test_size=0.2, seed=42), "random_split")


def fit_transaction_model(spark: SparkSession, tables_dir: str,
                          split_kind: str = "temporal") -> tuple[TransactionModel, DataFrame]:
    """Train on the training rows of a temporal or random stratified split; returns model and split."""
    split = split_labelled(spark, tables_dir) if split_kind == "temporal" else random_split_labelled(spark, tables_dir)
    model = TransactionModel.fit(split.where(F.col("split") == "train").drop("split"))
    return model, split


def saved_transaction_model(spark: SparkSession, tables_dir: str) -> TransactionModel:
    """The model saved for this payments table, trained and saved first if there is none."""
    path = model_dir(spark, tables_dir)
    if not model_exists(spark, path):
        model, _ = fit_transaction_model(spark, tables_dir)
        model.save(path)
    return TransactionModel.load(spark, path)


def _test_scores(spark: SparkSession, tables_dir: str, model: TransactionModel, split: DataFrame) -> DataFrame:
    test = split.where(F.col("split") == "test").drop("split")
    feats = model.features(test)
    scored = add_forest_probability(feats, model.forest)
    scored = scored.withColumn("anomaly_raw", model.isolation.decision_column(F.col("features")))
    return scored.withColumn("prediction", (F.col("fraud_probability") > 0.5).cast("int"))


def train_transaction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the temporal training rows, save model and feature state, write held-out forest metrics."""
    return train_and_report(spark, tables_dir, "temporal")


def train_transaction_model_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same training on a seeded, class-stratified 80 / 20 random split."""
    return train_and_report(spark, tables_dir, "random_stratified")


@leaves_no_intermediates
def train_and_report(spark: SparkSession, tables_dir: str, split_kind: str) -> DataFrame:
    model, split = fit_transaction_model(spark, tables_dir, split_kind)
    model.save(model_dir(spark, tables_dir, split_kind))
    scored = materialize(_test_scores(spark, tables_dir, model, split).select(
        "is_fraud", "fraud_probability", "prediction"), "test_scores")
    metrics = ev.binary_metrics(scored, []).crossJoin(ev.ranking_metrics(scored, [], score="fraud_probability"))
    counts = split.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                       F.count_if(F.col("split") == "test").alias("test_rows"),
                       F.count_if((F.col("split") == "test") & (F.col("is_fraud") == 1)).alias("test_fraud"))
    out = counts.crossJoin(metrics).select(
        F.lit(split_kind).alias("split_kind"), "train_rows", "test_rows", "test_fraud", "accuracy", "precision",
        "recall", "f1", "roc_auc", "pr_auc")
    return write_parquet(out, new_run_dir(spark, "model_metrics"))


def random_forest_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, split = fit_transaction_model(spark, tables_dir)
    scored = _test_scores(spark, tables_dir, model, split)
    return scored.select(*KEY_COLUMNS, "is_fraud", "fraud_probability", "prediction")


def isolation_forest_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, split = fit_transaction_model(spark, tables_dir)
    scored = _test_scores(spark, tables_dir, model, split)
    return scored.select(*KEY_COLUMNS, "anomaly_raw")


def feature_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = fit_transaction_model(spark, tables_dir)
    return feature_importance(model.forest, model.state.feature_columns)


@leaves_no_intermediates
def cross_validate_f1(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """F1 of the forest on each of k stratified folds, trained on the other folds."""
    rows = labelled(typed_payments(spark, tables_dir))
    state = pipe.fit_feature_state(rows)
    feats = pipe.transform_features(rows, state).select(
        *KEY_COLUMNS, "is_fraud", pipe.feature_array(state.feature_columns))
    folds = materialize(sampling.stratified_folds(feats, "is_fraud", KEY_COLUMNS, k=k, seed=42), "folds")
    results = []
    for fold in range(k):
        train = stable_layout(folds.where(F.col("fold") != fold), transaction_key())
        forest = train_balanced_forest(train)
        test = add_forest_probability(folds.where(F.col("fold") == fold), forest).withColumn(
            "prediction", (F.col("fraud_probability") > 0.5).cast("int"))
        m = ev.binary_metrics(test, []).first()
        c = test.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_fraud") == 1).alias("p")).first()
        results.append((fold, int(c["n"]), int(c["p"]), float(m["f1"]) if m else 0.0))
    return spark.createDataFrame(results, "fold int, test_rows bigint, test_fraud bigint, f1 double")


def recent_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_transactions(recent_rows(read_payments(spark, tables_dir)))


def recent_rows(payments: DataFrame) -> DataFrame:
    """Raw payments whose time parses and is not before the start of the recent part."""
    return payments.where(parse_event_time("timestamp") >= F.lit(RECENT_FROM).cast("timestamp_ntz"))


@leaves_no_intermediates
def score_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score recent payments with the saved model; raise alerts and write risk counts beside."""
    model = saved_transaction_model(spark, tables_dir)
    run = new_run_dir(spark, "score_transactions")
    scored = write_parquet(model.score(recent_payments(spark, tables_dir)).select(
        *KEY_COLUMNS, "fraud_probability", "anomaly_score", "hybrid_score", "risk_level", "contributing_factors"),
        f"{run}/scores")
    alerts = generate_alerts(scored, created_at="received_at",
                             order_cols=["received_at", "transaction_id"])
    write_parquet(alerts, f"{run}/alerts", mode="append")
    write_parquet(score_statistics(scored), f"{run}/risk_counts")
    return scored


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score recent payments with the model in memory and with its saved copy, side by side."""
    model, _ = fit_transaction_model(spark, tables_dir)
    path = f"{new_run_dir(spark, 'model_roundtrip')}/model"
    model.save(path)
    reloaded = TransactionModel.load(spark, path)
    # repeated deliveries can differ in their features, so each row is paired by its own number
    numbered = recent_payments(spark, tables_dir).withColumn("row_number", F.monotonically_increasing_id())
    recent = materialize(numbered, "recent")
    feats = materialize(model.features(recent).select("row_number", *KEY_COLUMNS, "features"), "roundtrip_features")

    def probe(m: TransactionModel, tag: str) -> DataFrame:
        out = add_forest_probability(feats, m.forest).withColumn(
            "anomaly_raw", m.isolation.decision_column(F.col("features")))
        return out.select("row_number", *KEY_COLUMNS, F.col("fraud_probability").alias(f"fraud_probability_{tag}"),
                          F.col("anomaly_raw").alias(f"anomaly_raw_{tag}"))

    after = probe(reloaded, "after").drop(*KEY_COLUMNS)
    return probe(model, "before").join(after, "row_number").select(
        *KEY_COLUMNS, "fraud_probability_before", "fraud_probability_after", "anomaly_raw_before",
        "anomaly_raw_after")


def score_file(spark: SparkSession, model: TransactionModel, path: str, settings: ScoreSettings = ScoreSettings(),
               multi_line: bool = False) -> DataFrame:
    """Score every line of a CSV file of transactions, with the file as the batch.

    Any column may be absent; what depends on it is 0 in the features and never among the reasons.
    """
    typed = typed_transactions(read_transactions_csv(spark, path, multi_line))
    key = ["transaction_id"] if "transaction_id" in typed.columns else []
    return model.score(typed, settings=settings).select(
        *key, "fraud_probability", "anomaly_score", "hybrid_score", "risk_level", "contributing_factors")


def _predicted(feats: DataFrame, forest) -> DataFrame:
    scored = add_forest_probability(feats, forest).select("is_fraud", "fraud_probability")
    return materialize(scored.withColumn("prediction", (F.col("fraud_probability") > 0.5).cast("int")), "test_scores")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far recent payments have shifted from the training rows, for each feature of the model."""
    train = split_labelled(spark, tables_dir).where(F.col("split") == "train").drop("split")
    state = pipe.fit_feature_state(train)
    parts = [pipe.transform_features(rows, state).select(pipe.feature_array(state.feature_columns))
             for rows in (train, recent_payments(spark, tables_dir))]
    return feature_shift(*parts, state.feature_columns)


@leaves_no_intermediates
def oversampling_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment forest trained with and without synthetic fraud rows, tested on the same later payments."""
    split = split_labelled(spark, tables_dir)
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    state = pipe.fit_feature_state(train)
    plain = training_features(train, state)
    later = materialize(pipe.transform_features(test, state).select("is_fraud", pipe.feature_array(state.feature_columns)), "test_features")
    counts = sampling.class_counts(plain, "is_fraud")
    new = smote(plain.where(F.col("is_fraud") == 1), counts.get(0, 0) - counts.get(1, 0))
    more = plain.select("is_fraud", "features").unionByName(new.select(F.lit(1).alias("is_fraud"), "features"))
    more = materialize(stable_layout(more, F.to_json("features")), "oversampled")
    tested = sampling.class_counts(later, "is_fraud")
    rows = []
    for name, feats in (("none", plain), ("smote", more)):
        counts = sampling.class_counts(feats, "is_fraud")
        metrics = ev.held_out_metrics(_predicted(later, train_balanced_forest(feats)))
        rows.append((name, sum(counts.values()), counts.get(1, 0), sum(tested.values()), tested.get(1, 0), *metrics.values()))
    return spark.createDataFrame(rows, "sampling string, train_rows bigint, train_fraud bigint, test_rows bigint, test_fraud bigint, "
                                       "precision double, recall double, f1 double, roc_auc double, pr_auc double")


@leaves_no_intermediates
def walk_forward_backtest(spark: SparkSession, tables_dir: str, folds: int = 4) -> DataFrame:
    """Train on the first blocks of labelled payments in time order and test on the next, once per fold.

    Payments are ranked and stored once. Each fold fits its features on its own training rows only.
    """
    ranked = rank_rows(labelled(typed_payments(spark, tables_dir)), time_order(), out="position")
    ranked = materialize(ranked, "backtest_rows")
    n, place = ranked.count(), F.col("position")
    begin = [block * n // (folds + 1) for block in range(folds + 2)]
    rows = []
    for fold in range(1, folds + 1):
        train = ranked.where(place < begin[fold]).drop("position")
        test = ranked.where((place >= begin[fold]) & (place < begin[fold + 1])).drop("position")
        facts = test.agg(F.count(F.lit(1)), F.count_if(F.col("is_fraud") == 1), F.min("event_time"), F.max("event_time")).first()
        metrics = [None] * 5
        if len(sampling.class_counts(train, "is_fraud")) == 2:
            state = pipe.fit_feature_state(train)
            forest = train_balanced_forest(training_features(train, state))
            feats = pipe.transform_features(test, state).select("is_fraud", pipe.feature_array(state.feature_columns))
            metrics = ev.held_out_metrics(_predicted(feats, forest)).values()
        rows.append((fold, begin[fold], *facts, *metrics))
    return spark.createDataFrame(rows, "fold int, train_rows bigint, test_rows bigint, test_fraud bigint, test_from timestamp_ntz, "
                                       "test_to timestamp_ntz, precision double, recall double, f1 double, roc_auc double, pr_auc double")


def corrected_labels(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Payments whose label follows the analysts' verdict where there is one, with ``recorded``, the label before."""
    verdict = F.when(F.col("status") == "confirmed_fraud", 1).when(F.col("status") == "false_positive", 0)
    verdicts = alerts.select("transaction_id", verdict.alias("verdict")).where("verdict is not null")
    joined = payments.withColumnRenamed("is_fraud", "recorded").join(verdicts, "transaction_id", "left")
    return joined.withColumn("is_fraud", F.coalesce("verdict", "recorded")).where("is_fraud is not null")


@leaves_no_intermediates
def retrain_with_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain and save the transaction model on labels corrected by analysts, and test it on later payments."""
    latest = latest_payments(spark, tables_dir).drop("deliveries")
    rows = corrected_labels(latest, current_alerts(spark, tables_dir))
    split = materialize(sampling.temporal_split(rows, time_order()[:2]), "corrected_split")
    is_test = F.col("split") == "test"
    facts = split.agg(
        F.count(F.lit(1)).alias("labelled"), F.count("verdict").alias("from_analysts"),
        F.count_if(F.col("verdict") != F.col("recorded")).alias("corrected"),
        F.count_if(F.col("verdict").isNotNull() & F.col("recorded").isNull()).alias("added"),
        F.count_if(~is_test).alias("train_rows"), F.count_if(is_test).alias("test_rows"),
        F.count_if(is_test & (F.col("is_fraud") == 1)).alias("test_fraud")).first()
    model = TransactionModel.fit(split.where(~is_test).drop("verdict", "recorded", "split"))
    model.save(model_dir(spark, tables_dir, "corrected"))
    metrics = ev.held_out_metrics(_predicted(model.features(split.where(is_test)), model.forest))
    return spark.createDataFrame([(*facts, *metrics.values())], "labelled bigint, from_analysts bigint, corrected bigint, added bigint, "
                                 "train_rows bigint, test_rows bigint, test_fraud bigint, precision double, recall double, f1 double, "
                                 "roc_auc double, pr_auc double")
