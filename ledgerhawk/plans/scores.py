"""Jobs over the score log: rescaled scores, risk levels, model metrics and curves.

Each version's scores are one row per transaction (retried writes are copies).
Anomaly scores are rescaled within the version's whole batch before labels are
joined, so unlabelled transactions still shape the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.operators import evaluation as ev
from ledgerhawk.operators import reports as rep
from ledgerhawk.operators import scoring as sc
from ledgerhawk.plans.common import PRODUCTION_MODEL, labelled, typed_payments
from ledgerhawk.session import new_run_dir
from ledgerhawk.sources.sinks import materialize, write_json_lines
from ledgerhawk.sources.tables import read_card_records, read_score_log

V = ["model_version"]


def versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.scored_versions(read_score_log(spark, tables_dir))


def production(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = read_score_log(spark, tables_dir).where(F.col("model_version") == PRODUCTION_MODEL)
    return sc.scored_versions(scores)


def labelled_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored versions joined to the payment labels; unlabelled and unknown transactions dropped."""
    labels = sc.transaction_labels(typed_payments(spark, tables_dir))
    return (versions(spark, tables_dir).join(labels, "transaction_id")
            .withColumn("prediction", (F.col("fraud_probability") > 0.5).cast("int")))


def anomaly_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions(spark, tables_dir).select("model_version", "transaction_id", "anomaly_score")


def hybrid_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions(spark, tables_dir).select("model_version", "transaction_id", "fraud_probability",
                                              "anomaly_score", "hybrid_score")


def risk_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions(spark, tables_dir).select("model_version", "transaction_id", "hybrid_score", "risk_level")


def score_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.score_statistics(versions(spark, tables_dir), V)


def top_risk_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    best = sc.top_risk_sample(production(spark, tables_dir), sample_size=20, top=10, seed=42)
    return best.select("rank", "transaction_id", "hybrid_score", "risk_level")


def export_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production scores rounded to 4 places (level from the unrounded score), as JSON lines."""
    df = production(spark, tables_dir).select(
        "transaction_id", F.round("fraud_probability", 4).alias("fraud_probability"),
        F.round("anomaly_score", 4).alias("anomaly_score"), F.round("hybrid_score", 4).alias("hybrid_score"),
        "risk_level")
    return write_json_lines(df, new_run_dir(spark, "export_scores"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_matrix(labelled_versions(spark, tables_dir), V)


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.binary_metrics(labelled_versions(spark, tables_dir), V)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.classification_report(labelled_versions(spark, tables_dir), V)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_curve(labelled_versions(spark, tables_dir), V, score="fraud_probability")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_auc(labelled_versions(spark, tables_dir), V, score="fraud_probability").where(
        F.col("roc_auc").isNotNull())


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.pr_curve(labelled_versions(spark, tables_dir), V, score="fraud_probability")


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.average_precision(labelled_versions(spark, tables_dir), V, score="fraud_probability").where(
        F.col("average_precision").isNotNull())


def best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.best_f1_threshold(labelled_versions(spark, tables_dir), V, score="hybrid_score")


def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per version: counts, hard-prediction metrics, ROC AUC and average precision."""
    df = materialize(labelled_versions(spark, tables_dir), "labelled_scores")
    counts = df.groupBy(*V).agg(F.count_if(F.col("is_fraud") == 1).alias("fraud"))
    out = (ev.binary_metrics(df, V).join(counts, V)
           .join(ev.ranking_metrics(df, V, score="fraud_probability"), V))
    return out.select("model_version", "rows", "fraud", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc")


def compare_models(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Three rows per group: random forest, isolation forest and hybrid, on labelled rows."""
    scores = F.array(*[F.struct(F.lit(model).alias("model"), F.col(score).alias("score")) for model, score in (
        ("random_forest", "fraud_probability"), ("isolation_forest", "anomaly_score"), ("hybrid", "hybrid_score"))])
    ranked = ev.ranking_metrics(df.select(*group_cols, "is_fraud", F.inline(scores)), [*group_cols, "model"])
    forest = ranked.join(ev.binary_metrics(df, group_cols), group_cols)
    only_forest = F.col("model") == "random_forest"
    f1 = F.when(only_forest, F.col("f1")).when(F.col("model") == "hybrid", F.col("best_f1"))
    return forest.select(*group_cols, "model", "roc_auc", "pr_auc", f1.alias("f1"),
                         *[F.when(only_forest, F.col(c)).alias(c) for c in ("precision", "recall")])


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_models(materialize(labelled_versions(spark, tables_dir), "labelled_scores"), V)


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = sc.transaction_labels(typed_payments(spark, tables_dir))
    return rep.score_histogram(production(spark, tables_dir).join(labels, "transaction_id"))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    pay = rep.class_balance(typed_payments(spark, tables_dir), "is_fraud", "payments")
    card = rep.class_balance(read_card_records(spark, tables_dir), "Class", "card_records")
    return pay.unionByName(card)


def hourly_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.hourly_class_counts(labelled(typed_payments(spark, tables_dir)))


def weekday_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.weekday_fraud_rate(labelled(typed_payments(spark, tables_dir)))


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.class_histogram(typed_payments(spark, tables_dir), "amount")


def shadow_model_comparison(spark: SparkSession, tables_dir: str, production_version: str = PRODUCTION_MODEL,
                            shadow_version: str = "rf-2024.11") -> DataFrame:
    """Transactions scored by both versions per pair of risk levels, with the known fraud among them."""
    scored = versions(spark, tables_dir).select("transaction_id", "model_version", "risk_level")
    levels = [scored.where(F.col("model_version") == v).select("transaction_id", F.col("risk_level").alias(f"{name}_level"))
              for name, v in (("production", production_version), ("shadow", shadow_version))]
    labels = sc.transaction_labels(typed_payments(spark, tables_dir))
    pairs = levels[0].join(levels[1], "transaction_id").join(labels, "transaction_id", "left")
    keys = ["production_level", "shadow_level"]
    found = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("is_fraud") == 1).alias("fraud"),
                                     F.count_if(F.col("is_fraud") == 0).alias("legitimate"))
    names = ("low", "medium", "high", "critical")
    grid = spark.createDataFrame([(p, s) for p in names for s in names], "production_level string, shadow_level string")
    return grid.join(found, keys, "left").fillna(0, ["transactions", "fraud", "legitimate"])
