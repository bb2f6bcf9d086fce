"""Card-table jobs (detection, ingest with fallback, features, oversampling, training,
benchmark) and the labelled transaction generator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.operators import card as cd
from ledgerhawk.operators import evaluation as ev
from ledgerhawk.operators import sampling
from ledgerhawk.operators.card_model import CardModel
from ledgerhawk.operators.generate import generate_card_table, generate_transactions as draw_transactions
from ledgerhawk.operators.isolation import fit_isolation_forest
from ledgerhawk.operators.model import add_forest_probability, model_exists, stable_layout, train_balanced_forest
from ledgerhawk.operators.scoring import add_anomaly_score, add_hybrid_score
from ledgerhawk.operators.smote import smote
from ledgerhawk.plans.scores import compare_models
from ledgerhawk.session import new_run_dir, path_fingerprint, stable_dir
from ledgerhawk.sources.sinks import materialize, write_csv, write_parquet
from ledgerhawk.sources.tables import CARD_V_COLUMNS, TABLE_NAMES, read_table, table_path
from ledgerhawk.sources.transactions import read_card_csv, table_columns

def detect_dataset_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset kind of each table from its column names (a schema-only read)."""
    rows = [(name, cd.dataset_type(table_columns(spark, table_path(tables_dir, name)))) for name in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, dataset_type string")


def read_card_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed card table; a missing path or missing columns are errors."""
    raw = spark.read.parquet(table_path(tables_dir, "card_records"))
    if not cd.is_card_table(raw.columns):
        raise ValueError(f"card_records lacks columns of a card table: {raw.columns}")
    keep = ["Time"] + cd.present_v_columns(raw) + ["Amount", "Class"]
    return raw.select(*[F.col(c).cast("int" if c == "Class" else "double").alias(c) for c in keep])


def load_card_table(spark: SparkSession, tables_dir: str, n_rows: int = 284807,
                    fraud_rate: float = 0.00172, seed: int = 42) -> tuple[DataFrame, str]:
    """The card table, or a generated one if the path is missing or lacks the required columns."""
    if cd.is_card_table(table_columns(spark, table_path(tables_dir, "card_records"))):
        return read_card_rows(spark, tables_dir), "file"
    return generate_card_table(spark, n_rows, fraud_rate, seed), "generated"


def ingest_card_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated card rows with the source used ('file' or 'generated'); written and read back."""
    df, source = load_card_table(spark, tables_dir)
    out = df.select(F.lit(source).alias("source"), *df.columns)
    return write_parquet(out, new_run_dir(spark, "ingest_card_table"))


def card_elapsed_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "card_records")
    return df.select("Time", "Class", cd.elapsed_hour("Time").alias("Time_hour"))


def preprocess_card_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """32 features per card row, scalers fitted on all rows."""
    df = read_card_rows(spark, tables_dir)
    scalers = cd.fit_card_scalers(df)
    return cd.card_features(df, scalers).select("Class", "features")


def smote_oversample(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """The M - m synthetic fraud rows over V1..V28 and Amount."""
    df = read_table(spark, tables_dir, "card_records")
    values = df.select("Class", F.array(*[F.col(c) for c in CARD_V_COLUMNS + ["Amount"]]).alias("features"))
    counts = sampling.class_counts(values, "Class")
    deficit = counts.get(0, 0) - counts.get(1, 0)
    new = smote(values.where(F.col("Class") == 1), deficit, k=k, seed=seed)
    return new.select(F.lit(1).alias("Class"), "features")


def _card_split(df: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Rows ordered by Time (ties by the remaining values); the first floor(0.8 n) train."""
    order = ["Time", "Amount", "Class"] + [c for c in df.columns if c.startswith("V")]
    return materialize(sampling.temporal_split(df, order, train_fraction), "card_split")


def _card_feature_sets(df: DataFrame):
    split = _card_split(df)
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    scalers = cd.fit_card_scalers(train)
    v_cols = cd.present_v_columns(df)
    return (cd.card_features(train, scalers, v_cols), cd.card_features(test, scalers, v_cols),
            cd.card_feature_names(v_cols), scalers)


def _row_key():
    """Card rows have no key: the feature vector (which includes the scaled time) stands in."""
    return F.to_json(F.col("features"))


def card_model_dir(spark: SparkSession, tables_dir: str) -> str:
    return stable_dir(spark, "models", "card", path_fingerprint(spark, table_path(tables_dir, "card_records")))


def fit_card_model(spark: SparkSession, tables_dir: str) -> tuple[CardModel, DataFrame]:
    """Fit on the time-ordered 80% (no oversampling) and save the model; returns it with the feature rows of the rest."""
    df = read_card_rows(spark, tables_dir)
    train, test, _, scalers = _card_feature_sets(df)
    train = materialize(stable_layout(train.select("Class", "features"), _row_key()), "card_train")
    forest = train_balanced_forest(train, label="Class")
    model = CardModel(scalers, cd.present_v_columns(df), forest, fit_isolation_forest(train, "features", _row_key()))
    model.save(spark, card_model_dir(spark, tables_dir))
    return model, test


def saved_card_model(spark: SparkSession, tables_dir: str) -> CardModel:
    """The model saved for this card table, trained and saved first if there is none."""
    path = card_model_dir(spark, tables_dir)
    if not model_exists(spark, path):
        fit_card_model(spark, tables_dir)
    return CardModel.load(spark, path)


def train_card_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the card model, and measure its forest on the later rows."""
    model, test = fit_card_model(spark, tables_dir)
    scored = materialize(add_forest_probability(test, model.forest).select(
        F.col("Class").alias("is_fraud"), "fraud_probability",
        (F.col("fraud_probability") > 0.5).cast("int").alias("prediction")), "card_test_scores")
    metrics = ev.binary_metrics(scored, []).crossJoin(ev.ranking_metrics(scored, [], score="fraud_probability"))
    counts = scored.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("is_fraud") == 1).alias("test_fraud"))
    return counts.crossJoin(metrics).select(
        "test_rows", "test_fraud", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc")


def score_card_file(spark: SparkSession, model: CardModel, path: str) -> DataFrame:
    """Score every line of a CSV file in card format, with the file as the batch; nothing is refitted."""
    return model.score(read_card_csv(spark, path, cd.CARD_REQUIRED)).select(
        "Time", "Amount", "Class", "fraud_probability", "anomaly_score", "hybrid_score", "risk_level")


def card_benchmark(spark: SparkSession, tables_dir: str, n_trees: int = 200,
                   fallback_rows: int = 284807) -> DataFrame:
    """Forest (trained with SMOTE rows), isolation forest and their blend on the time-ordered holdout.

    Without a valid card table, ``fallback_rows`` generated rows are used instead.
    """
    df, source = load_card_table(spark, tables_dir, n_rows=fallback_rows)
    run = new_run_dir(spark, "card_benchmark")
    spark.createDataFrame([(source,)], "source string").write.mode("overwrite").parquet(f"{run}/source")
    train, test, _, _ = _card_feature_sets(df)
    train = materialize(train.select("Class", "features"), "card_train")
    counts = sampling.class_counts(train, "Class")
    if counts.get(1, 0) < 2:
        raise ValueError("the training rows need at least two fraud rows for oversampling")
    synthetic = smote(train.where(F.col("Class") == 1), counts.get(0, 0) - counts.get(1, 0))
    augmented = train.unionByName(synthetic.select(F.lit(1).alias("Class"), "features"))
    augmented = materialize(stable_layout(augmented, _row_key()), "card_augmented")
    forest = train_balanced_forest(augmented, label="Class", n_trees=n_trees)
    iso = fit_isolation_forest(train, "features", _row_key())
    scored = add_forest_probability(test, forest).withColumn("anomaly_raw", iso.decision_column(F.col("features")))
    scored = add_hybrid_score(add_anomaly_score(scored)).select(
        F.col("Class").alias("is_fraud"), "fraud_probability", "anomaly_score", "hybrid_score",
        (F.col("fraud_probability") > 0.5).cast("int").alias("prediction"), F.lit("card").alias("g"))
    scored = materialize(scored, "card_benchmark_scores")
    result = compare_models(scored, ["g"]).drop("g")
    return write_csv(result, f"{run}/results")


def generate_transactions(spark: SparkSession, tables_dir: str, n_rows: int = 10000, fraud_rate: float = 0.02,
                          seed: int = 42) -> DataFrame:
    """A labelled synthetic payment table from the customer, category and city lists, written as CSV."""
    out = draw_transactions(read_table(spark, tables_dir, "customer_profiles"),
                            read_table(spark, tables_dir, "category_profiles"),
                            read_table(spark, tables_dir, "cities"), n_rows, fraud_rate, seed)
    return write_csv(out, new_run_dir(spark, "generate_transactions"))

