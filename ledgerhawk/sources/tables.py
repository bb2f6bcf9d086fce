"""Declared schemas and readers for the payment-risk tables.

Every table is read with a declared schema, so a scan never infers types and
column pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("is_fraud", T.IntegerType()),
])

SCORE_LOG_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("fraud_probability", T.DoubleType()),
    T.StructField("anomaly_raw", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

CASE_ACTIONS_SCHEMA = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("acted_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("analyst", T.StringType()),
])

CUSTOMER_PROFILES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("home_city", T.StringType()),
    T.StructField("usual_categories", T.ArrayType(T.StringType())),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("segment", T.StringType()),
])

CARD_V_COLUMNS = [f"V{i}" for i in range(1, 29)]

CARD_SCHEMA = T.StructType(
    [T.StructField("Time", T.DoubleType())]
    + [T.StructField(v, T.DoubleType()) for v in CARD_V_COLUMNS]
    + [T.StructField("Amount", T.DoubleType()), T.StructField("Class", T.IntegerType())]
)

CATEGORY_PROFILES_SCHEMA = T.StructType([
    T.StructField("merchant_category", T.StringType()),
    T.StructField("amount_mean", T.DoubleType()),
    T.StructField("amount_std", T.DoubleType()),
    T.StructField("risk_tier", T.StringType()),
])

CITIES_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("is_foreign", T.BooleanType()),
])

SCHEMAS = {
    "payments": PAYMENTS_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "case_actions": CASE_ACTIONS_SCHEMA,
    "customer_profiles": CUSTOMER_PROFILES_SCHEMA,
    "card_records": CARD_SCHEMA,
    "category_profiles": CATEGORY_PROFILES_SCHEMA,
    "cities": CITIES_SCHEMA,
}

TABLE_NAMES = list(SCHEMAS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments")


def read_score_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_log")


def read_case_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_actions")


def read_card_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_records")
