"""Shared inputs of the jobs: typed tables and the history / recent split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.sources.tables import read_payments
from ledgerhawk.sources.transactions import typed_transactions

# Profiles are fitted on payments before this date and applied to those on or after it.
RECENT_FROM = "2024-11-01"
PRODUCTION_MODEL = "rf-2024.06"
KEY_COLUMNS = ["transaction_id", "received_at"]


def typed_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_transactions(read_payments(spark, tables_dir))


def split_history_recent(typed: DataFrame, recent_from: str = RECENT_FROM) -> tuple[DataFrame, DataFrame]:
    """History: parsed time before ``recent_from``; recent: on or after; NULL times in neither."""
    cut = F.lit(recent_from).cast("timestamp_ntz")
    return typed.where(F.col("event_time") < cut), typed.where(F.col("event_time") >= cut)


def labelled(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("is_fraud").isNotNull())
