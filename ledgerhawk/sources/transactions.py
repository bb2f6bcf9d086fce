"""Typed transaction tables from the raw payment feed (Parquet or headered CSV)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerhawk.functions import clean_double, parse_event_time
from ledgerhawk.sources.tables import CARD_SCHEMA

TRANSACTION_COLUMNS = {
    "transaction_id": "string",
    "customer_id": "string",
    "amount": "double",
    "timestamp": "string",
    "merchant_category": "string",
    "transaction_type": "string",
    "channel": "string",
    "location": "string",
    "received_at": "timestamp_ntz",
    "is_fraud": "int",
}


def typed_transactions(raw: DataFrame, keep_text: bool = False) -> DataFrame:
    """Raw feed rows to the typed table: ``event_time`` parsed per row, NaN amounts NULL.

    Text columns are copied exactly; rows whose time text does not parse stay, with
    a NULL ``event_time``. Columns that ``raw`` lacks are left out, others than the known ones too.
    """
    derived = {"amount": clean_double("amount"), "timestamp": parse_event_time("timestamp").alias("event_time")}
    cols = [derived[c].alias("amount") if c == "amount" else derived.get(c, F.col(c))
            for c in TRANSACTION_COLUMNS if c in raw.columns]
    if keep_text:
        cols.append(F.col("timestamp"))
    return raw.select(*cols)


def complete_transactions(typed: DataFrame) -> tuple[DataFrame, list[str]]:
    """Typed rows with every column of a typed table, and the names of those that were absent (now NULL)."""
    types = {"event_time" if c == "timestamp" else c: t for c, t in TRANSACTION_COLUMNS.items()} | {"event_time": "timestamp_ntz"}
    absent = [c for c in types if c not in typed.columns]
    return typed.withColumns({c: F.lit(None).cast(types[c]) for c in absent}), absent


def read_transactions_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headered CSV of transactions whose columns are optional.

    Everything is read as text, then each known column present is cast by name with
    ``try_cast``; unknown columns are kept as text. Quotes inside a value are doubled.
    ``multi_line`` lets values hold line ends, at the price of one task per file.
    """
    raw = spark.read.options(header=True, inferSchema=False, escape='"', multiLine=multi_line).csv(path)
    out = []
    for name in raw.columns:
        target = TRANSACTION_COLUMNS.get(name)
        if target is None or target == "string":
            out.append(F.col(name))
        else:
            out.append(F.col(name).try_cast(target).alias(name))
    return raw.select(*out)


def read_card_csv(spark: SparkSession, path: str, required: list[str]) -> DataFrame:
    """Read a headered CSV in card format with the declared types.

    A missing file, a header without the ``required`` columns (names matched exactly) and values of another
    type are errors. Columns outside the card format are left out.
    """
    header = table_columns(spark, path, "csv")
    lacking = [c for c in required if c not in header]
    if lacking:
        raise ValueError(f"{path} is no card table: it lacks the columns {lacking}")
    schema = StructType([CARD_SCHEMA[c] if c in CARD_SCHEMA.names else StructField(c, StringType()) for c in header])
    rows = spark.read.schema(schema).options(header=True, mode="FAILFAST", enforceSchema=False).csv(path)
    return rows.select(*[c for c in CARD_SCHEMA.names if c in header])


def table_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """Column names only: a Parquet footer or the CSV header line; a missing path gives []."""
    try:
        if fmt == "csv":
            return spark.read.option("header", True).option("inferSchema", False).csv(path).columns
        return spark.read.format(fmt).load(path).columns
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
