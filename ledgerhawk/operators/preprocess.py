"""Cleaning, scaling and encoding of transaction batches.

Batch statistics (median, z-score moments, per-customer counts) are computed
over the batch being transformed; fitted statistics (scaler moments, category
codes) come from a fit on other rows and are passed in.

Per-customer statistics are computed with ``groupBy`` (partial aggregation on
the map side, so one very busy customer does not land whole in one task) and
stored before they are joined back; AQE broadcasts the customer table when it is
small and splits the hot customer's partition in a sort-merge join when it is not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.functions import day_of_week, flag, hour_of_day, is_night, is_weekend
from ledgerhawk.operators.ordering import approx_quantile, exact_quantile, rank_rows
from ledgerhawk.sources.sinks import checkpointed

CATEGORICAL_COLUMNS = ["merchant_category", "transaction_type", "channel", "location"]
ENCODED_COLUMNS = ["merchant_category", "transaction_type", "channel"]
UNKNOWN = "unknown"


def impute_amount(df: DataFrame, amount: str = "amount", out: str = "amount",
                  median: float | None = None, approximate: bool = False,
                  accuracy: int = 10000) -> DataFrame:
    """Fill NULL amounts with the batch median (mean of the two middle values if even).

    ``approximate=True`` uses ``percentile_approx`` (rank error n / accuracy) for
    batches too large to rank; a given ``median`` is used as is.
    """
    if median is None:
        median = (approx_quantile(df, amount, 0.5, accuracy) if approximate
                  else exact_quantile(df, amount, 0.5))
    fill = F.lit(median).cast("double") if median is not None else F.lit(None).cast("double")
    return df.withColumn(out, F.coalesce(F.col(amount), fill))


def impute_categoricals(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NULL category, type, channel and location become 'unknown'; other values are kept."""
    cols = [c for c in (cols or CATEGORICAL_COLUMNS) if c in df.columns]
    return df.fillna(UNKNOWN, subset=cols)


def add_calendar(df: DataFrame, ts: str = "event_time") -> DataFrame:
    """hour_of_day, day_of_week (Monday 0), is_weekend and is_night_transaction."""
    return (df.withColumn("hour_of_day", hour_of_day(ts))
            .withColumn("day_of_week", day_of_week(ts))
            .withColumn("is_weekend", is_weekend(ts))
            .withColumn("is_night_transaction", is_night(ts)))


def customer_batch_stats(df: DataFrame, amount: str = "amount", location: str = "location") -> DataFrame:
    """One row per non-NULL customer: row count, amount count, mean, sample std, distinct places."""
    return (df.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("__rows"),
                 F.count(amount).alias("__n_amt"),
                 F.avg(amount).alias("__mean_amt"),
                 F.stddev_samp(amount).alias("__std_amt"),
                 F.count_distinct(location).alias("__n_loc")))


def add_customer_batch_features(df: DataFrame, amount: str = "amount", location: str = "location",
                                stats: DataFrame | None = None) -> DataFrame:
    """transaction_frequency, amount_deviation, location_count and rapid_succession.

    A NULL customer gets NULL counts and deviation (it is not pooled) and a 0 rapid flag.
    A customer with one amount has deviation 1, so 0; a zero deviation over several
    amounts gives NULL.
    """
    stats = stats if stats is not None else customer_batch_stats(df, amount, location)
    joined = df.join(checkpointed(stats), "customer_id", "left")
    dev = (F.when(F.col("__n_amt") == 1, F.lit(1.0))
           .when(F.col("__std_amt") != 0, F.col("__std_amt")))
    return (joined
            .withColumn("transaction_frequency", F.col("__rows"))
            .withColumn("amount_deviation", (F.col(amount) - F.col("__mean_amt")) / dev)
            .withColumn("location_count", F.col("__n_loc"))
            .withColumn("rapid_succession", flag(F.col("__rows") > 10))
            .drop("__rows", "__n_amt", "__mean_amt", "__std_amt", "__n_loc"))


def add_amount_zscore(df: DataFrame, amount: str = "amount", out: str = "amount_zscore",
                      batch: DataFrame | None = None) -> DataFrame:
    """(amount - batch mean) / batch sample std; 0 std is taken as 1; under 2 amounts gives NULL.

    ``batch`` may name a stored copy of the same rows to take the statistics from.
    """
    moments = (df if batch is None else batch).agg(F.avg(amount).alias("__zm"), F.stddev_samp(amount).alias("__zs"),
                     F.count(amount).alias("__zn"))
    dev = F.when(F.col("__zs") == 0, F.lit(1.0)).otherwise(F.col("__zs"))
    return (df.crossJoin(F.broadcast(moments))
            .withColumn(out, F.when(F.col("__zn") >= 2, (F.col(amount) - F.col("__zm")) / dev))
            .drop("__zm", "__zs", "__zn"))


@dataclass
class ScalerState:
    """Mean and population standard deviation (0 taken as 1) fitted on training rows."""

    mean: float
    std: float


def fit_scaler(df: DataFrame, col: str) -> ScalerState:
    row = df.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s")).first()
    mean = float(row["m"]) if row["m"] is not None else 0.0
    std = float(row["s"]) if row["s"] is not None and row["s"] != 0 else 1.0
    return ScalerState(mean, std)


def apply_scaler(df: DataFrame, col: str, state: ScalerState, out: str) -> DataFrame:
    return df.withColumn(out, (F.col(col) - F.lit(state.mean)) / F.lit(state.std))


def fit_label_codes(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` numbered 0..k-1 in code-point order: (value, code)."""
    values = df.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
    return rank_rows(values, ["value"], out="code").select("value", F.col("code").cast("int").alias("code"))


def fit_label_code_tables(df: DataFrame, cols: list[str]) -> dict[str, DataFrame]:
    """Codes for several columns from one ranking of their (column, value) pairs."""
    pairs = None
    for c in cols:
        part = df.select(F.lit(c).alias("column"), F.col(c).alias("value")).where(F.col("value").isNotNull())
        pairs = part if pairs is None else pairs.unionByName(part)
    ranked = rank_rows(pairs.distinct(), ["value"], group_cols=["column"], out="code")
    return {c: ranked.where(F.col("column") == c).select("value", F.col("code").cast("int").alias("code"))
            for c in cols}


def apply_label_codes(df: DataFrame, col: str, codes: DataFrame, out: str) -> DataFrame:
    """Look each value up in the fitted codes; a value never seen in the fit gets -1."""
    lookup = codes.select(F.col("value").alias(f"__v_{col}"), F.col("code").alias(f"__c_{col}"))
    joined = df.join(lookup, F.col(col) == F.col(f"__v_{col}"), "left")
    return (joined.withColumn(out, F.coalesce(F.col(f"__c_{col}"), F.lit(-1)).cast("int"))
            .drop(f"__v_{col}", f"__c_{col}"))
