"""Behavioural features: velocity windows, time and amount patterns, profile lookups.

Velocity uses trailing row frames per customer in time order. A plain
``Window.partitionBy("customer_id")`` would sort a very busy customer in one
task, so rows are first given their position inside the customer with the
range-partitioned rank, cut into fixed-size chunks, and each chunk is windowed
on its own; the last rows of the previous chunk ride along as read-only context
so frames that cross a chunk edge stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.functions import amount_is_round, flag, heuristic_risk, hour_cos, hour_of_day, hour_sin
from ledgerhawk.functions.columns import is_night
from ledgerhawk.operators.ordering import rank_rows
from ledgerhawk.sources.sinks import checkpointed

DEFAULT_WINDOWS = (3, 5, 10)
VELOCITY_CHUNK = 100_000


def velocity_columns(windows=DEFAULT_WINDOWS) -> list[str]:
    return [f"velocity_{w}_{s}" for w in windows for s in ("mean", "std", "max")]


def add_velocity(df: DataFrame, windows=DEFAULT_WINDOWS, amount: str = "amount", ts: str = "event_time",
                 chunk: int = VELOCITY_CHUNK, num_partitions: int | None = None) -> DataFrame:
    """velocity_{w}_mean / _std / _max over each customer's last ``w`` rows, current included.

    Rows are ordered by time (NULL last), transaction_id, received_at, amount (NULL
    last). Statistics skip NULL amounts; std is 0 for a frame with one amount and
    everything is NULL for a frame without amounts or a NULL customer.
    """
    return velocity_windows(order_by_customer(df, amount, ts, num_partitions), windows, amount, chunk)


def order_by_customer(df: DataFrame, amount: str = "amount", ts: str = "event_time",
                      num_partitions: int | None = None) -> DataFrame:
    """Store the rows and add ``__pos``, each row's place in its customer's history."""
    order = [F.col(ts).asc_nulls_last(), F.col("transaction_id").asc_nulls_last(),
             F.col("received_at").asc_nulls_last(), F.col(amount).asc_nulls_last()]
    return rank_rows(df, order, group_cols=["customer_id"], out="__pos", num_partitions=num_partitions)


def velocity_windows(ranked: DataFrame, windows=DEFAULT_WINDOWS, amount: str = "amount",
                     chunk: int = VELOCITY_CHUNK) -> DataFrame:
    """The velocity columns of rows from :func:`order_by_customer`, whose ``__pos`` is dropped."""
    windows = tuple(windows)
    halo = max(windows) - 1
    chunk = max(chunk, halo, 1)  # context rows must all come from the one previous chunk
    ranked = ranked.withColumn("__chunk", F.floor(F.col("__pos") / F.lit(chunk))).withColumn("__ctx", F.lit(False))
    context = (ranked.where(F.col("__pos") % F.lit(chunk) >= F.lit(chunk - halo))
               .select("customer_id", "__pos", F.col(amount),
                       (F.col("__chunk") + 1).alias("__chunk"), F.lit(True).alias("__ctx")))
    both = ranked.unionByName(context, allowMissingColumns=True)
    base = Window.partitionBy("customer_id", "__chunk").orderBy("__pos")
    valid = F.col("customer_id").isNotNull()
    for w in windows:
        frame = base.rowsBetween(-(w - 1), Window.currentRow)
        n = F.count(amount).over(frame)
        both = (both
                .withColumn(f"velocity_{w}_mean", F.when(valid, F.avg(amount).over(frame)))
                .withColumn(f"velocity_{w}_std", F.when(valid & (n == 1), F.lit(0.0))
                            .when(valid & (n > 1), F.stddev_samp(amount).over(frame)))
                .withColumn(f"velocity_{w}_max", F.when(valid, F.max(amount).over(frame))))
    return both.where(~F.col("__ctx")).drop("__pos", "__chunk", "__ctx")


def same_hour_counts(df: DataFrame, ts: str = "event_time") -> DataFrame:
    return (df.where(F.col("customer_id").isNotNull() & F.col(ts).isNotNull())
            .groupBy("customer_id", hour_of_day(ts).alias("__hour"))
            .agg(F.count(F.lit(1)).alias("transactions_same_hour")))


def add_same_hour_count(df: DataFrame, ts: str = "event_time", batch: DataFrame | None = None) -> DataFrame:
    """transactions_same_hour: rows of the customer in the same hour of day, across dates.

    NULL customer or time gives NULL; such rows are not pooled. ``batch`` may name a stored
    copy of the same rows to count in.
    """
    counts = checkpointed(same_hour_counts(df if batch is None else batch, ts))
    keyed = df.withColumn("__hour", hour_of_day(ts))
    return keyed.join(counts, ["customer_id", "__hour"], "left").drop("__hour")


def fit_location_profile(history: DataFrame, location: str = "location") -> DataFrame:
    """Distinct (customer_id, location) pairs of the fit rows; NULL customers are skipped."""
    return (history.where(F.col("customer_id").isNotNull())
            .select("customer_id", F.col(location).alias("location")).distinct())


def add_new_location(df: DataFrame, pairs: DataFrame, location: str = "location") -> DataFrame:
    """is_new_location: 1 if the customer has a fitted profile lacking this place.

    Unknown customers and NULL customers get 0. Two equi-joins, no collected sets:
    one on (customer, place) for membership, one on customer for "has a profile".
    """
    pairs = checkpointed(pairs)
    known = pairs.select(F.col("customer_id").alias("__pc"), F.col("location").alias("__pl"),
                         F.lit(1).alias("__seen"))
    customers = checkpointed(pairs.select(F.col("customer_id").alias("__hc")).distinct()).withColumn("__has", F.lit(1))
    joined = (df.join(known, (F.col("customer_id") == F.col("__pc")) & (F.col(location) == F.col("__pl")), "left")
              .join(customers, F.col("customer_id") == F.col("__hc"), "left"))
    return (joined.withColumn("is_new_location",
                              flag(F.col("__has").isNotNull() & F.col("__seen").isNull()))
            .drop("__pc", "__pl", "__seen", "__hc", "__has"))


def fit_category_means(history: DataFrame, amount: str = "amount",
                       category: str = "merchant_category") -> DataFrame:
    """Mean amount per non-NULL category of the fit rows: (merchant_category, category_mean)."""
    return (history.where(F.col(category).isNotNull()).groupBy(F.col(category).alias("merchant_category"))
            .agg(F.avg(amount).alias("category_mean")))


def add_category_ratio(df: DataFrame, means: DataFrame, amount: str = "amount",
                       category: str = "merchant_category") -> DataFrame:
    """amount_ratio_to_category_mean: 0 for amounts <= 0 or NULL, 1 for a category without
    a fitted mean, NULL when that mean is 0, else amount / mean."""
    lookup = means.select(F.col("merchant_category").alias("__cat"), F.col("category_mean").alias("__cm"))
    joined = df.join(lookup, F.col(category) == F.col("__cat"), "left")
    a = F.col(amount)
    ratio = (F.when(a.isNull() | (a <= 0), F.lit(0.0))
             .when(F.col("__cm").isNull(), F.lit(1.0))
             .otherwise(F.try_divide(a, F.col("__cm"))))
    return joined.withColumn("amount_ratio_to_category_mean", ratio).drop("__cat", "__cm")


def add_amount_patterns(df: DataFrame, p95: float | None, amount: str = "amount") -> DataFrame:
    """amount_is_round and amount_above_p95 (strictly above the fitted percentile)."""
    above = F.col(amount) > F.lit(p95) if p95 is not None else F.lit(False)
    return (df.withColumn("amount_is_round", amount_is_round(amount))
            .withColumn("amount_above_p95", flag(F.col(amount).isNotNull() & above)))


def add_time_patterns(df: DataFrame, ts: str = "event_time") -> DataFrame:
    return df.withColumn("hour_sin", hour_sin(ts)).withColumn("hour_cos", hour_cos(ts))


def add_risk_indicators(df: DataFrame, ts: str = "event_time") -> DataFrame:
    """high_amount_night and risk_score_heuristic; needs the night, high, round, new and rapid flags."""
    if "is_night_transaction" not in df.columns:
        df = df.withColumn("is_night_transaction", is_night(ts))
    out = df.withColumn("high_amount_night",
                        F.col("is_night_transaction").bitwiseAND(F.col("amount_above_p95")))
    return out.withColumn("risk_score_heuristic", heuristic_risk())
