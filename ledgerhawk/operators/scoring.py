"""Score post-processing: anomaly rescaling, hybrid blend, risk levels and summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.functions import risk_level, uniform_hash

RANGE_EPS = 1e-10
DEFAULT_RF_WEIGHT = 0.7
DEFAULT_ISO_WEIGHT = 0.3


@dataclass(frozen=True)
class ScoreSettings:
    """How a caller blends both models' scores and where the risk levels begin."""

    forest_weight: float = DEFAULT_RF_WEIGHT
    isolation_weight: float = DEFAULT_ISO_WEIGHT
    cuts: dict | None = None


def distinct_scores(score_log: DataFrame) -> DataFrame:
    """One row per (model_version, transaction_id); retried writes are exact copies."""
    return score_log.dropDuplicates(["model_version", "transaction_id"])


def transaction_labels(typed: DataFrame) -> DataFrame:
    """(transaction_id, is_fraud) for labelled transactions; the label is the same on all rows."""
    return (typed.where(F.col("is_fraud").isNotNull()).groupBy("transaction_id")
            .agg(F.max("is_fraud").cast("int").alias("is_fraud")))


def add_anomaly_score(df: DataFrame, raw: str = "anomaly_raw", group_cols: list[str] | None = None,
                      out: str = "anomaly_score") -> DataFrame:
    """1 - (raw - min) / (max - min + 1e-10) with min and max of the batch (per group).

    The most anomalous (lowest raw) row gets exactly 1; a lone row gets 1. Groups are few and large, like
    model versions: their bounds go to every task, so that no task gathers the rows of a group.
    """
    group_cols = list(group_cols or [])
    if group_cols:
        bounds = df.groupBy(*group_cols).agg(F.min(raw).alias("__lo"), F.max(raw).alias("__hi"))
        joined = df.join(F.broadcast(bounds), group_cols, "left")
    else:
        bounds = df.agg(F.min(raw).alias("__lo"), F.max(raw).alias("__hi"))
        joined = df.crossJoin(F.broadcast(bounds))
    score = F.lit(1.0) - (F.col(raw) - F.col("__lo")) / (F.col("__hi") - F.col("__lo") + F.lit(RANGE_EPS))
    return joined.withColumn(out, score).drop("__lo", "__hi")


def add_anomaly_score_fixed(df: DataFrame, lo: float, hi: float, raw: str = "anomaly_raw",
                            out: str = "anomaly_score") -> DataFrame:
    """The same rescaling with a fixed (training) range, clipped to [0, 1]."""
    score = F.lit(1.0) - (F.col(raw) - F.lit(lo)) / F.lit(hi - lo + RANGE_EPS)
    return df.withColumn(out, F.least(F.lit(1.0), F.greatest(F.lit(0.0), score)))


def add_hybrid_score(df: DataFrame, rf_weight: float = DEFAULT_RF_WEIGHT, iso_weight: float = DEFAULT_ISO_WEIGHT,
                     prob: str = "fraud_probability", anomaly: str = "anomaly_score",
                     out: str = "hybrid_score") -> DataFrame:
    """rf_weight * probability + iso_weight * anomaly; the weights are used as given."""
    return df.withColumn(out, F.lit(rf_weight) * F.col(prob) + F.lit(iso_weight) * F.col(anomaly))


def add_risk_level(df: DataFrame, score: str = "hybrid_score", cuts: dict | None = None,
                   out: str = "risk_level") -> DataFrame:
    return df.withColumn(out, risk_level(score, cuts))


def scored_versions(score_log: DataFrame) -> DataFrame:
    """Distinct scores per version with batch-rescaled anomaly, hybrid score and level."""
    df = add_anomaly_score(distinct_scores(score_log), group_cols=["model_version"])
    return add_risk_level(add_hybrid_score(df))


def score_statistics(scored: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Count, mean and max hybrid score and the count at each level (0 when none)."""
    group_cols = list(group_cols or [])
    levels = [F.count_if(F.col("risk_level") == lvl).alias(lvl) for lvl in ("low", "medium", "high", "critical")]
    return scored.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("total"),
                                           F.avg("hybrid_score").alias("mean_hybrid"),
                                           F.max("hybrid_score").alias("max_hybrid"), *levels)


def top_risk_sample(scored: DataFrame, sample_size: int = 20, top: int = 10, seed: int = 42) -> DataFrame:
    """Draw ``sample_size`` transactions by seeded hash and rank the ``top`` riskiest of them.

    Both steps are distributed top-k (``TakeOrderedAndProject``); the final window runs
    over at most ``sample_size`` rows.
    """
    drawn = (scored.withColumn("__u", uniform_hash(seed, "sample", "transaction_id"))
             .orderBy("__u", "transaction_id").limit(sample_size))
    order = [F.desc("hybrid_score"), F.asc("transaction_id")]
    best = drawn.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).drop("__u")
