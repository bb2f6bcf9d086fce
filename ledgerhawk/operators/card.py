"""Card-format tables: validation, dataset detection and the 32-value feature vector."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.functions import amount_log
from ledgerhawk.operators.preprocess import ScalerState, fit_scaler
from ledgerhawk.sources.tables import CARD_V_COLUMNS

# Columns a card-format table must have; names match exactly, case included.
CARD_REQUIRED = ["Time", "Amount", "Class"] + [f"V{i}" for i in range(1, 11)]
CARD_DERIVED = ["Amount_scaled", "Time_scaled", "Amount_log", "Time_hour"]


def is_card_table(columns: list[str]) -> bool:
    present = set(columns)
    return all(c in present for c in CARD_REQUIRED)


def dataset_type(columns: list[str]) -> str:
    """'ulb_credit_card', 'synthetic_original' (labelled transactions) or 'unknown', from names only."""
    present = set(columns)
    if is_card_table(columns):
        return "ulb_credit_card"
    if "is_fraud" in present and "customer_id" in present:
        return "synthetic_original"
    return "unknown"


def present_v_columns(df: DataFrame) -> list[str]:
    names = set(df.columns)
    return [v for v in CARD_V_COLUMNS if v in names]


def elapsed_hour(time_col: str = "Time") -> F.Column:
    """(Time / 3600) mod 24, fractional and in [0, 24) for negative times too."""
    return F.pmod(F.col(time_col) / F.lit(3600.0), F.lit(24.0))


@dataclass
class CardScalers:
    amount: ScalerState
    time: ScalerState


def fit_card_scalers(train: DataFrame) -> CardScalers:
    """Mean and population std (0 taken as 1) of Amount and Time on the fit rows."""
    return CardScalers(fit_scaler(train, "Amount"), fit_scaler(train, "Time"))


def card_feature_names(v_columns: list[str]) -> list[str]:
    return list(v_columns) + CARD_DERIVED


def card_features(df: DataFrame, scalers: CardScalers, v_columns: list[str] | None = None,
                  out: str = "features") -> DataFrame:
    """Append the ordered vector: the V columns, scaled Amount and Time, log Amount, hour."""
    v_columns = v_columns if v_columns is not None else present_v_columns(df)
    values = [F.col(v).cast("double") for v in v_columns] + [
        (F.col("Amount") - F.lit(scalers.amount.mean)) / F.lit(scalers.amount.std),
        (F.col("Time") - F.lit(scalers.time.mean)) / F.lit(scalers.time.std),
        amount_log("Amount"),
        elapsed_hour("Time"),
    ]
    return df.withColumn(out, F.array(*values))
