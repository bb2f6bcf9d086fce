"""The saved card model: scalers, forest and isolation forest."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.operators.card import CardScalers, card_features, card_feature_names
from ledgerhawk.operators.forest import RandomForestModel
from ledgerhawk.operators.isolation import IsolationForestModel
from ledgerhawk.operators.model import add_forest_probability
from ledgerhawk.operators.preprocess import ScalerState
from ledgerhawk.operators.scoring import ScoreSettings, add_anomaly_score, add_hybrid_score, add_risk_level
from ledgerhawk.sources.sinks import checkpointed


@dataclass
class CardModel:
    scalers: CardScalers
    v_columns: list[str]
    forest: RandomForestModel
    isolation: IsolationForestModel

    def score(self, rows: DataFrame, settings: ScoreSettings = ScoreSettings()) -> DataFrame:
        """The rows with probability, anomaly (rescaled over these rows), hybrid score and risk level.

        Rows must have the columns that the model was trained on.
        """
        lacking = [c for c in self.v_columns if c not in rows.columns]
        if lacking:
            raise ValueError(f"the card model needs the columns {lacking}")
        df = add_forest_probability(card_features(rows, self.scalers, self.v_columns), self.forest)
        df = df.withColumn("anomaly_raw", self.isolation.decision_column(F.col("features"))).drop("features")
        df = add_anomaly_score(checkpointed(df))
        return add_risk_level(add_hybrid_score(df, settings.forest_weight, settings.isolation_weight), cuts=settings.cuts)

    def save(self, spark: SparkSession, path: str) -> None:
        self.forest.save(spark, f"{path}/forest")
        self.isolation.save(spark, f"{path}/isolation")
        meta = {"amount": [self.scalers.amount.mean, self.scalers.amount.std], "time": [self.scalers.time.mean, self.scalers.time.std],
                "v_columns": self.v_columns, "features": card_feature_names(self.v_columns)}
        # written last: a model without it is not complete
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CardModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return cls(CardScalers(ScalerState(*meta["amount"]), ScalerState(*meta["time"])), meta["v_columns"],
                   RandomForestModel.load(spark, f"{path}/forest"), IsolationForestModel.load(spark, f"{path}/isolation"))
