"""``pyspark.ml`` stages around the feature pipelines, so they compose in a ``Pipeline``.

``TransactionFeatures`` fits the transaction feature state (scaler, codes,
percentile, category means, place profiles) and its model appends the 32 features
and the ``features`` array. ``CardFeatures`` does the same for card tables. Both
models save and load all of their fitted state with the usual ``write()`` /
``load()`` calls.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from ledgerhawk.operators import card as cd
from ledgerhawk.operators import transaction_features as pipe
from ledgerhawk.operators.features import DEFAULT_WINDOWS
from ledgerhawk.operators.preprocess import ScalerState


class _FeatureParams(Params):
    windows = Param(Params._dummy(), "windows", "velocity window sizes", typeConverter=TypeConverters.toListInt)
    percentile = Param(Params._dummy(), "percentile", "high-amount percentile", typeConverter=TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(windows=list(DEFAULT_WINDOWS), percentile=95.0)


class TransactionFeatures(Estimator, _FeatureParams):
    """Fits the transaction feature state on typed payments (the fit rows only)."""

    @keyword_only
    def __init__(self, windows=None, percentile=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "TransactionFeaturesModel":
        state = pipe.fit_feature_state(dataset, windows=tuple(self.getOrDefault("windows")),
                                       percentile=self.getOrDefault("percentile"))
        return TransactionFeaturesModel(state)


class TransactionFeaturesModel(Model, MLWritable, MLReadable):
    """Appends the fitted features and the ordered ``features`` array to a typed batch."""

    def __init__(self, state: pipe.FeatureState | None = None):
        super().__init__()
        self.state = state

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.state is None:
            raise RuntimeError("the feature model has no fitted state; fit TransactionFeatures first")
        out = pipe.add_missing_features(pipe.transform_features(dataset, self.state), self.state.feature_columns)
        return out.withColumn("features", pipe.feature_array(self.state.feature_columns))

    def write(self) -> MLWriter:
        return _StateWriter(self, lambda inst, path: inst.state.save(path))

    @classmethod
    def read(cls) -> MLReader:
        return _StateReader(lambda spark, path: cls(pipe.FeatureState.load(spark, path)))


class CardFeatures(Estimator):
    """Fits the Amount and Time scalers of a card table."""

    def _fit(self, dataset: DataFrame) -> "CardFeaturesModel":
        return CardFeaturesModel(cd.fit_card_scalers(dataset), cd.present_v_columns(dataset))


class CardFeaturesModel(Model, MLWritable, MLReadable):
    """Appends the 32-value card ``features`` array."""

    def __init__(self, scalers: cd.CardScalers | None = None, v_columns: list[str] | None = None):
        super().__init__()
        self.scalers = scalers
        self.v_columns = v_columns or []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.scalers is None:
            raise RuntimeError("the card model has no fitted scalers; fit CardFeatures first")
        return cd.card_features(dataset, self.scalers, self.v_columns)

    def write(self) -> MLWriter:
        def save(inst, path):
            meta = {"amount": [inst.scalers.amount.mean, inst.scalers.amount.std],
                    "time": [inst.scalers.time.mean, inst.scalers.time.std], "v_columns": inst.v_columns}
            spark = SparkSession.getActiveSession()
            spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(path)
        return _StateWriter(self, save)

    @classmethod
    def read(cls) -> MLReader:
        def load(spark, path):
            meta = json.loads(spark.read.text(path).first()[0])
            scalers = cd.CardScalers(ScalerState(*meta["amount"]), ScalerState(*meta["time"]))
            return cls(scalers, meta["v_columns"])
        return _StateReader(load)


class _StateWriter(MLWriter):
    def __init__(self, instance, save_fn):
        super().__init__()
        self.instance = instance
        self.save_fn = save_fn

    def saveImpl(self, path: str) -> None:
        self.save_fn(self.instance, path)


class _StateReader(MLReader):
    def __init__(self, load_fn):
        super().__init__()
        self.load_fn = load_fn

    def load(self, path: str):
        return self.load_fn(self.sparkSession, path)
