"""The pyspark.ml stages: pipeline fit / transform, save / load, unfitted use."""

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from ledgerhawk.operators.stages import CardFeatures, CardFeaturesModel, TransactionFeatures, TransactionFeaturesModel
from ledgerhawk.plans.common import split_history_recent, typed_payments
from ledgerhawk.session import new_run_dir
from ledgerhawk.sources.tables import read_card_records


def test_transaction_stage_round_trip(spark, small_dir):
    history, recent = split_history_recent(typed_payments(spark, small_dir))
    model = Pipeline(stages=[TransactionFeatures()]).fit(history).stages[0]
    path = new_run_dir(spark, "stage_test")
    model.write().overwrite().save(path)
    loaded = TransactionFeaturesModel.load(path)
    a = model.transform(recent).select("transaction_id", "received_at", "features")
    b = loaded.transform(recent).select("transaction_id", "received_at", F.col("features").alias("f2"))
    joined = a.dropDuplicates(["transaction_id", "received_at"]).join(
        b.dropDuplicates(["transaction_id", "received_at"]), ["transaction_id", "received_at"])
    assert joined.count() > 0 and joined.where(F.col("features") != F.col("f2")).count() == 0
    assert len(a.first()["features"]) == 32


def test_unfitted_models_raise(spark, small_dir):
    with pytest.raises(RuntimeError):
        TransactionFeaturesModel().transform(typed_payments(spark, small_dir))
    with pytest.raises(RuntimeError):
        CardFeaturesModel().transform(read_card_records(spark, small_dir))


def test_card_stage(spark, small_dir):
    cards = read_card_records(spark, small_dir)
    model = CardFeatures().fit(cards)
    path = new_run_dir(spark, "card_stage_test")
    model.write().overwrite().save(path)
    again = CardFeaturesModel.load(path).transform(cards).select("features").collect()
    assert [r["features"] for r in again] == [r["features"] for r in model.transform(cards).select("features")
                                              .collect()]
    assert len(again[0]["features"]) == 32
