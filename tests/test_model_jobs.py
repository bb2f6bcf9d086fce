"""Laws of the model jobs on the sf0.01 tables: held-out quality, score ranges, round trip."""

import pytest
from pyspark.sql import functions as F

from ledgerhawk.operators import evaluation as ev
from ledgerhawk.plans import cards, models


@pytest.fixture(scope="module")
def mid(spark, mid_dir):
    return mid_dir


def test_forest_and_isolation_laws(spark, mid):
    probs = models.random_forest_probability(spark, mid)
    assert probs.where(~F.col("fraud_probability").between(0, 1)).count() == 0
    labelled = probs.where(F.col("is_fraud").isNotNull())
    if labelled.where("is_fraud = 1").count() >= 10:
        assert ev.roc_auc(labelled, [], score="fraud_probability").first()["roc_auc"] > 0.6
    raw = models.isolation_forest_score(spark, mid).join(
        models.temporal_split(spark, mid).where("split = 'test'"), ["transaction_id", "received_at"])
    means = {r["is_fraud"]: r["m"] for r in raw.groupBy("is_fraud").agg(F.avg("anomaly_raw").alias("m")).collect()}
    assert means[1] < means[0]


def test_scored_payments_keep_their_own_rows(spark, mid):
    scored = models.score_transactions(spark, mid)
    bad = scored.where(~F.col("hybrid_score").between(0, 1) | ~F.col("anomaly_score").between(0, 1)
                       | ~F.col("fraud_probability").between(0, 1))
    assert bad.count() == 0
    level = F.when(F.col("hybrid_score") >= 0.7, "critical").when(F.col("hybrid_score") >= 0.5, "high") \
        .when(F.col("hybrid_score") >= 0.3, "medium").otherwise("low")
    assert scored.where(F.col("risk_level") != level).count() == 0
    assert scored.where(F.size("contributing_factors") == 0).count() == 0


def test_feature_importances_rank_all_features(spark, mid):
    imp = models.feature_importance_job(spark, mid).toPandas()
    assert len(imp) == 32 and abs(imp["importance"].sum() - 1.0) < 1e-6
    assert sorted(imp["rank"]) == list(range(1, 33))


def test_card_jobs(spark, mid):
    metrics = cards.train_card_model(spark, mid).first()
    assert 0 <= metrics["accuracy"] <= 1 and metrics["test_rows"] > 0
    bench = {r["model"]: r for r in cards.card_benchmark(spark, mid).collect()}
    assert set(bench) == {"random_forest", "isolation_forest", "hybrid"}
    assert bench["isolation_forest"]["f1"] is None and bench["hybrid"]["precision"] is None
    new = cards.smote_oversample(spark, mid)
    counts = {r["Class"]: r["count"] for r in spark.read.parquet(f"{mid}/card_records.parquet")
              .groupBy("Class").count().collect()}
    assert new.count() == counts[0] - counts[1]
