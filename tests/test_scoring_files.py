"""Scoring of files, drift, sessions and alert runs, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerhawk.operators.alerts import append_alerts, read_alert_table
from ledgerhawk.operators.card import CARD_REQUIRED
from ledgerhawk.operators.model import TransactionModel, add_forest_probability
from ledgerhawk.operators.scoring import ScoreSettings
from ledgerhawk.operators.sessions import add_session
from ledgerhawk.plans.models import corrected_labels, score_file
from ledgerhawk.session import new_run_dir
from ledgerhawk.sources.transactions import read_card_csv
from tests.test_models import _payments

START = dt.datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def model(spark):
    return TransactionModel.fit(_payments(spark), n_trees=8, max_depth=5, iso_trees=10, max_samples=64)


def as_csv(spark, rows, name):
    path = new_run_dir(spark, name)
    rows.write.options(header=True, escape='"').csv(path)
    return path


def test_each_line_of_a_file_without_places_gets_its_own_score(spark, model):
    typed = _payments(spark).where("day(event_time) < 15")
    raw = typed.select("transaction_id", "customer_id", "amount", F.col("event_time").cast("string").alias("timestamp"),
                       "merchant_category", "transaction_type", "channel")
    raw = raw.union(raw.where("customer_id = 'CUST-0000001'"))  # repeated lines are scored too
    settings = ScoreSettings(0.5, 0.5, {"medium": 0.2, "high": 0.4, "critical": 0.6})
    found = score_file(spark, model, as_csv(spark, raw.repartition(3), "no_places"), settings).toPandas()
    assert len(found) == raw.count()

    # the same rows with a place that the model knows, and the two place features set to 0 by hand
    names = model.state.feature_columns
    rows = typed.union(typed.where("customer_id = 'CUST-0000001'")).withColumn("location", F.lit("Harrowgate"))
    feats = model.features(rows)
    flags = {"location_count": F.lit(0), "is_new_location": F.lit(0),
             "risk_score_heuristic": F.col("risk_score_heuristic") - 0.2 * F.col("is_new_location")}
    by_hand = F.array(*[F.coalesce(flags.get(n, F.col(n)).cast("double"), F.lit(0.0)) for n in names])
    expected = add_forest_probability(feats.withColumn("features", by_hand), model.forest).groupBy("transaction_id").agg(
        F.avg("fraud_probability")).collect()
    mean = found.groupby("transaction_id")["fraud_probability"].mean()
    assert {k: round(v, 9) for k, v in expected} == {k: round(v, 9) for k, v in mean.items()}

    assert np.allclose(found["hybrid_score"], (found["fraud_probability"] + found["anomaly_score"]) / 2)
    level = np.select([found["hybrid_score"] >= c for c in (0.6, 0.4, 0.2)], ["critical", "high", "medium"], "low")
    assert (found["risk_level"] == level).all() and found["anomaly_score"].max() == 1.0
    assert not any("New geographic location" in reasons for reasons in found["contributing_factors"])


def test_files_with_a_single_known_column_are_scored(spark, model):
    rows = spark.createDataFrame([(5.0, "x"), (None, "y"), (900.0, "z")], "amount double, other string")
    found = score_file(spark, model, as_csv(spark, rows, "amounts")).toPandas()
    assert len(found) == 3 and found["hybrid_score"].between(0, 1).all()


def test_card_files_are_checked(spark):
    values = {c: 0.1 + i for i, c in enumerate(CARD_REQUIRED)} | {"Class": 1, "V11": 1 / 3, "shop": "a"}
    rows = spark.createDataFrame([tuple(values.values())], list(values))
    found = read_card_csv(spark, as_csv(spark, rows, "cards"), CARD_REQUIRED)
    assert found.first().asDict() == {k: v for k, v in values.items() if k != "shop"}
    assert dict(found.dtypes)["Class"] == "int" and found.columns[0] == "Time"
    for broken in (rows.drop("V3"), rows.withColumnRenamed("Amount", "amount")):
        with pytest.raises(ValueError, match="lacks"):
            read_card_csv(spark, as_csv(spark, broken, "cards"), CARD_REQUIRED)
    with pytest.raises(ValueError, match="lacks"):
        read_card_csv(spark, new_run_dir(spark, "no_such_file"), CARD_REQUIRED)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_card_csv(spark, as_csv(spark, rows.withColumn("V2", F.lit("much")), "cards"), CARD_REQUIRED).collect()


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_sessions_stay_whole_across_tasks(spark, partitions):
    draw = random.Random(partitions)
    rows = [("busy", START + dt.timedelta(seconds=50 * i)) for i in range(300)]  # one session over many tasks
    rows += [(draw.choice("abc"), START + dt.timedelta(seconds=draw.randint(0, 9000))) for _ in range(300)]
    df = add_session(spark.createDataFrame(rows, "who string, at timestamp_ntz"), "who", "at", F.expr("interval 60 seconds"), num_partitions=partitions)
    found = sorted(tuple(r) for r in df.groupBy("who", "session").agg(F.min("at").alias("a"), F.max("at").alias("b"), F.count("*").alias("n"))
                   .select("who", "a", "b", "n").collect())
    expected = []
    for who, at in sorted(rows):
        if expected and expected[-1][0] == who and (at - expected[-1][2]).total_seconds() <= 60:
            expected[-1] = (who, expected[-1][1], at, expected[-1][3] + 1)
        else:
            expected.append((who, at, at, 1))
    assert found == expected


def test_alert_runs_continue_and_can_be_repeated(spark):
    path = f"{new_run_dir(spark, 'alert_runs')}/alerts"

    def scores(day, values):
        return spark.createDataFrame([(f"T{day}-{i}", v, START + dt.timedelta(days=day, hours=i)) for i, v in enumerate(values)],
                                     "transaction_id string, hybrid_score double, scored_at timestamp_ntz")

    assert read_alert_table(spark, path).count() == 0
    first = append_alerts(scores(1, [0.9, 0.1, 0.5]), path, "2024-05").collect()
    append_alerts(scores(32, [0.2]), path, "2024-06")  # raises nothing
    append_alerts(scores(70, [0.6, 0.7]), path, "2024-07")
    table = append_alerts(scores(1, [0.9, 0.1, 0.5]), path, "2024-05").orderBy("alert_number").collect()
    assert [(r["run"], r["alert_id"], r["transaction_id"]) for r in table] == [
        ("2024-05", "ALT-000001", "T1-0"), ("2024-05", "ALT-000002", "T1-2"), ("2024-07", "ALT-000003", "T70-0"), ("2024-07", "ALT-000004", "T70-1")]
    assert sorted(first) == sorted(table[:2])


def test_verdicts_replace_labels(spark):
    payments = spark.createDataFrame([("a", 0), ("b", 1), ("c", None), ("d", None), ("e", 1), ("f", 0)], "transaction_id string, is_fraud int")
    alerts = spark.createDataFrame([("a", "confirmed_fraud"), ("b", "false_positive"), ("c", "confirmed_fraud"), ("d", "dismissed"), ("e", "open"), ("x", "false_positive")],
                                   "transaction_id string, status string")
    found = {r["transaction_id"]: (r["is_fraud"], r["recorded"], r["verdict"]) for r in corrected_labels(payments, alerts).collect()}
    assert found == {"a": (1, 0, 1), "b": (0, 1, 0), "c": (1, None, 1), "e": (1, 1, None), "f": (0, 0, None)}
