"""Hand-computed cases for the column expressions and operators, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerhawk.functions import contributing_factors, is_night, is_weekend, parse_event_time, risk_level
from ledgerhawk.operators import evaluation as ev
from ledgerhawk.operators import features as feat
from ledgerhawk.operators import preprocess as pre
from ledgerhawk.operators.ordering import exact_quantile
from ledgerhawk.operators.scoring import add_anomaly_score


def _amounts(spark, values, customer="C1"):
    rows = [(f"T{i:03d}", customer, v, dt.datetime(2024, 1, 1, i % 24), "NYC") for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "transaction_id string, customer_id string, amount double, "
                                       "event_time timestamp_ntz, location string").withColumn(
        "received_at", F.col("event_time"))


def test_median_fill(spark):
    df = _amounts(spark, [10.0, 20.0, 30.0, 100.0, None])
    got = [r["amount"] for r in pre.impute_amount(df).orderBy("transaction_id").collect()]
    assert got == [10.0, 20.0, 30.0, 100.0, 25.0]


def test_scaler_zscore_and_percentile(spark):
    df = _amounts(spark, [10.0, 20.0, 30.0, 100.0])
    scaler = pre.fit_scaler(df, "amount")
    scaled = pre.apply_scaler(df, "amount", scaler, "s").where("amount = 100").first()["s"]
    z = pre.add_amount_zscore(df).where("amount = 100").first()["amount_zscore"]
    assert abs(scaled - 1.697056) < 1e-6 and abs(z - 1.469694) < 1e-6
    assert abs(exact_quantile(df, "amount", 0.95) - 89.5) < 1e-9


def test_velocity_window_three(spark):
    df = _amounts(spark, [10.0, 20.0, 30.0, 100.0])
    rows = feat.add_velocity(df, windows=(3,), chunk=2).orderBy("event_time").collect()
    assert [r["velocity_3_mean"] for r in rows] == [10.0, 15.0, 20.0, 50.0]
    stds = [round(r["velocity_3_std"], 6) for r in rows]
    assert stds == [0.0, 7.071068, 10.0, 43.588989]
    assert [r["velocity_3_max"] for r in rows] == [10.0, 20.0, 30.0, 100.0]


def test_velocity_chunks_match_single_window(spark):
    values = [float((i * 37) % 101) for i in range(60)] + [None, 5.0]
    df = _amounts(spark, values)
    small = {r["transaction_id"]: r for r in feat.add_velocity(df, chunk=12).collect()}
    big = {r["transaction_id"]: r for r in feat.add_velocity(df, chunk=10_000).collect()}
    for key, row in big.items():
        for c in feat.velocity_columns():
            assert row[c] == pytest.approx(small[key][c]) if row[c] is not None else small[key][c] is None


def test_deviation_single_and_equal_rows(spark):
    one = pre.add_customer_batch_features(_amounts(spark, [42.0])).first()["amount_deviation"]
    same = [r["amount_deviation"] for r in pre.add_customer_batch_features(_amounts(spark, [5.0, 5.0])).collect()]
    assert one == 0.0 and same == [None, None]


def test_label_codes_with_unseen_value(spark):
    fit = spark.createDataFrame([("b",), ("a",)], "merchant_category string")
    codes = pre.fit_label_codes(fit, "merchant_category")
    apply = spark.createDataFrame([("a",), ("b",), ("z",)], "merchant_category string")
    got = {r["merchant_category"]: r["c"] for r in pre.apply_label_codes(apply, "merchant_category", codes, "c")
           .collect()}
    assert got == {"a": 0, "b": 1, "z": -1}


def test_night_and_weekend_flags(spark):
    hours = [22, 23, 5, 6, None]
    rows = [(dt.datetime(2024, 6, 14, h) if h is not None else None,) for h in hours]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    assert [r[0] for r in df.select(is_night("t")).collect()] == [0, 1, 1, 0, 0]
    sat = spark.createDataFrame([(dt.datetime(2024, 6, 15, 3, 30),)], "t timestamp_ntz")
    r = sat.select(F.hour("t"), is_night("t"), is_weekend("t")).first()
    assert tuple(r) == (3, 1, 1)


def test_event_time_parsing_row_by_row(spark):
    # made-up time texts in the shapes the feed sends, good and bad
    texts = ["2024-01-01 00:55:40", "2024-01-01T07:00:56", "2024-01-01 07:22:14.923698", "2024-02-30 10:00:00",
             "0000-01-01 10:00:00", "1704067200", "31/05/2024 10:22", "", "N/A", None, "2024-13-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    assert got[:3] == [dt.datetime(2024, 1, 1, 0, 55, 40), dt.datetime(2024, 1, 1, 7, 0, 56),
                       dt.datetime(2024, 1, 1, 7, 22, 14, 923698)]
    assert all(v is None for v in got[3:])


def test_round_amounts(spark):
    df = spark.createDataFrame([(500.0,), (200.0,), (37.5,), (-300.0,), (0.0,), (100.01,), (None,)], "amount double")
    got = [r["amount_is_round"] for r in feat.add_amount_patterns(df, None).collect()]
    assert got == [1, 1, 0, 1, 1, 0, 0]


def test_new_location_and_category_ratio(spark):
    pairs = spark.createDataFrame([("C1", "NYC")], "customer_id string, location string")
    rows = spark.createDataFrame([("C1", "NYC"), ("C1", "LA"), ("C9", "LA"), (None, "LA")],
                                 "customer_id string, location string")
    got = [r["is_new_location"] for r in feat.add_new_location(rows, pairs).orderBy(
        F.asc_nulls_last("customer_id"), "location").collect()]
    assert sorted(got) == [0, 0, 0, 1]
    means = spark.createDataFrame([("retail", 100.0)], "merchant_category string, category_mean double")
    pay = spark.createDataFrame([("unseen", 50.0), ("retail", 0.0), ("retail", 350.0)],
                                "merchant_category string, amount double")
    ratios = [r["amount_ratio_to_category_mean"] for r in feat.add_category_ratio(pay, means).collect()]
    assert sorted(ratios) == [0.0, 1.0, 3.5]


def test_risk_level_boundaries(spark):
    scores = [0.0, 0.1, 0.29, 0.3, 0.49, 0.5, 0.69, 0.7, 0.99, 1.0]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    got = [r[0] for r in df.select(risk_level("s")).collect()]
    assert got == ["low"] * 3 + ["medium"] * 2 + ["high"] * 2 + ["critical"] * 3
    custom = [r[0] for r in spark.createDataFrame([(0.1,), (0.3,), (0.5,), (0.6,)], "s double").select(
        risk_level("s", {"medium": 0.2, "high": 0.4, "critical": 0.6})).collect()]
    assert custom == ["low", "medium", "high", "critical"]


def test_reasons_order_and_default(spark):
    cols = "is_night_transaction int, amount_above_p95 int, is_new_location int, amount_is_round int, " \
           "rapid_succession int, high_amount_night int, amount_deviation double, amount_ratio_to_category_mean double"
    df = spark.createDataFrame([(1, 1, 0, 0, 0, 1, 2.44, 3.71), (0, 0, 0, 0, 0, 0, None, None),
                                (0, 0, 0, 0, 0, 0, -2.5, 1.0)], cols)
    got = [r[0] for r in df.select(contributing_factors()).collect()]
    assert got[0] == ["Night-time transaction", "Unusually high amount", "High amount during night hours",
                      "Amount deviation from customer mean (+2.4 sigma)", "Amount 3.7x category average"]
    assert got[1] == ["No significant risk factors identified"]
    assert got[2] == ["Amount deviation from customer mean (-2.5 sigma)"]


def test_curve_metrics_hand_case(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "is_fraud int, score double")
    assert abs(ev.roc_auc(df, []).first()["roc_auc"] - 0.75) < 1e-12
    assert abs(ev.average_precision(df, []).first()["average_precision"] - 0.833333) < 1e-6
    best = ev.best_f1_threshold(df, []).first()
    assert abs(best["f1"] - 0.8) < 1e-6 and best["threshold"] == 0.35


def test_one_row_anomaly_is_one(spark):
    df = spark.createDataFrame([(0.03,)], "anomaly_raw double")
    assert add_anomaly_score(df).first()["anomaly_score"] == 1.0


def test_score_bounds_of_groups_do_not_gather_a_group_in_one_task(spark):
    from ledgerhawk.operators.scoring import add_anomaly_score

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 2.0)], "version string, anomaly_raw double")
        scored = add_anomaly_score(df, group_cols=["version"])
        assert "SortMergeJoin" not in scored._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["anomaly_score"] for r in scored.where("version = 'a'").collect()) == pytest.approx([0.0, 1.0], abs=1e-9)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
