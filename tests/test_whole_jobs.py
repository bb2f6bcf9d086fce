"""Jobs whose result is not one SQL statement, against plain computations or the laws they keep."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerhawk.operators.transaction_features import BASE_FEATURES, FEATURE_COLUMNS, behaviour_features, feature_array
from ledgerhawk.plans import cards, features, models, scores
from ledgerhawk.plans.common import split_history_recent, typed_payments
from ledgerhawk.sources.tables import read_card_records

TEXTS = ["merchant_category", "transaction_type", "channel", "location"]


def plain_features(history, recent):
    """All 32 features of each recent row by loops over lists of dicts."""
    for rows in (history, recent):
        middle = float(np.median([r["amount"] for r in rows if r["amount"] is not None]))
        for r in rows:
            r["amount"] = middle if r["amount"] is None else r["amount"]
            r.update({c: "unknown" if r[c] is None else r[c] for c in TEXTS})
    past = np.array([r["amount"] for r in history])
    codes = {c: {v: i for i, v in enumerate(sorted({r[c] for r in history}))} for c in TEXTS}
    of_category, places, of_customer = defaultdict(list), defaultdict(set), defaultdict(list)
    for r in history:
        of_category[r["merchant_category"]].append(r["amount"])
        places[r["customer_id"]].add(r["location"])
    recent.sort(key=lambda r: (r["event_time"], r["transaction_id"], r["received_at"], r["amount"]))
    for r in recent:
        of_customer[r["customer_id"]].append(r)
    now, high = np.array([r["amount"] for r in recent]), np.percentile(past, 95)
    for customer, rows in of_customer.items():
        amounts, hours = np.array([r["amount"] for r in rows]), Counter(r["event_time"].hour for r in rows)
        spread = amounts.std(ddof=1) if len(rows) > 1 else 1.0
        for i, r in enumerate(rows):
            a, hour, day, known = r["amount"], r["event_time"].hour, r["event_time"].weekday(), customer is not None
            night, above = int(hour >= 23 or hour <= 5), int(a > high)
            f = {"amount_normalized": (a - past.mean()) / past.std(), "hour_of_day": hour, "day_of_week": day, "is_weekend": int(day > 4),
                 "is_night_transaction": night, "transaction_frequency": len(rows) * known,
                 "amount_deviation": (a - amounts.mean()) / spread if known and spread else 0.0,
                 "amount_log": math.log1p(max(a, 0)), "amount_zscore": (a - now.mean()) / now.std(ddof=1)}
            f |= {f"{c}_encoded": codes[c].get(r[c], -1) for c in TEXTS[:3]}
            for w in (3, 5, 10):
                last = amounts[max(0, i - w + 1):i + 1]
                f |= {f"velocity_{w}_mean": last.mean() * known, f"velocity_{w}_max": last.max() * known,
                      f"velocity_{w}_std": last.std(ddof=1) * known if len(last) > 1 else 0.0}
            mean = np.mean(of_category[r["merchant_category"]]) if of_category.get(r["merchant_category"]) else a
            f |= {"location_count": len({x["location"] for x in rows}) * known,
                  "is_new_location": int(known and customer in places and r["location"] not in places[customer]),
                  "amount_is_round": int(a % 100 == 0), "amount_above_p95": above, "amount_ratio_to_category_mean": a / mean if a > 0 else 0.0,
                  "hour_sin": math.sin(2 * math.pi * hour / 24), "hour_cos": math.cos(2 * math.pi * hour / 24),
                  "transactions_same_hour": hours[hour] * known, "rapid_succession": int(known and len(rows) > 10), "high_amount_night": night & above}
            f["risk_score_heuristic"] = min(1.0, 0.15 * night + 0.25 * above + 0.1 * f["amount_is_round"] + 0.2 * f["is_new_location"]
                                            + 0.15 * f["rapid_succession"] + 0.15 * f["high_amount_night"])
            yield r["transaction_id"], r["received_at"], customer, f


@pytest.fixture(scope="module")
def expected(spark, odd_dir):
    parts = [[r.asDict() for r in part.collect()] for part in split_history_recent(typed_payments(spark, odd_dir))]
    return list(plain_features(*parts))


@pytest.mark.parametrize("job, names", [(features.transaction_feature_matrix, FEATURE_COLUMNS), (features.engineer_features, behaviour_features()),
                                        (features.preprocess_transactions, BASE_FEATURES)], ids=["matrix", "behaviour", "base"])
def test_features_match_a_plain_computation(spark, odd_dir, expected, job, names):
    df = job(spark, odd_dir)
    if "features" not in df.columns:
        assert df.columns[3:] == names
        df = df.select(*df.columns[:3], feature_array(names))
    found = sorted((str(tuple(r)[:3]), np.round(r["features"], 5).tolist()) for r in df.collect())
    wanted = sorted((str(row[:3]), np.round([row[3][n] for n in names], 5).tolist()) for row in expected)
    assert len(found) == len(wanted)
    for (key, values), (same, right) in zip(found, wanted):
        assert key == same and np.allclose(values, right, atol=2e-5), (key, [(n, v, w) for n, v, w in zip(names, values, right) if abs(v - w) > 2e-5])


def test_feature_vectors_hold_numbers_only(spark):
    row = spark.range(1).selectExpr("cast(null as double) a", "double('NaN') b", "double('Infinity') c", "double('-Infinity') d", "2 e", "-0.5D f")
    assert row.select(feature_array(list("abcdef"))).first()[0] == [0.0, 0.0, 0.0, 0.0, 2.0, -0.5]


def test_card_vectors(spark, odd_dir):
    rows = np.array([tuple(r) for r in read_card_records(spark, odd_dir).collect()], dtype=float)
    time, amount = rows[:, 0], rows[:, 29]
    wanted = np.column_stack([rows[:, 30], rows[:, 1:29], (amount - amount.mean()) / amount.std(), (time - time.mean()) / time.std(),
                              np.log1p(np.maximum(amount, 0)), time / 3600 % 24])
    found = np.array([[r["Class"], *r["features"]] for r in cards.preprocess_card_table(spark, odd_dir).collect()])
    order = [np.lexsort(np.round(x, 6).T) for x in (found, wanted)]
    assert np.allclose(found[order[0]], wanted[order[1]], atol=1e-6)
    ingested = cards.ingest_card_table(spark, odd_dir)
    assert ingested.count() == len(rows) and {r[0] for r in ingested.select("source").distinct().collect()} == {"file"}


def test_sample_shows_the_riskiest_first(spark, odd_dir):
    found = scores.top_risk_sample(spark, odd_dir).orderBy("rank").collect()
    levels = {r["transaction_id"]: (r["hybrid_score"], r["risk_level"]) for r in scores.production(spark, odd_dir).collect()}
    assert [r["rank"] for r in found] == list(range(1, 11))
    assert all(levels[r["transaction_id"]] == (r["hybrid_score"], r["risk_level"]) for r in found)
    assert found == sorted(found, key=lambda r: (-r["hybrid_score"], r["transaction_id"]))
    assert found == scores.top_risk_sample(spark, odd_dir).orderBy("rank").collect()


def test_ingested_payments_equal_the_typed_feed(spark, odd_dir):
    found, typed = features.ingest_transactions(spark, odd_dir), typed_payments(spark, odd_dir)
    assert found.columns == typed.columns
    assert found.exceptAll(typed).isEmpty() and typed.exceptAll(found).isEmpty()


def test_trained_models_are_measured_on_held_out_rows_and_reload_exactly(spark, small_dir):
    labelled = typed_payments(spark, small_dir).where("is_fraud is not null")
    n = labelled.count()
    for job, kind, test_rows in ((models.train_transaction_model, "temporal", n - int(0.8 * n)),
                                 (models.train_transaction_model_random, "random_stratified", math.ceil(0.2 * n))):
        row = job(spark, small_dir).first().asDict()
        assert (row["split_kind"], row["train_rows"], row["test_rows"]) == (kind, n - test_rows, test_rows)
        assert all(0 <= row[m] <= 1 for m in ("accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc"))
    pairs = models.model_roundtrip(spark, small_dir)
    assert pairs.count() == models.recent_payments(spark, small_dir).count()
    assert pairs.where("fraud_probability_before != fraud_probability_after or anomaly_raw_before != anomaly_raw_after").isEmpty()


def test_every_labelled_row_is_validated_once(spark, small_dir):
    folds = models.cross_validate_f1(spark, small_dir).orderBy("fold").collect()
    labelled = typed_payments(spark, small_dir).where("is_fraud is not null")
    assert [r["fold"] for r in folds] == list(range(5)) and all(0 <= r["f1"] <= 1 for r in folds)
    assert sum(r["test_rows"] for r in folds) == labelled.count()
    assert sum(r["test_fraud"] for r in folds) == labelled.where("is_fraud = 1").count()
