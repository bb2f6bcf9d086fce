"""Jobs that train several forests: their counts against plain ones, their metrics within their range."""

from __future__ import annotations

import numpy as np
import pytest
from ledgerhawk.plans import features, models
from ledgerhawk.plans.common import typed_payments

METRICS = ("precision", "recall", "f1", "roc_auc", "pr_auc")


@pytest.fixture(scope="module")
def ordered(spark, small_dir):
    """Labelled payments in time order: time, label."""
    rows = typed_payments(spark, small_dir).where("is_fraud is not null").orderBy(*models.time_order())
    return [(r["event_time"], r["is_fraud"]) for r in rows.collect()]


def test_each_fold_tests_on_what_follows_its_training_rows(spark, small_dir, ordered):
    found = models.walk_forward_backtest(spark, small_dir).orderBy("fold").collect()
    n = len(ordered)
    for k, row in enumerate(found, 1):
        test = ordered[k * n // 5:(k + 1) * n // 5]
        times = [t for t, _ in test if t is not None]
        assert (row["fold"], row["train_rows"], row["test_rows"], row["test_fraud"]) == (k, k * n // 5, len(test), sum(y for _, y in test))
        assert (row["test_from"], row["test_to"]) == (min(times), max(times))
        assert all(0 <= row[m] <= 1 for m in METRICS)
    assert len(found) == 4


def test_oversampling_balances_training_rows_only(spark, small_dir, ordered):
    found = {r["sampling"]: r for r in models.oversampling_comparison(spark, small_dir).collect()}
    cut = int(0.8 * len(ordered))
    fraud = sum(y for _, y in ordered[:cut])
    assert [found["none"][c] for c in ("train_rows", "train_fraud")] == [cut, fraud]
    assert [found["smote"][c] for c in ("train_rows", "train_fraud")] == [2 * (cut - fraud), cut - fraud]
    for row in found.values():
        assert (row["test_rows"], row["test_fraud"]) == (len(ordered) - cut, sum(y for _, y in ordered[cut:]))
        assert all(0 <= row[m] <= 1 for m in METRICS)
