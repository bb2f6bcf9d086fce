"""Split, card, detection and summary jobs against their SQL statements."""

import pytest

from ledgerhawk.plans import cards, features, models
from tests.oracle_util import duck

CASES = [
    ("temporal_split", models.temporal_split),
    ("class_weights", models.class_weights),
    ("card_elapsed_hour", cards.card_elapsed_hour),
    ("detect_dataset_type", cards.detect_dataset_type),
    ("latest_payments", features.latest_payments),
    ("customer_risk_summary", features.customer_risk_summary),
]


def _rank_window(con, value, q):
    below, upto, n = con.execute(
        "SELECT count(*) FILTER (WHERE a < ?), count(*) FILTER (WHERE a <= ?), count(*) FROM "
        "(SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM payments) WHERE a IS NOT NULL",
        [value, value]).fetchone()
    import math
    return below <= math.ceil((q + 0.001) * n) and upto >= math.floor((q - 0.001) * n)


def test_approximate_amount_quantiles_within_rank_error(spark, odd_dir):
    con = duck(odd_dir)
    p95 = features.approx_amount_percentile(spark, odd_dir).first()["amount_p95_approx"]
    assert _rank_window(con, p95, 0.95)
    filled = features.approx_impute_amount(spark, odd_dir)
    medians = {r[0] for r in filled.join(
        spark.read.parquet(f"{odd_dir}/payments.parquet").where("amount is null or isnan(amount)")
        .select("transaction_id", "received_at"), ["transaction_id", "received_at"]).select("amount_filled").collect()}
    assert len(medians) == 1 and _rank_window(con, medians.pop(), 0.5)
