"""Physical plans: native expressions only in the feature and alert jobs, pruned scans."""

import re

import pytest

from ledgerhawk.operators.features import add_new_location, add_same_hour_count, fit_location_profile
from ledgerhawk.operators.preprocess import add_customer_batch_features
from ledgerhawk.plans import features, scores
from ledgerhawk.plans.common import typed_payments


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(features.amount_log_job(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("merchant_category" not in s and "location" not in s for s in schemas)


def test_no_unpartitioned_window_over_payments(spark, small_dir):
    # an unpartitioned window spec starts with its sort key: windowspecdefinition(x ASC ...)
    unpartitioned = re.compile(r"windowspecdefinition\([^,()]+ (ASC|DESC)")
    for job in (features.velocity_features, features.heuristic_risk_score, features.same_hour_count):
        plan = _plan(job(spark, small_dir))
        windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
        assert not [w for w in windows if unpartitioned.search(w)]


@pytest.mark.parametrize("add", [add_customer_batch_features, add_same_hour_count,
                                 lambda df: add_new_location(df, fit_location_profile(df))], ids=["batch", "hour", "place"])
def test_busy_customer_is_split_in_joins(spark, mid_dir, add):
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.shuffle.partitions": "32"}
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        # a hot partition is split between the tasks that wrote it, so there must be several
        df = add(typed_payments(spark, mid_dir).repartition(16))
        df.collect()
        assert "skew=true" in _plan(df)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
