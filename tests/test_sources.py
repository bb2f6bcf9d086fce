"""Readers and writers: CSV round trip with optional columns, dataset detection from headers."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerhawk.functions.columns import parse_event_time
from ledgerhawk.operators.card import dataset_type
from ledgerhawk.session import new_run_dir
from ledgerhawk.sources.sinks import write_csv, write_json_lines
from ledgerhawk.sources.tables import read_payments
from ledgerhawk.sources.transactions import read_transactions_csv, table_columns, typed_transactions


def test_csv_round_trip_keeps_rows(spark, odd_dir):
    typed = typed_transactions(read_payments(spark, odd_dir))
    path = new_run_dir(spark, "csv_test")
    write_csv(typed.select("transaction_id", "customer_id", "amount", "merchant_category", "received_at",
                           "is_fraud"), path)
    back = read_transactions_csv(spark, path)
    assert back.count() == typed.count()
    assert dict(back.dtypes)["amount"] == "double" and dict(back.dtypes)["received_at"] == "timestamp_ntz"
    a = typed.select(F.sum("amount"), F.count("customer_id")).first()
    b = back.select(F.sum("amount"), F.count("customer_id")).first()
    assert abs(a[0] - b[0]) < 1e-6 and a[1] == b[1]


def test_detection_from_headers(spark, small_dir):
    # made-up tiny tables for the header check
    card = spark.createDataFrame([(0.0, 1.0, 0)], "Time double, V1 double, Class int")
    path = new_run_dir(spark, "detect_test")
    write_csv(card, path)
    assert dataset_type(table_columns(spark, path, "csv")) == "unknown"
    assert dataset_type(table_columns(spark, f"{small_dir}/card_records.parquet")) == "ulb_credit_card"
    assert dataset_type(table_columns(spark, f"{small_dir}/payments.parquet")) == "synthetic_original"
    assert table_columns(spark, f"{small_dir}/missing.parquet") == []


def test_json_lines_round_trip(spark):
    df = spark.createDataFrame([("T1", 0.12345, dt.datetime(2024, 1, 1))], "id string, s double, t timestamp_ntz")
    back = write_json_lines(df.select("id", F.round("s", 4).alias("s"), "t"), new_run_dir(spark, "json_test"))
    assert back.first()["s"] == 0.1235


def test_text_formats_keep_microseconds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 469313),)], "t timestamp_ntz")
    for write in (write_csv, write_json_lines):
        assert write(df, new_run_dir(spark, "micros_test")).collect() == df.collect()


def test_time_text_with_a_newline_is_no_time(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00\n",), ("2024-01-01 10:00:00",)], "s string")
    assert [r[0] is None for r in df.select(parse_event_time("s")).collect()] == [True, False]


def test_intermediates_go_with_their_block_only(spark):
    from ledgerhawk.sources.sinks import folder_exists, intermediates_removed, materialize

    def folder(df):
        return df.inputFiles()[0].rsplit("/", 1)[0]

    kept = folder(materialize(spark.range(3), "kept"))
    with intermediates_removed(spark):
        outer = folder(materialize(spark.range(3), "outer"))
        with intermediates_removed(spark):
            inner = folder(materialize(spark.range(3), "inner"))
        assert folder_exists(spark, outer) and not folder_exists(spark, inner)
    assert folder_exists(spark, kept) and not folder_exists(spark, outer)
