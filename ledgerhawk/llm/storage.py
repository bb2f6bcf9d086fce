"""Intermediate results kept in the shared checkpoint folder, and walks over sorted groups."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerhawk.session import ensure_checkpoint_dir, new_run_dir, ship_package

BATCH_SETTING, SPARK_DEFAULT = "spark.sql.execution.arrow.maxBytesPerBatch", f"{64 << 20}b"
BATCH_BYTES = f"{4 << 20}b"


def stored(df: DataFrame) -> DataFrame:
    """Write a narrow result to the shared checkpoint folder and go on from there.

    This cuts the lineage, survives lost executors, and lets adaptive execution split
    the hot partitions of a later join, which it can't do while one side is still an
    aggregate of the same stage. Spark's cleaner removes the files once the result is
    out of use if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new shared folder for tables that are read several times, removed at the end."""
    path = new_run_dir(spark, name)
    try:
        yield path
    finally:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def prepare(spark: SparkSession) -> None:
    """Let Python workers import this package, wherever they run, and send them texts in small batches.

    Spark and the worker hold a batch at the same time, so its size counts several times in an executor's memory. A
    size that the session sets itself is kept.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING) == SPARK_DEFAULT:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield one table per run of equal keys from rows that arrive sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, dtype=bool)
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
        here = [c[0] for c in columns]
        new[0] = last is not None and here != last
        last = [c[-1] for c in columns]
        at = 0
        for cut in np.flatnonzero(new).tolist():
            if cut:
                held.append(batch.slice(at, cut - at))
            yield pa.Table.from_batches(held)
            held, at = [], cut
        held.append(batch.slice(at))
    if held:
        yield pa.Table.from_batches(held)


def binary_matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """A column of equally long byte strings as a matrix with one row each."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), dtype=dtype).reshape(len(parts), -1)
