"""Writers. Each writes a table and returns it read back from storage.

Reading the written table back cuts the lineage, so later steps never recompute
the upstream plan and survive the loss of the executors that computed it.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# folders of the tables stored in the open ``intermediates_removed`` blocks of each thread
_blocks = threading.local()


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place))


# Without these, text formats keep milliseconds only.
TIME_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Headered CSV; read back with the same schema so types survive the round trip."""
    df.write.mode(mode).options(header=True, **TIME_OPTIONS).csv(path)
    return df.sparkSession.read.options(header=True, **TIME_OPTIONS).schema(df.schema).csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """One JSON object per line; read back with the same schema."""
    df.write.mode(mode).options(**TIME_OPTIONS).json(path)
    return df.sparkSession.read.options(**TIME_OPTIONS).schema(df.schema).json(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the shared checkpoint folder.

    A join with a stored table can have its hot partitions split by adaptive execution; a join with an
    aggregate of the same stage can't. Spark's cleaner removes the files once the result is out of use.
    """
    from ledgerhawk.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several aggregations: they then scan a
    stored table instead of recomputing (and re-shuffling) its plan. The table stays unless it is
    written inside :func:`intermediates_removed`.
    """
    from ledgerhawk.session import new_run_dir

    path = new_run_dir(df.sparkSession, name)
    if getattr(_blocks, "open", None):
        _blocks.open[-1].append(path)
    return write_parquet(df, path)


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes inside the block when the block ends.

    For jobs whose results are written elsewhere, or collected, by then.
    """
    _blocks.open = [*getattr(_blocks, "open", []), []]
    try:
        yield
    finally:
        *_blocks.open, paths = _blocks.open
        for path in paths:
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
