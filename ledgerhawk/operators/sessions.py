"""Sessions: rows of one key that follow each other without a long pause.

A key's rows may span several tasks, so rows are range-partitioned by key and time and
each partition is handled on its own. What it must know of the rows before it (their last
row, and where the session that may still be open began) comes from a table with one
row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.operators.ordering import range_sorted


def add_session(df: DataFrame, key: str, time: str, longest_pause: Column, out: str = "session",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``out``, a number shared by the rows of one session and by no others.

    A row continues the session of its key's row before it if at most ``longest_pause`` (an
    interval) lies between them. ``key`` and ``time`` must not be NULL.
    """
    rows = range_sorted(df, [key], [time], num_partitions)
    here = Window.partitionBy("__pid").orderBy("__mid")
    ends = rows.groupBy("__pid").agg(F.max_by(F.struct(key, time), "__mid").alias("last"))
    # these windows run over one row per partition
    before = Window.orderBy("__pid")
    ends = ends.select("__pid", F.lag("last").over(before).alias("carried"))
    last = F.coalesce(F.lag(F.struct(key, time)).over(here), F.col("carried"))
    rows = rows.join(F.broadcast(ends), "__pid").withColumn("__last", last)
    follows = (F.col(f"__last.{key}") == F.col(key)) & (F.col(time) - F.col(f"__last.{time}") <= longest_pause)
    rows = rows.withColumn("__start", F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col("__mid")))
    starts = rows.groupBy("__pid").agg(F.max("__start").alias("start"))
    starts = starts.select("__pid", F.max("start").over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("open"))
    session = F.coalesce(F.max("__start").over(here), F.col("open"))
    return (rows.join(F.broadcast(starts), "__pid").withColumn(out, session)
            .drop("__pid", "__mid", "__last", "__start", "carried", "open"))
