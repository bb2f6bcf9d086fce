"""Prepare a training corpus: clean it, deduplicate it, keep it apart from benchmarks, mix it, and write token ids.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables)`` and works on all documents that the one
before kept; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.llm.benchmark_leaks import find_leaks
from ledgerhawk.llm.near_duplicates import near_duplicates
from ledgerhawk.llm.source_mix import mix_sources
from ledgerhawk.llm.text_quality import judge_quality
from ledgerhawk.llm.token_files import default_tokenizer, token_digests, write_token_files
from ledgerhawk.session import new_run_dir


def _plain_names(docs: DataFrame, *needed: str) -> DataFrame:
    """Number all columns that a step doesn't need, so that they can't clash with the ones it adds."""
    return docs.toDF(*[name if name in needed else f"column_{k}" for k, name in enumerate(docs.columns)])


def _identity() -> Column:
    """``doc_id``, or where it is NULL a large number made from the text, so that equal texts share it."""
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62)))


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select(_identity().alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents that are not in ``dropped``, a result for identified documents."""
    plain = _plain_names(docs, "doc_id", "text")
    keys = dropped.select(F.col("doc_id").alias("identity")).distinct()
    kept = plain.withColumn("identity", _identity()).join(keys.hint("shuffle_hash"), "identity", "left_anti")
    return kept.select(*plain.columns).toDF(*docs.columns)


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose perplexity is far above that of trusted ones, and those without words.

    Each row is judged by itself, also repeated ones and those without ``doc_id``.
    """
    plain = _plain_names(docs, "doc_id", "text", "lang")
    judged = judge_quality(plain, spark.read.parquet(f"{tables}/labels.parquet"))
    return judged.where("accepted").select(*plain.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest ``doc_id``.

    Rows without ``doc_id`` come last. Rows that share a ``doc_id`` stay or go together, and so do equal texts without one.
    """
    return _without(docs, near_duplicates(_identified(docs)).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item; rows that share a ``doc_id`` stay or go together."""
    return _without(docs, find_leaks(_identified(docs), spark.read.parquet(f"{tables}/benchmark.parquet")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares.

    Every row counts as a document of its own, also repeated ones and those without ``doc_id``. Documents without words are left out.
    """
    plain = _plain_names(docs, "doc_id", "text", "source")
    mixed = mix_sources(plain, keep=tuple(c for c in plain.columns if c not in ("doc_id", "source"))).where("copies > 0 and size > 0")
    return mixed.select(*plain.columns, F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*plain.columns).toDF(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the token ids in ascending doc_id order; returns the place, length and digest of each document in the files.

    Rows without ``doc_id`` come first, NULL counts as the empty text, and repeated rows are written as often as they occur.
    """
    path = new_run_dir(spark, "corpus-tokens")
    write_token_files(docs, path, default_tokenizer())
    return token_digests(spark, path)


STAGES = [
    ("reject_low_quality", reject_low_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix_to_targets", mix_to_targets),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents. Each result is stored and read again, so no stage repeats an earlier one."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = new_run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
