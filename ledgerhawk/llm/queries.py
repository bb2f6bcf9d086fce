"""Jobs over the corpus tables: each reads whole tables and returns the full result of one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.llm.benchmark_leaks import find_leaks
from ledgerhawk.llm.exact_duplicates import exact_duplicates
from ledgerhawk.llm.near_duplicates import near_duplicates
from ledgerhawk.llm.periodic_runs import collapse_runs
from ledgerhawk.llm.personal_data import find_personal_data
from ledgerhawk.llm.phrases import mine_phrases
from ledgerhawk.llm.secret_scan import scan_secrets
from ledgerhawk.llm.source_mix import mix_sources
from ledgerhawk.llm.spans import span_text
from ledgerhawk.llm.text_quality import judge_quality
from ledgerhawk.llm.text_scores import score_texts
from ledgerhawk.llm.token_files import default_tokenizer, token_digests, write_token_files
from ledgerhawk.llm.url_filter import judge_urls
from ledgerhawk.llm.vector_search import nearest_vectors
from ledgerhawk.session import new_run_dir


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _found(rows: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per kind, a digest of the places of these kinds, and all places as text."""
    def count(kind: str) -> Column:
        return F.size(kind).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", *map(count, kinds), F.sha2(span_text(F.col("base_spans")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where personal data stands in each document."""
    return _found(find_personal_data(_documents(spark, tables)), ("email", "ip", "card", "phone"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Perplexity of each document, the limit of its language, and whether it is accepted."""
    docs = _documents(spark, tables).select("doc_id", "lang", "text")
    judged = judge_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"), keep_text=False)
    return judged.select("doc_id", "lang", "words", "perplexity", "excess", "most_excess", "accepted")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one stays."""
    return near_duplicates(_documents(spark, tables))


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    return exact_duplicates(_documents(spark, tables))


def text_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of each document under language models learnt from the training part."""
    return score_texts(_documents(spark, tables), default_tokenizer())


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold items of the benchmark, one row per document and item."""
    return find_leaks(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents, read the files back, and return place and digest of each document."""
    path = new_run_dir(spark, "token-files")
    write_token_files(_documents(spark, tables), path, default_tokenizer())
    return token_digests(spark, path)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix takes, with the size and target of its source."""
    return mix_sources(_documents(spark, tables)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Where secrets stand in each document."""
    return _found(scan_secrets(_documents(spark, tables)), ("assign", "access", "hex"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language whose parts meet far more often than by chance."""
    return mine_phrases(_documents(spark, tables))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, the one that repeats most, and digests of all runs and of the text without repeats."""
    def more_repeats(best: Column, run: Column) -> Column:
        better = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(better, run).otherwise(best)

    rows = collapse_runs(docs)
    none = F.lit(None).cast("struct<start long, length long, period long>")
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = rows.withColumn("best", F.reduce("runs", none, more_repeats))
    return rows.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*", F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
                       F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)
