"""Language-model scores of whole texts, from corpus-wide word counts and a piece lattice.

Documents are turned into blocks of about five million words, each with a list of its distinct
words. Only these lists travel: they are summed to corpus counts, every distinct word is
scored once, and the results return to the blocks that hold the word. A very common word is
one row per block, however many documents use it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.piece_lattice import PieceLattice, vocabulary_pieces
from ledgerhawk.llm.storage import prepare, sorted_groups, stored
from ledgerhawk.llm.words import slices, split_words, string_column

BLOCK_BYTES = 28 << 20
#: Documents whose remainder is 1 are held out; all others are learnt from.
FOLDS, HELD_OUT_FOLD = 5, 1
#: Taken off the count of every word; what this frees is shared out by the pieces.
DISCOUNT = 0.75

_BLOCKS = "doc_ids array<long>, held_out array<boolean>, sizes array<int>, tokens binary, size long, words binary"


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather documents into blocks. Of each slice of text only word numbers and distinct words are kept."""
    parts, size = [], 0
    for batch in batches:
        texts = string_column(batch.column(2))
        for rows in slices(texts):
            words = split_words(texts[rows])
            sizes = np.diff(words.first)
            prints, example, places, uses = np.unique(words.hashes(), return_index=True, return_inverse=True, return_counts=True)
            held = batch.column(1)[rows].to_numpy(zero_copy_only=False).astype(bool)
            learnt = np.bincount(places[np.repeat(~held, sizes)], minlength=len(prints))
            parts.append((batch.column(0)[rows].to_pylist(), held, sizes, prints, places.astype(np.uint32), uses, learnt, words.take(example)))
            size += len(words.data)
            if size >= BLOCK_BYTES:
                yield _block(parts)
                parts, size = [], 0
    if parts:
        yield _block(parts)


def _block(parts: list[tuple]) -> pa.RecordBatch:
    """Number the distinct words of all slices of a block; frequent words get small numbers, which pack well."""
    doc_ids, held, sizes, prints, places, uses, learnt, words = zip(*parts, strict=True)
    _, example, same = np.unique(np.concatenate(prints), return_index=True, return_inverse=True)
    order = np.argsort(-np.bincount(same, np.concatenate(uses)), kind="stable")
    number = np.empty(len(order), dtype=np.uint32)
    number[order] = np.arange(len(order), dtype=np.uint32)
    number = number[same]
    counts = np.bincount(number, np.concatenate(learnt), len(order)).astype(np.int64)
    own = np.split(number, np.cumsum([len(p) for p in prints])[:-1])
    tokens = np.concatenate([numbers[place] for numbers, place in zip(own, places, strict=True)])
    rows = pa.RecordBatch.from_arrays([pa.concat_arrays(words).take(pa.array(example[order])), pa.array(counts)], names=["word", "count"])
    return pa.RecordBatch.from_arrays(
        [pa.array([list(chain.from_iterable(doc_ids))], pa.list_(pa.int64())), pa.array([np.concatenate(held)], pa.list_(pa.bool_())),
         pa.array([np.concatenate(sizes)], pa.list_(pa.int32())), pa.array([pa.compress(tokens, codec="zstd", asbytes=True)], pa.binary()),
         pa.array([len(tokens)]), pa.array([_packed_words(rows)], pa.binary())],
        names=["doc_ids", "held_out", "sizes", "tokens", "size", "words"])


def _packed_words(rows: pa.RecordBatch) -> bytes:
    """The distinct words of a block and their training counts as a compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _to_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block and distinct word, with the word's place in the block's list."""
    for batch in batches:
        for block, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for rows in pa.ipc.open_stream(packed.as_buffer()):
                for at in range(0, rows.num_rows, 50_000):
                    part = rows.slice(at, 50_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(part.num_rows, block)), pa.array(np.arange(at, at + part.num_rows)), *part.columns],
                        names=["block", "place", "words", "counts"])


def _to_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the results for the words of each block into one row."""
    for group in sorted_groups(batches, ["block"]):
        yield pa.RecordBatch.from_arrays([group["block"].combine_chunks()[:1], *(pa.array([group[c].to_numpy().tobytes()], pa.binary()) for c in ("n", "score"))],
                                         names=["block", "n", "score"])


def _learnt_lattice(words: DataFrame, tokenizer_json: str) -> PieceLattice:
    """Fit piece scores with one step of expectation maximisation.

    Every distinct word of the training texts counts once: frequent words have edges of their own, so the pieces serve
    rare and new words.
    """
    lattice = PieceLattice(vocabulary_pieces(tokenizer_json))
    shared = words.sparkSession.sparkContext.broadcast(lattice)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.scores))
        for batch in batches:
            total += shared.value.log_probability(batch.column(0), np.ones(batch.num_rows))[1]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "uses"])

    # one row per piece of the vocabulary comes back
    uses = words.where("n > 0").select("word").mapInArrow(expected, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
    counts = np.zeros(len(lattice.scores))
    for row in uses.collect():
        counts[row["piece"]] = row["uses"]
    lattice.learn(counts)
    return lattice


def score_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Score every whole text under a word model and under a piece lattice.

    ``docs`` needs ``doc_id`` (integer) and ``text``; NULL counts as the empty text and other columns are ignored. Documents with
    ``crc32(doc_id) mod 5 = 1`` are held out, the others (also those without doc_id) are learnt from. Tokens are words, lower-cased in
    A-Z, and one end per text. Returns one row per input row:

    * ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (all of them);
    * ``base_score``: log10 probability under word shares with half a count added;
    * ``score``: log10 probability of the text summed over all segmentations of its words. A word can be cut into the pieces of the
      vocabulary, and one that occurs in training is also a piece of its own, weighted by its discounted count.

    ``tokenizer_path`` names a byte-level tokenizer file; the driver reads it.
    """
    spark = docs.sparkSession
    prepare(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held.alias("held_out"), F.col("text").cast("string").alias("text"))
    blocks = stored(rows.mapInArrow(_to_blocks, _BLOCKS).withColumn("block", F.monotonically_increasing_id()))

    uses = blocks.select("block", "words").mapInArrow(_to_uses, "block long, place long, words string, counts long")
    words = stored(uses.groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("n")))
    texts = blocks.select(F.explode("held_out").alias("held_out")).where("not held_out").count()
    known, total = words.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    seen, left = max(total, 1), DISCOUNT * known / total if total else 1.0
    total, known = total + texts, known + (texts > 0)          # the end of a text is a token too
    shared = spark.sparkContext.broadcast(_learnt_lattice(words, tokenizer_json))

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = shared.value.log_probability(batch.column(0))[0] + np.log(left)
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(batch.column(1).to_numpy() - DISCOUNT, 0) / seen)
            score = np.logaddexp(whole, pieces) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)], names=["word", "n", "score"])

    scored = words.mapInArrow(score_words, "word string, n long, score double")
    answers = uses.join(scored, F.col("words") == F.col("word")).select("block", "place", "n", "score")
    tables = (answers.repartition("block").sortWithinPartitions("block", "place")
              .mapInArrow(_to_tables, "block long, n binary, score binary"))
    together = blocks.drop("words").join(tables, "block", "left")
    smooth = np.log10(total + 0.5 * (known + 1)) if total else np.log10(0.5)
    end_base, end_score = np.log10(texts + 0.5) - smooth, np.log10((texts + 0.5) / (total + 1))
    word_share = np.log10(max(total - texts, 0) + 0.5) - np.log10(total + 1)

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head in (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
            n, score = np.frombuffer(head["n"] or b"", dtype=np.int64), np.frombuffer(head["score"] or b"", dtype=np.float64)
            tokens = np.frombuffer(pa.decompress(head["tokens"], decompressed_size=4 * head["size"], codec="zstd", asbytes=True), dtype=np.uint32)
            sizes = np.array(head["sizes"], dtype=np.int64)
            owner = np.repeat(np.arange(len(sizes)), sizes)

            def add(values: np.ndarray) -> np.ndarray:
                return np.bincount(owner, values[tokens], len(sizes)) if len(tokens) else np.zeros(len(sizes))

            yield pa.RecordBatch.from_arrays(
                [pa.array(head["doc_ids"], pa.int64()), pa.array(head["held_out"], pa.bool_()), pa.array(sizes + 1),
                 pa.array(add((n > 0).astype(float)).astype(np.int64) + (texts > 0)), pa.array(np.full(len(sizes), total, dtype=np.int64)),
                 pa.array(add(np.log10(n + 0.5) - smooth) + end_base), pa.array(add(score + word_share) + end_score)],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return together.mapInArrow(score_blocks, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
