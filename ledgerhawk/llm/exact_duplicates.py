"""Exact duplicates by content-defined chunk recipes.

A text is cut where a rolling hash of its last 32 bytes meets a fixed pattern, so equal
passages give equal chunks wherever they stand. Each distinct chunk is compared byte
by byte with the others of its 64-bit print once and so gets a verified identifier. Texts
are then compared by their ordered identifier lists, which are a few hundred times
shorter than the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.storage import prepare, stored
from ledgerhawk.llm.words import LOWER, slices, string_column, text_bytes

#: A cut falls after one byte in 2**CUT_BITS on average; no chunk is longer than LONGEST bytes.
CUT_BITS, WINDOW, LONGEST = 11, 32, 1 << 16

_GEAR = np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    """Where the chunks of each text end; ``offsets`` are the texts' bounds in ``data``."""
    rolling = _GEAR[data]
    step = 1
    while step < WINDOW:
        shifted = rolling.copy()
        shifted[step:] += rolling[:-step] << np.uint32(step)
        rolling, step = shifted, step * 2
    cuts = np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1
    first = np.searchsorted(cuts, offsets[:-1] + WINDOW)  # the window must lie within the text
    last = np.searchsorted(cuts, offsets[1:])
    found = []
    for start, end, a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), first.tolist(), last.tolist(), strict=True):
        ends, at = [], start
        for cut in [*cuts[a:b].tolist(), end]:
            ends.extend(range(at + LONGEST, cut, LONGEST))
            if cut > start:
                ends.append(cut)
            at = cut
        found.append(ends)
    return found


def _chunks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[tuple[bytes, list[bytes]]]]]:
    for batch in batches:
        texts = string_column(batch.column(column))
        for part in slices(texts):
            raw, offsets = text_bytes(texts[part])
            data = LOWER[raw]
            rows = []
            whole = data.tobytes()
            for start, ends in zip(offsets[:-1].tolist(), chunk_ends(data, offsets), strict=True):
                end = ends[-1] if ends else start
                rows.append((whole[start:end], [whole[a:b] for a, b in zip([start, *ends], ends, strict=False)]))
            yield batch.slice(part.start, part.stop - part.start), rows


def _print(chunk: bytes, bits: int) -> int:
    value = int.from_bytes(hashlib.blake2b(chunk, digest_size=8).digest(), "little", signed=True)
    return value if bits == 64 else value % (1 << bits)


def exact_duplicates(docs: DataFrame, print_bits: int = 64) -> DataFrame:
    """Find texts that are equal after lower-casing A-Z, and keep the largest doc_id of each group.

    ``docs`` needs ``doc_id`` (integer) and ``text``; NULL counts as the empty text and other
    columns are ignored. Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``
    (rows with this text), ``kept`` and ``text_sha256`` of the lower-cased text. Repeated rows of
    one doc_id share their decision. A row without doc_id is kept only if no equal text has one.

    Prints that stand for several different chunks are told apart by numbers; with 64 bits,
    n chunks give about n * n / 2**65 of them, so this list stays tiny. ``print_bits`` shortens the
    prints to try that out.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def texts_to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _chunks(batches, 0):
            chunks = list({chunk for _, own in rows for chunk in own})
            yield pa.RecordBatch.from_arrays([pa.array([_print(c, print_bits) for c in chunks], pa.int64()), pa.array(chunks, pa.binary())],
                                             names=["print", "chunk"])

    chunks = docs.select("text").mapInArrow(texts_to_chunks, "print long, chunk binary").distinct()
    sizes = stored(chunks.select("print", F.xxhash64("chunk").alias("other"), F.length("chunk").alias("size")))
    clashing = sizes.groupBy("print").count().where("count > 1").select("print")
    numbers: dict[int, dict[bytes, int]] = {}
    if not clashing.isEmpty():
        for row in chunks.join(clashing, "print").orderBy("print", "chunk").toLocalIterator():
            own = numbers.setdefault(row["print"], {})
            own[bytes(row["chunk"])] = len(own)

    def texts_to_recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _chunks(batches, 1):
            recipes = []
            for _, own in rows:
                prints = [_print(c, print_bits) for c in own]
                variants = [numbers[p][c] if p in numbers else 0 for p, c in zip(prints, own, strict=True)]
                recipes.append(np.array([prints, variants], dtype=np.int64).T.tobytes())
            digests = [hashlib.sha256(text).hexdigest() for text, _ in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(recipes, pa.binary()), pa.array(digests, pa.string())],
                                             names=["doc_id", "recipe", "text_sha256"])

    recipes = stored(docs.mapInArrow(texts_to_recipes, "doc_id long, recipe binary, text_sha256 string"))
    groups = stored(recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
