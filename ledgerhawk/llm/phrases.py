"""Phrases whose words occur together far more often than apart.

Frequent phrases are found by dynamic itemset counting. The texts lie in shards that
are read in turn, round and round. Single words are counted from the start. A longer phrase
is counted from the moment when both phrases that lack its first or last word have
reached the threshold, and for one full cycle, so that it meets every shard once.
Short and long phrases are thus counted in the same scans.

Which phrases have reached the threshold is sent to the tasks as a bit table of fixed
size. A phrase that shares a bit with a frequent one may be counted in vain,
but none is missed. A last scan counts the frequent phrases by their text, which makes the figures exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.llm.storage import prepare, scratch_folder, stored
from ledgerhawk.llm.words import mix, slices, split_words, string_column

SHARDS = 3
#: Bits of the table of frequent phrases (16 MB), built in pieces as long as Spark's bitmap aggregate makes them.
TABLE_BITS, PIECE_BITS = 1 << 27, 1 << 15
#: Distinct phrases that a task holds before it hands its counts on.
HELD = 1 << 21

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[10, 11, 12, 13, *b".,;:!?"]] = True
_BLANK = _BREAKS.copy()
_BLANK[[9, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than by chance.

    Needs ``text`` and ``lang``; other columns are ignored. A-Z are lower-cased, and phrases don't
    reach over ``. , ; : ! ?`` or line ends. A phrase has 2 to ``longest`` words and occurs at
    least ``least`` times in its language; a NULL language is ``und``, NULL and empty
    texts have no words. It is cut in two where the parts explain it best. Phrases that only occur
    inside one longer phrase are left out. Returns ``lang``, ``rank``, ``phrase``, its count ``a``, those of the
    two parts ``l`` and ``r``, the language's words ``n``, and ``score``, 1000 a n / (l r) rounded down.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text",
                       (F.monotonically_increasing_id() % SHARDS).cast("int").alias("shard")).where("text is not null")
    with scratch_folder(spark, "phrase-shards") as path:
        rows.write.partitionBy("shard").parquet(path)
        shards = spark.read.schema(rows.schema).parquet(path)
        table = spark.sparkContext.broadcast(count_phrases(shards, least, longest))
        counted = stored(named_phrases(shards, table, longest).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(f"n >= {least} or words = 0"))
    return _scored(counted, top)


def count_phrases(shards: DataFrame, least: int, longest: int) -> np.ndarray:
    """A bit table that holds every phrase with ``least`` occurrences, by cyclic scans of the shards.

    After each scan the counts of the last full cycle are added up. A phrase is active in one
    cycle only, so its sum is the count since it became active. Almost all phrases are rare, so
    counts of a shard below ``kept`` are not stored. A phrase with ``least`` occurrences is stored for
    one shard at least, and its sum lacks less than ``kept`` for each other one.
    """
    kept = max(1, least // (2 * SHARDS))
    reached = least - (SHARDS - 1) * (kept - 1)
    context = shards.sparkSession.sparkContext
    tables = [np.zeros(TABLE_BITS // 8, dtype=np.uint8)]
    recent: list[DataFrame] = []
    step = 0
    while step < SHARDS or not np.array_equal(tables[0], tables[-1]):
        # a phrase whose parts were frequent a full cycle ago has been counted
        now, before = context.broadcast(tables[-1]), context.broadcast(tables[0] if step >= SHARDS else None)
        shard = shards.where(F.col("shard") == step % SHARDS).select("lang", "text")

        def count(batches, words=step < SHARDS):
            return _count_active(batches, words, now.value, before.value, longest)

        counts = shard.mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= kept)
        recent = [*recent, stored(counts)][-SHARDS:]
        tables = [*tables, tables[-1] | _bit_table(recent, reached)][-SHARDS - 1:]
        now.destroy()
        before.destroy()
        step += 1
    return tables[-1]


def _bit_table(counts: list[DataFrame], enough: int) -> np.ndarray:
    total = counts[0]
    for more in counts[1:]:
        total = total.union(more)
    place = F.col("phrase").bitwiseAND(TABLE_BITS - 1)
    reached = total.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= enough)
    pieces = reached.groupBy(F.floor(place / PIECE_BITS).alias("piece")).agg(F.bitmap_construct_agg(place % PIECE_BITS).alias("bits"))
    table = np.zeros(TABLE_BITS // 8, dtype=np.uint8)
    for piece, bits in pieces.collect():
        table[piece * PIECE_BITS // 8:(piece + 1) * PIECE_BITS // 8] = np.frombuffer(bits, dtype=np.uint8)
    return table


def _holds(table: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    place = phrases & np.uint64(TABLE_BITS - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _phrases(words, codes: np.ndarray, longest: int, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, first words and hashes of the phrases that ``wanted`` lets through, by growing length.

    ``wanted(length, first words, hashes)`` says which phrases are yielded, and which are
    frequent and so may be part of a longer one.
    """
    breaks = np.cumsum(_BREAKS[words.data])[words.starts]
    doc = np.searchsorted(words.first, np.arange(len(words.starts)), side="right") - 1
    piece = breaks + doc  # grows at every break and at every new text
    single = words.hashes()
    place, sums = np.arange(len(single)), single
    for length in range(1, longest + 1):
        hashes = mix(sums + codes[doc[place]] * np.uint64(2 * length + 1))
        take, frequent = wanted(length, place, hashes)
        yield length, place[take], hashes[take]
        # a longer phrase needs a frequent one here and at the next word, in the same piece
        here = np.flatnonzero(frequent[:-1] & frequent[1:] & (place[1:] == place[:-1] + 1))
        here = here[piece[place[here]] == piece[np.minimum(place[here] + length, len(piece) - 1)]]
        sums = sums[here] * _BASE + single[np.minimum(place[here] + length, len(single) - 1)]
        place = place[here]
        if not len(place):
            return


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The words of slices of the texts, with the language and its code for each text."""
    for batch in batches:
        texts, langs = string_column(batch.column("text")), batch.column("lang")
        for rows in slices(texts):
            size = rows.stop - rows.start
            coded = langs.slice(rows.start, size).dictionary_encode()
            names = coded.dictionary.to_pylist()
            codes = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in names], dtype=np.uint64)
            words = split_words(texts.slice(rows.start, size), _BLANK)
            if len(words.starts):
                yield words, coded.indices.to_numpy(), names, codes


def _count_active(batches, count_words: bool, now: np.ndarray, before: np.ndarray | None, longest: int) -> Iterator[pa.RecordBatch]:
    """Hash and count of the active phrases of a shard."""
    held, size = [], 0
    for words, lang, _, codes in _texts(batches):
        done = np.zeros(len(words.starts) + 1, dtype=bool)

        def wanted(length, place, hashes):
            # a phrase was counted a cycle ago only if all its parts were in the table then: one bit alone may be another phrase's
            counted = np.full(len(place), True) if length == 1 else done[place] & done[place + 1]
            done[:] = False
            if before is not None:
                done[place] = counted & _holds(before, hashes)
            return np.full(len(place), count_words) if length == 1 else ~counted, _holds(now, hashes)

        for _, _, hashes in _phrases(words, codes[lang], longest, wanted):
            held.append(np.unique(hashes, return_counts=True))
            size += len(held[-1][0])
        if size > HELD:
            held = [_merged(held)]
            size = len(held[0][0])
            if size > HELD // 2:
                yield from _count_rows(held)
                held, size = [], 0
    if size:
        yield from _count_rows([_merged(held)])


def _merged(held: list) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = (np.concatenate(part) for part in zip(*held))
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes[new], np.add.reduceat(counts, new)


def _count_rows(held: list) -> Iterator[pa.RecordBatch]:
    (hashes, counts), = held
    for at in range(0, len(hashes), 1 << 16):
        yield pa.record_batch({"phrase": hashes[at:at + (1 << 16)].view(np.int64), "n": counts[at:at + (1 << 16)].astype(np.int64)})


_COUNTED = "lang string, phrase string, words int, n long"


def named_phrases(shards: DataFrame, table: Broadcast, longest: int) -> DataFrame:
    """Counts of the frequent phrases by their text, to be added up.

    Every task sends each phrase that it meets, so there are no more tasks than cores.
    """
    texts = shards.select("lang", "text").coalesce(shards.sparkSession.sparkContext.defaultParallelism)
    return texts.mapInArrow(lambda batches: _name_phrases(batches, table.value, longest), _COUNTED)


def _name_phrases(batches, frequent: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Text and count of the frequent phrases; the empty phrase counts all words of a language."""
    totals: dict[str, int] = {}
    # sorted hashes, their counts, and which of the texts found so far is theirs
    known, counts, own = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    texts: list[pa.RecordBatch] = []

    def rows():
        n = np.empty(len(own), np.int64)
        n[own] = counts
        if texts:
            yield from pa.Table.from_batches(texts).append_column("n", pa.array(n)).combine_chunks().to_batches(max_chunksize=1 << 16)

    for words, lang, langs, codes in _texts(batches):
        for name, n in zip(langs, np.bincount(lang, np.diff(words.first), len(langs)).astype(np.int64).tolist()):
            totals[name] = totals.get(name, 0) + n
        doc = np.searchsorted(words.first, np.arange(len(words.starts)), side="right") - 1

        def wanted(length, place, hashes):
            return (held := _holds(frequent, hashes)), held

        new = []
        for length, place, hashes in _phrases(words, codes[lang], longest, wanted):
            keys, first, n = np.unique(hashes, return_index=True, return_counts=True)
            at = np.searchsorted(known, keys)
            there = np.append(known, np.uint64(0))[at] == keys
            there &= at < len(known)
            counts[at[there]] += n[there]
            first = place[first[~there]]
            if len(first):
                phrase = words.take(first)
                if length > 1:
                    phrase = pc.binary_join_element_wise(phrase, *(words.take(first + k) for k in range(1, length)), " ")
                texts.append(pa.record_batch({"lang": pa.array(langs, pa.string()).take(pa.array(lang[doc[first]])), "phrase": phrase,
                                              "words": pa.array(np.full(len(first), length, np.int32))}))
                new.append((keys[~there], n[~there]))
        if new:
            keys, n = (np.concatenate(part) for part in zip(*new))
            known, counts, own = np.append(known, keys), np.append(counts, n), np.append(own, len(own) + np.arange(len(keys)))
            order = np.argsort(known, kind="stable")
            known, counts, own = known[order], counts[order], own[order]
        if len(known) > HELD // 2:
            yield from rows()
            known, counts, own, texts = known[:0], counts[:0], own[:0], []
    yield from rows()
    yield pa.record_batch({"lang": pa.array(list(totals), pa.string()), "phrase": pa.array([""] * len(totals), pa.string()),
                           "words": pa.array([0] * len(totals), pa.int32()), "n": pa.array(list(totals.values()), pa.int64())})


def _scored(counted: DataFrame, top: int) -> DataFrame:
    """Cut, score, filter and rank counted phrases."""
    total = counted.where("words = 0").select("lang", F.col("n").alias("total"))
    parts = counted.where("words > 0").select("lang", "phrase", "n")
    long = counted.where("words > 1").withColumn("word", F.split("phrase", " "))
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")

    def part(start, length):
        return F.array_join(F.slice("word", start, length), " ")

    cuts = long.select("lang", "phrase", "n", "words", "word", cut).select(
        "lang", "phrase", F.col("n").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(total, "lang")
    # whole numbers of up to 38 digits, as products may pass 64 bits
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(total as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "total")).alias("best"))

    # if a phrase only occurs inside a longer one, it only occurs inside one with a single word more
    inner = [long.where("words > 2").select("lang", part(F.lit(start), F.col("words") - 1).alias("phrase"), F.col("n").alias("a")) for start in (1, 2)]
    inner = inner[0].union(inner[1]).distinct()
    rows = best.select("lang", "phrase", "best.*").join(inner, ["lang", "phrase", "a"], "left_anti")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # first within parts of a language, so that no task ranks a whole one
    some = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    rows = rows.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return rows.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
