"""Benchmark items in training text, found by a BM25 index with block-max WAND.

The test items are the index, and every passage of every document is a query. Scores are
shares of an item's score against itself, so one threshold fits all items. Common words
whose sum can't reach the threshold for any item start no search: a passage is only looked at if its rarer
words, with all common words of some item added, could reach it. Then the largest weights per block of
items tell which blocks to score.

A passage with a high score leaks an item if it also shares enough of its word sequences. Long runs of an item's words
are looked up directly, so a verbatim quote is found whatever the score of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.storage import prepare, stored
from ledgerhawk.llm.words import SIGNS, HashIndex, mix, slices, split_words, string_column

LEAST_SCORE = 0.5
#: What the common words of an item may add up to; the rest must come from rarer ones.
COMMON_SCORE = 0.2
#: Words in a row that must agree to count as shared, and the share of an item's words that must be.
SHARED_RUN, LEAST_SHARED = 3, 0.5
#: With fewer shared words, the share must be reached both before and in the item's last quarter, its answer.
ENOUGH_WORDS = 8
#: So many words of an item in a row are a leak by themselves, as is its whole question if that has ENOUGH_WORDS.
LONG_RUN = 13
K1, B = 1.2, 0.75
BLOCK_ITEMS, SHARD_ITEMS = 16, 20_000


@dataclass
class ItemIndex:
    """Postings of a set of items: for each term the items (and blocks of items) with their weights."""

    terms: HashIndex
    rare: np.ndarray                 # terms that can start a search
    common: np.ndarray               # per item, what its other terms add up to
    rows: np.ndarray                 # first posting of each term, and the end
    items: np.ndarray
    weights: np.ndarray
    block_rows: np.ndarray
    blocks: np.ndarray
    block_weights: np.ndarray
    words: list[np.ndarray]          # hashes of each item's words
    runs: dict[int, tuple[HashIndex, np.ndarray, np.ndarray]]   # per length: long runs, first item of each (and the end), items
    ids: list
    passage: int                     # words in a passage: twice the longest item


def sequences(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``width`` words in a row."""
    total = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width if len(total) else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:len(total) + k]
    return mix(total)


def _question_size(size: int) -> int:
    """Words of an item before its last quarter."""
    return size - max(1, size // 4)


def _long_runs(each: list[np.ndarray]) -> dict[int, tuple[HashIndex, np.ndarray, np.ndarray]]:
    """Runs of words that show a leak by themselves, with the items that hold them, by length."""
    widths = np.array([min(LONG_RUN, _question_size(len(w))) for w in each])
    found = {}
    for width in np.unique(widths[widths >= ENOUGH_WORDS]).tolist():
        own = [(i, np.unique(sequences(each[i], width))) for i in np.flatnonzero(widths == width).tolist()]
        runs, items = np.concatenate([r for _, r in own]), np.repeat([i for i, _ in own], [len(r) for _, r in own])
        order = np.argsort(runs, kind="stable")
        keys, first = np.unique(runs[order], return_index=True)
        found[width] = HashIndex(keys), np.append(first, len(runs)), items[order]
    return found


@dataclass
class ItemStatistics:
    """What the weights of an item depend on beside its own words, taken over all items, however many indexes they fill."""

    items: int                # items with words
    mean_words: float
    most_words: int
    words: HashIndex
    frequency: np.ndarray     # for each of these words the number of items that hold it


def item_statistics(items: DataFrame, shards: int) -> Iterator[ItemStatistics]:
    """Count items, their lengths and the items of each word in Spark; yields one result per shard, with the words of that shard.

    ``items`` needs ``text`` and ``shard``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = string_column(batch.column(0))
            for part in slices(texts):
                found = split_words(texts[part], SIGNS)
                sizes = np.diff(found.first)
                pairs = np.stack((np.repeat(np.arange(len(sizes)), sizes), found.hashes().view(np.int64)), axis=1)
                item, word = np.unique(pairs, axis=0).T
                shard = batch.column(1)[part].to_numpy(zero_copy_only=False)
                # each item also gives one row without a word that holds its length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(shard[item], shard)), pa.array([*word.tolist(), *[None] * len(sizes)], pa.int64()), pa.array(np.append(np.zeros(len(item), dtype=np.int64), sizes))],
                    names=["shard", "word", "words"])

    rows = stored(items.select("text", F.col("shard").cast("long").alias("shard")).mapInArrow(count, "shard long, word long, words long"))
    n, mean, most = rows.where("word is null and words > 0").agg(F.count("*"), F.avg("words"), F.max("words")).first()
    counts = stored(rows.where("word is not null").groupBy("word").agg(F.count("*").alias("n"), F.collect_set("shard").alias("shards")))
    for shard in range(shards):
        own = counts.where(F.array_contains("shards", F.lit(shard).cast("long"))).select("word", "n").toArrow()
        yield ItemStatistics(n, mean or 0.0, most or 0, HashIndex(own["word"].to_numpy().view(np.uint64)), own["n"].to_numpy())


def build_index(ids: list, texts: list[str | None], overall: ItemStatistics) -> ItemIndex | None:
    """Index items by BM25 weights relative to each item's score against itself; items without words are left out."""
    found = split_words(string_column(pa.array(texts, pa.string())), SIGNS)
    hashes = found.hashes()
    each = [hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
    ids, each = [i for i, w in zip(ids, each, strict=True) if len(w)], [w for w in each if len(w)]
    if not each:
        return None
    sizes = np.array([len(w) for w in each])
    item, word = np.repeat(np.arange(len(each)), sizes), np.concatenate(each)
    keys, term = np.unique(word, return_inverse=True)
    pairs, counts = np.unique(term * len(each) + item, return_counts=True)
    term, item = pairs // len(each), pairs % len(each)
    df, holders = np.bincount(term), overall.frequency[overall.words.find(keys)]
    weight = np.log1p((overall.items - holders + 0.5) / (holders + 0.5))[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[item] / overall.mean_words))
    weight = weight / np.bincount(item, weight)[item]
    rows = np.append(0, np.cumsum(df))

    reached, rare = np.zeros(len(each)), np.ones(len(keys), dtype=bool)
    for t in np.argsort(-df, kind="stable").tolist():
        own = slice(rows[t], rows[t + 1])
        if (reached[item[own]] + weight[own] < COMMON_SCORE).all():
            reached[item[own]] += weight[own]
            rare[t] = False

    blocks = item // BLOCK_ITEMS
    block_pairs, first = np.unique(term * (blocks.max() + 1) + blocks, return_index=True)
    block_term = block_pairs // (blocks.max() + 1)
    return ItemIndex(
        HashIndex(keys), rare, reached, rows, item, weight, np.searchsorted(block_term, np.arange(len(keys) + 1)), blocks[first],
        np.maximum.reduceat(weight, first), each, _long_runs(each), ids, 2 * overall.most_words)


def _postings(rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The places of all postings of some terms."""
    size = rows[terms + 1] - rows[terms]
    ends = np.cumsum(size)
    return np.repeat(rows[terms] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


def search(index: ItemIndex, terms: np.ndarray) -> list[tuple[int, float]]:
    """All items whose score for a passage with these distinct terms reaches the threshold."""
    at = _postings(index.block_rows, terms)
    bound = np.bincount(index.blocks[at], index.block_weights[at])
    promising = bound >= LEAST_SCORE - 1e-9
    if not promising.any():
        return []
    at = _postings(index.rows, terms)
    at = at[promising[index.items[at] // BLOCK_ITEMS]]
    score = np.bincount(index.items[at], index.weights[at])
    return [(int(i), float(score[i])) for i in np.flatnonzero(score >= LEAST_SCORE - 1e-9)]


def promising_passages(index: ItemIndex, terms: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The passages of some texts whose rarer terms leave the threshold in reach, as text and place numbers.

    A passage begins every half passage length, so each item lies within one.
    """
    at = np.flatnonzero((terms >= 0) & index.rare[terms])
    text = np.searchsorted(first, at, side="right") - 1
    place = (at - first[text]) // (index.passage // 2)
    places, kinds = len(terms) + 1, len(index.rare)
    inner = place > 0
    code = np.concatenate((text * places + place, (text * places + place - 1)[inner]))
    pairs = np.unique(code * kinds + np.concatenate((terms[at], terms[at][inner])))
    code, term = pairs // kinds, pairs % kinds
    posting, items = _postings(index.rows, term), len(index.ids)
    found, inverse = np.unique(np.repeat(code, index.rows[term + 1] - index.rows[term]) * items + index.items[posting], return_inverse=True)
    score = np.bincount(inverse, index.weights[posting], len(found)) + index.common[found % items]
    code = np.unique(found[score >= LEAST_SCORE - 1e-9] // items)
    return code // places, code % places


def _leaks(index: ItemIndex, words: np.ndarray, terms: np.ndarray) -> dict[int, float]:
    """Items that leak into one passage by their score and shared words, with their scores."""
    return {item: score for item, score in search(index, np.unique(terms[terms >= 0])) if _held(index.words[item], words)}


def _held(item: np.ndarray, passage: np.ndarray) -> bool:
    """Whether a passage shares enough of an item's words, in runs that may lie apart, so a changed word costs only its neighbours."""
    width = min(SHARED_RUN, len(item))
    runs = np.isin(sequences(item, width), sequences(passage, width))
    shared = np.zeros(len(item), dtype=bool)
    for k in range(width):
        shared[k:len(runs) + k] |= runs
    if shared.sum() >= ENOUGH_WORDS:
        return bool(shared.mean() >= LEAST_SHARED)
    cut = _question_size(len(item))
    return all(part.mean() >= LEAST_SHARED for part in (shared[:cut], shared[cut:]) if len(part))


def quoted_items(index: ItemIndex, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    """Items of which a long run stands in some texts, as text, place of the passage and item."""
    found = []
    for width, (runs, rows, items) in index.runs.items():
        run = runs.find(sequences(words, width))
        at = np.flatnonzero(run >= 0)
        text = np.searchsorted(first, at, side="right") - 1
        inside = at + width <= first[text + 1]
        at, text = at[inside], text[inside]
        size = rows[run[at] + 1] - rows[run[at]]
        place = (at - first[text]) // (index.passage // 2)
        found.append(np.stack((np.repeat(text, size), np.repeat(place, size), items[_postings(rows, run[at])]), axis=1))
    return [tuple(r) for r in np.unique(np.concatenate(found), axis=0).tolist()] if found else []


def _score(index: ItemIndex, item: int, terms: np.ndarray) -> float:
    """The score of one item for a passage."""
    at = _postings(index.rows, np.unique(terms[terms >= 0]))
    return float(index.weights[at[index.items[at] == item]].sum())


def find_leaks(docs: DataFrame, items: DataFrame, shard_items: int = SHARD_ITEMS) -> DataFrame:
    """Find the documents that hold benchmark items, or large parts of them.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are ignored. Returns one row
    per document and item, whose letters may differ in case and whose words in the signs around them: ``doc_id``, ``item_id`` and ``score`` (share of the item's own BM25 score in the best passage). An item is
    held if a passage has half of its score and half of its words in runs of three or more; an item or quote of under eight words needs
    half of the item's last quarter, the answer, too. Thirteen words of an item in a row, or its whole question of eight or more, are enough whatever the score. NULL, empty and
    blank texts and items match nothing; repeated rows are reported as often as they occur. Items are indexed
    about ``shard_items`` at a time, so what each task holds is bounded, and each such index sees all documents. Weights and passages are
    those of all items together, so results don't depend on this number.
    """
    prepare(docs.sparkSession)
    items = stored(items.select(F.col("item_id").cast("long").alias("item_id"), F.lower(F.col("text").cast("string")).alias("text"))
                   .withColumn("n", F.monotonically_increasing_id()).distinct())
    shards = max(1, -(-items.count() // shard_items))
    items = stored(items.withColumn("shard", F.pmod(F.xxhash64("n"), F.lit(shards))))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.col("text").cast("string")).alias("text"))
    found = None
    for shard, overall in enumerate(item_statistics(items, shards)):
        rows = items.where(F.col("shard") == shard).orderBy("item_id", "text").collect()
        part = _search_all(docs, build_index([r["item_id"] for r in rows], [r["text"] for r in rows], overall))
        found = part if found is None else found.union(part)
    return found


def _search_all(docs: DataFrame, index: ItemIndex | None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            if index is None:
                continue
            texts = string_column(batch.column(1))
            for part in slices(texts):
                words = split_words(texts[part], SIGNS)
                hashes = words.hashes()
                terms = index.terms.find(hashes)
                best: dict[tuple[int, int], float] = {}

                def passage(text: int, place: int, first: np.ndarray = words.first) -> slice:
                    start = first[text] + place * (index.passage // 2)
                    return slice(start, min(start + index.passage, first[text + 1]))

                for text, place in zip(*(x.tolist() for x in promising_passages(index, terms, words.first)), strict=True):
                    own = passage(text, place)
                    for item, score in _leaks(index, hashes[own], terms[own]).items():
                        best[text, item] = max(score, best.get((text, item), 0.0))
                for text, place, item in quoted_items(index, hashes, words.first):
                    for start in {place, max(place - 1, 0)}:
                        best[text, item] = max(_score(index, item, terms[passage(text, start)]), best.get((text, item), 0.0))
                rows = [(part.start + text, index.ids[item], score) for (text, item), score in best.items()]
                if rows:
                    at, item, score = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(item, pa.int64()), pa.array(score, pa.float64())],
                                                     names=["doc_id", "item_id", "score"])

    return docs.mapInArrow(search_batches, "doc_id long, item_id long, score double")
