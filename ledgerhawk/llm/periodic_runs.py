"""Stretches of a text that repeat the same few words over and over.

A run with period q keeps its words equal at distance q. Any run that repeats its
period four times covers a point of a grid with spacing 3 q, so trying each
period only at its own grid points finds all runs with n log n comparisons. Each
comparison asks how far the text agrees with itself q words later, forwards and
backwards. These common extensions come from a suffix order of the few positions that lie
in a difference cover: any two positions, moved on by the same few words, both
reach the cover, where a sparse table of common prefixes answers at once.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.storage import prepare
from ledgerhawk.llm.words import mix, slices, split_words, string_column, text_bytes

#: Every distance is the difference of two members of the cover modulo the cycle.
CYCLE, COVER = 13, (0, 1, 3, 9)
#: Repeats of its period and words that a run has at least.
LEAST_REPEATS, LEAST_WORDS = 4, 6
#: Grid points compared at a time.
POINTS = 1 << 20

_RUNS = "array<struct<start long, length long, period long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of each document, and its text with each run cut down to its first period.

    Needs ``doc_id`` and ``text``; other columns are ignored. Words are what stands between
    blanks and the control characters 9 to 13; case matters. Returns one row per input row:
    ``doc_id``, ``runs`` (first word counted from 0, length and smallest period in words, by start,
    then period) and ``collapsed`` (the words left, joined by single spaces). A run has at
    least 6 words and 4 periods, and neither neighbour continues it. Texts that are
    NULL or without words have no runs and collapse to the empty text.
    """
    prepare(docs.sparkSession)
    schema = docs.select("doc_id").schema.add("runs", _type_of(docs, _RUNS)).add("collapsed", "string")
    return docs.select("doc_id", "text").mapInArrow(_collapse_batches, schema)


def _type_of(df: DataFrame, ddl: str):
    return df.select(F.lit(None).cast(ddl).alias("x")).schema["x"].dataType


def _collapse_batches(batches):
    for batch in batches:
        texts = string_column(batch.column("text"))
        for rows in slices(texts):
            some = texts.slice(rows.start, rows.stop - rows.start)
            runs, collapsed = _collapse(some)
            ids = batch.column("doc_id").slice(rows.start, rows.stop - rows.start)
            yield pa.record_batch({"doc_id": ids, "runs": runs, "collapsed": collapsed})


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    raw, _ = text_bytes(texts)
    words = replace(split_words(texts), data=raw)
    doc, start, end, period = find_runs(words.hashes(), words.first)
    inner = start - words.first[doc]
    runs = pa.ListArray.from_arrays(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32),
                                    pa.StructArray.from_arrays([inner, end - start, period], fields=list(_RUN)))
    # words covered by a run after its first period
    depth = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    kept = np.flatnonzero(np.cumsum(depth)[:-1] == 0)
    return runs, _joined(raw, words, kept)


def _joined(raw: np.ndarray, words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    out = np.append(raw, np.uint8(0))
    edges = np.zeros(len(raw) + 2, dtype=np.int8)
    edges[words.starts[kept]] += 1
    edges[words.ends[kept]] -= 1
    taken = np.cumsum(edges[:-1], dtype=np.int8) > 0
    owner = np.searchsorted(words.first, kept, side="right")
    followed = words.ends[kept[:-1]][owner[:-1] == owner[1:]]
    out[followed] = 32
    taken[followed] = True
    sizes = np.concatenate([[0], np.cumsum(taken)])[words.offsets]
    return pa.LargeStringArray.from_buffers(len(words.offsets) - 1, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(out[taken])).cast(pa.string())


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word, word after the last, and period of each run, sorted in this order but period last.

    ``words`` holds the word hashes of all texts end to end; text ``i`` begins at ``first[i]``.
    """
    count = np.diff(first)
    texts = len(count)
    # a value of its own before, between and after the texts stops every comparison
    at = np.arange(len(words)) + np.repeat(np.arange(1, texts + 1), count)
    line = mix(np.arange(1, len(words) + texts + 2, dtype=np.uint64) << np.uint64(40))
    line[at] = words
    begin = first[:-1] + np.arange(1, texts + 1)
    forwards, backwards = CommonExtension(line), CommonExtension(line[::-1].copy())
    found = [np.zeros((4, 0), dtype=np.int64)]
    longest = count // LEAST_REPEATS
    doc = np.repeat(np.arange(texts), longest)
    period = np.arange(len(doc)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    points = -(-(count[doc] - period) // (3 * period))
    total = np.cumsum(points)
    done = 0
    while done < len(doc):
        before = total[done - 1] if done else 0
        stop = max(done + 1, int(np.searchsorted(total, before + POINTS, side="right")))
        n = points[done:stop]
        q = np.repeat(period[done:stop], n)
        d = np.repeat(doc[done:stop], n)
        i = begin[d] + 3 * q * (np.arange(len(q)) - np.repeat(np.cumsum(n) - n, n))
        same = line[i] == line[i + q]
        i, q, d = i[same], q[same], d[same]
        back = backwards.length(len(line) - i, len(line) - i - q)
        ahead = forwards.length(i, i + q)
        enough = back + ahead + q >= np.maximum(LEAST_WORDS, LEAST_REPEATS * q)
        i, q, d, back, ahead = (x[enough] for x in (i, q, d, back, ahead))
        found.append(np.stack([d, i - back - d - 1, i + q + ahead - d - 1, q]))
        done = stop
    d, s, e, q = np.concatenate(found, axis=1)
    # a stretch found with several periods has the smallest of them
    order = np.lexsort((q, e, s, d))
    d, s, e, q = d[order], s[order], e[order], q[order]
    new = np.ones(len(d), dtype=bool)
    new[1:] = (s[1:] != s[:-1]) | (e[1:] != e[:-1])
    d, s, e, q = d[new], s[new], e[new], q[new]
    order = np.lexsort((q, s, d))
    return d[order], s[order], e[order], q[order]


class CommonExtension:
    """How many words from two positions on are equal, for many pairs at once."""

    def __init__(self, line: np.ndarray):
        self.line = line
        self.ordered = False
        member = np.zeros(CYCLE, dtype=bool)
        member[list(COVER)] = True
        self.member = member
        # words until both positions are in the cover, by their places in the cycle
        a, b, step = np.ogrid[:CYCLE, :CYCLE, :CYCLE]
        self.wait = (member[(a + step) % CYCLE] & member[(b + step) % CYCLE]).argmax(axis=2)

    def length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        wait = self.wait[a % CYCLE, b % CYCLE]
        equal = self._compare(a, b, wait)
        far = np.flatnonzero(equal == wait)
        if len(far):
            if not self.ordered:
                self._order()
            x, y = a[far] + wait[far], b[far] + wait[far]
            blocks = self._common_blocks(x, y) * CYCLE
            equal[far] += blocks + self._compare(x + blocks, y + blocks, np.full(len(far), CYCLE))
        return equal

    def _compare(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, up to ``limit``, word by word."""
        equal = np.zeros(len(a), dtype=np.int64)
        going = np.flatnonzero(limit > 0)
        step = 0
        while len(going):
            going = going[self.line[a[going] + step] == self.line[b[going] + step]]
            step += 1
            equal[going] = step
            going = going[limit[going] > step]
        return equal

    def _order(self) -> None:
        """Sort the covered suffixes by blocks of one cycle of words, doubling the compared length."""
        n = len(self.line)
        positions = np.flatnonzero(self.member[np.arange(n) % CYCLE])
        padded = np.concatenate([self.line, mix(np.arange(1, CYCLE + 1, dtype=np.uint64))])
        block = np.zeros(len(positions), dtype=np.uint64)
        for k in range(CYCLE):
            block = block * np.uint64(0x9E3779B97F4A7C15) + padded[positions + k]
        self.sample = np.cumsum(self.member[np.arange(n) % CYCLE]) - 1
        rank = np.unique(mix(block), return_inverse=True)[1].astype(np.int64)
        levels, jump = [rank], len(COVER)
        # the suffix one cycle on lies as many places on in the list as the cover has members
        while rank.max() + 1 < len(rank):
            after = np.full(len(rank), -1, dtype=np.int64)
            after[:-jump] = rank[jump:]
            rank = np.unique(rank * (len(rank) + 1) + after + 1, return_inverse=True)[1].astype(np.int64)
            levels.append(rank)
            jump *= 2
        order = np.argsort(rank)
        x, y = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(x), dtype=np.int32)
        for level in range(len(levels) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(x, y) < len(rank))
            same = inside[levels[level][x[inside]] == levels[level][y[inside]]]
            common[same] += 1 << level
            x[same] += len(COVER) << level
            y[same] += len(COVER) << level
        self.rank, self.least = rank, [common]
        width = 1
        while 2 * width <= len(common):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-width], last[width:]))
            width *= 2
        self.ordered = True

    def _common_blocks(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whole blocks that two covered suffixes share: the least common prefix between their ranks."""
        a, b = self.rank[self.sample[x]], self.rank[self.sample[y]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.zeros(len(x), dtype=np.int64)
        for k in np.unique(level):
            here = np.flatnonzero(level == k)
            out[here] = np.minimum(self.least[k][low[here]], self.least[k][high[here] - (1 << k)])
        return out
