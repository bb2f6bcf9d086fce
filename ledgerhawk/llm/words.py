"""Words of whole Arrow batches as hashes, computed with numpy over the batch's bytes.

Texts are lower-cased in A-Z only, and a word is a run of characters other than
space and the control characters 9 to 13. A batch is walked in slices of about a
megabyte of text, so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
#: Blanks and ASCII signs: what separates words when signs don't matter.
SIGNS = np.ones(256, dtype=bool)
SIGNS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    up = np.full(size + 1, _BASE, dtype=np.uint64)
    down = np.full(size + 1, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


_slice_powers = lru_cache(maxsize=1)(_powers)      # kept for texts of one slice; longer ones make their own


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RangeHashes:
    """Hashes of byte ranges of one buffer. Equal bytes have equal hashes, wherever they stand."""

    def __init__(self, data: np.ndarray):
        up, self.down = _slice_powers(SLICE_BYTES) if len(data) <= SLICE_BYTES else _powers(len(data))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


@dataclass
class Words:
    """The words of some texts: byte ranges, 64-bit hashes, and where each text's words begin."""

    data: np.ndarray      # lower-cased bytes of all texts
    offsets: np.ndarray   # byte offset of each text, and the end
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    first: np.ndarray     # index of each text's first word, and the number of words

    def hashes(self) -> np.ndarray:
        """The hash of every word. Long texts are hashed in slices; only a longer single word needs more memory."""
        found, at = np.empty(len(self.starts), dtype=np.uint64), 0
        while at < len(found):
            base = self.starts[at]
            end = max(at + 1, int(np.searchsorted(self.ends, base + SLICE_BYTES, side="right")))
            found[at:end] = RangeHashes(self.data[base:self.ends[end - 1]]).of(self.starts[at:end] - base, self.ends[at:end] - base)
            at = end
        return found

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()

    def take(self, places: np.ndarray) -> pa.Array:
        """The words at some places as an Arrow column."""
        starts, sizes = self.starts[places], self.ends[places] - self.starts[places]
        offsets = np.append(0, np.cumsum(sizes))
        data = self.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return pa.StringArray.from_buffers(len(places), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def string_column(column: pa.Array) -> pa.Array:
    """A text column with NULL read as the empty text."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a ``large_string`` array end to end, and the offsets of the texts."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a text column into runs of rows with about ``size`` bytes each."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield slice(at, end)
        at = end


def split_words(texts: pa.Array, blank: np.ndarray = _BLANK) -> Words:
    """Find the words of every text of a ``large_string`` array without NULLs; ``blank`` marks the bytes between them."""
    raw, offsets = text_bytes(texts)
    data = LOWER[raw]
    inside = ~blank[raw]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[offsets[:-1]] = False
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets[1:]] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def shingles(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive word hashes; a shorter text is one shingle."""
    if not len(words):
        return np.zeros(0, dtype=np.uint64)
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k:len(words) - width + 1 + k]
    return np.unique(mix(total))


class HashIndex:
    """Finds 64-bit hashes in a fixed list; most misses cost one look at a bit table."""

    def __init__(self, keys: np.ndarray, spare_bits: int = 6):
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        bits = max(16, int(len(keys)).bit_length() + spare_bits)
        self.mask = np.uint64((1 << bits) - 1)
        self.present = np.zeros(1 << bits, dtype=bool)
        self.present[(keys & self.mask).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash in the list, or -1."""
        found = np.full(len(hashes), -1, dtype=np.int64)
        likely = np.flatnonzero(self.present[(hashes & self.mask).astype(np.int64)])
        if len(likely):
            at = np.minimum(np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1)
            there = self.keys[at] == hashes[likely]
            found[likely[there]] = self.order[at[there]]
        return found


def hash_texts(texts: list[str]) -> np.ndarray:
    """The hashes that :meth:`Words.hashes` gives these single words."""
    column = string_column(pa.array(texts, pa.string()))
    data, offsets = text_bytes(column)
    return Words(LOWER[data], offsets, offsets[:-1], offsets[1:], np.arange(len(texts) + 1)).hashes()
