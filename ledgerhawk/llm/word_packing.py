"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word select how many values it holds and how wide each is. Values
of 60 bits or more are escapes: the word only marks the place, and the value stands in a
list beside the words. Every 1,024 values begin a new word, and the index of that word is
kept, so that blocks can be read alone and all words of one selector are decoded at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
WIDTHS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
COUNTS = 60 // WIDTHS
ESCAPE = 15
#: A selector isn't tried if fewer than this share of the values are narrow enough for it.
FEW = 0.2
_SMALL = np.frexp(np.arange(1 << 16, dtype=np.float64))[1].astype(np.int16)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    if not len(values) or values.max() < len(_SMALL):
        return _SMALL[values]
    width = np.frexp(values.astype(np.float64))[1].astype(np.int16)
    width[values >= 1 << 60] = 64
    return width


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words, the index of each block's first word, and the escaped values."""
    size = len(values)
    blocks = -(-size // BLOCK)
    padded = np.zeros(blocks * BLOCK + 60, dtype=np.uint64)
    padded[:size] = values
    width = _bit_lengths(padded[:blocks * BLOCK]).reshape(blocks, BLOCK)
    place = np.arange(BLOCK, dtype=np.int16)
    left = np.minimum(BLOCK, size - np.arange(blocks) * BLOCK).astype(np.int16)[:, None] - place
    choice = np.full((blocks, BLOCK), ESCAPE, dtype=np.uint8)
    for k, (bits, count) in enumerate(zip(WIDTHS.tolist(), COUNTS.tolist(), strict=True)):
        if k and np.count_nonzero(width <= bits) < FEW * width.size:
            continue
        wide = np.where(width > bits, place, np.int16(BLOCK))
        run = np.minimum.accumulate(wide[:, ::-1], axis=1)[:, ::-1] - place
        choice[run >= np.minimum(left, count)] = k
    counts = np.append(COUNTS, [1, 1])[choice].ravel()
    begins = np.zeros(blocks * BLOCK, dtype=bool)
    at = np.arange(blocks) * BLOCK
    end = np.minimum(at + BLOCK, size)
    while len(at):
        begins[at] = True
        at = at + counts[at]
        at, end = at[at < end], end[at < end]
    at = np.flatnonzero(begins)
    selectors = choice.ravel()[at]
    words = selectors.astype(np.uint64) << np.uint64(60)
    stop = np.minimum((at // BLOCK + 1) * BLOCK, size)
    for k, (bits, count) in enumerate(zip(WIDTHS.tolist(), COUNTS.tolist(), strict=True)):
        own = np.flatnonzero(selectors == k)
        if len(own):
            places = at[own]
            for i in range(count):
                value = np.where(places + i < stop[own], padded[places + i], np.uint64(0))
                words[own] |= value << np.uint64(i * bits)
    return words, np.searchsorted(at, np.arange(blocks) * BLOCK).astype(np.uint32), padded[at[selectors == ESCAPE]]


def unpack(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, size: int) -> np.ndarray:
    """Return the ``size`` values that :func:`pack` was given."""
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    counts = np.append(COUNTS, [1, 1])[selectors]
    ends = np.append(offsets[1:].astype(np.int64), len(words))
    total = np.append(0, np.cumsum(counts))
    blocks = len(offsets)
    held = np.full(blocks, BLOCK)
    held[-1:] = size - BLOCK * (blocks - 1)
    counts[ends - 1] -= total[ends] - total[offsets] - held  # the last word of a block may be part full
    at = np.cumsum(counts) - counts
    values = np.zeros(size, dtype=np.uint64)
    for k, (bits, count) in enumerate(zip(WIDTHS.tolist(), COUNTS.tolist(), strict=True)):
        own = np.flatnonzero(selectors == k)
        mask = np.uint64((1 << bits) - 1)
        for i in range(count if len(own) else 0):
            there = own if i == 0 else own[counts[own] > i]
            values[at[there] + i] = (words[there] >> np.uint64(i * bits)) & mask
    values[at[selectors == ESCAPE]] = escapes
    return values
