"""Probability of words under a unigram model over word pieces, summed over all ways to cut them.

The pieces and their order of frequency come from an existing tokenizer vocabulary. Words are
handled together if they are equally long, so each step of the recursion is one operation on
many words.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerhawk.llm.words import HashIndex, RangeHashes, string_column, text_bytes


def vocabulary_pieces(tokenizer_json: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary in id order that can occur in a lower-cased word after one space."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
    found = []
    for piece, _ in sorted(json.loads(tokenizer_json)["model"]["vocab"].items(), key=lambda entry: entry[1]):
        if all(c in shown for c in piece):
            raw = bytes(shown[c] for c in piece)
            if raw == raw.lower() and not any(b in raw[1:] for b in b" \t\n\v\f\r"):
                found.append(raw)
    return found


class PieceLattice:
    """A unigram piece model. Scores start from the frequency order of the vocabulary."""

    def __init__(self, pieces: list[bytes]):
        sizes = np.array([len(p) for p in pieces])
        ends = np.cumsum(sizes)
        self.index = HashIndex(RangeHashes(np.frombuffer(b"".join(pieces), dtype=np.uint8)).of(ends - sizes, ends))
        weight = 1.0 / (np.arange(len(pieces)) + 100.0)
        self.scores = np.log(weight / weight.sum())
        self.lengths = np.unique(sizes)

    def learn(self, counts: np.ndarray) -> None:
        """Set the scores to smoothed shares of expected piece counts."""
        weight = counts + 0.1
        self.scores = np.log(weight / weight.sum())

    def _groups(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Equally long words as rows of bytes, each after a space, with their places."""
        data, offsets = text_bytes(string_column(words))
        sizes = np.diff(offsets)
        order = np.argsort(sizes, kind="stable")
        cuts = np.flatnonzero(np.diff(sizes[order], prepend=-1, append=-1))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            size = int(sizes[order[a]])
            step = max(1, 400_000 // (size + 1))
            for at in range(a, b, step):
                rows = order[at:min(b, at + step)]
                text = np.full((len(rows), size + 1), 32, dtype=np.uint8)
                text[:, 1:] = data[offsets[rows][:, None] + np.arange(size)]
                yield rows, text

    def _edges(self, text: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each end in a group of words: the starts, words and pieces that end there."""
        count, size = text.shape
        hashes = RangeHashes(text.ravel())
        found = []
        for length in self.lengths[self.lengths <= size].tolist():
            starts = np.arange(size - length + 1)
            flat = (np.arange(count)[None, :] * size + starts[:, None]).ravel()
            piece = self.index.find(hashes.of(flat, flat + length))
            hit = np.flatnonzero(piece >= 0)
            found.append((hit // count + length, hit // count, hit % count, piece[hit]))
        end, *edges = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.argsort(end, kind="stable")
        cuts = np.searchsorted(end[order], np.arange(1, size + 2)).tolist()
        edges = [column[order] for column in edges]
        return [tuple(column[a:b] for column in edges) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def log_probability(self, words: pa.Array, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each word over all its segmentations.

        With ``counts``, how often each word occurs, also the expected number of uses of every piece.
        """
        result = np.zeros(len(words))
        expected = None if counts is None else np.zeros(len(self.scores))
        for rows, text in self._groups(words):
            edges = self._edges(text)
            forward = np.full((text.shape[1] + 1, len(text)), -np.inf)
            forward[0] = 0.0
            for end, (start, word, piece) in enumerate(edges, 1):
                forward[end] = _log_sum(word, forward[start, word] + self.scores[piece], len(text))
            result[rows] = forward[-1]
            if expected is not None:
                backward = np.full_like(forward, -np.inf)
                backward[-1] = 0.0
                for end in range(text.shape[1], 0, -1):
                    start, word, piece = edges[end - 1]
                    through = self.scores[piece] + backward[end, word]
                    share = np.exp(forward[start, word] + through - forward[-1, word])
                    expected += np.bincount(piece, share * counts[rows[word]], len(expected))
                    np.logaddexp.at(backward, (start, word), through)
        return result, expected


def _log_sum(group: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Logarithm of the sum of exponentials per group."""
    top = np.full(size, -np.inf)
    np.maximum.at(top, group, values)
    safe = np.where(np.isfinite(top), top, 0.0)
    total = np.bincount(group, np.exp(values - safe[group]), size)
    with np.errstate(divide="ignore"):
        return np.log(total) + safe
