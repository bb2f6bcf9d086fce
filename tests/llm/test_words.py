"""Word hashes and piece probabilities of long texts against short, plain computations."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from ledgerhawk.llm import words
from ledgerhawk.llm.piece_lattice import PieceLattice
from ledgerhawk.llm.words import hash_texts, split_words, string_column


def test_hashes_do_not_depend_on_slices(monkeypatch):
    texts = string_column(pa.array(["One two  one", None, "x" * 100 + " two one\n", "", "é " * 40]))
    expected = split_words(texts).hashes()
    monkeypatch.setattr(words, "SLICE_BYTES", 16)
    found = split_words(texts)
    assert (found.hashes() == expected).all()
    assert found.take(np.array([3, 0, 5])).to_pylist() == ["x" * 100, "one", "one"]
    assert (hash_texts(["one", "two"]) == expected[:2]).all()


def test_word_probability_sums_all_ways_to_cut_it():
    pieces = [b" ", b" a", b"a", b"b", b"ab", b"ba", b"abababababababababababababababab"]
    lattice = PieceLattice(pieces)
    share = dict(zip(pieces, np.exp(lattice.scores), strict=True))

    def plain(word: bytes) -> float:
        total = [1.0] + [0.0] * len(word)
        for end in range(1, len(word) + 1):
            total[end] = sum(total[end - len(p)] * s for p, s in share.items() if word[:end].endswith(p))
        return math.log(total[-1]) if total[-1] else -math.inf

    cases = ["a", "ab", "abba", "ab" * 20, "c", "bab"]
    assert np.allclose(lattice.log_probability(pa.array(cases))[0], [plain(b" " + c.encode()) for c in cases])
