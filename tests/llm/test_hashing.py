"""Words and shingles of long slices: the same hashes as alone, in little memory."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from lotlens.llm.hashing import hash_words
from lotlens.llm.jaccard_join import _shingles, _shingles_in_turn


def _texts(n: int, words: int) -> pa.Array:
    draw = np.random.default_rng(5)
    return pa.array([" ".join(f"Word{w}" for w in draw.integers(0, 50_000, words)) for _ in range(n)])


def _memory_per_byte(work: Callable[[], object], texts: pa.Array) -> float:
    work()  # what is kept for later calls is made now
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / texts.nbytes
    finally:
        tracemalloc.stop()


def test_words_have_the_same_hash_wherever_they_stand():
    words = ["first", "x" * 300_000, *(f"w{i}" for i in range(100_000)), "é", "last"]
    found = hash_words(pa.array([None, " ".join(words), "", "last first"]))
    alone = hash_words(pa.array(words))
    assert found.first.tolist() == [0, 0, len(words), len(words), len(words) + 2]
    assert np.array_equal(found.hashes[: len(words)], alone.hashes)
    assert found.hashes[len(words) :].tolist() == [alone.hashes[-1], alone.hashes[0]]
    assert len(set(alone.hashes.tolist())) == len(words)


def test_hashing_words_takes_little_memory():
    texts = _texts(400, 1000)
    assert _memory_per_byte(lambda: hash_words(texts, lower=True), texts) < 12


def test_shingles_of_a_long_slice_take_little_memory():
    texts = _texts(400, 1000)
    part = pa.record_batch([texts], ["text"])
    for whole, in_turn in zip(_shingles(part, 5), _shingles_in_turn(part, 5)):
        assert np.array_equal(whole, in_turn)
    assert _memory_per_byte(lambda: _shingles_in_turn(part, 5), texts) < 7
