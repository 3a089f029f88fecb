"""Vectorised hashing of the words of many texts, and polynomial hashes modulo 2**61 - 1.

A word is a longest run of bytes outside 0x20 and 0x09-0x0D. UTF-8 never uses those bytes inside
a character, so whole Arrow buffers can be cut into words without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from zstandard import ZstdCompressor, ZstdDecompressor

PRIME = (1 << 61) - 1
_P = np.uint64(PRIME)
_WORD_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of several texts: one hash, start byte and end byte each, and the first word of
    each text (`first[i]` to `first[i + 1]` are the words of text i)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of whole rows with at most `max_bytes` of text (or one row)."""
    for batch in batches:
        sizes = np.cumsum(text_sizes(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Bytes of each text; 0 for null."""
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offsets of its texts in them. Nulls count as empty."""
    offsets = np.concatenate([[0], np.cumsum(text_sizes(texts))])
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    buffers = texts.buffers()
    if buffers[2] is None or not len(texts):
        return np.zeros(0, np.uint8), offsets
    begin = int(np.frombuffer(buffers[1], kind)[texts.offset])
    return np.frombuffer(buffers[2], np.uint8)[begin : begin + int(offsets[-1])], offsets


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes about half of the output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


#: Bytes whose running sums are in memory at once while words are hashed.
_BLOCK = 1 << 18
_powers: dict[str, np.ndarray] = {}


def _word_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the word base and of its inverse, modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, _BLOCK + 1)
        for name, base in (("up", _WORD_BASE), ("down", pow(_WORD_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; `lower` folds A-Z only.

    Hashing takes 24 bytes of memory for each byte of text, so it goes over the words block by block."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if not n:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), empty, empty, np.zeros(len(offsets), np.int64))
    inside = ~_SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.concatenate([inside[1:], [False]])
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        begin = int(starts[at])
        end = max(at + 1, int(np.searchsorted(ends, begin + _BLOCK, "right")))
        block = data[begin : int(ends[end - 1])]
        first, last = starts[at:end] - begin, ends[at:end] - begin
        up, down = _word_powers(len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((_LOWER[block] if lower else block) * up[: len(block)], out=sums[1:])
        own = (sums[last] - sums[first]) * down[first]
        hashes[at:end] = mix(own + (last - first).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        at = end
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def times(values: np.ndarray, factor: int) -> np.ndarray:
    """values * factor modulo 2**61 - 1, for values and factor below it."""
    high, low = np.uint64(factor >> 32), np.uint64(factor & 0xFFFFFFFF)
    top, rest = values >> np.uint64(32), values & np.uint64(0xFFFFFFFF)
    middle = top * low + rest * high
    product = rest * low
    total = (product & _P) + (product >> np.uint64(61))
    total += (top * high) << np.uint64(3)
    total += (middle & np.uint64((1 << 29) - 1)) << np.uint64(32)
    total += middle >> np.uint64(29)
    return reduce(total)


def reduce(values: np.ndarray) -> np.ndarray:
    """Values of any 64-bit size modulo 2**61 - 1."""
    values = (values & _P) + (values >> np.uint64(61))
    return np.where(values >= _P, values - _P, values)


def window_hashes(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Rabin-Karp hash of each run of `width` values; runs are joined from runs of doubled width."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    part, size = reduce(values), 1
    done, covered = None, 0
    while True:
        if width & size:
            if done is None:
                done = part
            else:
                keep = len(done) - size
                done = reduce(times(done[:keep], pow(base, size, PRIME)) + part[covered : covered + keep])
            covered += size
        size *= 2
        if size > width:
            return done[: len(values) - width + 1]
        half = size // 2
        part = reduce(times(part[:-half], pow(base, half, PRIME)) + part[half:])


def pack(values: np.ndarray) -> bytes:
    """64-bit integers as few bytes: differences, bytes of equal weight together, compressed."""
    values = np.ascontiguousarray(values).view(np.uint64)
    steps = np.diff(values, prepend=np.uint64(0))
    return ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    """The signed integers that `pack` was given."""
    steps = np.frombuffer(ZstdDecompressor().decompress(data), np.uint8)
    steps = np.ascontiguousarray(steps.reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64).view(np.int64)


def planes(values: np.ndarray) -> bytes:
    """Unsigned 64-bit values with the bytes of equal weight together, without differences."""
    return np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def squeeze(values: np.ndarray) -> bytes:
    """32-bit values as few bytes: bytes of equal weight together, compressed."""
    return ZstdCompressor().compress(np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def expand(data: bytes) -> np.ndarray:
    """The values that `squeeze` was given."""
    return np.ascontiguousarray(np.frombuffer(ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)
