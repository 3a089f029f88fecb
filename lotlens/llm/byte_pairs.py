"""Byte-level byte-pair encoding and decoding of whole tables.

The different pieces of many texts are encoded together, in one linked list of tokens. A queue holds
the places of each merge rank; a hierarchical bitmap over the ranks finds the lowest one that waits.
All places of that rank merge at once, places whose pair has changed meanwhile are skipped, and new
pairs join the queue. The number of steps follows the ranks that occur, so neither many pieces nor a
piece of a million bytes makes it slow.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import text_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int32(1 << 30)
_KNOWN_PIECES = 400_000


class RankQueue:
    """Places waiting for each merge rank; the lowest rank comes out first."""

    def __init__(self, ranks: int) -> None:
        self.places: dict[int, list[np.ndarray]] = {}
        self.levels = [[0] * -(-ranks // 64)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * -(-len(self.levels[-1]) // 64))

    def add(self, ranks: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        starts = np.flatnonzero(np.concatenate([[True], ranks[1:] != ranks[:-1]])).tolist() if len(ranks) else []
        for a, b, rank in zip(starts, [*starts[1:], len(ranks)], ranks[starts].tolist()):
            if rank in self.places:
                self.places[rank].append(places[a:b])
                continue
            self.places[rank] = [places[a:b]]
            for level in self.levels:
                word, bit = divmod(rank, 64)
                level[word] |= 1 << bit
                rank = word

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest waiting rank and its places, or None."""
        if not self.places:
            return None
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank * 64 + (word & -word).bit_length() - 1
        at = rank
        for level in self.levels:
            word, bit = divmod(at, 64)
            level[word] &= ~(1 << bit)
            if level[word]:
                break
            at = word
        found = self.places.pop(rank)
        return rank, found[0] if len(found) == 1 else np.concatenate(found)


class BytePairs:
    """A vocabulary of byte strings, whose ids are their merge ranks."""

    def __init__(self, vocabulary: dict[bytes, int]) -> None:
        self.ids = vocabulary
        size = max(vocabulary.values()) + 1
        self.size = size
        self.of_byte = np.array([vocabulary[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in vocabulary.items():
            for cut in range(1, len(token)):
                a, b = vocabulary.get(token[:cut]), vocabulary.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a * size + b] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        tokens = [b""] * size
        for token, rank in vocabulary.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([len(t) for t in tokens])
        self.lengths = np.diff(self.ends, prepend=0)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens; _NONE where they do not merge."""
        pair = a.astype(np.int64) * self.size + b
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], _NONE)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and where each piece ends in them."""
        known = [self.ids.get(p) for p in pieces]
        data = np.frombuffer(b"".join(p if k is None else p[:1] for p, k in zip(pieces, known)), np.uint8)
        sizes = np.array([len(p) if k is None else 1 for p, k in zip(pieces, known)], np.int64)
        ends = np.cumsum(sizes)
        token = self.of_byte[data]
        whole = np.array([k is not None for k in known], bool)
        token[ends[whole] - 1] = [k for k in known if k is not None]
        alive = self._merge(token, np.repeat(np.arange(len(pieces)), sizes), ends)
        return token[alive], np.cumsum(np.add.reduceat(alive, ends - sizes)) if len(pieces) else ends

    def _merge(self, token: np.ndarray, piece: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Merge tokens in place until no pair is left; returns which places still hold one."""
        n = len(token)
        after = np.arange(1, n + 2)
        before = np.arange(-1, n)
        after[ends - 1] = n
        before[ends[ends < n]] = -1
        rank = np.full(n + 1, _NONE, np.int32)
        inner = np.flatnonzero(after[:n] < n)
        rank[inner] = self.rank(token[inner], token[inner + 1])
        alive = np.ones(n, bool)
        queue = RankQueue(self.size)
        inner = inner[rank[inner] < _NONE]
        queue.add(rank[inner], inner)
        while (found := queue.pop()) is not None:
            low, at = found
            at = at[rank[at] == low]
            if not len(at):
                continue
            if len(at) > 1:
                at = np.unique(at)
                at = self._at_once(low, at, token, piece, after, before, queue)
            gone = after[at]
            then = after[gone]
            token[at] = low
            alive[gone] = False
            rank[gone] = _NONE
            after[at] = then
            before[then[then < n]] = at[then < n]
            left = before[at]
            left = left[left >= 0]
            new = np.concatenate([at, left]) if len(left) else at
            right = after[new]
            inside = right < n
            rank[new] = _NONE
            new, right = new[inside], right[inside]
            if len(new):
                rank[new] = found_ranks = self.rank(token[new], token[right])
                waits = found_ranks < _NONE
                queue.add(found_ranks[waits], new[waits])
        return alive

    def _at_once(self, low: int, at: np.ndarray, token: np.ndarray, piece: np.ndarray, after: np.ndarray, before: np.ndarray, queue: RankQueue) -> np.ndarray:
        """The places, out of sorted ones of equal rank, whose merges cannot disturb one another.

        Of places that overlap, every second one goes. If a merge makes a pair that comes before the
        rank at hand, later places of the same piece wait for another turn."""
        together = piece[at[1:]] == piece[at[:-1]]
        if not together.any():
            return at
        chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
        if chained.any():
            index = np.arange(len(at))
            at = at[(index - np.maximum.accumulate(np.where(chained, 0, index))) % 2 == 0]
        n = len(token)
        right = after[after[at]]
        inside = right < n
        soon = np.zeros(len(at), bool)
        soon[inside] = self.rank(np.full(inside.sum(), low), token[right[inside]]) < low
        left = before[at]
        inside = left >= 0
        touches = np.concatenate([[False], after[after[at[:-1]]] == at[1:]])
        soon[inside] |= self.rank(np.where(touches[inside], low, token[left[inside]]), np.full(inside.sum(), low)) < low
        if not soon.any():
            return at
        start = np.concatenate([[0], np.flatnonzero(piece[at[1:]] != piece[at[:-1]]) + 1])
        earlier = np.cumsum(soon) - soon
        waits = earlier > np.repeat(earlier[start], np.diff(np.append(start, len(at))))
        queue.add(np.full(waits.sum(), low), at[waits])
        return at[~waits]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids):
            return b""
        return self.bytes[np.repeat(self.ends[ids] - ends, lengths) + np.arange(ends[-1])].tobytes()


@lru_cache(2)
def load_ranks(path: str) -> BytePairs:
    """Read a vocabulary of lines `base64(token) rank`."""
    with open(path, "rb") as lines:
        return BytePairs({b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class Encoder:
    """Encodes texts and remembers the pieces it has met, up to a bound."""

    def __init__(self, pairs: BytePairs, pattern: str = PATTERN) -> None:
        self.pairs, self.pattern = pairs, regex.compile(pattern)
        self.forget()

    def forget(self) -> None:
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.tokens, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > _KNOWN_PIECES:
            self.forget()
        known, numbers = self.known, []
        before = len(known)
        for text in texts:
            pieces = self.pattern.findall(text)
            numbers.append(np.fromiter(map(known.__getitem__, pieces), np.int32, len(pieces)))
        if len(known) > before:
            new = list(islice(known, before, None))
            tokens, ends = self.pairs.encode_pieces([p.encode() for p in new])
            self.ends = np.concatenate([self.ends, ends + len(self.tokens)])
            self.tokens = np.concatenate([self.tokens, tokens])
        out = []
        for number in numbers:
            start, end = self.ends[number], self.ends[number + 1]
            lengths = end - start
            last = np.cumsum(lengths)
            out.append(self.tokens[np.repeat(end - last, lengths) + np.arange(last[-1] if len(last) else 0)])
        return out


def _encode(batches: Iterator[pa.RecordBatch], path: str, pattern: str, width: int, first_id: int, decode: bool) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(load_ranks(path), pattern)
    for part in text_slices(batches, "text", 16 << 20):
        ids = encoder.encode(text.as_py() or "" for text in part.column("text"))
        columns = {"doc_id": part.column("doc_id"), "ids": pa.array([(x + first_id).astype(f"<u{width}").tobytes() for x in ids], pa.binary())}
        if decode:
            columns["decoded"] = pa.array(map(encoder.pairs.decode, ids), pa.binary())
        yield pa.RecordBatch.from_pydict(columns)


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, width: int = 4, first_id: int = 0, decode: bool = False) -> DataFrame:
    """Encode every text: doc_id and ids, the token ids as little-endian unsigned integers of `width` bytes.
    `first_id` is added to every id, which keeps the ids below it free for other uses.

    `ranks_path` names a file of lines `base64(token) rank` that every executor can open. Each match
    of `pattern` is encoded by itself; there are no special tokens. With `decode`, a column decoded
    holds the bytes that the ids stand for. Null texts count as empty and have no ids. Every row
    gets a row, with a null or repeated doc_id too; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, ids binary" + ", decoded binary" * decode
    return texts.mapInArrow(partial(_encode, path=ranks_path, pattern=pattern, width=width, first_id=first_id, decode=decode), schema)


def document_tokens(spark: SparkSession, tables: str, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), path, decode=True)
    count = (F.octet_length("ids") / 4).cast("long")
    return found.select("doc_id", count.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
