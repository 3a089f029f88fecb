"""Document fingerprints from prefix polynomial hashes.

The prefix sums of a text's characters, weighted with the powers of a base, give the hash of any
span in constant time; two spans are equal if their hashes are, and binary search over them finds
how far two texts agree. A fingerprint keeps the hashes of some prefixes and suffixes, at lengths
that all texts share, so the same search works on fingerprints alone. It also keeps the hashes of short
spans from the whole text, at places that their content picks: copies with edits near both ends pick
the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import shuffle_partitions

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_812_433_253 % PRIME)
#: Lengths of hashed prefixes and suffixes: eight for each doubling, those within 1/16 of a text.
GRID = np.unique(np.round(2 ** (np.arange(0, 8 * 40) / 8)).astype(np.int64))
#: Characters in a sampled span, and how many spans a text has at least, if it is long enough.
SPAN, SAMPLES = 16, 64
_powers: list[np.ndarray] = [np.ones(1, np.uint64) for _ in range(4)]


def _power(base: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1, made by doubling: bases 0 and 1, and 2 and 3 for their inverses."""
    while len(_powers[base]) < n:
        known = _powers[base]
        value = pow(BASES[base % 2], len(known) if base < 2 else -len(known), PRIME)
        _powers[base] = np.concatenate([known, known * np.uint64(value) % np.uint64(PRIME)])
    return _powers[base]


class PrefixHashes:
    """Answers questions about spans of one text (code points, ends exclusive)."""

    def __init__(self, text: str) -> None:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(points)
        self.sums = []
        for base in (0, 1):
            sums = np.zeros(self.n + 1, np.uint64)
            np.cumsum(points * _power(base, self.n)[: self.n] % np.uint64(PRIME), out=sums[1:])
            self.sums.append(sums % np.uint64(PRIME))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """62-bit hashes of many spans; they don't depend on where a span lies."""
        parts = [(s[ends] + np.uint64(PRIME) - s[starts]) % np.uint64(PRIME) * _power(base + 2, self.n + 1)[starts] % np.uint64(PRIME) for base, s in enumerate(self.sums)]
        return parts[0] << np.uint64(31) | parts[1]

    def common_extension(self, other: PrefixHashes, here: int, there: int) -> int:
        """How many characters agree from `here` in this text and `there` in the other one."""
        low, high = 0, min(self.n - here, other.n - there)
        while low < high:
            middle = (low + high + 1) // 2
            same = self.spans(np.array([here]), np.array([here + middle])) == other.spans(np.array([there]), np.array([there + middle]))
            low, high = (middle, high) if same[0] else (low, middle - 1)
        return low

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of spans from the whole text, and how often each occurs."""
        n = max(0, self.n + 1 - SPAN)
        sums = self.sums[0]
        hashes = (sums[SPAN:] + np.uint64(PRIME) - sums[: len(sums) - SPAN]) if n else np.zeros(0, np.uint64)
        hashes = hashes % np.uint64(PRIME) * _power(2, n)[:n] % np.uint64(PRIME)
        return np.unique(hashes[_sampled(hashes, self.n)], return_counts=True)

    def fingerprint(self) -> str:
        """Length, hash of the whole, hashes of prefixes and of suffixes, shortest first, then hashes of
        sampled spans and their counts."""
        grid = GRID[np.searchsorted(GRID, self.n / 16) : np.searchsorted(GRID, self.n, "right")]
        zero = np.zeros(len(grid), np.int64)
        whole = self.spans(np.array([0]), np.array([self.n]))
        hashes = [whole, self.spans(zero, grid), self.spans(self.n - grid, zero + self.n)]
        short = [(h ^ (h >> np.uint64(29))).astype("<u4").tobytes().hex() for h in hashes[1:]]
        spans, counts = self.samples()
        return f"{self.n:x}-{int(whole[0]):x}-{short[0]}-{short[1]}-{spans.astype('>u4').tobytes().hex()}-{'.'.join(f'{c:x}' for c in counts.tolist())}"


def _sampled(hashes: np.ndarray, n: int) -> np.ndarray:
    """Which spans a text of n characters samples: a longer text samples some of those of a shorter one."""
    return hashes & np.uint64((1 << max(0, (n // SAMPLES).bit_length() - 1)) - 1) == 0


def _common_spans(a: tuple[str, str], b: tuple[str, str], longest: int) -> float:
    """Share of the sampled spans that two texts have in common, each as often as both hold it."""
    found = []
    for spans, counts in (a, b):
        hashes = np.frombuffer(bytes.fromhex(spans), ">u4").astype(np.uint64)
        kept = _sampled(hashes, longest)
        found.append((hashes[kept], np.array([int(c, 16) for c in counts.split(".") if c], np.int64)[kept]))
    _, here, there = np.intersect1d(found[0][0], found[1][0], assume_unique=True, return_indices=True)
    return float(np.minimum(found[0][1][here], found[1][1][there]).sum() / max(1, *(c.sum() for _, c in found)))


def likeness(a: str, b: str) -> float:
    """Share of the longer text that both have in common, from fingerprints.

    1 for equal texts; otherwise the larger of two shares: what a common prefix and a common suffix
    cover, rounded down to hashed lengths and 0 below 1/16 of a text, and the common sampled spans."""
    if a == b:
        return 1.0
    (n, _, *of_a), (m, _, *of_b) = a.split("-"), b.split("-")
    of_a, spans_a, of_b, spans_b = of_a[:2], of_a[2:], of_b[:2], of_b[2:]
    n, m = int(n, 16), int(m, 16)
    first = [int(np.searchsorted(GRID, x / 16)) for x in (n, m)]
    start = max(first)
    covered = 0
    for x, y in zip(of_a, of_b):
        x, y = x[8 * (start - first[0]) :], y[8 * (start - first[1]) :]
        low, high = 0, min(len(x), len(y)) // 8
        while low < high:
            middle = (low + high + 1) // 2
            same = x[8 * middle - 8 : 8 * middle] == y[8 * middle - 8 : 8 * middle]
            low, high = (middle, high) if same else (low, middle - 1)
        covered += int(GRID[start + low - 1]) if low else 0
    return max(min(covered, min(n, m)) / max(n, m, 1), _common_spans(spans_a, spans_b, max(n, m)))


def _firsts(batches: Iterator[pa.RecordBatch], bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The largest id of each part in each batch."""
    for batch in batches:
        ids = np.sort(batch.column("place").to_numpy())
        part, last = np.unique(np.searchsorted(-bounds, -ids)[::-1].astype(np.int32), return_index=True)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(ids[::-1][last])], ["part", "first"])


def _deal(batches: Iterator[pa.RecordBatch], bounds: np.ndarray, guests: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Give rows the part of their id; the first document of a part also goes to the part before."""
    for batch in batches:
        ids = batch.column("place").to_numpy()
        own = np.searchsorted(-bounds, -ids).astype(np.int32)
        at = np.flatnonzero(np.isin(ids, list(guests)))
        rows = np.concatenate([np.arange(len(ids)), at])
        part = np.concatenate([own, [guests[i] for i in ids[at].tolist()]]).astype(np.int32)
        moved = batch.take(pa.array(rows))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.arange(len(rows)) >= len(ids)), *moved.columns], ["part", "guest", *moved.schema.names])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk documents in order; each is described once the one after it is known."""
    out: list[tuple] = []
    held, part = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part:
                held, part = None, row["part"]
            elif held is None:
                continue
            text = row["text"] or ""
            mark = PrefixHashes(text).fingerprint()
            if held is not None:
                doc, before, own = held
                cut = len(before) // 3
                edited = before[: len(before) - cut] + text[:cut]
                other = PrefixHashes(edited).fingerprint()
                out.append((doc, len(before), sha256(edited.encode()).hexdigest(), own, other, likeness(own, other), likeness(own, mark)))
            held = None if row["guest"] else (row["doc_id"], text, mark)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()])], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            out = []


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version, whose last third comes from the next document.

    The next document has the next smaller doc_id; the last one is followed by the first. Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (the
    likeness to the edited text and to the next document). Null texts count as empty. Rows without a
    doc_id come last; rows that repeat one follow each other by text. Other columns are ignored.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), place.alias("place"), F.col("text").cast("string").alias("text"))
    partitions = shuffle_partitions(docs.sparkSession)
    shares = [k / partitions for k in range(1, partitions)]
    bounds = np.unique(np.array(texts.select("place").approxQuantile("place", shares, 0.1 / partitions) if partitions > 1 else [], np.float64).astype(np.int64))[::-1]
    # the first document of each part: as many rows as there are parts
    found = texts.select("place").mapInArrow(partial(_firsts, bounds=bounds), "part int, first long").groupBy("part").agg(F.max("first").alias("first"))
    firsts = sorted((r["part"], r["first"]) for r in found.collect())
    guests = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}
    dealt = texts.mapInArrow(partial(_deal, bounds=bounds, guests=guests), "part int, guest boolean, doc_id long, place long, text string")
    ordered = dealt.repartition(partitions, "part").sortWithinPartitions("part", "guest", F.desc("place"), "text")
    return ordered.mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_edits(spark.read.parquet(f"{tables}/documents.parquet"))
