"""Removal of passages that an earlier document already holds.

Every run of `window` words gets a Rabin-Karp hash. The hashes are dealt out by range and counted;
each occurrence outside the first document that has it is reported back to its document, where the
reported windows merge into maximal intervals that are cut from the text.

A window that a third of all documents hold stays cheap: a slice of the input sends only the
occurrences of the smallest doc_id it has, and settles the others itself. What a task of the second
step keeps in memory is bounded by the different windows of its hash range.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import from_planes, hash_words, pack, planes, text_slices, unpack, window_hashes
from .storage import rows_by_part, shuffle_partitions, unused_name

WINDOW_BASE = 0x0F1E2D3C4B5A6978
_PACKED = "part int, docs binary, places binary, hashes binary"
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_MERGE = 1 << 19


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 3])], ["part", "docs", "places", "hashes"])


def _later(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which occurrences have the hash of one in a document with a smaller id."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    first = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff(np.append(starts, len(order))))
    later = np.zeros(len(order), bool)
    later[order] = docs[order] > first
    return later


def _windows(batches: Iterator[pa.RecordBatch], window: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows by hash range; those settled within the slice have no hash."""
    for part in text_slices(batches, "text", 2 << 20):
        words = hash_words(part.column("text"))
        hashes = window_hashes(words.hashes, window, WINDOW_BASE)
        text = words.text_of
        at = np.flatnonzero(text[: len(hashes)] == text[window - 1 :]) if len(hashes) else []
        if not len(at):
            continue
        hashes, text = hashes[at], text[at]
        places = at - words.first[text]
        docs = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[text]
        later = _later(hashes, docs)
        rows = []
        if later.any():
            rows.append((int(docs[0]) % parts, pack(docs[later]), pack(places[later]), None))
        hashes, docs, places = hashes[~later], docs[~later], places[~later]
        where = ((hashes >> np.uint64(29)) * np.uint64(parts) >> np.uint64(32)).astype(np.int16 if parts < 1 << 15 else np.int32)
        order = np.argsort(where, kind="stable")
        ends = np.searchsorted(where[order], np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(ends)):
            chosen = order[ends[p] : ends[p + 1]]
            rows.append((int(p), pack(docs[chosen]), pack(places[chosen]), planes(hashes[chosen])))
        yield _packed(rows)


def _repeats(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Occurrences outside the first document of each window, by the document's part."""

    def report(docs: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((places, docs, docs % parts))
        docs, places = docs[order], places[order]
        ends = np.searchsorted(docs % parts, np.arange(parts + 1))
        rows = [(int(p), pack(docs[ends[p] : ends[p + 1]]), pack(places[ends[p] : ends[p + 1]]), None) for p in np.flatnonzero(np.diff(ends))]
        if rows:
            yield _packed(rows)

    found: list[tuple[np.ndarray, np.ndarray]] = []
    for _, rows in rows_by_part(batches):
        held = [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        waiting: list[tuple] = []
        for row in rows:
            docs, places = unpack(row["docs"]), unpack(row["places"])
            if row["hashes"] is None:
                found.append((docs, places))
            else:
                waiting.append((from_planes(row["hashes"]), docs, places))
            if sum(len(x[0]) for x in waiting) > max(_MERGE, len(held[0])):
                held = [np.concatenate(x) for x in zip(held, *waiting)]
                waiting = []
                later = _later(held[0], held[1])
                found.append((held[1][later], held[2][later]))
                held = [x[~later] for x in held]
            if sum(len(x[0]) for x in found) > _MERGE:
                yield from report(*map(np.concatenate, zip(*found)))
                found = []
        if waiting:
            held = [np.concatenate(x) for x in zip(held, *waiting)]
            later = _later(held[0], held[1])
            found.append((held[1][later], held[2][later]))
    if found:
        yield from report(*map(np.concatenate, zip(*found)))


def _cut(text: str | None, places: np.ndarray, window: int) -> tuple[str | None, int, int]:
    """The text without the words of the windows that start at `places`; words before and after."""
    data = (text or "").encode()
    if not len(places):
        n = len(data.split())
        return text, n, n
    spans = [m.span() for m in _WORD.finditer(data)]
    n = len(spans)
    change = np.zeros(n + 1, np.int64)
    places = np.unique(places[places <= n - window])
    change[places] = 1
    np.subtract.at(change, places + window, 1)
    covered = np.cumsum(change)[:n] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]])))
    kept, at = [], 0
    for a, b in edges.reshape(-1, 2).tolist():
        kept.append(data[at : spans[a][0]])
        at = spans[b][0] if b < n else len(data)
    kept.append(data[at:])
    return b"".join(kept).decode(), n, n - int(covered.sum())


def _apply(key: tuple, texts: pa.Table, repeats: pa.Table, window: int, part: str) -> pa.Table:
    docs, places = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if repeats.num_rows:
        docs = np.concatenate([unpack(x) for x in repeats["docs"].to_pylist()])
        places = np.concatenate([unpack(x) for x in repeats["places"].to_pylist()])
        order = np.argsort(docs, kind="stable")
        docs, places = docs[order], places[order]
    ids = texts["doc_id"].to_pylist()
    wanted = np.array([-1 if i is None else i for i in ids], np.int64)
    low, high = np.searchsorted(docs, wanted), np.searchsorted(docs, wanted, "right")
    out = [_cut(t.as_py(), places[a:b] if i is not None else places[:0], window) for i, t, a, b in zip(ids, texts["text"], low.tolist(), high.tolist())]
    kept, n, left = zip(*out) if out else ((), (), ())
    columns = {name: texts[name] for name in texts.column_names if name not in (part, "text")}
    columns |= {"text": pa.array(kept, pa.string()), "n_words": pa.array(n, pa.int64()), "n_kept": pa.array(left, pa.int64())}
    return pa.table(columns)


def remove_repeated_passages(docs: DataFrame, window: int = 50, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut from every text the words of each `window`-word run that starts in an earlier document.

    Words are runs of bytes other than white space; "earlier" means a smaller doc_id. Runs are
    judged on the input, not on what is left of it. Returns doc_id, text (white space between kept
    words as it was; null stays null), n_words, n_kept and the columns named in `keep`. Texts shorter than a window, and rows
    without a doc_id, stay as they are and remove nothing elsewhere. Rows that repeat a doc_id are
    one document: they never remove from each other, and what is removed from one is removed at the
    same places from the others. Other columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    partitions = shuffle_partitions(spark)
    parts = 4 * partitions + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *keep)
    windows = texts.select("doc_id", "text").where("doc_id is not null").mapInArrow(partial(_windows, window=window, parts=parts), _PACKED)
    repeats = windows.repartition(partitions, "part").sortWithinPartitions("part").mapInArrow(partial(_repeats, parts=parts), _PACKED)
    part = unused_name(texts, "part")
    texts = texts.withColumn(part, F.coalesce(F.pmod("doc_id", F.lit(parts)), F.pmod(F.xxhash64("text"), F.lit(parts))).cast("int"))
    schema = ", ".join(["doc_id long", *(f"`{name}` {texts.schema[name].dataType.simpleString()}" for name in keep), "text string", "n_words long", "n_kept long"])
    cut = texts.groupBy(part).cogroup(repeats.select("part", "docs", "places").groupBy("part"))
    return cut.applyInArrow(lambda key, a, b: _apply(key, a, b, window, part), schema)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document without the 50-word runs of earlier ones."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x09-\\x0D ]+", " "))
    return kept.select("doc_id", "n_words", (F.col("n_words") - F.col("n_kept")).alias("n_removed"), F.sha2(words, 256).alias("kept_sha256"))
