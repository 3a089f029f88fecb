"""Phrase collocations by dynamic itemset counting.

The corpus is cut into shards that are scanned in a cycle. All words are counted in the first cycle. A
longer phrase is counted from the scan on that follows the one in which both of its subphrases (without
the last and without the first word) reached the threshold, and for one full cycle, so every occurrence
counts once. Scans therefore count phrases of several lengths at a time.

Which phrases have reached the threshold is kept by a table of fixed size: for each slot of their
hashes, the scan in which one of them did. Phrases that share a slot only make some more phrases be
counted, whose counts decide in the end. Counts are kept apart by hash ranges; a phrase is known by 64
bits of its hash and 64 bits of its last word, from which both parts follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from .hashing import expand, mix, pack, squeeze, text_bytes, text_slices, unpack
from .storage import rows_by_part, shuffle_partitions, store

LONGEST = 4
_NEVER = 255
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
_SLICE = "shard int, langs array<string>, words array<string>, keys array<bigint>, counts array<bigint>, numbers binary, breaks binary"
_COUNTS = "state string, part int, length int, keys binary, lasts binary, starts binary, counts binary, reached binary"


def _joined(left: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of the phrases that the phrases `left` make with another last word."""
    return mix(left * _ODD + last)


def _unmix(values: np.ndarray) -> np.ndarray:
    """The values that `mix` was given."""
    for shift, factor in ((31, pow(0x94D049BB133111EB, -1, 1 << 64)), (27, pow(0xBF58476D1CE4E5B9, -1, 1 << 64)), (30, 1)):
        wide = np.uint64(shift)
        values = values ^ (values >> wide) ^ (values >> (wide + wide))
        values *= np.uint64(factor)
    return values


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray]:
    """All words of the texts: number of the word, whether a piece starts with it, distinct words, and text."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = ~_ENDS_WORD[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (np.concatenate([[True], ~inside[:-1]])[: len(data)] | cut[:-1]))
    ends = np.flatnonzero(inside & (np.concatenate([~inside[1:], [True]])[: len(data)] | cut[1:])) + 1
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(0, bool), [], np.zeros(0, np.int64)
    text = np.searchsorted(offsets, starts, "right") - 1
    breaks = np.ones(len(starts) + 1, bool)
    breaks[1:-1] = text[1:] != text[:-1]
    breaks[np.searchsorted(starts, np.flatnonzero(_ENDS_PIECE[data]))] = True
    # an array that holds the words and the gaps between them in turn; every second value is a word
    bounds = np.stack([starts, ends], 1).ravel()
    turns = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
    del inside, cut
    coded = turns.take(pa.array(np.arange(0, len(bounds), 2))).dictionary_encode()
    return coded.indices.to_numpy(), breaks[:-1], coded.dictionary.to_pylist(), text


def _cut(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Number the words of each slice of texts, apart for each language, and deal the slices to shards."""
    shard = TaskContext.get().partitionId()
    for part in text_slices(batches, "text", 16 << 20):
        number, breaks, words, text = _words(part.column("text"))
        lang = part.column("lang").dictionary_encode()
        langs = lang.dictionary.to_pylist()
        both, found = pd.factorize(lang.indices.to_numpy()[text].astype(np.int64) * max(1, len(words)) + number)
        # frequent words get small numbers, which pack well
        counts = np.bincount(both, minlength=len(found))
        by_count = np.argsort(-counts, kind="stable")
        rank = np.empty(len(found), np.int64)
        rank[by_count] = np.arange(len(found))
        found = found[by_count]
        of_lang = [langs[i] for i in (found // max(1, len(words))).tolist()]
        own = [words[i] for i in (found % max(1, len(words))).tolist()]
        keys = [int.from_bytes(blake2b(f"{len(a)}:{a}{w}".encode(), digest_size=8).digest(), "little", signed=True) for a, w in zip(of_lang, own)]
        row = shard % shards, of_lang, own, keys, counts[by_count], squeeze(rank[both]), np.packbits(breaks).tobytes()
        types = [pa.int32(), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row, types)], ["shard", "langs", "words", "keys", "counts", "numbers", "breaks"])
        shard += 1


def _squeezed(values: np.ndarray) -> bytes:
    return ZstdCompressor(level=1).compress(values.tobytes())


def _expanded(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(ZstdDecompressor().decompress(data), kind)


def _counts(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int32(), pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["state", "part", "length", "keys", "lasts", "starts", "counts", "reached"])


def _packed(state: str, part: int, length: int, key: np.ndarray, last: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple:
    return state, part, length, pack(key), _squeezed(last), _squeezed(start.astype(np.uint8)), _squeezed(count.astype("<i8")), None


def _sum(key: np.ndarray, last: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Add the counts of equal phrases; the result is sorted by key."""
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    if (same & (last[order[1:]] != last[order[:-1]])).any():  # different phrases with equal keys
        order = np.lexsort((last, key))
        same = (key[order[1:]] == key[order[:-1]]) & (last[order[1:]] == last[order[:-1]])
    if not len(order):
        return key, last, start, count
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    return key[order[first]], last[order[first]], start[order[first]], np.add.reduceat(count[order], first)


def _scan(batches: Iterator[pa.RecordBatch], step: int, shards: int, parts: int, since: Broadcast) -> Iterator[pa.RecordBatch]:
    """Count the phrases of each slice that are in their cycle, by hash range."""
    tables = since.value
    away = np.uint64(64 - int(len(tables[1])).bit_length() + 1)
    for row in (row for batch in batches for row in batch.to_pylist()):
        numbers = expand(row["numbers"])
        word = np.array(row["keys"], np.int64).view(np.uint64)[numbers]
        whole = np.unpackbits(np.frombuffer(row["breaks"], np.uint8), count=len(word)) == 0
        key, joined, out = word, np.ones(len(word), bool), []
        for length in range(2, LONGEST + 1):
            if len(key) < 2:
                break
            reached = tables[length - 1][(key >> away).astype(np.int64)]
            start = np.maximum(reached[:-1], reached[1:])
            joined = joined[:-1] & joined[1:] & (whole[1:] if length == 2 else True)
            last, left = word[length - 1 :], key[:-1]
            key = _joined(left, last)
            # counted in the scans start + 1 to start + shards
            now = np.flatnonzero(joined & (start != _NEVER) & (start < step) & (start + np.int64(shards) >= step))
            if len(now):
                found = _sum(key[now], last[now], start[now], np.ones(len(now), np.int64))
                part = ((found[0] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                ends = np.searchsorted(part, np.arange(parts + 1))
                out += [_packed("new", p, length, *(c[ends[p] : ends[p + 1]] for c in found)) for p in np.flatnonzero(np.diff(ends)).tolist()]
        if out:
            yield _counts(out)


def _merge(batches: Iterator[pa.RecordBatch], step: int, shards: int, least: int, slots: int) -> Iterator[pa.RecordBatch]:
    """Add up the counts of a hash range. Phrases that end their cycle stay only if they are frequent;
    `reached` marks the slots of all that have reached the threshold so far."""
    away = np.uint64(64 - slots.bit_length() + 1)
    for part, rows in rows_by_part(batches):
        for length, own in groupby(sorted(rows, key=itemgetter("length")), key=itemgetter("length")):
            own = list(own)
            columns = [np.concatenate([unpack(r["keys"]).view(np.uint64) for r in own])]
            columns += [np.concatenate([_expanded(r[name], kind) for r in own]) for name, kind in (("lasts", "<u8"), ("starts", "u1"), ("counts", "<i8"))]
            found = _sum(*columns)
            ends, frequent = found[2] + np.int64(shards) == step, found[3] >= least
            out = [_packed(state, part, length, *(c[which] for c in found)) for state, which in (("open", ~ends), ("done", ends & frequent)) if which.any()]
            slot = np.unique((found[0][frequent] >> away).astype(np.int64))
            if len(slot) and length < LONGEST:
                marks = np.packbits(np.bincount(slot - slot[0]).astype(bool))
                out.append(("reached", int(slot[0]), length, None, None, None, None, _squeezed(marks)))
            if out:
                yield _counts(out)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Frequent phrases, one row each, with the key of what stands before the last word."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        key, last = unpack(row["keys"]), _expanded(row["lasts"], "<u8")
        left = (_unmix(key.view(np.uint64)) - last) * _BACK
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), row["length"], np.int32)), pa.array(key), pa.array(left.view(np.int64)), pa.array(last.view(np.int64)), pa.array(_expanded(row["counts"], "<i8"))], ["length", "key", "left", "last", "n"])


def _mark(table: np.ndarray, slots: np.ndarray, step: int) -> bool:
    """Note the scan in which slots were reached first; tells whether any is new."""
    slots = slots[table[slots] == _NEVER]
    table[slots] = step
    return len(slots) > 0


def frequent_phrases(docs: DataFrame, least: int = 30, shards: int = 2, slot_bits: int = 24) -> tuple[DataFrame, DataFrame]:
    """Count all words, and the phrases of up to four words that occur at least `least` times.

    Counts are per language (null: `und`). Texts are cut into pieces at `.,;:!?` and line ends, pieces
    into words at spaces and tabs; A-Z are lowered. A phrase lies within a piece. Null and empty texts
    have no words; columns other than text and lang are ignored.

    Returns the words (lang, phrase, n) and the phrases (lang, words array, phrase, n), where frequent
    words count as phrases too. The table of slots has 2 ** `slot_bits` bytes for each length and goes
    to every executor; with far more frequent phrases than slots, more phrases are counted in vain.
    """
    spark = docs.sparkSession
    parts, slots = shuffle_partitions(spark), 1 << slot_bits
    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    slices = store(texts.mapInArrow(partial(_cut, shards=shards), _SLICE), "phrase-slices")
    listed = slices.select("shard", F.explode(F.arrays_zip("langs", "words", "keys", "counts")).alias("w"))
    listed = listed.select("shard", F.col("w.langs").alias("lang"), F.col("w.words").alias("phrase"), F.col("w.keys").alias("key"), F.col("w.counts").alias("n"))
    total = F.sum("n").alias("n")

    tables = {length: np.full(slots, _NEVER, np.uint8) for length in range(1, LONGEST)}
    words = done = None
    opened = spark.createDataFrame([], _COUNTS)
    step, newest = 0, 0
    while step <= newest + shards:
        shard = step % shards
        if step > 0:
            since = spark.sparkContext.broadcast(tables)
            new = slices.where(F.col("shard") == shard).select("keys", "numbers", "breaks").mapInArrow(partial(_scan, step=step, shards=shards, parts=parts, since=since), _COUNTS)
            rows = new.unionByName(opened).repartition(parts, "part").sortWithinPartitions("part")
            counted = store(rows.mapInArrow(partial(_merge, step=step, shards=shards, least=least, slots=slots), _COUNTS), "phrase-counts")
            since.destroy()
            opened, ended = counted.where("state = 'open'"), counted.where("state = 'done'")
            done = ended if done is None else done.unionByName(ended)
            # bit sets of the slots of each length: together no more than the table has slots
            for row in counted.where("state = 'reached'").select("part", "length", "reached").toLocalIterator():
                if _mark(tables[row.length], row.part + np.flatnonzero(np.unpackbits(_expanded(row.reached, "u1"))), step):
                    newest = step
        if step < shards:
            own = listed.where(F.col("shard") == shard).drop("shard")
            words = store((own if words is None else own.unionByName(words)).groupBy("lang", "phrase", "key").agg(total), "phrase-words")
            slot = F.shiftrightunsigned("key", 64 - slot_bits) + 1
            marks = words.where(F.col("n") >= least).groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
            for row in marks.toLocalIterator():
                bits = np.flatnonzero(np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little"))
                if _mark(tables[1], (row.bucket - 1) * 8 * len(row.bits) + bits, step):
                    newest = step
        step += 1

    keyed = words.where(F.col("n") >= least)
    word = keyed.select(F.col("key").alias("last"), F.col("phrase").alias("word"))
    counted = store(done.mapInArrow(_listed, "length int, key long, left long, last long, n long"), "frequent-phrases")
    shorter = keyed.select("lang", F.array("phrase").alias("words"), "key", "n")
    phrases = shorter
    for length in range(2, LONGEST + 1):
        before = shorter.select("lang", "words", F.col("key").alias("left"))
        shorter = counted.where(F.col("length") == length).join(before, "left").join(word, "last").select("lang", F.concat("words", F.array("word")).alias("words"), "key", "n")
        shorter = store(shorter, f"phrases-{length}")
        phrases = phrases.unionByName(shorter)
    return words.drop("key"), phrases.select("lang", "words", F.array_join("words", " ").alias("phrase"), "n")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, covered: int = 80, **options) -> DataFrame:
    """The `most` strongest phrases of two to four words in each language.

    Cut in two, a phrase of a occurrences scores 2000000 * a / (l + r), rounded down, l and r being the
    occurrences of its parts; the cut with the lowest score counts. Left out are phrases that a longer
    frequent one covers, which occurs at least `covered` percent as often. Returns lang, rank, phrase, a,
    l, r, n (the words of the language) and score; ties go to more occurrences, then by phrase.
    """
    words, phrases = frequent_phrases(docs, least, **options)
    found = phrases.where(F.size("words") > 1)
    within = F.expr("explode(flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' ')))))")
    longer = found.where(F.size("words") > 2).select("lang", within.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = found.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * n")

    cuts = kept.select("lang", "words", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("array_join(slice(words, 1, k), ' ')")).withColumn("rest", F.expr("array_join(slice(words, k + 1, size(words)), ' ')"))
    count = phrases.select("lang", "phrase", "n")
    cuts = cuts.join(count.withColumnsRenamed({"phrase": "first", "n": "l"}), ["lang", "first"]).join(count.withColumnsRenamed({"phrase": "rest", "n": "r"}), ["lang", "rest"])
    score = F.expr("(2000000BD * a) div (cast(l as decimal(20, 0)) + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # the best of each share come first, so that no task ranks a whole language
    strongest = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(docs.sparkSession)))
    best = best.withColumn("share", share)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*strongest))).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*strongest)).cast("long")).where(F.col("rank") <= most)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
