"""Packing of tokenized documents into training sequences of fixed length.

Documents are cut into pieces of at most one sequence. Only the histogram of piece lengths, which
has as many entries as a sequence has tokens, is packed on the driver: longest lengths first, each
into the shortest packs with room, counting packs of equal pattern instead of listing them. The
pieces then find their place by their rank among pieces of the same length.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .byte_pairs import PATTERN, load_ranks
from .hashing import text_slices
from .storage import shuffle_partitions, store

END_OF_TEXT = "<|endoftext|>"
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@lru_cache(2)
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    ranks = load_ranks(ranks_path).ids
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


def _pieces(batches: Iterator[pa.RecordBatch], ranks_path: str, size: int, separator: int) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(ranks_path)
    for part in text_slices(batches, "text"):
        rows = []
        for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
            ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
            data = memoryview(np.append(ids, separator).astype("<u4").tobytes())
            total = len(data) // 4
            rows += [(doc, at, min(size, total - at), crc32(data[4 * at : 4 * (at + size)]), total) for at in range(0, total, size)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def pack_lengths(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, longest first, that fit `size`, and how many packs follow each."""
    by_room: dict[int, Counter] = defaultdict(Counter)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max((r for r, packs in by_room.items() if packs and r >= length), default=None)
            if room is None:
                each = size // length
                by_room[size - length * each][(length,) * each] += left // each
                if left % each:
                    by_room[size - length * (left % each)][(length,) * (left % each)] += 1
                break
            pattern, packs = by_room[room].popitem()
            used = min(packs, left)
            if packs > used:
                by_room[room][pattern] = packs - used
            by_room[room - length][(*pattern, length)] += used
            left -= used
    return [(p, n) for room in sorted(by_room) for p, n in sorted(by_room[room].items()) if n]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For runs of ranks of each length: first and last rank, sequence of the first, and offset."""
    slots, ranks, sequence = [], Counter(), 0
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            slots.append((length, ranks[length], ranks[length] + packs - 1, sequence, offset))
            ranks[length] += packs
            offset += length
        sequence += packs
    return slots


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Give every piece (doc_id, start, length, ...) a sequence_id and an offset in the sequence.

    Sequences have no gaps and hold at most `size` tokens. Lengths must lie between 1 and `size`."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(_slots(pack_lengths(counts, size)), "length long, low long, high long, first_sequence long, offset long")
    share = F.pmod(F.xxhash64("doc_id", "start"), F.lit(shuffle_partitions(spark)))
    pieces = pieces.withColumn("share", share)
    before = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")
    shares = pieces.groupBy("length", "share").count().select("length", "share", before.alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "start", "ids_crc32"))
    ranked = pieces.withColumn("inside", inside).join(shares, ["length", "share"]).withColumn("rank", F.col("before") + F.col("inside") - 1)
    # at most a few slots for each possible length, whatever the number of pieces
    placed = ranked.join(F.broadcast(slots), "length").where("rank between low and high")
    return placed.withColumn("sequence_id", F.expr("first_sequence + rank - low")).drop("share", "before", "inside", "rank", "low", "high", "first_sequence")


def pack_documents(docs: DataFrame, ranks_path: str, size: int = 1024, separator: int = 0) -> DataFrame:
    """Tokenize all texts, end each with `separator`, and pack them into sequences of `size` tokens.

    `ranks_path` names a file of lines `base64(token) rank` that every executor can open. Returns
    one row per piece: doc_id, start (tokens of the document before it), length, ids_crc32,
    doc_tokens (with the separator), sequence_id and offset. A null or empty text is a single
    separator. Every row is packed, with a null or repeated doc_id too; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = store(texts.mapInArrow(partial(_pieces, ranks_path=ranks_path, size=size, separator=separator), _PIECES), "pieces")
    return pack_pieces(pieces, size).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def default_ranks() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables: str, ranks_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), ranks_path or default_ranks())
