"""Byte-pair encoding through a table of distinct words.

Texts are split into words, and slices of the input number their distinct words. These go to parts of
the corpus-wide word table, where each word is encoded once, however often it occurs; its ids return
to the slices and are joined with the places the word was split from. Decoding joins the ids with the
pieces of the vocabulary. Only the distinct words of a slice travel, packed by part, so a word that
makes up a third of all texts costs one entry a slice.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from zstandard import ZstdCompressor, ZstdDecompressor

from .byte_pairs import PATTERN
from .hashing import expand, squeeze, text_slices
from .storage import rows_by_part, shuffle_partitions, store

_SLICE = "home long, part int, docs array<bigint>, sizes binary, numbers binary, lengths binary, content binary"


class WordSplitter:
    """Cuts texts where the tokenizer does: around special tokens first, then by the split pattern."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.pattern = regex.compile(PATTERN)
        self.by_tokenizer = tokenizer.pre_tokenizer.pre_tokenize_str
        special = [str(t) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True)))})") if special else None
        # letters and digits younger than the tokenizer's Unicode tables, which it takes for signs
        known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
        ends = {end for _, (_, end) in self.by_tokenizer("," + ",".join(known))}
        self.young = frozenset(c for i, c in enumerate(known) if 2 * i + 1 not in ends)

    def words(self, text: str) -> list[str]:
        """The words of a text, white space included; joined, they are the text."""
        if self.special is not None and self.special.search(text):
            parts = self.special.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if not text.isascii() and not self.young.isdisjoint(text):
            return [text[a:b] for _, (a, b) in self.by_tokenizer(text)]
        return self.pattern.findall(text)


@lru_cache(2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(2)
def _splitter(path: str) -> WordSplitter:
    return WordSplitter(_tokenizer(path))


def _rows(columns: list[list]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["home", "part", "docs", "sizes", "numbers", "lengths", "content"])


def _split(batches: Iterator[pa.RecordBatch], path: str, parts: int) -> Iterator[pa.RecordBatch]:
    """For each slice of texts, one row with the word numbers of all texts and the part that each
    word went to (part -1), and one row of distinct words for each part."""
    words_of = _splitter(path).words
    home = TaskContext.get().partitionId() << 32
    for part in text_slices(batches, "text", 32 << 20):
        known: defaultdict[str, int] = defaultdict()
        known.default_factory = known.__len__
        numbers = []
        for text in part.column("text"):
            words = words_of(text.as_py() or "")
            numbers.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
        number = np.concatenate(numbers)
        # frequent words get small numbers, which pack well
        by_count = np.argsort(-np.bincount(number, minlength=len(known)), kind="stable")
        rank = np.empty(len(known), np.int64)
        rank[by_count] = np.arange(len(known))
        found = list(known)
        words = [found[i].encode() for i in by_count.tolist()]
        to = np.fromiter((crc32(w) % parts for w in words), np.int64, len(words))
        order = np.argsort(to, kind="stable")
        ends = np.searchsorted(to[order], np.arange(parts + 1))
        home += 1
        rows = [(home, -1, part.column("doc_id").to_pylist(), squeeze(np.array([len(n) for n in numbers])), squeeze(rank[number]), None, squeeze(to))]
        for p in np.flatnonzero(np.diff(ends)).tolist():
            own = [words[i] for i in order[ends[p] : ends[p + 1]].tolist()]
            rows.append((home, p, None, None, None, squeeze(np.array([len(w) for w in own])), ZstdCompressor().compress(b"".join(own))))
        yield _rows(list(zip(*rows)))


def _encode_parts(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Encode the distinct words of each part once, and send every slice the ids of its words."""
    tokenizer = _tokenizer(path)
    for part, rows in rows_by_part(batches):
        ids_of: dict[bytes, bytes] = {}
        for row in rows:
            ends = np.cumsum(expand(row["lengths"])).tolist()
            data = ZstdDecompressor().decompress(row["content"])
            words = [data[a:b] for a, b in zip([0, *ends], ends)]
            new = [w for w in words if w not in ids_of]
            found = tokenizer.encode_batch([w.decode() for w in new], add_special_tokens=False)
            ids_of.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, found))
            ids = [ids_of[w] for w in words]
            yield _rows([[row["home"]], [part], [None], [None], [None], [squeeze(np.array([len(i) // 4 for i in ids]))], [squeeze(np.frombuffer(b"".join(ids), "<u4"))]])


@lru_cache(2)
def _pieces(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vocabulary as a table from id to piece: start and length in one run of bytes."""
    tokenizer = _tokenizer(path)
    # byte-level vocabularies write printable Latin-1 bytes as themselves, and the others from U+0100 on
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {i: str(t).encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    piece = {i: bytes(byte_of[c] for c in token) for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if i not in special} | special
    pieces = [piece.get(i, b"") for i in range(max(piece) + 1)]
    lengths = np.array([len(p) for p in pieces], np.int64)
    return np.cumsum(lengths) - lengths, lengths, np.frombuffer(b"".join(pieces), np.uint8)


def _runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs flat[start : start + length] in a row."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def _join_back(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Put the ids of a slice's words where the words were, and join the ids with their pieces."""
    starts_of, lengths_of, data = _pieces(path)
    for _, rows in groupby((row for batch in batches for row in batch.to_pylist()), key=itemgetter("home")):
        texts, *found = rows  # in the order of their parts: the texts, with part -1, come first
        order = np.argsort(expand(texts["content"]), kind="stable")
        ids = np.concatenate([expand(r["content"]) for r in found] or [np.zeros(0, np.int64)]).astype("<u4")
        sizes = np.concatenate([expand(r["lengths"]) for r in found] or [np.zeros(0, np.int64)])
        starts, lengths = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        starts[order], lengths[order] = np.cumsum(sizes) - sizes, sizes
        ends = np.cumsum(expand(texts["sizes"]))
        numbers = expand(texts["numbers"])
        docs, encoded, decoded, held = [], [], [], 0
        for doc, a, b in zip(texts["docs"], [0, *ends.tolist()], ends.tolist()):
            own = _runs(ids, starts[numbers[a:b]], lengths[numbers[a:b]])
            docs.append(doc)
            encoded.append(own.tobytes())
            decoded.append(_runs(data, starts_of[own], lengths_of[own]).tobytes())
            held += len(decoded[-1])
            if held > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(encoded, pa.binary()), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])
                docs, encoded, decoded, held = [], [], [], 0
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(encoded, pa.binary()), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])


def encode_by_words(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every text: doc_id, ids (little-endian unsigned 32-bit integers) and decoded, the bytes
    that the ids decode to.

    `tokenizer_path` names the JSON file of a byte-level BPE tokenizer that driver and executors can
    open. Ids are those of its `encode` without added special tokens; a special token that stands in a
    text becomes its id. A null text counts as empty and has no ids. Every row gets a row, with a null
    or repeated doc_id too; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spark = docs.sparkSession
    parts = shuffle_partitions(spark)
    slices = store(texts.mapInArrow(partial(_split, path=tokenizer_path, parts=parts), _SLICE), "word-numbers")
    words = slices.where("part >= 0").repartition(parts, "part").sortWithinPartitions("part")
    found = slices.where("part < 0").unionByName(words.mapInArrow(partial(_encode_parts, path=tokenizer_path), _SLICE))
    together = found.repartition(parts, "home").sortWithinPartitions("home", "part")
    return together.mapInArrow(partial(_join_back, path=tokenizer_path), "doc_id long, ids binary, decoded binary")


def document_word_tokens(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = encode_by_words(spark.read.parquet(f"{tables}/documents.parquet"), path)
    count = (F.octet_length("ids") / 4).cast("long")
    return found.select("doc_id", count.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
