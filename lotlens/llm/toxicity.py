"""Toxicity scores from the nearest labelled examples, by exact TF-IDF cosine.

Every word of a text is a term. Its weight is TF-IDF times how much more often toxic examples hold it
than chance explains, and never zero: words that mark toxicity decide between examples that share
them, and all the other words find copies and related texts. Common words of the examples are rows of
a matrix, all others have posting lists; together they give the cosine of a text to every example. The
nearest ones vote with their similarity, and are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import hash_words, text_bytes, text_slices

#: Words that this share of the examples hold are kept in the matrix.
COMMON = 1 / 32
#: Weight of a word that says nothing about toxicity, beside those that do.
FLOOR = 0.02
#: ASCII characters other than letters and digits separate words.
_PLAIN = np.array([i if i > 127 or chr(i).isalnum() else 32 for i in range(256)], np.uint8)


@dataclass
class Terms:
    """The different words of several texts: text number, hash and count of each, sorted by hash."""

    text: np.ndarray
    term: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        """Texts are taken a megabyte at a time, so long ones need little more memory than short ones."""
        found, before = [(np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, np.int32))], 0
        for part in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", 1 << 20):
            data, offsets = text_bytes(part.column("text"))
            plain = pa.Array.from_buffers(pa.large_string(), part.num_rows, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_PLAIN[data])])
            words = hash_words(plain, lower=True)
            order = np.lexsort((words.text_of, words.hashes))
            text, term = words.text_of[order], words.hashes[order]
            new = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (text[1:] != text[:-1])])[: len(term)])
            found.append(((text[new] + before).astype(np.int32), term[new], np.diff(np.append(new, len(term))).astype(np.int32)))
            before += part.num_rows
        text, term, times = map(np.concatenate, zip(*found))
        order = np.argsort(term, kind="stable")
        return cls(text[order], term[order], times[order])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors over all their words.

    Word i has the postings `lists[i]` to `lists[i + 1]` (example and weight), or the row `row[i]` of
    `matrix` if that is not negative."""

    terms: np.ndarray
    idf: np.ndarray
    unseen: float
    lists: np.ndarray
    example: np.ndarray
    weights: np.ndarray
    row: np.ndarray
    matrix: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, toxic: np.ndarray, ids: np.ndarray) -> ExampleIndex:
        """Weigh the words and index the examples."""
        found, n = Terms.of(texts), len(toxic)
        terms, at, held = np.unique(found.term, return_inverse=True, return_counts=True)
        rate = toxic.mean() if n else 0.0
        surplus = np.bincount(at, toxic[found.text], len(terms)) - held * rate
        marking = np.maximum(0, surplus / np.sqrt(held * rate * (1 - rate) + 1) - 2) / 10
        idf = np.log1p(n / held) * (FLOOR + marking)
        weights = (1 + np.log(found.times)) * idf[at]
        weights /= np.sqrt(np.bincount(found.text, weights**2, n))[found.text]
        common = held > max(1, n * COMMON)
        row = np.where(common, np.cumsum(common) - 1, -1).astype(np.int32)
        matrix = np.zeros((int(common.sum()), n))
        inside = common[at]
        matrix[row[at[inside]], found.text[inside]] = weights[inside]
        lists = np.concatenate([[0], np.cumsum(np.where(common, 0, held))])
        return cls(terms, idf, float(np.log1p(n) * FLOOR), lists, found.text[~inside], weights[~inside], row, matrix, toxic, ids)

    def cosines(self, found: Terms, texts: int) -> Iterator[np.ndarray]:
        """The cosines of each text to all examples."""
        at = np.minimum(np.searchsorted(self.terms, found.term), max(0, len(self.terms) - 1))
        known = self.terms[at] == found.term if len(self.terms) else np.zeros(len(at), bool)
        vector = np.full(len(at), self.unseen)
        vector[known] = self.idf[at[known]]
        vector *= 1 + np.log(found.times)
        vector /= np.sqrt(np.bincount(found.text, vector**2, texts))[found.text]
        order = np.flatnonzero(known)
        order = order[np.argsort(found.text[order], kind="stable")]
        text, at, vector = found.text[order], at[order], vector[order]
        for start in range(0, texts, 256):
            a, b = np.searchsorted(text, [start, start + 256])
            own, word, weight = text[a:b] - start, at[a:b], vector[a:b]
            common = self.row[word] >= 0
            counts = np.zeros((min(256, texts - start), len(self.matrix)))
            counts[own[common], self.row[word[common]]] = weight[common]
            shared = counts @ self.matrix
            own, word, weight = own[~common], word[~common], weight[~common]
            first = np.searchsorted(own, np.arange(len(shared) + 1))
            for total, c, d in zip(shared, first, first[1:]):
                begins, ends = self.lists[word[c:d]], self.lists[word[c:d] + 1]
                postings = _ranges(begins, ends)
                yield total + np.bincount(self.example[postings], self.weights[postings] * np.repeat(weight[c:d], ends - begins), len(total))

    def score(self, cosines: np.ndarray, k: int) -> tuple[float, list[int]]:
        """Vote of the k nearest examples that share a word with a text, and their ids, nearest first
        and ties to the earlier one. A copy outweighs all that are only related; without related
        examples a text counts as clean."""
        cosines = cosines.round(9)
        near = np.flatnonzero(cosines >= (np.partition(cosines, -k)[-k] if len(cosines) > k else 0))
        near = near[np.argsort(-cosines[near], kind="stable")][:k]
        near = near[cosines[near] > 0]
        weights = cosines[near] / (1.01 - np.minimum(cosines[near], 1))
        return float(weights @ self.toxic[near] / (weights.sum() + 0.01)), self.ids[near].tolist()


def _score(batches: Iterator[pa.RecordBatch], index: ExampleIndex, neighbours: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        cosines = index.cosines(Terms.of(part.column("text")), part.num_rows)
        score, evidence = zip(*(index.score(c, neighbours) for c in cosines))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])


def fit_examples(docs: DataFrame, labels: DataFrame, max_examples: int = 2000) -> ExampleIndex:
    """Index a bounded sample of labelled documents: up to `max_examples` of each label.

    Examples are drawn by a hash of doc_id, never from the held-out fifth (crc32 of the doc_id as
    text divisible by 5). Labels other than 0 and 1 and rows without a doc_id or text are ignored;
    contradicting labels of one doc_id count as toxic."""
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    labels = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out("doc_id"))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = [labels.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples) for t in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    table = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").dropDuplicates(["doc_id"]).toArrow().combine_chunks().sort_by("doc_id")
    text = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    return ExampleIndex.fit(text, table["toxic"].to_numpy().astype(np.int64), table["doc_id"].to_numpy())


def held_out(column: str) -> Column:
    """Whether a document belongs to the fifth that no example comes from."""
    return F.crc32(F.col(column).cast("string")) % 5 == 0


def toxicity_scores(docs: DataFrame, index: ExampleIndex, neighbours: int = 15) -> DataFrame:
    """Score every text: doc_id, score (0 to 1; higher is likelier toxic) and evidence, the doc_ids
    of the nearest examples. Null and blank texts have no evidence and the score 0.
    Every row gets a row, with a null doc_id too; other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_score, index=index, neighbours=neighbours), "doc_id long, score double, evidence array<long>")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    scores = toxicity_scores(docs, fit_examples(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
