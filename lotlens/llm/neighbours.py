"""Nearest neighbours of vectors by multi-index hashing.

Learned rotations turn every vector into a binary code. Codes are cut into substrings, and each
substring has an index. If two codes differ in fewer than WORDS * (reach + 1) bits, some substring
differs in at most `reach` of them, so looking up all values that near finds every such code. Most of
the codes that are somewhat further away have such a substring too. What is found within `radius` bits
is then ranked by the true distance of the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = 16
WORDS = 16
#: With fewer than this many rows for each neighbour asked for, the near ones may not be among them.
ENOUGH = 20
_RESULT = "query_id long, vec_id long, score double"


@dataclass
class BinaryCodes:
    """A centre and rotations that turn vectors into WORDS substrings of WORD bits."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, turns: int = 20) -> BinaryCodes:
        """Rotate the principal axes so that the signs of the coordinates lose as little as possible,
        from as many random starts as the code has room for."""
        centre = sample.mean(0)
        centred = sample - centre
        main = np.linalg.svd(centred.T @ centred)[0][:, : WORD * WORDS]
        reduced, width = centred @ main, main.shape[1]
        draw, axes = np.random.default_rng(7), []
        for _ in range(-(-WORD * WORDS // width)):
            rotation = np.linalg.qr(draw.normal(size=(width, width)))[0]
            for _ in range(turns):
                left, _, right = np.linalg.svd(reduced.T @ np.where(reduced @ rotation > 0, 1.0, -1.0))
                rotation = left @ right
            axes.append(main @ rotation)
        return cls(centre, np.hstack(axes)[:, : WORD * WORDS])

    def of(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.centre) @ self.axes > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def _within(reach: int) -> np.ndarray:
    """All substring differences of at most `reach` bits."""
    return np.array([sum(1 << b for b in bits) for size in range(reach + 1) for bits in combinations(range(WORD), size)], np.uint16)


def _columns(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector")
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return table.column("vec_id").to_numpy(), vectors.flatten().to_numpy().reshape(table.num_rows, -1)


class BlockIndex:
    """The vectors of a block with an index of their codes for each substring."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: BinaryCodes, k: int):
        # of equal vectors only the k + 1 smallest ids can be among the nearest
        same = np.unique(vectors.view(np.dtype((np.void, vectors.shape[1] * 8))).ravel(), return_inverse=True)[1]
        order = np.lexsort((ids, same))
        start = np.flatnonzero(np.concatenate([[True], np.diff(same[order]) > 0]))
        order = order[np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order)))) <= k]
        self.ids, self.vectors, self.k = ids[order], vectors[order], k
        self.codes = codes.of(self.vectors)
        self.rows = [np.argsort(word, kind="stable") for word in self.codes.T]
        self.starts = [np.searchsorted(word[rows], np.arange((1 << WORD) + 1)) for word, rows in zip(self.codes.T, self.rows)]

    def candidates(self, code: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The rows that have a substring which differs from that of `code` by one of `near`."""
        hit = np.zeros(len(self.ids), bool)
        for rows, starts, word in zip(self.rows, self.starts, code):
            values = (near ^ word).astype(np.int64)
            first, size = starts[values], starts[values + 1] - starts[values]
            first, size = first[size > 0], size[size > 0]
            ends = np.cumsum(size)
            hit[rows[np.repeat(first + size - ends, size) + np.arange(ends[-1] if len(ends) else 0)]] = True
        return np.flatnonzero(hit)

    def nearest(self, query: int, vector: np.ndarray, code: np.ndarray, near: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest rows, nearest first."""
        at = self.candidates(code, near)
        at = at[np.bitwise_count(self.codes[at] ^ code).sum(1) <= radius]
        at = at[self.ids[at] != query]
        if len(at) < ENOUGH * self.k:
            at = np.flatnonzero(self.ids != query)
        distance = np.sqrt(((self.vectors[at] - vector) ** 2).sum(1))
        best = np.lexsort((self.ids[at], distance))[: self.k]
        return self.ids[at][best], distance[best]


def _search(batches: Iterator[pa.RecordBatch], codes: BinaryCodes, radius: int, reach: int, k: int) -> Iterator[pa.RecordBatch]:
    """Search each block for its queries. Batches hold the rows of a block, then its queries; the block
    is indexed once, and its queries pass by a batch at a time."""
    near, block, rows, index = _within(reach), None, [], None
    for batch in batches:
        place = batch.column("block").to_numpy() * 2 + batch.column("is_query").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(place)) + 1), len(place)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if place[start] // 2 != block:
                block, rows, index = place[start] // 2, [], None
            if place[start] % 2 == 0:
                rows.append(part)
                continue
            if index is None and rows:
                index, rows = BlockIndex(*_columns(pa.Table.from_batches(rows)), codes, k), []
            if index is not None:
                ids, vectors = _columns(part)
                found = [index.nearest(*query, near, radius) for query in zip(ids, vectors, codes.of(vectors))]
                query_ids = np.repeat(ids, [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query_ids, *map(np.concatenate, zip(*found)))], ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, radius: int = 111, reach: int = 4, max_sample: int = 20_000, block: int = 50_000) -> DataFrame:
    """The k nearest rows of `vectors` for each row of `queries` by Euclidean distance.

    Both tables have vec_id and embedding. A row is never its own neighbour; ties go to the smaller
    vec_id. Codes are learned from at most `max_sample` rows drawn by a hash; every row is indexed.
    A row is compared with a query if one of the 16 substrings of their codes differs in at most `reach`
    bits and the whole codes in at most `radius`. A query with fewer than 20 k such rows in a block
    is compared with the whole block, so it gets k neighbours if there are as many. Vectors that are null, zero, not as long as
    most, or hold a null or non-finite number take no part, nor do rows without a vec_id; rows that
    repeat a vec_id count once for each different vector. Returns query_id, rank (from 1), vec_id and
    score, the distance.
    """

    def usable(table: DataFrame) -> DataFrame:
        table = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return table.where("vec_id is not null").where(finite & F.exists("vector", lambda x: x != 0))

    rows, queries = usable(vectors), usable(queries)
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same_length = F.size("vector") == lengths[0]["n"]
    rows, queries = rows.where(same_length), queries.where(same_length)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).select("vector").toArrow()["vector"].combine_chunks()
    codes = BinaryCodes.learn(sample.flatten().to_numpy().reshape(len(sample), -1))

    # Each row goes to one block, each query to all of them.
    blocks = 1 + rows.count() // block
    rows = rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long").alias("block"), F.lit(0).alias("is_query"))
    queries = queries.select("vec_id", "vector", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), F.lit(1).alias("is_query"))
    # More partitions than blocks, so that few tasks get two of them.
    dealt = rows.unionByName(queries).repartition(4 * blocks, "block").sortWithinPartitions("block", "is_query")
    found = dealt.mapInArrow(partial(_search, codes=codes, radius=radius, reach=reach, k=k), _RESULT)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 nearest vectors of every embedding whose vec_id is divisible by 100."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
