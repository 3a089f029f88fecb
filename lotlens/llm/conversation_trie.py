"""Prefix trie of conversations by vertical bitmaps.

Every shard holds a bounded run of conversations in the order of their ids, one bit for each. Its index
maps a place and a turn to the bitset of conversations with that turn there. Going depth first, a
node's bitset intersected with the postings of the next place gives its children; the bits that are
set give its size, its smallest member and the list of conversations that end in it.

Nodes of different shards are the same if their paths are, which a 128-bit digest of the path tells.
Sums over subtrees need no step for each level: the shard that holds a node's smallest member holds
all nodes above it too, so it alone adds what the node counts for, and shards are summed at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import pack, unpack
from .storage import shuffle_partitions, store

ROOT = bytes(16)
_WORD = r"[^\x20\x09-\x0D]+"
_NODE = "shard long, place int, size int, key binary, parent binary, depth long, words long, n_convs long, first long, ends binary"


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row a conversation: conv_id, and digest and word count of each turn, in order."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(_WORD)).alias("words")).alias("t"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(ids.distinct(), allowMissingColumns=True)  # a null turn is not collected
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.col("t.digest").alias("digests"), F.col("t.words").alias("words"))


def _bits(bitset: int) -> np.ndarray:
    """The places of the bits that are set, ascending."""
    data = np.frombuffer(bitset.to_bytes((bitset.bit_length() + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little"))


def _grow(ids: list[int], digests: list[list[bytes]], words: list[list[int]]) -> pa.RecordBatch:
    """The trie of one shard, its nodes in depth-first order."""
    postings: defaultdict[tuple[int, bytes], int] = defaultdict(int)
    done: defaultdict[int, int] = defaultdict(int)
    for i, turns in enumerate(digests):
        done[len(turns)] |= 1 << i
        for at, turn in enumerate(turns):
            postings[at, turn] |= 1 << i
    numbers, nodes, parents = np.array(ids, np.int64), [], []
    waiting = [((1 << len(ids)) - 1, ROOT, None, 0, -1)]
    while waiting:
        members, key, above, depth, parent = waiting.pop()
        first = (members & -members).bit_length() - 1
        ends = members & done[depth]
        place = len(nodes)
        parents.append(parent)
        nodes.append((ids[0], place, key, above, depth, words[first][depth - 1] if depth else 0, members.bit_count(), ids[first], pack(numbers[_bits(ends)]) if ends else None))
        left, children = members ^ ends, []
        while left:
            turn = digests[(left & -left).bit_length() - 1][depth]
            child = left & postings[depth, turn]
            left ^= child
            children.append((child, blake2b(key + turn, digest_size=16).digest(), key, depth + 1, place))
        waiting += reversed(children)
    size = [1] * len(nodes)
    for place in range(len(nodes) - 1, 0, -1):
        size[parents[place]] += size[place]
    shard, place, key, above, depth, count, n, first, ends = zip(*nodes)
    columns = [(shard, pa.int64()), (place, pa.int32()), (size, pa.int32()), (key, pa.binary()), (above, pa.binary()), (depth, pa.int64()), (count, pa.int64()), (n, pa.int64()), (first, pa.int64()), (ends, pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["shard", "place", "size", "key", "parent", "depth", "words", "n_convs", "first", "ends"])


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Cut conversations, sorted by id, into shards of at most `most` of them and 16 turns for each."""
    ids, digests, words, held = [], [], [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        if ids and (len(ids) == most or held + len(row["digests"]) > 16 * most):
            yield _grow(ids, digests, words)
            ids, digests, words, held = [], [], [], 0
        ids.append(row["conv_id"])
        digests.append(row["digests"])
        words.append(row["words"])
        held += len(row["digests"])
    if ids:
        yield _grow(ids, digests, words)


def _subtrees(shard: pa.Table) -> pa.Table:
    """Sum leaves and saved words over the subtree of each node of a shard."""
    shard = shard.sort_by("place")
    start = np.arange(shard.num_rows)
    end = start + shard.column("size").to_numpy()
    sums = []
    for name in ("leaf", "saved"):
        total = np.concatenate([[0], np.cumsum(shard.column(name).to_numpy())])
        sums.append(pa.array(total[end] - total[start], pa.int64()))
    return pa.Table.from_arrays([shard.column("key"), *sums], ["key", "leaf", "saved"])


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids that end in each node, shard after shard; only one shard's list is held at once."""
    key, digest = None, None
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            text = ",".join(map(str, unpack(row["ends"]).tolist())).encode()
            if row["key"] == key:
                digest.update(b"," + text)
                continue
            if key is not None:
                found.append((key, digest.hexdigest()))
            key, digest = row["key"], sha256(text)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = 4096) -> DataFrame:
    """The prefix trie of all conversations in `turns` (conv_id, turn, role, text).

    A conversation is its turns by `turn`, null first; equal ones by a digest of their content, so the
    order of the rows never matters. A node stands for a sequence of first turns, the root for none.
    Null roles and texts count as empty, rows without a conv_id are left out, other columns are
    ignored. Ids in the column conv_id of `conversations` take part without having turns. An empty
    table has no nodes.

    Returns one row a node: conv_id (its smallest member) and depth, which name it together;
    parent_conv_id (null at the root); n_convs, the conversations that start with it; n_children;
    n_leaves, the childless nodes of its subtree; saved_tokens, the words that storing each turn of
    the subtree once saves; ends_sha256, a digest of the ids that end in it, ascending and joined by
    commas. A shard holds at most `shard` conversations; one conversation has to fit a task.
    """
    parts = shuffle_partitions(turns.sparkSession)
    rows = store(_sequences(turns, conversations), "conversations")
    rows = rows.repartitionByRange(parts, "conv_id").sortWithinPartitions("conv_id")
    shards = store(rows.mapInArrow(partial(_shards, most=shard), _NODE), "trie-shards")

    nodes = shards.groupBy("key").agg(F.min("first").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.max("words").alias("words"), F.sum("n_convs").alias("n_convs"))
    nodes = store(nodes, "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, "key", "left").na.fill(0, ["n_children"]).join(above, "parent", "left")

    # the shard of a node's smallest member adds what the node counts for
    counted = nodes.select("key", F.col("conv_id").alias("first"), F.expr("if(n_children = 0, 1L, 0L)").alias("leaf"), F.expr("(n_convs - 1) * words").alias("saved"))
    values = shards.select("shard", "place", "size", "key", "first").join(counted, ["key", "first"], "left").na.fill(0, ["leaf", "saved"])
    sums = values.groupBy("shard").applyInArrow(_subtrees, "key binary, leaf long, saved long")
    sums = sums.groupBy("key").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    ends = shards.where("ends is not null").select("key", "shard", "ends").repartition(parts, "key").sortWithinPartitions("key", "shard")
    ends = ends.mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    found = nodes.join(sums, "key").join(ends, "key", "left").na.fill(sha256().hexdigest(), ["ends_sha256"])
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
