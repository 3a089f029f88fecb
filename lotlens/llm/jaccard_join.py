"""Exact similarity join of texts on their word shingles, by prefix filters under several orders.

Two sets with a Jaccard similarity of at least t share, under *any* total order of the shingles, one
of the first floor((1 - t) * n) + 1 of each set. The join uses several orders at once: rare
shingles come first in all of them, ties are dealt differently, and a pair is compared only if it
shares a prefix shingle under every order.

How the work is spread:

* Equal sets become one before anything is compared; a text copied a million times costs one set
  per slice of the input.
* Shingles are counted in hash ranges; only those in two or more different sets return to their
  sets. A set that has too few of them cannot have a partner and is out.
* Shingles that exactly the same sets hold are bundled, so a passage that two documents share is one
  item with a weight, however long it is.
* Within a group that shares a prefix shingle, every set is first compared with one centre only.
  What remains between sets that are still in different components is compared in a second step, so
  no link is lost, and a family of copies costs about one comparison for each member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .hashing import from_planes, hash_words, mix, pack, planes, text_slices, unpack, window_hashes
from .storage import rows_by_part, shuffle_partitions, store

SHINGLE_BASE = 0x1B873593A5A5A5A5
_PACKED = "kind int, part int, docs binary, sets binary, sizes binary, shingles binary, counts binary"


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    names = ["kind", "part", "docs", "sets", "sizes", "shingles", "counts"]
    types = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _shingles(part: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text, repeats removed: (text number, hash), in that order."""
    words = hash_words(part.column("text"), lower=True)
    count = np.diff(words.first)
    hashes = window_hashes(words.hashes, width, SHINGLE_BASE)
    text = words.text_of
    whole = np.flatnonzero(text[: len(hashes)] == text[width - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    texts, values = [text[whole]], [hashes[whole]]
    for size in range(1, width):
        short = np.flatnonzero(count == size)
        if len(short):
            run = window_hashes(words.hashes, size, SHINGLE_BASE)[words.first[short]]
            texts.append(short)
            values.append(mix(run + np.uint64(size)) >> np.uint64(3))
    text, value = np.concatenate(texts), np.concatenate(values)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def _shingles_in_turn(part: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """What `_shingles` returns, found in a megabyte of text after the other: finding them takes many
    times the memory that they take themselves."""
    found, before = [], 0
    for few in text_slices([part], "text", 1 << 20):
        text, value = _shingles(few, width)
        found.append((text + before, value))
        before += few.num_rows
    text, value = map(np.concatenate, zip(*found))
    return text, value


def _split(batches: Iterator[pa.RecordBatch], width: int, ranges: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Per slice of texts: one row of (document, set, size), and the shingles by hash range."""
    for part in text_slices(batches, "text"):
        text, value = _shingles_in_turn(part, width)
        size = np.bincount(text, minlength=part.num_rows)
        first = np.concatenate([[0], np.cumsum(size)])
        sums = np.concatenate([[0], np.cumsum(mix(value), dtype=np.uint64)]).astype(np.uint64)
        key = mix(sums[first[1:]] - sums[first[:-1]] + size.astype(np.uint64)).view(np.int64)
        docs = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
        rows = [(0, int(docs[0]) % parts, pack(docs), planes(key.view(np.uint64)), pack(size), None, None)]
        only = np.zeros(part.num_rows, bool)
        only[np.unique(key, return_index=True)[1]] = True
        keep = only[text]
        text, value = text[keep], value[keep]
        where = ((value >> np.uint64(29)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
        order = np.argsort(where, kind="stable")
        ends = np.searchsorted(where[order], np.arange(ranges + 1))
        for p in np.flatnonzero(np.diff(ends)):
            at = order[ends[p] : ends[p + 1]]
            rows.append((1, int(p), None, pack(key[text[at]]), pack(size[text[at]]), planes(value[at]), None))
        yield _packed(rows)


def _count(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Count the sets of each shingle; send those in two or more back, by the set's part."""
    for part, rows in rows_by_part(batches):
        rows = list(rows)
        known = [(0, part, r["docs"], r["sets"], r["sizes"], None, None) for r in rows if r["kind"] == 0]
        if known:
            yield _packed(known)
        rows = [r for r in rows if r["kind"] == 1]
        if not rows:
            continue
        value = np.concatenate([from_planes(r["shingles"]) for r in rows])
        key = np.concatenate([unpack(r["sets"]) for r in rows])
        size = np.concatenate([unpack(r["sizes"]) for r in rows])
        order = np.argsort(value)
        ordered = value[order]
        again = np.zeros(len(order), bool)
        again[1:] = ordered[1:] == ordered[:-1]
        again[:-1] |= again[1:]
        order = order[again]
        order = order[np.lexsort((key[order], value[order]))]
        value, key, size = value[order], key[order], size[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (key[1:] != key[:-1])
        value, key, size = value[new], key[new], size[new]
        start = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else np.zeros(0, np.int64)
        count = np.diff(np.append(start, len(value)))
        owners = mix(np.add.reduceat(mix(key.view(np.uint64)), start)) if len(start) else np.zeros(0, np.uint64)
        owners, count = np.repeat(owners, count), np.repeat(count, count)
        keep = np.flatnonzero(count > 1)
        keep = keep[np.lexsort((key[keep], key[keep] % parts))]
        ends = np.searchsorted(key[keep] % parts, np.arange(parts + 1))
        out = [(1, int(p), None, pack(key[at]), pack(size[at]), planes(owners[at]), pack(count[at])) for p in np.flatnonzero(np.diff(ends)) for at in [keep[ends[p] : ends[p + 1]]]]
        if out:
            yield _packed(out)


def _prefixes(batches: Iterator[pa.RecordBatch], percent: int, orders: int) -> Iterator[pa.RecordBatch]:
    """Sets that can have a partner: size, shared shingles, their bundles, and the prefixes.

    Shingles that the same sets hold form a bundle, which stands for all of them: two sets share
    either the whole bundle or none of it. Bundles stay together in every order; one that the end of
    a prefix would cut belongs to it."""
    for _, rows in rows_by_part(batches):
        rows = list(rows)
        owners = np.concatenate([from_planes(r["shingles"]) for r in rows])
        key = np.concatenate([unpack(r["sets"]) for r in rows])
        size = np.concatenate([unpack(r["sizes"]) for r in rows])
        count = np.concatenate([unpack(r["counts"]) for r in rows])
        order = np.lexsort((owners, key))
        key, owners = key[order], owners[order]
        new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (owners[1:] != owners[:-1])]))
        times = np.diff(np.append(new, len(key)))
        key, owners, size, count = key[new], owners[new], size[order][new], count[order][new]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        out = []
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(key)]):
            n, shared = int(size[a]), int(times[a:b].sum())
            if 100 * shared < percent * n:
                continue
            length = n - -(-percent * n // 100) + 1 - (n - shared)
            own, heads = owners[a:b], []
            for k in range(orders):
                by = np.lexsort((mix(own + np.uint64(k)), count[a:b]))
                before = np.cumsum(times[a:b][by]) - times[a:b][by]
                inside = before < length
                heads.append([{"bundle": o, "before": t} for o, t in zip(own[by[inside]].view(np.int64).tolist(), before[inside].tolist())])
            out.append((int(key[a]), n, shared, [{"owners": o, "times": t} for o, t in zip(own.view(np.int64).tolist(), times[a:b].tolist())], heads))
        if out:
            bundle = pa.list_(pa.struct([("owners", pa.int64()), ("times", pa.int32())]))
            head = pa.struct([("bundle", pa.int64()), ("before", pa.int32())])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.int32(), pa.int32(), bundle, pa.list_(pa.list_(head))])], ["key", "n", "shared", "bundles", "heads"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_arrays([pa.array(unpack(row["docs"])), pa.array(from_planes(row["sets"]).view(np.int64)), pa.array(unpack(row["sizes"]))], ["doc_id", "key", "n_shingles"])


def _possible(percent: int) -> str:
    """Whether two sets can be similar if nothing before the bundle at hand is common to them."""
    return f"100L * least(rest, rest_b) >= {percent}L * (n + n_b - least(rest, rest_b))"


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("bundles").alias("of_a"))
    right = sets.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("bundles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("sizes"), F.expr("aggregate(array_intersect(of_a, of_b), 0, (total, bundle) -> total + bundle.times)").alias("common"))
    return both.where(f"100L * common >= {percent}L * (sizes - common)").select("a", "b")


def similar_sets(sets: DataFrame, percent: int, orders: int) -> DataFrame:
    """Links (a, b) that connect all sets with the wanted similarity, directly or over others."""
    heads = sets.select("key", "n", "shared", F.posexplode("heads").alias("in_order", "head"))
    heads = heads.select("key", "n", "shared", "in_order", F.explode("head").alias("h"))
    # from the first common bundle on, both sets must hold enough: what comes before it is not common
    heads = heads.select("key", "n", "shared", "in_order", "h.bundle", (F.col("shared") - F.col("h.before")).alias("rest"))
    in_all = (1 << orders) - 1

    def under_all(pairs: DataFrame) -> DataFrame:
        """Keep the pairs that share a prefix shingle under every order."""
        marks = pairs.groupBy("a", "b").agg(F.bit_or(F.expr("shiftleft(1, in_order)")).alias("under"))
        return marks.where(f"under = {in_all}").select("a", "b")

    centre = F.min(F.struct((F.col("n") - F.col("shared")).alias("own"), "key", "n", "rest")).alias("c")
    centres = heads.groupBy("in_order", "bundle").agg(centre, F.count("*").alias("sets")).where("sets > 1")
    centres = centres.select("in_order", "bundle", F.col("c.key").alias("b"), F.col("c.n").alias("n_b"), F.col("c.rest").alias("rest_b"))
    near = heads.join(centres, ["in_order", "bundle"]).where("key != b").where(_possible(percent))
    links = store(_verified(under_all(near.withColumnRenamed("key", "a")), sets, percent), "near-centre")

    label = connected_components(links).withColumnRenamed("node", "key")
    heads = heads.join(label, "key", "left").withColumn("component", F.coalesce("component", "key"))
    members = heads.select("in_order", "bundle", F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("rest").alias("rest_b"), F.col("component").alias("component_b"))
    main = heads.groupBy("in_order", "bundle").agg(F.min(F.struct((F.col("n") - F.col("shared")).alias("own"), "key", "component")).alias("c"), F.min("component").alias("low"), F.max("component").alias("high"))
    main = main.where("low != high").select("in_order", "bundle", F.col("c.component").alias("main"))
    others = heads.join(main, ["in_order", "bundle"]).where("component != main")
    rest = others.join(members, ["in_order", "bundle"]).where("component != component_b").where(_possible(percent))
    rest = rest.select(F.least("key", "b").alias("a"), F.greatest("key", "b").alias("b"), "in_order")
    known = label.where("key != component").select(F.col("key").alias("a"), F.col("component").alias("b"))
    return store(known.unionByName(_verified(under_all(rest), sets, percent)), "links")


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 75, orders: int = 3) -> DataFrame:
    """Group documents whose word shingles are similar, directly or over other documents.

    Words are runs of bytes other than white space, with A-Z lowered. A document is the set of its
    shingles of `width` words; a shorter one is a single shingle of all its words. Two documents
    are linked if 100 * common >= percent * all shingles of both.

    Returns one row for each row of `docs` that has a doc_id: doc_id, n_shingles and component_id,
    the smallest doc_id that links reach. A null or blank text has no shingles and no links. Rows
    that repeat a doc_id each get a row; what one of them is linked to, all are. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    # a slice of texts sends a row to each hash range, and a range one to each part of the sets; the
    # fewer ranges there are, the more shingles of a text share one mention of their set
    parts = shuffle_partitions(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    split = texts.mapInArrow(partial(_split, width=width, ranges=parts, parts=parts), _PACKED)
    counted = split.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(partial(_count, parts=parts), _PACKED)
    counted = store(counted, "shingles")
    members = counted.where("kind = 0").select("docs", "sets", "sizes").mapInArrow(_members, "doc_id long, key long, n_shingles long")
    shared = counted.where("kind = 1").repartition(parts, "part").sortWithinPartitions("part")
    sets = store(shared.mapInArrow(partial(_prefixes, percent=percent, orders=orders), "key long, n int, shared int, bundles array<struct<owners: long, times: int>>, heads array<array<struct<bundle: long, before: int>>>"), "sets")
    links = similar_sets(sets, percent, orders)
    # a set stands for its smallest document, so the smallest node of a component is what is wanted
    first = members.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first"))
    for end in ("a", "b"):
        links = links.join(first.withColumnRenamed("key", end), end).drop(end).withColumnRenamed("first", f"{end}_doc")
    groups = connected_components(links.select(F.col("a_doc").alias("a"), F.col("b_doc").alias("b"))).withColumnRenamed("node", "first")
    groups = first.join(groups, "first", "left").select("key", F.coalesce("component", "first").alias("component"))
    found = members.join(groups, "key", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of similar ones; rows without a
    doc_id stay. Of rows that repeat a doc_id, all or none stay."""
    groups = jaccard_components(docs, **options)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"].cast("long") == dropped["_dropped"], "left_anti")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return jaccard_components(spark.read.parquet(f"{tables}/documents.parquet"))
