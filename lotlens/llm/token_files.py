"""Token counts of documents in flat token files.

A token file is a run of little-endian unsigned ids of 2 or 4 bytes without an index; a separator id
ends each document. Files are cut into blocks, and each block is searched for separators at once. A
document can span many blocks: a prefix scan over the blocks' summaries (separators, tokens after
the last one) tells each block which document it starts in and how much of it came before.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .byte_pairs import encode_texts
from .storage import shuffle_partitions, store

_BLOCK = "file string, block long, tokens long, n_ends long, last_in_block long, ends binary"
_COUNT = "file string, document long, start long, n_tokens long"


def _line_end(separator: int, width: int) -> tuple[bytes, str]:
    """The separator as bytes: all but the last one, which a text writer puts after every row."""
    end = separator.to_bytes(width, "little")
    if end[-1] > 127:
        raise ValueError(f"the last byte of separator {separator} is above 127")
    return end[:-1], chr(end[-1])


def write_token_files(tokens: DataFrame, path: str, separator: int, width: int = 4) -> None:
    """Write rows of `ids`, little-endian unsigned ids of `width` bytes each, to flat files at `path`.

    Partition n becomes the file part-n..., in row order, with `separator` after every row. The last
    byte of the separator has to be below 128. A null row is an empty document."""
    start, line_end = _line_end(separator, width)
    rows = F.concat(F.coalesce("ids", F.lit(b"")), F.lit(start)).cast("string")
    tokens.select(rows.alias("value")).write.text(path, lineSep=line_end)


def write_token_corpus(tokens: DataFrame, path: str, separator: int, width: int = 4) -> None:
    """Write rows of `doc_id` and `ids` to flat token files, and beside them which document is where.

    The task that writes `kind=tokens/<file>` also writes `kind=places/<file>` of the same name, with
    the place and doc_id of each of its documents. Nothing has to be computed again to tell which
    document is which, so neither lost executors nor another split of the input can mix them up."""
    start, line_end = _line_end(separator, width)
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = tokens.select(place.alias("place"), F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("ids", F.lit(b"")).alias("ids"))
    both = F.array(
        F.struct(F.lit("tokens").alias("kind"), F.concat("ids", F.lit(start)).cast("string").alias("value")),
        F.struct(F.lit("places").alias("kind"), F.concat_ws(" ", F.col("place").cast("string"), "doc_id").alias("value")),
    )
    rows = placed.select("place", F.explode(both).alias("row")).select("row.kind", "place", "row.value")
    # sorted by kind, as the writer wants it, the rows of each kind stay in order
    rows.sortWithinPartitions("kind", "place").drop("place").write.partitionBy("kind").text(path, lineSep=line_end)


def count_corpus_tokens(spark: SparkSession, path: str, separator: int, width: int = 4) -> DataFrame:
    """Tokens of each document that `write_token_corpus` wrote: doc_id, n_tokens, file and start."""
    name = F.element_at(F.split("file", "/"), -1)
    rows = spark.read.schema("value string, kind string").text(path, lineSep=_line_end(separator, width)[1])
    places = rows.where("kind = 'places'").select("value", F.col("_metadata.file_name").alias("file"))
    if places.isEmpty():  # an empty corpus has no files
        return spark.createDataFrame([], "doc_id long, n_tokens long, file string, start long")
    counts = count_tokens(spark, f"{path}/kind=tokens", separator, width).withColumn("file", name)
    value = F.split("value", " ")
    places = places.select("file", value[0].cast("long").alias("document"), F.try_element_at(value, F.lit(2)).cast("long").alias("doc_id"))
    return places.join(counts, ["file", "document"]).select("doc_id", "n_tokens", "file", "start")


def _find(batches: Iterator[pa.RecordBatch], separator: int, width: int, block: int) -> Iterator[pa.RecordBatch]:
    """Places of the separators in each block, from the block's start. Rows without `content` name a
    block of a file, and only that part of the file is read."""
    for batch in batches:
        contents = batch.column("content") if "content" in batch.schema.names else None
        for i, file in enumerate(batch.column("path").to_pylist()):
            if contents is None:
                first = batch.column("block")[i].as_py()
                with open(file.removeprefix("file:"), "rb") as source:
                    source.seek(first * block * width)
                    ids = np.frombuffer(source.read(block * width), f"<u{width}")
            else:
                first, ids = 0, np.frombuffer(contents[i].as_buffer(), f"<u{width}")
            rows = []
            for k, at in enumerate(range(0, len(ids), block), first):
                part = ids[at : at + block]
                ends = np.flatnonzero(part == separator)
                rows.append((file, k, len(part), len(ends), int(ends[-1]) if len(ends) else None, ends.astype("<u4").tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.string(), *[pa.int64()] * 4, pa.binary()])], ["file", "block", "tokens", "n_ends", "last_in_block", "ends"])


def _stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that end in each block, with what earlier blocks hold of the first one."""
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.frombuffer(row["ends"], "<u4").astype(np.int64) + row["tokens_before"]
            if row["last"] and (not len(ends) or ends[-1] + 1 < row["tokens_before"] + row["tokens"]):
                ends = np.append(ends, row["tokens_before"] + row["tokens"])  # no separator at the end
            if len(ends):
                starts = np.concatenate([[row["last_end"] + 1], ends[:-1] + 1])
                yield pa.RecordBatch.from_arrays([pa.array([row["file"]] * len(ends)), pa.array(np.arange(len(ends)) + row["ends_before"]), pa.array(starts), pa.array(ends - starts)], ["file", "document", "start", "n_tokens"])


def count_tokens(spark: SparkSession, path: str, separator: int, width: int = 4, block: int = 1 << 20) -> DataFrame:
    """Count the tokens of every document in the token files at `path` (a file, folder or pattern).

    Returns file, document (from 0 in each file), start (tokens before it in the file) and n_tokens
    without the separator. Tokens after the last separator are one more document; an empty file has
    none. Files in a folder that all executors share are read in blocks, by many tasks; one in another
    store is read whole by one task, and can have 2 GB at most."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    local = F.col("path").startswith("file:")
    last = F.expr(f"(length - 1) div {block * width}")
    blocks = files.where(local & (F.col("length") > 0)).select("path", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    find = partial(_find, separator=separator, width=width, block=block)
    found = blocks.repartition(shuffle_partitions(spark), "path", "block").mapInArrow(find, _BLOCK)
    if not files.where(~local).select("path").isEmpty():
        found = found.unionByName(files.where(~local).select("path", "content").mapInArrow(find, _BLOCK))
    found = store(found, "blocks")
    # one small row for each block of a million tokens
    summary = found.select("file", "block", "tokens", "n_ends", "last_in_block")
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("tokens_before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    summary = summary.withColumn("ends_before", F.coalesce(F.sum("n_ends").over(before), F.lit(0)))
    summary = summary.withColumn("last_end", F.coalesce(F.max(F.col("tokens_before") + F.col("last_in_block")).over(before), F.lit(-1)))
    summary = summary.withColumn("last", F.lead("block").over(order).isNull()).drop("tokens", "n_ends", "last_in_block")
    return found.join(summary, ["file", "block"]).mapInArrow(_stitch, _COUNT)


def document_token_counts(spark: SparkSession, tables: str, ranks_path: str | None = None) -> DataFrame:
    """Write all documents as token files, and count the tokens of each one in them."""
    ranks = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    path = f"{root.rstrip('/')}/token-files-{uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    write_token_corpus(encode_texts(docs, ranks, width=2, first_id=1), path, separator=0, width=2)
    return count_corpus_tokens(spark, path, separator=0, width=2)
