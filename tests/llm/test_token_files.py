"""Token counts of a written corpus against the encoder."""

from __future__ import annotations

import os

import tiktoken

from lotlens.llm.byte_pairs import PATTERN, load_ranks
from lotlens.llm.token_files import count_corpus_tokens, document_token_counts, write_token_corpus
from table_comparison import data_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_every_document_has_its_count_when_the_input_is_split_anew(spark, tmp_path):
    ids = {i: bytes([1, 0] * (i * 7 % 50)) for i in range(2000)}
    tokens = spark.createDataFrame([(i, bytearray(v), "x") for i, v in ids.items()] + [(None, None, "x")], "doc_id long, ids binary, kind string")
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "7")
    write_token_corpus(tokens.repartition(5), str(tmp_path / "a"), 0, width=2)
    try:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
        found = count_corpus_tokens(spark, str(tmp_path / "a"), 0, width=2).collect()
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert len(found) == 2001
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(v) // 2 for i, v in ids.items()} | {None: 0}


def test_counts_match_the_encoder(spark):
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=load_ranks(RANKS).ids, special_tokens={})
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()
    found = document_token_counts(spark, data_dir("odd")).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in found) == sorted((d, len(encoding.encode_ordinary(t or ""))) for d, t in docs)


def test_an_empty_corpus_has_no_documents(spark, tmp_path):
    write_token_corpus(spark.createDataFrame([], "doc_id long, ids binary"), str(tmp_path / "a"), 0)
    assert count_corpus_tokens(spark, str(tmp_path / "a"), 0).count() == 0
