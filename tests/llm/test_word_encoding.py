"""Encoding through distinct words against the tokenizer itself."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotlens.llm.word_encoding import document_word_tokens, encode_by_words
from table_comparison import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts() -> list[tuple[int | None, str | None]]:
    draw = random.Random(3)
    signs = "  \n\t\x85 　ab'sté日本1٣²!<|>\U0001f600́\U00010940\x1c"  # the last letter but one is younger than the tokenizer
    texts = ["".join(draw.choices(signs, k=draw.randrange(60))) for _ in range(300)]
    texts += ["", None, " ", "!!<|endoftext|>  <|endoftext|>x", "x" * 50_000, "the " * 30_000, "I'll we're DON'T it's"]
    return [*enumerate(texts), (3, "a repeated id"), (None, "no id")]


def test_ids_and_texts_equal_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in made_up_texts()], "doc_id long, text string, slice int, words string")
    expected = []
    for doc, text in made_up_texts():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((str(doc), np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False).encode()))
    found = encode_by_words(docs.repartition(3), PATH).collect()
    assert sorted((str(r.doc_id), bytes(r.ids), bytes(r.decoded)) for r in found) == sorted(expected)


def test_an_empty_table_gives_no_rows(spark):
    assert encode_by_words(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_document_has_its_digests(spark, folder):
    tokenizer = Tokenizer.from_file(PATH)
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, document_word_tokens(spark, data_dir(folder)).collect()), key=str) == sorted(expected, key=str)
