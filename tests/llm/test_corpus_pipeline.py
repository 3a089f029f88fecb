"""The whole way from documents to packed sequences, and each stage on odd rows."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lotlens.llm.jaccard_join import one_of_each_group
from lotlens.llm.passages import remove_repeated_passages
from lotlens.llm.personal_data import mask_personal_data

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(draw: random.Random, n: int) -> list[str]:
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: 200 to learn toxicity from, then copies, shared passages and odd texts."""
    draw = random.Random(8)
    texts = {i: " ".join(_words(draw, 30) + ["zzzbad", "yyyvile"] * (i % 4 == 0)) for i in range(200)}
    base, shared = _words(draw, 200), _words(draw, 80)
    texts |= {1000: " ".join(base), 1001: " ".join(base), 1002: " ".join([*base[:100], "new", *base[101:]])}
    texts |= {1003: " ".join(_words(draw, 90) + shared), 1004: " ".join(["before", *shared, "after", *_words(draw, 90)])}
    texts |= {1005: "mail ann@mail.example.org or 10.1.2.3 today", 1006: None, 1007: "", 1008: " ".join(_words(draw, 30_000))}
    return texts


def test_documents_become_packed_sequences(spark, texts, tmp_path):
    rows = [(i, t, None, "a", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    expected = {i: t or "" for i, t in texts.items() if not (i < 200 and i % 4 == 0) and i not in (1001, 1002)}
    words = texts[1004].split(" ")
    expected[1004] = " ".join([words[0], *words[81:]])
    expected[1005] = "mail <email> or <ip> today"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert {piece.doc_id for piece in pieces} == expected.keys()
    ids = {doc: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4") for doc, text in expected.items()}
    for piece in pieces:
        own = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert (len(own), crc32(own.tobytes()), len(ids[piece.doc_id])) == (piece.length, piece.ids_crc32, piece.doc_tokens)
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert max(p.offset + p.length for p in pieces) <= 1024


def test_stages_keep_columns_whose_names_they_use(spark, texts):
    names = ["part", "masked_id", "personal_data", "_dropped", "component_id"]
    rows = [(i, texts[i], *range(5)) for i in (1000, 1001, 1005, 1006, 1007)] + [(None, texts[1005], *range(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))
    cut = remove_repeated_passages(docs, keep=tuple(names))
    for table, n in ((cut, 6), (mask_personal_data(docs), 6), (one_of_each_group(docs), 5)):
        found = table.select(*names).collect()
        assert [tuple(r) for r in found] == [tuple(range(5))] * n
    assert {r.text for r in mask_personal_data(docs).where("doc_id = 1005").collect()} == {"mail <email> or <ip> today"}


def test_no_documents_give_no_pieces(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
