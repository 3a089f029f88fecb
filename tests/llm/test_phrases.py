"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from lotlens.llm.phrases import collocations, document_collocations
from table_comparison import data_dir


def plain_collocations(rows, least: int = 30, most: int = 2000) -> list[tuple]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        covered = defaultdict(int)
        for p, c in f.items():
            if c >= least:
                for k in range(2, len(p)):
                    for i in range(len(p) - k + 1):
                        covered[p[i : i + k]] = max(covered[p[i : i + k]], c)
        scored = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and 100 * covered[p] < 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return out


def made_up_texts() -> list[tuple[str | None, str | None]]:
    draw = random.Random(11)
    words = ["New", "york", "city", "of", "é", "日本", "a", "b\x0b", "the,", "end.", "x\ty", "ÀB"]
    rows = [(draw.choice(["en", "de", None, "und"]), "  ".join(draw.choices(words, range(12, 0, -1), k=draw.randrange(40)))) for _ in range(400)]
    return [*rows, ("en", None), ("en", ""), ("en", " ,\n"), ("en", "ha " * 5000), ("fr", "un seul texte"), *rows[:5]]


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_phrases_match_plain_counts(spark, shards):
    docs = spark.createDataFrame([(*r, 1, "k") for r in made_up_texts()], "lang string, text string, n int, key string").repartition(5)
    found = [tuple(r) for r in collocations(docs, most=50, shards=shards, slot_bits=15).collect()]
    assert sorted(found) == sorted(plain_collocations(made_up_texts(), most=50))


def test_phrases_that_share_slots_are_still_counted_once(spark):
    docs = spark.createDataFrame(made_up_texts(), "lang string, text string").repartition(4)
    assert sorted(map(tuple, collocations(docs, slot_bits=3).collect())) == sorted(plain_collocations(made_up_texts()))


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_document_phrases_match_plain_counts(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, document_collocations(spark, data_dir("odd")).collect())) == sorted(plain_collocations(docs))
