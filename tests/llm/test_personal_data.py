"""Personal data in quoted fields, and the fixed formats against a plain scan."""

from __future__ import annotations

import random
import re

from lotlens.llm.personal_data import find_personal_data, fixed_formats, luhn


def test_quoted_values_are_told_apart_by_their_field(spark):
    # all addresses and codes are made up for this test
    texts = [f'{{"email": "user{i}@mail.example.org"}}' for i in range(30)]
    texts += ['{"sku": "ab-99812-x7", "version": "v1.20.33-rc4"}', '{"email": "jane(at)example.org"}', '" 12-ab-9981277 "']
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.learned] for r in rows if r.learned}
    assert found == {31: [(0, "jane(at)example.org")]}


def plain_scan(text: str) -> list[tuple[int, int, int]]:
    numbers = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(numbers(m)) <= 19 and luhn(numbers(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(numbers(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (pattern, good) in enumerate(kinds) for m in re.finditer(pattern, text) if good(m)]


def test_fixed_formats_match_a_plain_scan():
    # random signs and made-up numbers
    draw = random.Random(12)
    parts = ["4111 1111 1111 1111", "1.2.3.4", "300.1.1.1", "+1 (555) 010-2333", "a@b.c", "@", ".", "-", " ", "7", "é", "x", "+", "a.b@c-d.e.f"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(14)))
        assert fixed_formats(text) == plain_scan(text), text
