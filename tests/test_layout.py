"""The library and its tests stand alone: they import nothing from the checking helpers."""

from __future__ import annotations

import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parent.parent


def test_library_and_tests_are_self_contained():
    offenders = []
    for folder in ("lotlens", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            text = path.read_text()
            if re.search(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", text, re.M):
                offenders.append(str(path.relative_to(ROOT)))
    assert offenders == []
