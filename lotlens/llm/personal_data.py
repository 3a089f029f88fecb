"""Personal data in texts: fixed formats, and more identifiers found by their context.

Matches of the formats are seeds. The word before a seed is a lexical pattern; Spark scores the
graph of patterns and the identifiers after them in turns: a pattern is as good as the identifiers
that it precedes and as rarely as it precedes ordinary words, an identifier is as good as its best
patterns together. What good patterns precede counts as personal data of their seeds' kind, even if
it fits none of the formats: groups of digits, and words with digits or with signs between letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from string import ascii_letters, digits
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import store, unused_name

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_PART = frozenset(ascii_letters + digits + "._%+-")
_SPACES = frozenset(" \t\n\v\f\r")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A digit, or a sign before a letter as in name(at)host; not he's or so-called.
_MARK = re.compile(r"[0-9]|[!-&(-,./:-@\[-`{-~](?=[^\W_])")
_SIGN = re.compile(r"[^\W_][!-&(-,./:-@\[-`{-~]+[^\W_]")
#: Groups of digits with single spaces or other signs between them.
_GROUPS = re.compile(r"\(?[0-9]+(?:(?:\)\x20?|[\x20./-]\(?)[0-9]+){1,18}(?![^\x20\x09-\x0D.,;:!?\"')\]}>])")
_LETTER = re.compile(r"[^\W_]")
_LABEL = re.compile(r".*[=:](?=.)", re.S)
_SPAN = "struct<kind: int, start: int, end: int>"
_FOUND = f"row string, doc_id long, base array<{_SPAN}>, seen array<struct<kind: int, start: int, end: int, instance: string, pattern: string, uses: int>>"


def luhn(number: str) -> bool:
    """Whether a digit string ends in its Luhn check digit."""
    total = sum(map(int, number[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of EMAIL, looked for around each @ instead of from every character."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (m := EMAIL.match(text, start)):
            yield m.span()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every e-mail address, IP address, payment card and phone number."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        number = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(number) <= 19 and luhn(number):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return found


def _marked_words(text: str) -> Iterator[tuple[int, int]]:
    """Places of the words with a digit or a sign before a letter."""
    end = 0
    for m in _MARK.finditer(text):
        start = m.start()
        if start >= end:
            while start > end and text[start - 1] not in _SPACES:
                start -= 1
            end = _WORD.match(text, start).end()
            yield start, end


def _plain(word: str) -> str:
    """A word in lower case, without the quotes and brackets around it."""
    return word.lower().lstrip("\"'([{<").rstrip("\"'(")


def _in_context(text: str, base: list[tuple[int, int, int]]) -> list[tuple]:
    """Seeds and identifier-like words with the word before them. The first one after a word has how
    often that word occurs here, the others 0, so that sums count each use once."""
    found = [(k, a, b, text[a:b]) for k, a, b in base]
    taken = sorted((a, b) for _, a, b in base)
    at = done = 0
    for a, b in _marked_words(text):
        if a < done:
            continue
        if label := _LABEL.match(text[a:b]):
            a += label.end()
        while at < len(taken) and taken[at][1] <= a:
            at += 1
        free = taken[at][0] if at < len(taken) else len(text)
        if free < b:
            continue
        groups = _GROUPS.match(text, a, free)
        if groups and groups.end() > b and 7 <= sum("0" <= c <= "9" for c in groups[0]) <= 19:
            word, done = groups[0], groups.end()
        else:
            word = text[a:b].strip(".,;:!?\"'()[]{}<>")
            if len(word) < 6 or (sum("0" <= c <= "9" for c in word) < 3 and not _SIGN.search(word)):
                continue
        a = text.index(word, a)
        found.append((-1, a, a + len(word), word))
    if not found:
        return []
    words = Counter(_plain(w) for w in _WORD.findall(text))
    seen = []
    for kind, a, b, word in found:
        # quotes and signs that stand alone are no context: the word before them is
        pattern = next((_plain(w) for w in reversed(_WORD.findall(text[max(0, a - 80) : a])) if _LETTER.search(w)), None)
        if pattern:
            seen.append((kind, a, b, word.lower(), pattern))
    uses = {pattern: max(n, words[pattern]) for pattern, n in Counter(s[4] for s in seen).items()}
    return [(*s, uses.pop(s[4], 0)) for s in seen]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    context = pa.struct([*span, ("instance", pa.string()), ("pattern", pa.string()), ("uses", pa.int32())])
    for batch in batches:
        base, seen = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = fixed_formats(text)
            base.append([dict(zip(("kind", "start", "end"), x)) for x in found])
            seen.append([dict(zip(("kind", "start", "end", "instance", "pattern", "uses"), x)) for x in _in_context(text, found)])
        rows = [uuid4().hex for _ in base]
        yield pa.RecordBatch.from_arrays([pa.array(rows), batch.column("doc_id"), pa.array(base, pa.list_(span)), pa.array(seen, pa.list_(context))], ["row", "doc_id", "base", "seen"])


def _good_patterns(seen: DataFrame, rounds: int, support: int, confidence: float) -> DataFrame:
    """Patterns (pattern, kind) that mostly precede personal data, after scoring in turns."""
    edges = store(seen.groupBy("pattern", "instance").agg(F.max("kind").alias("kind"), F.count("*").alias("times"), F.sum("uses").alias("uses")), "contexts")
    taught = edges.where("kind >= 0").groupBy("pattern").agg(F.mode("kind", True).alias("taught"), F.count("*").alias("seeds")).where(F.col("seeds") >= support)
    edges = edges.join(taught, "pattern")
    instances = edges.select("instance", (F.col("kind") >= 0).cast("double").alias("trust")).groupBy("instance").agg(F.max("trust").alias("trust"))
    for turn in range(rounds):
        weighed = edges.join(instances, "instance").groupBy("pattern").agg(F.first("taught").alias("taught"), (F.sum("trust") / (F.count("*") + 1) * F.sum("times") / F.sum("uses")).alias("score"))
        if turn + 1 < rounds:
            doubt = F.exp(F.sum(F.log(F.greatest(F.lit(1e-9), 1 - F.col("score")))))
            instances = store(edges.join(weighed.select("pattern", "score"), "pattern").groupBy("instance").agg(F.greatest(F.max((F.col("kind") >= 0).cast("double")), 1 - doubt).alias("trust")), "trust")
    return weighed.where(F.col("score") >= confidence).select("pattern", "taught")


def find_personal_data(docs: DataFrame, rounds: int = 3, support: int = 5, confidence: float = 0.6) -> DataFrame:
    """Personal data of every text: doc_id, base and learned, two arrays of (kind, start, end).

    Kinds are positions in KINDS; places are code points, ends exclusive. `base` holds the matches
    of the fixed formats, `learned` identifiers after a pattern that at least `support` different
    seeds taught and whose score reaches `confidence`; the two never overlap. Every row gets a row,
    with a null or repeated doc_id too; null and empty texts have no spans. Other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = store(texts.mapInArrow(_extract, _FOUND), "personal-data")
    seen = found.select("row", F.explode("seen").alias("s")).select("row", "s.*")
    good = _good_patterns(seen, rounds, support, confidence)
    learned = seen.where("kind < 0").join(good, "pattern").groupBy("row").agg(F.array_sort(F.collect_set(F.struct(F.col("taught").alias("kind"), "start", "end"))).alias("learned"))
    none = F.array().cast(f"array<{_SPAN}>")
    return found.select("row", "doc_id", "base").join(learned, "row", "left").select("doc_id", "base", F.coalesce("learned", none).alias("learned"))


def _mask(batches: Iterator[pa.RecordBatch], spans_column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column(spans_column).to_pylist()):
            text, end, kept = text.as_py(), 0, []
            for span in sorted(spans or [], key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= end and span["end"] <= len(text):
                    kept += [text[end : span["start"]], f"<{KINDS[span['kind']]}>"]
                end = max(end, span["end"])
            out.append("".join([*kept, text[end:]]) if kept else text)
        columns = [pa.array(out, pa.string()) if name == "text" else batch.column(name) for name in batch.schema.names]
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in `text` by its kind in angle brackets. All rows and columns stay; rows
    that repeat a doc_id are masked at the places found in any of them, rows without one stay."""
    masked, places = unused_name(docs, "masked_id"), unused_name(docs, "personal_data")
    spans = find_personal_data(docs).where("doc_id is not null").select(F.col("doc_id").alias(masked), F.explode(F.concat("base", "learned")).alias("s"))
    spans = spans.groupBy(masked).agg(F.collect_set("s").alias(places))
    joined = docs.join(spans, docs["doc_id"].cast("long") == spans[masked], "left").drop(masked)
    return joined.mapInArrow(partial(_mask, spans_column=places), joined.schema).select(*docs.columns)


def _listed(spans: str) -> Column:
    """Spans as text: kind:start:end, by kind, then start."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform(array_sort({spans}), s -> concat_ws(':', element_at(array({names}), s.kind + 1), s.start, s.end)), ',')")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document, with a digest of the fixed formats' matches."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {k})) as bigint)").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("concat(base, learned)").alias("spans"))
