"""Description words and white-space tests.

Java and Python disagree on what white space is, so the class is spelled out: it holds the
29 code points that Python's ``str.split()`` and ``str.strip()`` treat as white space
(tab to carriage return, the four information separators, next line, and the Unicode
separator categories, which include the no-break space).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, functions as F

from lotlens.schema import STOPWORDS

WS_CLASS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_NON_WS = r"[^\t-\r\x1c-\x1f\x85\p{Z}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only white space; null stays null."""
    return ~_col(text).rlike(_NON_WS)


def strip_ws(text: Column | str) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(_col(text), rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


@dataclass(frozen=True)
class WordRule:
    """How description words are cut: a pattern whose matches in the lowercased text are the
    candidate words, in text order, and words never counted.

    Calling a rule gives the array of words of a text. Word counting instead explodes the
    candidates and drops stopwords with a plain predicate, which stays in generated code.
    """

    pattern: str
    stopwords: tuple[str, ...] = ()

    def candidates(self, text: Column | str) -> Column:
        """The words of the lowercased text in order, stopwords not yet removed."""
        return F.regexp_extract_all(F.lower(_col(text)), F.lit(self.pattern), 0)

    def keep(self, word: Column) -> Column:
        """True for a word that is counted (not a stopword)."""
        return ~word.isin(*self.stopwords) if self.stopwords else F.lit(True)

    def __call__(self, text: Column | str) -> Column:
        words = self.candidates(text)
        return F.filter(words, self.keep) if self.stopwords else words


def content_rule(split: str = "whitespace", min_len: int = 2,
                 stopwords: tuple[str, ...] = STOPWORDS) -> WordRule:
    """All-letter tokens of at least ``min_len`` letters between separators, minus stopwords.

    ``split='whitespace'`` separates on any white space; ``split='space'`` on the space
    character only, so a token holding a tab or line break is not all letters and drops out.
    A token with punctuation ('car.') is dropped, not stripped.
    """
    if split == "whitespace":
        sep_free = _NON_WS
    elif split == "space":
        sep_free = "[^ ]"
    else:
        raise ValueError("split must be 'whitespace' or 'space'")
    return WordRule(rf"(?<!{sep_free})\p{{L}}{{{min_len},}}+(?!{sep_free})", tuple(stopwords))


# Lowercased runs of letters, digits and underscore made only of a-z; no stopwords.
ASCII_RULE = WordRule(r"(?<![\p{L}\p{N}_])[a-z]++(?![\p{L}\p{N}_])")
CONTENT_RULE = content_rule()
SPACE_RULE = content_rule("space")


def content_words(text: Column | str, split: str = "whitespace", min_len: int = 2,
                  stopwords: tuple[str, ...] = STOPWORDS) -> Column:
    """Lowercased all-letter words of at least ``min_len`` letters, stopwords removed.

    Splits on runs of white space (``split='whitespace'``) or on the space character only
    (``split='space'``). Text order and repeats stay.
    """
    return content_rule(split, min_len, stopwords)(text)


def ascii_words(text: Column | str) -> Column:
    """Lowercased runs of letters, digits and underscore that consist of a-z only.

    No stopwords and no length limit: "don't" gives 'don' and 't'; 'café' and '4x4' give nothing.
    """
    return ASCII_RULE(text)
