"""Text expressions: white space, words, keyword rules, previews.

Java's ``\\s`` covers only six white-space characters, so the class below
spells out the set the jobs use: Unicode category Z, U+0009-U+000D,
U+001C-U+001F and U+0085. Patterns go through ``F.lit`` so that their
backslashes reach the regex engine unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CLASS = r"\x{9}-\x{D}\x{1C}-\x{1F}\x{85}\p{Z}"
WHITESPACE = f"[{WHITESPACE_CLASS}]"
NON_WHITESPACE_RUN = f"[^{WHITESPACE_CLASS}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Maximal runs of non-white-space, in text order."""
    return F.regexp_extract_all(_col(text), F.lit(NON_WHITESPACE_RUN), 0)


def strip_ws(text: Column | str) -> Column:
    """Remove outer white space (any character of the class above)."""
    return F.regexp_replace(_col(text), F.lit(f"^{WHITESPACE}+|{WHITESPACE}+\\z"), F.lit(""))


def normalise_ws(text: Column | str) -> Column:
    """Lower-case, make each white-space run one space, strip the ends."""
    return strip_ws(F.regexp_replace(F.lower(_col(text)), F.lit(f"{WHITESPACE}+"), F.lit(" ")))


def contains_ci(text: Column | str, keyword: str) -> Column:
    """Case-insensitive literal substring test, with no word boundary."""
    return F.lower(_col(text)).contains(keyword.lower())


def contains_word_ci(text: Column | str, keyword: str) -> Column:
    """Case-insensitive test that ``keyword`` occurs as whole words."""
    pattern = "(?<![\\p{L}\\p{N}_])\\Q" + keyword.lower() + "\\E(?![\\p{L}\\p{N}_])"
    return F.lower(_col(text)).rlike(pattern)


def first_keyword(text: Column | str, keywords: Sequence[str], default: str | None = None,
                  word_boundary: bool = False) -> Column:
    """The first keyword, in list order, contained in ``text`` ignoring case.

    By default a keyword may start or end inside a word (so "sponsorship
    agreement" names "IP Agreement"); ``word_boundary=True`` requires whole
    words instead.
    """
    lowered = F.lower(_col(text))
    if word_boundary:
        hits = [F.when(contains_word_ci(text, k), F.lit(k)) for k in keywords]
    else:
        hits = [F.when(lowered.contains(k.lower()), F.lit(k)) for k in keywords]
    return F.coalesce(*hits, F.lit(default).cast("string"))


def any_keyword(text: Column | str, keywords: Sequence[str]) -> Column:
    """Whether any keyword occurs in ``text``, ignoring case; null text gives false."""
    lowered = F.lower(_col(text))
    test = F.lit(False)
    for k in keywords:
        test = test | F.coalesce(lowered.contains(k.lower()), F.lit(False))
    return test


def preview(text: Column | str, n: int) -> Column:
    """The first ``n`` code points."""
    return F.substring(_col(text), 1, n)


def argmax(scores: Column | str) -> Column:
    """0-based index of the first maximum of an array."""
    s = _col(scores)
    return F.array_position(s, F.array_max(s)).cast("int") - 1


def corpus_of(source_file: Column | str) -> Column:
    """The corpus a file belongs to: the path part before the first '/'."""
    return F.substring_index(_col(source_file), "/", 1)
