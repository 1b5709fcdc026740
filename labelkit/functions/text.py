"""Column expressions that measure and split text.

Characters are Unicode code points. A word is a maximal run of characters
other than white space, where white space is the Unicode White_Space property
plus the information separators U+001C to U+001F, which is how Python's
``str.split()`` splits. A letter word, used by the bag-of-words model, is a
maximal run of Unicode letters (categories Lu, Ll, Lt, Lm and Lo).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"
LETTER_WORD_PATTERN = r"(\p{L}+)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def n_chars(c: str | Column) -> Column:
    return F.length(_col(c)).cast("bigint")


def n_words(c: str | Column) -> Column:
    return F.regexp_count(_col(c), F.lit(WORD_PATTERN)).cast("bigint")


def letter_words(c: str | Column) -> Column:
    """Every letter word of the text, in order, repeats kept."""
    return F.regexp_extract_all(_col(c), F.lit(LETTER_WORD_PATTERN), 1)


def loose_form(c: str | Column) -> Column:
    """Text with case folded to lower case and every run of white space made one space, trimmed.

    Two texts with the same loose form differ only in case or spacing (a
    doubled space, a no-break space, a trailing space, CRLF against LF).
    """
    spaced = F.regexp_replace(_col(c), r"(?U)[\s\x1c-\x1f]+", " ")
    return F.lower(F.regexp_replace(spaced, r"^ | $", ""))
