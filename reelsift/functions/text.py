"""Splitting text into words.

A word is a maximal run of characters that are not white space, where white
space is the set Python's ``str.split()`` uses: U+0009-000D, U+001C-001F,
U+0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F
and U+3000.  Case, punctuation and accents are kept, with no normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters listed above, as a Java regular expression.
WHITESPACE_PATTERN = (
    "[\\x{0009}-\\x{000D}\\x{001C}-\\x{001F}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
)


def split_words(c: str | Column) -> Column:
    """Array of the words of ``c``; empty for blank text, NULL for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.array_remove(F.split(c, WHITESPACE_PATTERN, -1), "")
