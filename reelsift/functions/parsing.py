"""Lenient typing of text columns.

Spark 4 runs with ANSI casts, which throw on dirty text, and ``try_cast``
rejects ``'1994.0'`` as an integer.  Catalogue exports are full of such
values, so integers and doubles are parsed here with a regular expression
first and a ``try_cast`` of the clean part second:

* integer: optional surrounding control characters or spaces, an optional
  sign, digits and an optional ``.`` fraction that is cut toward zero
  (``'1994.0'`` -> 1994, ``'-3.9'`` -> -3, ``'.5'`` -> 0).  Anything else,
  and values outside 32 bits, give NULL.
* double: surrounding blanks, a decimal number with an optional exponent, or
  the literal ``NaN``.  Anything else gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank characters trimmed around a number: ASCII control characters, space, DEL.
# Patterns end in \z, the very end of the text: Java's $ would also match
# before a final line terminator such as U+2028.
_BLANK = r"[\x00-\x20\x7f]*"

# Sign, integer digits, an ignored fraction; the look-ahead demands a digit or
# a dot right after the sign, so '-' and '' do not parse.
INT_PATTERN = "^" + _BLANK + r"([+-]?)(?=[0-9.])([0-9]*)(?:\.[0-9]*)?" + _BLANK + r"\z"

# A decimal number with optional fraction and exponent.
DOUBLE_PATTERN = "^" + _BLANK + r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)" + _BLANK + r"\z"

NAN_PATTERN = "^" + _BLANK + "NaN" + _BLANK + r"\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Up to nine plain digits always fit an int, so they can be cast directly.
SHORT_DIGITS = r"^[0-9]{1,9}\z"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def lenient_int(c: str | Column) -> Column:
    """Parse text as a 32-bit integer, cutting any fraction; NULL if it does not parse.

    Most values are short plain digits ('1994') and are cast directly.  Others
    are matched against the pattern; their digits, without leading zeros, are
    cast to a long only when there are at most ten of them, and the result is
    range-checked, so no cast can overflow (a failing cast is far slower than
    a check).
    """
    c = _col(c)
    sign = F.regexp_extract(c, INT_PATTERN, 1)
    digits = F.ltrim(F.regexp_extract(c, INT_PATTERN, 2), F.lit("0"))
    wide = F.when(c.rlike(INT_PATTERN) & (F.length(digits) <= 10), F.concat(sign, F.lit("0"), digits).cast("long"))
    general = F.when(wide.between(INT_MIN, INT_MAX), wide.cast("int"))
    return F.when(c.rlike(SHORT_DIGITS), c.cast("int")).otherwise(general)


def lenient_double(c: str | Column) -> Column:
    """Parse text as a double; 'NaN' is NaN and anything unparsable is NULL.

    As for integers, a finite value that prints back as its own text skips the
    regular expression.
    """
    c = _col(c)
    fast = c.try_cast("double")
    canonical = fast.isNotNull() & (fast.cast("string") == c) & (F.abs(fast) != F.lit(float("inf")))
    number = F.regexp_replace(c, DOUBLE_PATTERN, "$1")
    slow = F.when(c.rlike(DOUBLE_PATTERN), number.try_cast("double")).when(
        c.rlike(NAN_PATTERN), F.lit(float("nan"))
    )
    return F.when(canonical, fast).otherwise(slow)
