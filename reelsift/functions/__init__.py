"""Column expressions built only from Spark built-ins, so they stay inside
whole-stage code generation."""

from reelsift.functions.parsing import lenient_double, lenient_int
from reelsift.functions.rounding import round_half_up
from reelsift.functions.tags import split_tags, nonempty_tags, unordered_pairs
from reelsift.functions.text import WHITESPACE_PATTERN, split_words

__all__ = [
    "lenient_double",
    "lenient_int",
    "round_half_up",
    "split_tags",
    "nonempty_tags",
    "unordered_pairs",
    "WHITESPACE_PATTERN",
    "split_words",
]
