"""Delimited tag lists such as ``'剧情/犯罪'``.

Tags are split on every separator without trimming: ``'a/'`` gives ``'a'`` and
``''``, a repeated tag is kept each time, and ``''`` as a whole gives one tag
``''``.  ``split`` takes a regular expression, so the separator is quoted.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tags(c: str | Column, sep: str = "/") -> Column:
    """Array of the pieces of ``c`` between separators, empty pieces included."""
    return F.split(_col(c), re.escape(sep), -1)


def nonempty_tags(c: str | Column, sep: str = "/", distinct: bool = False) -> Column:
    """Pieces of ``c`` without the empty tag, optionally without repeats."""
    tags = F.array_remove(split_tags(c, sep), "")
    return F.array_distinct(tags) if distinct else tags


def unordered_pairs(tags: Column) -> Column:
    """Every pair of two different positions of a distinct tag array, as
    ``struct(a, b)`` with ``a < b`` in code-point order."""
    sorted_tags = F.array_sort(tags)
    n = F.size(sorted_tags)
    return F.flatten(
        F.transform(
            sorted_tags,
            lambda x, i: F.transform(
                F.slice(sorted_tags, i + 2, F.greatest(n - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )
