"""Grouped statistics: counts and averages per key or per numeric bucket."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.rounding import rounded_mean


def bucket(c: str | Column, width: float) -> Column:
    """Lower edge of the fixed-width bucket holding ``c``: floor(c / w) * w."""
    c = F.col(c) if isinstance(c, str) else c
    if float(width).is_integer():
        return F.floor(c / F.lit(int(width))) * F.lit(int(width))
    return F.floor(c / F.lit(float(width))) * F.lit(float(width))


def group_stats(
    df: DataFrame,
    keys: Sequence[str | Column],
    averages: Mapping[str, tuple[str, int | None]] = (),
    count_name: str = "movie_count",
    min_count: int | None = None,
) -> DataFrame:
    """Rows per group and averages that skip NULL.

    ``averages`` maps an output name to ``(column, places)``; ``places`` rounds
    the average half up, ``None`` leaves it unrounded.  Groups with fewer than
    ``min_count`` rows are dropped.  Spark computes partial aggregates before
    the shuffle, so a very frequent key costs one row per partition.
    """
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for name, (c, places) in dict(averages).items():
        aggs.append((F.avg(c) if places is None else rounded_mean(c, places)).alias(name))
    out = df.groupBy(*keys).agg(*aggs)
    if min_count is not None:
        out = out.where(F.col(count_name) >= min_count)
    return out
