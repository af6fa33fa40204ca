"""Typing, dropping, filling and deduplicating rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.parsing import lenient_double, lenient_int


def cast_lenient(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Type text columns leniently; ``types`` maps a column to 'int' or 'double'.

    Unparsable values become NULL instead of failing the job.  Other columns
    pass through unchanged and in place.
    """
    parsers = {"int": lenient_int, "double": lenient_double}
    return df.withColumns({c: parsers[t](F.col(c)) for c, t in types.items()})


def is_missing(df: DataFrame, c: str) -> Column:
    """NULL, or NaN in a floating-point column."""
    dtype = dict(df.dtypes)[c]
    if dtype in ("double", "float"):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def drop_missing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL (or NaN for floating columns).

    Written as one conjunction of ``IS NOT NULL`` terms rather than ``dropna``
    so that the terms can be pushed into the Parquet scan.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(df, c)
    return df.where(cond)


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with a constant per column.
    Empty strings are values, not missing."""
    out = {}
    for c, v in values.items():
        col = F.col(c)
        if dict(df.dtypes)[c] in ("double", "float"):
            col = F.nanvl(col, F.lit(None).cast("double"))
        out[c] = F.coalesce(col, F.lit(v).cast(dict(df.dtypes)[c]))
    return df.withColumns(out)


def quantile_accuracy(rel_err: float) -> int:
    """``percentile_approx`` accuracy giving a rank error well inside ``rel_err``."""
    return max(100, int(math.ceil(2.0 / rel_err)))


def fit_fill_values(
    df: DataFrame,
    means: Sequence[str] = (),
    medians: Sequence[str] = (),
    rel_err: float = 0.01,
    suffix: str = "_fill",
) -> DataFrame:
    """One row with a fill value per column, all fitted in a single aggregate.

    A mean ignores NULL and NaN and is 0.0 when nothing is left.  A median is
    an approximate one: a value that occurs in the column, within
    ``rel_err * n`` ranks of the middle, and 0 when the column is empty.  The
    sketch is merged across partitions, so no task sees the whole column.
    """
    aggs = []
    for c in means:
        kept = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs.append(F.coalesce(F.avg(kept), F.lit(0.0)).alias(c + suffix))
    acc = quantile_accuracy(rel_err)
    types = dict(df.dtypes)
    for c in medians:
        median = F.percentile_approx(F.col(c), 0.5, acc).cast(types[c])
        aggs.append(F.coalesce(median, F.lit(0).cast(types[c])).alias(c + suffix))
    return df.agg(*aggs)


def impute(df: DataFrame, fills: DataFrame, suffix: str = "_fill") -> DataFrame:
    """Fill NULL (and NaN) in every column that ``fills`` has a value for.

    ``fills`` is the one-row result of :func:`fit_fill_values`.  It enters the
    plan as one scalar subquery returning all fill values together, computed
    once and used as constants, so no join is needed.
    """
    targets = [c[: -len(suffix)] for c in fills.columns if c.endswith(suffix)]
    values = fills.select(F.struct(*[c + suffix for c in targets]).alias("v")).scalar()
    types = dict(df.dtypes)
    out = {}
    for c in targets:
        col = F.col(c)
        if types[c] in ("double", "float"):
            col = F.nanvl(col, F.lit(None).cast("double"))
        out[c] = F.coalesce(col, F.col("_fills").getField(c + suffix).cast(types[c]))
    return df.withColumn("_fills", values).withColumns(out).select(*df.columns)


def dedupe(df: DataFrame, keys: Sequence[str], prefer: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key, taking every column from the same input row.

    Rows with a NULL key form one group.  The survivor is deterministic: the
    row that is smallest on ``prefer`` (by default all non-key columns, in
    order), comparing column by column with NULL after every value.  It is
    computed as a ``min`` over a struct, which Spark aggregates partially on
    the map side, so a key repeated on a third of all rows is reduced to one
    row per partition before the shuffle.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = list(prefer) if prefer is not None else list(others)
    order += [c for c in others if c not in order]
    fields = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    pos = {c: i for i, c in enumerate(order)}
    return best.select(
        *[F.col(c) if c in keys else F.col(f"_best.v{pos[c]}").alias(c) for c in df.columns]
    )
