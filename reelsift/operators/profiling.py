"""Table profiles: counts, missing shares, numeric summaries, quantiles.

Each profile is one global aggregate over the table, reshaped with
``inline`` into one row per column, so the table is scanned once and every
partial result is combined on the map side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.rounding import round_half_up
from reelsift.operators.cleaning import is_missing, quantile_accuracy


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def cleaning_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before and after a cleaning step and how many were removed."""
    after_rows = row_count(after, "rows_after").scalar()
    counts = row_count(before, "rows_before").select("rows_before", after_rows.alias("rows_after"))
    return counts.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: its type and the percentage of rows where it is missing,
    rounded half up to 2 places; NULL when the table is empty."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(is_missing(df, c)).alias(f"m{i}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(t).alias("data_type"),
                round_half_up(F.try_divide(F.col(f"m{i}") * 100.0, F.col("_n")), 2).alias("missing_pct"),
            )
            for i, (c, t) in enumerate(df.dtypes)
        ]
    )
    return wide.select(F.inline(rows))


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: non-NULL count, mean, sample standard deviation, min, max.

    NaN is a value here: it is counted, turns mean and deviation into NaN and
    is the maximum.  Deviation is NULL below two values.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"a{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"c{i}").alias("count"),
                F.col(f"a{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], rel_err: float = 0.01) -> DataFrame:
    """Approximate quantiles: per column and probability, a value occurring in
    the column whose rank is within ``rel_err * n`` of ``ceil(p * n)``."""
    acc = quantile_accuracy(rel_err)
    types = dict(df.dtypes)
    aggs = [
        F.percentile_approx(F.col(c), [float(p) for p in probs], acc).alias(f"q{i}")
        for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(float(p)).alias("p"),
                F.col(f"q{i}")[j].cast(types[c]).alias("value"),
            )
            for i, c in enumerate(cols)
            for j, p in enumerate(probs)
        ]
    )
    return wide.select(F.inline(rows))


def unparsable_values(raw: DataFrame, typed: Mapping[str, object]) -> DataFrame:
    """Per typed column: how many present raw values fail to parse, and how
    many distinct such raw strings there are.

    ``typed`` maps a raw column name to the expression that types it.
    """
    aggs = []
    for i, (c, expr) in enumerate(typed.items()):
        bad = F.col(c).isNotNull() & expr.isNull()
        aggs.append(F.count_if(bad).alias(f"u{i}"))
        aggs.append(F.count_distinct(F.when(bad, F.col(c))).alias(f"d{i}"))
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"u{i}").alias("unparsable"),
                F.col(f"d{i}").alias("distinct_unparsable"),
            )
            for i, c in enumerate(typed)
        ]
    )
    return wide.select(F.inline(rows))
