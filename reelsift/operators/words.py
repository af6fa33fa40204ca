"""Words of text columns: occurrences, counts, top words and sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.text import split_words


def tokenize(df: DataFrame, text_col: str, keep: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """One row per word occurrence, with ``keep`` columns and an optional
    1-based ``position`` of the word in its text."""
    words = split_words(text_col)
    if position is None:
        return df.select(*keep, F.explode(words).alias("word"))
    return df.select(*keep, F.posexplode(words).alias("_pos", "word")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias(position), "word"
    )


def word_count(df: DataFrame, text_col: str) -> DataFrame:
    """Occurrences of every word.  Counting is combined on the map side, so a
    very frequent word costs one row per partition in the shuffle."""
    return tokenize(df, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, largest count first, then by word."""
    return counts.orderBy(F.col("word_count").desc(), F.col("word").asc()).limit(k)


def approx_distinct_words(df: DataFrame, text_col: str, rsd: float = 0.01) -> DataFrame:
    """Exact number of word occurrences and a HyperLogLog++ estimate of the
    number of distinct words, with relative standard deviation ``rsd``."""
    words = tokenize(df, text_col)
    return words.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", rsd).alias("distinct_words"),
    )


def heavy_hitters(words: DataFrame, support: float = 0.005, error: float = 0.001) -> DataFrame:
    """Frequent words with approximate counts, from a ``word`` column.

    Returns every word occurring at least ``support * N`` times and none below
    ``support / 2 * N``, each with a count within ``error * N`` of the truth,
    where N is the number of words.  ``error`` must be at most half the support.

    Spark's frequent-items aggregate keeps a bounded number of counters per
    partition and merges them.  With m counters an estimate is off by at most
    3.5 / m of N (and a sketch keeps at least as many as it is asked for).
    """
    counters = int(math.ceil(3.5 / (error / 2)))
    # No more words than this can reach the lower limit.
    most = int(math.ceil(1 / (support / 2))) + 1
    found = words.agg(F.expr(f"approx_top_k(word, {most}, {max(counters, most)})").alias("top"), F.count("word").alias("total"))
    each = found.select("total", F.inline("top"))
    return each.where(F.col("count") >= (support - error / 2) * F.col("total")).select(F.col("item").alias("word"), F.col("count").alias("word_count"))
