"""Plain-text files read as one row per line."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under ``path``; lines end at LF, CR LF or CR."""
    return spark.read.text(path).select(F.col("value").alias("text"))


def lines_frame(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """A small in-memory list of lines as a one-column table, for examples."""
    return spark.createDataFrame([(line,) for line in lines], "text string")
