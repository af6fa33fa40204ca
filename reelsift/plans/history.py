"""The dated history of every film, built from daily exports that state films again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsift.functions.parsing import lenient_double, lenient_int

#: What makes up a film's state, in the order in which records of one day are compared.
STATE = ["rating_count", "rating_score", "year", "title"]


def film_states(records: DataFrame) -> DataFrame:
    """Each film's ``state`` on every day that an export names it.

    ``records`` are all-text catalogue records with ``exported_on``.  Records
    without a usable ``movie_id`` are left out.  If records of one day differ,
    the greatest counts, column by column with NULL lowest.  That is a partial
    aggregate, so a film repeated in many records costs one row per partition.
    """
    typed = records.select(
        lenient_int("movie_id").alias("movie_id"),
        F.col("exported_on").alias("day"),
        F.struct(
            lenient_int("rating_count").alias("rating_count"),
            F.nanvl(lenient_double("rating_score"), F.lit(None).cast("double")).alias("rating_score"),
            lenient_int("year").alias("year"),
            F.col("title"),
        ).alias("state"),
    )
    return typed.where("movie_id IS NOT NULL").groupBy("movie_id", "day").agg(F.max("state").alias("state"))


def state_intervals(states: DataFrame) -> DataFrame:
    """One row for each stretch of days on which a film's state stays the same.

    ``valid_from`` is the stretch's first day and ``valid_to`` the first day of
    the next one, NULL for the film's current state.  A state that returns after
    another starts a stretch of its own.  Days without a record of the film
    don't end a stretch.
    """
    by_day = Window.partitionBy("movie_id").orderBy("day")
    before = F.lag(F.struct("state")).over(by_day)
    starts = states.withColumn("changed", before.isNull() | ~before["state"].eqNullSafe(F.col("state"))).where("changed")
    return starts.select(
        "movie_id",
        F.col("day").alias("valid_from"),
        F.lead("day").over(by_day).alias("valid_to"),
        *[F.col("state")[c].alias(c) for c in reversed(STATE)],
    )


def write_history(records: DataFrame, out_path: str) -> DataFrame:
    """Build the history of all films in ``records``, write it to ``out_path`` and return it."""
    intervals = state_intervals(film_states(records))
    columns = ["movie_id", "valid_from", "valid_to", "title", "year", "rating_score", "rating_count"]
    intervals.select(columns).write.parquet(out_path)
    return records.sparkSession.read.parquet(out_path)
