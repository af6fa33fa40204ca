"""Operators on a log of fetched pages.

A fetch is identified by ``crawl_id``; a record delivered twice is an exact
copy.  Records may arrive late, so every time-based operator uses the
recorded ``crawled_at`` and never arrival order.  One movie can account for a
large share of all fetches, so per-movie results are computed with partial
aggregates, and ordered per-movie work (gaps between fetches) splits a movie's
timeline across tasks by range partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsift.functions.parsing import lenient_double, lenient_int

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def dedupe_fetches(crawls: DataFrame) -> DataFrame:
    """One row per ``crawl_id``.  Copies are identical, so which one is kept
    does not matter; duplicates are combined before the shuffle."""
    return crawls.dropDuplicates(["crawl_id"])


def parsed_figures(crawls: DataFrame) -> DataFrame:
    """Rating figures parsed leniently: score as a double, counts as integers."""
    return crawls.withColumns(
        {
            "rating_score": lenient_double("rating_score"),
            "rating_count": lenient_int("rating_count"),
            "collect_count": lenient_int("collect_count"),
        }
    )


def latest_fetch(crawls: DataFrame, status: int = 200) -> DataFrame:
    """Per movie, the values of its latest fetch with ``status``: largest
    ``crawled_at``, then largest ``crawl_id``.

    A ``max`` over a struct led by the ordering fields is combined on the map
    side, so each partition sends one row per movie however often the movie
    was fetched.
    """
    ok = parsed_figures(crawls.where(F.col("http_status") == status))
    latest = ok.groupBy("movie_id").agg(
        F.max(
            F.struct("crawled_at", "crawl_id", "title", "rating_score", "rating_count", "collect_count")
        ).alias("_last")
    )
    return latest.select(
        "movie_id",
        "_last.crawled_at",
        "_last.title",
        "_last.rating_score",
        "_last.rating_count",
        "_last.collect_count",
    )


def status_daily(crawls: DataFrame) -> DataFrame:
    """Fetches per UTC day and response status."""
    fetches = dedupe_fetches(crawls.select("crawl_id", "crawled_at", "http_status"))
    return fetches.groupBy(utc_day("crawled_at").alias("day"), "http_status").agg(
        F.count(F.lit(1)).alias("fetches")
    )


def rating_count_daily(crawls: DataFrame, status: int = 200) -> DataFrame:
    """Per movie and UTC day: fetches with a parsable rating count, the count
    at the day's last fetch, and its change from the movie's previous day.

    Days are aggregated first, so the window that compares days sees one row
    per movie and day, never the raw fetches of a busy movie.
    """
    ok = crawls.where(F.col("http_status") == status).select(
        "crawl_id", "movie_id", "crawled_at", lenient_int("rating_count").alias("rating_count")
    )
    ok = dedupe_fetches(ok.where(F.col("rating_count").isNotNull()))
    days = ok.groupBy("movie_id", utc_day("crawled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max(F.struct("crawled_at", "crawl_id", "rating_count")).alias("_last"),
    )
    w = Window.partitionBy("movie_id").orderBy("day")
    last = F.col("_last.rating_count")
    return days.select(
        "movie_id",
        "day",
        "fetches",
        last.alias("last_rating_count"),
        (last.cast("bigint") - F.lag(last).over(w).cast("bigint")).alias("change"),
    )


def fetch_gaps(crawls: DataFrame, slices: int | None = None, status: int = 200) -> DataFrame:
    """Per movie: successful fetches, first and last fetch time, and the
    longest gap in seconds between consecutive fetches (NULL for one fetch).

    Fetches are range-partitioned on (movie, time, crawl_id) into ``slices``
    pieces, so a movie with a huge number of fetches is cut into time slices
    handled by different tasks.  Copies of a fetch share all three keys, so
    they land side by side in one slice and are skipped there without a
    separate deduplication shuffle.  Gaps are measured inside each slice, then
    the gaps across slice boundaries are added from one summary row per slice.
    """
    ok = crawls.where(F.col("http_status") == status).select(
        "crawl_id", "movie_id", F.unix_micros("crawled_at").alias("t")
    )
    n = slices or int(crawls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = ok.repartitionByRange(n, "movie_id", "t", "crawl_id").withColumn("slice", F.spark_partition_id())
    inner = Window.partitionBy("movie_id", "slice").orderBy("t", "crawl_id")
    first_copy = F.lag("crawl_id").over(inner).isNull() | (F.lag("crawl_id").over(inner) != F.col("crawl_id"))
    marked = ranged.select(
        "movie_id",
        "slice",
        "t",
        first_copy.alias("first_copy"),
        (F.col("t") - F.lag("t").over(inner)).alias("step"),
    )
    per_slice = marked.groupBy("movie_id", "slice").agg(
        F.count_if("first_copy").alias("fetches"),
        F.min("t").alias("lo"),
        F.max("t").alias("hi"),
        F.max(F.when(F.col("first_copy"), F.col("step"))).alias("gap"),
    )
    across = Window.partitionBy("movie_id").orderBy("lo", "hi")
    per_slice = per_slice.withColumn("edge", F.col("lo") - F.lag("hi").over(across))
    out = per_slice.groupBy("movie_id").agg(
        F.sum("fetches").alias("fetches"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.max(F.greatest("gap", "edge")).alias("gap"),
    )
    return out.select(
        "movie_id",
        "fetches",
        F.timestamp_micros("lo").alias("first_at"),
        F.timestamp_micros("hi").alias("last_at"),
        (F.col("gap") / float(MICROS_PER_SECOND)).alias("max_gap_seconds"),
    )
