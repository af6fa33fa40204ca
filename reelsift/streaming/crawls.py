"""Streaming jobs over the crawl log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators.crawls import latest_fetch
from reelsift.scratch import new_folder
from reelsift.streaming.keyed import epoch_writer, read_keyed, run_to_end, table_stream


def latest_ratings_query(crawls: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the latest successful fetch per movie in a keyed table.

    The same ``max`` over (crawled_at, crawl_id, ...) as the batch job runs as
    a stateful aggregation, so a late record never replaces a newer fetch and
    a repeated record changes nothing.  No watermark is needed: the state is
    one row per movie.
    """
    writer = latest_fetch(crawls).writeStream.outputMode("update").foreachBatch(epoch_writer(table_path))
    run_to_end(writer, checkpoint)


def run_stream_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the crawl log into the latest-figures table and return it."""
    root = new_folder(spark, "stream-latest-ratings")
    table, checkpoint = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    latest_ratings_query(table_stream(spark, tables_dir, "movie_crawls"), table, checkpoint)
    return read_keyed(spark, table, ["movie_id"])


def hourly_fetches_query(crawls: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append each fetch's id, movie, time and status to a table as records stream in.

    The stream keeps no state, so a record counts however late it arrives.
    Spark's Parquet sink commits each batch once.
    """
    fetches = crawls.select("crawl_id", "movie_id", "crawled_at", "http_status")
    run_to_end(fetches.writeStream.outputMode("append").format("parquet").option("path", table_path), checkpoint)


def hourly_totals(fetches: DataFrame) -> DataFrame:
    """Fetches, successful fetches and distinct movies per UTC hour, each fetch id counted once.

    Totals are made in two steps, first per movie, so that an hour's distinct
    movies are never gathered in one task.
    """
    once = fetches.groupBy("crawl_id").agg(F.min(F.struct("crawled_at", "movie_id", "http_status")).alias("f")).select("f.*")
    per_movie = once.groupBy(F.window("crawled_at", "1 hour")["start"].alias("window_start"), "movie_id").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(F.col("http_status") == 200).alias("ok_fetches")
    )
    return per_movie.groupBy("window_start").agg(
        F.sum("fetches").alias("fetches"),
        F.sum("ok_fetches").alias("ok_fetches"),
        F.count("movie_id").alias("distinct_movies"),
    )


def run_stream_crawl_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the crawl log into a table of fetches and return their hourly counts."""
    root = new_folder(spark, "stream-crawl-hourly")
    table, checkpoint = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    hourly_fetches_query(table_stream(spark, tables_dir, "movie_crawls"), table, checkpoint)
    return hourly_totals(spark.read.parquet(table))


STREAM_CRAWL_HOURLY_SQL = """WITH f AS (SELECT DISTINCT crawl_id, movie_id, crawled_at, http_status FROM movie_crawls)
SELECT time_bucket(INTERVAL 1 HOUR, crawled_at) AS window_start, CAST(count(*) AS BIGINT) AS fetches,
  CAST(count(*) FILTER (WHERE http_status = 200) AS BIGINT) AS ok_fetches,
  CAST(count(DISTINCT movie_id) AS BIGINT) AS distinct_movies
FROM f GROUP BY 1"""
