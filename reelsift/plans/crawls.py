"""Jobs over the crawl log: deduplication, latest figures per movie, daily
and hourly counts, fetch gaps, and merging fresh figures into the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsift.functions.parsing import lenient_int
from reelsift.operators.crawls import dedupe_fetches, fetch_gaps, latest_fetch, rating_count_daily, status_daily
from reelsift.plans import duckdb_sql as sql
from reelsift.plans.catalogue import valid_movies, valid_movies_sql
from reelsift.scratch import new_folder, stored
from reelsift.sources.bucketed import bucket_of, newest_commit, read_buckets, write_buckets
from reelsift.sources.tables import read_table


def _crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_crawls")


def run_crawl_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the crawl log without redelivered records and return it."""
    out = new_folder(spark, "crawl-log")
    dedupe_fetches(_crawls(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


CRAWL_DEDUPE_SQL = "SELECT DISTINCT * FROM movie_crawls"


def run_latest_crawl_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest successful fetch of every crawled movie, figures parsed."""
    return latest_fetch(_crawls(spark, tables_dir))


LATEST_FETCH_CTE = f"""latest AS (
  SELECT movie_id, crawled_at, title, {sql.lenient_double('rating_score')} AS rating_score,
    {sql.lenient_int('rating_count')} AS rating_count, {sql.lenient_int('collect_count')} AS collect_count
  FROM movie_crawls WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY crawled_at DESC, crawl_id DESC) = 1)"""

LATEST_CRAWL_STATE_SQL = f"WITH {LATEST_FETCH_CTE}\nSELECT * FROM latest"


def run_crawl_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches per UTC day and response status."""
    return status_daily(_crawls(spark, tables_dir))


CRAWL_STATUS_DAILY_SQL = """SELECT CAST(timezone('UTC', crawled_at) AS DATE) AS day, http_status,
  CAST(count(DISTINCT crawl_id) AS BIGINT) AS fetches
FROM movie_crawls GROUP BY 1, 2"""


def run_rating_count_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's rating count at the end of every crawled day and its change."""
    return rating_count_daily(_crawls(spark, tables_dir))


RATING_COUNT_DAILY_SQL = f"""WITH ok AS (SELECT DISTINCT crawl_id, movie_id, crawled_at,
    CAST(timezone('UTC', crawled_at) AS DATE) AS day, {sql.lenient_int('rating_count')} AS rc
  FROM movie_crawls WHERE http_status = 200),
d AS (SELECT movie_id, day, count(*) AS fetches, arg_max(rc, (crawled_at, crawl_id)) AS last_rating_count
  FROM ok WHERE rc IS NOT NULL GROUP BY 1, 2)
SELECT movie_id, day, CAST(fetches AS BIGINT) AS fetches, last_rating_count,
  CAST(last_rating_count AS BIGINT) - CAST(lag(last_rating_count) OVER (PARTITION BY movie_id ORDER BY day) AS BIGINT) AS change
FROM d"""


def run_crawl_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful fetches per movie and the longest gap between them."""
    return fetch_gaps(_crawls(spark, tables_dir))


CRAWL_GAPS_SQL = """WITH ok AS (SELECT DISTINCT crawl_id, movie_id, crawled_at FROM movie_crawls WHERE http_status = 200),
g AS (SELECT movie_id, crawled_at, epoch_us(crawled_at) - lag(epoch_us(crawled_at)) OVER (PARTITION BY movie_id ORDER BY crawled_at, crawl_id) AS gap FROM ok)
SELECT movie_id, CAST(count(*) AS BIGINT) AS fetches, min(crawled_at) AS first_at, max(crawled_at) AS last_at,
  max(gap) / 1000000.0 AS max_gap_seconds
FROM g GROUP BY movie_id"""


# ------------------------------------------------------------------ upsert


def merge_latest_figures(catalogue: DataFrame, latest: DataFrame) -> DataFrame:
    """Catalogue rows with their rating figures replaced by the latest crawled
    ones where those are present, and ``last_crawled_at`` set.

    A fetch only replaces figures that are not newer than it, so merging an
    older crawl log after a newer one changes nothing, and merging the same
    log twice gives the same table.  Both sides hold one row per movie, so the
    sort-merge join on ``movie_id`` has no skewed key.  Crawled movies missing
    from the catalogue are not added.
    """
    fresh = latest.select(
        F.col("movie_id").try_cast("int").alias("movie_id"),
        F.col("crawled_at").alias("_at"),
        F.col("rating_score").alias("_score"),
        F.col("rating_count").alias("_count"),
        F.col("collect_count").alias("_collect"),
    )
    if "last_crawled_at" not in catalogue.columns:
        catalogue = catalogue.withColumn("last_crawled_at", F.lit(None).cast("timestamp"))
    joined = catalogue.join(fresh, "movie_id", "left")
    newer = F.col("_at").isNotNull() & (F.col("last_crawled_at").isNull() | (F.col("_at") >= F.col("last_crawled_at")))

    def take(new: str, old: str):
        return F.when(newer, F.coalesce(F.col(new), F.col(old))).otherwise(F.col(old))

    merged = joined.withColumns(
        {
            "rating_score": take("_score", "rating_score"),
            "rating_count": take("_count", "rating_count"),
            "collect_count": take("_collect", "collect_count"),
            "last_crawled_at": F.when(newer, F.col("_at")).otherwise(F.col("last_crawled_at")),
        }
    )
    return merged.select(*catalogue.columns)


#: Parts of a stored catalogue that are rewritten by themselves.
CATALOGUE_BUCKETS = 32


def store_catalogue(df: DataFrame, table_path: str, buckets: int = CATALOGUE_BUCKETS) -> DataFrame:
    """Store ``df`` as the catalogue under ``table_path``, in buckets by movie id, and return it."""
    return write_buckets(df, table_path, "movie_id", buckets)


def upsert_catalogue(spark: SparkSession, table_path: str, crawls: DataFrame) -> DataFrame:
    """Update the stored catalogue by movie id with the latest figures of
    ``crawls`` and return the updated table.

    Only the figures are read to find the buckets with a film that changes; only
    these buckets are read whole and written anew.  Merging the same crawls again
    changes no film and so writes nothing.
    """
    latest = stored(latest_fetch(crawls), "latest-fetches")
    current = read_buckets(spark, table_path)
    commit = newest_commit(spark, table_path)
    if "last_crawled_at" not in current.columns:
        current = current.withColumn("last_crawled_at", F.lit(None).cast("timestamp"))
    figures = ["rating_score", "rating_count", "collect_count", "last_crawled_at"]
    before = current.select("movie_id", *figures, F.struct(*figures).alias("before"))
    after = merge_latest_figures(before, latest)
    changed = after.where(~F.col("before").eqNullSafe(F.struct(*figures)))
    # At most one row for each bucket.
    touched = [r[0] for r in changed.select(bucket_of("movie_id", commit.buckets)).distinct().collect()]
    if not touched:
        return current
    merged = merge_latest_figures(read_buckets(spark, table_path, touched), latest)
    return write_buckets(merged, table_path, "movie_id", commit.buckets, touched)


def run_catalogue_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the valid catalogue as a table, then merge the crawl log into it."""
    table = new_folder(spark, "catalogue")
    store_catalogue(valid_movies(read_table(spark, tables_dir, "movies")), table)
    return upsert_catalogue(spark, table, _crawls(spark, tables_dir))


CATALOGUE_UPSERT_SQL = f"""WITH {valid_movies_sql()}, {LATEST_FETCH_CTE}
SELECT v.movie_id, v.title, v.original_title, v.year,
  coalesce(l.rating_score, v.rating_score) AS rating_score,
  coalesce(l.rating_count, v.rating_count) AS rating_count,
  coalesce(l.collect_count, v.collect_count) AS collect_count,
  v.genres, v.countries, v.directors, v.summary, l.crawled_at AS last_crawled_at
FROM valid v LEFT JOIN latest l ON v.movie_id = l.movie_id"""



def rating_drift(valid: DataFrame, latest: DataFrame) -> DataFrame:
    """Catalogue movies next to their latest crawled figures, with the change
    in score and rating count, to spot stale catalogue rows.  Both sides have
    one row per movie, so the join has no skewed key."""
    fresh = latest.select(
        F.col("movie_id").try_cast("int").alias("movie_id"),
        F.col("crawled_at"),
        F.col("rating_score").alias("crawled_score"),
        F.col("rating_count").alias("crawled_rating_count"),
    )
    joined = valid.select(
        "movie_id", "title", F.col("rating_score").alias("catalogue_score"),
        F.col("rating_count").alias("catalogue_rating_count"),
    ).join(fresh, "movie_id")
    return joined.select(
        "movie_id",
        "title",
        "catalogue_score",
        "crawled_score",
        (F.col("crawled_score") - F.col("catalogue_score")).alias("score_change"),
        "catalogue_rating_count",
        "crawled_rating_count",
        (F.col("crawled_rating_count").cast("bigint") - F.col("catalogue_rating_count").cast("bigint")).alias(
            "rating_count_change"
        ),
        "crawled_at",
    )


def run_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid catalogue movies next to their latest crawled figures."""
    valid = valid_movies(read_table(spark, tables_dir, "movies"), ["title", "rating_score", "rating_count"])
    return rating_drift(valid, latest_fetch(_crawls(spark, tables_dir)))


RATING_DRIFT_SQL = f"""WITH {valid_movies_sql(['title', 'rating_score', 'rating_count'])}, {LATEST_FETCH_CTE}
SELECT v.movie_id, v.title, v.rating_score AS catalogue_score, l.rating_score AS crawled_score,
  l.rating_score - v.rating_score AS score_change, v.rating_count AS catalogue_rating_count,
  l.rating_count AS crawled_rating_count,
  CAST(l.rating_count AS BIGINT) - CAST(v.rating_count AS BIGINT) AS rating_count_change, l.crawled_at
FROM valid v JOIN latest l ON v.movie_id = l.movie_id"""


def run_crawl_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from each valid movie's last successful crawl to the newest fetch
    in the log, NULL if it has none, to decide which pages to fetch again."""
    crawls = _crawls(spark, tables_dir)
    newest = crawls.agg(F.max(F.unix_micros("crawled_at"))).scalar()
    last = (
        crawls.where("http_status = 200")
        .groupBy(F.col("movie_id").alias("_crawled"))
        .agg(F.max(F.unix_micros("crawled_at")).alias("_last"))
    )
    valid = valid_movies(read_table(spark, tables_dir, "movies"), ["title"]).select("movie_id")
    hours = (newest - F.col("_last")) / F.lit(3_600_000_000.0)
    return valid.join(last, valid.movie_id == last._crawled, "left").select("movie_id", hours.alias("hours_since_crawl"))


CRAWL_FRESHNESS_SQL = f"""WITH {valid_movies_sql(['title'])}, last AS (
  SELECT movie_id, max(crawled_at) AS at FROM movie_crawls WHERE http_status = 200 GROUP BY movie_id)
SELECT v.movie_id, (epoch_us((SELECT max(crawled_at) FROM movie_crawls)) - epoch_us(l.at)) / 3600000000.0 AS hours_since_crawl
FROM valid v LEFT JOIN last l ON v.movie_id = l.movie_id"""


def catalogue_differences(movies: DataFrame, crawls: DataFrame) -> DataFrame:
    """Films to add to the catalogue and films to remove, going by the crawled site.

    A film's deciding fetch is the last one that found its page or found it gone
    (status 200 or 404).  A page that is there for a film not in ``movies`` gives
    ``add``, a missing page for a listed film ``remove``; films on which both
    agree give no row.  The deciding fetch is a partial aggregate, so a film with
    most of the log costs one row per partition, and both sides of the join hold
    one row per film.
    """
    fetch = F.struct("crawled_at", "title", "http_status")
    deciding = (
        crawls.where(F.col("http_status").isin(200, 404))
        .groupBy("movie_id")
        .agg(F.max_by(fetch, F.struct("crawled_at", "crawl_id")).alias("fetch"))
    )
    listed = movies.select(lenient_int("movie_id").cast("long").alias("movie_id"), F.lit(True).alias("listed"))
    joined = deciding.join(listed.where("movie_id IS NOT NULL").distinct(), "movie_id", "left")
    found = F.col("fetch.http_status") == 200
    action = F.when(found & F.col("listed").isNull(), "add").when(~found & F.col("listed"), "remove")
    return joined.select("movie_id", action.alias("action"), "fetch.crawled_at", "fetch.title").where("action IS NOT NULL")


def run_catalogue_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films on which the catalogue and the crawled site disagree, and what to do about each."""
    return catalogue_differences(read_table(spark, tables_dir, "movies").select("movie_id"), _crawls(spark, tables_dir))


CATALOGUE_RECONCILE_SQL = f"""WITH listed AS (SELECT DISTINCT {sql.lenient_int('movie_id')} AS movie_id FROM movies),
deciding AS (
  SELECT movie_id, crawled_at, title, http_status FROM movie_crawls WHERE http_status IN (200, 404)
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY crawled_at DESC, crawl_id DESC) = 1)
SELECT movie_id, CASE http_status WHEN 200 THEN 'add' ELSE 'remove' END AS action, crawled_at, title
FROM deciding d
WHERE (http_status = 200) <> EXISTS (SELECT 1 FROM listed l WHERE l.movie_id = d.movie_id)"""


def trending_films(crawls: DataFrame, places: int = 20, span: int = 7) -> DataFrame:
    """Each day's chart of films whose rating count grew most over the last ``span`` days.

    A film's count on a day is that of its latest successful fetch so far, and
    its gain the difference to its count ``span`` days earlier.  Films that grew
    take ``places`` places per day, the largest gain first, ties to the smaller
    id; ``previous_position`` is a film's place the day before, if it had one.

    Only a fetch within the span can change a count, so each fetched day gives at
    most ``span`` rows, and days on which a film stands still give none.
    """
    number = F.floor(F.unix_micros("crawled_at") / F.lit(86_400_000_000)).cast("int")
    fetched = (
        crawls.where("http_status = 200")
        .select("movie_id", "crawled_at", "crawl_id", number.alias("day"), lenient_int("rating_count").cast("long").alias("count"))
        .where("count IS NOT NULL")
        .groupBy("movie_id", "day")
        .agg(F.max_by("count", F.struct("crawled_at", "crawl_id")).alias("count"))
    )
    newest = fetched.agg(F.max("day")).scalar()
    by_day = Window.partitionBy("movie_id").orderBy("day")
    until = F.least(F.coalesce(F.lead("day").over(by_day) - 1, newest), F.col("day") + span - 1, newest)
    daily = fetched.withColumn("until", until).select("movie_id", F.explode(F.sequence("day", "until")).alias("day"), "count")
    earlier = F.last("count").over(by_day.rangeBetween(Window.unboundedPreceding, -span))
    gains = daily.withColumn("gain", F.col("count") - earlier).where("gain > 0")
    best = Window.partitionBy("day").orderBy(F.desc("gain"), "movie_id")
    chart = gains.withColumn("position", F.row_number().over(best)).where(F.col("position") <= places)
    before = F.lag(F.struct("day", "position")).over(by_day)
    previous = F.when(before["day"] == F.col("day") - 1, before["position"])
    return chart.select(F.date_from_unix_date("day").alias("day"), "position", "movie_id", "gain", previous.alias("previous_position"))


def run_trending_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily chart of the twenty films gaining ratings fastest."""
    return trending_films(_crawls(spark, tables_dir))


TRENDING_FILMS_SQL = f"""WITH ok AS (
  SELECT movie_id, crawled_at, crawl_id, CAST(timezone('UTC', crawled_at) AS DATE) AS day, {sql.lenient_int('rating_count')} AS rc
  FROM movie_crawls WHERE http_status = 200),
fetched AS (SELECT movie_id, day, CAST(arg_max(rc, (crawled_at, crawl_id)) AS BIGINT) AS rc FROM ok WHERE rc IS NOT NULL GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM fetched),
wanted AS (SELECT movie_id, day FROM (SELECT DISTINCT movie_id FROM fetched), days),
counts AS (SELECT w.movie_id, w.day, f.rc FROM wanted w ASOF JOIN fetched f ON w.movie_id = f.movie_id AND w.day >= f.day),
gains AS (SELECT n.day, n.movie_id, n.rc - b.rc AS gain FROM counts n JOIN counts b ON n.movie_id = b.movie_id AND b.day = n.day - 7),
chart AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY gain DESC, movie_id) AS INTEGER) AS position, movie_id, gain
  FROM gains WHERE gain > 0 QUALIFY position <= 20)
SELECT c.day, c.position, c.movie_id, c.gain, p.position AS previous_position
FROM chart c LEFT JOIN chart p ON p.movie_id = c.movie_id AND p.day = c.day - 1"""
