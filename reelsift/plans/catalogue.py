"""The catalogue analysis job.

The raw catalogue is all text.  Analysis works on *valid* rows: typed
leniently, with the six fields every report needs present, and one row per
movie.  The reports are the genre statistics, the most-rated titles, the
decade trend, the best titles per country and the country x genre table, plus
further breakdowns by country, genre, decade, director and score band.

Every report takes the valid rows as a DataFrame.  ``run_*`` functions read
the ``movies`` table from a folder of Parquet tables and validate it for the
columns that report needs, so Spark prunes the rest at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsift.functions.rounding import round_half_up
from reelsift.functions.tags import nonempty_tags
from reelsift.operators.cleaning import cast_lenient, dedupe, drop_missing, quantile_accuracy
from reelsift.operators.grouping import bucket, group_stats
from reelsift.operators.ranking import preview, top_k, top_n_per_group
from reelsift.operators.tags import explode_tag_pairs, explode_tags, tag_pairs
from reelsift.plans import duckdb_sql as sql
from reelsift.sources.csvfiles import MOVIE_COLUMNS
from reelsift.sources.tables import read_table

# Numeric catalogue columns and the type each is parsed to.
MOVIE_TYPES = {
    "movie_id": "int",
    "year": "int",
    "rating_score": "double",
    "rating_count": "int",
    "collect_count": "int",
}

# Fields a row needs to take part in analysis.
ANALYSIS_REQUIRED = ["movie_id", "title", "year", "rating_score", "genres", "countries"]

# Fields the benchmark genre query needs; it does not look at countries.
BENCHMARK_REQUIRED = ["movie_id", "title", "year", "rating_score", "genres"]


def typed_movies(raw: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """The catalogue with its numeric columns typed leniently, bound by name.

    Columns other than the eleven catalogue columns are dropped, or passed
    through after them when ``keep_unknown`` is set.
    """
    present = [c for c in MOVIE_COLUMNS if c in raw.columns]
    extra = [c for c in raw.columns if c not in MOVIE_COLUMNS] if keep_unknown else []
    df = raw.select(*present, *extra)
    return cast_lenient(df, {c: t for c, t in MOVIE_TYPES.items() if c in present})


def valid_movies(
    raw: DataFrame,
    columns: Sequence[str] | None = None,
    required: Sequence[str] = ANALYSIS_REQUIRED,
) -> DataFrame:
    """Typed rows with every ``required`` field present, one row per movie.

    ``columns`` limits the output to ``movie_id`` and the given catalogue
    columns.  NULL tests on the raw text are applied first, where the Parquet
    scan can use them, then the typed tests.  The surviving row of a movie is
    the one with the smallest title, then smallest on the output columns in
    catalogue order, NULL last; only those columns cross the shuffle.
    """
    wanted = MOVIE_COLUMNS if columns is None else ["movie_id"] + [
        c for c in MOVIE_COLUMNS if c in columns and c != "movie_id"
    ]
    carried = _survivor_order(wanted, required)
    needed = [c for c in MOVIE_COLUMNS if c in carried or c in required]
    pre = raw.select(*needed)
    for c in required:
        pre = pre.where(F.col(c).isNotNull())
    typed = cast_lenient(pre, {c: t for c, t in MOVIE_TYPES.items() if c in needed})
    kept = drop_missing(typed, required).select("movie_id", *carried)
    return dedupe(kept, ["movie_id"], prefer=carried).select(*wanted)


def _survivor_order(wanted: Sequence[str], required: Sequence[str]) -> list[str]:
    """Columns that decide which row of a movie survives: the title first,
    when it is required to be present, then the output columns in order."""
    lead = ["title"] if "title" in required else []
    return lead + [c for c in wanted if c != "movie_id" and c not in lead]


def valid_movies_sql(columns: Sequence[str] | None = None, required: Sequence[str] = ANALYSIS_REQUIRED) -> str:
    """DuckDB text of :func:`valid_movies`, as CTEs ending in ``valid``."""
    wanted = MOVIE_COLUMNS if columns is None else ["movie_id"] + [
        c for c in MOVIE_COLUMNS if c in columns and c != "movie_id"
    ]
    conds = " AND ".join(f"{c} IS NOT NULL" for c in required)
    if "rating_score" in required:
        conds += " AND NOT isnan(rating_score)"
    order = _survivor_order(wanted, required)
    return f"""typed AS ({sql.typed_movies()}),
kept AS (SELECT * FROM typed WHERE {conds}),
valid AS ({sql.deduped('kept', wanted, order)})"""


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


# ---------------------------------------------------------------- reports

def _score_order() -> list:
    """Best score first, then most ratings; movie id settles remaining ties."""
    return [F.col("rating_score").desc_nulls_last(), F.col("rating_count").desc_nulls_last(), F.col("movie_id").asc()]


def genre_stats(valid: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` largest genres: tag occurrences, mean score (2 places) and
    mean rating count (0 places).  An empty ``genres`` is left out but empty
    pieces such as the one after a trailing '/' count as the genre ''."""
    tags = explode_tags(valid.where(F.col("genres") != ""), "genres", "genre", keep=["rating_score", "rating_count"])
    stats = group_stats(tags, ["genre"], {"avg_rating": ("rating_score", 2), "avg_rating_count": ("rating_count", 0)})
    return top_k(stats, [F.col("movie_count").desc(), F.col("genre").asc()], top)


GENRE_STATS_SQL = f"""WITH {valid_movies_sql(['genres', 'rating_score', 'rating_count'])},
tags AS (SELECT unnest(string_split(genres, '/')) AS genre, rating_score, rating_count FROM valid WHERE genres <> '')
SELECT genre, CAST(count(*) AS BIGINT) AS movie_count,
  {sql.round_half_up('avg(rating_score)', 2)} AS avg_rating,
  {sql.round_half_up('avg(rating_count)', 0)} AS avg_rating_count
FROM tags GROUP BY genre ORDER BY movie_count DESC, genre LIMIT 10"""


def run_genre_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest genres of the valid catalogue, with count, mean score and mean rating count."""
    return genre_stats(valid_movies(_movies(spark, tables_dir), ["genres", "rating_score", "rating_count"]))


MOST_RATED_COLUMNS = ["title", "year", "rating_score", "rating_count", "genres", "countries"]


def most_rated(valid: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` titles with the most ratings, largest first."""
    rated = valid.where(F.col("rating_count").isNotNull())
    best = top_k(rated, [F.col("rating_count").desc(), F.col("movie_id").asc()], top)
    return best.select(*MOST_RATED_COLUMNS)


MOST_RATED_SQL = f"""WITH {valid_movies_sql(MOST_RATED_COLUMNS)}
SELECT title, year, rating_score, rating_count, genres, countries FROM valid
WHERE rating_count IS NOT NULL ORDER BY rating_count DESC, movie_id LIMIT 10"""


def run_most_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten valid titles with the most ratings."""
    return most_rated(valid_movies(_movies(spark, tables_dir), MOST_RATED_COLUMNS))


def decade_trend(valid: DataFrame) -> DataFrame:
    """Movies, mean score and mean rating count per decade, oldest first."""
    decades = valid.select(bucket("year", 10).alias("decade"), "rating_score", "rating_count")
    stats = group_stats(decades, ["decade"], {"avg_rating": ("rating_score", 2), "avg_rating_count": ("rating_count", 0)})
    return stats.orderBy("decade")


DECADE_TREND_SQL = f"""WITH {valid_movies_sql(['year', 'rating_score', 'rating_count'])}
SELECT CAST(floor(year / 10) * 10 AS BIGINT) AS decade, CAST(count(*) AS BIGINT) AS movie_count,
  {sql.round_half_up('avg(rating_score)', 2)} AS avg_rating,
  {sql.round_half_up('avg(rating_count)', 0)} AS avg_rating_count
FROM valid GROUP BY 1 ORDER BY decade"""


def run_decade_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies, mean score and mean rating count per decade, oldest first."""
    return decade_trend(valid_movies(_movies(spark, tables_dir), ["year", "rating_score", "rating_count"]))


def country_top3(valid: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best titles per non-empty country tag by score, then rating
    count; ties keep distinct ranks.  Sorted by country and rank."""
    tags = explode_tags(
        valid, "countries", "country", keep=["movie_id", "title", "year", "rating_score", "rating_count"], drop_empty=True
    )
    best = top_n_per_group(tags, ["country"], _score_order(), n)
    return best.select("title", "year", "rating_score", "rating_count", "country", "rank").orderBy("country", "rank")


def _top_n_sql(valid_cols: Sequence[str], tag_col: str | None, tag: str, select: str, order: str) -> str:
    if tag_col is None:
        source = "valid"
    else:
        source = f"(SELECT *, unnest(string_split({tag_col}, '/')) AS {tag} FROM valid)"
    return f"""WITH {valid_movies_sql(valid_cols)},
tagged AS (SELECT * FROM {source} t WHERE {tag} <> ''),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY {tag}
  ORDER BY rating_score DESC NULLS LAST, rating_count DESC NULLS LAST, movie_id) AS INTEGER) AS rank FROM tagged)
SELECT {select} FROM ranked WHERE rank <= 3 ORDER BY {order}"""


COUNTRY_TOP3_SQL = _top_n_sql(
    ["title", "year", "rating_score", "rating_count", "countries"],
    "countries",
    "country",
    "title, year, rating_score, rating_count, country, rank",
    "country, rank",
)


def run_country_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three best-scored valid titles for every country tag."""
    cols = ["title", "year", "rating_score", "rating_count", "countries"]
    return country_top3(valid_movies(_movies(spark, tables_dir), cols))


def country_genre(valid: DataFrame, min_count: int = 20, top: int = 20) -> DataFrame:
    """Country x genre combinations within each movie, with at least
    ``min_count`` movies; the ``top`` largest, then by rounded mean score."""
    pairs = explode_tag_pairs(valid, "countries", "genres", ("country", "genre"), keep=["rating_score"])
    pairs = pairs.where((F.col("country") != "") & (F.col("genre") != ""))
    stats = group_stats(pairs, ["country", "genre"], {"avg_rating": ("rating_score", 2)}, min_count=min_count)
    order = [F.col("movie_count").desc(), F.col("avg_rating").desc(), F.col("country"), F.col("genre")]
    return top_k(stats, order, top)


COUNTRY_GENRE_SQL = f"""WITH {valid_movies_sql(['rating_score', 'genres', 'countries'])},
c AS (SELECT unnest(string_split(countries, '/')) AS country, genres, rating_score FROM valid),
p AS (SELECT country, unnest(string_split(genres, '/')) AS genre, rating_score FROM c),
g AS (SELECT country, genre, CAST(count(*) AS BIGINT) AS movie_count,
  {sql.round_half_up('avg(rating_score)', 2)} AS avg_rating
  FROM p WHERE country <> '' AND genre <> '' GROUP BY country, genre HAVING count(*) >= 20)
SELECT * FROM g ORDER BY movie_count DESC, avg_rating DESC, country, genre LIMIT 20"""


def run_country_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty largest country x genre combinations with at least 20 movies."""
    return country_genre(valid_movies(_movies(spark, tables_dir), ["rating_score", "genres", "countries"]))


def genre_stats_unrounded(base: DataFrame, top: int = 10) -> DataFrame:
    """The benchmark genre query: like :func:`genre_stats` but unrounded and
    with every tag, '' included.  ``base`` is validated without countries."""
    tags = explode_tags(base, "genres", "genre", keep=["rating_score", "rating_count"])
    stats = group_stats(tags, ["genre"], {"avg_rating": ("rating_score", None), "avg_rating_count": ("rating_count", None)})
    return top_k(stats, [F.col("movie_count").desc(), F.col("genre").asc()], top)


GENRE_STATS_UNROUNDED_SQL = f"""WITH {valid_movies_sql(['genres', 'rating_score', 'rating_count'], BENCHMARK_REQUIRED)},
tags AS (SELECT unnest(string_split(genres, '/')) AS genre, rating_score, rating_count FROM valid)
SELECT genre, CAST(count(*) AS BIGINT) AS movie_count, avg(rating_score) AS avg_rating,
  avg(rating_count) AS avg_rating_count
FROM tags GROUP BY genre ORDER BY movie_count DESC, genre LIMIT 10"""


def benchmark_base(raw: DataFrame) -> DataFrame:
    """Valid rows for the benchmark genre query, which does not need countries."""
    return valid_movies(raw, ["genres", "rating_score", "rating_count"], BENCHMARK_REQUIRED)


def run_genre_stats_unrounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark query over the Parquet ``movies`` table."""
    return genre_stats_unrounded(benchmark_base(_movies(spark, tables_dir)))


PREVIEW_COLUMNS = ["movie_id", "title", "year", "rating_score", "rating_count", "genres", "countries"]


def catalogue_preview(valid: DataFrame, n: int = 5) -> DataFrame:
    """``n`` valid rows to show, the lowest movie ids so repeated runs agree."""
    return preview(valid.select(*PREVIEW_COLUMNS), n, [F.col("movie_id")])


CATALOGUE_PREVIEW_SQL = f"""WITH {valid_movies_sql(PREVIEW_COLUMNS)}
SELECT {', '.join(PREVIEW_COLUMNS)} FROM valid ORDER BY movie_id LIMIT 5"""


def run_catalogue_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five valid catalogue rows to show."""
    return catalogue_preview(valid_movies(_movies(spark, tables_dir), PREVIEW_COLUMNS))


VALID_CATALOGUE_SQL = f"""WITH {valid_movies_sql()}
SELECT * FROM valid"""


def run_valid_catalogue(spark: SparkSession, tables_dir: str, view_name: str = "valid_movies") -> DataFrame:
    """Valid catalogue rows, also registered as a temporary view for SQL."""
    valid = valid_movies(_movies(spark, tables_dir))
    valid.createOrReplaceTempView(view_name)
    return spark.table(view_name)


# ------------------------------------------------------ further breakdowns


def country_stats(valid: DataFrame) -> DataFrame:
    """Tag occurrences, mean score and mean rating count for every country."""
    tags = explode_tags(valid, "countries", "country", keep=["rating_score", "rating_count"], drop_empty=True)
    return group_stats(tags, ["country"], {"avg_rating": ("rating_score", 2), "avg_rating_count": ("rating_count", 0)})


COUNTRY_STATS_SQL = f"""WITH {valid_movies_sql(['rating_score', 'rating_count', 'countries'])},
tags AS (SELECT unnest(string_split(countries, '/')) AS country, rating_score, rating_count FROM valid)
SELECT country, CAST(count(*) AS BIGINT) AS movie_count,
  {sql.round_half_up('avg(rating_score)', 2)} AS avg_rating,
  {sql.round_half_up('avg(rating_count)', 0)} AS avg_rating_count
FROM tags WHERE country <> '' GROUP BY country"""


def run_country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies, mean score and mean rating count for every country tag."""
    return country_stats(valid_movies(_movies(spark, tables_dir), ["rating_score", "rating_count", "countries"]))


def genre_decade_trend(valid: DataFrame) -> DataFrame:
    """Movies and mean score for every (genre, decade), sorted by both."""
    tags = explode_tags(valid, "genres", "genre", keep=["year", "rating_score"], drop_empty=True)
    tags = tags.withColumn("decade", bucket("year", 10))
    return group_stats(tags, ["genre", "decade"], {"avg_rating": ("rating_score", 2)}).orderBy("genre", "decade")


GENRE_DECADE_TREND_SQL = f"""WITH {valid_movies_sql(['year', 'rating_score', 'genres'])},
tags AS (SELECT unnest(string_split(genres, '/')) AS genre, year, rating_score FROM valid)
SELECT genre, CAST(floor(year / 10) * 10 AS BIGINT) AS decade, CAST(count(*) AS BIGINT) AS movie_count,
  {sql.round_half_up('avg(rating_score)', 2)} AS avg_rating
FROM tags WHERE genre <> '' GROUP BY 1, 2 ORDER BY genre, decade"""


def run_genre_decade_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies and mean score for every genre in every decade."""
    return genre_decade_trend(valid_movies(_movies(spark, tables_dir), ["year", "rating_score", "genres"]))


def genre_top3(valid: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best titles per non-empty genre tag."""
    tags = explode_tags(valid, "genres", "genre", keep=["movie_id", "title", "rating_score", "rating_count"], drop_empty=True)
    best = top_n_per_group(tags, ["genre"], _score_order(), n)
    return best.select("genre", "rank", "movie_id", "title", "rating_score", "rating_count")


GENRE_TOP3_SQL = _top_n_sql(
    ["title", "rating_score", "rating_count", "genres"],
    "genres",
    "genre",
    "genre, rank, movie_id, title, rating_score, rating_count",
    "genre, rank",
)


def run_genre_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three best-scored valid titles for every genre tag."""
    return genre_top3(valid_movies(_movies(spark, tables_dir), ["title", "rating_score", "rating_count", "genres"]))


def decade_top3(valid: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best titles per decade."""
    decades = valid.withColumn("decade", bucket("year", 10))
    best = top_n_per_group(decades, ["decade"], _score_order(), n)
    return best.select("decade", "rank", "movie_id", "title", "year", "rating_score", "rating_count")


DECADE_TOP3_SQL = f"""WITH {valid_movies_sql(['title', 'year', 'rating_score', 'rating_count'])},
ranked AS (SELECT *, CAST(floor(year / 10) * 10 AS BIGINT) AS decade FROM valid),
numbered AS (SELECT *, CAST(row_number() OVER (PARTITION BY decade
  ORDER BY rating_score DESC NULLS LAST, rating_count DESC NULLS LAST, movie_id) AS INTEGER) AS rank FROM ranked)
SELECT decade, rank, movie_id, title, year, rating_score, rating_count FROM numbered WHERE rank <= 3"""


def run_decade_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three best-scored valid titles for every decade."""
    return decade_top3(valid_movies(_movies(spark, tables_dir), ["title", "year", "rating_score", "rating_count"]))


def genre_pairs(valid: DataFrame, min_count: int = 20) -> DataFrame:
    """Pairs of different genres on the same movie, each counted once per
    movie, with at least ``min_count`` movies and their mean score."""
    pairs = tag_pairs(valid, "genres", ("genre_a", "genre_b"), keep=["rating_score"])
    return group_stats(pairs, ["genre_a", "genre_b"], {"avg_rating": ("rating_score", 2)}, min_count=min_count)


def _pairs_sql(col: str, a: str, b: str) -> str:
    return f"""d AS (SELECT movie_id, rating_score, list_distinct(list_filter(string_split({col}, '/'), lambda x: x <> '')) AS t FROM valid),
u AS (SELECT movie_id, rating_score, unnest(t) AS x FROM d),
pairs AS (SELECT u1.movie_id, u1.rating_score, u1.x AS {a}, u2.x AS {b}
  FROM u u1 JOIN u u2 ON u1.movie_id = u2.movie_id AND u1.x < u2.x)"""


GENRE_PAIRS_SQL = f"""WITH {valid_movies_sql(['rating_score', 'genres'])},
{_pairs_sql('genres', 'genre_a', 'genre_b')}
SELECT genre_a, genre_b, CAST(count(*) AS BIGINT) AS movie_count,
  {sql.round_half_up('avg(rating_score)', 2)} AS avg_rating
FROM pairs GROUP BY genre_a, genre_b HAVING count(*) >= 20"""


def run_genre_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres listed together on valid movies, pairs with at least 20 movies."""
    return genre_pairs(valid_movies(_movies(spark, tables_dir), ["rating_score", "genres"]))


def country_pairs(valid: DataFrame) -> DataFrame:
    """Co-production counts: pairs of different countries on the same movie."""
    pairs = tag_pairs(valid, "countries", ("country_a", "country_b"))
    return pairs.groupBy("country_a", "country_b").agg(F.count(F.lit(1)).alias("movie_count"))


COUNTRY_PAIRS_SQL = f"""WITH {valid_movies_sql(['countries'])},
d AS (SELECT movie_id, list_distinct(list_filter(string_split(countries, '/'), lambda x: x <> '')) AS t FROM valid),
u AS (SELECT movie_id, unnest(t) AS x FROM d),
pairs AS (SELECT u1.x AS country_a, u2.x AS country_b FROM u u1 JOIN u u2 ON u1.movie_id = u2.movie_id AND u1.x < u2.x)
SELECT country_a, country_b, CAST(count(*) AS BIGINT) AS movie_count FROM pairs GROUP BY 1, 2"""


def run_country_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-production counts of country pairs on valid movies."""
    return country_pairs(valid_movies(_movies(spark, tables_dir), ["countries"]))


def director_stats(valid: DataFrame) -> DataFrame:
    """Movies and mean score per director credit, taken as one string."""
    credited = valid.where(F.col("directors").isNotNull())
    return group_stats(credited, ["directors"], {"avg_rating": ("rating_score", 2)})


DIRECTOR_STATS_SQL = f"""WITH {valid_movies_sql(['rating_score', 'directors'])}
SELECT directors, CAST(count(*) AS BIGINT) AS movie_count, {sql.round_half_up('avg(rating_score)', 2)} AS avg_rating
FROM valid WHERE directors IS NOT NULL GROUP BY directors"""


def run_director_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies and mean score per director credit string."""
    return director_stats(valid_movies(_movies(spark, tables_dir), ["rating_score", "directors"]))


def score_histogram(valid: DataFrame, width: float = 0.5) -> DataFrame:
    """Movies and mean rating count per score band of ``width``, lowest first."""
    bands = valid.select(bucket("rating_score", width).cast("double").alias("band"), "rating_count")
    return group_stats(bands, ["band"], {"avg_rating_count": ("rating_count", 0)}).orderBy("band")


SCORE_HISTOGRAM_SQL = f"""WITH {valid_movies_sql(['rating_score', 'rating_count'])}
SELECT CAST(floor(rating_score / 0.5) * 0.5 AS DOUBLE) AS band, CAST(count(*) AS BIGINT) AS movie_count,
  {sql.round_half_up('avg(rating_count)', 0)} AS avg_rating_count
FROM valid GROUP BY 1 ORDER BY band"""


def run_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid movies and mean rating count per half-point score band."""
    return score_histogram(valid_movies(_movies(spark, tables_dir), ["rating_score", "rating_count"]))


def genre_share_by_country(valid: DataFrame) -> DataFrame:
    """Per (country, genre): movies and their share of the country's movies.

    Each country occurrence emits one row per genre plus one marker row with
    a NULL genre, so a single aggregation counts both the pairs and the
    country totals; a window over the small aggregated result then divides.
    """
    countries = explode_tags(valid, "countries", "country", keep=["genres"], drop_empty=True)
    genres = F.concat(F.array(F.lit(None).cast("string")), nonempty_tags("genres"))
    rows = countries.select("country", F.explode(genres).alias("genre"))
    counts = rows.groupBy("country", "genre").agg(F.count(F.lit(1)).alias("movie_count"))
    total = F.max(F.when(F.col("genre").isNull(), F.col("movie_count"))).over(Window.partitionBy("country"))
    share = round_half_up(F.col("movie_count") * 100.0 / total, 2)
    return counts.withColumn("share_pct", share).where(F.col("genre").isNotNull()).select(
        "country", "genre", "movie_count", "share_pct"
    )


GENRE_SHARE_BY_COUNTRY_SQL = f"""WITH {valid_movies_sql(['genres', 'countries'])},
c AS (SELECT unnest(string_split(countries, '/')) AS country, genres FROM valid),
ct AS (SELECT country, count(*) AS total FROM c WHERE country <> '' GROUP BY country),
p AS (SELECT country, unnest(string_split(genres, '/')) AS genre FROM c WHERE country <> ''),
pc AS (SELECT country, genre, count(*) AS movie_count FROM p WHERE genre <> '' GROUP BY 1, 2)
SELECT pc.country, pc.genre, CAST(pc.movie_count AS BIGINT) AS movie_count,
  {sql.round_half_up('pc.movie_count * 100.0 / ct.total', 2)} AS share_pct
FROM pc JOIN ct USING (country)"""


def run_genre_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre's share of every country's valid movies."""
    return genre_share_by_country(valid_movies(_movies(spark, tables_dir), ["genres", "countries"]))


def genre_count_medians(valid: DataFrame, rel_err: float = 0.01) -> DataFrame:
    """Per non-empty genre: occurrences and an approximate median rating
    count (a value occurring in the genre, within ``rel_err`` in rank).  The
    quantile sketch is merged across partitions, so a genre holding most of
    the rows never gathers its values in one task."""
    tags = explode_tags(valid, "genres", "genre", keep=["rating_count"], drop_empty=True)
    acc = quantile_accuracy(rel_err)
    return tags.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.percentile_approx("rating_count", 0.5, acc).cast("int").alias("median_rating_count"),
    )


def run_genre_count_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median rating count for every genre."""
    return genre_count_medians(valid_movies(_movies(spark, tables_dir), ["rating_count", "genres"]))


def title_collisions(valid: DataFrame) -> DataFrame:
    """(title, year) pairs shared by several movie ids, titles compared after
    trimming spaces; empty titles are left out.  Such ids are candidates for
    the same film entered twice."""
    titled = valid.select(F.trim("title").alias("title"), "year").where(F.col("title") != "")
    counts = titled.groupBy("title", "year").agg(F.count(F.lit(1)).alias("movie_count"))
    return counts.where(F.col("movie_count") >= 2)


TITLE_COLLISIONS_SQL = f"""WITH {valid_movies_sql(['title', 'year'])}
SELECT trim(title) AS title, year, CAST(count(*) AS BIGINT) AS movie_count
FROM valid WHERE trim(title) <> '' GROUP BY 1, 2 HAVING count(*) >= 2"""


def run_title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, year) pairs shared by several valid movie ids."""
    return title_collisions(valid_movies(_movies(spark, tables_dir), ["title", "year"]))


def genre_trend_by_country(valid: DataFrame) -> DataFrame:
    """Movies and mean score per (country, genre, decade), to follow how each
    country's output shifts between genres over time.  Empty tags are left
    out; a movie counts once for every country and genre pair it lists."""
    pairs = explode_tag_pairs(valid, "countries", "genres", ("country", "genre"), keep=["year", "rating_score"])
    pairs = pairs.where((F.col("country") != "") & (F.col("genre") != "")).withColumn("decade", bucket("year", 10))
    stats = group_stats(pairs, ["country", "genre", "decade"], {"avg_rating": ("rating_score", 2)})
    return stats.orderBy("country", "genre", "decade")


GENRE_TREND_BY_COUNTRY_SQL = f"""WITH {valid_movies_sql(['year', 'rating_score', 'genres', 'countries'])},
c AS (SELECT unnest(string_split(countries, '/')) AS country, genres, year, rating_score FROM valid),
p AS (SELECT country, unnest(string_split(genres, '/')) AS genre, year, rating_score FROM c)
SELECT country, genre, CAST(floor(year / 10) * 10 AS BIGINT) AS decade, CAST(count(*) AS BIGINT) AS movie_count,
  {sql.round_half_up('avg(rating_score)', 2)} AS avg_rating
FROM p WHERE country <> '' AND genre <> '' GROUP BY 1, 2, 3 ORDER BY country, genre, decade"""


def run_genre_trend_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies and mean score per (country, genre, decade)."""
    cols = ["year", "rating_score", "genres", "countries"]
    return genre_trend_by_country(valid_movies(_movies(spark, tables_dir), cols))


def director_top_titles(valid: DataFrame, n: int = 3, min_movies: int = 3) -> DataFrame:
    """The ``n`` best-scored titles of every director credit with at least
    ``min_movies`` valid movies; the credit string is never split.

    Ranking comes first, with its partial group limit, so at most ``n`` rows
    per credit remain; credit sizes are a partial aggregate with one row per
    credit.  The semi join between the two therefore has no skewed key, even
    when one credit holds a third of all rows.
    """
    credited = valid.where(F.col("directors").isNotNull())
    ranked = top_n_per_group(credited, ["directors"], _score_order(), n)
    sizes = credited.groupBy("directors").agg(F.count(F.lit(1)).alias("_movies"))
    big = sizes.where(F.col("_movies") >= min_movies).select("directors")
    kept = ranked.join(big, "directors", "left_semi")
    return kept.select("directors", "rank", "movie_id", "title", "rating_score", "rating_count")


DIRECTOR_TOP_TITLES_SQL = f"""WITH {valid_movies_sql(['title', 'rating_score', 'rating_count', 'directors'])},
credited AS (SELECT * FROM valid WHERE directors IS NOT NULL),
big AS (SELECT directors FROM credited GROUP BY directors HAVING count(*) >= 3),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY directors
  ORDER BY rating_score DESC NULLS LAST, rating_count DESC NULLS LAST, movie_id) AS INTEGER) AS rank
  FROM credited WHERE directors IN (SELECT directors FROM big))
SELECT directors, rank, movie_id, title, rating_score, rating_count FROM ranked WHERE rank <= 3"""


def run_director_top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three best-scored titles of every director credit with at least three valid movies."""
    cols = ["title", "rating_score", "rating_count", "directors"]
    return director_top_titles(valid_movies(_movies(spark, tables_dir), cols))
