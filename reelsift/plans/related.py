"""Related films: for every valid film, those that share most of its genres, countries and decade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.tags import nonempty_tags
from reelsift.operators.related import most_similar
from reelsift.plans.catalogue import valid_movies
from reelsift.scratch import stored
from reelsift.sources.tables import read_table


def film_tags() -> Column:
    """A film's genres, countries and decade as one list, each marked with its kind and without padding."""

    def kind(label: str, tags: Column) -> Column:
        return F.transform(tags, lambda t: F.concat(F.lit(label + ":"), F.trim(t)))

    decade = (F.floor(F.col("year") / 10) * 10).cast("string")
    return F.concat(kind("genre", nonempty_tags("genres")), kind("country", nonempty_tags("countries")), kind("decade", F.array(decade)))


def similar_movies(valid: DataFrame, k: int = 10) -> DataFrame:
    """The k films most similar to each valid film, best first, with their titles.

    ``similarity`` is the number of tags both films have over that of all their
    tags.  Among equally similar films those with more ratings come first, then
    the smaller ``movie_id``.
    """
    films = stored(valid.select(F.col("movie_id").alias("id"), film_tags().alias("tags"), F.col("rating_count").alias("priority"), "title"), "tagged-films")
    titles = films.select(F.col("id").alias("related_id"), F.col("title").alias("related_title"))
    return most_similar(films.drop("title"), k).join(titles, "related_id").select(
        F.col("id").alias("movie_id"), "position", F.col("related_id").alias("related_movie_id"), "related_title", "similarity"
    )


def run_similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten related films for each valid film."""
    columns = ["title", "year", "genres", "countries", "rating_count"]
    return similar_movies(valid_movies(read_table(spark, tables_dir, "movies"), columns))
