"""Finding films and what they have in common: the search index, tag rules and the words of Chinese synopses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.parsing import lenient_int
from reelsift.functions.tags import nonempty_tags
from reelsift.operators.cleaning import drop_missing
from reelsift.operators.phrases import discover_words
from reelsift.operators.rules import association_rules
from reelsift.operators.search import write_index
from reelsift.plans.catalogue import ANALYSIS_REQUIRED, typed_movies
from reelsift.scratch import new_folder
from reelsift.sources.tables import read_table

#: Columns whose words find a film.
SEARCHED = ["title", "original_title", "directors", "summary"]


def run_chinese_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of two to four characters in the catalogue's Chinese synopses."""
    return discover_words(read_table(spark, tables_dir, "movies"), "summary")


def film_index(movies: DataFrame, out_path: str) -> DataFrame:
    """Write the search index of a raw catalogue to ``out_path`` and return it."""
    return write_index(movies.select(lenient_int("movie_id").alias("movie_id"), *SEARCHED), "movie_id", SEARCHED, out_path)


def run_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which films contain each term, and how much it says about them."""
    return film_index(read_table(spark, tables_dir, "movies"), new_folder(spark, "search-index"))


def film_tag_sets(movies: DataFrame) -> DataFrame:
    """``movie_id`` and ``tags`` of each film: its genres, countries and decades over all its valid rows.

    Pieces are not trimmed and '' is left out.  Repeated rows are merged before
    the shuffle, so a film stated very often costs one set per partition.
    """

    def kind(label: str, column: str):
        return F.transform(nonempty_tags(column), lambda t: F.concat(F.lit(label + ":"), t))

    valid = drop_missing(typed_movies(movies.select(ANALYSIS_REQUIRED)), ANALYSIS_REQUIRED)
    decade = F.concat(F.lit("decade:"), (F.floor(F.col("year") / 10) * 10).cast("string"))
    tagged = valid.select("movie_id", F.explode(F.concat(kind("genre", "genres"), kind("country", "countries"), F.array(decade))).alias("tag"))
    return tagged.groupBy("movie_id").agg(F.collect_set("tag").alias("tags"))


def run_tag_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which genres, countries and decades go together on films, in combinations of any size."""
    films = film_tag_sets(read_table(spark, tables_dir, "movies"))
    return association_rules(films, "tags").withColumnRenamed("item_count", "film_count")
