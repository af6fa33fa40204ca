"""Estimated scores for all films, learned from the scores of other films."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.parsing import lenient_double, lenient_int
from reelsift.functions.tags import split_tags
from reelsift.scratch import new_folder, stored
from reelsift.sources.tables import read_table

FOLDS = 5
#: Tags are hashed to so many places of the feature vector.
TAG_PLACES = 512
#: Strengths of regularisation to choose from.
STRENGTHS = (0.02, 0.5, 20.0)
#: Fewest scored films to learn a model from; with fewer, the mean of the others' scores is used.
FEWEST_FILMS = 100


def films_with_scores(movies: DataFrame) -> DataFrame:
    """One row per film: its known score, if any, and features from its other fields.

    A film is all rows with one ``movie_id``.  The known score is the mean of its
    rows' scores.  Features combine over the rows, so their order doesn't matter:
    tags are a set, numbers the largest.  Each row's tag lists are short, and
    equal rows are merged before a film's sets are collected.
    """
    score = F.nanvl(lenient_double("rating_score"), F.lit(None).cast("double"))
    rows = movies.select(
        lenient_int("movie_id").alias("movie_id"),
        F.when(F.abs(score) < float("inf"), score).alias("score"),
        lenient_int("year").alias("year"),
        lenient_int("rating_count").alias("ratings"),
        lenient_int("collect_count").alias("marks"),
        "genres",
        "countries",
        "directors",
    ).where("movie_id IS NOT NULL")
    merged = rows.groupBy("movie_id", "genres", "countries", "directors").agg(
        F.sum("score").alias("score"), F.count("score").alias("scores"), *[F.max(c).alias(c) for c in ("year", "ratings", "marks")]
    )

    def kind(label: str, tags: Column) -> Column:
        return F.transform(F.coalesce(tags, F.array().cast("array<string>")), lambda t: F.concat(F.lit(label), F.trim(t)))

    tags = F.concat(
        kind("genre:", split_tags("genres")), kind("country:", split_tags("countries")), kind("director:", split_tags("directors"))
    )
    film = merged.groupBy("movie_id").agg(
        F.try_divide(F.sum("score"), F.sum("scores")).alias("known_score"),
        F.array_distinct(F.flatten(F.collect_set(tags))).alias("tags"),
        *[F.max(c).alias(c) for c in ("year", "ratings", "marks")],
    )
    decade = F.concat(F.lit("decade:"), F.coalesce(F.floor(F.col("year") / 10).cast("string"), F.lit("none")))

    def size(c: str) -> Column:
        return F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("double"))

    return film.select(
        "movie_id",
        "known_score",
        F.pmod(F.xxhash64("movie_id"), F.lit(FOLDS)).cast("int").alias("fold"),
        F.array_append("tags", decade).alias("tags"),
        F.array(size("ratings"), size("marks")).alias("sizes"),
    )


def fit_on_others(known: DataFrame, fold: int) -> LinearRegressionModel:
    """A linear model of the known scores outside ``fold``.

    How strongly it is held to the mean is settled on one of the other folds,
    predicted from the rest: fields that say nothing about scores then do no harm.
    """
    others = known.where(F.col("fold") != fold)
    trial = (fold + 1) % FOLDS
    model = LinearRegression(elasticNetParam=0.0, solver="normal", predictionCol="predicted_score")
    error = RegressionEvaluator(predictionCol="predicted_score", metricName="rmse")
    tried = model.fit(others.where(F.col("fold") != trial), [{model.regParam: x} for x in STRENGTHS])
    errors = [error.evaluate(m.transform(others.where(F.col("fold") == trial))) for m in tried]
    return model.fit(others, {model.regParam: STRENGTHS[errors.index(min(errors))]})


def estimate_scores(movies: DataFrame) -> DataFrame:
    """``movie_id``, ``known_score`` and ``predicted_score`` of every film.

    Films are dealt to folds by ``movie_id``, and each fold is predicted by a
    linear model fitted on the scores of the others, so a film's own score never
    reaches its prediction.  Where the other folds hold few scored films, the
    prediction is the mean score of all other films: NULL only if there is none.
    """
    films = films_with_scores(movies)
    tagged = HashingTF(numFeatures=TAG_PLACES, binary=True, inputCol="tags", outputCol="tag_places").transform(films)
    numbered = tagged.select("*", F.col("sizes")[0].alias("ratings"), F.col("sizes")[1].alias("marks"))
    vectors = VectorAssembler(inputCols=["tag_places", "ratings", "marks"], outputCol="features").transform(numbered)
    vectors = stored(vectors.select("movie_id", "fold", "known_score", "features"), "film-features")

    # One row for each fold.
    scored = {r.fold: (r.n, r.total) for r in vectors.groupBy("fold").agg(F.count("known_score").alias("n"), F.sum("known_score").alias("total")).collect()}
    count, total = sum(n for n, _ in scored.values()), sum(t or 0.0 for _, t in scored.values())
    own = F.col("known_score")
    mean_of_others = F.try_divide(total - F.coalesce(own, F.lit(0.0)), count - own.isNotNull().cast("int"))
    known = vectors.where("known_score IS NOT NULL").select("fold", "features", F.col("known_score").alias("label"))

    def predicted(fold: int) -> DataFrame:
        part = vectors.where(F.col("fold") == fold)
        if min(count - scored.get(f, (0, 0))[0] - scored.get(fold, (0, 0))[0] for f in range(FOLDS) if f != fold) < FEWEST_FILMS:
            return part.withColumn("predicted_score", mean_of_others)
        return fit_on_others(known, fold).transform(part)

    # The folds' models are independent, so their jobs share the cluster.
    with ThreadPoolExecutor(FOLDS) as pool:
        parts = list(pool.map(predicted, range(FOLDS)))
    return reduce(DataFrame.union, parts).select("movie_id", "known_score", "predicted_score")


def estimation_error(estimates: DataFrame) -> DataFrame:
    """How far predictions are from known scores of films that their model hasn't seen.

    ``rmse`` is the root mean squared difference, and ``score_stddev`` the error
    that the mean score alone would make.
    """
    difference = F.col("predicted_score") - F.col("known_score")
    return estimates.where("known_score IS NOT NULL AND predicted_score IS NOT NULL").agg(
        F.count("*").alias("films"), F.sqrt(F.avg(difference * difference)).alias("rmse"), F.stddev_pop("known_score").alias("score_stddev")
    )


def write_estimates(movies: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write every film's estimate and the error on unseen films under ``folder``, and return both tables."""
    spark = movies.sparkSession
    estimate_scores(movies).write.parquet(f"{folder}/estimates")
    estimates = spark.read.parquet(f"{folder}/estimates")
    estimation_error(estimates).write.parquet(f"{folder}/error")
    return estimates, spark.read.parquet(f"{folder}/error")


def run_estimate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimated score for every film; the error on unseen films is written beside it."""
    estimates, _ = write_estimates(read_table(spark, tables_dir, "movies"), new_folder(spark, "score-estimates"))
    return estimates.select("movie_id", F.col("known_score").isNotNull().alias("has_score"), "predicted_score")


def run_score_estimation_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error of estimated scores on films that the model hasn't seen."""
    return write_estimates(read_table(spark, tables_dir, "movies"), new_folder(spark, "score-estimates"))[1]
