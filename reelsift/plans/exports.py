"""Jobs that start from folders of CSV catalogue exports.

* :func:`analysis_job` validates the catalogue once, stores the valid rows in
  the shared checkpoint folder and builds every analysis report from them.
* :func:`benchmark_job` is the genre query of the benchmark, and
  :func:`timed_benchmark` runs it with a clock around reading and collecting.
* :func:`cleaning_job` cleans the catalogue, profiles it before and after and
  writes the cleaned table.
* :func:`scan_exports` reads export folders into all-text rows,
  :func:`combine_feeds` keeps every column of feeds that differ in layout, and
  :func:`quarantine_malformed` keeps records with a wrong field count apart.

CSV files with quoted line breaks cannot be split, so these jobs read one
task per file; an export made of many files is read in parallel.
"""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.plans.catalogue import (
    benchmark_base,
    country_genre,
    country_top3,
    decade_trend,
    genre_stats,
    genre_stats_unrounded,
    most_rated,
    catalogue_preview,
    typed_movies,
    valid_movies,
)
from reelsift.plans.cleaning import CleaningReport, write_cleaned
from reelsift.scratch import new_folder
from reelsift.sources.csvfiles import FEED_COLUMNS, MOVIE_COLUMNS, malformed_records, name_under, read_csv


def scan_exports(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """All-text catalogue rows of every export file under ``path``, columns
    bound by header name; a column missing from the header reads as NULL."""
    return read_csv(spark, path, MOVIE_COLUMNS, null_value)


def combine_feeds(spark: SparkSession, path: str) -> DataFrame:
    """All records of daily feeds whose files differ in columns and their order.

    Every file under ``path`` counts, whatever its name.  ``file_name`` is its
    place below ``path``; each value stands under the name that its own file's
    header gives it.  Nothing is typed, trimmed or deduplicated.
    """
    records = read_csv(spark, path, FEED_COLUMNS, with_file_name=True)
    return records.select(name_under(F.col("source_file"), path).alias("file_name"), *FEED_COLUMNS)


@dataclass
class AnalysisResult:
    """The analysis job's overview and reports, as lazy DataFrames."""

    overview: DataFrame
    preview: DataFrame
    genre_stats: DataFrame
    most_rated: DataFrame
    decade_trend: DataFrame
    country_top3: DataFrame
    country_genre: DataFrame


def analyse(valid: DataFrame) -> AnalysisResult:
    """Every analysis report over one set of valid rows."""
    return AnalysisResult(
        overview=valid.agg(F.count(F.lit(1)).alias("valid_movies")),
        preview=catalogue_preview(valid),
        genre_stats=genre_stats(valid),
        most_rated=most_rated(valid),
        decade_trend=decade_trend(valid),
        country_top3=country_top3(valid),
        country_genre=country_genre(valid),
    )


def analysis_job(
    spark: SparkSession, path: str, null_value: str | None = None, view_name: str = "movies"
) -> AnalysisResult:
    """Read the exports, validate once and build every report.

    The valid rows are written once as a Parquet table in the shared
    checkpoint folder, so the reports read that table (each only the columns
    it needs) instead of re-reading and re-validating the CSV, and a lost
    executor does not force revalidation.  They are also registered as the
    temporary view ``view_name`` for ad-hoc SQL.
    """
    stored = new_folder(spark, "valid-movies")
    valid_movies(scan_exports(spark, path, null_value)).write.parquet(stored)
    valid = spark.read.parquet(stored)
    valid.createOrReplaceTempView(view_name)
    return analyse(valid)


def write_reports(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each named report as a Parquet table under ``folder`` and return
    the written tables.

    The reports are independent Spark jobs over already stored rows, so they
    are submitted together from driver threads and share the cluster instead
    of queueing behind each other.  Each small report is written as one file.
    """
    spark = next(iter(tables.values())).sparkSession

    def write(item: tuple[str, DataFrame]) -> tuple[str, str]:
        name, df = item
        path = os.path.join(folder, name)
        df.coalesce(1).write.parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        paths = dict(pool.map(write, tables.items()))
    return {name: spark.read.parquet(paths[name]) for name in tables}


def write_analysis(result: AnalysisResult, folder: str) -> dict[str, DataFrame]:
    """Store the overview and every report of an analysis run."""
    return write_reports(
        {
            "overview": result.overview,
            "preview": result.preview,
            "genre_stats": result.genre_stats,
            "most_rated": result.most_rated,
            "decade_trend": result.decade_trend,
            "country_top3": result.country_top3,
            "country_genre": result.country_genre,
        },
        folder,
    )


def write_cleaning_reports(report: CleaningReport, folder: str) -> dict[str, DataFrame]:
    """Store the cleaning job's audit, profiles and fill values."""
    return write_reports(
        {
            "audit": report.audit,
            "missing_before": report.missing_before,
            "summary_before": report.summary_before,
            "summary_after": report.summary_after,
            "fill_values": report.fill_values,
        },
        folder,
    )


def benchmark_job(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """The benchmark genre query over CSV exports, as a lazy DataFrame."""
    return genre_stats_unrounded(benchmark_base(scan_exports(spark, path, null_value)))


def timed_benchmark(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """Run the benchmark query and return its rows with ``elapsed_seconds``.

    The span runs from the start of reading the files until the caller holds
    all (at most ten) result rows, and is the same on every row.
    """
    start = time.perf_counter()
    job = benchmark_job(spark, path, null_value)
    rows = job.collect()
    seconds = time.perf_counter() - start
    return spark.createDataFrame([(*row, seconds) for row in rows], job.schema.add("elapsed_seconds", "double"))


def cleaning_job(
    spark: SparkSession, path: str, out_path: str, null_value: str | None = None, rel_err: float = 0.01
) -> CleaningReport:
    """Clean CSV exports into a table at ``out_path``.  Columns are bound by
    header name and columns unknown to the catalogue pass through.  The typed
    rows are stored once under the checkpoint folder first."""
    raw = read_csv(spark, path, MOVIE_COLUMNS, null_value, others="_others")
    # The typed rows feed several passes (fill values, cleaning, profiles);
    # storing them once in the checkpoint folder parses the CSV only once and
    # lets each pass read just its columns.
    stored = new_folder(spark, "typed-exports")
    typed_movies(raw, keep_unknown=True).write.parquet(stored)
    typed = spark.read.parquet(stored)
    # One row for each column name that is unknown to the catalogue.
    unknown = [r.name for r in typed.select(F.explode(F.map_keys("_others")).alias("name")).distinct().orderBy("name").collect()]
    typed = typed.select(*MOVIE_COLUMNS, *(F.col("_others")[name].alias(name) for name in unknown))
    return write_cleaned(spark, typed, out_path, rel_err)


def quarantine_malformed(files: DataFrame, out_path: str | None = None) -> DataFrame:
    """Records of ``files`` (``file_name``, ``content``) whose field count
    differs from the header, optionally written to ``out_path`` apart from
    the parsed catalogue."""
    bad = malformed_records(files)
    if out_path is None:
        return bad
    bad.write.parquet(out_path)
    return files.sparkSession.read.parquet(out_path)
