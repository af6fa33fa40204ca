"""The catalogue cleaning job and its single steps.

Cleaning keeps as many rows as it can: it types the catalogue leniently, fits
fill values on every typed row, drops rows without an id or title, fills
missing text with placeholders and missing numbers with the fitted values,
drops rows without a year and keeps one row per movie.  Around that it
profiles the table before and after and reports how many rows were removed.

Fill values are a one-row aggregate that stays inside the plan, so the job
never pulls statistics to the driver between steps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators.cleaning import dedupe, drop_missing, fill_constants, fit_fill_values, impute
from reelsift.operators.profiling import cleaning_audit, missing_profile, numeric_summary, quantiles, unparsable_values
from reelsift.operators.tags import explode_tag_pairs, explode_tags, tag_vocabulary
from reelsift.plans import duckdb_sql as sql
from reelsift.plans.catalogue import ANALYSIS_REQUIRED, MOVIE_TYPES, genre_stats, typed_movies
from reelsift.functions.parsing import lenient_double, lenient_int
from reelsift.scratch import new_folder
from reelsift.sources.csvfiles import MOVIE_COLUMNS
from reelsift.sources.tables import read_table

# Placeholders for missing text: '未知' means "unknown", '暂无简介' "no synopsis yet".
UNKNOWN = "未知"
NO_SUMMARY = "暂无简介"
TEXT_DEFAULTS = {
    "original_title": UNKNOWN,
    "genres": UNKNOWN,
    "countries": UNKNOWN,
    "directors": UNKNOWN,
    "summary": NO_SUMMARY,
}

NUMERIC_COLUMNS = ["year", "rating_score", "rating_count", "collect_count"]
MEAN_FILLED = ["rating_score"]
MEDIAN_FILLED = ["rating_count", "collect_count"]


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_movies(read_table(spark, tables_dir, "movies"))


def fill_values(typed: DataFrame, rel_err: float = 0.01) -> DataFrame:
    """The values cleaning fills in: mean score and approximate median counts."""
    return fit_fill_values(typed, MEAN_FILLED, MEDIAN_FILLED, rel_err)


def clean_movies(typed: DataFrame, rel_err: float = 0.01) -> DataFrame:
    """Cleaned catalogue: one row per movie with an id, title and year and no
    missing value left.  Fill values are fitted on ``typed`` before any row is
    dropped."""
    fills = fill_values(typed, rel_err)
    kept = drop_missing(typed, ["movie_id", "title"])
    filled = impute(fill_constants(kept, TEXT_DEFAULTS), fills)
    with_year = drop_missing(filled, ["year"])
    return dedupe(with_year, ["movie_id"])


@dataclass
class CleaningReport:
    """Everything the cleaning job produces; all members are lazy DataFrames."""

    cleaned: DataFrame
    audit: DataFrame
    missing_before: DataFrame
    summary_before: DataFrame
    summary_after: DataFrame
    fill_values: DataFrame


def clean_with_report(typed: DataFrame, rel_err: float = 0.01) -> CleaningReport:
    """The cleaned rows together with the cleaning job's audit, profiles and fill values, all lazy."""
    cleaned = clean_movies(typed, rel_err)
    return CleaningReport(
        cleaned=cleaned,
        audit=cleaning_audit(typed, cleaned),
        missing_before=missing_profile(typed),
        summary_before=numeric_summary(typed, NUMERIC_COLUMNS),
        summary_after=numeric_summary(cleaned, NUMERIC_COLUMNS),
        fill_values=fill_values(typed, rel_err),
    )


def write_cleaned(spark: SparkSession, typed: DataFrame, out_path: str, rel_err: float = 0.01) -> CleaningReport:
    """Run the cleaning job: write the cleaned table to ``out_path`` and return
    the report, whose ``cleaned`` member reads the written table back."""
    report = clean_with_report(typed, rel_err)
    report.cleaned.write.mode("errorifexists").parquet(out_path)
    written = spark.read.parquet(out_path)
    report.cleaned = written
    report.audit = cleaning_audit(typed, written)
    report.summary_after = numeric_summary(written, NUMERIC_COLUMNS)
    return report


def run_clean_catalogue_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the Parquet ``movies`` table into a new table and return it."""
    out = new_folder(spark, "cleaned-catalogue")
    return write_cleaned(spark, _typed(spark, tables_dir), out).cleaned


# ------------------------------------------------------------- single steps


def run_typed_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the catalogue, write the typed table and return it."""
    out = new_folder(spark, "typed-catalogue")
    _typed(spark, tables_dir).write.parquet(out)
    return spark.read.parquet(out)


TYPED_CATALOGUE_SQL = sql.typed_movies()


def run_dedupe_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per movie id; rows without an id form one group."""
    return dedupe(_typed(spark, tables_dir), ["movie_id"])


DEDUPE_MOVIES_SQL = f"""WITH typed AS ({sql.typed_movies()})
{sql.deduped('typed', MOVIE_COLUMNS)}"""


def run_drop_missing_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalogue rows that have an id and a title, repeats kept."""
    return drop_missing(_typed(spark, tables_dir), ["movie_id", "title"])


DROP_MISSING_CORE_SQL = f"""SELECT * FROM ({sql.typed_movies()}) WHERE movie_id IS NOT NULL AND title IS NOT NULL"""


def run_fill_text_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalogue with missing text fields set to their placeholders."""
    return fill_constants(_typed(spark, tables_dir), TEXT_DEFAULTS)


FILL_TEXT_DEFAULTS_SQL = f"""SELECT movie_id, title, coalesce(original_title, '{UNKNOWN}') AS original_title, year,
  rating_score, rating_count, collect_count, coalesce(genres, '{UNKNOWN}') AS genres,
  coalesce(countries, '{UNKNOWN}') AS countries, coalesce(directors, '{UNKNOWN}') AS directors,
  coalesce(summary, '{NO_SUMMARY}') AS summary
FROM ({sql.typed_movies()})"""


def run_impute_rating_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalogue with missing scores set to the mean score."""
    typed = _typed(spark, tables_dir)
    return impute(typed, fit_fill_values(typed, means=MEAN_FILLED))


IMPUTE_RATING_MEAN_SQL = f"""WITH typed AS ({sql.typed_movies()}),
m AS (SELECT coalesce(avg(rating_score) FILTER (WHERE NOT isnan(rating_score)), 0.0) AS fill FROM typed)
SELECT movie_id, title, original_title, year,
  CASE WHEN rating_score IS NULL OR isnan(rating_score) THEN m.fill ELSE rating_score END AS rating_score,
  rating_count, collect_count, genres, countries, directors, summary
FROM typed, m"""


def run_impute_count_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalogue with missing counts set to their approximate medians."""
    typed = _typed(spark, tables_dir)
    return impute(typed, fit_fill_values(typed, medians=MEDIAN_FILLED))


def run_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fill values of the cleaning job, fitted on every typed row."""
    return fill_values(_typed(spark, tables_dir))


def run_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after cleaning and how many were removed."""
    typed = _typed(spark, tables_dir)
    return cleaning_audit(typed, clean_movies(typed))


CLEANING_AUDIT_SQL = f"""WITH typed AS ({sql.typed_movies()})
SELECT CAST(count(*) AS BIGINT) AS rows_before,
  CAST(count(DISTINCT movie_id) FILTER (WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL) AS BIGINT) AS rows_after,
  CAST(count(*) - count(DISTINCT movie_id) FILTER (WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL) AS BIGINT) AS rows_removed
FROM typed"""


def run_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and percentage of missing values per column of the typed catalogue."""
    return missing_profile(_typed(spark, tables_dir))


def _missing_sql() -> str:
    parts = []
    types = {c: MOVIE_TYPES.get(c, "string") for c in MOVIE_COLUMNS}
    for c in MOVIE_COLUMNS:
        miss = f"{c} IS NULL" + (f" OR isnan({c})" if types[c] == "double" else "")
        pct = sql.round_half_up(f"(count(*) FILTER (WHERE {miss})) * 100.0 / nullif(count(*), 0)", 2)
        parts.append(f"SELECT '{c}' AS column_name, '{types[c]}' AS data_type, {pct} AS missing_pct FROM typed")
    return f"WITH typed AS ({sql.typed_movies()})\n" + "\nUNION ALL\n".join(parts)


MISSING_PROFILE_SQL = _missing_sql()


def run_numeric_summary_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of the numeric columns before cleaning."""
    return numeric_summary(_typed(spark, tables_dir), NUMERIC_COLUMNS)


def _summary_sql() -> str:
    parts = []
    for c in NUMERIC_COLUMNS:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count({x}) AS BIGINT) AS count, avg({x}) AS mean, "
            f"stddev_samp({x}) AS stddev, min({x}) AS min, max({x}) AS max FROM typed"
        )
    return f"WITH typed AS ({sql.typed_movies()})\n" + "\nUNION ALL\n".join(parts)


NUMERIC_SUMMARY_RAW_SQL = _summary_sql()


def run_numeric_summary_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same numeric summary after cleaning."""
    return numeric_summary(clean_movies(_typed(spark, tables_dir)), NUMERIC_COLUMNS)


def run_genre_stats_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre statistics over the cleaned, imputed catalogue."""
    return genre_stats(clean_movies(_typed(spark, tables_dir)))


def run_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of rating and collect counts."""
    typed = _typed(spark, tables_dir)
    return quantiles(typed, ["rating_count", "collect_count"], [0.25, 0.5, 0.75, 0.9, 0.99])


# ---------------------------------------------------------- quality reports


def rejected_movies(raw: DataFrame, required=ANALYSIS_REQUIRED) -> DataFrame:
    """Raw rows that fail validation for analysis, with the first failing
    field as ``reason``; the raw text is kept as it was."""
    raw = raw.select(*MOVIE_COLUMNS)
    parsed = {c: (lenient_int(c) if t == "int" else lenient_double(c)) for c, t in MOVIE_TYPES.items()}
    reason = None
    for c in required:
        value = parsed.get(c, F.col(c))
        bad = value.isNull()
        if MOVIE_TYPES.get(c) == "double":
            bad = bad | F.isnan(value)
        reason = F.when(bad, F.lit(c)) if reason is None else reason.when(bad, F.lit(c))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def run_rejected_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected rows to their own table, apart from the valid ones."""
    out = new_folder(spark, "rejected-movies")
    rejected_movies(read_table(spark, tables_dir, "movies")).write.parquet(out)
    return spark.read.parquet(out)


def _rejected_sql() -> str:
    typed = {
        c: (sql.lenient_int(c) if t == "int" else sql.lenient_double(c)) for c, t in MOVIE_TYPES.items()
    }
    whens = []
    for c in ANALYSIS_REQUIRED:
        v = typed.get(c, c)
        cond = f"{v} IS NULL" + (f" OR isnan({v})" if MOVIE_TYPES.get(c) == "double" else "")
        whens.append(f"WHEN {cond} THEN '{c}'")
    return f"""SELECT * FROM (SELECT {', '.join(MOVIE_COLUMNS)}, CASE {' '.join(whens)} END AS reason FROM movies)
WHERE reason IS NOT NULL"""


REJECTED_MOVIES_SQL = _rejected_sql()


def run_unparsable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric column, present raw values that fail to parse."""
    raw = read_table(spark, tables_dir, "movies")
    typed = {
        c: (lenient_int(c) if MOVIE_TYPES[c] == "int" else lenient_double(c))
        for c in ["movie_id", "year", "rating_score", "rating_count", "collect_count"]
    }
    return unparsable_values(raw, typed)


def _unparsable_sql() -> str:
    parts = []
    for c in ["movie_id", "year", "rating_score", "rating_count", "collect_count"]:
        v = sql.lenient_int(c) if MOVIE_TYPES[c] == "int" else sql.lenient_double(c)
        bad = f"{c} IS NOT NULL AND {v} IS NULL"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {bad}) AS BIGINT) AS unparsable, "
            f"CAST(count(DISTINCT {c}) FILTER (WHERE {bad}) AS BIGINT) AS distinct_unparsable FROM movies"
        )
    return "\nUNION ALL\n".join(parts)


UNPARSABLE_VALUES_SQL = _unparsable_sql()


def duplicate_movie_ids(raw: DataFrame) -> DataFrame:
    """Typed ids on more than one raw row, with how many rows and how many
    distinct raw rows (NULL equal to NULL) they have.

    Rows are compared by a SHA-256 digest of their JSON form, which spells
    NULL apart from the text 'null', so only the id and a 32-byte digest cross
    the shuffle instead of whole rows with their synopses.
    """
    as_json = F.to_json(F.struct(*[F.col(c) for c in MOVIE_COLUMNS]), {"ignoreNullFields": "false"})
    row = F.unhex(F.sha2(as_json, 256))
    ids = raw.select(lenient_int("movie_id").alias("id"), row.alias("row")).where(F.col("id").isNotNull())
    counts = ids.groupBy("id").agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("row").alias("distinct_rows"))
    return counts.where(F.col("row_count") >= 2).select(F.col("id").alias("movie_id"), "row_count", "distinct_rows")


def run_duplicate_movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ids found on more than one raw row."""
    return duplicate_movie_ids(read_table(spark, tables_dir, "movies"))


DUPLICATE_MOVIE_IDS_SQL = f"""WITH t AS (SELECT {sql.lenient_int('movie_id')} AS id, {', '.join(MOVIE_COLUMNS)} FROM movies),
g AS (SELECT id, count(*) AS row_count FROM t WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2),
d AS (SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT id, {', '.join(MOVIE_COLUMNS)} FROM t WHERE id IS NOT NULL) GROUP BY id)
SELECT g.id AS movie_id, CAST(g.row_count AS BIGINT) AS row_count, CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM g JOIN d USING (id)"""


def run_tag_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw genre and country tag with its number of occurrences."""
    raw = read_table(spark, tables_dir, "movies")
    return tag_vocabulary(raw, {"genre": "genres", "country": "countries"})


TAG_VOCABULARY_SQL = """SELECT kind, tag, CAST(count(*) AS BIGINT) AS occurrences FROM (
  SELECT 'genre' AS kind, unnest(string_split(genres, '/')) AS tag FROM movies WHERE genres IS NOT NULL
  UNION ALL
  SELECT 'country' AS kind, unnest(string_split(countries, '/')) AS tag FROM movies WHERE countries IS NOT NULL)
GROUP BY kind, tag"""


def run_movie_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge rows: one per genre piece of every row with an id and genres."""
    typed = _typed(spark, tables_dir).select("movie_id", "genres")
    rows = typed.where(F.col("movie_id").isNotNull() & F.col("genres").isNotNull())
    return explode_tags(rows, "genres", "genre", keep=["movie_id"], position="position").select(
        "movie_id", F.col("position").cast("int").alias("position"), "genre"
    )


MOVIE_GENRES_SQL = f"""SELECT movie_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS genre
FROM (SELECT {sql.lenient_int('movie_id')} AS movie_id, string_split(genres, '/') AS t FROM movies WHERE genres IS NOT NULL)
WHERE movie_id IS NOT NULL"""


def run_movie_country_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country piece paired with every genre piece of the same row."""
    typed = _typed(spark, tables_dir).select("movie_id", "countries", "genres")
    rows = typed.where(F.col("movie_id").isNotNull() & F.col("countries").isNotNull() & F.col("genres").isNotNull())
    return explode_tag_pairs(rows, "countries", "genres", ("country", "genre"), keep=["movie_id"])


MOVIE_COUNTRY_GENRES_SQL = f"""WITH t AS (SELECT {sql.lenient_int('movie_id')} AS movie_id, countries, genres FROM movies
  WHERE countries IS NOT NULL AND genres IS NOT NULL),
c AS (SELECT movie_id, unnest(string_split(countries, '/')) AS country, genres FROM t WHERE movie_id IS NOT NULL)
SELECT movie_id, country, unnest(string_split(genres, '/')) AS genre FROM c"""
