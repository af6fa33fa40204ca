"""Word-count jobs over text lines, the document corpus and film synopses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators.ranking import top_n_per_group
from reelsift.operators.tags import explode_tags
from reelsift.operators.words import (
    approx_distinct_words,
    heavy_hitters,
    tokenize,
    top_words,
    word_count,
)
from reelsift.plans.catalogue import valid_movies, valid_movies_sql
from reelsift.sources.tables import read_table

# White-space characters that separate words, as an RE2 pattern for DuckDB.
DUCKDB_WHITESPACE = (
    r"[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)


def _duck_words(col: str) -> str:
    return f"list_filter(regexp_split_to_array({col}, '{DUCKDB_WHITESPACE}'), lambda w: w <> '')"


def _count_sql(table: str, col: str, order: bool = True) -> str:
    tail = " ORDER BY word" if order else ""
    return f"""SELECT word, CAST(count(*) AS BIGINT) AS word_count
FROM (SELECT unnest({_duck_words(col)}) AS word FROM {table} WHERE {col} IS NOT NULL)
GROUP BY word{tail}"""


def _text(spark: SparkSession, tables_dir: str, table: str, col: str) -> DataFrame:
    """One text column of a table."""
    return read_table(spark, tables_dir, table).select(col)


def run_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every word over all text lines, sorted by word."""
    return word_count(_text(spark, tables_dir, "text_lines", "text"), "text").orderBy("word")


WORD_COUNT_SQL = _count_sql("text_lines", "text")


def run_document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every word over the document corpus, sorted by word."""
    return word_count(_text(spark, tables_dir, "documents", "text"), "text").orderBy("word")


DOCUMENT_WORD_COUNT_SQL = _count_sql("documents", "text")


def run_summary_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every word over the raw catalogue's synopses."""
    return word_count(_text(spark, tables_dir, "movies", "summary"), "summary")


SUMMARY_WORD_COUNT_SQL = _count_sql("movies", "summary", order=False)


def run_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence of every text line, with its position."""
    lines = read_table(spark, tables_dir, "text_lines").select("line_id", "text")
    return tokenize(lines, "text", keep=["line_id"], position="position")


LINE_TOKENS_SQL = f"""SELECT line_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS position, unnest(w) AS word
FROM (SELECT line_id, {_duck_words('text')} AS w FROM text_lines)"""


def run_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent words of all text lines."""
    return top_words(word_count(_text(spark, tables_dir, "text_lines", "text"), "text"), 20)


TOP_WORDS_SQL = f"""SELECT * FROM ({_count_sql('text_lines', 'text', order=False)})
ORDER BY word_count DESC, word LIMIT 20"""


def run_approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact word occurrences and estimated distinct words of all text lines."""
    return approx_distinct_words(_text(spark, tables_dir, "text_lines", "text"), "text")


def run_approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words of all text lines with approximate counts."""
    words = tokenize(_text(spark, tables_dir, "text_lines", "text"), "text")
    return heavy_hitters(words, support=0.005, error=0.001)


def genre_top_words(valid: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent synopsis words of every non-empty genre."""
    words = tokenize(valid, "summary", keep=["genres"])
    pairs = explode_tags(words, "genres", "genre", keep=["word"], drop_empty=True)
    counts = pairs.groupBy("genre", "word").agg(F.count(F.lit(1)).alias("word_count"))
    best = top_n_per_group(counts, ["genre"], [F.col("word_count").desc(), F.col("word").asc()], n, "_rank")
    return best.select("genre", "word", "word_count")


GENRE_TOP_WORDS_SQL = f"""WITH {valid_movies_sql(['genres', 'summary'])},
w AS (SELECT genres, unnest({_duck_words('summary')}) AS word FROM valid WHERE summary IS NOT NULL),
g AS (SELECT unnest(string_split(genres, '/')) AS genre, word FROM w),
c AS (SELECT genre, word, count(*) AS word_count FROM g WHERE genre <> '' GROUP BY 1, 2)
SELECT genre, word, CAST(word_count AS BIGINT) AS word_count FROM c
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY word_count DESC, word) <= 5"""


def run_genre_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most frequent synopsis words of every genre."""
    return genre_top_words(valid_movies(read_table(spark, tables_dir, "movies"), ["genres", "summary"]))
