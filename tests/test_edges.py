"""Empty tables, all-NULL columns and NaN through the profiles, cleaning and
reports."""

from __future__ import annotations

import math


from reelsift.operators.profiling import missing_profile, numeric_summary, quantiles
from reelsift.plans import catalogue as C
from reelsift.plans import cleaning as K
from reelsift.sources.csvfiles import MOVIE_COLUMNS

# Every catalogue row in this file is made up for the tests, dirt included.
RAW_SCHEMA = ", ".join(f"{c} string" for c in MOVIE_COLUMNS)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_empty_catalogue(spark):
    empty = raw(spark, [])
    typed = C.typed_movies(empty)
    assert [r.missing_pct for r in missing_profile(typed).collect()] == [None] * 11
    summary = numeric_summary(typed, K.NUMERIC_COLUMNS).collect()
    assert [(r["count"], r["mean"], r["stddev"], r["min"], r["max"]) for r in summary] == [(0, None, None, None, None)] * 4
    fills = K.fill_values(typed).first()
    assert (fills.rating_score_fill, fills.rating_count_fill, fills.collect_count_fill) == (0.0, 0, 0)
    assert K.clean_movies(typed).count() == 0
    assert C.genre_stats(C.valid_movies(empty)).count() == 0
    assert [r.value for r in quantiles(typed, ["rating_count"], [0.5]).collect()] == [None]


def test_nan_scores_are_values_in_summary_but_missing_elsewhere(spark):
    rows = [
        ("1", "A", None, "2000", "NaN", "5", "1", "剧情", "美国", None, None),
        ("2", "B", None, "2001", "8.0", "7", "1", "剧情", "美国", None, None),
    ]
    typed = C.typed_movies(raw(spark, rows))
    s = {r.column_name: r for r in numeric_summary(typed, K.NUMERIC_COLUMNS).collect()}["rating_score"]
    assert s["count"] == 2 and math.isnan(s["mean"]) and math.isnan(s["max"]) and s["min"] == 8.0
    pct = {r.column_name: r.missing_pct for r in missing_profile(typed).collect()}
    assert pct["rating_score"] == 50.0 and pct["summary"] == 100.0
    assert K.fill_values(typed).first().rating_score_fill == 8.0
    cleaned = {r.movie_id: r.rating_score for r in K.clean_movies(typed).collect()}
    assert cleaned == {1: 8.0, 2: 8.0}
    assert [r.movie_id for r in C.valid_movies(raw(spark, rows)).collect()] == [2]


def test_all_null_counts_fill_with_zero(spark):
    rows = [("1", "A", None, "2000", "7.0", None, "-", None, None, None, None)]
    cleaned = K.clean_movies(C.typed_movies(raw(spark, rows))).first()
    assert (cleaned.rating_count, cleaned.collect_count) == (0, 0)
    assert (cleaned.genres, cleaned.countries, cleaned.summary) == ("未知", "未知", "暂无简介")


def test_blank_strings_are_values(spark):
    rows = [("1", "", "", "2000", "7.0", "1", "1", "", "", "", "")]
    valid = C.valid_movies(raw(spark, rows))
    assert valid.count() == 1
    assert C.genre_stats(valid).count() == 0
    assert C.country_top3(valid).count() == 0
    filled = K.fill_constants(C.typed_movies(raw(spark, rows)), K.TEXT_DEFAULTS).first()
    assert (filled.genres, filled.summary) == ("", "")


def test_rejected_reason_is_first_failing_field(spark):
    rows = [
        ("x1", None, None, None, None, None, None, None, None, None, None),
        ("1", "A", None, "1999", "NaN", None, None, "a", "b", None, None),
        ("2", "B", None, "1999", "7", None, None, "a", None, None, None),
        ("3", "C", None, "1999", "7", None, None, "a", "b", None, None),
    ]
    got = {r.movie_id: r.reason for r in K.rejected_movies(raw(spark, rows)).collect()}
    assert got == {"x1": "movie_id", "1": "rating_score", "2": "countries"}


def test_decades_floor_negative_years(spark):
    rows = [("1", "A", None, "-5", "7", None, None, "a", "b", None, None)]
    assert [r.decade for r in C.decade_trend(C.valid_movies(raw(spark, rows))).collect()] == [-10]


def test_score_bands(spark):
    rows = [
        ("1", "A", None, "2000", "7.4", None, None, "a", "b", None, None),
        ("2", "B", None, "2000", "7.5", None, None, "a", "b", None, None),
    ]
    got = [(r.band, r.movie_count) for r in C.score_histogram(C.valid_movies(raw(spark, rows))).collect()]
    assert got == [(7.0, 1), (7.5, 1)]


def test_duplicate_ids_tell_null_from_the_text_null(spark):
    # Made-up rows: NULL against the text 'null', and an id spelled two ways.
    empty = (None,) * 9
    rows = [("1", None) + empty, ("1", "null") + empty, ("1", None) + empty, ("1.0", None) + empty]
    got = [tuple(r) for r in K.duplicate_movie_ids(raw(spark, rows)).collect()]
    assert got == [(1, 4, 3)]


def test_preview_orders_when_asked(spark):
    from pyspark.sql import functions as F

    from reelsift.operators.ranking import preview

    df = spark.range(100).withColumn("k", 99 - F.col("id"))
    assert [r.k for r in preview(df, 3, [F.col("k")]).collect()] == [0, 1, 2]
    assert preview(df, 3).count() == 3
