"""Physical plan shapes that keep the jobs cheap at scale: filters and
column pruning reach the Parquet scan, every aggregation is partial before
its shuffle, top-k never sorts the whole table, top-n per group limits rows
before the shuffle, and no Python runs inside the JVM-only jobs."""

from __future__ import annotations

import pytest

from conftest import tables_dir
from reelsift.plans import catalogue, cleaning, crawls, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")

JVM_ONLY = [
    catalogue.run_genre_stats,
    catalogue.run_country_top3,
    catalogue.run_country_genre,
    catalogue.run_genre_pairs,
    catalogue.run_genre_share_by_country,
    catalogue.run_genre_count_medians,
    cleaning.run_cleaning_audit,
    cleaning.run_missing_profile,
    cleaning.run_fill_values,
    cleaning.run_duplicate_movie_ids,
    words.run_word_count,
    words.run_genre_top_words,
    crawls.run_latest_crawl_state,
    crawls.run_crawl_gaps,
    crawls.run_rating_count_daily,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", JVM_ONLY, ids=[f.__name__ for f in JVM_ONLY])
def test_no_python_in_jvm_jobs(spark, run):
    text = plan(run(spark, tables_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_valid_rows_push_filters_and_prune_columns(spark):
    text = plan(catalogue.run_genre_stats(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(title)" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "summary" not in scan and "directors" not in scan


def test_aggregations_are_partial_before_shuffle(spark):
    text = plan(catalogue.run_genre_stats(spark, tables_dir("sf0.001")))
    assert "partial_count" in text
    assert "partial_min(struct(" in text


def test_top_k_takes_ordered(spark):
    assert "TakeOrderedAndProject" in plan(catalogue.run_most_rated(spark, tables_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan(words.run_top_words(spark, tables_dir("sf0.001")))


def test_top_n_per_group_limits_before_shuffle(spark):
    text = plan(catalogue.run_country_top3(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_latest_fetch_is_combined_map_side(spark):
    text = plan(crawls.run_latest_crawl_state(spark, tables_dir("sf0.001")))
    assert "partial_max(struct(" in text
    assert "Window" not in text


def test_fill_values_enter_as_scalar_subqueries(spark):
    for run in (cleaning.run_impute_rating_mean, cleaning.run_impute_count_medians, cleaning.run_cleaning_audit):
        text = plan(run(spark, tables_dir("sf0.001")))
        assert "Subquery" in text
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_fill_values_are_computed_once(spark):
    for run in (cleaning.run_impute_count_medians, cleaning.run_clean_catalogue_table):
        text = plan(run(spark, tables_dir("sf0.001")))
        assert text.count("percentile_approx(rating_count") <= 2
