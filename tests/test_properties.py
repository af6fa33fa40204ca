"""Properties checked against brute-force Python versions on small or
made-up inputs: exact counts, sketch error bounds, deduplication, pairs and
fetch gaps on a heavily skewed log."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from reelsift.functions.tags import nonempty_tags
from reelsift.operators.cleaning import dedupe, fit_fill_values
from reelsift.operators.crawls import fetch_gaps, latest_fetch
from reelsift.operators.profiling import quantiles
from reelsift.operators.tags import tag_pairs
from reelsift.operators.words import approx_distinct_words, heavy_hitters, tokenize, word_count
from reelsift.plans.catalogue import typed_movies


def _lines(spark, scale="sf0.01"):
    return spark.read.parquet(f"{tables_dir(scale)}/text_lines.parquet")


def test_word_count_equals_python_split(spark):
    lines = _lines(spark)
    expected = Counter(w for (t,) in lines.select("text").collect() for w in t.split())
    got = {r.word: r.word_count for r in word_count(lines, "text").collect()}
    assert got == dict(expected)


def test_word_count_unchanged_by_repartition(spark):
    lines = _lines(spark, "sf0.001")
    a = sorted(tuple(r) for r in word_count(lines, "text").collect())
    b = sorted(tuple(r) for r in word_count(lines.repartition(7), "text").collect())
    assert a == b


def test_line_positions_follow_python_split(spark):
    lines = _lines(spark, "sf0.001")
    got = {(r.line_id, r.position): r.word for r in tokenize(lines, "text", keep=["line_id"], position="position").collect()}
    expected = {
        (lid, i + 1): w for lid, t in lines.select("line_id", "text").collect() for i, w in enumerate(t.split())
    }
    assert got == expected


def test_approx_distinct_within_five_percent(spark):
    lines = _lines(spark)
    words = [w for (t,) in lines.select("text").collect() for w in t.split()]
    r = approx_distinct_words(lines, "text").first()
    assert r.tokens == len(words)
    assert abs(r.distinct_words - len(set(words))) <= 0.05 * len(set(words))


def _check_heavy_hitters(result, words, support, error):
    truth = Counter(words)
    n = len(words)
    got = dict(result)
    for w, c in truth.items():
        if c >= support * n:
            assert w in got, w
    for w, c in got.items():
        assert truth[w] >= support / 2 * n, w
        assert abs(c - truth[w]) <= error * n, w


def test_heavy_hitters_bounds_on_text_lines(spark):
    lines = _lines(spark)
    words = [w for (t,) in lines.select("text").collect() for w in t.split()]
    result = heavy_hitters(tokenize(lines, "text")).collect()
    _check_heavy_hitters([(r.word, r.word_count) for r in result], words, 0.005, 0.001)


def test_heavy_hitters_prune_per_partition(spark):
    # Made-up skewed words: few counters per partition force the summaries
    # to drop most words, and the bounds must still hold.
    rng = random.Random(7)
    words = [f"w{min(int(rng.paretovariate(1.1)), 400)}" for _ in range(20000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    support, error = 0.05, 0.02
    result = heavy_hitters(df, support=support, error=error).collect()
    _check_heavy_hitters([(r.word, r.word_count) for r in result], words, support, error)


def test_quantiles_meet_rank_bound(spark):
    typed = typed_movies(spark.read.parquet(f"{tables_dir('sf0.01')}/movies.parquet"))
    probs = [0.25, 0.5, 0.75, 0.9, 0.99]
    got = quantiles(typed, ["rating_count", "collect_count"], probs).collect()
    for c in ["rating_count", "collect_count"]:
        values = sorted(v for (v,) in typed.select(c).collect() if v is not None)
        n = len(values)
        for r in [r for r in got if r.column_name == c]:
            target = math.ceil(r.p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
            assert ranks, (c, r.p)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_fill_values_on_empty_and_nan_columns(spark):
    df = spark.createDataFrame([(None, None), (float("nan"), None)], "score double, votes int")
    f = fit_fill_values(df, ["score"], ["votes"]).first()
    assert f.score_fill == 0.0 and f.votes_fill == 0


def test_dedupe_keeps_one_whole_row_per_key(spark):
    # Made-up rows with repeated and NULL keys.
    df = spark.createDataFrame(
        [(1, "b", 2.0), (1, "a", None), (1, "a", 1.0), (None, "x", 1.0), (None, "y", 0.0), (2, None, 5.0)],
        "k int, t string, v double",
    )
    got = sorted(dedupe(df, ["k"]).collect(), key=lambda r: (r.k is None, r.k))
    assert [tuple(r) for r in got] == [(1, "a", 1.0), (2, None, 5.0), (None, "x", 1.0)]
    again = sorted(dedupe(df.repartition(5), ["k"]).collect(), key=lambda r: (r.k is None, r.k))
    assert got == again


def test_tag_pairs_match_combinations(spark):
    # Made-up tag lists, with repeats, empty pieces and NULL.
    values = ["a/b/c", "c/a", "a/a/b", "", "a", "b//c/", None, "x/y/x/z"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, tags string")
    got = Counter((r.a, r.b) for r in tag_pairs(df, "tags", ("a", "b")).collect())
    expected = Counter()
    for v in values:
        if v is None:
            continue
        tags = sorted({t for t in v.split("/") if t})
        expected.update(itertools.combinations(tags, 2))
    assert got == expected


def test_nonempty_tags_quote_regex_separators(spark):
    df = spark.createDataFrame([("a.b..c",)], "t string")
    assert df.select(nonempty_tags("t", ".")).first()[0] == ["a", "b", "c"]


def _skewed_log(spark):
    # A made-up crawl log: movie 1 holds most fetches, copies of some fetches
    # and records arriving out of time order.
    rng = random.Random(3)
    start = datetime(2026, 6, 1, tzinfo=timezone.utc)
    rows, cid = [], 0
    for movie, n in [(1, 3000), (2, 40), (3, 1), (4, 5)]:
        for _ in range(n):
            cid += 1
            at = start + timedelta(seconds=rng.randint(0, 30 * 86400), microseconds=rng.randint(0, 999999))
            status = 200 if rng.random() < 0.9 else 503
            row = (cid, movie, at, status, f"t{cid}", "7.1", str(rng.randint(1, 999)), "5")
            rows.append(row)
            if rng.random() < 0.05:
                rows.append(row)
    rng.shuffle(rows)
    schema = (
        "crawl_id long, movie_id long, crawled_at timestamp, http_status int, title string, "
        "rating_score string, rating_count string, collect_count string"
    )
    return rows, spark.createDataFrame(rows, schema)


def test_fetch_gaps_on_skewed_log(spark):
    rows, df = _skewed_log(spark)
    got = {r.movie_id: r for r in fetch_gaps(df, slices=7).collect()}
    pdf = pd.DataFrame(rows, columns=["crawl_id", "movie_id", "at", "status", "t", "s", "c", "k"])
    pdf = pdf[pdf.status == 200].drop_duplicates("crawl_id")
    for movie, g in pdf.groupby("movie_id"):
        times = sorted(g["at"])
        gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        r = got[movie]
        assert r.fetches == len(times)
        assert r.first_at.timestamp() == pytest.approx(times[0].timestamp())
        assert r.last_at.timestamp() == pytest.approx(times[-1].timestamp())
        assert (r.max_gap_seconds is None) == (not gaps)
        if gaps:
            assert abs(r.max_gap_seconds - max(gaps)) < 1e-6


def test_latest_fetch_ignores_late_and_repeated_records(spark):
    rows, df = _skewed_log(spark)
    got = {r.movie_id: r.title for r in latest_fetch(df).collect()}
    best = {}
    for cid, movie, at, status, title, *_ in rows:
        if status == 200 and (movie not in best or (at, cid) > best[movie][0]):
            best[movie] = ((at, cid), title)
    assert got == {m: t for m, (_, t) in best.items()}


def test_upsert_is_idempotent_and_ignores_older_logs(spark, tmp_path):
    # Made-up catalogue and crawl logs: the second log is older than the first.
    from reelsift.plans.crawls import store_catalogue, upsert_catalogue
    from reelsift.sources.bucketed import newest_version

    table = str(tmp_path / "catalogue")
    store_catalogue(
        spark.createDataFrame(
            [(1, "A", 7.0, 10, 1), (2, "B", 6.0, 20, 2)],
            "movie_id int, title string, rating_score double, rating_count int, collect_count int",
        ),
        table,
    )
    schema = (
        "crawl_id long, movie_id long, crawled_at timestamp, http_status int, title string, "
        "rating_score string, rating_count string, collect_count string"
    )
    newer = spark.createDataFrame(
        [(1, 1, datetime(2026, 6, 5), 200, "A", "7.5", "15", ""), (2, 3, datetime(2026, 6, 5), 200, "C", "9", "1", "1")],
        schema,
    )
    older = spark.createDataFrame([(3, 1, datetime(2026, 6, 1), 200, "A", "5.0", "11", "9")], schema)
    first = sorted(tuple(r) for r in upsert_catalogue(spark, table, newer).collect())
    assert first == [
        (1, "A", 7.5, 15, 1, datetime(2026, 6, 5)),
        (2, "B", 6.0, 20, 2, None),
    ]
    assert sorted(tuple(r) for r in upsert_catalogue(spark, table, newer).collect()) == first
    assert sorted(tuple(r) for r in upsert_catalogue(spark, table, older).collect()) == first
    # Only the first merge changed anything, so only it wrote a version.
    assert newest_version(spark, table) == 1


def test_upsert_rewrites_only_the_buckets_it_changes(spark, tmp_path):
    from reelsift.plans.crawls import store_catalogue, upsert_catalogue

    table = tmp_path / "catalogue"
    films = spark.range(2000).selectExpr("int(id) AS movie_id", "'t' AS title", "7D AS rating_score", "1 AS rating_count", "1 AS collect_count")
    store_catalogue(films, str(table), buckets=100)

    def written() -> int:
        return sum(f.stat().st_size for f in table.glob("rows-*/**/*.parquet"))

    whole = written()
    fetch = [(1, 5, datetime(2026, 6, 5), 200, "t", "8", "2", "2")]
    schema = "crawl_id long, movie_id long, crawled_at timestamp, http_status int, title string, rating_score string, rating_count string, collect_count string"
    merged = upsert_catalogue(spark, str(table), spark.createDataFrame(fetch, schema))
    assert written() - whole < whole / 40
    assert merged.count() == 2000 and merged.where("rating_score = 8").count() == 1
    after = written()
    assert upsert_catalogue(spark, str(table), spark.createDataFrame(fetch, schema)).where("rating_score = 8").count() == 1
    assert written() == after


def test_genre_medians_meet_rank_bound(spark):
    from reelsift.plans import catalogue

    valid = catalogue.valid_movies(
        spark.read.parquet(f"{tables_dir('sf0.01')}/movies.parquet"), ["rating_count", "genres"]
    )
    values: dict[str, list[int]] = {}
    occurrences: Counter = Counter()
    for genres, count in valid.select("genres", "rating_count").collect():
        for g in genres.split("/"):
            if g:
                occurrences[g] += 1
                if count is not None:
                    values.setdefault(g, []).append(count)
    got = {r.genre: r for r in catalogue.genre_count_medians(valid).collect()}
    assert set(got) == set(occurrences)
    for g, r in got.items():
        assert r.movie_count == occurrences[g]
        xs = sorted(values.get(g, []))
        if not xs:
            assert r.median_rating_count is None
            continue
        target = math.ceil(len(xs) / 2)
        ranks = [i + 1 for i, v in enumerate(xs) if v == r.median_rating_count]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(xs) + 1e-9, g


def test_failed_catalogue_write_is_never_read(spark, tmp_path):
    from reelsift.sources.bucketed import newest_version, read_buckets, write_buckets

    table = str(tmp_path / "catalogue")
    write_buckets(spark.range(3), table, "id", 4)
    # The second partition fails after the first has been written.
    broken = spark.range(0, 10, 1, 2).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        write_buckets(broken, table, "id", 4)
    assert newest_version(spark, table) == 0 and read_buckets(spark, table).count() == 3
    write_buckets(spark.range(5), table, "id", 4)
    assert newest_version(spark, table) == 1 and read_buckets(spark, table).count() == 5
    write_buckets(spark.range(0), table, "id", 4)
    assert newest_version(spark, table) == 2 and read_buckets(spark, table).count() == 0
