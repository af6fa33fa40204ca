"""Related films and estimated scores, on made-up catalogues."""

from __future__ import annotations

import math
import random
import time

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from reelsift.operators import related
from reelsift.plans.related import run_similar_movies
from reelsift.plans.scores import estimate_scores, estimation_error, run_estimate_scores
from reelsift.sources.tables import read_table


def brute_force(rows, k):
    """Compare every row with every other."""
    out = {}
    for i, tags, _ in rows:
        near = []
        for j, others, priority in rows:
            if i != j and set(tags) & set(others):
                near.append((-len(set(tags) & set(others)) / len(set(tags) | set(others)), priority is None, -(priority or 0), j))
        out[i] = [(j, -s) for s, _, _, j in sorted(near)[:k]]
    return out


@pytest.mark.parametrize("block", [5000, 7])
def test_most_similar_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(related, "BLOCK_SETS", block)
    draw = random.Random(3)
    # Tag 0 is on about a third of all rows; many rows have equal tags.
    rows = [(i, [f"t{int(20 * draw.random() ** 2)}" for _ in range(draw.randint(0, 6))], draw.choice([None, 1, 2, 3])) for i in range(400)]
    rows += [(1000 + i, ["t0", "t1"], 5) for i in range(100)] + [(2000, ["alone"], 1), (2001, [], 1), (2002, ["rare", "t0"], 1)]
    found = related.most_similar(spark.createDataFrame(rows, "id int, tags array<string>, priority int"), 5).collect()
    got = {i: [] for i, _, _ in rows}
    for r in sorted(found, key=lambda r: r.position):
        got[r.id].append((r.related_id, r.similarity))
    want = brute_force(rows, 5)
    assert {i: [(j, round(s, 9)) for j, s in x] for i, x in got.items()} == {i: [(j, round(s, 9)) for j, s in x] for i, x in want.items()}


@pytest.mark.parametrize("most", [0, 3])
def test_sets_of_many_tags_find_all_others(spark, monkeypatch, most):
    monkeypatch.setattr(related, "MOST_TAGS", most)
    draw = random.Random(5)
    rows = [(i, [f"t{int(15 * draw.random() ** 2)}" for _ in range(draw.randint(1, 8))], draw.choice([None, 1, 2])) for i in range(200)]
    found = related.most_similar(spark.createDataFrame(rows, "id int, tags array<string>, priority int"), 4).collect()
    got = {i: [] for i, _, _ in rows}
    for r in sorted(found, key=lambda r: r.position):
        got[r.id].append((r.related_id, round(r.similarity, 9)))
    assert got == {i: [(j, round(s, 9)) for j, s in x] for i, x in brute_force(rows, 4).items()}


def test_sets_sharing_common_tags_are_not_all_compared(spark):
    # 30,000 different sets share two tags: 900 million pairs take minutes, looking up the first few takes seconds.
    rows = spark.range(30_000).select("id", F.array(F.lit("a"), F.lit("b"), F.concat(F.lit("c"), "id"), F.concat(F.lit("d"), "id")).alias("tags"), F.col("id").alias("priority"))
    start = time.monotonic()
    found = related.most_similar(rows, 3).groupBy("position", "related_id", F.round("similarity", 6).alias("similarity")).count().collect()
    assert time.monotonic() - start < 60
    # Each set gets the three others of highest priority.
    top = {(r.position, r.related_id): r["count"] for r in found}
    assert top == {(1, 29999): 29999, (1, 29998): 1, (2, 29998): 29998, (2, 29997): 2, (3, 29997): 29997, (3, 29996): 3}
    assert {r.similarity for r in found} == {0.333333}


def test_every_valid_film_gets_related_films(spark):
    found = run_similar_movies(spark, tables_dir("odd")).toPandas()
    assert (found.groupby("movie_id").size() == 10).all()
    assert (found.movie_id != found.related_movie_id).all() and found.similarity.between(0, 1).all()


COLUMNS = "movie_id string, rating_score string, year string, rating_count string, collect_count string, genres string, countries string, directors string"


def test_own_scores_never_reach_the_prediction(spark):
    draw = random.Random(1)
    rows = [(str(i), f"{5 + (i % 2) * 2 + draw.random():.1f}", "1999", "10", None, ["剧情", "喜剧"][i % 2], "美国", None) for i in range(400)]
    plain = {r.movie_id: r.predicted_score for r in estimate_scores(spark.createDataFrame(rows, COLUMNS)).collect()}
    changed = [("7", "1.0", *rows[7][2:]), *rows[:7], *rows[8:]]
    other = {r.movie_id: r.predicted_score for r in estimate_scores(spark.createDataFrame(changed, COLUMNS)).collect()}
    assert other[7] == pytest.approx(plain[7], abs=1e-9)
    assert all(abs(plain[i] - 5.5 - (i % 2) * 2) < 0.5 for i in range(400))


def test_few_scores_give_the_mean_of_the_others(spark):
    rows = [("1", "4.0"), ("1.0", "6.0"), ("2", "8"), ("3", "NaN"), ("4", None), ("x", "9"), (None, "9")]
    frame = spark.createDataFrame([(i, s, None, None, None, None, None, None) for i, s in rows], COLUMNS)
    got = {r.movie_id: (r.known_score, r.predicted_score) for r in estimate_scores(frame).collect()}
    assert got == {1: (5.0, 8.0), 2: (8.0, 5.0), 3: (None, 6.5), 4: (None, 6.5)}
    alone = {r.movie_id: r.predicted_score for r in estimate_scores(frame.where("movie_id LIKE '1%' OR movie_id = '3'")).collect()}
    assert alone == {1: None, 3: 5.0}
    assert estimate_scores(frame.limit(0)).count() == 0


def test_estimates_of_unseen_films_beat_the_mean(spark):
    rows = run_estimate_scores(spark, tables_dir("sf0.1")).toPandas()
    assert rows.movie_id.is_unique and rows.predicted_score.notna().all()
    error = estimation_error(estimate_scores(read_table(spark, tables_dir("sf0.1"), "movies"))).first()
    assert error.films == rows.has_score.sum() and not math.isnan(error.rmse)
    assert error.rmse <= 1.01 * error.score_stddev
