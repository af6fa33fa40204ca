"""Chinese words, the search index and tag rules against plain Python, on the test tables and on made-up rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import regex

from conftest import tables_dir
from reelsift.operators.phrases import discover_words
from reelsift.operators.rules import association_rules
from reelsift.operators.search import search
from reelsift.plans.discovery import film_index, film_tag_sets, run_chinese_words, run_search_index, run_tag_rules
from reelsift.scratch import new_folder
from reelsift.sources.tables import read_table

SCALES = ["odd", "sf0.001", "sf0.01"]


def expected_words(texts, least_count=5, least_cohesion=5.0, least_freedom=1.5):
    count, before, after = Counter(), defaultdict(Counter), defaultdict(Counter)
    for text in {t for t in texts if t is not None}:
        for run in regex.findall(r"\p{Han}+", text):
            for size in range(1, 5):
                for i in range(len(run) - size + 1):
                    word = run[i : i + size]
                    count[word] += 1
                    before[word][run[i - 1] if i else ""] += 1
                    after[word][run[i + size : i + size + 1]] += 1
    total = sum(n for w, n in count.items() if len(w) == 1)

    def entropy(around):
        n = sum(around.values())
        return -sum(c / n * math.log(c / n) for c in around.values())

    found = {}
    for word, n in count.items():
        if len(word) > 1 and n >= least_count:
            cohesion = min(n * total / (count[word[:i]] * count[word[i:]]) for i in range(1, len(word)))
            freedom = min(entropy(before[word]), entropy(after[word]))
            if cohesion >= least_cohesion and freedom >= least_freedom:
                found[word] = (n, pytest.approx(cohesion), pytest.approx(freedom, abs=1e-9))
    return found


def as_words(frame):
    rows = frame.collect()
    found = {r.word: (r.word_count, r.cohesion, r.freedom) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_chinese_words_match_plain_counts(spark, scale):
    texts = [r.summary for r in read_table(spark, tables_dir(scale), "movies").select("summary").collect()]
    assert as_words(run_chinese_words(spark, tables_dir(scale))) == expected_words(texts)


def test_words_at_edges_repeated_and_beyond_the_basic_plane(spark):
    texts = [None, "", "|", "no Chinese", "哈哈哈哈|哈哈", "𠀀𠀁𠀀𠀁x𠀁", "电影", "电影", "看电影,电影院。好电影|", "電影々〇"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    got = as_words(discover_words(frame, "text", least_count=1, least_cohesion=0.0, least_freedom=0.0))
    assert got == expected_words(texts, 1, 0.0, -1.0) and "哈哈" in got and "𠀀𠀁" in got
    assert as_words(discover_words(frame.limit(0), "text")) == {}


def terms(text):
    found = []
    for run in regex.findall(r"\p{Han}+|[\p{L}\p{M}\p{N}--\p{Han}]+", (text or "").lower(), flags=regex.V1):
        found += [run[i : i + 2] for i in range(len(run) - 1)] if regex.match(r"\p{Han}{2}", run) else [run]
    return found


def expected_index(rows):
    """``rows`` are tuples of a film's id and its four texts."""
    most = defaultdict(int)
    for film, *texts in rows:
        for term, n in Counter(t for text in texts for t in terms(text)).items():
            most[term, film] = max(most[term, film], n)
    films, having = len({r[0] for r in rows}), Counter(t for t, _ in most)
    return {(t, f): (n, pytest.approx(n * math.log(films / having[t]))) for (t, f), n in most.items()}


def as_index(frame):
    rows = frame.collect()
    found = {(r.term, r.movie_id): (r.occurrences, r.weight) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_search_index_matches_plain_counts(spark, scale):
    movies = read_table(spark, tables_dir(scale), "movies")
    texts = ["title", "original_title", "directors", "summary"]
    whole = movies.selectExpr("try_cast(regexp_replace(trim(movie_id), '[.][0-9]*$', '') AS int) AS id", *texts).where("id IS NOT NULL")
    assert as_index(run_search_index(spark, tables_dir(scale))) == expected_index([tuple(r) for r in whole.collect()])


def test_index_of_odd_rows_and_search(spark):
    rows = [
        ("1", "霸王别姬", "Farewell My Concubine", "陈凯歌", "a A a"),
        ("1.0", "霸王别姬", None, None, "a"),
        ("2", "王", "CAFÉ Ⅱ", "x-y", "𠀀𠀁𠀂 𠀀"),
        ("3", None, None, None, None),
        ("x", "霸王", None, None, None),
        (None, "霸王", None, None, None),
    ]
    frame = spark.createDataFrame(rows, "movie_id string, title string, original_title string, directors string, summary string")
    path = new_folder(spark, "test-index")
    index = film_index(frame, path)
    assert as_index(index) == expected_index([(int(float(r[0])), *r[1:]) for r in rows[:4]])
    assert [r.movie_id for r in search(index, "movie_id", "霸王 café").collect()] == [1, 2]
    assert search(index, "movie_id", "?!").count() == 0
    assert as_index(film_index(frame.limit(0), new_folder(spark, "test-index"))) == {}


def test_one_term_lies_in_few_files(spark):
    index = run_search_index(spark, tables_dir("sf0.01"))
    files = index.selectExpr("term", "input_file_name() AS file").distinct()
    assert files.select("file").distinct().count() >= 4
    # Only the terms at the cuts between files, and very common ones, lie in two or more.
    assert files.groupBy("term").count().where("count > 1").count() < files.select("file").distinct().count()


def expected_rules(films, least_count, least_share):
    count = Counter()
    for tags in films:
        for size in range(1, len(tags) + 1):
            count.update(combinations(sorted(tags), size))
    least, found = max(least_count, len(films) * least_share), {}
    for tags, n in count.items():
        if n >= least and len(tags) > 1:
            for tag in tags:
                rest = tuple(t for t in tags if t != tag)
                confidence = n / count[rest]
                found[rest, tag] = (n, pytest.approx(confidence), pytest.approx(confidence * len(films) / count[tag,]))
    return found


def as_rules(frame, count):
    rows = frame.collect()
    found = {(tuple(r.antecedent), r.consequent): (r[count], r.confidence, r.lift) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_tag_rules_match_plain_counts(spark, scale):
    films = [r.tags for r in film_tag_sets(read_table(spark, tables_dir(scale), "movies")).collect()]
    assert as_rules(run_tag_rules(spark, tables_dir(scale)), "film_count") == expected_rules(films, 20, 0.001)


def test_tags_of_all_valid_rows_of_a_film(spark):
    rows = [
        ("1", "t", "1999.0", "8", "剧情/ 犯罪/", "美国"),
        ("1.0", "u", "2001", "7", "剧情", "美国/法国"),
        ("1", "u", "1950", "NaN", "喜剧", "美国"),
        ("2", "t", "1950", "7", "", ""),
        ("3", None, "1950", "7", "喜剧", "美国"),
    ]
    frame = spark.createDataFrame(rows, "movie_id string, title string, year string, rating_score string, genres string, countries string")
    got = {r.movie_id: set(r.tags) for r in film_tag_sets(frame).collect()}
    assert got == {1: {"genre:剧情", "genre: 犯罪", "country:美国", "country:法国", "decade:1990", "decade:2000"}, 2: {"decade:1950"}}


def test_rules_at_the_limits(spark):
    films = [["a", "b", "c"]] * 3 + [["a", "b"]] * 2 + [["c"], [], ["d", "a"]]
    frame = spark.createDataFrame([(f,) for f in films], "tags array<string>")
    for least, share in [(3, 0.0), (4, 0.0), (1, 0.625), (1, 0.63), (9, 0.0)]:
        assert as_rules(association_rules(frame, "tags", least, share), "item_count") == expected_rules(films, least, share)
    assert as_rules(association_rules(frame.limit(0), "tags"), "item_count") == {}
