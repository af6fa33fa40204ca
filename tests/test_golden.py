"""A 12-row catalogue export with one problem per row, checked value by value.

The rows are made up for the test: a quoted newline, doubled quotes, a
'1999.0' year, unparsable numbers, a repeated id, trailing separators and one
missing value in every column.
"""

from __future__ import annotations

import pytest

from reelsift.operators.profiling import missing_profile, numeric_summary
from reelsift.operators.words import word_count
from reelsift.plans import catalogue as C
from reelsift.plans import cleaning as K
from reelsift.sources import lines_frame, read_csv

GOLDEN_CSV = '''movie_id,title,original_title,year,rating_score,rating_count,collect_count,genres,countries,directors,summary
1,Alpha,A,1994,9.5,1000,2000,剧情/犯罪,美国,D1,"line one
line two, ""quoted"""
2,Beta,,1999.0,9.0,800,900,剧情/爱情,中国大陆/美国,D2,
3,Gamma,G,2001,8.0,,300,动画,日本,,s3
4,Delta,D,2005,,400,,剧情,美国,D4,s4
5,Epsilon,E,unknown,7.0,200,100,喜剧,法国,D5,s5
6,,F,2010,6.0,100,50,喜剧,法国,D6,s6
x7,Eta,H,2011,5.0,50,20,剧情,美国,D7,s7
1,Zeta,Z,1995,4.0,10,10,恐怖,英国,D8,s8
9,Iota,I,2010,9.0,900,700,剧情/,美国/,D9,s9
10,Kappa,K,2019,7.5,300,400,,日本,D10,s10
11,Lambda,L,2020,8.5,600,500,喜剧,,D11,s11
12,Mu,M,1990,6.5,20,30,犯罪,美国,D12,s12
'''


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    (folder / "movies.csv").write_text(GOLDEN_CSV, encoding="utf-8")
    return read_csv(spark, str(folder))


@pytest.fixture(scope="module")
def typed(raw):
    return C.typed_movies(raw)


@pytest.fixture(scope="module")
def valid(raw):
    return C.valid_movies(raw)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_csv_keeps_quoted_newlines_and_quotes(raw):
    assert raw.count() == 12
    summary = raw.where("movie_id = '1' AND title = 'Alpha'").first().summary
    assert summary == 'line one\nline two, "quoted"'


def test_cleaning_audit(typed):
    cleaned = K.clean_movies(typed)
    assert K.cleaning_audit(typed, cleaned).first().asDict() == {"rows_before": 12, "rows_after": 8, "rows_removed": 4}


def test_missing_profile(typed):
    assert {r.column_name: r.missing_pct for r in missing_profile(typed).collect()} == {
        c: 8.33 for c in typed.columns
    }


def test_numeric_summary(typed):
    got = {r.column_name: r for r in numeric_summary(typed, K.NUMERIC_COLUMNS).collect()}
    expected = {
        "year": (11, 2004.9091, 10.0245, 1990, 2020),
        "rating_score": (11, 7.2727, 1.7658, 4.0, 9.5),
        "rating_count": (11, 398.1818, 369.9951, 10, 1000),
        "collect_count": (11, 455.4545, 594.3124, 10, 2000),
    }
    for c, (n, mean, sd, lo, hi) in expected.items():
        r = got[c]
        assert (r["count"], round(r["mean"], 4), round(r["stddev"], 4), r["min"], r["max"]) == (n, mean, sd, lo, hi)


def test_fill_values(typed):
    f = K.fill_values(typed).first()
    assert round(f.rating_score_fill, 6) == 7.272727
    assert (f.rating_count_fill, f.collect_count_fill) == (300, 300)


def test_valid_rows(valid):
    assert sorted(r.title for r in valid.collect()) == ["Alpha", "Beta", "Gamma", "Iota", "Mu"]


def test_genre_stats(valid):
    assert rows(C.genre_stats(valid)) == [
        ("剧情", 3, 9.17, 900.0),
        ("犯罪", 2, 8.0, 510.0),
        ("", 1, 9.0, 900.0),
        ("动画", 1, 8.0, None),
        ("爱情", 1, 9.0, 800.0),
    ]


def test_most_rated(valid):
    assert [(r.title, r.rating_count) for r in C.most_rated(valid).collect()] == [
        ("Alpha", 1000),
        ("Iota", 900),
        ("Beta", 800),
        ("Mu", 20),
    ]


def test_decade_trend(valid):
    assert rows(C.decade_trend(valid)) == [(1990, 3, 8.33, 607.0), (2000, 1, 8.0, None), (2010, 1, 9.0, 900.0)]


def test_country_top3(valid):
    assert [(r.country, r["rank"], r.title) for r in C.country_top3(valid).collect()] == [
        ("中国大陆", 1, "Beta"),
        ("日本", 1, "Gamma"),
        ("美国", 1, "Alpha"),
        ("美国", 2, "Iota"),
        ("美国", 3, "Beta"),
    ]


def test_country_genre_with_lower_minimum(valid):
    assert rows(C.country_genre(valid, min_count=2)) == [("美国", "剧情", 3, 9.17), ("美国", "犯罪", 2, 8.0)]


def test_genre_stats_unrounded(raw):
    got = [(g, n, round(a, 6), c) for g, n, a, c in rows(C.genre_stats_unrounded(C.benchmark_base(raw)))]
    assert got == [
        ("剧情", 3, 9.166667, 900.0),
        ("犯罪", 2, 8.0, 510.0),
        ("", 1, 9.0, 900.0),
        ("动画", 1, 8.0, None),
        ("喜剧", 1, 8.5, 600.0),
        ("爱情", 1, 9.0, 800.0),
    ]


def test_word_count_of_four_lines(spark):
    lines = lines_frame(
        spark,
        [
            "cloud computing course design",
            "spark operator on kubernetes",
            "spark wordcount example",
            "cloud spark kubernetes",
        ],
    )
    got = rows(word_count(lines, "text").orderBy("word"))
    assert got == [
        ("cloud", 2),
        ("computing", 1),
        ("course", 1),
        ("design", 1),
        ("example", 1),
        ("kubernetes", 2),
        ("on", 1),
        ("operator", 1),
        ("spark", 3),
        ("wordcount", 1),
    ]
