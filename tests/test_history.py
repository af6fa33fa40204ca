"""Film histories, feeds of differing layouts and the comparison with the site, on small made-up rows."""

from __future__ import annotations

from datetime import date, datetime

from reelsift.plans.crawls import catalogue_differences
from reelsift.plans.exports import combine_feeds, timed_benchmark
from reelsift.plans.history import write_history

RECORDS = "movie_id string, title string, year string, rating_score string, rating_count string, exported_on date, file_name string"


def day(n: int) -> date:
    return date(2026, 6, n)


def test_history_keeps_runs_of_equal_states(spark, tmp_path):
    rows = [
        ("1", "A", "1999", "7.5", "10", day(1), "a"),
        ("1.0", "A", "1999.0", "7.50", "10", day(3), "b"),  # the same state, written otherwise
        ("1", "A", "1999", "7.5", "20", day(5), "c"),
        ("1", "A", "1999", "7.5", "10", day(7), "d"),  # returns
        ("2", None, "x", "NaN", "3000000000", day(2), "a"),  # all NULL, also the next day
        ("2", None, None, None, None, day(3), "b"),
        ("2", "B", None, None, None, day(4), "c"),
        ("3", "Z", "2000", "9.0", "5", day(1), "a"),  # the larger count of the day wins
        ("3", "A", None, None, "6", day(1), "b"),
        ("3", "B", None, None, "6", day(1), "b"),
        ("x", "bad id", "2000", "1", "1", day(1), "a"),
        (None, "no id", "2000", "1", "1", day(1), "a"),
    ]
    got = write_history(spark.createDataFrame(rows, RECORDS), str(tmp_path / "history")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == [
        (1, day(1), day(5), "A", 1999, 7.5, 10),
        (1, day(5), day(7), "A", 1999, 7.5, 20),
        (1, day(7), None, "A", 1999, 7.5, 10),
        (2, day(2), day(4), None, None, None, None),
        (2, day(4), None, "B", None, None, None),
        (3, day(1), None, "B", None, None, 6),
    ]


def test_history_of_nothing(spark, tmp_path):
    assert write_history(spark.createDataFrame([], RECORDS), str(tmp_path / "history")).count() == 0


def test_feeds_of_any_layout_and_name_are_combined(spark, tmp_path):
    files = {
        "06-01/导出 1.csv": '\ufeff"title","movie_id","languages"\r\n"A, ""x""","1"," 汉语 "\r\n"B"\r\n',
        "06-01/b+c%20.txt": "movie_id,duration,unknown,title\n2,112分钟,u,\n3,NA,u,\"two\nlines\",surplus",
        "06-02/D.CSV": "summary,movie_id\n\"\",4\n",
        "06-02/only header.csv": "movie_id,title\n",
    }
    for name, content in files.items():
        path = tmp_path / "feeds" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content, encoding="utf-8", newline="")
    got = combine_feeds(spark, str(tmp_path / "feeds"))
    rows = got.select("file_name", "movie_id", "title", "duration", "languages", "summary").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [
            ("06-01/导出 1.csv", "1", 'A, "x"', None, " 汉语 ", None),
            ("06-01/导出 1.csv", None, "B", None, None, None),
            ("06-01/b+c%20.txt", "2", None, "112分钟", None, None),
            ("06-01/b+c%20.txt", "3", "two\nlines", "NA", None, None),
            ("06-02/D.CSV", "4", None, None, None, None),
        ],
        key=repr,
    )


def test_benchmark_reports_one_span_on_every_row(spark, tmp_path):
    (tmp_path / "a.csv").write_text("movie_id,title,year,rating_score,rating_count,genres\n1,A,1999,7,10,x/y\n2,B,1999,8,,x\n", encoding="utf-8")
    rows = timed_benchmark(spark, str(tmp_path)).collect()
    assert {tuple(r)[:4] for r in rows} == {("x", 2, 7.5, 10.0), ("y", 1, 7.0, 10.0)}
    assert len({r.elapsed_seconds for r in rows}) == 1 and rows[0].elapsed_seconds > 0


def test_catalogue_and_site_are_compared_by_the_deciding_fetch(spark):
    def at(hour: int) -> datetime:
        return datetime(2026, 6, 1, hour)

    movies = spark.createDataFrame([("1",), ("2.0",), (" 3 ",), ("4",), ("3000000000",), (None,), ("x5",), ("1",)], "movie_id string")
    crawls = [
        (1, 1, at(1), 404, None), (2, 1, at(2), 200, "back"),  # listed and there
        (3, 2, at(5), 404, None), (4, 2, at(4), 200, "late"), (3, 2, at(5), 404, None),  # gone, delivered twice
        (5, 3, at(1), 404, None), (6, 3, at(2), 503, None),  # 503 says nothing
        (7, 4, at(1), 429, None),
        (8, 5, at(1), 404, "tie"), (9, 5, at(1), 200, "tie won by crawl_id"),
        (10, 3_000_000_000, at(1), 200, "beyond 32 bits"),
        (11, 6, at(1), 404, None),  # not listed and gone
    ]
    log = spark.createDataFrame(crawls, "crawl_id long, movie_id long, crawled_at timestamp, http_status int, title string")
    got = sorted(map(tuple, catalogue_differences(movies, log).collect()))
    assert got == [
        (2, "remove", at(5), None),
        (3, "remove", at(1), None),
        (5, "add", at(1), "tie won by crawl_id"),
        (3_000_000_000, "add", at(1), "beyond 32 bits"),
    ]
