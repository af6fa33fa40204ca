"""CSV export reading: header checks, byte-order marks and whole files."""

from __future__ import annotations

import gzip

from reelsift.sources.csvfiles import malformed_records, read_csv, read_whole_files


def test_every_csv_file_is_bound_by_its_own_header(spark, tmp_path):
    # Made-up exports: columns in another order, an extra column, a byte-order mark, a compressed file and odd names.
    (tmp_path / "a.csv").write_text("movie_id,title\n1,A\n", encoding="utf-8")
    (tmp_path / "b [2].csv").write_text("title,movie_id\nB,2\n", encoding="utf-8")
    (tmp_path / "c+3.CSV").write_text("\ufeffmovie_id,title\n3,C\n", encoding="utf-8")
    (tmp_path / "d.csv").write_text("year,title,movie_id\n1994,D,4\n", encoding="utf-8")
    (tmp_path / "e.csv.gz").write_bytes(gzip.compress(b"title,movie_id\nE,5\n"))
    (tmp_path / "f.csv").write_text("", encoding="utf-8")
    rows = read_csv(spark, str(tmp_path), with_file_name=True).collect()
    assert sorted((r.movie_id, r.title, r.year) for r in rows) == [
        ("1", "A", None), ("2", "B", None), ("3", "C", None), ("4", "D", "1994"), ("5", "E", None)
    ]
    assert {r.source_file.rsplit("/", 1)[1] for r in rows} == {"a.csv", "b [2].csv", "c+3.CSV", "d.csv", "e.csv.gz"}


def test_whole_files_and_field_counts(spark, tmp_path):
    # Made-up export: a quoted field with a comma and a line break, a short
    # record, a long record and a blank line.
    content = 'a,b,c\n1,"x, y\nz",3\n4,5\n\n6,7,8,9\n10,11,12'
    (tmp_path / "e.csv").write_text(content, encoding="utf-8")
    files = read_whole_files(spark, str(tmp_path)).withColumnRenamed("file_path", "file_name")
    assert files.first().content == content
    got = sorted((r.record_no, r.field_count) for r in malformed_records(files).collect())
    assert got == [(2, 2), (3, 4)]


def test_exports_of_any_name_are_read(spark, tmp_path):
    # Made-up exports: names with a space, a plus and other endings, and a quote that is never closed.
    long_text = "x" * 200_000
    for name, record in [("a 1.csv", "1,A"), ("b+2.CSV", "2,B"), ("c.txt", "3"), ("d.csv", f'4,"{long_text}\n5,E')]:
        (tmp_path / name).write_text(f"movie_id,title\n{record}\n", encoding="utf-8")
    assert {r.movie_id for r in read_csv(spark, str(tmp_path)).collect()} == {"1", "2", "3", "4"}
    files = read_whole_files(spark, str(tmp_path)).withColumnRenamed("file_path", "file_name")
    assert {r.file_name.rsplit("/", 1)[1] for r in files.collect()} == {"a 1.csv", "b+2.CSV", "c.txt", "d.csv"}
    assert [(r.file_name.rsplit("/", 1)[1], r.field_count) for r in malformed_records(files).collect()] == [("c.txt", 1)]


def test_gap_between_slices_with_equal_times(spark):
    from reelsift.operators.crawls import fetch_gaps

    # Made-up fetches: many at one moment, then one 990 seconds later and one 1000 seconds later.
    rows = [(i, 1, 0, 200) for i in range(40)] + [(50, 1, 990, 200), (51, 1, 1000, 200)]
    crawls = spark.createDataFrame(rows, "crawl_id long, movie_id long, s long, http_status int")
    crawls = crawls.selectExpr("crawl_id", "movie_id", "timestamp_seconds(s) AS crawled_at", "http_status")
    for slices in (2, 5, 16):
        assert fetch_gaps(crawls, slices).first().max_gap_seconds == 990.0
