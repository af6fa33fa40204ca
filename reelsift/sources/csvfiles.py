"""CSV exports of the catalogue.

Exports are UTF-8 files with a header line, fields quoted with ``"`` and inner
quotes doubled, and quoted fields that may span lines.  Every column is read as
text; typing is a separate, lenient step.  Multi-line files cannot be split,
so Spark reads one task per file and scales with the number of files.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Sequence
from typing import TypeVar

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import MapType, StringType, StructField, StructType

Reader = TypeVar("Reader", DataFrameReader, DataStreamReader)

# The eleven catalogue columns, in export order.
MOVIE_COLUMNS = [
    "movie_id",
    "title",
    "original_title",
    "year",
    "rating_score",
    "rating_count",
    "collect_count",
    "genres",
    "countries",
    "directors",
    "summary",
]

# The same and those that some daily feeds have besides.
FEED_COLUMNS = [*MOVIE_COLUMNS, "duration", "languages"]


def plain_path(path: Column) -> Column:
    """A file path as it was named: Spark reports spaces and other characters percent-encoded."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def name_under(path: Column, root: str) -> Column:
    """The part of a file's path after the ``root`` folder."""
    place = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root).rstrip("/")
    return F.regexp_extract(path, "^.*?" + re.escape(place) + "/+(.*)$", 1)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    null_value: str | None = None,
    with_file_name: bool = False,
    others: str | None = None,
) -> DataFrame:
    """Read a CSV file or folder into all-text columns named by the headers.

    Every file's own header names its columns, in any order.  ``columns`` are
    those to return; a column that a file lacks is NULL in its records, and
    columns not asked for are dropped or, if ``others`` gives a name, returned
    in a map of that name.  Without ``columns`` the headers are looked up
    first, which takes another pass over the files.

    An empty field reads as NULL unless ``null_value`` names another marker,
    in which case empty fields stay empty strings.  Short records are padded
    with NULL and extra fields dropped.  ``with_file_name`` adds the path of
    the file each record came from as ``source_file``.
    """
    records = csv_options(spark.read, null_value).csv(path)
    if columns is None:
        columns = header_names(records)
    records = bind_headers(records, columns, others)
    return records if with_file_name else records.drop("source_file")


#: Most columns that a file may have.
MAX_COLUMNS = 64


def csv_options(reader: Reader, null_value: str | None = None) -> Reader:
    """Set up a batch or stream reader to give records by position, header lines included."""
    reader = (
        reader.schema(StructType([StructField(f"_{i}", StringType()) for i in range(MAX_COLUMNS + 1)]))
        .option("header", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
    )
    return reader if null_value is None else reader.option("nullValue", null_value)


def _headers(batch: pa.RecordBatch, last: str | None) -> Iterator[tuple[int, int, str, list[str] | None]]:
    """Stretches of records of one file: first and last row, the file, and its column names where it begins.

    Spark reads a multi-line file from its start in one task, so a file's first
    record is its header.
    """
    files = batch.column("source_file")
    runs = pc.run_end_encode(files)
    start = 0
    for end, file in zip(runs.run_ends.to_pylist(), runs.values.to_pylist(), strict=True):
        if file == last:
            yield start, end, file, None
        else:
            names = [column[start].as_py() for column in batch.columns[:-1]]
            if names[-1] is not None:
                raise ValueError(f"{file} has more than {MAX_COLUMNS} columns")
            names[0] = names[0] and names[0].lstrip("\ufeff").strip('"')
            yield start + 1, end, file, [n or f"_c{i}" for i, n in enumerate(names)]
        start, last = end, file


def _with_file(records: DataFrame) -> DataFrame:
    return records.select("*", F.col("_metadata.file_path").alias("source_file"))


def header_names(records: DataFrame) -> list[str]:
    """Every column that some file under ``records`` has, in the order of the first such file."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for _, _, last, header in _headers(batch, last):
                if header is not None:
                    used = [i for i, name in enumerate(header) if name != f"_c{i}"]
                    yield pa.record_batch({"file": [last], "names": pa.array([header[: max(used, default=-1) + 1]], pa.list_(pa.string()))})

    found = _with_file(records).mapInArrow(names, "file string, names array<string>").groupBy("names").agg(F.min("file").alias("file"))
    # One row for each kind of header.
    return list(dict.fromkeys(name for row in found.orderBy("file").collect() for name in row.names))


def bind_headers(records: DataFrame, columns: Sequence[str], others: str | None = None) -> DataFrame:
    """Give positional CSV records the column names of their own file's header.

    ``records`` come from a reader set up by :func:`csv_options`, in batch or as
    a stream.  The files are read once: columns are put in place as the records
    pass, a whole batch of a file at a time.
    """
    wanted = list(columns)

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, header = None, []
        for batch in batches:
            parts = []
            for start, end, last, fresh in _headers(batch, last):
                header = fresh or header
                part = batch.slice(start, end - start)
                columns = [part.column(header.index(c)) if c in header else pa.nulls(len(part), pa.string()) for c in wanted]
                if others is not None:
                    rest = [i for i, c in enumerate(header) if c not in wanted and c != f"_c{i}"]
                    columns.append(_maps([header[i] for i in rest], [part.column(i) for i in rest], len(part)))
                parts.append([*columns, part.column("source_file")])
            names = [*wanted, *([] if others is None else [others]), "source_file"]
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*parts, strict=True)], names)

    schema = StructType([StructField(c, StringType()) for c in wanted])
    if others is not None:
        schema.add(others, MapType(StringType(), StringType()))
    bound = _with_file(records).mapInArrow(bind, schema.add("source_file", StringType()))
    return bound.withColumn("source_file", plain_path(F.col("source_file")))


def _maps(names: list[str], columns: list[pa.Array], rows: int) -> pa.MapArray:
    """One map for each row from these columns' names to their values."""
    offsets = pa.array([len(names) * i for i in range(rows + 1)], pa.int32())
    if not names:
        return pa.MapArray.from_arrays(offsets, pa.array([], pa.string()), pa.array([], pa.string()))
    by_row = pa.array([c * rows + r for r in range(rows) for c in range(len(names))], pa.int64())
    return pa.MapArray.from_arrays(offsets, pa.array(names * rows, pa.string()), pa.concat_arrays(columns).take(by_row))


def read_whole_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """One row per file under ``path``: its ``file_path`` and whole text as
    ``content``.  Each file is read by one task."""
    return (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .text(path, wholetext=True)
        .select(plain_path(F.col("_metadata.file_path")).alias("file_path"), F.col("value").alias("content"))
    )


def _field_counter():
    """Task function: per file, the 1-based number and field count of every
    record after the header whose field count differs from the header's.
    Built as a closure so Spark ships it to executors by value."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out_name, out_no, out_count = [], [], []
        # An unclosed quote makes the rest of the file one field.
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                text = content[1:] if content.startswith("\ufeff") else content
                header_width = None
                number = 0
                for record in csv.reader(io.StringIO(text, newline=""), quotechar='"', doublequote=True):
                    if not record:
                        continue
                    if header_width is None:
                        header_width = len(record)
                        continue
                    number += 1
                    if len(record) != header_width:
                        out_name.append(name)
                        out_no.append(number)
                        out_count.append(len(record))
        yield pd.DataFrame(
            {
                "file_name": pd.Series(out_name, dtype=object),
                "record_no": pd.Series(out_no, dtype="int32"),
                "field_count": pd.Series(out_count, dtype="int32"),
            }
        )

    return count


def malformed_records(files: DataFrame) -> DataFrame:
    """Records whose number of fields differs from their file's header.

    ``files`` has one row per file with ``file_name`` and ``content``.  Spark's
    CSV reader pads short records and cuts long ones without saying so, so
    field counts are taken with Python's CSV parser, one file at a time inside
    the tasks that hold the files; blank lines are not records.
    """
    return files.select("file_name", "content").mapInPandas(
        _field_counter(), "file_name string, record_no int, field_count int"
    )
