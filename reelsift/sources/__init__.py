"""Readers: Parquet tables by name, CSV export folders, whole files and text
lines."""

from reelsift.sources.csvfiles import read_csv, read_whole_files, MOVIE_COLUMNS
from reelsift.sources.tables import read_table
from reelsift.sources.textfiles import read_lines, lines_frame

__all__ = ["read_csv", "read_whole_files", "MOVIE_COLUMNS", "read_table", "read_lines", "lines_frame"]
