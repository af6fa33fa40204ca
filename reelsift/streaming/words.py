"""Running word counts over a stream of text lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.words import word_count
from reelsift.scratch import new_folder
from reelsift.streaming.keyed import epoch_writer, read_keyed, run_to_end, table_stream


def word_count_query(lines: DataFrame, table_path: str, checkpoint: str, text_col: str = "text") -> None:
    """Maintain the count of every word in a keyed table as lines arrive.

    Counts are stateful aggregates checkpointed with the stream's progress, so
    a restart neither loses nor repeats a line's words.
    """
    counts = word_count(lines, text_col)
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(epoch_writer(table_path)), checkpoint)


def run_stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the text lines into running word counts and return them."""
    root = new_folder(spark, "stream-word-count")
    table, checkpoint = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    word_count_query(table_stream(spark, tables_dir, "text_lines"), table, checkpoint)
    return read_keyed(spark, table, ["word"])
