"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.scratch import new_folder


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared folder and read them back, so that nothing before them runs again."""
    path = new_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def unused_name(frame: DataFrame, name: str) -> str:
    """A column name like `name` that `frame` doesn't have."""
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name += "_"
    return name


def connected(links: DataFrame) -> DataFrame:
    """`id` and `component`, the smallest id it is linked with, for every id in columns `a` and `b`.

    Each round takes the smallest label among a node's neighbours and then that
    label's own label, so chains shorten by half at least.
    """
    links = links.where("a <> b")
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            edges.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("nearest"))
        )
        own = labels.select(F.col("id").alias("nearest"), F.col("component").alias("beyond"))
        moved = (
            labels.join(near, "id")
            .withColumn("nearest", F.least("nearest", "component"))
            .join(own, "nearest")
            .select("id", F.least("nearest", "beyond").alias("component"), (F.least("nearest", "beyond") < F.col("component")).alias("changed"))
        )
        moved = stored(moved, "labels")
        labels = moved.select("id", "component")
        if moved.where("changed").isEmpty():
            return labels
