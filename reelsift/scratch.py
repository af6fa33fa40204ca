"""Folders for tables that jobs write as they run.

Jobs write intermediate and output tables under the shared folder the cluster
names in ``spark.checkpoint.dir``, never under a machine-local temporary
folder, so every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "reelsift", f"{label}-{uuid.uuid4().hex}")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows under the checkpoint folder and read them back, so that nothing before them runs again."""
    path = new_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
