"""Tables kept in buckets by key, so that an update rewrites only the buckets it changes.

A table is a folder.  Every write puts its rows into a new folder of its own,
one part for each bucket, and then commits by adding one small file that says
where each of these buckets now lies.  No file is ever replaced or removed: a
write that fails is never read and can be repeated, and readers of an earlier
version are not disturbed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bucket"
COMMITS = "version int, buckets int, key string, columns string, bucket int, folder string"


def newest_commit(spark: SparkSession, path: str) -> Row | None:
    """The last commit's version, key, number of buckets and columns, or None if nothing is stored under ``path``."""
    try:
        commits = spark.read.schema(COMMITS).parquet(f"{path}/commits")
    except AnalysisException:
        # Nothing has been stored yet.
        return None
    return commits.orderBy(F.desc("version")).first()


def newest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the last committed version, or None if there is none."""
    commit = newest_commit(spark, path)
    return commit.version if commit else None


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket that a row belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_buckets(spark: SparkSession, path: str, only: Iterable[int] | None = None) -> DataFrame:
    """The table's current rows, of all buckets or ``only`` some."""
    commit = newest_commit(spark, path)
    if commit is None:
        raise ValueError(f"no table is stored under {path}")
    commits = spark.read.schema(COMMITS).parquet(f"{path}/commits")
    # One row for each bucket.
    places = commits.groupBy("bucket").agg(F.max_by("folder", "version").alias("folder")).where("folder <> ''").collect()
    wanted = None if only is None else set(only)
    parts = [f"{path}/{p.folder}/{BUCKET}={p.bucket}" for p in places if wanted is None or p.bucket in wanted]
    schema = StructType.fromJson(json.loads(commit.columns))
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def write_buckets(rows: DataFrame, path: str, key: str, buckets: int, only: Iterable[int] | None = None) -> DataFrame:
    """Replace the table's rows, or those of ``only`` some buckets, and return the whole table."""
    spark = rows.sparkSession
    newest = newest_version(spark, path)
    version = 0 if newest is None else newest + 1
    folder = f"rows-{version}-{uuid.uuid4().hex}"
    placed = rows.withColumn(BUCKET, bucket_of(key, buckets)).repartition(F.col(BUCKET))
    placed.write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
    replaced = range(buckets) if only is None else sorted(only)
    try:
        filled = {r[0] for r in spark.read.parquet(f"{path}/{folder}").select(BUCKET).distinct().collect()}
    except AnalysisException:
        # No rows were written.
        filled = set()
    columns = rows.schema.json()
    commit = [(version, buckets, key, columns, b, folder if b in filled else "") for b in replaced]
    spark.createDataFrame(commit, COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return read_buckets(spark, path)
