"""Bounded samples of labelled documents, as hashed features."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.wordarrays import Block, blocks, distinct, mix

#: Finds the features of a block's texts: text number and bucket of each, repeats allowed.
Features = Callable[[Block], tuple[np.ndarray, np.ndarray]]


def held_out(doc_id: Column) -> Column:
    """Documents kept for measuring: a fixed quarter, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_features(
    documents: DataFrame, labels: DataFrame, label: str, features: Features, limit: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct buckets and label of at most `limit` labelled documents.

    Rows are picked by a hash of their id, so the sample is the same in every
    run. Repeated labels of a document count as their mean. Only ids and labels
    are sorted; texts stay on the executors, which send back feature buckets.
    """
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.avg(F.col(label)).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "label", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                owner, buckets = features(block)
                pairs = distinct((owner.astype(np.int64) << 32) | buckets)
                offsets = np.searchsorted(pairs, np.arange(block.texts + 1, dtype=np.int64) << 32)
                lists = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array((pairs & 0xFFFFFFFF).astype(np.int32))
                )
                rows = batch.slice(block.first, block.texts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("label"), lists], ["doc_id", "label", "buckets"]
                )

    found = texts.mapInArrow(extract, "doc_id long, label double, buckets array<int>").toArrow()
    if not found.num_rows:
        return [], np.zeros(0)
    lists = found.column("buckets").combine_chunks()
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    ids = found.column("doc_id").to_numpy()
    order = np.lexsort((offsets[1:] - offsets[:-1], mixed_order(ids)))
    return [values[offsets[i] : offsets[i + 1]] for i in order], found.column("label").to_numpy()[order]


def mixed_order(ids: np.ndarray) -> np.ndarray:
    """A fixed shuffle: keys to sort ids by."""
    return mix(ids.astype(np.int64).view(np.uint64))


def scored(documents: DataFrame, features: Features, model, threshold: float) -> DataFrame:
    """doc_id, held_out, score and predicted (0 or 1) of every document, from its whole text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in batches:
            for block in blocks(batch.column("text")):
                owner, buckets = features(block)
                values = model.score(owner, buckets, block.texts, table)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.texts), pa.array(values)], ["doc_id", "score"]
                )

    rows = documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return rows.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def accepted(documents: DataFrame, features: Features, model, least: float = 0.0, below: float = 2.0) -> DataFrame:
    """The documents whose score is at least `least` and under `below`, with all their columns."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in batches:
            for block in blocks(batch.column("text")):
                owner, buckets = features(block)
                scores = model.score(owner, buckets, block.texts, table)
                yield batch.slice(block.first, block.texts).filter(pa.array((scores >= least) & (scores < below)))

    return documents.mapInArrow(choose, documents.schema)
