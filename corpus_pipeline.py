"""Prepare a text corpus for training: filter, remove near-duplicates and pack.

`run` takes the `documents` table through every stage. Each stage's result is
written as Parquet under the shared checkpoint folder and read by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsift.llm import labelled, neardup, packing, quality, toxicity
from reelsift.llm.components import stored
from reelsift.llm.queries import tokenizer_file
from reelsift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.3 for toxicity."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return labelled.accepted(docs, toxicity.term_features, model, below=0.3)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score at least 0.7 for quality."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return labelled.accepted(docs, quality.ngram_features, model, least=0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return neardup.without_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
