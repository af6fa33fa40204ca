"""Corpus jobs over tables stored as `<folder>/<name>.parquet`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm import bpe, lexical, licenses, neardup, neighbours, packing, quality, repetition, toxicity, unigram, url_rules
from reelsift.sources.tables import read_table


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned by weak supervision."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, read_table(spark, folder, "labels"))
    return toxicity.toxicity_scores(documents, model)


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from its word n-grams."""
    documents = read_table(spark, folder, "documents")
    model = quality.fit_quality(documents, read_table(spark, folder, "labels"))
    return quality.quality_scores(documents, model)


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices that documents hold."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    return unigram.token_counts(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"))


def run_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def run_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Documents encoded to byte-pair tokens and decoded again."""
    return bpe.encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def run_repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat themselves too much to keep."""
    return repetition.repetition_rules(read_table(spark, folder, "documents"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the address rules let in."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"))


def run_lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their terms."""
    return lexical.best_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
