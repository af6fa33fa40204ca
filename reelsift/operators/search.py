"""An inverted index of text columns, and searching it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.scratch import stored

_HAN = r"\p{IsHan}"
_RUNS = _HAN + r"+|[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"


def search_terms(text: Column) -> Column:
    """The terms of a text in lower case, repeats included; none for NULL.

    Chinese has no spaces, so a run of Chinese characters gives every two that
    stand together, or its only one.  A run of other letters, marks and digits
    gives itself.  Everything else separates.
    """
    text = F.lower(F.coalesce(text, F.lit("")))
    pairs = F.regexp_extract_all(text, F.lit(f"(?=({_HAN}{{2}}))"), F.lit(1))
    runs = F.regexp_extract_all(text, F.lit(_RUNS), F.lit(0))
    return F.concat(pairs, F.filter(runs, lambda r: (F.length(r) == 1) | ~r.rlike("^" + _HAN)))


def row_terms(rows: DataFrame, key: str, text_cols: Sequence[str]) -> DataFrame:
    """``term`` and its ``occurrences`` in all ``text_cols`` of each row, beside the row's ``key``.

    A row's terms are sorted and equal neighbours counted, without a shuffle.
    """
    sorted_terms = rows.select(key, F.array_sort(F.concat(*[search_terms(F.col(c)) for c in text_cols])).alias("terms"))
    place = F.transform("terms", lambda t, i: F.when((i == 0) | (t != F.get("terms", i - 1)), i))
    firsts = sorted_terms.select(key, "terms", F.array_compact(place).alias("firsts"))

    def counted(first: Column, i: Column) -> Column:
        following = F.coalesce(F.get("firsts", i + 1), F.size("terms"))
        return F.struct(F.get("terms", first).alias("term"), (following - first).cast("long").alias("occurrences"))

    return firsts.select(key, F.inline(F.transform("firsts", counted)))


def write_index(rows: DataFrame, key: str, text_cols: Sequence[str], out_path: str) -> DataFrame:
    """Write the index of ``rows`` to ``out_path`` and return it: ``term``, ``key``, ``occurrences`` and ``weight``.

    All rows with one key are one item; a term's ``occurrences`` in it are those
    of the row that has it most often.  ``weight`` is occurrences times the
    logarithm of all items over those that have the term.  Rows without a key
    are left out.

    The files are sorted by term and split at term ranges, so a filter on
    ``term`` skips all but the few row groups whose range holds it.  A term that
    most items have is spread over many files.
    """
    spark = rows.sparkSession
    keyed = rows.where(F.col(key).isNotNull())
    items = keyed.select(key).distinct().count()
    postings = stored(row_terms(keyed, key, text_cols).groupBy("term", key).agg(F.max("occurrences").alias("occurrences")), "postings")
    having = postings.groupBy("term").agg(F.count("*").alias("having"))
    # Adaptive execution splits the postings of a very common term in this join.
    weight = F.col("occurrences") * F.log(F.lit(items) / F.col("having"))
    weighted = postings.join(having, "term").select("term", key, "occurrences", weight.alias("weight"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    weighted.repartitionByRange(parts, "term", key).sortWithinPartitions("term", key).write.parquet(out_path)
    return spark.read.schema(weighted.schema).parquet(out_path)


def search(index: DataFrame, key: str, text: str, k: int = 10) -> DataFrame:
    """The ``k`` items whose terms say most about ``text``: ``key`` and ``score``, the sum of the weights of its terms.

    Equal scores come by smaller key.  Only the parts of the index that hold a
    term of the text are read.
    """
    terms = index.sparkSession.range(1).select(F.array_distinct(search_terms(F.lit(text)))).first()[0]
    found = index.where(F.col("term").isin(terms)).groupBy(key).agg(F.sum("weight").alias("score"))
    return found.orderBy(F.desc("score"), key).limit(k)
