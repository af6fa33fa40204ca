"""The documents that match search texts best by their terms, through buckets of equal vector length.

A document's score is the inner product of the search text's term weights and
the document's term impacts. Impact vectors are stored longest first. No inner
product exceeds the product of both lengths, so once some good matches are known,
stretches of short vectors are skipped unread. Inside a stretch, a search text's
heaviest coordinates bound each vector's score more closely, and only vectors
that can still enter the ranking are scored exactly, in integers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsift.llm.components import stored
from reelsift.llm.wordarrays import Block, blocks
from reelsift.llm.wordlists import word_strings

#: A term is a longest run of ASCII letters and digits and of characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TERM_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)], np.uint8)
SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

#: Search texts that one pass over the documents looks for.
TEXTS_PER_PASS = 1000
#: Heaviest coordinates of a search text that bound scores.
COORDINATES = 8
#: Share of the vectors, the longest ones, that is searched first to learn how good matches are.
FIRST_SHARE = 0.02
#: Bounds are computed in floating point; this covers their rounding.
SLACK = 1 + 1e-9

MATCHES = "item_id long, doc_id long, score long"


def terms_of(text: str) -> list[str]:
    """The terms of a text in order, with only A to Z made small."""
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in TERM.findall(text)]


@dataclass
class SearchTexts:
    """Terms of some search texts: `counts[i]` maps a term's number to its occurrences in text i."""

    ids: list[int]
    vocabulary: list[str]
    counts: list[dict[int, int]]

    @classmethod
    def of(cls, texts: dict[int, str]) -> SearchTexts:
        counted = [Counter(terms_of(text)) for text in texts.values()]
        vocabulary = sorted(set().union(*counted))
        number = {term: i for i, term in enumerate(vocabulary)}
        return cls(list(texts), vocabulary, [{number[t]: n for t, n in c.items()} for c in counted])


def count_terms(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """For each document with a term, `size`, its terms, and `terms` and `counts` of those in the vocabulary."""
    known = pa.array(vocabulary, pa.large_string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                small = Block(block.first, block.last, SMALL[block.data], block.offsets)
                owner, starts, ends = small.spans(TERM_BYTES)
                number = pc.index_in(word_strings(small, starts, ends), value_set=known)
                found = number.is_valid().to_numpy(zero_copy_only=False)
                keys = owner[found] * len(known) + number.drop_null().to_numpy()
                keys, counts = np.unique(keys, return_counts=True)
                text, term = np.divmod(keys, max(1, len(known)))
                bounds = pa.array(np.searchsorted(text, np.arange(block.texts + 1)).astype(np.int32))
                columns = [
                    batch.column("doc_id").slice(block.first, block.texts),
                    pa.array(np.bincount(owner, minlength=block.texts)),
                    pa.ListArray.from_arrays(bounds, pa.array(term.astype(np.int32))),
                    pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "terms", "counts"])

    schema = "doc_id long, size long, terms array<int>, counts array<int>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema).where("size > 0")


def _lists(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Bounds and values of a list column."""
    column = batch.column(name)
    sizes = pc.list_value_length(column).to_numpy()
    return np.append(0, np.cumsum(sizes)), column.flatten().to_numpy()


def impact_vectors(counted: DataFrame, weights: np.ndarray, documents: int, terms: int) -> DataFrame:
    """Each document's impact by term, and `length`, the length of that vector.

    Impacts grow with a term's count and shrink with the document's size against
    the mean. For lengths, each term counts by the root of its weight.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, count = _lists(batch, "counts")
            term = _lists(batch, "terms")[1]
            size = 100 - 25 + (25 * batch.column("size").to_numpy() * documents) // terms
            count, row = count.astype(np.int64), np.repeat(np.arange(len(size)), np.diff(bounds))
            impact = 1_000_000_000 * count // (1000 * count + 12 * size[row])
            squares = np.bincount(row, weights[term] * impact.astype(float) ** 2, minlength=len(size))
            impacts = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(impact))
            columns = [batch.column("doc_id"), pa.array(np.sqrt(squares)), batch.column("terms"), impacts]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "impacts"])

    vectors = counted.where("doc_id IS NOT NULL AND size(terms) > 0")
    return vectors.mapInArrow(weigh, "doc_id long, length double, terms array<int>, impacts array<long>").where("length > 0")


class _Bucket:
    """Impact vectors of similar length, by row and by term."""

    def __init__(self, batch: pa.RecordBatch, roots: np.ndarray) -> None:
        self.ids, self.length = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
        self.bounds, self.impact = _lists(batch, "impacts")
        self.term = _lists(batch, "terms")[1]
        order = np.argsort(self.term, kind="stable")
        self.row = np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))[order]
        self.value = (roots[self.term] * self.impact)[order]
        self.columns = np.searchsorted(self.term[order], np.arange(len(roots) + 1))

    def within_reach(self, heavy: list[tuple[int, float]], rest: float, least: float) -> np.ndarray:
        """Rows whose score can reach `least`, from their values at the heavy coordinates and what is left of both lengths."""
        score, left = np.zeros(len(self.ids)), self.length**2
        for term, weight in heavy:
            part = slice(self.columns[term], self.columns[term + 1])
            score[self.row[part]] += weight * self.value[part]
            left[self.row[part]] -= self.value[part] ** 2
        # What is left of a squared length is rounded too, by up to a part of the whole.
        bound = score + rest * np.sqrt(np.maximum(left, 0) + 1e-12 * self.length**2)
        return np.flatnonzero(bound * SLACK >= least)

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some rows."""
        sizes = np.diff(self.bounds)[rows]
        firsts = np.cumsum(sizes) - sizes
        at = np.repeat(self.bounds[rows] - firsts, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(weights[self.term[at]] * self.impact[at], firsts)


def search(vectors: DataFrame, texts: SearchTexts, weights: np.ndarray, least: np.ndarray, k: int) -> DataFrame:
    """Each task's best k matches of every search text among its vectors, none that scores under `least`."""
    roots = np.sqrt(weights)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = [math.sqrt(sum(n * n * int(weights[t]) for t, n in c.items())) for c in texts.counts]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(lengths)
        needed = np.maximum(least, 1)
        for batch in batches:
            if not len(batch):
                continue
            bucket = _Bucket(batch, roots)
            longest = bucket.length.max()
            for i, counts in enumerate(texts.counts):
                if lengths[i] * longest * SLACK < needed[i]:
                    continue
                heavy = sorted(((t, n * float(roots[t])) for t, n in counts.items()), key=lambda x: -x[1])
                rest = math.sqrt(sum(w * w for _, w in heavy[COORDINATES:]))
                rows = bucket.within_reach(heavy[:COORDINATES], rest, needed[i])
                if not len(rows):
                    continue
                exact = np.zeros(len(weights), np.int64)
                for term, n in counts.items():
                    exact[term] = n * weights[term]
                score = bucket.scores(rows, exact)
                good = score >= needed[i]
                ids = np.concatenate([best[i][0], bucket.ids[rows[good]]])
                score = np.concatenate([best[i][1], score[good]])
                order = np.lexsort((ids, -score))[:k]
                best[i] = ids[order], score[order]
                if len(order) == k:
                    needed[i] = max(needed[i], score[order[-1]])
        item = np.repeat(np.array(texts.ids, np.int64), [len(ids) for ids, _ in best])
        columns = [item, *(np.concatenate(c) if c else item for c in zip(*best, strict=True))] if best else [item] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(find, MATCHES)


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _one_pass(documents: DataFrame, texts: SearchTexts, k: int) -> DataFrame:
    spark = documents.sparkSession
    counted = stored(count_terms(documents, texts.vocabulary), "term-counts")
    total = counted.agg(F.count("*").alias("documents"), F.sum("size").alias("terms")).first()
    if not total.documents:
        return spark.createDataFrame([], MATCHES)
    # At most one number for each term of the pass's search texts.
    holding = np.zeros(len(texts.vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * h + 1))) for h in holding], np.int64)

    vectors = impact_vectors(counted, weights, total.documents, total.terms)
    # Equal lengths are spread by id, so that many copies of a text don't share a task.
    longest_first = vectors.repartitionByRange(F.desc("length"), F.xxhash64("doc_id")).sortWithinPartitions(F.desc("length"))
    vectors = stored(longest_first, "impact-vectors")
    cut = vectors.agg(F.percentile_approx("length", 1 - FIRST_SHARE, 1000)).first()[0]
    if cut is None:
        return spark.createDataFrame([], MATCHES)
    none = np.zeros(len(texts.ids), np.int64)
    first = stored(_ranked(search(vectors.where(F.col("length") >= cut), texts, weights, none, k), k), "first-matches")
    reached = {r.item_id: r.score for r in first.where(F.col("rank") == k).collect()}
    least = np.array([reached.get(i, 0) for i in texts.ids], np.int64)
    # Shorter vectors can't reach any text's k-th match so far; the scan skips their row groups.
    lengths = [math.sqrt(sum(n * n * int(weights[t]) for t, n in c.items())) for c in texts.counts]
    shortest = min((x / n / SLACK for x, n in zip(least.tolist(), lengths, strict=True) if n), default=0.0)
    others = vectors.where((F.col("length") < cut) & (F.col("length") >= shortest))
    return first.select("item_id", "doc_id", "score").union(search(others, texts, weights, least, k))


def best_matches(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k documents that score highest for each search text: item_id, rank from 1, doc_id and score.

    A term's weight falls with the share of documents holding it, and its impact
    in a document rises with its count there and falls with the document's size.
    Only scores above 0 count; ties go to the smaller doc_id.

    Texts of one item_id are one search text; rows without an item_id are left
    out. A NULL text has no terms. Documents without a doc_id count in the
    statistics but aren't ranked, and repeated rows are documents of their own.
    Other columns aren't read. Search texts are looked for in groups of
    `TEXTS_PER_PASS`, each with a pass over the documents, so that no task
    holds more of them at once.
    """
    texts = items.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id"))
    texts = texts.agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text"))
    passes = -(-texts.count() // TEXTS_PER_PASS)
    matches = []
    for i in range(passes):
        part = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()
        if part:
            matches.append(_one_pass(documents, SearchTexts.of({r.item_id: r.text for r in part}), k))
    found = reduce(DataFrame.union, matches) if matches else documents.sparkSession.createDataFrame([], MATCHES)
    return _ranked(found, k).select("item_id", F.col("rank").cast("int"), "doc_id", "score")
