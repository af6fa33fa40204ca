"""Near-duplicate documents by weighted similarity of their five-word shingles.

Texts with the same words are merged first. Signatures of the rest are cut into
bands; texts that agree on a band are candidates. In each such bucket the text
that shares most with others, its centre, is compared with the members first.
Pairs are verified on the full multisets, and groups are the connected
components of the verified links. Most members then belong to their centre's
group and need no more comparisons. Those outside it are compared with all other
texts around the centre, in blocks, so that every candidate pair ends up in one
group or is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.bagminhash import signatures
from reelsift.llm.components import connected, stored, unused_name
from reelsift.llm.wordarrays import Block, blocks, mix, ngrams

WORDS = 5
#: Pairs at similarity 0.8 meet in some band with probability 1 - (1 - 0.8**5)**25 > 0.9999.
BANDS, ROWS = 25, 5
#: Texts of a block; a task compares two blocks at a time.
BLOCK = 400


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner and hash of every shingle, repeats included, and a checksum of each text's words.

    A text of fewer than five words is one shingle; one without words has none.
    """
    owner, starts, ends = block.lower().spans()
    words = block.lower().hashes(starts, ends)
    counts = np.bincount(owner, minlength=block.texts)
    firsts = np.cumsum(counts) - counts
    order = np.arange(len(words)) - np.repeat(firsts, counts)
    # Adding up words mixed with their places needs no loop over texts.
    placed = mix(words + mix(order.astype(np.uint64)))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(placed, dtype=np.uint64)])
    whole = mix(total[firsts + counts] - total[firsts] + counts.astype(np.uint64))
    at, grams = ngrams(words, owner, WORDS)
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    return np.concatenate([owner[at], short]), np.concatenate([grams, whole[short]]), np.where(counts > 0, whole, 0)


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id, a checksum of the words (0 without words) with their number, and one number for each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            for block in blocks(batch.column("text")):
                owner, grams, whole = shingles(block)
                order = np.lexsort((grams, owner))
                owner, grams = owner[order], grams[order]
                fresh = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1]))[: len(owner)])
                weights = np.diff(np.append(fresh, len(owner)))
                found = signatures(owner[fresh], grams[fresh], weights, block.texts, BANDS * ROWS)
                bands = np.zeros((block.texts, BANDS), np.uint64) + salt
                for row in range(ROWS):
                    bands = mix(bands + found[:, row::ROWS])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, block.texts),
                        pa.array(whole.view(np.int64)),
                        pa.array(np.bincount(owner, minlength=block.texts)),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(block.texts + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel())
                        ),
                    ],
                    ["doc_id", "words", "size", "bands"],
                )

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, words long, size long, bands array<long>")


def shared_buckets(members: DataFrame) -> DataFrame:
    """Members of buckets that hold several texts; `ties` adds up the sizes of a text's buckets."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(sizes, "bucket"), "buckets")
    return stored(shared.join(shared.groupBy("id").agg(F.sum("n").alias("ties")), "id").select("id", "bucket", "ties"), "buckets")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """`a` and `b`: the centre of every bucket with each other member, each pair once.

    The centre is the member with most `ties`, of these the smallest id. Both it
    and the pairs come from partial aggregates, so a bucket of any size is
    spread over many tasks.
    """
    centres = shared.groupBy("bucket").agg(F.max(F.struct("ties", (-F.col("id")).alias("id"))).alias("c"))
    around = shared.join(centres.select("bucket", (-F.col("c.id")).alias("a")), "bucket")
    return around.where("a <> id").select("a", F.col("id").alias("b")).distinct()


def blocks_to_compare(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Cuts the texts around each centre `a` into cells of at most about two blocks.

    Every text outside the centre's group meets every other text around the
    centre in one cell, as one of its `left` and one of its `right` texts. Texts
    of the centre's group meet no others of that group.
    """
    of_centre = groups.select(F.col("id").alias("a"), F.col("component").alias("around"))
    members = pairs.join(groups.withColumnRenamed("id", "b"), "b").join(of_centre, "a")
    members = members.select("a", F.col("b").alias("id"), "component", (F.col("component") != F.col("around")).alias("outside"))
    counts = members.groupBy("a").agg(F.count_if("outside").alias("outer"), F.count("*").alias("n")).where("outer > 0 AND n > 1")
    outer = F.ceil(F.col("outer") / BLOCK)
    inner = F.ceil((F.col("n") - F.col("outer")) / BLOCK)
    place = F.xxhash64("id", "a")
    own = F.when(F.col("outside"), F.pmod(place, outer)).otherwise(outer + F.pmod(place, F.greatest(inner, F.lit(1))))
    others = F.when(F.col("outside"), outer + inner).otherwise(outer)
    return (
        members.join(counts, "a")
        .select("a", "id", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), others - 1)).alias("other"))
        .select(
            "a",
            "id",
            "component",
            F.least("own", "other").alias("row"),
            F.greatest("own", "other").alias("column"),
            (F.col("own") <= F.col("other")).alias("left"),
            (F.col("own") >= F.col("other")).alias("right"),
        )
    )


def links_within(cells: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """`a` and `b`: similar texts of different groups, one link for each left text and group."""

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        ids, component, left, right = (cell.column(c).to_numpy() for c in ("id", "component", "left", "right"))
        grams = _counted(cell.column("text").combine_chunks())
        left, right = np.flatnonzero(left), np.flatnonzero(right)
        close = similarities([grams[i] for i in left], [grams[i] for i in right]) >= threshold
        x, y = np.nonzero(close & (component[left][:, None] != component[right]))
        _, first = np.unique(np.stack([x, component[right[y]]]), axis=1, return_index=True)
        return pa.table({"a": ids[left[x[first]]], "b": ids[right[y[first]]]})

    # Texts grow with the corpus, so they are never broadcast.
    placed = cells.join(texts.select(F.col("doc_id").alias("id"), "text").hint("merge"), "id")
    return placed.groupBy("a", "row", "column").applyInArrow(compare, "a long, b long")


def similarities(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of each left set of distinct numbers with each right one."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    common = np.zeros((len(left), len(right)))
    for at in range(0, len(shared), 4096):
        part = shared[at : at + 4096]
        common += _incidence(left, part) @ _incidence(right, part).T
    sizes = np.array([len(x) for x in left])[:, None] + np.array([len(y) for y in right])
    return common / np.maximum(sizes - common, 1)


def _incidence(sets: list[np.ndarray], numbers: np.ndarray) -> np.ndarray:
    """Which of the sorted numbers each set holds, as rows of 0 and 1."""
    found = np.zeros((len(sets), len(numbers)), np.float32)
    for row, values in zip(found, sets, strict=True):
        at = np.minimum(np.searchsorted(numbers, values), len(numbers) - 1)
        row[at[numbers[at] == values]] = 1
    return found


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups after joining those that a link connects."""
    from_a = groups.select(F.col("id").alias("a"), F.col("component").alias("left_group"))
    from_b = groups.select(F.col("id").alias("b"), F.col("component").alias("right_group"))
    between = links.join(from_a, "a").join(from_b, "b").select(F.col("left_group").alias("a"), F.col("right_group").alias("b"))
    larger = connected(between).select(F.col("id").alias("component"), F.col("component").alias("joined"))
    return groups.join(larger, "component", "left").select("id", F.coalesce("joined", "component").alias("component"))


def similar_pairs(texts: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose shingle multisets have at least this weighted Jaccard similarity."""
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b"
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                close = [
                    overlap(x, y) >= threshold
                    for x, y in zip(_counted(part.column("left")), _counted(part.column("right")), strict=True)
                ]
                yield part.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return both.select("a", "b", "left", "right").mapInArrow(verify, "a long, b long")


def _counted(column: pa.Array) -> list[np.ndarray]:
    """Shingles of each text, sorted, with repeats told apart by number so that multisets become sets."""
    found = []
    for block in blocks(column):
        owner, grams, _ = shingles(block)
        order = np.lexsort((grams, owner))
        owner, grams = owner[order], grams[order]
        same = np.append(False, (owner[1:] == owner[:-1]) & (grams[1:] == grams[:-1]))[: len(owner)]
        number = np.arange(len(owner))
        number -= np.maximum.accumulate(np.where(same, 0, number))
        grams = mix(grams + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        found += np.split(grams, np.searchsorted(owner, np.arange(1, block.texts)))
    return found


def overlap(x: np.ndarray, y: np.ndarray) -> float:
    """Jaccard similarity of two sets of distinct numbers."""
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared / max(len(x) + len(y) - shared, 1)


def near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every document with its `group_id`, the smallest doc_id of its group.

    Texts with equal words, but for case and white space, are always one group.
    A text without words (empty or NULL) is a group of its own. Rows that share
    a doc_id count as one document; a row without a doc_id joins the group of
    texts equal to its own, or has a NULL group. Columns other than doc_id and
    text are not read. Intermediate tables go to the shared checkpoint folder.
    """
    prints = stored(fingerprints(documents), "fingerprints")
    copies = (
        prints.where("size > 0").groupBy("words", "size").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    )
    copies = stored(copies, "copies")
    shared = shared_buckets(copies.where("id IS NOT NULL").select("id", F.explode("bands").alias("bucket")).distinct())
    ids = shared.select(F.col("id").alias("doc_id")).distinct()
    # These ids grow with the corpus, so they are never broadcast.
    texts = stored(documents.select("doc_id", "text").join(ids.hint("merge"), "doc_id"), "texts")
    pairs = stored(candidate_pairs(shared), "pairs")
    groups = connected(similar_pairs(texts, pairs, threshold))
    groups = stored(
        ids.join(groups, F.col("doc_id") == F.col("id"), "left").select(
            F.col("doc_id").alias("id"), F.coalesce("component", "doc_id").alias("component")
        ),
        "groups",
    )
    links = stored(links_within(blocks_to_compare(pairs, groups), texts, threshold), "links")
    groups = merged(groups, links)
    owners = copies.join(groups, "id", "left").select("words", "size", F.coalesce("component", "id").alias("group_id"))
    return prints.join(owners, ["words", "size"], "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def without_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The document with the smallest doc_id of every group of near-duplicates, with all its columns.

    Of rows that share a doc_id one stays. Rows without a doc_id stay unless
    their words equal those of another document.
    """
    kept, unnamed = unused_name(documents, "kept"), unused_name(documents, "unnamed_text")
    groups = near_duplicates(documents, threshold)
    chosen = groups.where("doc_id <=> group_id").select(F.col("doc_id").alias(kept)).distinct()
    return (
        documents.join(chosen, F.col("doc_id").eqNullSafe(F.col(kept)), "left_semi")
        .withColumn(unnamed, F.when(F.col("doc_id").isNull(), F.col("text")))
        .dropDuplicates(["doc_id", unnamed])
        .drop(unnamed)
    )
