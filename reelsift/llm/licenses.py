"""Licence notices in documents, found with DataFrame functions only.

A text's two-word shingles are cut into windows that overlap, so every notice
lies whole in one of them; notices of like length share a window size. MinHash
values of a window look up notices with an equal value. The shares of a
notice's shingles that a retrieved window holds are then counted exactly.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.notices import NOTICES

#: Notices of so many word pairs or more are long.
LONG = 64


def using(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_pairs(text: Column, pair: Callable[[Column, Column], Column] = F.xxhash64) -> Column:
    """`pair` of all neighbouring words, by default their hash; a word is a run of letters and digits, in lower case."""
    words = F.split(F.lower(F.concat(F.coalesce(text, F.lit("")), F.lit("."))), r"[^\p{L}\p{N}]+")
    return using(
        words, lambda w: F.zip_with(w, F.slice(w, F.lit(2), F.greatest(F.size(w), F.lit(1))), lambda a, b: pair(a, b))
    )


def _minhashes(pairs: Column, span: Column, bands: Column) -> Column:
    """The smallest hash under each of `bands` hash functions, mixed with the function's number and the window size."""
    return F.transform(
        F.sequence(F.lit(1), bands),
        lambda band: F.xxhash64(span, band, F.array_min(F.transform(pairs, lambda pair: F.xxhash64(pair, band)))),
    )


def find_licenses(
    documents: DataFrame,
    notices: Mapping[str, str | Sequence[str]] = NOTICES,
    least: float = 1.0,
    certainty: float = 0.999,
    least_of_long: float = 0.9,
) -> DataFrame:
    """doc_id, license and containment for every document and licence it states.

    `notices` holds one or more wordings of each licence. `containment` is the
    largest share of a wording's word pairs found within one window. It is at
    least `least`; a lower limit also finds notices that differ in a word, such
    as another version of the same licence. For long wordings it is at least the
    lower of `least` and `least_of_long`, as names are filled into them. Notices are grouped
    by length, up to the next power of two. A group's windows start a `span`
    apart and are two spans long, where a span is half as long again as the
    group's longest notice, so that words may be filled in. There are enough
    hash functions for a group's shortest notice to be retrieved with
    probability `certainty`. Texts that are NULL, empty or without notices give
    no rows; rows that share a doc_id count as one document. Columns other than
    doc_id and text are not read.
    """
    wordings = [(name, text) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
    templates = _templates(documents.sparkSession.createDataFrame(wordings, "license string, notice string"))
    holders = Counter(pair for template in templates for pair in template.wanted)
    groups = defaultdict(list)
    for template in templates:
        groups[template.length.bit_length()].append(template)
    known, sizes = [], []
    for group in groups.values():
        span = math.ceil(1.5 * max(t.length for t in group))
        shortest = min(len(t.wanted) for t in group)
        limit = min(least, least_of_long) if group[0].length >= LONG else least
        bands = math.ceil(math.log(1 - certainty) / math.log(1 - limit * shortest / (2 * span + shortest)))
        sizes.append((span, bands, {mark for t in group for mark in _marks(t.wanted, t.letters, holders, limit)}))
        known += [(t.license, t.wanted, limit, span, bands) for t in group]

    # A window without any of a group's marks can't hold enough of its notices.
    def windows_of(pairs: Column) -> Column:
        def cut(span: int, bands: int, marks: set[int]) -> Column:
            starts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(span))
            windows = F.filter(
                F.transform(starts, lambda at: F.slice(pairs, at, F.lit(2 * span))), lambda w: F.arrays_overlap(w, _array(marks))
            )
            windows = F.transform(
                windows, lambda w: F.struct(w.alias("pairs"), F.lit(span).alias("span"), F.lit(bands).alias("bands"))
            )
            return F.when(F.arrays_overlap(pairs, _array(marks)), windows).otherwise(F.array().cast(_WINDOWS))

        every = _array({mark for _, _, marks in sizes for mark in marks})
        return F.when(F.arrays_overlap(pairs, every), F.concat(*[cut(*size) for size in sizes]))

    windows = (
        documents.select("doc_id", F.explode(using(word_pairs(F.col("text")), windows_of)).alias("window"))
        .select("doc_id", "window.*")
        .select("doc_id", "pairs", F.explode(_minhashes(F.col("pairs"), F.col("span"), F.col("bands"))).alias("band"))
    )
    lookup = documents.sparkSession.createDataFrame(known, "license string, wanted array<long>, limit double, span int, bands int").select(
        "license", "wanted", "limit", F.explode(_minhashes(F.col("wanted"), F.col("span"), F.col("bands"))).alias("band")
    )
    held = F.size(F.array_intersect("wanted", "pairs")) / F.size("wanted")
    return (
        windows.join(F.broadcast(lookup), "band")
        .where(held >= F.col("limit"))
        .select("doc_id", "license", held.alias("containment"))
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"))
    )


_WINDOWS = "array<struct<pairs: array<bigint>, span: int, bands: int>>"


def _array(hashes: set[int]) -> Column:
    """A constant array, given as one string because Spark plans a literal for each hash slowly."""
    return F.split(F.lit(" ".join(map(str, sorted(hashes)))), " ").cast("array<bigint>")


def _marks(wanted: list[int], letters: list[int], holders: Mapping[int, int], least: float) -> list[int]:
    """So many of a notice's word pairs that a text with the share `least` of all holds one.

    Any would do. Pairs that few notices hold, and then long ones, are likely to be rare in other texts.
    """
    missing = len(wanted) - math.ceil(least * len(wanted) - 1e-9)
    rare = sorted(zip(wanted, letters, strict=True), key=lambda pair: (holders[pair[0]], -pair[1], pair[0]))
    return [pair for pair, _ in rare[: missing + 1]]


def _templates(known: DataFrame) -> list:
    """Each notice's number of word pairs, and the distinct ones with their letters."""
    pairs = word_pairs(F.col("notice"), lambda a, b: F.struct(F.xxhash64(a, b).alias("pair"), F.length(F.concat(a, b)).alias("letters")))
    # The full stop leaves an empty last word: the last two entries pair with nothing.
    pairs = known.select("license", pairs.alias("pairs")).withColumn("pairs", F.slice("pairs", F.lit(1), F.size("pairs") - 2))
    distinct = pairs.select("license", F.size("pairs").alias("length"), F.array_distinct("pairs").alias("pairs"))
    return distinct.select("license", "length", F.col("pairs.pair").alias("wanted"), F.col("pairs.letters").alias("letters")).collect()
