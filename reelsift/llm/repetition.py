"""Quality rules on repetition within a text.

Simple counts catch short texts and texts made of stuttering words. A suffix
array over the words then finds every maximal repeated passage: neighbours in
suffix order share the longest prefixes, and those shared prefixes are the
passages. A text is dropped if they cover too much of it or one is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelsift.llm.wordarrays import SPACE_CLASS, Block, blocks, mix, ngrams

_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1
_WORD_CHARS = SPACE_CLASS.astype(np.int64)
_WORD_CHARS[0x80:0xC0] = 0  # later bytes of a character

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, repeated_words long, longest_repeat long, kept boolean"
)


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _found_again(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal another item of the same text, and which equal an earlier one."""
    keys = mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    again, later = np.empty((2, len(keys)), bool)
    again[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return again, later


def _covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of `size` positions lie in one of the spans."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(depth)[:size] > 0


def repeats_from(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run starting there that also starts elsewhere.

    Builds the suffix array by prefix doubling: after round k, suffixes are
    ranked by their first 2**k symbols. The ranks of all rounds then give the
    common prefix of suffixes that are neighbours in the array.
    """
    size = len(symbols)
    if size < 2:
        return np.zeros(size, np.int64)
    ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1]
    while True:
        rank, step = ranks[-1], 1 << (len(ranks) - 1)
        key = rank * (size + 1)
        if step < size:
            key[:-step] += rank[step:]
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        fresh = np.ones(size, np.int64)
        fresh[1:] = sorted_key[1:] != sorted_key[:-1]
        after = np.empty(size, np.int64)
        after[order] = np.cumsum(fresh)
        if fresh.all() or step >= size:
            break
        ranks.append(after)
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(size - 1, np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        padded = np.append(ranks[k], 0)
        a, b = padded[np.minimum(left, size)], padded[np.minimum(right, size)]
        # Rank 0 stands past the end, where nothing is shared.
        same = (a == b) & (a > 0) & (np.maximum(left, right) + (1 << k) <= size)
        for x in (common, left, right):
            x[same] += 1 << k
    longest = np.zeros(size, np.int64)
    np.maximum.at(longest, order[:-1], common)
    np.maximum.at(longest, order[1:], common)
    return longest


def repeated_passages(words: np.ndarray, owner: np.ndarray, texts: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the words inside repeated passages of at least `shortest` words, and the length of the longest one."""
    at, grams = ngrams(words, owner, shortest)
    at = at[_found_again(owner[at], grams)[0]]
    inside = _covered(at, shortest, len(words))
    positions = np.flatnonzero(inside)
    if not len(positions):
        return np.zeros(texts, np.int64), np.zeros(texts, np.int64)
    # Only stretches that hold repeats are sorted. A mark of its own ends each
    # stretch, and words of different texts count as different.
    breaks = np.flatnonzero((np.diff(positions) > 1) | (np.diff(owner[positions]) > 0)) + 1
    symbols = mix(words[positions] ^ mix(owner[positions].astype(np.uint64) + np.uint64(1)))
    symbols = np.insert(symbols, breaks, mix(np.arange(len(breaks), dtype=np.uint64) + np.uint64(1 << 62)))
    places = np.insert(positions, breaks, -1)
    lengths = repeats_from(symbols)
    keep = (lengths >= shortest) & (places >= 0)
    starts, lengths = places[keep], lengths[keep]
    longest = np.zeros(texts, np.int64)
    np.maximum.at(longest, owner[starts], lengths)
    return np.bincount(owner[_covered(starts, lengths, len(words))], minlength=texts), longest


def repetition_rules(
    documents: DataFrame, shortest: int = 10, most_covered: float = 0.3, longest: int = 500
) -> DataFrame:
    """Counts and verdict for every document, from its whole text.

    `base_failed`: under 50 words, or over half of the words stand in three-word
    windows that occur twice or more. Other texts are kept unless repeated
    passages of at least `shortest` words cover more than `most_covered` of the
    words, or one of them has over `longest` words. A NULL text has no words.
    Repeated rows are judged each; columns other than doc_id and text are not read.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                counts = _counts(block, shortest)
                n, repeated, covered, top = (counts[k] for k in ("n_words", "n_repeat_words", "repeated_words", "longest_repeat"))
                failed = (n < 50) | (100 * repeated > 50 * n)
                counts["base_failed"] = failed
                counts["kept"] = ~failed & (covered <= most_covered * n) & (top <= longest)
                ids = batch.column("doc_id").slice(block.first, block.texts)
                names = [c.split()[0] for c in SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(counts[c]) for c in names[1:])], names)

    return documents.select("doc_id", "text").mapInArrow(judge, SCHEMA)


def _counts(block: Block, shortest: int) -> dict[str, np.ndarray]:
    texts = block.texts
    owner, starts, ends = block.spans(SPACE_CLASS)
    words = block.hashes(starts, ends)
    at, grams = ngrams(words, owner, 3)
    again = _covered(at[_found_again(owner[at], grams)[0]], 3, len(words))

    breaks = np.flatnonzero(block.data == 10)
    line_starts = np.union1d(breaks + 1, block.offsets[:-1])
    line_starts = line_starts[line_starts < len(block.data)]
    line_ends = np.append(line_starts[1:], len(block.data))
    line_ends = line_ends - (block.data[line_ends - 1] == 10)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(block.offsets, line_starts, "right") - 1
    later = _found_again(line_owner, block.hashes(line_starts, line_ends))[1]

    repeated, longest = repeated_passages(words, owner, texts, shortest)
    return {
        "n_words": np.bincount(owner, minlength=texts),
        "word_chars": _per_text(_WORD_CHARS[block.data], block.offsets),
        "n_symbols": _per_text(_SYMBOLS[block.data], block.offsets),
        "n_dup_lines": np.bincount(line_owner[later], minlength=texts),
        "n_repeat_words": np.bincount(owner[again], minlength=texts),
        "repeated_words": repeated,
        "longest_repeat": longest,
    }
