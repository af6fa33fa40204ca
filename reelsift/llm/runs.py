"""Passages that a text repeats over and over, found by catching squares.

A square is a passage said twice in a row; squares of one period that overlap
form a run. Completed blocks of 1, 2, 4, ... words act as catchers: each word
that follows ends a suffix of the block's length, and where that suffix equals
the block, at most one block length further on, a square is caught. Every
catcher watches one range of periods, so that each run is caught by the blocks
of one length. Words of many texts advance together, as NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.wordarrays import SPACE_CLASS, Block, blocks, mix
from reelsift.llm.wordlists import word_strings

#: Fewest words of a run, and fewest periods it lasts.
SHORTEST, REPEATS = 6, 4
#: Words compared at a time while runs grow.
STEP_WORDS = 1 << 20

_RUN = "struct<start: long, length: long, period: long>"
SCHEMA = f"doc_id long, runs array<{_RUN}>, strongest {_RUN}, collapsed string"


def _agreement(words: np.ndarray, at: np.ndarray, gap: np.ndarray, width: int, back: bool) -> np.ndarray:
    """How many words from `at` on, or before it, equal those `gap` further on."""
    agreed = np.zeros(len(at), np.int64)
    for first in range(0, len(at), max(1, STEP_WORDS // width)):
        open_ = np.arange(first, min(len(at), first + max(1, STEP_WORDS // width)))
        while len(open_):
            reach = agreed[open_, None] + np.arange(width)
            here = at[open_, None] + (-1 - reach if back else reach)
            there = here + gap[open_, None]
            inside = (here >= 0) & (there < len(words))
            same = inside & (words[np.where(inside, here, 0)] == words[np.where(inside, there, 0)])
            whole = same.all(1)
            agreed[open_] += np.where(whole, width, same.argmin(1))
            open_ = open_[whole]
    return agreed


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of every run, one in each row, by start and period.

    `words` are numbers, equal where the words are; `longest` bounds the length
    of a run. A run lasts at least four periods and six words.

    A run of period p is caught by blocks of n words, n / 2 < p <= n. Blocks
    start every n / 2 words, so one of them lies in the run together with its
    next copy, p words on. As the block is at least as long as the period, it has
    no nearer copy there.
    """
    found = [np.zeros((0, 3), np.int64)]
    size, suffixes = 1, mix(words.astype(np.uint64))
    while REPEATS * (size // 2 + 1) <= longest:
        step, nearest = max(1, size // 2), size // 2 + 1
        # Row r holds the suffixes that the catcher starting at word r * step watches.
        rows = -(-max(0, len(suffixes) - nearest) // step)
        watched = np.zeros(rows * step, np.uint64)
        watched[: len(suffixes) - nearest] = suffixes[nearest:]
        caught = watched.reshape(rows, step) == suffixes[: rows * step : step][:rows, None]
        hits = np.flatnonzero(caught.any(1))
        if len(hits):
            found.append(_grow(words, hits * step, caught[hits].argmax(1) + nearest, step, size))
        later = suffixes[size:]
        suffixes = mix(suffixes[: len(later)] * np.uint64(0x9E3779B97F4A7C15) + later)
        size *= 2
    runs = np.concatenate(found)
    # Multiples of a run's period give the same stretch; its own period is the smallest.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _grow(words: np.ndarray, starts: np.ndarray, periods: np.ndarray, step: int, size: int) -> np.ndarray:
    """Merge squares of neighbouring catchers and extend them to whole runs."""
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (np.diff(starts) > step) | (np.diff(periods) != 0)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(starts)) - 1
    period, width = periods[first], max(size, 8)
    start = starts[first] - _agreement(words, starts[first], period, width, back=True)
    end = starts[last] + period + _agreement(words, starts[last], period, width, back=False)
    runs = np.stack([start, end - start, period], 1)
    return runs[runs[:, 1] >= np.maximum(SHORTEST, REPEATS * period)]


def _structs(runs: np.ndarray, valid: np.ndarray | None = None) -> pa.StructArray:
    mask = None if valid is None else pa.array(~valid)
    return pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], ["start", "length", "period"], mask=mask)


def _judge(block: Block) -> list[pa.Array]:
    """Runs, strongest run and collapsed text of each text of the block."""
    texts = block.texts
    owner, starts, ends = block.spans(SPACE_CLASS)
    strings = word_strings(block, starts, ends)
    counts = np.bincount(owner, minlength=texts)
    # Between texts stands a number of its own, which no run can cross.
    places = np.arange(len(owner)) + owner
    words = np.arange(len(owner) + texts, dtype=np.int64) + (1 << 40)
    words[places] = strings.dictionary_encode().indices.to_numpy()
    begins = np.cumsum(counts + 1) - counts - 1
    runs = find_runs(words, int(counts.max(initial=0)))

    depth = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words) + 1) - np.bincount(runs[:, 0] + runs[:, 1], minlength=len(words) + 1)
    keep = (np.cumsum(depth) == 0)[places]
    kept = strings.filter(pa.array(keep))
    offsets = np.append(0, np.cumsum(np.bincount(owner[keep], minlength=texts)))
    collapsed = pa.compute.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), kept), pa.scalar(" ", pa.large_string()))

    text = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, 0] -= begins[text]
    length, period = runs[:, 1], runs[:, 2]
    # Whole periods and the rest apart, so that near ties stay exact.
    order = np.lexsort((-period, -runs[:, 0], length % period / period, length // period, text))
    best = order[np.append(text[order][1:] != text[order][:-1], True)] if len(order) else order
    strongest, has = np.zeros((texts, 3), np.int64), np.zeros(texts, bool)
    strongest[text[best]], has[text[best]] = runs[best], True
    bounds = np.append(0, np.cumsum(np.bincount(text, minlength=texts))).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(bounds), _structs(runs)), _structs(strongest, has), collapsed.cast(pa.string())]


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of every document and its text without their repeats.

    A run is a longest stretch of words with one smallest period, at least four
    periods and six words long. `runs` has them by start, counted in words from
    0, and then period; `strongest` is the one with most periods, ties to the
    first. `collapsed` joins the words that are left by spaces, where each run
    keeps its first period only, unless another run repeats that.

    Words are separated by ASCII white space. A NULL or empty text has no runs
    and collapses to an empty one. Repeated rows are judged each; columns other
    than doc_id and text are not read.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                ids = batch.column("doc_id").slice(block.first, block.texts)
                yield pa.RecordBatch.from_arrays([ids, *_judge(block)], ["doc_id", "runs", "strongest", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, SCHEMA)


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of runs, the strongest run, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return periodic_runs(documents).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.start",
        "strongest.length",
        "strongest.period",
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
