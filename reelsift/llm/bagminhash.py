"""Signatures whose agreement estimates the weighted Jaccard similarity of multisets.

Every element owns a Poisson process over time and weight; an element of weight
w uses the points below w. Each point falls on one signature component, and a
component keeps its earliest point. Two multisets then share a component with a
probability equal to their similarity.

Weights are cut into ranges that double in width ([0, 1), [1, 2), [2, 4), ...),
each with a process of its own, so that an element of weight w needs about
log2(w) processes and nearly all elements need one. Points later than the time
by which all components are filled are never drawn.
"""

from __future__ import annotations

import numpy as np

from reelsift.llm.wordarrays import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, sets: int, size: int) -> np.ndarray:
    """One row of `size` 64-bit components for each of `sets` multisets; rows of empty sets are 0.

    Elements are given as 64-bit hashes with their owners and positive integer weights.
    """
    ranges = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    each = np.repeat(np.arange(len(owner)), ranges)
    level = np.arange(len(each)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    of, weight = owner[each], weights[each]
    seed = mix(elements[each] + level.astype(np.uint64) * _STEP)

    total = np.bincount(owner, weights, minlength=sets)
    until = size * (np.log(size) + 4) / np.maximum(total, 1)
    earliest = np.full(sets * size, np.inf)
    live = np.arange(len(each))
    while len(live):
        _draw(earliest, live, seed, of, low, width, weight, until, size)
        missing = np.isinf(earliest.reshape(sets, size)).any(1) & (total > 0)
        until[missing] *= 2
        live = np.flatnonzero(missing[of])
    found = mix(earliest.view(np.uint64)).reshape(sets, size)
    found[total == 0] = 0
    return found


def _draw(
    earliest: np.ndarray,
    live: np.ndarray,
    seed: np.ndarray,
    of: np.ndarray,
    low: np.ndarray,
    width: np.ndarray,
    weight: np.ndarray,
    until: np.ndarray,
    size: int,
) -> None:
    """Draw the points of processes `live` up to their sets' time limits."""
    time = np.zeros(len(live))
    state = seed[live]
    while len(live):
        state = mix(state + _STEP)
        time = time - np.log(_uniform(state)) / width[live]
        soon = time <= until[of[live]]
        live, time, state = live[soon], time[soon], state[soon]
        place = mix(state ^ _STEP)
        used = low[live] + width[live] * _uniform(mix(place)) < weight[live]
        component = ((place >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(earliest, (of[live] * size + component)[used], time[used])
