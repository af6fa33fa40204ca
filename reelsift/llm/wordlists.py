"""Words of a block of texts as Arrow strings, which Arrow compares and looks up exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelsift.llm.wordarrays import Block


def word_strings(block: Block, starts: np.ndarray, ends: np.ndarray) -> pa.LargeStringArray:
    """The words at these sorted spans, which mustn't overlap."""
    if not len(starts):
        return pa.array([], pa.large_string())
    # Words and the gaps between them lie end to end, so one array can hold both without a copy.
    edges = np.empty(2 * len(starts), np.int64)
    edges[0::2], edges[1::2] = starts, ends
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(block.data))]
    both = pa.LargeStringArray.from_buffers(len(edges) - 1, buffers[1], buffers[2])
    return both.take(pa.array(np.arange(0, len(edges) - 1, 2)))
