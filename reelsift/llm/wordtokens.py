"""Token ids of whole texts, put together from the ids of their distinct chunks.

Tokenizers never merge across certain white space, so a text's ids are those of
its chunks in turn. Each task encodes every distinct chunk once and looks the
others up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from reelsift.llm.wordarrays import SPACE_CLASS, Block, blocks, distinct

#: Finds the chunks of a block: text number, start and end of each.
Cutter = Callable[[Block], tuple[np.ndarray, np.ndarray, np.ndarray]]

#: Chunks kept from one batch to the next.
MOST_KEPT = 1_000_000

_STAYS_JOINED = SPACE_CLASS == 0
# First bytes of Unicode white space, and controls that some patterns take for it.
_STAYS_JOINED[[0xC2, 0xE1, 0xE2, 0xE3, 0x1C, 0x1D, 0x1E, 0x1F]] = True


def space_led_chunks(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut before every space that a visible character follows; all bytes are kept."""
    size = len(block.data)
    before = np.flatnonzero((block.data[:-1] == 32) & ~_STAYS_JOINED[block.data[1:]])
    # The last space of a text is no cut: the next text's first byte doesn't follow it.
    before = before[~np.isin(before + 1, block.offsets)]
    starts = distinct(np.concatenate([before, block.offsets[:-1]]))
    starts = starts[starts < size]
    return np.searchsorted(block.offsets, starts, "right") - 1, starts, np.append(starts[1:], size)


def gather(values: np.ndarray, offsets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Lists `at` of a list array, laid end to end."""
    sizes = offsets[at + 1] - offsets[at]
    ends = np.cumsum(sizes)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(offsets[at] - ends + sizes, sizes) + np.arange(ends[-1])]


class ChunkTable:
    """Values of chunks by hash. `encode` gives an array for each of a list of strings."""

    def __init__(self, encode: Callable[[list[str]], Sequence[np.ndarray]], cut: Cutter) -> None:
        self.encode, self.cut = encode, cut
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.offsets = np.zeros(1, np.int64)
        self.values = np.zeros(0, np.uint32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        return np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))

    def _learn(self, new: dict[int, str]) -> None:
        found = self.encode(list(new.values()))
        hashes = np.concatenate([self.hashes, np.fromiter(new, np.uint64, len(new))])
        slots = np.concatenate([self.slots, np.arange(len(self.slots), len(hashes))])
        order = np.argsort(hashes)
        self.hashes, self.slots = hashes[order], slots[order]
        ends = np.cumsum([len(x) for x in found], dtype=np.int64)
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + ends])
        self.values = np.concatenate([self.values, *found]).astype(np.uint32)

    def texts(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For blocks of texts: the first row, the ids of all texts end to end, and where each text's begin."""
        if len(self.hashes) > MOST_KEPT:
            self._clear()
        cut, new = [], {}
        for block in blocks(column):
            owner, starts, ends = self.cut(block)
            hashes = block.hashes(starts, ends)
            kinds, first = np.unique(hashes, return_index=True)
            if len(self.hashes):
                unknown = self.hashes[self._find(kinds)] != kinds
                kinds, first = kinds[unknown], first[unknown]
            data = block.data.tobytes()
            for h, a, b in zip(kinds.tolist(), starts[first].tolist(), ends[first].tolist(), strict=True):
                if h not in new:
                    new[h] = data[a:b].decode()
            cut.append((block.first, block.texts, np.searchsorted(owner, np.arange(block.texts + 1)), hashes))
        if new:
            self._learn(new)
        for first, texts, bounds, hashes in cut:
            if not len(hashes):
                yield first, self.values[:0], np.zeros(texts + 1, np.int64)
                continue
            at = self.slots[self._find(hashes)]
            total = np.concatenate([[0], np.cumsum(self.offsets[at + 1] - self.offsets[at])])
            yield first, gather(self.values, self.offsets, at), total[bounds]
