"""Words of many texts as NumPy arrays, for use inside Arrow-batched tasks.

A block is a run of whole texts laid end to end as UTF-8 bytes. Words, their
hashes and their n-grams are found for the whole block at once, so no Python
runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

#: Class of each byte: 0 white space, 1 part of a word, 2 ASCII punctuation.
BYTE_CLASS = np.ones(256, np.uint8)
BYTE_CLASS[[b for b in range(128) if not chr(b).isalnum()]] = 2
BYTE_CLASS[list(_SPACES)] = 0
#: The same with punctuation counted as part of words.
SPACE_CLASS = np.minimum(BYTE_CLASS, 1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: A second sum is taken modulo this prime, as some strings collide modulo any power of two.
_PRIME = (1 << 31) - 1
_PRIME_BASE = 0x5BD1E995 % _PRIME

_tables = [np.ones(1, np.uint64)] * 4


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of both bases and of their inverses."""
    global _tables
    if len(_tables[0]) < size:
        size = max(size, BLOCK_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table))
        for base in (_PRIME_BASE, pow(_PRIME_BASE, -1, _PRIME)):
            table = np.ones(1, np.uint64)
            while len(table) < size:
                step = np.uint64(pow(base, len(table), _PRIME))
                table = np.concatenate([table, table * step % np.uint64(_PRIME)])
            tables.append(table[:size])
        _tables = tables
    return _tables


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


@dataclass
class Block:
    """Whole texts `first` to `last` of a batch; text i is `data[offsets[i]:offsets[i + 1]]`."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __post_init__(self) -> None:
        self._prefix: np.ndarray | None = None

    @property
    def texts(self) -> int:
        return self.last - self.first

    def lower(self) -> Block:
        """The same texts with ASCII and Latin-1 capitals as small letters."""
        data = _LOWER[self.data]
        # Accented capitals of Latin-1 differ from small letters in one bit of their second byte.
        after = np.flatnonzero(self.data[:-1] == 0xC3) + 1
        second = self.data[after]
        data[after] = np.where((second >= 0x80) & (second <= 0x9E) & (second != 0x97), second | 0x20, second)
        return Block(self.first, self.last, data, self.offsets)

    def spans(self, classes: np.ndarray = SPACE_CLASS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, start and end of every word: a longest run of bytes of one class but 0."""
        if not len(self.data):
            return (np.zeros(0, np.int64),) * 3
        kind = classes[self.data]
        edge = np.empty(len(kind), bool)
        edge[0] = True
        np.not_equal(kind[1:], kind[:-1], out=edge[1:])
        edge[self.offsets[:-1][self.offsets[:-1] < len(kind)]] = True
        at = np.flatnonzero(edge)
        ends = np.append(at[1:], len(kind))
        words = kind[at] > 0
        starts, ends = at[words], ends[words]
        return np.searchsorted(self.offsets, starts, "right") - 1, starts, ends

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each span's bytes, wherever it stands."""
        size, prime = len(self.data), np.uint64(_PRIME)
        powers, inverses, prime_powers, prime_inverses = _power_tables(size + 1)
        if self._prefix is None:
            self._prefix = np.zeros((2, size + 1), np.uint64)
            codes = self.data + np.uint64(1)
            for sums, table in zip(self._prefix, (powers, prime_powers), strict=True):
                # Products with the prime's powers stay under 2 ** 40, so their sum can't overflow in any text Spark holds.
                np.cumsum(codes * table[:size], out=sums[1:])
        first, second = self._prefix
        value = (first[ends] - first[starts]) * inverses[starts]
        value += mix((second[ends] - second[starts]) % prime * prime_inverses[starts] % prime)
        return mix(value + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about `limit` bytes; a longer text is a block of its own. NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def ngrams(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of `n` words within one text."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = hashes[:size].copy()
    for k in range(1, n):
        value *= np.uint64(_BASE)
        value += hashes[k : size + k]
    at = np.flatnonzero(owner[:size] == owner[n - 1 :])
    return at, mix(value[at])
