"""Byte-pair encoding of many words at once, through an index of pair positions.

All distinct words of a batch lie in one linked array of symbols. The index maps
each mergeable pair to every place where it stands. Pairs are merged in
ascending rank, each at all its places together; a merge only touches the index
entries of the neighbours it changes.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelsift.llm.wordarrays import distinct
from reelsift.llm.wordtokens import ChunkTable, gather

_NONE = -1


class PairIndexEncoder:
    """Encodes and decodes with a tokenizer file whose model is BPE with word-end marks and which drops white space."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stored: dict[str, Any] = json.load(file)
        self._library = Tokenizer.from_file(path)  # for its text clean-up and splitting into words
        model = stored["model"]
        vocabulary: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.first = {c: i for c, i in vocabulary.items() if len(c) == 1}
        self.last = {c: vocabulary[c + end] for c in self.first if c + end in vocabulary}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        right = np.array([vocabulary[b] for _, b in merges], np.int64)
        self.pairs = list(zip(left.tolist(), right.tolist(), strict=True))
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        keys = left << 32 | right
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]
        names = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        tokens = [names.get(i, "").encode() + b" " for i in range(max(names) + 1)]
        self.name_offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.names = np.frombuffer(b"".join(tokens), np.uint8)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of[at], _NONE)

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> None:
        """Merge in place; a merged symbol stays at its first place and the others become -1."""
        size = len(symbols)
        after = np.arange(1, size + 1)
        before = np.arange(-1, size - 1)
        before[starts] = _NONE
        after[starts[1:] - 1] = _NONE
        after[-1:] = _NONE
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            places = places[after[places] >= 0]
            ranks = self._ranks(symbols[places], symbols[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, found in zip(ranks[np.append(0, cuts)].tolist() if len(ranks) else [], np.split(places, cuts), strict=False):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(found)

        add(np.arange(size))
        while active:
            rank = heapq.heappop(active)
            left, right = self.pairs[rank]
            places = distinct(np.concatenate(index.pop(rank)))
            places = places[symbols[places] == left]
            following = after[places]
            fits = (following >= 0) & (symbols[following] == right)
            places, following = places[fits], following[fits]
            if left == right and len(places) > 1:
                # In a run such as `aaa`, every other place counts, from the left.
                number = np.arange(len(places))
                chained = np.append(False, places[1:] == following[:-1])
                keep = (number - np.maximum.accumulate(np.where(chained, 0, number))) % 2 == 0
                places, following = places[keep], following[keep]
            if not len(places):
                continue
            symbols[places] = self.merged[rank]
            symbols[following] = _NONE
            beyond = after[following]
            after[places] = beyond
            before[beyond[beyond >= 0]] = places[beyond >= 0]
            earlier = before[places]
            add(distinct(np.concatenate([earlier[earlier >= 0], places])))

    def encode_chunks(self, chunks: list[str]) -> list[np.ndarray]:
        """Ids of strings without ASCII white space."""
        symbols: list[int] = []
        starts: list[int] = []
        chunk_ends: list[int] = []
        special: list[tuple[int, int]] = []
        clean, split = self._library.normalizer, self._library.pre_tokenizer
        for chunk in chunks:
            parts = self._special.split(chunk) if self._special and "<" in chunk else [chunk]
            for part in parts:
                if part in self.special:
                    special.append((len(symbols), self.special[part]))
                    starts.append(len(symbols))
                    symbols.append(0)
                elif part:
                    for word, _ in split.pre_tokenize_str(clean.normalize_str(part)):
                        starts.append(len(symbols))
                        symbols.extend([self.first[c] for c in word[:-1]])
                        symbols.append(self.last[word[-1]])
            chunk_ends.append(len(symbols))
        ids = np.array(symbols, np.int64)
        if len(ids):
            self.merge(ids, np.array(starts))
        for at, token in special:
            ids[at] = token
        kept = ids != _NONE
        counts = np.concatenate([[0], np.cumsum(kept)])[np.array(chunk_ends, np.int64)]
        return np.split(ids[kept].astype(np.uint32), counts[:-1])

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of ids, as the tokenizers library decodes with a file that names no decoder: tokens with a space between."""
        return gather(self.names, self.name_offsets, ids.astype(np.int64)).tobytes()[:-1]


@cache
def _chunk_ids(tokenizer: str) -> tuple[PairIndexEncoder, ChunkTable]:
    """Encoder and ids of chunks, kept for all tasks of a worker process."""
    encoder = PairIndexEncoder(tokenizer)
    return encoder, ChunkTable(encoder.encode_chunks, lambda block: block.spans())


def encode_and_decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens and checksums of the ids and of the decoded text of every document.

    ids_sha256 is taken over little-endian unsigned 32-bit ids. A NULL text
    counts as empty: no tokens and an empty decoded text. Repeated rows are
    encoded each; columns other than doc_id and text are not read. `tokenizer`
    is a file that every executor can read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = _chunk_ids(tokenizer)
        for batch in batches:
            for first, ids, bounds in table.texts(batch.column("text")):
                parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                columns = [
                    batch.column("doc_id").slice(first, len(parts)),
                    pa.array(np.diff(bounds)),
                    pa.array([sha256(p.astype("<u4").tobytes()).hexdigest() for p in parts], pa.string()),
                    pa.array([sha256(encoder.decode(p)).hexdigest() for p in parts], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
