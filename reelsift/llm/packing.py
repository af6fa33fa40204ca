"""Packing of tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths). Longest pieces go first; each goes to the open sequence it
fits in every respect and whose remaining capacities, weighted, are smallest
afterwards.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.components import stored
from reelsift.llm.wordtokens import ChunkTable, space_led_chunks

#: Pieces packed together, on average; no lot has many more than twice as many.
LOT = 50_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence, and how much each counts when sequences are compared.

    The default limits on documents and attention cost are those that the
    token limit implies, so they reject nothing.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)


@cache
def _chunk_ids(tokenizer: str) -> ChunkTable:
    """Ids of chunks, kept for all tasks of a worker process."""
    from tokenizers import Tokenizer

    # Spark already runs a task on each core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = Tokenizer.from_file(tokenizer)
    library.no_truncation()
    library.no_padding()

    def encode(chunks: list[str]) -> list[np.ndarray]:
        # The library's results are far larger than the ids, so few are held at a time.
        return [
            np.array(e.ids, np.uint32)
            for at in range(0, len(chunks), 5000)
            for e in library.encode_batch_fast(chunks[at : at + 5000], add_special_tokens=False)
        ]

    return ChunkTable(encode, space_led_chunks)


def token_pieces(documents: DataFrame, tokenizer: str, size: int, end_token: int = 0) -> DataFrame:
    """Every document's ids and an end token, cut into pieces of `size` tokens, of which the first may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _chunk_ids(tokenizer)
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for first, ids, bounds in table.texts(batch.column("text")):
                rows = []
                for name, a, b in zip(names[first:], bounds[:-1], bounds[1:], strict=False):
                    tokens = np.append(ids[a:b], np.uint32(end_token)).astype("<u4")
                    start, stop = 0, len(tokens) % size or size
                    piece = 0
                    while start < len(tokens):
                        rows.append((name, piece, start, stop - start, crc32(tokens[start:stop].tobytes())))
                        start, stop, piece = stop, stop + size, piece + 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, _PIECES)


_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences."""
    most = capacity.tokens
    documents = capacity.documents or most
    attention = capacity.attention or most * most
    if len(lengths) and int(lengths.max()) ** 2 > attention:
        raise ValueError("a piece costs more attention than a sequence may")
    by_tokens, by_documents, by_attention = capacity.weights
    # Open sequences by tokens left; those equal in every capacity share an entry.
    left: list[dict[tuple[int, int], list[int]]] = [{} for _ in range(most + 1)]
    filled = 0  # bit t: some sequence has t tokens left
    sequences, offsets, count = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        cost = length * length
        best, chosen = float("inf"), None
        rest = filled >> length
        tokens = length
        while rest:
            step = (rest & -rest).bit_length()
            tokens, rest = tokens + step - 1, rest >> step
            spare = by_tokens * ((tokens - length) / most) ** 2
            if spare >= best:
                break
            for d, a in left[tokens]:
                if d and a >= cost:
                    norm = spare + by_documents * ((d - 1) / documents) ** 2 + by_attention * ((a - cost) / attention) ** 2
                    if norm < best:
                        best, chosen = norm, (tokens, d, a)
            tokens += 1
        if chosen is None:
            sequence, state = count, (most, documents, attention)
            count += 1
        else:
            state = chosen
            same = left[state[0]][state[1:]]
            sequence = same.pop()
            if not same:
                del left[state[0]][state[1:]]
                if not left[state[0]]:
                    filled ^= 1 << state[0]
        sequences[i], offsets[i] = sequence, most - state[0]
        remaining = state[0] - length
        if remaining:
            left[remaining].setdefault((state[1] - 1, state[2] - cost), []).append(sequence)
            filled |= 1 << remaining
    return sequences, offsets, count


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), end_token: int = 0
) -> DataFrame:
    """Place of every piece of every document: sequence_id and the offset there.

    A NULL or empty text is its end token alone. Repeated rows are packed each.
    Columns other than doc_id and text are not read. Pieces are dealt out evenly
    by a hash and packed in lots of bounded size, so tasks need little memory
    however many documents there are; a repeated task packs alike.
    """
    pieces = token_pieces(documents, tokenizer, capacity.tokens, end_token)
    pieces = stored(pieces, "pieces")
    mixed = F.xxhash64("doc_id", "piece", "start", "ids_crc32")
    # Every lot leaves a sequence or so part-filled, so there are no more lots than memory asks for.
    tasks = max(1, -(-pieces.count() // LOT))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = TaskContext.get().partitionId() << 36
        for lot in _lots(batches):
            sequences, offsets, count = best_fit(lot.column("length").to_numpy(), capacity)
            yield from (
                lot.append_column("sequence_id", pa.array(sequences + following))
                .append_column("offset", pa.array(offsets))
                .to_batches()
            )
            following += count

    return (
        pieces.repartition(tasks, mixed)
        .sortWithinPartitions(mixed, "doc_id", "piece", "ids_crc32")
        .mapInArrow(pack, f"{_PIECES}, sequence_id long, offset long")
    )


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= 2 * LOT:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)
