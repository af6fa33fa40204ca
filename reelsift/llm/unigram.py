"""Token counts under a unigram vocabulary, worked out on a trie of words.

The best split of a word into pieces is found from left to right, so it is
shared by all words that begin alike. Distinct words of a batch form a trie;
every node is scored once, level by level, from the nodes above it.

Files made by pair merging hold ranks of pieces instead of probabilities, so
these are taken from the corpus: how often the file's own encoder uses each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.wordarrays import Block, distinct
from reelsift.llm.wordtokens import ChunkTable

#: Stands for a space in the vocabulary.
SPACE = "▁"

# Class of each byte: 0 white space other than a space, 1 a space, 2 part of a word.
_KIND = np.full(256, 2, np.uint8)
_KIND[9:14] = 0
_KIND[32] = 1
_WHITE = " \t\n\v\f\r"

#: Texts looked at together. Corpora of ever new words make each batch's working arrays large.
_TEXTS = 1000


def text_chunks(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts that begin with a space into words with the space before them, further spaces, and other white space."""
    kind = _KIND[block.data]
    edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    led = (kind[edges] == 2) & (kind[edges - 1] == 1)
    starts = distinct(np.concatenate([edges - led, block.offsets[:-1]]))
    starts = starts[starts < len(kind)]
    return np.searchsorted(block.offsets, starts, "right") - 1, starts, np.append(starts[1:], len(kind))


def _led(texts: pa.Array) -> pa.Array:
    """Texts with a space in front, as the vocabulary takes them; empty ones stay empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    return pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, _TEXTS):
            yield batch.slice(first, _TEXTS)


def vocabulary_pieces(model) -> list[int]:
    """Ids of the pieces that are text, most frequent first."""
    return [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def _encoded(model, chunks: list[str]) -> list[np.ndarray]:
    """Piece ids of chunks. The encoder puts a space before every text, which a chunk has already or mustn't get."""
    led = [c.startswith(" ") for c in chunks]
    found = model.encode([c[1:] if x else "\n" + c for c, x in zip(chunks, led, strict=True)], num_threads=1)
    space = [model.piece_to_id(SPACE)]
    return [np.array((ids or space) if x else ids[2:], np.uint32) for ids, x in zip(found, led, strict=True)]


def piece_counts(documents: DataFrame, path: str) -> DataFrame:
    """`piece` (its id) and `n`, how often the encoder of a SentencePiece file uses it over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        table = ChunkTable(lambda chunks: _encoded(model, chunks), text_chunks)
        total = np.zeros(model.get_piece_size(), np.int64)
        for batch in _parts(batches):
            for _, ids, _ in table.texts(_led(batch.column("text"))):
                total += np.bincount(ids, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    return documents.select("text").mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))


def piece_scores(documents: DataFrame, path: str) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece file in the corpus.

    Zipf's law over the order in the file counts as one further use of each
    piece on average, so pieces that the corpus lacks have a score too. The
    driver gets one number for each piece of the vocabulary.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = vocabulary_pieces(model)
    used = {r.piece: r.n for r in piece_counts(documents, path).collect()}
    harmonic = sum(1 / r for r in range(1, len(pieces) + 1))
    uses = [used.get(i, 0) + len(pieces) / (r * harmonic) for r, i in enumerate(pieces, 1)]
    total = math.log(sum(uses))
    return {model.id_to_piece(i): math.log(n) - total for i, n in zip(pieces, uses, strict=True)}


class TrieCounter:
    """Counts the pieces in the likeliest split of strings.

    A character that is no piece counts as one token for each of its UTF-8
    bytes, each less likely than any piece by a factor of e**10.
    """

    def __init__(self, vocabulary: dict[str, float]) -> None:
        pieces = list(vocabulary)
        data, starts, ends = _code_points(pieces)
        hashes = data.hashes(starts, ends)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.scores = np.array([vocabulary[p] for p in pieces])[order]
        self.longest = int((ends - starts).max())
        self.unknown = float(self.scores.min()) - 10

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each string; none may be empty."""
        data, starts, ends = _code_points([w.replace(" ", SPACE) for w in words])
        sizes = ends - starts
        start = np.repeat(starts, sizes)
        place = np.arange(len(data.data))
        # A node is a distinct beginning; it is worked out where it first occurs.
        _, first, node = np.unique(data.hashes(start, place + 1), return_index=True, return_inverse=True)
        depth = first - start[first] + 1
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        score = np.full(len(first), -np.inf)
        tokens = np.zeros(len(first), np.int64)
        width = 1 + (data.data >= 0x80).astype(np.int64) + (data.data >= 0x800) + (data.data >= 0x10000)
        for level, nodes in enumerate(levels):
            if not len(nodes):
                continue
            end = first[nodes]
            for size in range(1, min(level, self.longest) + 1):
                begin = end - size + 1
                piece = data.hashes(begin, end + 1)
                at = np.minimum(np.searchsorted(self.hashes, piece), len(self.hashes) - 1)
                known = self.hashes[at] == piece
                gain, more = np.where(known, self.scores[at], -np.inf), 1
                if size == 1:
                    gain = np.where(known, gain, self.unknown * width[end])
                    more = np.where(known, 1, width[end])
                above = node[begin - 1] if size < level else None
                total = gain + (score[above] if above is not None else 0.0)
                better = total > score[nodes]
                score[nodes[better]] = total[better]
                tokens[nodes[better]] = (more + (tokens[above] if above is not None else 0) + np.zeros(len(nodes), np.int64))[better]
        return tokens[node[ends - 1]]


def _code_points(strings: list[str]) -> tuple[Block, np.ndarray, np.ndarray]:
    data = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(s) for s in strings], dtype=np.int64)
    return Block(0, 1, data, np.array([0, len(data)])), np.append(0, ends[:-1]), ends


@lru_cache(maxsize=1)
def _chunk_counts(vocabulary: tuple[tuple[str, float], ...]) -> ChunkTable:
    """Tokens and words of chunks, kept for all tasks of a worker process."""
    counter = TrieCounter(dict(vocabulary))

    def count(chunks: list[str]) -> np.ndarray:
        return np.stack([counter.count(chunks), [c[-1] not in _WHITE for c in chunks]], 1)

    return ChunkTable(count, text_chunks)


def token_counts(documents: DataFrame, path: str, scores: dict[str, float] | None = None) -> DataFrame:
    """n_tokens and n_words of every document, from its whole text.

    `path` is a SentencePiece file that every executor can read. Unless `scores`
    of its pieces are given, they are taken from these documents. Words are runs
    without ASCII white space; white space itself counts as tokens too. A NULL
    or empty text has none. Repeated rows are counted each; columns other than
    doc_id and text are not read.
    """
    vocabulary = tuple((scores or piece_scores(documents, path)).items())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _chunk_counts(vocabulary)
        for batch in _parts(batches):
            for first, values, bounds in table.texts(_led(batch.column("text"))):
                total = np.zeros((len(values) // 2 + 1, 2), np.int64)
                np.cumsum(values.reshape(-1, 2), axis=0, out=total[1:])
                tokens, words = np.diff(total[bounds // 2], axis=0).T
                ids = batch.column("doc_id").slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(tokens), pa.array(words)], ["doc_id", "n_tokens", "n_words"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long, n_words long")
