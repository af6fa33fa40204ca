"""The whole corpus pipeline, also where labels say nothing, and texts built to share a hash. All rows are made up."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from reelsift.llm import bpe, labelled, neardup, packing, quality, toxicity
from reelsift.llm.queries import tokenizer_file

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, unnamed_text int"
WORDS = "river stone lamp garden yellow morning quiet paper window bridge forest market silver music winter".split()


def prose(seed: int, size: int = 120) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j}" for i, j in zip(rng.integers(0, 15, size), rng.integers(0, 9, size), strict=True))


@pytest.fixture(scope="module")
def documents(spark):
    texts = [prose(i) for i in range(60)] + [prose(0) + " and one more", prose(1), "", None]
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), f"k{i}", i) for i, t in enumerate(texts)], COLUMNS)


LABELS = {
    "none": [],
    "one kind": [(i, 1, 1) for i in range(60)],
    "held out": [(i, i % 2, i % 2) for i in range(60) if zlib.crc32(str(i).encode()) % 4 == 2],
}


@pytest.mark.parametrize("rows", LABELS.values(), ids=LABELS)
def test_no_document_is_dropped_for_want_of_labels(spark, documents, rows, tmp_path):
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    # Of the two groups of alike texts, the first document stays.
    assert set(packed.doc_id) == set(range(64)) - {60, 61}
    assert {r.score > 0.5 for r in toxicity.toxicity_scores(documents, toxicity.fit_toxicity(documents, labels)).collect()} == {False}
    assert {r.score > 0.5 for r in quality.quality_scores(documents, quality.fit_quality(documents, labels)).collect()} == {True}


def test_toxic_and_poor_documents_are_dropped(spark, tmp_path):
    def text(i: int) -> str:
        return prose(i) + (" you horrid gronk" if i % 5 == 0 else "") + (" buy buy buy now!!!" * 5 if i % 5 == 1 else "")

    rows = [(i, text(i), "en", "s", 0, "", 0) for i in range(600)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 5 != 1), int(i % 5 == 0)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    clean = {i for i in range(600) if i % 5 > 1}
    assert len(left - clean) <= 2 and len(clean - left) <= 6


def test_columns_of_any_name_survive_deduplication(spark, documents):
    rows = neardup.without_near_duplicates(documents).collect()
    assert {(r.doc_id, r.kept, r.unnamed_text) for r in rows} == {(i, f"k{i}", i) for i in set(range(64)) - {60, 61}}


def colliding() -> tuple[str, str]:
    """Two words with equal polynomial hashes modulo 2 ** 64, whatever the base (Thue-Morse strings)."""
    a, b = "a", "b"
    for _ in range(11):
        a, b = a + b, b + a
    return a, b


def test_words_built_to_collide_keep_their_own_ids(spark):
    from tokenizers import Tokenizer

    texts = [f"x {w} y" for w in colliding()]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for row in bpe.encode_and_decode(frame, tokenizer_file("word_bpe_49k.json")).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for row in packing.pack_documents(frame, tokenizer_file("byte_bpe_50k.json")).collect():
        ids = [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]
        assert (row.length, row.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_pieces_match_the_library_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library, size = Tokenizer.from_file(path), 64
    texts = [prose(i, 1 + i % 90) for i in range(800)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    rows = packing.pack_documents(frame, path, packing.Capacity(tokens=size)).collect()
    want, tokens = set(), 0
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        tokens += len(ids)
        first = len(ids) % size or size
        cuts = [0, *range(first, len(ids) + 1, size)]
        want |= {(i, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))}
    assert {tuple(r)[:5] for r in rows} == want and len(rows) == len(want)
    assert len({r.sequence_id for r in rows}) <= 1.01 * tokens / size + 1


def test_held_out_documents_are_a_fixed_quarter(spark):
    ids = spark.range(4000)
    got = {r.id for r in ids.where(labelled.held_out(ids.id)).collect()}
    assert got == {i for i in range(4000) if zlib.crc32(str(i).encode()) % 4 == 2}
