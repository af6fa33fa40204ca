"""Corpus operators against brute force, the tokenizers library and planted cases.

All texts here are made up for the tests, abusive words included.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelsift.llm import bpe, labelled, licenses, neardup, neighbours, packing, quality, repetition, toxicity, unigram, url_rules
from reelsift.llm.bagminhash import signatures
from reelsift.llm.notices import NOTICES
from reelsift.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, bucket int"
WORDS = "river stone lamp garden yellow morning quiet paper window bridge forest market silver music winter".split()


def prose(seed: int, size: int = 120) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j}" for i, j in zip(rng.integers(0, 15, size), rng.integers(0, 9, size), strict=True))


ODD = [None, "", " \n\t ", "one", "a b\na b\na b", "é ü　x\u0085y  z", "ab" * 3000, "<|endoftext|> x<|startoftext|>", prose(1, 20_000)]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows, a repeated row, a NULL id, and columns whose names the operators use themselves."""
    texts = ODD + [prose(i) for i in range(2, 12)] + [prose(2)]
    rows = [(i, t, "en", "s", 0, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[10], (None, prose(3), None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(frame):
    return [(r.doc_id, r.text or "") for r in frame.collect()]


def test_bpe_matches_library(documents, empty):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)

    def expected(doc_id, text):
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        return doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(decoded).hexdigest()

    want = Counter(expected(*d) for d in texts_of(documents))
    assert Counter(map(tuple, bpe.encode_and_decode(documents, path).collect())) == want
    assert bpe.encode_and_decode(empty, path).count() == 0


def test_packing_is_gapless_and_whole(documents, empty):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents, path, packing.Capacity(tokens=256)).toPandas()
    want = sum(len(library.encode(t, add_special_tokens=False).ids) + 1 for _, t in texts_of(documents))
    assert rows.length.sum() == want
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= 256
    assert rows.sequence_id.nunique() <= want / 256 + 3 + 8
    assert packing.pack_documents(empty, path).count() == 0


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(0).integers(1, 100, 400)
    capacity = packing.Capacity(tokens=100, documents=3, attention=9800)
    sequences, _, count = packing.best_fit(lengths[lengths < 99], capacity)
    used = lengths[lengths < 99]
    assert np.bincount(sequences).max() <= 3
    assert np.bincount(sequences, used).max() <= 100
    assert np.bincount(sequences, used**2).max() <= 9800
    assert count == sequences.max() + 1


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated)


def test_repetition_counts(documents, empty):
    got = Counter(tuple(r)[:6] for r in repetition.repetition_rules(documents).collect())
    assert got == Counter((i, *brute_counts(t)) for i, t in texts_of(documents))
    assert repetition.repetition_rules(empty).count() == 0


def test_longest_repeats_match_brute_force():
    rng = np.random.default_rng(3)
    for size, kinds in ((1, 1), (2, 1), (40, 2), (60, 3), (50, 1)):
        symbols = rng.integers(0, kinds, size).astype(np.uint64)

        def common(i, j):
            n = 0
            while max(i, j) + n < size and symbols[i + n] == symbols[j + n]:
                n += 1
            return n

        want = [max((common(i, j) for j in range(size) if j != i), default=0) for i in range(size)]
        assert repetition.repeats_from(symbols).tolist() == want


def test_repeated_passage_drops_text(spark):
    passage = prose(50, 60)
    rows = [(1, prose(51, 100)), (2, f"{prose(52, 60)} {passage} {prose(53, 10)} {passage}")]
    kept = {r.doc_id: r.kept for r in repetition.repetition_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: True, 2: False}


def test_piece_counts_match_encoder(documents, empty):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    want = Counter(i for _, t in texts_of(documents) for i in library.encode(t))
    assert {r.piece: r.n for r in unigram.piece_counts(documents, path).collect()} == want
    assert unigram.piece_counts(empty, path).count() == 0


def test_token_counts_match_brute_force(documents, empty):
    path = tokenizer_file("piece_bpe_32k.model")
    vocabulary = unigram.piece_scores(documents, path)
    unknown = min(vocabulary.values()) - 10

    def tokens(word):
        word, best = word.replace(" ", "▁"), [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = []
            for size in range(1, min(end, 50) + 1):
                piece = word[end - size : end]
                score, count = best[end - size]
                if piece in vocabulary:
                    options.append((score + vocabulary[piece], -size, count + 1))
                elif size == 1:
                    options.append((score + unknown * len(piece.encode()), -size, count + len(piece.encode())))
            score, _, count = max(options)
            best.append((score, count))
        return best[-1][1]

    def expected(doc_id, text):
        # A word takes the space before it along; other white space stands by itself.
        chunks = Counter(re.findall(r" ?[^\x20\x09-\x0D]+| +(?= [^\x20\x09-\x0D])| +|[\x09-\x0D]+", " " + text if text else ""))
        return doc_id, sum(n * tokens(c) for c, n in chunks.items()), len(re.findall(r"[^\x20\x09-\x0D]+", text))

    assert Counter(map(tuple, unigram.token_counts(documents, path).collect())) == Counter(expected(*d) for d in texts_of(documents))
    assert unigram.token_counts(empty, path).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    elements = rng.integers(0, 1 << 62, 50).astype(np.uint64)
    x, y = rng.integers(1, 9, 50), rng.integers(1, 9, 50)
    found = signatures(np.repeat([0, 1], 50), np.tile(elements, 2), np.concatenate([x, y]), 3, 20_000)
    assert (found[0] == found[1]).mean() == pytest.approx(np.minimum(x, y).sum() / np.maximum(x, y).sum(), abs=0.02)
    assert not found[2].any()


def test_near_duplicate_links_away_from_centres(spark, monkeypatch):
    """Made-up variants of one text, many of them just under or over the limit, against all pairs."""
    monkeypatch.setattr(neardup, "BLOCK", 20)
    random = np.random.default_rng(5)
    base = [f"w{n}" for n in random.integers(0, 5000, 300)]
    texts = []
    for n in range(120):
        words = list(base)
        for at in random.choice(300, 1 + n % 7, replace=False):
            words[at] = f"v{n}x{at}"
        texts.append(" ".join(words))
    sets = neardup._counted(pa.array(texts))
    group = list(range(len(texts)))
    for x in range(len(texts)):
        for y in range(x):
            if group[x] != group[y] and neardup.overlap(sets[x], sets[y]) >= 0.8:
                old, new = max(group[x], group[y]), min(group[x], group[y])
                group = [new if g == old else g for g in group]
    found = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert 1 < len(set(group)) < len(texts)
    assert {r.doc_id: r.group_id for r in found.collect()} == dict(enumerate(group))


def test_near_duplicates(spark, documents, empty):
    base = prose(70, 200).split()
    near = [*base[:100], "changed", *base[101:]]
    rows = [(100, " ".join(base)), (101, " ".join(near)), (102, " ".join(base).upper()), (103, prose(71, 200)), (104, " ".join(base[:90]))]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in found.collect()} == {100: 100, 101: 100, 102: 100, 103: 103, 104: 104}
    odd = neardup.near_duplicates(documents).collect()
    assert len(odd) == documents.count()
    groups = {r.doc_id: r.group_id for r in odd}
    assert groups.pop(19) == 9 and groups.pop(None) == 10
    assert all(a == b for a, b in groups.items())
    assert neardup.without_near_duplicates(documents).count() == 19
    assert neardup.near_duplicates(empty).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [0.0] * 8), (1200, [float("nan")] * 8), (1300, [None] * 8), (None, [1.0] * 8), (1400, [1.0] * 5), (1500, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 100 == 0).toPandas()
    assert set(found.query_id) == {0, 100, 200, 300, 400, 500}
    exact = vectors.astype(np.float64)
    hits = 0
    for query, rows in found.sort_values("rank").groupby("query_id"):
        gaps = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(600), gaps)) if i != query][:10]
        assert rows.score.tolist() == gaps[rows.vec_id].tolist()
        hits += len(set(order) & set(rows.vec_id))
    assert hits >= 54
    assert neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_near_ties_far_from_the_origin_keep_their_order(spark):
    rng = np.random.default_rng(5)
    vectors = (1000 + rng.integers(0, 3, size=(3000, 6)) * 2.0**-10).astype(np.float32)
    frame = spark.createDataFrame(pa.table({"vec_id": np.arange(3000), "embedding": list(vectors)}))
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") < 40).toPandas().sort_values("rank").groupby("query_id").score.agg(list)
    exact = vectors.astype(np.float64)
    scores = [np.sort(np.sqrt(((np.delete(exact, q, 0) - exact[q]) ** 2).sum(1)))[:10].tolist() for q in range(40)]
    assert sum(found[q] == scores[q] for q in range(40)) >= 36


def test_isolated_vectors_find_their_neighbours(spark):
    rng = np.random.default_rng(9)
    groups = np.repeat(rng.normal(size=(190, 16)), 30, axis=0) + rng.normal(size=(5700, 16)) * 0.01
    vectors = np.concatenate([rng.normal(size=(300, 16)), groups]).astype(np.float32)
    frame = spark.createDataFrame(pa.table({"vec_id": np.arange(6000), "embedding": list(vectors)}))
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") < 100).toPandas().groupby("query_id").vec_id.agg(set)
    exact, hits = vectors.astype(np.float64), 0
    for query in range(100):
        gaps = ((exact - exact[query]) ** 2).sum(1)
        hits += len(found[query] & set(np.argsort(gaps)[1:11].tolist()))
        assert len(found[query]) == 10
    assert hits >= 930


def test_licenses(spark, documents, empty):
    rows = [(1, f"{prose(80, 300)} released under the  MIT license\n{prose(81)}"), (2, "Licensed under CC BY-NC 4.0"), (3, "released under the sun")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "MIT"), (2, "CC-BY-NC-4.0")}
    assert licenses.find_licenses(documents).count() == licenses.find_licenses(empty).count() == 0
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


def test_reserved_rights_are_found(spark):
    rows = [(1, f"{prose(82, 300)}\nAll rights reserved.\n{prose(83)}"), (2, "all rights of way, reserved seats")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [(r.doc_id, r.license) for r in found.collect()] == [(1, "All-Rights-Reserved")]


def test_notices_that_repeat_word_pairs_are_found_whole(spark):
    long = " ".join(f"the licensee may {word} the work and the licensee may" for word in prose(84, 60).split())
    notices = {"long": long, "short": "All rights reserved."}
    rows = [(at, f"{prose(85, 400 + at)}\n{long}\n{prose(86)} all rights reserved") for at in range(0, 900, 90)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    assert {(r.doc_id, r.license, r.containment) for r in found} == {(at, name, 1.0) for at, _ in rows for name in notices}


def test_usual_licence_texts_and_headers_are_found(spark):
    mit, bsd = (max(NOTICES[name], key=len) for name in ("MIT", "BSD"))
    gnu = """This program is free software: you can redistribute it and/or modify
        # it under the terms of the GNU {}General Public License as published by
        # the Free Software Foundation, either version {} of the License, or
        # (at your option) any later version."""
    texts = {
        f"MIT License\n\nCopyright (c) 1999 A. Writer\n{mit}": {"MIT"},
        bsd.replace("THE COPYRIGHT HOLDERS AND", "EXAMPLE LTD. AND ITS").replace("the copyright holder", "Example Ltd."): {"BSD"},
        "Licensed under the MIT License": {"MIT"},
        gnu.format("", "3"): {"GPL-3.0"},
        gnu.format("", "2"): {"GPL-2.0"},
        gnu.format("Lesser ", "2.1"): {"LGPL-2.1"},
        gnu.format("Affero ", "3"): {"AGPL-3.0"},
        "To the extent possible under law, A. Writer has waived all copyright and related or neighboring rights to Poems.": {"CC0-1.0"},
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0"},
        mit[: len(mit) // 2]: set(),
        "The work was done under the terms of the contract, version 3 of the plan": set(),
    }
    rows = [(at, f"{prose(87, 150 + at)}\n{text}\n{prose(88)}") for at, text in enumerate(texts)]
    found = {at: set() for at, _ in rows}
    for row in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[row.doc_id].add(row.license)
    assert list(found.values()) == list(texts.values())


def test_url_verdicts(spark):
    urls = [
        None, "", "no scheme", "http://", "http://COM/x", "http://a.com?x/y", "https://www.example.com/en/1#top", "http://m.example.com/en/2",
        "http://example.com/en", "http://notexample.com/en/", "http://x.net/es/1", "http://net/fr/?q", "http://x.net", "ftp://h.org/a?b", "http://xcom/",
    ]
    rows = [(i % 12, u, "html", "k") for i, u in enumerate(urls * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, share string")
    con = duckdb.connect()
    con.register("pages", pages.select("page_id", "url").toPandas())
    want = Counter(con.execute(url_rules.URL_VERDICTS_SQL).fetchall())
    assert Counter(map(tuple, url_rules.judge_urls(pages).collect())) == want
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_on_held_out_documents(spark, documents, empty, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    texts, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    fit, score, features = {
        "quality": (quality.fit_quality, quality.quality_scores, quality.ngram_features),
        "toxic": (toxicity.fit_toxicity, toxicity.toxicity_scores, toxicity.term_features),
    }[label]
    model = fit(texts, labels)
    judged = score(texts, model).where("held_out").join(labels, "doc_id").toPandas()
    assert (judged.predicted == judged[label]).mean() > 0.95
    assert score(documents, model).where("score BETWEEN 0 AND 1").count() == documents.count()
    assert labelled.accepted(documents, features, model, least=0.0).count() == documents.count()
    untrained = fit(empty, labels)
    assert score(empty, untrained).count() == 0
