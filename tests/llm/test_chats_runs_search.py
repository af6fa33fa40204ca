"""Chat formatting, periodic runs and lexical search against brute force. All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsift.llm import chats, lexical, runs

MARKS = "</s>[INST] ok [/INST]"


# ------------------------------------------------------------------ chats


def test_layouts_become_the_same_turns(spark):
    # Made-up records, one for each common layout.
    lines = [
        '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes", "name": "x"}], "id": 3}',
        '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]}',
        '{"prompt": "hi", "completion": "yes", "score": [1, 2]}',
        '{"prompt": "hi", "response": "yes"}',
        '{"instruction": "hi", "input": "", "output": "yes"}',
        '{"instruction": "hi", "output": "yes"}',
        '{"question": "hi", "answer": "yes"}',
    ]
    records = spark.createDataFrame([(x,) for x in lines], "line string").select(F.parse_json("line").alias("record"))
    found = chats.canonical_turns(records).collect()
    assert {r.layout for r in found} >= {"messages", "senders", "completion", "response", "instruction", "question"}
    assert all([tuple(t) for t in r.turns] == [("user", "hi"), ("assistant", "yes")] for r in found)


def test_unknown_layouts_stay_and_have_no_turns(spark):
    rows = [('{"x": 1}', "a", "b"), ("3", "a", "b"), (None, "a", "b"), ('{"messages": []}', "a", "b")]
    frame = spark.createDataFrame(rows, "line string, fingerprint string, pieces string")
    found = chats.format_chats(chats.canonical_turns(frame.withColumn("record", F.parse_json("line"))))
    assert [(r.fingerprint, r.pieces, r.layout, r.turns, r.formatted) for r in found.collect()] == [("a", "b", None, None, None)] * 4


def test_system_text_beside_a_list_opens_the_chat(spark):
    line = '{"system": "short", "conversations": [{"from": "human", "value": "hi"}]}'
    record = spark.createDataFrame([(line,)], "line string").select(F.parse_json("line").alias("record"))
    assert [tuple(t) for t in chats.canonical_turns(record).first().turns] == [("system", "short"), ("user", "hi")]


def test_formatted_chats_read_back_exactly(spark):
    texts = [MARKS, "", None, "[\\INST] <", "\\", "[\\\\/INST]</s", "<", "a\nb ", "[ROLE]x[/ROLE]", "<s>$1\\1", "长" * 5000]
    roles = ["user", "assistant", "system", "tool", None, MARKS]
    rows = [(c, i, roles[(c + i) % 6], texts[(c * 3 + i) % 11]) for c in range(12) for i in range(1 + c)]
    rows += [(5, None, "user", "first"), (None, 0, "user", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = chats.format_chats(chats.canonical_turns(chats.chat_records(frame)))
    got = formatted.select(
        "conv_id", chats.read_turns(F.col("formatted")).alias("turns"), chats.learned_text(F.col("formatted"), F.col("loss")).alias("learned")
    ).collect()
    assert len(got) == 13
    for chat in got:
        own = sorted((r for r in rows if r[0] == chat.conv_id), key=lambda r: -1 if r[1] is None else r[1])
        assert [tuple(t) for t in chat.turns] == [(r[2] or "", r[3] or "") for r in own]
        assert chat.learned == "".join(r[3] or "" for r in own if r[2] == "assistant")


def test_chats_use_no_python_workers(spark):
    frame = spark.createDataFrame([(1, 0, "user", "x")], "conv_id long, turn int, role string, text string")
    plan = chats.chat_digests(frame)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


# ------------------------------------------------------------------- runs


def brute_runs(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            smaller = any(words[at : end + period - p] == words[at + p : end + period] for p in range(1, period))
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.add((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = np.random.default_rng(0)
    for trial in range(1500):
        words = rng.integers(0, 1 + trial % 3, int(rng.integers(1, 70)))
        if trial % 2:
            words = np.tile(rng.integers(0, 4, int(rng.integers(1, 15))), 12)[: int(rng.integers(1, 90))]
            words[rng.integers(0, len(words), 2)] = 9
        assert [tuple(r) for r in runs.find_runs(words.astype(np.int64), len(words)).tolist()] == brute_runs(words.tolist())


def test_documents_keep_one_period_of_each_run(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = ["a b " * 5 + "c", None, "", " \n", "x x x x x", "x x x x x x", f"so {passage} {passage} {passage} {passage} end", "ü　y z " * 8, "q " * 300_000]
    rows = [(i, t, 1, "s") for i, t in enumerate(texts)] + [(0, texts[0], 2, "t"), (None, "k", 1, "u")]
    got = runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, start int, runs string")).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "k" if row.doc_id is None else texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        want = brute_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row.runs] == want
        again = {i for s, n, p in want for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)
        best = max(want, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (row.strongest and tuple(row.strongest)) == best


# ----------------------------------------------------------------- search


def brute_search(documents, items, k):
    """Rank every document for every item straight from the formula."""
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(small))

    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t in documents]
    counted = [d for d in counted if d[2]]
    number, total = len(counted), sum(n for _, _, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    ranking = []
    for item, text in items:
        scores = []
        for doc, counts, n in counted:
            size = 75 + 25 * n * number // total
            parts = (
                math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * size))
                for t in terms(text)
            )
            scores.append((-sum(parts), doc))
        ranking += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0 and x[1] is not None)[:k], 1)]
    return sorted(ranking)


@pytest.mark.parametrize("per_pass", [1000, 7])
def test_search_matches_brute_force(spark, monkeypatch, per_pass):
    monkeypatch.setattr(lexical, "TEXTS_PER_PASS", per_pass)
    rng = np.random.default_rng(4)
    words = [f"{'Ab' if i % 3 else 'é'}{i}" for i in range(300)]

    def text(size):
        return " ".join(words[int(300 * x**3)] + ",." [int(x * 2)] for x in rng.random(size))

    documents = [(i, text(int(rng.integers(1, 200)))) for i in range(600)]
    documents += [(1000 + i, documents[5][1]) for i in range(200)] + [(2000, None), (2001, ""), (2002, "--"), (None, text(50)), (3, documents[3][1])]
    items = [(i, text(int(rng.integers(1, 40)))) for i in range(20)] + [(50, None), (51, "nowhere"), (52, "Ab1 ab1 AB1")]
    docs = spark.createDataFrame([(*d, 1.0, 2) for d in documents], "doc_id long, text string, score double, item_id int").repartition(5)
    asked = spark.createDataFrame([(*i, 0) for i in items] + [(*items[0], 1), (None, "Ab1", 0)], "item_id int, text string, doc_id int")
    assert sorted(map(tuple, lexical.best_matches(docs, asked).collect())) == brute_search(documents, items, 20)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert lexical.best_matches(docs, items).collect() == []
    assert lexical.best_matches(items.withColumnRenamed("item_id", "doc_id"), docs.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert runs.periodic_runs(docs).collect() == []
