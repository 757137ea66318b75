"""Repeated passages against a plain search for equal strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicrank.llm.repeats import common_prefixes, suffix_array, text_runs, without_repeats
from civicrank.llm.tables import saved


def plain_result(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    rows = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        rows.append((len(d), sum(gone), spans, bytes(c for c, g in zip(d, gone, strict=True) if not g)))
    return rows


def made_up_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = ["ba", "né", "日本", "du", "ke", "\0", "lo "]
    fresh = lambda n: "".join(rng.choice(words) for _ in range(n))
    passage, line = fresh(60), fresh(12)
    texts = [fresh(rng.randrange(80)) for _ in range(40)]
    texts += [fresh(rng.randrange(20)) + passage[rng.randrange(40) :] + fresh(rng.randrange(20)) for _ in range(40)]
    texts += [fresh(30) + line + fresh(30) for _ in range(40)]
    # Copies, periodic texts, empty and missing ones.
    return texts + [texts[3], texts[45], texts[45], "a" * 300, "abc" * 100, "ab" * 17, "", "", None, None, passage * 3]


@pytest.mark.parametrize("length,shard_bytes", [(24, 1_000_000), (24, 700), (40, 300), (7, 2000)])
def test_removes_what_a_plain_search_finds(spark, length, shard_bytes):
    texts = made_up_texts(length)
    # Ids are missing or shared in places, and the table has other columns.
    ids = [None if i % 11 == 0 else i // 2 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts, texts, strict=True)), "doc_id long, text string, runs string")
    got = without_repeats(docs, length, shard_bytes)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()]
    want = [(i, *r) for i, r in zip(ids, plain_result(texts, length), strict=True)]
    assert Counter(got) == Counter(want)


def test_a_common_passage_hands_on_few_windows_per_text(spark, monkeypatch):
    rng = random.Random(8)
    fresh = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = fresh(300)
    # Made-up texts: one passage in all of them, some copies, periodic ones.
    texts = [fresh(rng.randrange(90, 200)) + passage + fresh(rng.randrange(90, 200)) for _ in range(150)]
    texts += [texts[0], texts[1] + "x", passage[50:], passage * 2, "ab" * 400, fresh(30) * 20, None]
    made = []

    def counted(df, name):
        table = saved(df, name)
        made.append(table.count() if name == "repeated-windows" else 0)
        return table

    monkeypatch.setattr("civicrank.llm.repeats.saved", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = without_repeats(docs, 200, 10_000).collect()
    want = [(i, *r) for i, r in enumerate(plain_result(texts, 200))]
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want
    assert sum(made) < 30 * len(texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(docs).collect() == []


@pytest.mark.parametrize("text", [b"a", b"aaaaaaaaaaaaaaaaaaaaaaaaa", b"banana" * 9, bytes(40), bytes(range(256)) * 2])
def test_suffixes_and_prefixes(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = [0]
    for a, b in zip(order[:-1], order[1:], strict=True):
        x, y = text[a:], text[b:]
        shared.append(next((k for k in range(min(len(x), len(y))) if x[k] != y[k]), min(len(x), len(y))))
    assert common_prefixes(data, order).tolist() == shared


def test_long_texts_are_cut_where_equal_windows_stay_equal(monkeypatch):
    rng = random.Random(5)
    text = bytes(rng.randrange(97, 123) for _ in range(5000))
    anchors = lambda: [np.repeat(a, np.diff(np.append(s, len(text) - 49))) for a, s, _ in text_runs([text], 50)][0]
    whole = anchors()
    monkeypatch.setattr("civicrank.llm.repeats.SLICE_BYTES", 300)
    assert (anchors() == whole).all()
