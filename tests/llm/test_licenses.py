"""Licence passages against weighing every passage of made-up texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from civicrank.llm import licenses

# Made-up templates, with repeated bigrams.
TEMPLATES = (("A", "a b a b c"), ("B", "b c d"), ("C", "d d d a b c a b"), ("D", "e a"))


def dice(a: Counter, b: Counter) -> float:
    return 2 * (a & b).total() / (a.total() + b.total())


def all_passages(text: list[str], min_dice: float):
    """Findings by comparing each template with every passage."""
    found = []
    for k, (_, template) in enumerate(TEMPLATES):
        words = template.split()
        own = Counter(zip(words, words[1:], strict=False))
        passages = [(dice(Counter(zip(text[i:j], text[i + 1 : j + 1], strict=True)), own), -i, j) for i in range(len(text)) for j in range(i + 1, len(text))]
        score, first, last = max(passages)
        if score >= min_dice:
            found.append((k, score, -first, last))
    found.sort(key=lambda f: (-f[1], -(f[3] - f[2]), f[0]))
    kept = []
    for f in found:
        if all(f[3] < g[2] or f[2] > g[3] for g in kept):
            kept.append(f)
    return kept


@pytest.mark.parametrize("cells", [1, licenses.MOST_CELLS])
def test_best_passages(monkeypatch, cells):
    monkeypatch.setattr(licenses, "MOST_CELLS", cells)
    random, found = np.random.default_rng(3), 0
    for min_dice in (0.5, 0.8):
        known = licenses.Templates(TEMPLATES, min_dice)
        number = {w: i for i, w in enumerate(known.words.to_pylist())}
        for _ in range(300):
            text = random.choice(list("abcdex"), random.integers(2, 25), p=[0.25, 0.25, 0.2, 0.15, 0.05, 0.1]).tolist()
            want = all_passages(text, min_dice)
            assert known.find(np.array([number.get(w, -1) for w in text])) == want
            found += len(want)
    assert found > 100


def test_many_near_copies_in_one_text(spark):
    mit = licenses.TEMPLATES[4][1]
    text = "\n".join(mit.replace("free of charge", f"free of charge{i}") for i in range(1000)) + "\n" + mit
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = licenses.find_licenses(docs).collect()
    assert [(r.doc_id, r.license, r.dice) for r in rows] == [(1, "MIT", 1.0)]
    assert licenses.find_licenses(docs.limit(0)).collect() == []
