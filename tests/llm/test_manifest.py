"""Manifests against trees built one by one."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from civicrank.llm.manifest import folded, merkle_manifest, proof_digest, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``leaves`` and, for each leaf, the digests beside its way."""
    ways = [[] for _ in leaves]
    under = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        above, groups = [], []
        for at in range(0, len(leaves), 3):
            run = leaves[at : at + 3]
            for k, members in enumerate(under[at : at + 3]):
                for i in members:
                    ways[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(digest("".join(run)))
            groups.append(sum(under[at : at + 3], []))
        leaves, under = above, groups
    return leaves[0], ways


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    leaf = lambda row: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        members = sorted([((r[0] is not None, r[0] or 0, leaf(r)), r) for r in rows if r[1] == source], key=lambda m: m[0])
        trees.append((members, *plain_tree([m[0][2] for m in members])))
    root, ways = plain_tree([t[1] for t in trees])
    return [
        (row[0], key[2], subroot, root, digest("".join(a + b for a, b in way + over)))
        for (members, subroot, own), over in zip(trees, ways, strict=True) for (key, row), way in zip(members, own, strict=True)
    ]


def made_up_rows(counts: dict) -> list[tuple]:
    rng = random.Random(1)
    rows = []
    for source, n in counts.items():
        for _ in range(n):
            text = rng.choice([None, "", "é\n" * rng.randrange(5), f"text {rng.random()}"])
            rows.append((rng.choice([None, len(rows), 7, -3]), source, rng.choice([None, "en"]), None if text is None else len(text), text, "x"))
    rng.shuffle(rows)
    return rows + rows[: len(rows) // 20]  # a few rows twice


@pytest.mark.parametrize("counts", [
    {"one": 1}, {"a": 2}, {None: 1, "": 1}, {None: 2, "b": 95, "a": 1, "é": 10, "z": 3}, {f"s{i}": 1 + i % 4 for i in range(11)},
], ids=["one row", "one source", "two rows", "uneven", "many sources"])
def test_manifest_equals_plain_trees(spark, counts):
    rows = made_up_rows(counts)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle_manifest(docs, carried=["lang"])
    got = found.select("doc_id", "leaf", "subroot", "root", proof_digest(), folded("leaf").alias("folded"), "lang").collect()
    assert sorted([tuple(r[:5]) for r in got], key=str) == sorted(plain_manifest(rows), key=str)
    assert all(r.folded == r.root for r in got)


def test_changed_rows_lead_elsewhere(spark):
    docs = spark.createDataFrame(made_up_rows({"a": 20, "b": 5}), SCHEMA)
    changed = row_digest(["doc_id", "source", "lang", "n_chars", F.concat("text", F.lit("."))])
    found = merkle_manifest(docs.withColumn("changed", changed).withColumn("whole", F.col("text").isNull()), carried=["changed", "whole"])
    assert all((r[0] == r[1]) == r[2] for r in found.select(folded("changed"), "root", "whole").collect())


def test_empty_table(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
