"""The corpus pipeline stage by stage, and operators on empty tables and
against plain versions.  All texts are made up."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from civicrank.llm import chat, dedup_lines, html_text, neighbours, repeats, similar_sets, toxicity
from tests.llm.test_operators import TOKENIZER

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, rows long"
STAGES = dict(corpus_pipeline.STAGES)


WORDS = "river market school garden bridge winter council music paper window morning village harbour teacher summer letter".split()


def article(seed: int, sentences: int = 12) -> str:
    """Prose of random words, without repeated passages."""
    random = np.random.default_rng(seed)
    return "\n".join(f"The {' '.join(random.choice(WORDS, 11))} was open." for _ in range(sentences))


def documents(spark):
    notice = "This notice about opening hours stands on every page of the town."
    rows = [(i, f"{notice}\n{article(i)}", "en", f"site{i % 6}") for i in range(24)]
    rows += [(100 + i, rows[i][1], "en", "site0") for i in range(3)]  # copies
    rows += [(200, rows[5][1] + " One more sentence.", "en", None)]  # a near copy
    rows += [(300, None, None, None), (301, "", "en", "site1"), (302, "menu | home | login\n" * 30, "en", "site2"), (None, article(77), "en", "site3")]
    return spark.createDataFrame([(*r, len(r[1] or ""), k) for k, r in enumerate(rows)], DOCUMENTS)


def test_each_stage_does_its_work(spark, scratch):
    docs, kept = documents(spark), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        if name != "packing":
            assert result.schema.names == docs.schema.names
        docs = corpus_pipeline.saved(result, "stage-test")
        kept[name] = docs.collect()
    ids = lambda name: Counter(r.doc_id for r in kept[name])
    clean = [*range(24), 100, 101, 102, 200, None]
    assert ids("quality rules") == ids("line dedup") == Counter(clean)
    notice = "This notice about"
    assert [r.doc_id for r in kept["line dedup"] if r.text.startswith(notice)] == [0]
    assert all(r.n_chars == len(r.text) for r in kept["line dedup"])
    # The first document has the notice that its copy has lost; they stay near copies.
    assert ids("near duplicates") == Counter([*range(24), None])
    words = {r.doc_id: len(r.text.split()) for r in kept["near duplicates"]}
    taken = sum(len(r.text.split()) for r in kept["source mixing"])
    assert taken == pytest.approx(1.5 * sum(words.values()), rel=0.1) and max(ids("source mixing").values()) <= 2
    places = defaultdict(list)
    for r in kept["packing"]:
        assert len(r.token_ids) == r.length
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *[n for _, n in own[:-1]]]).tolist() and sum(own[-1]) <= 4096
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert sum(r.length for r in kept["packing"]) == sum(len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in kept["source mixing"])


@pytest.mark.parametrize("name", STAGES)
def test_stages_on_empty_tables(spark, name):
    assert STAGES[name](spark, spark.createDataFrame([], DOCUMENTS), "").collect() == []


def test_operators_on_empty_tables(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    assert similar_sets.near_duplicates(docs).collect() == []
    assert repeats.without_repeats(docs).collect() == []
    assert chat.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
    vectors = neighbours.usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    assert neighbours.nearest(vectors, neighbours.saved(neighbours.index_vectors(vectors), "no-vectors")).collect() == []


def test_unlabelled_texts_get_a_score(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(documents(spark).dropna(subset="doc_id"), labels).collect())


@pytest.mark.parametrize("seed", range(2))
def test_spread_lines_against_plain_counts(spark, seed):
    random = np.random.default_rng(seed)
    lines = [f"{'  ' * (i % 2)}common line{'  ' if i % 3 else ' '}number {i}" for i in range(30)] + ["too short", ""]
    rows = [(i, "\n".join(lines[k] for k in random.integers(0, 32, random.integers(1, 9))), f"s{random.integers(12)}") for i in range(80)]
    sites, first = defaultdict(set), {}
    for doc, text, site in rows:
        for line in text.split("\n"):
            key = " ".join(line.split())
            sites[key].add(site)
            first.setdefault(key, doc)
    spread = {key for key, own in sites.items() if len(own) >= 5 and len(key.split()) >= 3}
    want = {doc: "\n".join(x for x in text.split("\n") if " ".join(x.split()) not in spread or first[" ".join(x.split())] == doc) for doc, text, _ in rows}
    got = dedup_lines.drop_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == want and len(spread) > 5
