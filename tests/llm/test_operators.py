"""Each text operator against a plain version of itself, on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from civicrank.llm import chat, dedup_lines, html_text, licenses, mixing, neighbours, packing, quality, similar_sets, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"

# Made-up texts: nulls, blanks, odd spacing, other scripts, repeats.
ODD_TEXTS = [
    None, "", "  \n\t ", "One.", "A b c d.\nA b c d.\n\nA b c d.", "x " * 5000, "été Straße İstanbul ǅ don't it's 3rd #tag a_b <|endoftext|> end",
    "Same words here and there.\r\nSame words here and there.", "tab\tsep\x0bvt\x0cff\xa0nbsp  em", "日本語 テキスト。 emoji 🙂🙂",
]


def docs_of(spark, texts, **extra):
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [*ODD_TEXTS, ODD_TEXTS[6]]
    rows = packing.pack_documents(docs_of(spark, texts), TOKENIZER, sequence_tokens=64).collect()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length) for r in pieces] == [(k, min(64, len(ids) - k)) for k in range(0, len(ids), 64)]
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(np.array(ids[k : k + 64], "<u4").tobytes()) for k in range(0, len(ids), 64)]
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(empty(spark), TOKENIZER).count() == 0


def test_packing_keeps_ids_beside_missing_ones(spark):
    rows = [(2**60 + 1, "a b"), (None, "c"), (2**60 + 3, "d"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0 for r in packing.pack_documents(docs, TOKENIZER).collect())) == [0, 0, 2**60 + 1, 2**60 + 3]


def test_packing_returns_ids_of_large_vocabularies(spark):
    small, large = ({r.doc_id: r.token_ids for r in packing.pack_documents(docs_of(spark, ODD_TEXTS), TOKENIZER, 100_000, end, with_ids=True).collect()} for end in (1, 70_000))
    assert {i: ids[:-1] for i, ids in small.items()} == {i: ids[:-1] for i, ids in large.items()}
    assert {ids[-1] for ids in small.values()} == {1} and {ids[-1] for ids in large.values()} == {70_000}


def test_pipeline_sequences_hold_the_texts_token_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    # One doc_id with equal rows and a shortened one, as a mix makes them.
    rows = [(1, "some words of a text"), (1, "some words of a text"), (1, "some words"), (2, "long text " * 5000), (3, None)]
    got = corpus_pipeline.packing(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert all(r.length == len(r.token_ids) and r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) for r in got)
    assert len({(r.sequence_id, r.offset) for r in got}) == len(got)
    want = sorted((i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows)
    long_text = [k for r in sorted(got, key=lambda r: r.start) if r.doc_id == 2 for k in r.token_ids]
    assert sorted([(r.doc_id, r.token_ids) for r in got if r.doc_id != 2] + [(2, long_text)]) == want


def test_sum_of_squares_needs_few_sequences():
    # Like documents: mostly much shorter than a sequence.
    lengths = np.random.default_rng(1).exponential(250, 5000).astype(int).clip(1, 1000)
    sequence, _ = packing.place_pieces(lengths, 1000)
    assert np.bincount(sequence, lengths).max() <= 1000
    assert sequence.max() + 1 <= 1.02 * lengths.sum() / 1000


def brute_quality(text):
    text = text or ""
    words, seen, repeated_lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


def test_quality_measures_and_line_rules(spark):
    prose = "This is a sentence with enough words to stand on its own feet today. " * 1
    page = f"Home | News | About | Contact\n{prose}\nAnother line follows the first and tells of other things entirely, as prose does.\nWe use cookies to improve this site."
    texts = [*ODD_TEXTS, page]
    rows = {r.doc_id: r for r in quality.clean_lines(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_quality(text)
    assert rows[len(texts) - 1].text == "\n".join(page.split("\n")[1:3])
    assert rows[len(texts) - 1].kept and not rows[0].kept and rows[0].text is None
    assert quality.clean_lines(empty(spark)).count() == 0


def test_prose_may_mention_page_furniture(spark):
    article = "The council will read more of the report in May, and its privacy policy has been praised by people who sign up for the meetings. " + " ".join(f"Point {i} was then put to a vote." for i in range(20))
    menu = ["Read more.", "Sign up for our newsletter!", "By using this site you agree to our Terms of Service and Privacy Policy.", "Copyright Example Press. All rights reserved."]
    row = quality.clean_lines(docs_of(spark, ["\n".join([article, *menu])])).first()
    assert (row.text, row.kept, row.lines_cut) == (article, True, len(menu))


@pytest.mark.parametrize("width", [45, 60, 72])
def test_wrapped_prose_stays_whole(spark, width):
    random.seed(width)
    words = "the ferry a harbour keeper who had never seen snow carried letters across quiet water, and Anna".split()
    told = ["Then " + " ".join(random.choices(words, k=40)) + f" on day {i}." for i in range(6)]
    wrapped = "\n\n".join(textwrap.fill(t, width) for t in told)
    quoted = "\n".join(f"> {line}" for line in textwrap.wrap(" ".join(told), width))
    menu = "Home\nNews\nAbout the harbour"
    rows = quality.clean_lines(docs_of(spark, [wrapped, quoted, f"{menu}\n{wrapped}\n{menu}"])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [wrapped, quoted, wrapped] and all(r.kept for r in rows)
    ending = "The keeper of the harbour said that those who want to know\nread more."
    junk = "They came home. The keeper of the harbour said that those who\nAll rights reserved."
    rows = quality.clean_lines(docs_of(spark, [ending, junk])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [ending, junk.split("\n")[0]]
    linked = told[0].rsplit(" ", 1)[0].rstrip(".,")[:90] + "\nhttps://example.org/" + "a" * 1000 + " says so.\n" + told[1]
    assert quality.clean_lines(docs_of(spark, [linked])).first().text == linked
    unwrapped = "offers " * 60 + "\nAll rights reserved.\n" + "\n".join(told)
    assert quality.clean_lines(docs_of(spark, [unwrapped])).first().text == "\n".join(told)


def test_prose_of_other_scripts_ends_in_its_own_marks(spark):
    lines = [
        "यह एक छोटा वाक्य है जो नदी के बारे में है।", "یہ دریا کے بارے میں ایک چھوٹا جملہ ہے۔", "هل رأيت النهر الكبير اليوم؟", "ይህ ስለ ወንዙ አጭር ዓረፍተ ነገር ነው።",
        "Սա կարճ նախադասություն է գետի մասին։", "นี่คือประโยคสั้นๆเกี่ยวกับแม่น้ำสายใหญ่ในเมือง",
    ]
    menu = ["मुख्य पृष्ठ", "صفحہ اول", "หน้าแรก"]
    assert quality.clean_lines(docs_of(spark, ["\n".join([*menu, *lines])])).first().text == "\n".join(lines)


def brute_groups(texts):
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_sets_lose_no_link(spark):
    random.seed(3)
    vocabulary, texts = [f"w{i}" for i in range(30)], list(ODD_TEXTS)
    for size in (3, 6, 9, 10, 12, 14, 18, 25, 60, 150) * 3:
        base = random.choices(vocabulary, k=size)
        for _ in range(random.choice([1, 3, 8])):
            words = list(base)
            for _ in range(random.choice([0, 1, 1, 2])):
                at = random.randrange(len(words) + 1)
                words[at : at + random.choice([0, 1])] = random.choices(vocabulary, k=random.choice([0, 1, 2]))
            texts.append(" ".join(words))
    # A family whose members lie just within or just beyond the limit.
    base = [f"f{i}" for i in range(100)]
    for i in range(40):
        at = random.randrange(96)
        texts.append(" ".join([*base[:at], *(f"n{i}.{k}" for k in range(4)), *base[at + 4 :]]))
    docs = docs_of(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.near_duplicates(docs).collect()}
    assert got == brute_groups(texts)
    kept = sorted(r.doc_id for r in similar_sets.one_per_group(docs.unionByName(docs.limit(3))).collect())
    assert kept == sorted({c for _, c in got.values()})


def test_unrelated_texts_under_one_id_both_stay(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(40)) for k in "abc")
    rows = [(5, a), (5, b), (5, b), (5, f"{a} more"), (3, c), (5, c), (7, b), (8, ""), (8, None), (None, a)]
    kept = similar_sets.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:2]) for r in kept) == [(0, "a0"), (3, "c0"), (5, "a0"), (5, "b0"), (8, "")]


def test_texts_that_stay_do_not_move(spark, monkeypatch, capsys):
    a, b = (" ".join(f"{k}{i}" for i in range(40)) for k in "ab")
    docs = spark.createDataFrame([(1, a), (2, a), (3, b), (None, b)], "doc_id long, text string")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    try:
        spark.conf.set(threshold, "-1")
        for sent, moved in ((10, False), (0, True)):
            monkeypatch.setattr(similar_sets, "SENT_IDS", sent)
            kept = similar_sets.one_per_group(docs)
            capsys.readouterr()
            kept.explain()
            assert ("SortMergeJoin" in capsys.readouterr().out) == moved
            assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3]
    finally:
        spark.conf.set(threshold, before)


def test_sketches_never_overstate_what_sets_have_apart(spark):
    random.seed(5)
    base = [random.getrandbits(63) - (1 << 62) for _ in range(3000)]
    sets = [set(), set(base[:1]), set(base), set(base[:400]), set(base[20:420]), set(base[400:450])]
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "node long, shingles array<long>")
    sketches = similar_sets.parity_sketches(rows).selectExpr("node as a", "sketch as sa")
    pairs = sketches.crossJoin(sketches.selectExpr("a as b", "sa as sb")).select("a", "b", similar_sets.surely_apart("sa", "sb").alias("apart"))
    found = {(r.a, r.b): r.apart for r in pairs.collect()}
    assert all(apart <= len(sets[a] ^ sets[b]) for (a, b), apart in found.items())
    assert found[3, 4] >= 36 and found[1, 1] == 0 and found[0, 1] == 1


@pytest.mark.parametrize("percent", [60, 80, 95])
def test_small_sets_meet_in_a_subset(percent):
    for a in range(1, 30):
        for b in similar_sets.partner_sizes(a, percent):
            needed = similar_sets.common_needed(a, b, percent)
            assert 100 * needed >= percent * (a + b - needed) and 100 * (needed - 1) < percent * (a + b - needed + 1)


def test_neighbours_against_all_pairs(spark):
    random_ = np.random.default_rng(2)
    vectors = random_.normal(size=(1500, 16))
    vectors[100:140] = vectors[100]  # one vector repeated
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = neighbours.usable_vectors(table)
    index = neighbours.saved(neighbours.index_vectors(usable, shard_vectors=600), "test-index")
    got = defaultdict(list)
    for r in neighbours.nearest(usable.filter("vec_id % 50 = 0"), index).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    unit, hits = vectors / np.linalg.norm(vectors, axis=1)[:, None], 0
    assert sorted(got) == list(range(0, 1500, 50))
    for q, found in got.items():
        scores = unit @ unit[q]
        scores[q] = -2
        best = np.lexsort((np.arange(1500), -scores.round(12)))[:5]
        hits += len({v for v, _ in found} & set(best.tolist()))
        assert all(abs(scores[v] - s) < 1e-9 for v, s in found)
    assert hits >= 0.9 * 5 * len(got)
    assert [v for v, _ in got[100]] == [101, 102, 103, 104, 105]


def test_chats_read_back(spark):
    # Made-up turns; some hold the template's control strings.
    turns = [
        (1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant\nno"), (1, 1, "assistant", "a <\\|b<|"), (1, 2, "user", None), (1, 3, "assistant", ""),
        (2, 5, "assistant", "first"), (2, 1, None, "x"), (None, None, "odd\nrole", "y"), (3, 1, "user", "q"), (3, 1, "user", "q"),
    ]
    got = {r.conv_id: r for r in chat.chat_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(own), len(learned))
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert [got[c].valid_order for c in (1, 2, 3)] == [True, False, False]


def test_spread_lines_stay_once(spark):
    notice, rare = "this notice is on every site", "only two sites carry this"
    rows = [(i, f"{notice}\nown line number {i} here\n{rare if i < 2 else ''}", f"site{i}") for i in range(8)]
    rows += [(20, None, "site1"), (21, "", None), (22, "  this  notice is on every site ", None)]
    got = {r.doc_id: r for r in dedup_lines.drop_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0].text == rows[0][1] and got[20].text is None and got[21].text == "" and got[22].text == ""
    assert all(got[i].text == rows[i][1].split("\n", 1)[1] and got[i].removed_lines == 1 for i in range(1, 8))
    # Four sites are one too few, five are enough: both need the exact count.
    edge = [(i, "a line at the edge", f"s{i % n}") for n in (4, 5) for i in range(20)]
    for sites, part in ((4, edge[:20]), (5, edge[20:])):
        df = spark.createDataFrame(part, "doc_id long, text string, source string")
        assert dedup_lines.spread_lines(df).count() == (sites >= 5)


def test_mix_meets_its_budgets(spark):
    random.seed(4)
    rows = [(i, " ".join(["w"] * random.randrange(60)), random.choice(["a", "a", "a", "b", "c", None])) for i in range(400)] + [(500, None, "d"), (7, "twin row", "b"), (7, "twin row", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    sizes = Counter()
    for r in got:
        sizes[r.source] += r.size
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights, targets, left, open_ = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, {}, 1.5 * sizes.total(), set(order)
    while open_:
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        for s in over or open_:
            targets[s] = 2 * sizes[s] if over else level * weights[s]
        left -= sum(targets[s] for s in over)
        open_ = open_ - over if over else set()
    for s in order:
        own = [r for r in got if r.source == s]
        assert all(r.target == pytest.approx(targets[s]) and 0 <= r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - targets[s]) <= 2
    assert sum(len(WORD.findall(r.text)) for r in mixing.mixed_texts(docs).collect()) == sum(r.taken for r in got)
    assert mixing.mix_sources(empty(spark)).count() == 0


def test_pages_render_as_read(spark):
    page = """<head><title>no</title></head><h1>Top &amp; more</h1><p>One <b>two</b>
      three<p>Next<br>line<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul><div hidden>no</div><!-- no -->
      <table><tr><th>Name<th>Qty<tr><td>Apple<td>12</table><script>no("</p>")</script><span style="display:none">no</span>end"""
    lines = ["Top & more", "", "One two three", "", "Next", "line", "", "- a", "- b", "  3. x", "  4. y", "", "Name   Qty", "Apple  12", "", "end"]
    assert html_text.page_text(page) == "\n".join(lines)
    rows = [(1, page, "old"), (2, None, None), (3, "plain < text", ""), (4, "<div>" * 5000 + "deep", "")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert (got[2], got[3], got[4]) == (None, "plain < text", "deep")


def test_formulas_and_drawings_show_their_text():
    formula = "<math><semantics><mrow><mi>y</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>no</annotation></semantics></math>"
    drawing = "<svg><title>no</title><defs><text>no</text></defs><defs/><path d='M0'/><text>Inlet</text><text>Pump</text><metadata>no</metadata></svg>"
    assert html_text.page_text(f"<p>Here {formula} holds.<p>{drawing}<p><defs>end</defs>") == "Here y=1/2 holds.\n\nInlet Pump\n\nend"


def test_licences_are_found_inside_prose(spark):
    mit = dict(reversed(licenses.TEMPLATES[:5]))["MIT"]
    full = licenses.TEMPLATES[4][1].replace("free of charge", "at no charge")
    texts = [*ODD_TEXTS, "Some words. Licensed under CC BY-NC 4.0. More words.", f"Intro text.\n{full}\nOutro text.", "licensed to drive under the bridge"]
    got = {r.doc_id: r for r in licenses.find_licenses(docs_of(spark, texts)).collect()}
    n = len(ODD_TEXTS)
    assert mit and sorted(got) == [n, n + 1]
    assert (got[n].license, got[n].dice, got[n].passage) == ("CC-BY-NC-4.0", 1.0, "licensed under cc by nc 4 0")
    assert got[n + 1].license == "MIT" and 0.95 < got[n + 1].dice < 1


def test_each_licence_is_reported_under_its_own_name(spark):
    terms = "can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    rest = "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {} Public License for more details."
    texts = [(name, f"Some words before. {text} And after.") for name, text in licenses.TEMPLATES]
    for name, kind, version in (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")):
        texts.append((f"{name}-or-later", f"This program is free software: you {terms.format(kind, version)} {rest.format(kind)}"))
    for parts in ("", "-ShareAlike", "-NoDerivatives", "-NonCommercial", "-NonCommercial-ShareAlike", "-NonCommercial-NoDerivatives"):
        short = "".join({"ShareAlike": "-SA", "NoDerivatives": "-ND", "NonCommercial": "-NC"}[p] for p in parts.split("-")[1:])
        texts.append((f"CC-BY{short}-4.0", f"This work is licensed under a Creative Commons Attribution{parts} 4.0 International License."))
    got = defaultdict(list)
    for r in licenses.find_licenses(docs_of(spark, [t for _, t in texts])).collect():
        got[r.doc_id].append(r.license)
    assert [got[i] for i in range(len(texts))] == [[name] for name, _ in texts]
    assert {"BSD-2-Clause", "BSD-3-Clause"} <= {name for name, text in texts if "Redistribution and use in source and binary forms" in text}


def test_toxicity_learns_from_labels(spark):
    # Made-up labels: texts with an invented insult or a listed one are toxic.
    random.seed(6)
    rows, labels = [], []
    for i in range(1200):
        words, toxic = random.choices(["river", "stone", "paper", "green", "walks", "house"], k=30), i % 3 == 0
        if toxic:
            words[::6] = random.choices(["grumfelig", "grumfelast", "idiot"], k=5)
        rows.append((i, " ".join(words), "s"))
        labels.append((i, int(toxic)))
    rows += [(5000, None, "s"), (5001, "", "s")]
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string, source string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, marks).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    held = [i for i, _ in labels if got[i].held_out]
    assert sum(got[i].predicted == int(i % 3 == 0) for i in held) >= 0.97 * len(held)
    assert {r.score for r in toxicity.score_toxicity(docs, marks.limit(0)).collect()} == {0.0}


def test_extra_columns_stay_as_they_are(spark):
    """Columns named like those that the operators use inside, maps, and dots."""
    lines = "This line of eight words stands on many sites."
    rows = [(i, f"{lines}\nText number {i} says {'word ' * i}something of its own.", f"s{i}", i, i, i, i, {"k": i}) for i in range(8)]
    rows += [(8, rows[7][1], "s7", *[8] * 4, {"k": 8}), (3, "Another text with the same id as one before it.", "s3", *[9] * 4, {"k": 9})]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rows long, _kept long, _rows long, `a.b` long, m map<string, long>")
    extras = lambda df: sorted((r["doc_id"], r["rows"], r["_kept"], r["_rows"], r["a.b"], r["m"]["k"]) for r in df.collect())
    want = [(r[0], r[3], r[4], r[5], r[6], r[7]["k"]) for r in rows]
    assert extras(dedup_lines.drop_spread_lines(docs)) == sorted(want)
    assert extras(mixing.mix_sources(docs)) == sorted(want)
    assert len(extras(similar_sets.one_per_group(docs))) == 9
    assert set(extras(similar_sets.one_per_group(docs))) <= set(want)
