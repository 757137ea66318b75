"""Line-first cleaning: judge lines, cut the bad ones, then judge documents.

Every line is held against three rules: punctuation (prose ends in a sentence
mark and is not littered with symbols), navigation (menus and tables set words
apart with separators) and boilerplate (mostly page furniture).  Lines that
fail any rule are cut out; of hard-wrapped text, the sentence marks count for
the whole paragraph.  A document is kept when its basic measures are
sound (enough words, little text repeated within itself) and the lines cut
held no more than half of its text.

The work is a single narrow pass over the texts, in array arithmetic over
Arrow batches; nothing is shuffled.

Cases: a null text has no words and is not kept, and stays null; blank lines
fail no rule; equal rows get equal verdicts; very long texts are judged whole;
an empty table gives an empty result; other columns pass through, except those
named like a result column, which are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicrank.llm.words import chunks, coded_words, raw_bytes
from civicrank.sources.tables import read_table

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MAX_LOST = 0.5

# More marks than this per word make a line noise or navigation.
MAX_SYMBOLS_PER_WORD = 0.25
MAX_SEPARATORS_PER_WORD = 0.2

# A line fails when phrases of page furniture hold more than this share of its
# words; prose may mention them.
MAX_FURNITURE = 1 / 3

SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»›•·→"
# Ends of sentences that mean nothing else: East Asian, Indic, Arabic, Ethiopic,
# Armenian, Burmese, Khmer, Tibetan, Mongolian, Santali and Meitei.
SCRIPT_ENDS = "。｡！？।॥؟۔።፧፨։။។៕།༎᠃᠉᱾᱿꯫"
SENTENCE_ENDS = ".!?:;…\"”»“')]’«›‹」』）】》〉：；．؛" + SCRIPT_ENDS

# What shows a sentence inside a line.  Thai and Lao have no end marks and no
# spaces between words: there, an unbroken run of letters longer than a label.
SENTENCE_INSIDE = rf"[.!?…][ \t]|[{SCRIPT_ENDS}]|[\x{{0E01}}-\x{{0EDF}}]{{20}}"

# Columns that text is wrapped to; shorter and longer lines stand alone.
LEAST_WRAP, MOST_WRAP = 40, 140

# Phrases of page furniture, matched as whole words without regard to case.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "we use cookies", "cookie policy", "privacy policy", "terms of use",
    "terms of service", "terms and conditions", "enable javascript", "javascript is disabled", "sign up for",
    "subscribe to our", "click here", "read more", "back to top", "skip to content", "share this", "follow us",
    "log in to", "sign in to", "add to cart", "powered by", "lorem ipsum",
)

MEASURES = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("lines_cut", T.LongType()),
    T.StructField("lost_share", T.DoubleType()),
])


def _table(characters: str) -> np.ndarray:
    """Marks single-byte characters in a table over byte values."""
    marks = np.zeros(256, bool)
    marks[[ord(c) for c in characters if ord(c) < 128]] = True
    return marks


IS_SPACE, IS_SYMBOL = _table(" \t\n\v\f\r"), _table(SYMBOLS)
IS_END = _table(SENTENCE_ENDS)


def furniture_words(lines: pa.Array) -> np.ndarray:
    """Per line, the words that phrases of page furniture hold."""
    held = np.zeros(len(lines), np.int64)
    at = np.flatnonzero(pc.match_substring_regex(lines, "|".join(BOILERPLATE), ignore_case=True).to_numpy(zero_copy_only=False))
    some = lines.take(pa.array(at))
    for size in {p.count(" ") + 1 for p in BOILERPLATE}:
        phrases = "|".join(p for p in BOILERPLATE if p.count(" ") + 1 == size)
        held[at] += size * pc.count_substring_regex(some, rf"\b(?:{phrases})\b", ignore_case=True).to_numpy(zero_copy_only=False)
    return held


def paragraphs(lines: pa.Array, text_of: np.ndarray, width: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """The number of each line's paragraph: lines wrapped one into the next,
    up to one that is ``apart`` (blank, or closed by a sentence mark).

    A wrapped line has no room for the next line's first word, so with that
    word it is at least about as wide as the next line."""
    runs_on = np.zeros(len(lines), bool)
    blank = width == 0
    at = np.flatnonzero(~apart[:-1] & ~blank[1:] & (text_of[:-1] == text_of[1:]))
    following = lines.take(pa.array(at + 1))
    # Marks of quoted mail are no words.
    word = pc.utf8_length(pc.replace_substring_regex(following, r"^[\s>]*(\S*).*$", r"\1")).to_numpy(zero_copy_only=False)
    filled = width[at] + 1 + word
    runs_on[at] = (filled > LEAST_WRAP) & (width[at] <= MOST_WRAP) & (filled >= 0.9 * width[at + 1])
    return np.cumsum(~runs_on) - ~runs_on


def repeated_words(codes: np.ndarray, bounds: np.ndarray, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words that lie in a run of ``window`` words found at
    least twice in that text."""
    n = len(codes)
    covered = np.zeros(n + 1, np.int64)
    if n >= window:
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        whole = text[: n - window + 1] == text[window - 1 :]
        # Equal runs have equal hashes; runs that share one are then compared.
        mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        hashes = text[: n - window + 1].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        for k in range(window):
            hashes = (hashes + mixed[k : n - window + 1 + k]) * np.uint64(0xBF58476D1CE4E5B9)
            hashes ^= hashes >> np.uint64(32)
        at = np.flatnonzero(whole)
        at = at[np.argsort(hashes[at], kind="stable")]
        same = hashes[at][1:] == hashes[at][:-1]
        at = np.sort(at[np.concatenate([same, [False]]) | np.concatenate([[False], same])]) if len(at) else at
        if len(at):
            runs = np.column_stack([text[at], codes[at[:, None] + np.arange(window)]])
            _, group, count = np.unique(runs, axis=0, return_inverse=True, return_counts=True)
            at = at[count[group.ravel()] > 1]
            np.add.at(covered, at, 1)
            np.add.at(covered, at + window, -1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(covered[:n]) > 0)])
    return inside[bounds[1:]] - inside[bounds[:-1]]


def measured(texts: pa.Array, max_lost: float = MAX_LOST) -> tuple[dict[str, np.ndarray], pa.Array]:
    """The measures and verdict of each text, and the texts without the lines
    that failed."""
    filled = pc.fill_null(texts, "")
    codes, bounds, _ = coded_words(filled)
    lines = pc.split_pattern(filled, "\n")
    line_bounds = lines.offsets.to_numpy() - lines.offsets[0].as_py()
    flat = lines.flatten()
    text_of = np.repeat(np.arange(len(filled)), np.diff(line_bounds))

    # Characters of all lines, laid end to end.
    data, offsets = raw_bytes(flat)
    starts, ends = offsets[:-1], offsets[1:]

    def per_line(marks: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return total[ends] - total[starts]

    def per_text(counts: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        return total[line_bounds[1:]] - total[line_bounds[:-1]]

    space = IS_SPACE[data]
    chars = per_line(~space & ((data & 0xC0) != 0x80))
    opening = ~space
    opening[1:] &= space[:-1]
    real = ends > starts
    opening[starts[real]] = ~space[starts[real]]
    words, symbols = per_line(opening), per_line(IS_SYMBOL[data])

    blank = words == 0
    trimmed = pc.ascii_rtrim_whitespace(flat)
    last = pc.utf8_slice_codeunits(trimmed, -1)
    closed = pc.is_in(last, pa.array(list(SENTENCE_ENDS), last.type)).to_numpy(zero_copy_only=False)
    # A line that was cut short still shows the sentences before the cut.
    ended = closed | pc.match_substring_regex(flat, SENTENCE_INSIDE).to_numpy(zero_copy_only=False)
    # East Asian characters, from U+3000 on, are two columns wide.
    width = np.where(blank, 0, per_line((data & 0xC0) != 0x80) + per_line(data >= 0xE3))
    paragraph = paragraphs(flat, text_of, width, blank | closed)

    def per_paragraph(counts: np.ndarray) -> np.ndarray:
        return np.bincount(paragraph, counts)[paragraph]

    ended = per_paragraph(ended) > 0
    separators = pc.count_substring_regex(flat, f"[{SEPARATORS}]").to_numpy(zero_copy_only=False)
    held = furniture_words(flat)
    furniture = held > MAX_FURNITURE * words
    # The last words of a wrapped sentence may be such a phrase.
    inside = pc.match_substring_regex(flat, r"^[\s>]*\p{Ll}").to_numpy(zero_copy_only=False)
    furniture &= ~inside | (per_paragraph(held) > MAX_FURNITURE * per_paragraph(words))
    shouted = pc.count_substring_regex(flat, r"[!?]{2}").to_numpy(zero_copy_only=False)
    noise = (symbols + shouted > MAX_SYMBOLS_PER_WORD * words)
    failed = ~blank & (~ended | noise | (separators > MAX_SEPARATORS_PER_WORD * words) | furniture)

    same = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
    pairs = (text_of * (same.max(initial=0) + 1) + same)[~blank]
    firsts = np.bincount(text_of[~blank][np.unique(pairs, return_index=True)[1]], minlength=len(filled))

    n_words, word_chars = np.diff(bounds), per_text(chars)
    repeats = repeated_words(codes, bounds)
    base_failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    lost = per_text(np.where(failed, chars, 0)) / np.maximum(word_chars, 1)
    cut = per_text(failed)
    measures = {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": per_text(symbols),
        "n_dup_lines": per_text(~blank) - firsts, "n_repeat_words": repeats, "base_failed": base_failed,
        "kept": ~base_failed & (lost <= max_lost), "lines_cut": cut, "lost_share": lost,
    }
    whole = flat.filter(pa.array(~failed))
    left = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_text(~failed))]).astype("i4")), whole)
    return measures, pc.if_else(pc.is_null(texts), texts, pc.binary_join(left, "\n").cast(texts.type))


def clean_lines(docs: DataFrame, max_lost: float = MAX_LOST, with_text: bool = True) -> DataFrame:
    """``docs`` with the lines that fail a rule cut from ``text`` (left out
    of the result without ``with_text``), the measures of the text as it came
    in, and ``kept``, the verdict on the document."""
    passed = [f for f in docs.schema.fields if f.name not in MEASURES.names and (with_text or f.name != "text")]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (c for b in batches for c in chunks(b, "text")):
            measures, text = measured(batch.column("text"))
            columns = [text if f.name == "text" else batch.column(f.name) for f in passed]
            columns += [pa.array(measures[f.name]).cast(t) for f, t in zip(MEASURES.fields, types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in passed] + MEASURES.names)

    kinds = {T.LongType: pa.int64(), T.BooleanType: pa.bool_(), T.DoubleType: pa.float64()}
    types = [kinds[type(f.dataType)] for f in MEASURES.fields]
    return docs.mapInArrow(clean, T.StructType([*passed, *MEASURES.fields]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and verdict of every stored document."""
    return clean_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"), with_text=False)
