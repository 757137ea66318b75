"""Removing passages that occur more than once, byte by byte.

A byte goes when a string of ``length`` bytes that covers it also starts
somewhere else, in another text or in its own.  Such strings are found with
suffix arrays, in shards of a bounded size:

1. Every window of ``length`` bytes has an anchor, the byte sequence of
   ``ANCHOR_BYTES`` in it with the least hash.  Equal windows have equal
   anchors, so only windows whose anchor stands in several places can repeat.
2. The passages around such anchors are dealt to shards by anchor.  A shard
   sorts the suffixes of its passages (Larsson-Sadakane) and takes the common
   prefixes of neighbours (Kasai): neighbours that share ``length`` bytes repeat.
3. Where an anchor has more passages than a shard takes, these are searched
   like texts of their own, with longer anchors.  Equal passages then count as
   copies, and most windows that reach beyond a common passage drop out, as
   their longer anchor stands in one place only.
4. Anchors that can't grow further are spread over several shards.  These also
   hand on one key for each distinct window, and windows that stand alone in
   their shard are looked up among the sorted keys of the others.

Texts with exact copies are repeated as a whole; one of them stands for all in
the steps above.

Cases: a null text is empty; texts shorter than ``length`` lose nothing; rows
without a doc_id, repeated rows and repeated ids are judged like any other, each
getting a row of its own; texts of any length are read whole; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.llm.tables import saved
from civicrank.sources.tables import read_table

REPEAT_BYTES = 400
ANCHOR_BYTES = 128
SHARD_BYTES = 1_000_000

# Bytes of text looked at together when choosing anchors.
SLICE_BYTES = 2_000_000

# A text with more than this share of all rows needs no look-up at the end;
# there can only be a thousand of them.
FREQUENT_SHARE = 0.001

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive bytes."""
    def powers(base: int, n: int) -> np.ndarray:
        factors = np.full(n, base, np.uint64)
        factors[:1] = 1
        return np.multiply.accumulate(factors)

    n = len(data) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), dtype=np.uint64, out=total[1:])
    hashes = (total[size:] - total[:-size]) * powers(pow(_BASE, -1, 2**64), n)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    whole = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(whole, axis=1).ravel()
    back = np.minimum.accumulate(whole[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def window_anchors(data: np.ndarray, length: int, anchor_bytes: int = ANCHOR_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``length`` bytes, the hash of its anchor and the
    place where that stands."""
    size = min(anchor_bytes, length)
    hashes = rolling_hashes(data, size)
    # The place takes the lowest bits, so that of equal hashes the first counts.
    mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    least = sliding_least((hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64), length - size + 1)
    places = (least & mask).astype(np.int64)
    return hashes[places].view(np.int64), places


def text_runs(texts: list[bytes], length: int, anchor_bytes: int = ANCHOR_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per text, the runs of windows that share an anchor: its hash, the run's
    first window, and in how many places the anchor stands."""
    def runs(part: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        data = np.frombuffer(b"".join(part), np.uint8)
        anchors, places = window_anchors(data, length, anchor_bytes) if len(data) >= length else (np.empty(0, np.int64),) * 2
        at = 0
        for text in part:
            own, stands = anchors[at : at + max(0, len(text) - length + 1)], places[at : at + max(0, len(text) - length + 1)]
            at += len(text)
            if not len(own):
                yield own, own, own
                continue
            # Long runs, found in periodic text, are cut into pieces.
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]) | (np.arange(len(own)) % (8 * length) == 0))
            moves = np.concatenate([[True], stands[1:] != stands[:-1]])
            yield own[first], first, np.maximum(1, np.add.reduceat(moves, first, dtype=np.int64))

    part, held = [], 0
    for text in texts:
        if held and held + len(text) > SLICE_BYTES:
            yield from runs(part)
            part, held = [], 0
        if len(text) <= SLICE_BYTES:
            part.append(text)
            held += len(text)
            continue
        if part:
            yield from runs(part)
            part, held = [], 0
        # Windows know nothing of their surroundings, so slices can be joined.
        starts = range(0, len(text) - length + 1, SLICE_BYTES)
        found = [next(runs([text[s : s + SLICE_BYTES + length - 1]])) for s in starts]
        yield tuple(np.concatenate([f[k] + (s if k == 1 else 0) for s, f in zip(starts, found, strict=True)]) for k in range(3))
    if part:
        yield from runs(part)


def anchored(docs: DataFrame, length: int, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """doc_id, text_key, n_bytes and ``runs`` (anchor, first window, windows,
    places) of each of ``docs`` (doc_id, text, text_key)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = [(*f, np.diff(np.append(f[1], len(t) - length + 1))) for f, t in zip(text_runs(texts, length, anchor_bytes), texts, strict=True)]
            ends = np.concatenate([[0], np.cumsum([len(f[0]) for f in found])]).astype(np.int32)
            anchor, start, places, windows = (pa.array(np.concatenate([np.empty(0, np.int64), *c])) for c in zip(*found, strict=True))
            small = [c.cast(pa.int32()) for c in (start, places, windows)]
            struct = pa.StructArray.from_arrays([anchor, *small], ["anchor", "start", "places", "windows"])
            lists = pa.ListArray.from_arrays(pa.array(ends), struct)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), lists], ["doc_id", "text_key", "runs"])

    schema = "doc_id long, text_key binary, runs array<struct<anchor: long, start: int, places: int, windows: int>>"
    return docs.filter(F.octet_length("text") >= length).select("doc_id", "text_key", "text").mapInArrow(find, schema)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The suffixes of ``data`` in order, by Larsson-Sadakane refinement: sorted
    by a few bytes first, then groups that are still equal are sorted by the
    group of what follows, which doubles the depth each time.

    Places are sorted as the low bits of what they are sorted by, which is far
    faster than sorting indirectly."""
    n = len(data)
    place_bits = n.bit_length()
    low = (1 << place_bits) - 1
    used = np.bincount(data, minlength=256) > 0
    symbol_bits = int(used.sum()).bit_length()
    depth = (63 - place_bits) // symbol_bits
    symbols = np.concatenate([np.cumsum(used)[data], np.zeros(depth, np.int64)])  # 0: the end
    key = np.zeros(n, np.int64)
    for k in range(depth):
        key = (key << symbol_bits) | symbols[k : k + n]
    key = np.sort((key << place_bits) | np.arange(n))
    order, key = key & low, key >> place_bits

    group = np.empty(n, np.int64)  # of each suffix: where its group starts
    unsorted, own = np.arange(n), np.zeros(n, np.int64)
    while True:
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(starts, len(unsorted)))
        own = np.repeat(unsorted[starts], sizes)
        group[order[unsorted]] = own
        open_ = np.repeat(sizes > 1, sizes)
        unsorted, own = unsorted[open_], own[open_]
        if not len(unsorted):
            return order
        suffix = order[unsorted]
        ahead = suffix + depth
        key = (own << place_bits) | np.where(ahead < n, group[np.minimum(ahead, n - 1)] + 1, 0)
        if 3 * place_bits <= 63:
            key = np.sort((key << place_bits) | suffix)
            order[unsorted], key = key & low, key >> place_bits
        else:
            by_key = np.argsort(key)
            order[unsorted], key = suffix[by_key], key[by_key]
        depth *= 2


def leading_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number in the same order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + len(data)]
    return key


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix in ``order``, the bytes it shares with the one before.

    Kasai's rule: where the bytes in front of two neighbours are equal, the
    suffixes that start there are neighbours too and share one byte more.  So
    only the other places are compared, and the rest counts down from them."""
    n, key = len(data), leading_bytes(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    chained = np.zeros(n, bool)
    chained[1:] = (before[1:] > 0) & (data[np.maximum(before[1:], 1) - 1] == data[:-1])
    compared = np.flatnonzero(~chained & (before >= 0))
    a, b, shared = compared, before[compared], np.zeros(len(compared), np.int64)
    open_ = np.arange(len(compared))
    while len(open_):
        x, y = a[open_] + shared[open_], b[open_] + shared[open_]
        room = n - np.maximum(x, y)
        differ = key[np.minimum(x, n - 1)] ^ key[np.minimum(y, n - 1)]
        equal = sum(((differ >> np.uint64(8 * k)) == 0).astype(np.int64) for k in range(8))
        shared[open_] += np.minimum(equal, room)
        open_ = open_[(equal == 8) & (room > 8)]
    prefix = np.zeros(n, np.int64)
    prefix[compared] = shared
    # Counting down: the end of the common part stays where it is.
    ends = np.where(chained, 0, prefix + np.arange(n))
    prefix = np.maximum(np.maximum.accumulate(ends) - np.arange(n), 0)
    return prefix[order]


def repeated_windows(passages: list[bytes], windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows that start in the first ``windows`` places of each passage:
    the place of each in the joined passages, whether it occurs again, and
    whether it is the first of its kind."""
    # A number after each passage keeps equal neighbours from growing together.
    joined = b"".join(part for k, p in enumerate(passages) for part in (p, k.to_bytes(4, "big")))
    data = np.frombuffer(joined, np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(p) + 4 for p in passages])])[:-1]
    owned = np.zeros(len(data) + 1, np.int64)
    np.add.at(owned, starts, 1)
    np.add.at(owned, starts + windows, -1)
    owned = np.cumsum(owned)[:-1] > 0
    order = suffix_array(data)
    kind = np.cumsum(common_prefixes(data, order) < length)
    order, kind = order[owned[order]], kind[owned[order]]
    first = np.concatenate([[True], kind[1:] != kind[:-1]])
    again = ~first | np.concatenate([~first[1:], [False]])
    by_place = np.argsort(order)
    return order[by_place], again[by_place], first[by_place]


SHARD_RESULT = "node long, start int, windows int, anchor long, window_key long"


def search_shard(shard: pa.Table, length: int) -> pa.Table:
    """The repeated windows of a shard of passages, as runs; and for anchors
    spread over several shards one row per distinct window with its key,
    without a ``node`` if the shard holds it twice."""
    shard = shard.sort_by([("node", "ascending"), ("start", "ascending")])
    node, start, windows, anchor, parts = (shard.column(c).to_numpy() for c in ("node", "start", "windows", "anchor", "parts"))
    fresh = np.concatenate([[True], (node[1:] != node[:-1]) | (start[1:] != start[:-1])])
    at = np.flatnonzero(fresh)  # repeated rows bring the same passage again
    passages = shard.column("passage").combine_chunks().take(pa.array(at)).dictionary_encode()
    node, start, windows, anchor, parts = (c[at] for c in (node, start, windows, anchor, parts))
    # Equal passages are sorted once; all of their windows repeat.
    kind, passages = passages.indices.to_numpy(), passages.dictionary.to_pylist()
    place, again, first = repeated_windows(passages, np.array([len(p) - length + 1 for p in passages]), length)
    bounds = np.cumsum([0, *[len(p) - length + 1 for p in passages]])
    passage = np.repeat(np.arange(len(at)), windows)
    offset = np.arange(len(passage)) - np.repeat(np.cumsum(windows) - windows, windows)
    window = bounds[kind[passage]] + offset
    copied = np.bincount(kind)[kind] > 1
    leads = np.isin(np.arange(len(at)), np.unique(kind, return_index=True)[1])
    place, again, first = place[window], again[window] | copied[passage], first[window] & leads[passage]

    hits = np.flatnonzero(again)
    opens = np.concatenate([[True], (hits[1:] != hits[:-1] + 1) | (passage[hits][1:] != passage[hits][:-1])])[: len(hits)]
    runs = hits[opens]
    lengths = np.diff(np.append(np.flatnonzero(opens), len(hits)))

    spread = np.flatnonzero(first & (parts[passage] > 1))
    keys = np.empty(0, np.int64)
    if len(spread):
        joined = np.frombuffer(b"".join(p + b"\0\0\0\0" for p in passages), np.uint8)
        keys = rolling_hashes(joined, length)[place[spread]].view(np.int64)
    rows = np.concatenate([runs, spread])
    known = np.concatenate([np.zeros(len(runs), bool), again[spread]])
    return pa.table({
        "node": pa.array(node[passage[rows]], pa.int64(), mask=known),
        "start": pa.array((start[passage[rows]] + offset[rows]).astype(np.int32)),
        "windows": pa.array(np.concatenate([lengths, np.ones(len(spread))]).astype(np.int32)),
        "anchor": pa.array(anchor[passage[rows]], pa.int64()),
        "window_key": pa.array(np.concatenate([np.zeros(len(runs), np.int64), keys]), pa.int64(), mask=np.arange(len(rows)) < len(runs)),
    })


def merge_shards(windows: pa.Table) -> pa.Table:
    """Those of the ``windows`` of one anchor whose key another shard has too."""
    keys = windows.column("window_key").to_numpy()
    in_order = np.sort(keys)
    shared = np.searchsorted(in_order, keys, "right") - np.searchsorted(in_order, keys, "left") > 1
    found = windows.filter(pa.array(shared))
    return found.filter(pc.is_valid(found.column("node"))).select(["node", "start", "windows"])


def passage_runs(passages: DataFrame, length: int, shard_bytes: int, anchor_bytes: int) -> DataFrame:
    """The repeated windows of ``passages`` (node, start, windows, passage) as
    runs: node, start, windows.  Each passage is searched as a text."""
    keyed = passages.withColumn("text_key", F.unhex(F.sha2("passage", 256)))
    docs = keyed.select(F.xxhash64("node", "start").alias("doc_id"), F.col("passage").alias("text"), "text_key")
    found = repeated_runs(docs, length, shard_bytes, anchor_bytes).withColumnRenamed("text_key", "key")
    whole = F.array(F.struct("start", "windows"))
    parts = F.transform("removed", lambda run: F.struct((F.col("start") + run["start"]).alias("start"), run["windows"].alias("windows")))
    joined = keyed.select("node", "start", "windows", "text_key").join(found, F.col("text_key") == F.col("key"))
    return joined.select("node", F.inline(F.when(F.col("copies") > 1, whole).otherwise(parts)))


def repeated_runs(docs: DataFrame, length: int, shard_bytes: int = SHARD_BYTES, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """text_key, ``copies`` (how many texts are equal) and ``removed``, runs of
    repeated windows (start, windows), of all texts that hold any.  ``docs``
    has doc_id, text and text_key."""
    anchor_bytes = min(anchor_bytes, length)
    texts = saved(anchored(docs, length, anchor_bytes).withColumn("node", F.monotonically_increasing_id()), "text-anchors")
    copies = texts.groupBy("text_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("lead"), F.count("*").alias("copies"))
    leads = saved(copies.select("text_key", "lead.doc_id", "lead.node", "copies"), "distinct-texts")
    runs = texts.join(leads.select("node"), "node", "left_semi").select("node", F.inline("runs"))
    passage_bytes = F.col("windows") + (length - 1)
    shared = runs.groupBy("anchor").agg(F.sum("places").alias("places"), F.sum(passage_bytes).alias("bytes")).filter("places > 1")
    shared = saved(shared.select("anchor", "bytes", F.ceil(F.col("bytes") / shard_bytes).cast("int").alias("parts")), "shared-anchors")
    total, most_parts = shared.agg(F.sum("bytes"), F.max("parts")).first()
    shards = max(1, math.ceil((total or 0) / shard_bytes))

    found = runs.join(shared.select("anchor", "parts"), "anchor").groupBy("node").agg(F.collect_list(F.struct("anchor", "start", "windows", "parts")).alias("runs"))
    found = found.join(leads, "node").select("node", "runs", F.col("text_key").alias("key"), F.col("doc_id").alias("id"))
    # With the id in the key, copies of one text do not meet in one task.
    held = docs.join(found, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
    held = held.select("node", F.col("text").cast("binary").alias("bytes"), F.inline("runs"))
    passages = held.select(
        "node", "anchor", "start", "windows", "parts", F.substring("bytes", F.col("start") + 1, passage_bytes).alias("passage"),
        F.pmod(F.xxhash64("anchor", F.pmod(F.xxhash64("node"), "parts")), F.lit(shards)).alias("shard"),
    )
    longer = length - (length - anchor_bytes) // 8
    frequent = None
    # Once only: still longer anchors cut periodic text into a passage for every few bytes.
    if (most_parts or 0) > 1 and anchor_bytes <= ANCHOR_BYTES and longer > anchor_bytes:
        passages = saved(passages, "passages")
        frequent, passages = passages.filter("parts > 1"), passages.filter("parts = 1")
    searched = passages.groupBy("shard").applyInArrow(lambda shard: search_shard(shard.combine_chunks(), length), SHARD_RESULT)
    searched = saved(searched, "repeated-windows")
    spread = searched.filter("window_key is not null").join(shared.select("anchor", "parts"), "anchor")
    merged = spread.withColumn("part", F.pmod("window_key", "parts")).drop("parts").groupBy("anchor", "part").applyInArrow(merge_shards, "node long, start int, windows int")
    repeated = searched.filter("window_key is null").select("node", "start", "windows").unionByName(merged)
    if frequent is not None:
        repeated = repeated.unionByName(passage_runs(frequent, length, shard_bytes, longer))
    repeated = repeated.groupBy("node").agg(F.collect_list(F.struct("start", "windows")).alias("removed"))
    return leads.join(repeated, "node", "left").filter("copies > 1 or removed is not null").select("text_key", "copies", "removed")


def without_repeats(docs: DataFrame, length: int = REPEAT_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` (doc_id, text) without their repeated bytes: doc_id, n_bytes,
    n_removed, n_spans and ``kept``, the bytes that are left."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("text_key"))
    removals = saved(repeated_runs(keyed, length, shard_bytes), "removals").withColumnRenamed("text_key", "key")

    # Very frequent texts are known to go; on their own keys they find nothing.
    frequent = removals.filter(F.col("copies") > max(1, FREQUENT_SHARE * docs.count())).select(F.col("key").alias("frequent"))
    marked = keyed.join(F.broadcast(frequent), F.col("text_key") == F.col("frequent"), "left")
    own_key = F.when(F.col("frequent").isNull(), F.col("text_key")).otherwise(F.unhex(F.sha2(F.concat_ws(" ", F.lit("row"), "doc_id"), 256)))
    joined = marked.withColumn("text_key", own_key).join(removals, F.col("text_key") == F.col("key"), "left")
    whole = F.col("frequent").isNotNull() | F.coalesce(F.col("copies") > 1, F.lit(False))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            rows = []
            for doc_id, text, gone, runs in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                spans: list[list[int]] = [[0, len(text)]] if gone else []
                for run in () if gone else sorted((r["start"], r["windows"]) for r in runs or ()):
                    start, end = run[0], run[0] + run[1] + length - 1
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(end, spans[-1][1])
                    else:
                        spans.append([start, end])
                bounds = [0, *[x for s in spans for x in s], len(text)]
                kept = b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
                rows.append((doc_id, len(text), len(text) - len(kept), len(spans), kept))
            columns = zip(*rows, strict=True)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    result = joined.select("doc_id", F.col("text").cast("binary").alias("text"), whole.alias("gone"), "removed")
    return result.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages of 400 bytes take from every stored document,
    with a digest of what is left."""
    left = without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
