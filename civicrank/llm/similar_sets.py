"""Near-duplicate documents: an exact size-aware Jaccard join on word shingles.

A document is the set of its distinct five-word shingles; two documents link
when at least 80% of their joint shingles are common to both.  Documents with
equal sets count as one.  The rest is joined by a method for small sets and one
for large sets; the boundary between them is the one with the least cost,
reckoned from the number of sets of each size.

Small sets: for sets of a and b shingles, a link means o(a, b) common shingles.
All subsets of that size are enumerated for both, and sets that meet in one are
linked without further checks.

Large sets: each set looks up its rarest shingles in inverted lists.  First,
sets without a partner are put aside.  Shingles have a global order by hash,
and linked sets have only so many shingles apart that the first few of each
(``posted_shingles``) share at least ``sure_matches``; a set whose first
shingles turn up in other sets less often has no partner.  Lists are then made
of the remaining sets, and each looks up only the rarest shingles that it
shares, as many as it takes to meet every partner.  Passages that many
documents share are therefore hardly ever looked up.

A list is not expanded into pairs.  Its most central set, the one with the
fewest shingles of its own, is compared with all others, which joins a group of
thousands of copies with thousands of comparisons.  Other central sets follow
as long as too many pairs are left that could still join two groups; in the end
the rest is compared in full, so no link is lost.  That rest is mostly members
of one family that lie just too far apart, so a pair is first held against a
short parity sketch of both sets: the bits in which the sketches differ are
never more than the shingles in which the sets do.

Shingles are compared by 64-bit hashes.

Cases: a null or empty text has no shingles and is linked with nothing; a text
of fewer than five words is one shingle; repeated rows are equal sets; rows
without a doc_id get no component and join no others; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.llm.components import connected_components
from civicrank.llm.tables import saved, unused
from civicrank.llm.words import chunks, coded_words
from civicrank.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80

# Largest sets for which enumerating subsets is considered at all.
MOST_SMALL = 24

# Comparing each with each starts when that takes at most so many comparisons
# for each row of the inverted lists.
PAIRS_PER_ROW = 4

# Length of a set's parity sketch, a multiple of 64.
SKETCH_BITS = 2048

# Up to so many ids to leave out are sent to every executor, some 50 MB there;
# then the texts that stay need not move.
SENT_IDS = 2_000_000


def least_common(n: int, percent: int = PERCENT) -> int:
    """Shingles that a set of n shares with any set linked to it, at least."""
    return -(-n * percent // 100)


def common_needed(a: int, b: int, percent: int = PERCENT) -> int:
    """Common shingles that link sets of a and b shingles."""
    return -(-(a + b) * percent // (100 + percent))


def sure_matches(n: int) -> int:
    return max(1, n // 10)


def posted_shingles(n: int, percent: int = PERCENT) -> int:
    """How many first shingles of a set of n go into the inverted lists."""
    return min(n, n - least_common(n, percent) + sure_matches(n))


def partner_sizes(n: int, percent: int = PERCENT) -> range:
    return range(least_common(n, percent), n * 100 // percent + 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in order."""
    codes, bounds, distinct = coded_words(pc.ascii_lower(pc.fill_null(texts, "")))
    if not len(codes):
        yield from (np.empty(0, np.int64) for _ in range(len(texts)))
        return
    words = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)[codes]
    weights = _mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    shingles = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles += words[k : k + len(shingles)] * weights[k]
    shingles = _mixed(shingles).view(np.int64)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= SHINGLE_WORDS:
            yield np.unique(shingles[start : end - SHINGLE_WORDS + 1])
        else:
            few = (words[start:end] * weights[: end - start]).sum(keepdims=True, dtype=np.uint64) + np.uint64(end - start)
            yield _mixed(few).view(np.int64)[: end - start]


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *parts])))


def set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def set_keys(text: Column) -> Column:
    """The keys that ``shingle_sets`` gives to the sets of a column of texts."""

    def keys(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.Array.from_pandas(texts, type=pa.string())], ["text"])
        return pd.Series([set_key(s) for c in chunks(batch, "text") for s in text_shingles(c.column("text"))], dtype=object)

    return F.pandas_udf(keys, "binary")(text)


def shingle_sets(docs: DataFrame, whole: bool, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, a key of the set, and its shingles in order: all of
    them, or those that the join needs to find partners."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (c for b in batches for c in chunks(b, "text")):
            found = list(text_shingles(batch.column("text")))
            keys = [set_key(s) for s in found]
            parts = found if whole else [s if len(s) <= MOST_SMALL else s[: posted_shingles(len(s), percent)] for s in found]
            columns = [batch.column("doc_id"), pa.array([len(s) for s in found], pa.int64()), pa.array(keys, pa.binary()), _lists(parts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, "doc_id long, n_shingles long, set_key binary, shingles array<long>")


def small_boundary(sizes: dict[int, int], percent: int = PERCENT) -> int:
    """The size up to which sets are joined by subsets, from the number of
    sets of each size: the one with the fewest rows to enumerate, to post and,
    for sets with partners in the lists, to fetch and compare."""

    def cost(boundary: int) -> int:
        subsets = sum(count * sum(comb(n, common_needed(n, m, percent)) for m in partner_sizes(n, percent) if m <= boundary) for n, count in sizes.items() if n <= boundary)
        lists = sum(count * (posted_shingles(n, percent) + n) for n, count in sizes.items() if n * 100 > boundary * percent)
        return subsets + lists

    return min(range(MOST_SMALL + 1), key=cost)


def small_links(nodes: DataFrame, boundary: int, percent: int = PERCENT) -> DataFrame:
    """Edges (a, b) that join all linked sets of at most ``boundary``."""

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, shingles in zip(batch.column("node").to_pylist(), batch.column("shingles").to_pylist(), strict=True):
                n, mixed = len(shingles), _mixed(np.array(shingles, np.int64).view(np.uint64)).tolist()
                for m in partner_sizes(n, percent):
                    if m <= boundary:
                        for subset in combinations(mixed, common_needed(n, m, percent)):
                            key = (sum(subset) + (1 << 63)) % (1 << 64) - (1 << 63)
                            rows.append((min(n, m), max(n, m), key, n, node))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["small", "large", "subset", "n", "node"])

    small = nodes.filter((F.col("n_shingles") <= boundary) & (F.col("n_shingles") > 0)).select("node", "shingles")
    met = small.mapInArrow(subsets, "small long, large long, subset long, n long, node long")
    keys = ["small", "large", "subset"]
    # Sets of both sizes must be there; each of one is then linked with each
    # of the other, so linking all with the first joins the same sets.
    firsts = met.groupBy(*keys).agg(F.min("node").alias("a"), F.max("node").alias("z"), F.min("n").alias("n0"), F.max("n").alias("n1"))
    firsts = firsts.filter("a < z and n0 = small and n1 = large").drop("z", "n0", "n1")
    return met.join(firsts, keys).filter("node <> a").select("a", F.col("node").alias("b")).distinct()


def hopeful_sets(nodes: DataFrame, boundary: int, percent: int = PERCENT) -> DataFrame:
    """The ``node`` of each set that may have a partner in the lists: enough
    of its first shingles are among the first shingles of other sets."""
    n = F.col("n_shingles")
    matches = lambda size: F.greatest(F.lit(1), F.floor(size / 10))
    posted = F.least(n, n - F.ceil(n * percent / 100) + matches(n))
    listed = nodes.filter(n * 100 > boundary * percent)
    needed = matches(F.ceil(n * percent / 100)).alias("needed")
    rows = listed.select("node", needed, F.explode(F.slice("shingles", F.lit(1), posted.cast("int"))).alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1").select("shingle")
    return rows.join(shared, "shingle").groupBy("node", "needed").agg(F.count("*").alias("found")).filter("found >= needed").select("node")


def list_rows(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The inverted lists of whole ``sets`` (node, shingles), without the rows
    that need no look-up: shingle, node, n_shingles, and ``own``, the number
    of shingles that the set shares with no other."""
    rows = sets.select("node", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    found = rows.join(shared, "shingle").groupBy("node", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("found"))
    looked_up = (F.size("found") - F.ceil(F.col("n_shingles") * percent / 100) + 1).cast("int")
    found = found.withColumn("looked_up", looked_up).filter("looked_up > 0")
    rarest = F.explode(F.slice("found", F.lit(1), F.col("looked_up"))["shingle"]).alias("shingle")
    return found.select("node", "n_shingles", (F.col("n_shingles") - F.size("found")).alias("own"), rarest)


def linked(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets link."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").withColumn("common", common)
    return both.filter(100 * F.col("common") >= percent * (F.size("a_set") + F.size("b_set") - F.col("common"))).select("a", "b")


def parity_sketches(sets: DataFrame) -> DataFrame:
    """node and ``sketch`` of each of ``sets``: every shingle flips one bit.
    Common shingles flip the same bits, so two sketches differ in at most as
    many bits as the sets have shingles apart."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch.column("shingles")
            bits = _mixed(shingles.flatten().to_numpy().view(np.uint64)) % np.uint64(SKETCH_BITS)
            ends = shingles.offsets.to_numpy() - shingles.offsets[0].as_py()
            found = [
                np.packbits((np.bincount(bits[start:end].astype(np.int64), minlength=SKETCH_BITS) & 1).astype(bool)).view(np.int64)
                for start, end in zip(ends[:-1], ends[1:], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("node"), _lists(found)], ["node", "sketch"])

    return sets.select("node", "shingles").mapInArrow(sketches, "node long, sketch array<long>")


def surely_apart(a: str, b: str) -> Column:
    """Shingles that two sets have apart at least, from their sketches."""
    differing = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)


def large_links(rows: DataFrame, sets: DataFrame, known: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Edges that, with the ``known`` ones, join all linked sets that meet in
    a list of ``rows``.  All three tables are written ones."""
    # Of two linked sets one at least is central: fewer of its shingles are
    # its own than half of what a pair of its size may have apart.
    central = F.col("own") * (100 + percent) <= F.col("n_shingles") * (100 - percent)
    rows, edges, total, turn = rows.withColumn("central", central), known, rows.count(), 0
    while True:
        turn += 1
        groups = connected_components(edges)
        placed = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        # Each list's most central set goes first, later on any central one.
        order = F.col("own").cast("long") if turn == 1 else F.xxhash64("node", F.lit(turn))
        first = F.min(F.when(F.col("central"), F.struct(order.alias("order"), "node", "n_shingles", "own", "component")))
        counted = placed.groupBy("shingle", "component").agg(F.count("*").alias("k"), F.count_if("central").alias("c"), first.alias("first"))
        pairs = F.sum("c") * F.sum("k") - F.sum(F.col("c") * F.col("k"))
        open_lists = counted.groupBy("shingle").agg(F.min("first").alias("lead"), pairs.alias("pairs")).filter("pairs > 0")
        open_lists = saved(open_lists, "open-lists")
        pairs_left = open_lists.agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
        if not pairs_left:
            return edges
        placed = saved(placed.join(open_lists.select("shingle", "lead"), "shingle"), "open-rows")
        final = turn > 1 and pairs_left <= PAIRS_PER_ROW * total
        if final:
            open_sets = sets.join(placed.select("node").distinct(), "node", "left_semi")
            placed = placed.join(saved(parity_sketches(open_sets), "set-sketches"), "node")
            names = ("node", "n_shingles", "own", "component", "sketch")
            other = placed.filter("central").select("shingle", *[F.col(c).alias(f"a_{c}") for c in names])
        else:
            other = None
            placed = placed.select("*", *[F.col(f"lead.{c}").alias(f"a_{c}") for c in ("node", "n_shingles", "own", "component")])
        apart = F.col("a_component") != F.col("component")
        both = F.col("a_n_shingles") + F.col("n_shingles")
        # What the pair may have apart, and what it is known to have.
        allowed = both - 2 * F.ceil(both * percent / (100 + percent))
        known_apart = F.greatest(F.col("a_own") + F.col("own"), F.abs(F.col("a_n_shingles") - F.col("n_shingles")))
        possible = apart & (known_apart <= allowed)
        if final:
            possible = possible & (surely_apart("a_sketch", "sketch") <= allowed)
        pairs = placed.alias("l").join(other, (F.col("l.shingle") == other["shingle"]) & possible) if final else placed.filter(possible)
        pairs = pairs.select(F.least("a_node", "node").alias("a"), F.greatest("a_node", "node").alias("b")).distinct()
        found = saved(linked(pairs, sets, percent), "set-links")
        edges = edges.unionByName(found)
        if final:
            return edges
        if found.isEmpty():
            total = pairs_left  # nothing joins the first sets any more: compare the rest in full


def grouped_sets(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, ``n_shingles`` and the set's key of each of ``docs`` (doc_id,
    text), and ``lead``: the smallest doc_id that links lead to, with the key
    of its set (null for documents that belong to no group)."""
    members = saved(shingle_sets(docs, whole=False, percent=percent), "shingle-sets")
    distinct = members.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles"), F.first("shingles").alias("shingles")
    )
    nodes = saved(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    sizes = {r.n_shingles: r["count"] for r in nodes.filter(F.col("n_shingles") <= 2 * MOST_SMALL).groupBy("n_shingles").count().collect()}
    boundary = small_boundary(sizes, percent)
    small = saved(small_links(nodes, boundary, percent), "small-links")

    # Whole sets are made again, for the documents that may have a partner.
    compared = saved(nodes.join(hopeful_sets(nodes, boundary, percent), "node", "left_semi").select("node", "set_key", "first_doc"), "hopeful-sets")
    texts = docs.select("doc_id", "text").join(compared.select(F.col("first_doc").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = shingle_sets(texts, whole=True).join(compared, "set_key").filter("doc_id = first_doc").select("node", "shingles").dropDuplicates(["node"])
    sets = saved(sets, "compared-sets")
    edges = large_links(saved(list_rows(sets, percent), "list-rows"), sets, small, percent)

    groups = nodes.select("node", "set_key", "first_doc").join(connected_components(edges), "node")
    own = F.struct("first_doc", "set_key")
    leads = groups.groupBy("component").agg(F.min(own).alias("lead"))
    joined = groups.join(leads, "component").select("set_key", "lead")
    named = nodes.select("set_key", own.alias("own")).join(joined, "set_key", "left").select("set_key", F.coalesce("lead", "own").alias("lead"))
    has_set = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    result = members.select("doc_id", "n_shingles", F.col("set_key").alias("key"), F.when(has_set, F.col("set_key")).alias("set_key"))
    return result.join(named, "set_key", "left").select("doc_id", "n_shingles", F.col("key").alias("set_key"), "lead")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id that
    links lead to, of each of ``docs`` (doc_id, text)."""
    return grouped_sets(docs, percent).select("doc_id", "n_shingles", F.coalesce("lead.first_doc", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every stored document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def one_per_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one
    with the smallest doc_id.  Rows that share a doc_id are told apart by their
    texts; rows without a doc_id, which belong to no group, all stay."""
    leads = F.col("lead").isNull() | ((F.col("doc_id") == F.col("lead.first_doc")) & (F.col("set_key") == F.col("lead.set_key")))
    groups = saved(grouped_sets(docs, percent).filter("doc_id is not null").select("doc_id", "set_key", leads.alias("leads")), "document-sets")
    rows, doc, own_set = (unused(docs, name) for name in ("_rows", "_doc", "_set"))
    own_columns = [F.col(f"`{c}`") for c in docs.columns]
    # Most documents stay, so only the ids of the others are looked up.
    changed = groups.groupBy(F.col("doc_id").alias(doc)).agg(F.count("*").alias(rows), F.max("leads").alias("leads")).filter(~F.col("leads") | (F.col(rows) > 1))
    changed = saved(changed.select(doc, F.when(F.col("leads"), F.col(rows)).otherwise(0).alias(rows)), "changed-documents")
    joined = docs.join(F.broadcast(changed) if changed.count() <= SENT_IDS else changed, F.col("doc_id") == F.col(doc), "left")
    single = joined.filter(F.col(rows).isNull()).select(*own_columns)
    if changed.filter(F.col(rows) > 1).isEmpty():
        return single
    shared = joined.filter(F.col(rows) > 1).withColumn(own_set, set_keys(F.col("text")))
    sets = groups.filter("leads").select(F.col("doc_id").alias(doc), F.col("set_key").alias(own_set)).distinct()
    shared = shared.join(sets, [doc, own_set], "left_semi").dropDuplicates([doc, own_set])
    return single.unionByName(shared.select(*own_columns))
