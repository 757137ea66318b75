"""A Merkle manifest of a dataset, with a proof for every row.

The rows of each source, in order of doc_id, are the leaves of a tree in which
every three neighbours have one parent; the roots of all sources are the leaves
of one more such tree.  Whoever holds the last root can tell from a row and its
proof, the digests beside its way up, whether the row is still what it was.

Proofs come from pointer jumping.  Each node holds a segment of siblings that
leads to an ancestor, at first its parent.  A self-join then appends the
ancestor's own segment, which doubles the distance, until all nodes have reached
the root; the leaves take over what their parents hold.

Digests are SHA-256, of digests in lowercase hexadecimal form.

Cases: a null in any column has a digest of its own; rows without a source form
one, ordered first; rows with equal doc_ids are ordered by their digests, and
each repeated row has its own place and proof; a single row is its own root; an
empty table gives an empty result; columns that are neither digested nor asked
for are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicrank.llm.tables import saved

CHILDREN = 3
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# The level of every tree's root, whatever its height, and the tree on top.
ROOT_LEVEL = 99
TOP_TREE = -1


def row_digest(columns: Sequence[Column | str] = LEAF_COLUMNS) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its
    text; a null as a hyphen."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf's digest and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, run: F.sha2(F.concat(_hex(run["left"]), digest, _hex(run["right"])), 256))


def proof_digest(proof: Column | str = "proof") -> Column:
    """Digest of all siblings in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(_hex(run["left"]), _hex(run["right"]))), ""), 256)


def in_order(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` sorted and written, with the ``part`` of the sort and the
    number (``row``) of each; and per part and group what to add to ``row`` to
    get the place in the group, with the group's size (``nodes``)."""
    ordered = rows.orderBy(*group, *order).withColumn("row", F.monotonically_increasing_id())
    ordered = saved(ordered.withColumn("part", F.shiftrightunsigned("row", 33)), "ordered-rows")
    runs = ordered.groupBy("part", *group).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    of_group = Window.partitionBy(*group)
    earlier = F.sum("rows").over(of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return ordered, runs.select("part", *group, (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(of_group).alias("nodes"))


def _beside(members: Column, at: Column, length: Column) -> Column:
    """The digests of ``length`` members from ``at`` on, laid end to end."""
    return F.aggregate(F.slice(members, at, length), F.lit(b""), lambda whole, m: F.concat(whole, m["digest"]))


def families(nodes: DataFrame) -> DataFrame:
    """Runs of neighbours of one level (tree, nodes, place, digest, payload),
    with the ``place`` and ``digest`` of their parents."""
    runs = nodes.groupBy("tree", "nodes", F.floor(F.col("place") / CHILDREN).alias("parent")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "payload"))).alias("members")
    )
    whole = _beside(F.col("members"), F.lit(1), F.size("members"))
    return runs.select("tree", F.ceil(F.col("nodes") / CHILDREN).alias("nodes"), F.col("parent").alias("place"), F.unhex(F.sha2(_hex(whole), 256)).alias("digest"), "members")


def segments(runs: DataFrame, level: int) -> DataFrame:
    """The members of ``families``, each with the siblings beside it and its
    parent's key."""
    member = runs.select("*", F.posexplode("members").alias("at", "member"))
    at, left_over = F.col("at"), F.size("members") - F.col("at") - 1
    path = F.struct(_beside(F.col("members"), F.lit(1), at).alias("left"), _beside(F.col("members"), at + 2, left_over).alias("right"))
    up = F.struct("tree", F.when(F.col("nodes") == 1, ROOT_LEVEL).otherwise(level + 1).alias("level"), "place")
    return member.select("tree", F.lit(level).alias("level"), "member.*", F.array(path).alias("path"), up.alias("up"))


def grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The families of all levels over ``leaves`` (tree, nodes, place, digest,
    payload), from the lowest up, and the root of each tree."""
    levels, below = [], leaves
    roots = leaves.filter("nodes = 1").select("tree", "digest")
    while True:
        runs = saved(families(below.filter("nodes > 1")), "tree-level")
        if runs.isEmpty():
            return levels, roots
        levels.append(runs)
        below = runs.select("tree", "nodes", "place", "digest", F.lit(None).cast("string").alias("payload"))
        roots = roots.unionByName(below.filter("nodes = 1").select("tree", "digest"))


def joined_segments(nodes: DataFrame, depth: int) -> DataFrame:
    """``nodes`` (key, up, path, subroot) with paths that lead to the root."""
    nodes, distance = saved(nodes, "proof-segments"), 1
    while distance < depth:
        ahead = nodes.select(F.col("key").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"), F.col("subroot").alias("above"))
        # A node without a partner has reached the root.
        nodes = nodes.join(ahead, "up", "left").select(
            "key", F.coalesce("next", "up").alias("up"), F.concat("path", F.coalesce("rest", F.array())).alias("path"), F.coalesce("subroot", "above").alias("subroot")
        )
        nodes, distance = saved(nodes, "proof-segments"), 2 * distance
    return nodes


def merkle_manifest(rows: DataFrame, carried: Sequence[str] = (), columns: Sequence[str] = LEAF_COLUMNS) -> DataFrame:
    """doc_id, ``leaf``, ``subroot`` (of the row's source), ``root`` and
    ``proof`` of each of ``rows``, with the ``carried`` columns.  A proof lists,
    from the leaf up, the digests to the left and right."""
    leaves = rows.select("source", "doc_id", F.unhex(row_digest(columns)).alias("digest"), F.struct("doc_id", *carried).alias("payload"))
    ordered, runs = in_order(leaves, ["source"], ["doc_id", "digest"])
    sources, parts = in_order(runs.select("source").distinct(), [], ["source"])
    trees = sources.join(parts, "part").select(F.col("source").alias("named"), (F.col("row") + F.col("shift")).alias("tree"), F.col("nodes").alias("trees"))
    runs = runs.join(trees, F.col("source").eqNullSafe(F.col("named"))).select("part", F.col("source").alias("named"), "shift", "nodes", "tree")
    leaves = ordered.join(runs, (ordered["part"] == runs["part"]) & F.col("source").eqNullSafe(F.col("named")))
    leaves = saved(leaves.select("tree", "nodes", (F.col("row") + F.col("shift")).alias("place"), "digest", "payload"), "leaves")

    levels, subroots = grow(leaves)
    subroots = saved(subroots, "subroots")
    count = F.lit(subroots.count())
    top_levels, roots = grow(subroots.select(F.lit(TOP_TREE).cast("long").alias("tree"), count.alias("nodes"), F.col("tree").alias("place"), "digest", F.lit(None).cast("string").alias("payload")))
    root = roots.first()
    root = F.lit(root.digest.hex() if root else None)

    # Inner nodes; the root of a source's tree is a leaf of the tree on top.
    key = F.struct("tree", "level", "place").alias("key")
    none = F.lit(None).cast("binary").alias("subroot")
    parts = [segments(runs, level).select(key, "up", "path", none) for level, runs in enumerate(levels) if level]
    for level, runs in enumerate(top_levels):
        nodes = segments(runs, level)
        if not level:
            source_root = F.struct(F.col("place").alias("tree"), F.lit(ROOT_LEVEL).alias("level"), F.lit(0).cast("long").alias("place"))
            parts.append(nodes.select(source_root.alias("key"), "up", "path", F.col("digest").alias("subroot")))
        else:
            parts.append(nodes.select(key, "up", "path", none))

    single = leaves.filter("nodes = 1").select(
        "digest", "payload", F.struct("tree", F.lit(ROOT_LEVEL).alias("level"), "place").alias("up"), F.expr("CAST(array() AS array<struct<left: binary, right: binary>>)").alias("path")
    )
    held = segments(levels[0], 0).select("digest", "payload", "up", "path").unionByName(single) if levels else single
    if parts:
        nodes = parts[0]
        for part in parts[1:]:
            nodes = nodes.unionByName(part)
        nodes = joined_segments(nodes, len(levels) + len(top_levels)).select(F.col("key").alias("up"), F.col("path").alias("rest"), "subroot")
        held = held.join(nodes, "up", "left").withColumn("path", F.concat("path", F.coalesce("rest", F.array())))
    else:
        held = held.withColumn("subroot", none)
    subroot = F.coalesce(_hex(F.col("subroot")), root).alias("subroot")
    return held.select("payload.*", _hex(F.col("digest")).alias("leaf"), subroot, root.alias("root"), F.col("path").alias("proof"))
