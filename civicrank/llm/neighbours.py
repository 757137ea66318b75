"""Approximate nearest neighbours over sharded, robust-pruned graphs.

Vectors are dealt at random to shards of a bounded size.  Each shard links its
vectors in a directed graph: a greedy beam search over the graph as it stands
proposes neighbours for each vector, and relaxed distance pruning keeps a few
of them in different directions, so that a search gets near any point in few
steps.  Queries travel in blocks; each block is beam-searched on every shard,
and the shards' best finds are merged and ranked by exact cosine.

Equal vectors share one node of their shard's graph and are told apart only in
the result, so a vector that a third of all rows repeat neither distorts the
graph nor crowds out other finds.

Cases: vectors that are null, empty, zero or hold null or non-finite components
take no part; vectors of another length than the query's are no candidates of
it; a row never finds its own id; repeated ids are found once, at their best
score; ties go to the smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicrank.llm.tables import saved
from civicrank.sources.tables import read_table

NEIGHBOURS = 5
SHARD_VECTORS = 10_000
BLOCK_QUERIES = 4_000
DEGREE = 24
BUILD_BEAM = 40
SEARCH_BEAM = 192
ENTRY_POINTS = 16
RELAXATION = 1.2
EXPANDED_AT_ONCE = 4
BATCH = 512


def beam_search(points: np.ndarray, graph: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query, nearest first, as
    (nodes, squared distances); -1 where fewer were found."""
    rows = np.arange(len(queries))[:, None]

    def distances(nodes: np.ndarray) -> np.ndarray:
        near = 2 - 2 * np.matmul(points[nodes], queries[:, :, None])[:, :, 0]
        return np.where(nodes < 0, np.inf, near)

    nodes = np.broadcast_to(entries, (len(queries), len(entries)))
    nodes = np.concatenate([nodes, np.full((len(queries), max(0, beam - len(entries))), -1)], axis=1)
    found, done = distances(nodes), nodes < 0
    while True:
        order = np.argsort(np.where(done, np.inf, found), axis=1)[:, :EXPANDED_AT_ONCE]
        fresh = ~done[rows, order]
        if not fresh.any():
            break
        done[rows, order] = True
        ahead = np.where(fresh[:, :, None], graph[nodes[rows, order]], -1).reshape(len(queries), -1)
        nodes = np.concatenate([nodes, ahead], axis=1)
        found = np.concatenate([found, distances(ahead)], axis=1)
        done = np.concatenate([done, ahead < 0], axis=1)
        # Of a node met twice the first entry, which knows if it is done, stays.
        by_node = np.argsort(nodes, axis=1, kind="stable")
        again = np.zeros(nodes.shape, bool)
        again[rows, by_node[:, 1:]] = nodes[rows, by_node[:, 1:]] == nodes[rows, by_node[:, :-1]]
        found = np.where(again, np.inf, found)
        nearest = np.argpartition(found, beam - 1, axis=1)[:, :beam]
        nodes, found, done = nodes[rows, nearest], found[rows, nearest], done[rows, nearest]
        nodes, done = np.where(np.isinf(found), -1, nodes), done | np.isinf(found)
    order = np.argsort(found, axis=1, kind="stable")
    return nodes[rows, order], found[rows, order]


def robust_prune(points: np.ndarray, centres: np.ndarray, candidates: np.ndarray, relaxation: float) -> np.ndarray:
    """Up to ``DEGREE`` of each centre's candidates (-1: none): the nearest,
    then again the nearest of those not much closer to one already chosen."""
    rows = np.arange(len(centres))
    near = 2 - 2 * np.matmul(points[candidates], points[centres][:, :, None])[:, :, 0]
    near = np.where((candidates < 0) | (candidates == centres[:, None]), np.inf, near)
    between = 2 - 2 * np.matmul(points[candidates], points[candidates].transpose(0, 2, 1))
    chosen = np.full((len(centres), DEGREE), -1)
    for k in range(DEGREE):
        best = near.argmin(axis=1)
        open_ = np.isfinite(near[rows, best])
        if not open_.any():
            break
        chosen[open_, k] = candidates[rows, best][open_]
        covered = relaxation**2 * between[rows, best] <= near
        covered[rows, best] = True
        near[covered & open_[:, None]] = np.inf
    return chosen


def build_graph(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Out-neighbours of each of ``points`` (distinct unit vectors), -1 where
    there are fewer than ``DEGREE``, and the entry points of searches."""
    n, random = len(points), np.random.default_rng(seed)
    entries = np.unique(np.concatenate([[(points @ points.mean(axis=0)).argmax()], random.integers(n, size=min(n, ENTRY_POINTS) - 1)]))
    graph = random.integers(n, size=(n, DEGREE))
    for relaxation in (1.0, RELAXATION):
        order = random.permutation(n)
        for at in range(0, n, BATCH):
            centres = order[at : at + BATCH]
            proposed, _ = beam_search(points, graph, entries, points[centres], BUILD_BEAM)
            graph[centres] = robust_prune(points, centres, np.concatenate([proposed, graph[centres]], axis=1), relaxation)
            # Every chosen neighbour is offered the edge back.
            ends, starts = graph[centres].ravel(), np.repeat(centres, DEGREE)
            starts, ends = starts[ends >= 0], ends[ends >= 0]
            by_end = np.argsort(ends, kind="stable")
            starts, ends = starts[by_end], ends[by_end]
            targets, first = np.unique(ends, return_index=True)
            place = np.arange(len(ends)) - np.repeat(first, np.diff(np.append(first, len(ends))))
            offered = np.full((len(targets), DEGREE), -1)
            fits = place < DEGREE
            offered[np.searchsorted(targets, ends[fits]), place[fits]] = starts[fits]
            offered[(offered[:, :, None] == graph[targets][:, None, :]).any(axis=2)] = -1
            merged = np.concatenate([graph[targets], offered], axis=1)
            full = (merged >= 0).sum(axis=1) > DEGREE
            simple = np.argsort(merged[~full] < 0, axis=1, kind="stable")[:, :DEGREE]
            graph[targets[~full]] = np.take_along_axis(merged[~full], simple, axis=1)
            for part in np.array_split(np.flatnonzero(full), max(1, full.sum() // BATCH)):
                graph[targets[part]] = robust_prune(points, targets[part], merged[part], relaxation)
    return graph, entries


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in single precision."""
    return (vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]).astype(np.float32)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, the vector in double precision and its length, of rows that can
    be compared."""
    v = F.col("embedding").cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists(v, lambda x: x != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & ~bad & some).select(F.col("vec_id").cast("long"), v.alias("vector"), F.size("embedding").alias("dims"))


def index_vectors(vectors: DataFrame, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The graph index of ``usable_vectors``: one row per shard, with its
    distinct vectors, their ids, the graph and the entry points."""
    shards = max(1, math.ceil(vectors.count() / shard_vectors))

    def build(keys: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        distinct, node = np.unique(np.stack(group["vector"].to_numpy()), axis=0, return_inverse=True)
        graph, entries = build_graph(unit(distinct))
        columns = {
            "vectors": distinct, "ids": group["vec_id"].to_numpy(np.int64), "nodes": node.ravel().astype(np.int32),
            "graph": graph.astype(np.int32), "entries": entries.astype(np.int32),
        }
        return pd.DataFrame({"dims": [keys[0]], "shard": [keys[1]]} | {k: [v.tobytes()] for k, v in columns.items()})

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return dealt.groupBy("dims", "shard").applyInPandas(build, "dims int, shard int, vectors binary, ids binary, nodes binary, graph binary, entries binary")


def search_shard(index: pd.Series, ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best finds of each query on one shard."""
    vectors = np.frombuffer(index["vectors"]).reshape(-1, int(index["dims"]))
    members, nodes = np.frombuffer(index["ids"], np.int64), np.frombuffer(index["nodes"], np.int32)
    graph = np.frombuffer(index["graph"], np.int32).reshape(-1, DEGREE)
    by_node = np.argsort(nodes, kind="stable")  # ids of a node stay in order
    first = np.searchsorted(nodes[by_node], np.arange(len(vectors) + 1))
    points, lengths = unit(vectors), np.sqrt((vectors * vectors).sum(axis=1))
    for at in range(0, len(ids), BATCH):
        own, batch = ids[at : at + BATCH], queries[at : at + BATCH]
        found, _ = beam_search(points, graph, np.frombuffer(index["entries"], np.int32), unit(batch), beam)
        query, place = np.nonzero(found >= 0)
        node = found[query, place]
        score = (batch[query] * vectors[node]).sum(axis=1) / (np.sqrt((batch * batch).sum(axis=1))[query] * lengths[node])
        # The k + 1 smallest ids of a node are enough: one may be the query's.
        copies = np.minimum(first[node + 1] - first[node], k + 1)
        step = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        finds = pd.DataFrame({"query_id": np.repeat(own[query], copies), "vec_id": members[by_node[np.repeat(first[node], copies) + step]], "score": np.repeat(score, copies)})
        finds = finds[finds["query_id"] != finds["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        yield finds.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)


def nearest(queries: DataFrame, index: DataFrame, k: int = NEIGHBOURS, beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``k`` nearest vectors found for each of ``queries`` (as made by
    ``usable_vectors``) in a written ``index``: query_id, rank, vec_id, score."""
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    last_shard = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    asked = queries.withColumns({
        "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"),
        "shard": F.explode(F.sequence(F.lit(0), F.lit(last_shard))),
    })
    offered = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or offered.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat(search_shard(offered.iloc[0], asked["vec_id"].to_numpy(), np.stack(asked["vector"].to_numpy()), k, beam))

    keys = ["dims", "shard", "block"]
    finds = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    finds = finds.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return finds.withColumn("rank", best).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest stored vectors of every fiftieth one."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest(vectors.filter(F.col("vec_id") % 50 == 0), saved(index_vectors(vectors), "vector-index"))
