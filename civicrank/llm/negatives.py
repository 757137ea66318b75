"""Hard negatives for contrastive training: near vectors of another label.

For every anchor, the best-scoring vectors of its own label are its positives.
The negatives of a pair are the best-scoring vectors of other labels whose
scores lie in a window below the positive's: close enough to teach something,
not so close that they may be positives with a wrong label.

Scores are exact inner products of vectors in fixed-point form.  They are found
by threshold joins in the manner of L2AP.  Vectors are dealt to shards, and each
anchor asks every shard for all scores above a threshold.  The shard's inverted
index leaves out the last dimensions of a vector where their norm shows that
they alone can't reach the threshold; partial scores are added up dimension by
dimension, and vectors whose remaining norm no longer suffices are given up.
Thresholds start high and are lowered until each anchor has what it asks for.

Cases: vectors without an id, a label or a vector, and those with null or
non-finite components, take no part; rows with equal ids count as one, that with
the smallest label and vector; ties go to the smaller id; vectors are held
against those of equal length only; pairs whose window holds nothing give no
rows, and an empty table an empty result.  Scores must stay below 2**53.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicrank.llm.tables import saved

POSITIVES = 5
NEGATIVES = 10
# The window of a negative's score, in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
SCALE = 256

# A shard is held in memory with its scores for one batch of anchors.
MOST_SHARD_VECTORS = 100_000
LEAST_SHARD_VECTORS = 5_000
BLOCK_ANCHORS = 50_000
BATCH = 64
DIMENSIONS_AT_ONCE = 24

# Thresholds, one after the other: for positives as shares of the highest
# possible score, for negatives as depths into the window.
POSITIVE_SHARES = (0.7, 0.4, 0.25, 0.1, -1)
WINDOW_DEPTHS = (0.1, 0.4, 1)


def fixed_point_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and ``vector``, its components times ``scale`` rounded
    down, of the rows of ``vectors`` (vec_id, label, embedding) that count."""
    v = F.col("embedding").cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~bad)
    row = F.struct(F.col("label").cast("long").alias("label"), F.transform(v, lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    return whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("dims"))


class DimensionIndex:
    """The vectors of a shard by dimension, those that weigh most first."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-(vectors * vectors).sum(axis=0), kind="stable")
        self.vectors = np.ascontiguousarray(vectors[:, self.order].T)
        self.cuts = [*range(0, len(self.order), DIMENSIONS_AT_ONCE), len(self.order)]
        self.rest = self.rests(self.vectors)

    def rests(self, by_dimension: np.ndarray) -> np.ndarray:
        """Per cut, the norm of what each vector has from there on."""
        return np.stack([np.sqrt((by_dimension[c:] ** 2).sum(axis=0)) for c in self.cuts])

    def scores_above(self, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each of ``anchors``, the places of all vectors whose score is at
        least the anchor's ``least``, and their scores."""
        asked = anchors[:, self.order].T
        asked_rest = self.rests(asked)
        # The norm that a vector's dimensions need to reach any anchor's
        # threshold, a little less for rounding.
        needed = (least / np.maximum(asked_rest[0], 1e-300)).min() * (1 - 1e-9)
        alive = np.flatnonzero(self.rest[0] >= needed)
        partial = np.zeros((len(anchors), len(alive)))
        indexed = np.zeros(len(alive), np.int64)
        for k, (start, end) in enumerate(zip(self.cuts[:-1], self.cuts[1:], strict=True)):
            listed = np.flatnonzero(self.rest[k, alive] >= needed)
            partial[:, listed] += asked[start:end].T @ self.vectors[start:end, alive[listed]]
            indexed[listed] = k + 1
            # Scores are whole numbers, so half of one is more than rounding.
            if end < len(self.order):
                hopeful = (partial + asked_rest[k + 1][:, None] * self.rest[k + 1, alive] >= least[:, None] - 0.5).any(axis=0)
                hopeful |= indexed <= k
                alive, partial, indexed = alive[hopeful], partial[:, hopeful], indexed[hopeful]
        # What was left out of the index is added for those that remain.
        for k in np.unique(indexed[indexed < len(self.cuts) - 1]).tolist():
            some = np.flatnonzero(indexed == k)
            partial[:, some] += asked[self.cuts[k] :].T @ self.vectors[self.cuts[k] :, alive[some]]
        for scores, enough in zip(partial, partial >= least[:, None], strict=True):
            at = np.flatnonzero(enough)
            yield alive[at], scores[at]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, ties to smaller ids."""
    at = np.arange(len(scores))
    if len(at) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(at) - k)[len(at) - k])
    return at[np.lexsort([ids[at], -scores[at]])][:k]


def shard_positives(index: DimensionIndex, ids: np.ndarray, labels: np.ndarray, anchors: dict, k: int) -> Iterator[tuple]:
    """(anchor_id, vec_id, score) of the ``k`` best of each anchor's label."""
    own_ids, own_labels, vectors = anchors["vec_id"], anchors["label"], anchors["vector"]
    highest = np.sqrt((vectors**2).sum(axis=1)) * index.rest[0].max(initial=0) + 1
    waiting = np.arange(len(own_ids))
    for share in POSITIVE_SHARES:
        unfilled = []
        for at in range(0, len(waiting), BATCH):
            asked = waiting[at : at + BATCH]
            for anchor, (places, scores) in zip(asked.tolist(), index.scores_above(vectors[asked], highest[asked] * share), strict=True):
                fits = (labels[places] == own_labels[anchor]) & (ids[places] != own_ids[anchor])
                places, scores = places[fits], scores[fits]
                if len(places) < k and share > -1:
                    unfilled.append(anchor)
                else:
                    yield from ((own_ids[anchor], ids[places[i]], scores[i]) for i in best(scores, ids[places], k))
        waiting = np.array(unfilled, np.int64)


def shard_negatives(index: DimensionIndex, ids: np.ndarray, labels: np.ndarray, anchors: dict, k: int, least: int, most: int) -> Iterator[tuple]:
    """(anchor_id, positive_id, positive_score, vec_id, score) of the ``k``
    best of other labels in the window of each anchor's positive."""
    positive = anchors["positive_score"]
    low, high = np.ceil(positive * least / 100), np.floor(positive * most / 100)
    waiting = np.flatnonzero(low <= high)
    waiting = waiting[np.argsort(anchors["vec_id"][waiting], kind="stable")]
    for depth in WINDOW_DEPTHS:
        unfilled = []
        # An anchor asks once for the windows of all its positives.
        _, first = np.unique(anchors["vec_id"][waiting], return_index=True)
        floors = np.ceil(high - depth * (high - low))
        lowest = np.minimum.reduceat(floors[waiting], first) if len(waiting) else floors[waiting]
        pairs = np.split(waiting, first[1:])
        for at in range(0, len(first), BATCH):
            asked = waiting[first[at : at + BATCH]]
            for own, (places, scores) in zip(pairs[at : at + BATCH], index.scores_above(anchors["vector"][asked], lowest[at : at + BATCH]), strict=True):
                other = labels[places] != anchors["label"][own[0]]
                places, scores = places[other], scores[other]
                for pair in own.tolist():
                    inside = np.flatnonzero((scores <= high[pair]) & (scores >= floors[pair]))
                    if len(inside) < k and depth < 1:
                        unfilled.append(pair)
                        continue
                    inside = inside[best(scores[inside], ids[places[inside]], k)]
                    yield from ((anchors["vec_id"][pair], anchors["positive_id"][pair], positive[pair], ids[places[i]], scores[i]) for i in inside)
        waiting = np.array(unfilled, np.int64)


def _arrays(table: pa.Table) -> dict[str, np.ndarray]:
    columns = {name: table.column(name).combine_chunks() for name in table.column_names}
    return {n: c.flatten().to_numpy().reshape(len(c), -1) if n == "vector" else c.to_numpy() for n, c in columns.items()}


def ask_shards(anchors: DataFrame, vectors: DataFrame, search: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """What ``search`` finds for blocks of ``anchors`` on shards of ``vectors``."""
    n, cores = vectors.count(), vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, math.ceil(n / MOST_SHARD_VECTORS), min(cores, n // LEAST_SHARD_VECTORS))
    blocks = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))
    asked = anchors.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))})
    offered = vectors.withColumns({"shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    names = [part.split()[0] for part in schema.split(", ")]

    def find(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and offered.num_rows:
            shard = _arrays(offered)
            found = list(search(DimensionIndex(shard["vector"]), shard["vec_id"], shard["label"], _arrays(asked)))
        columns = zip(*found, strict=True) if found else [()] * len(names)
        return pa.table({name: pa.array(np.array(c, np.int64)) for name, c in zip(names, columns, strict=True)})

    keys = ["dims", "shard", "block"]
    return asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(find, schema)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """Ranked negatives for each of ``anchors`` and its positives among
    ``vectors`` (both as made by ``fixed_point_vectors``): anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score."""
    near = ask_shards(anchors, vectors, lambda *shard: shard_positives(*shard, positives), "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("place", place).filter(F.col("place") <= positives).drop("place")
    pairs = saved(anchors.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "anchor-positives")
    found = ask_shards(
        pairs, vectors, lambda *shard: shard_negatives(*shard, negatives, least_percent, most_percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
