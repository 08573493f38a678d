"""Approximate nearest neighbours by a forest of random-projection trees.

The forest's splits are fitted on a bounded sample, and every vector is then filed under one leaf of each
tree.  A query walks all trees through one shared priority queue, always opening the branch whose
splits it misses by the smallest sum of squares, about its squared distance to that branch, until the leaves it reached hold enough of the sample.  Leaves and queries
meet in a co-grouped shuffle, where exact double-precision distances rank the candidates.

Of equal vectors only the ``k + 1`` with the smallest ids can be among the ``k`` nearest of anything, so
the others leave before any leaf is filled; Spark applies that limit before the shuffle.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.words import record
from quarry.session import ship_package
from quarry.sinks.tables import stage
from quarry.sources.tables import read_table

SAMPLE = 100_000
TREES = 8
LEAF = 100
#: Share of each tree's vectors that a query's leaves hold on average, and the least number of sampled
#: ones.  Evenly spread vectors of 64 dimensions need this much for a recall of 0.95; clustered ones less.
PROBED_SHARE, PROBED_LEAST = 0.08, 2_000


@dataclass
class Tree:
    """Node i splits by ``normals[i]`` at ``cuts[i]``; a child below zero is leaf ``-1 - child``."""

    normals: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> Tree:
        """Halve the sample by planes between random pairs of points until ``LEAF`` points are left."""
        normals, cuts, children, sizes = [], [], [], []

        def grow(rows: np.ndarray) -> int:
            if len(rows) > LEAF:
                a, b = sample[rng.choice(rows, 2, replace=False)]
                along = sample[rows] @ (a - b)
                cut = float(np.median(along))
                above = along > cut
                if above.any():
                    node = len(cuts)
                    normals.append(a - b)
                    cuts.append(cut)
                    children.append([0, 0])
                    children[node] = [grow(rows[~above]), grow(rows[above])]
                    return node
            sizes.append(len(rows))
            return -len(sizes)

        grow(np.arange(len(sample)))
        return cls(np.array(normals).reshape(-1, sample.shape[1]), np.array(cuts), np.array(children, dtype=int).reshape(-1, 2), np.array(sizes))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        node = np.full(len(vectors), 0 if len(self.cuts) else -1)
        while (rows := np.flatnonzero(node >= 0)).size:
            at = node[rows]
            above = np.einsum("ij,ij->i", vectors[rows], self.normals[at]) > self.cuts[at]
            node[rows] = self.children[at, above.astype(int)]
        return -1 - node


def probe(forest: list[Tree], vector: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """Leaves (tree, leaf) nearest to ``vector`` over all trees, until they hold ``wanted`` sampled points."""
    margins = [(t.normals @ vector - t.cuts) / np.maximum(np.linalg.norm(t.normals, axis=1), 1e-30) for t in forest]
    queue = [(0.0, i, 0 if len(t.cuts) else -1) for i, t in enumerate(forest)]
    found, held = [], 0
    while queue and held < wanted:
        missed, i, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[i][node]
            near = int(margin > 0)
            heapq.heappush(queue, (missed + margin * margin, i, int(forest[i].children[node, 1 - near])))
            node = int(forest[i].children[node, near])
        found.append((i, -1 - node))
        held += int(forest[i].sizes[-1 - node])
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, vector) without vectors that are null, all zero, of another length than most, or not finite."""
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = vectors.select("vec_id", x.cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & finite & F.exists(x, lambda v: v != 0))
    length = kept.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.filter(F.size("vector") == (length[0] if length else 0)).distinct()


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (vec_id, vector) found for each of ``queries``, rows of the same kind.

    Returns (query_id, rank, vec_id, score); the score is the Euclidean distance, ties go to the smaller
    ``vec_id``, and a vector never finds its own id.  Fewer than ``k`` rows come back when fewer exist.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    few = Window.partitionBy("vector").orderBy("vec_id")
    kept = stage(vectors.withColumn("n", F.row_number().over(few)).filter(F.col("n") <= k + 1).select("vec_id", "vector"), "vectors")
    total = kept.count()
    if not total:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    drawn = kept.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, SAMPLE / total))
    sample = np.array([r[0] for r in drawn.select("vector").toLocalIterator()] or [kept.first()[1]])
    rng = np.random.default_rng(5)
    forest = spark.sparkContext.broadcast([Tree.fit(sample, rng) for _ in range(TREES)])
    wanted = int(max(PROBED_LEAST, PROBED_SHARE * len(sample))) * TREES

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().reshape(len(column), -1)

    def file(batches):
        for batch in batches:
            if batch.num_rows:
                for i, tree in enumerate(forest.value):
                    yield record({"tree": np.full(batch.num_rows, i), "leaf": tree.leaves(matrix(batch.column("vector"))), "vec_id": batch.column("vec_id"), "vector": batch.column("vector")})

    def route(batches):
        for batch in batches:
            for row, vector in enumerate(matrix(batch.column("vector")) if batch.num_rows else []):
                places = np.array(probe(forest.value, vector, wanted))
                again = pa.array(np.full(len(places), row))
                yield record({"tree": places[:, 0], "leaf": places[:, 1], "vec_id": batch.column("vec_id").take(again), "vector": batch.column("vector").take(again)})

    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = {"query_id": [np.zeros(0, np.int64)], "vec_id": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
        if asked.num_rows and held.num_rows:
            ids, points = held["vec_id"].to_numpy(), matrix(held["vector"].combine_chunks())
            for query, vector in zip(asked["vec_id"].to_pylist(), matrix(asked["vector"].combine_chunks())):
                score = np.sqrt(((points - vector) ** 2).sum(1))
                best = np.lexsort((ids, score))[:k + 1]
                best = best[ids[best] != query][:k]
                for name, x in (("query_id", np.full(len(best), query)), ("vec_id", ids[best]), ("score", score[best])):
                    out[name].append(x)
        return pa.table({name: np.concatenate(x) for name, x in out.items()})

    schema = "tree bigint, leaf bigint, vec_id bigint, vector array<double>"
    asked, held = queries.select("vec_id", "vector").mapInArrow(route, schema), kept.mapInArrow(file, schema)
    found = asked.groupBy("tree", "leaf").cogroup(held.groupBy("tree", "leaf")).applyInArrow(
        rank, "query_id bigint, vec_id bigint, score double").distinct()
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all of them."""
    vectors = stage(usable(read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))), "usable-vectors")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
