"""The most similar other vectors of every vector, by cosine, through clustered cells.

Vectors are filed under the nearest of up to ``MAX_CELLS`` centres, and each vector is compared with the
vectors of its nearest cells only.  Centres are fitted on a sample of at most ``SAMPLE_ROWS`` vectors; the same
sample says how many cells a search must open to find ``SAMPLE_RECALL`` of the true neighbours.  Every vector
is filed and searched for, whatever the sample held.

Equal vectors are searched for once.  Cells are compared in blocks of about ``BLOCK_ROWS`` vectors on either side, so
a crowded cell is spread over many tasks, and each block returns only its best few for each vector.  A vector's own
cell is searched first: what the others hold is returned only if it is as good as the last of the best few found there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sinks.tables import stage

SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 500
SAMPLE_RECALL = 0.97
CELL_ROWS = 250
MAX_CELLS = 1_000
BLOCK_ROWS = 4_096
FOUND = "id bigint, neighbor bigint, similarity double"


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column, scaled to length one."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``cells`` clusters of unit vectors; a cluster that runs empty keeps its centre."""
    rng = np.random.default_rng(11)
    centres = sample[rng.choice(len(sample), cells, replace=False)]
    for _ in range(rounds):
        home = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def cells_to_open(sample: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many nearest cells hold ``SAMPLE_RECALL`` of the true neighbours of the sample's first vectors."""
    queries = sample[:SAMPLE_QUERIES]
    alike = queries @ sample.T
    np.fill_diagonal(alike, -2)
    neighbours = np.argsort(-alike, axis=1)[:, :k]
    rank = np.argsort(np.argsort(-(queries @ centres.T), axis=1), axis=1)
    home = (sample @ centres.T).argmax(1)
    needed = np.take_along_axis(rank, home[neighbours], axis=1)
    return int(np.quantile(needed, SAMPLE_RECALL, method="higher")) + 1


def _compare(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best ``k`` of ``rows`` for each of ``queries``, less those below the query's ``least`` similarity."""
    if not len(rows) or not len(queries):
        return pa.table({"id": pa.array([], pa.int64()), "neighbor": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64())})
    ids, vectors = rows["id"].to_numpy(), unit_vectors(rows["vector"])
    order = np.argsort(ids)  # ties go to smaller ids
    ids, vectors = ids[order], vectors[order]
    found = []
    wanted, asked, least = unit_vectors(queries["vector"]), queries["id"].to_numpy(), queries["least"].to_numpy()
    for a in range(0, len(wanted), 512):
        alike = wanted[a:a + 512] @ vectors.T
        best = np.argsort(-alike, axis=1, kind="stable")[:, :k]
        similarity = np.take_along_axis(alike, best, axis=1)
        query, place = np.nonzero(similarity >= least[a:a + 512, None])
        found.append((asked[a + query], ids[best[query, place]], similarity[query, place]))
    return pa.table(dict(zip(("id", "neighbor", "similarity"), map(np.concatenate, zip(*found)))))


def _best(rows: DataFrame, key: str, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of each key, with their ``rank``; Spark cuts the rows of a key before it shuffles them."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).filter(F.col("rank") <= k)


def _search(vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar rows of ``vectors`` (id, vector; all different) for each of them, itself included."""
    n = vectors.count()
    drawn = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).toArrow()
    if not n:
        return vectors.sparkSession.createDataFrame([], FOUND)
    sample = unit_vectors(drawn["vector"])
    centres = fit_centres(sample, max(1, min(n // CELL_ROWS, MAX_CELLS, len(sample) // 2)))
    opened = cells_to_open(sample, centres, min(k, len(sample)))

    def file(batches):
        for batch in batches:
            if batch.num_rows:
                alike = unit_vectors(batch.column("vector")) @ centres.T
                nearest = np.argsort(-alike, axis=1)[:, :opened].astype(np.int32)
                cells = pa.ListArray.from_arrays(pa.array(np.arange(0, nearest.size + 1, nearest.shape[1]), pa.int32()), pa.array(nearest.ravel()))
                yield pa.record_batch({"id": batch.column("id"), "vector": batch.column("vector"), "cells": cells})

    filed = stage(vectors.mapInArrow(file, "id bigint, vector array<float>, cells array<int>"), "filed-vectors")
    rows = filed.select("id", "vector", F.col("cells")[0].alias("cell"))

    def blocks(of: DataFrame, name: str) -> DataFrame:
        return of.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    def compared(queries: DataFrame) -> DataFrame:
        """The best of each block of a query's cell."""
        # at most MAX_CELLS rows
        sizes = stage(blocks(rows, "row_block").join(blocks(queries, "query_block"), "cell"), "cell-sizes")

        def dealt(of: DataFrame, own: str, other: str) -> DataFrame:
            """Put each row into one block of its side, and a copy of it before every block of the other."""
            return of.join(F.broadcast(sizes), "cell").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int")).withColumn(
                other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).groupBy("cell", "row_block", "query_block")

        pairs = dealt(rows, "row_block", "query_block").cogroup(dealt(queries, "query_block", "row_block"))
        return pairs.applyInArrow(lambda left, right: _compare(left, right, k), FOUND)

    order = F.desc("similarity"), F.asc("neighbor")
    # Aliases keep the two sides of one table apart.
    own = [F.col("id").alias("id"), F.col("vector").alias("vector")]
    home = stage(_best(compared(filed.select(*own, F.col("cells")[0].alias("cell"), F.lit(-2.0).alias("least"))), "id", k, *order).drop("rank"), "home-neighbours")
    # Rounding may differ between blocks, so equal similarities are let through.
    least = home.groupBy("id").agg(F.when(F.count("*") == k, F.min("similarity") - 1e-9).otherwise(-2.0).alias("least"))
    others = filed.join(least, "id").select(*own, F.explode(F.slice("cells", 2, max(1, opened))).alias("cell"), "least")
    return _best(home.union(compared(others)), "id", k, *order)


def most_similar(vectors: DataFrame, k: int = 10) -> DataFrame:
    """(id, rank, neighbor, similarity): the ``k`` other rows of ``vectors`` (id, vector) most similar to each row.

    Vectors that are null or have no direction take no part; all others must have one length.  Neighbours are
    approximate, similarities exact.
    """
    ship_package(vectors.sparkSession)
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    usable = stage(vectors.select(F.col("id").cast("bigint").alias("id"), F.col("vector").cast("array<float>").alias("vector")).filter(
        (length > 0) & (length < float("inf"))), "usable-vectors")
    distinct = stage(usable.groupBy("vector").agg(F.min("id").alias("id")), "distinct-vectors")
    # No vector lists more than k others, so the first k + 1 rows of equal ones are all that can be listed.
    members = usable.join(distinct.withColumnRenamed("id", "group"), "vector").select("group", "id")
    listed = _best(members, "group", k + 1, F.asc("id")).select(F.col("group").alias("neighbor"), F.col("id").alias("member"))
    near = _best(_search(distinct, k + 1).drop("rank").join(listed, "neighbor"), "id", k + 1, F.desc("similarity"), F.asc("member"))
    near = stage(near.select(F.col("id").alias("group"), "member", "similarity"), "group-neighbours")
    found = members.join(near, "group").filter("id <> member")
    return _best(found, "id", k, F.desc("similarity"), F.asc("member")).select("id", "rank", F.col("member").alias("neighbor"), "similarity")
