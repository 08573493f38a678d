"""Mixing sources to target weights, in shards that each hold the whole mix.

Documents of a source are dealt by hash into ``BLOCKS`` blocks.  A source's target says how often its
blocks are drawn: all of them once for each whole repeat, and for the rest blocks in a random order.
The last block drawn is taken in part, up to the document that brings the source nearest to its target.

A splitting tree deals the drawn blocks to output shards.  Each node splits its exact count of blocks of
every source between its two halves by a multivariate hypergeometric draw, which is how a random deal of
all blocks would fall, so every shard is a fair sample of the mix.  Shards then take disjoint runs
of each source's permuted blocks, and the documents of a shard are shuffled within it.

A null text has size 0 and is dealt like any other; an empty table gives an empty mix.  Columns of the documents
pass through, whatever their names; only ``dealt_mix`` replaces those called ``shard`` and ``place``.

The driver handles one number for each source and block, never documents.  All draws follow from fixed
seeds and the documents' content, so reruns agree.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.sinks.tables import stage
from quarry.sources.tables import read_table

BLOCKS = 128
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
#: Shards hold about this many words; small mixes are dealt to ``LEAST_SHARDS`` smaller ones.
SHARD_WORDS, LEAST_SHARDS = 8_000_000, 8
PLAN = "plan_source string, plan_block int, source_size bigint, target double, shards array<int>, edge_shard int, edge_hash bigint"


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float]) -> dict[str | None, float]:
    """Share the total size by weight; what a source cannot use at ``MAX_REPEATS`` goes to the others by weight."""
    targets, open_, left = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if weights[s] * unit > MAX_REPEATS * sizes[s]}
        for s in over or open_:
            targets[s] = float(MAX_REPEATS * sizes[s]) if over else weights[s] * unit
        left -= sum(targets[s] for s in over)
        open_ = open_ - over if over else set()
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Deal each source's exact number of blocks to ``shards`` shards of equal size."""
    if shards == 1:
        return [quotas]
    half = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return split_quotas(left, half, rng) + split_quotas(quotas - left, shards - half, rng)


def _sized(documents: DataFrame) -> DataFrame:
    """Add a document's size in words, a hash of its content, and its block."""
    return documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")) \
        .withColumn("_hash", F.xxhash64("doc_id", "text")).withColumn("_block", F.pmod("_hash", F.lit(BLOCKS)).cast("int"))


def plan_mix(documents: DataFrame) -> DataFrame:
    """Which shards take each block of each source (schema ``PLAN``), for ``documents`` (doc_id, text, source).

    Sources are ordered by code point, nulls last, and weigh 1, 2, 3, repeating.
    """
    spark = documents.sparkSession
    rows = stage(_sized(documents.select("doc_id", "text", "source")).select("source", "size", "_hash", "_block"), "mix-sizes")
    blocks: dict = {}
    for source, block, size in rows.groupBy("source", "_block").agg(F.sum("size")).collect():
        blocks.setdefault(source, np.zeros(BLOCKS, dtype=np.int64))[block] = size
    names = sorted((s for s in blocks if s is not None)) + [None] * (None in blocks)
    sizes = {s: int(blocks[s].sum()) for s in names}
    targets = source_targets(sizes, {s: float(WEIGHTS[i % len(WEIGHTS)]) for i, s in enumerate(names)})
    rng = np.random.default_rng(7)
    draws, edges = {}, []
    for s in names:
        repeats = min(int(targets[s] // sizes[s]), MAX_REPEATS) if sizes[s] else 0
        rest = targets[s] - repeats * sizes[s]
        order = rng.permutation(BLOCKS)
        whole = int(np.searchsorted(np.cumsum(blocks[s][order]), rest, side="right")) if sizes[s] else 0
        draws[s] = np.concatenate([*(rng.permutation(BLOCKS) for _ in range(repeats)), order[:whole + 1]])
        edges.append((s, int(order[whole]) if whole < BLOCKS and sizes[s] else -1, float(rest - blocks[s][order[:whole]].sum())))
    # how far into the last block, in the order of the documents' hashes, a source reaches its target
    edge = F.broadcast(spark.createDataFrame(edges, "edge_source string, edge_block int, wanted double"))
    run = Window.partitionBy("source").orderBy("_hash")
    same = rows.groupBy("source", "_block", "_hash").agg(F.sum("size").alias("size"))
    reached = same.join(edge, same["source"].eqNullSafe(edge["edge_source"]) & (same["_block"] == edge["edge_block"])) \
        .withColumn("middle", F.sum("size").over(run) - F.col("size") / 2).filter("middle < wanted")
    cut = {r[0]: r[1] for r in reached.groupBy("source").agg(F.max("_hash")).collect()}
    quotas = np.array([len(draws[s]) for s in names], dtype=np.int64)
    shards = max(1, min(max(int(sum(sizes.values()) // SHARD_WORDS), LEAST_SHARDS), int(quotas.sum()))) if names else 1
    dealt = np.array(split_quotas(quotas, shards, rng)) if names else []
    plan = []
    for i, (s, (_, edge_block, _)) in enumerate(zip(names, edges)):
        shard = np.repeat(np.arange(shards), dealt[:, i]).tolist()
        taken: dict[int, list[int]] = {b: [] for b in range(BLOCKS)}
        whole = len(draws[s]) - (edge_block >= 0)
        for block, place in zip(draws[s][:whole].tolist(), shard):
            taken[block].append(place)
        plan += [(s, b, sizes[s], targets[s], places, *((shard[-1], cut[s]) if b == edge_block and s in cut else (None, None)))
                 for b, places in taken.items()]
    return spark.createDataFrame(plan, PLAN)


def drawn(documents: DataFrame) -> DataFrame:
    """Add to each row of ``documents`` its ``size``, its source's size and ``target``, and ``_shards``, one for each copy taken.

    The plan is broadcast: it has ``BLOCKS`` rows for each source.
    """
    plan = F.broadcast(plan_mix(documents))
    rows = _sized(documents)
    joined = rows.join(plan, rows["source"].eqNullSafe(plan["plan_source"]) & (rows["_block"] == plan["plan_block"]))
    part = F.when(F.col("_hash") <= F.col("edge_hash"), F.array("edge_shard")).otherwise(F.array().cast("array<int>"))
    return joined.withColumn("_shards", F.concat("shards", part))


def _copies(documents: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes: the document as ``_row``, its ``shard`` and its ``place`` there."""
    rows = documents.select("doc_id", "text", "source", F.struct(*documents.columns).alias("_row"))
    copies = drawn(rows).select("_row", "_hash", F.posexplode("_shards").alias("_copy", "shard"))
    return copies.withColumn("place", F.xxhash64("_hash", "_copy")).repartition("shard").sortWithinPartitions("shard", "place")


def dealt_mix(documents: DataFrame) -> DataFrame:
    """The rows of ``mix_sources`` with their ``shard`` and their ``place`` in its shuffle, for writers that keep this order."""
    own = [F.col("_row").getField(c).alias(c) for c in documents.columns if c not in ("shard", "place")]
    return _copies(documents).select(*own, "shard", "place")


def mix_sources(documents: DataFrame) -> DataFrame:
    """The mixed documents, repeats included, shard by shard and shuffled within each; columns stay the same."""
    return _copies(documents).select("_row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, and the shards that hold its copies."""
    rows = drawn(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("_shards")).alias("taken"),
                       F.array_sort("_shards").alias("shards"))
