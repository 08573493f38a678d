"""A Merkle tree over a dataset: one root hash for all rows, and a proof for each row.

The rows of a source, in the order of their ids, are the leaves of the source's tree; every ``FANOUT``
neighbouring nodes hash to one above them until one is left, the source's *subroot*.  Subroots in the order of
their sources form the same kind of tree, whose top is the *root*.  All digests are SHA-256 over UTF-8 text,
written as hexadecimal digits, which is also how they enter the hashes above them.

**Distribution.**  A tree is cut into aligned blocks of ``BLOCK`` nodes, which are whole subtrees.  One pass per
``BLOCK_LEVELS`` levels turns each block into its top node, so a source of any size is spread over many
tasks and no task holds more than a block.  The way down visits the same blocks with what lies above them.

**Versions.**  The tree is persistent: a changed leaf makes a new version that shares every node with the
old one but the leaf's ancestors, which are copied (``copied_path``).  The ancestors within the leaf's block are
copied first, then those of the levels above, which all tasks see as the siblings along the way to the root.

Null fields count as absent and have their own mark in the hash; a null source comes first, as do null ids.
Rows with equal ids are ordered by their digest, so repeated rows have interchangeable places.  An empty
table has no rows and no root.
"""

from __future__ import annotations

import functools
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.operators.numbering import dense_ids
from quarry.session import ship_package
from quarry.sinks.tables import stage

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODE = "tree bigint, place bigint, total bigint, digest string"
PATH = "tree bigint, place bigint, subroot string, root string, siblings array<string>"
PROOF = ("doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
         "copied array<string>")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(fields: list[Column]) -> Column:
    """Hash of a row: each field as its length in bytes and its text, or a dash if it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def block_levels(nodes: list[str], total: int) -> list[list[str]]:
    """The nodes of a block level by level, up to its top; ``total`` counts the nodes of the whole tree's level."""
    levels = [nodes]
    while len(levels[-1]) > 1 or (total > BLOCK and len(levels) <= BLOCK_LEVELS):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[str]:
    """The other nodes of each run on the way up from a leaf: for each level those left of the way, then those right of it."""
    found = []
    for nodes in levels[:-1]:
        run = place - place % FANOUT
        found += ["".join(nodes[run:place]), "".join(nodes[place + 1:run + FANOUT])]
        place //= FANOUT
    return found


def copied_path(changed: str, beside: list[str]) -> list[str]:
    """The nodes that a version with a changed leaf does not share: the leaf's ancestors, lowest first."""
    copies = []
    for left, right in zip(beside[::2], beside[1::2]):
        changed = digest(left + changed + right)
        copies.append(changed)
    return copies


def _top(block: pa.Table) -> pa.Table:
    """The node that stands for a block one pass further up."""
    block = block.sort_by("place")
    total, place = block["total"][0].as_py(), block["place"][0].as_py() // BLOCK
    top = block_levels(block["digest"].to_pylist(), total)[-1][0]
    return pa.table({"tree": [block["tree"][0].as_py()], "place": [place], "total": [-(-total // BLOCK)], "digest": [top]})


def _paths(block: pa.Table, above: pa.Table) -> pa.Table:
    """Extend the path above a block to each of its nodes."""
    block, above = block.sort_by("place"), above.to_pylist()[0]
    levels = block_levels(block["digest"].to_pylist(), block["total"][0].as_py())
    return pa.table({
        "tree": block["tree"], "place": block["place"], "subroot": pa.array([above["subroot"]] * len(block), pa.string()),
        "root": [above["root"]] * len(block),
        "siblings": pa.array([siblings(levels, i) + above["siblings"] for i in range(len(block))], pa.list_(pa.string()))})


def _proofs(block: pa.Table, above: pa.Table) -> pa.Table:
    """Prove each leaf of a block, and fold the delivered leaf up to the root of its version."""
    block, above = block.sort_by("place"), above.to_pylist()[0]
    leaves = block["digest"].to_pylist()
    levels = block_levels(leaves, block["total"][0].as_py())
    higher = "".join(above["siblings"])
    upper_copies = functools.cache(lambda top: copied_path(top, above["siblings"]))
    proofs, folded, copied = [], [], []
    for i, (leaf, delivered) in enumerate(zip(leaves, block["delivered"].to_pylist())):
        beside = siblings(levels, i)
        copies = copied_path(delivered, beside)
        copies = copies + upper_copies((copies or [delivered])[-1])
        proofs.append(digest("".join(beside) + higher))
        folded.append((copies or [delivered])[-1])
        copied.append(copies if delivered != leaf else None)
    return pa.table({
        "doc_id": block["doc_id"], "leaf": leaves, "subroot": [above["subroot"]] * len(leaves), "root": [above["root"]] * len(leaves),
        "proof_sha256": proofs, "folded_root": folded, "copied": pa.array(copied, pa.list_(pa.string()))})


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block")


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The nodes after each pass, from the leaves until every tree has one node."""
    passes = [leaves]
    while len(passes) == 1 or passes[-1].filter("total > 1").limit(1).count():
        nodes = _blocks(passes[-1].select("tree", "place", "total", "digest"))
        passes.append(stage(nodes.applyInArrow(_top, NODE), "manifest-nodes"))
    return passes


def _descend(passes: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the nodes of the first of ``passes``, from those of the nodes above the last one."""
    for nodes in reversed(passes):
        above = paths.withColumn("block", F.col("place")).groupBy("tree", "block")
        paths = stage(_blocks(nodes).cogroup(above).applyInArrow(_paths, PATH), "manifest-paths")
    return paths


def _placed(rows: DataFrame) -> DataFrame:
    """Number the sources (``tree``) and the rows within each (``place`` of ``total``), by id.

    Rows are sorted over all tasks, so a source that holds many of them spans several; only counts per task
    and source are added up.
    """
    tagged = stage(rows.orderBy("source", "doc_id", "digest").withColumn("_at", F.monotonically_increasing_id()), "manifest-leaves")
    task = F.shiftright("_at", 33)
    counts = tagged.groupBy("source", task.alias("task")).agg(F.count("*").alias("n"), F.min("_at").alias("first"))
    trees = dense_ids(counts.select("source").distinct(), "source", "tree", start=0, id_type="bigint").withColumnRenamed("source", "name")
    of_source = Window.partitionBy("source")
    runs = stage(counts.withColumn("total", F.sum("n").over(of_source)).withColumn(
        "before", F.sum("n").over(of_source.orderBy("task")) - F.col("n") - F.col("first")).join(
        trees, F.col("source").eqNullSafe(F.col("name"))).select(F.col("source").alias("name"), "task", "total", "before", "tree"), "manifest-runs")
    return tagged.join(runs, tagged["source"].eqNullSafe(runs["name"]) & (task == runs["task"])).select(
        "tree", (F.col("_at") + F.col("before")).alias("place"), "total", "digest", "doc_id", "delivered")


def prove_rows(documents: DataFrame, delivered: str = "text") -> DataFrame:
    """Prove every row of ``documents`` against the root of them all, and check the text that was delivered.

    The columns ``FIELDS`` are hashed; the column ``delivered`` holds each row's text as it arrived.  Returns, per
    row, ``doc_id``, its ``leaf``, ``subroot`` and ``root``, ``proof_sha256`` (the hash of all siblings up to
    the root), ``folded_root`` (the root of the version with the delivered text), and ``copied``, the nodes that
    this version does not share with the original, or null if nothing changed.
    """
    ship_package(documents.sparkSession)
    columns = {c: F.col(f"`{c}`") for c in FIELDS}
    original = row_digest(list(columns.values()))
    arrived = row_digest(list((columns | {"text": F.col(f"`{delivered}`")}).values()))
    rows = stage(documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "source", original.alias("digest"),
        F.when(~F.col("text").eqNullSafe(F.col(delivered)), arrived).alias("delivered")), "manifest-digests")
    leaves = stage(_placed(rows.withColumn("delivered", F.coalesce("delivered", "digest"))), "manifest-placed")
    passes = _climb(leaves)
    subroots = passes[-1]
    if not subroots.limit(1).count():
        return documents.sparkSession.createDataFrame([], PROOF)
    tops = _climb(subroots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(subroots.count()).cast("bigint").alias("total"), "digest"))
    root = tops[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                           F.array().cast("array<string>").alias("siblings"))
    of_sources = _descend(tops[:-1], root).select(F.col("place").alias("tree"), F.lit(0).cast("bigint").alias("place"), "root", "siblings")
    paths = _descend(passes[1:-1], of_sources.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        "tree", "place", "subroot", "root", "siblings"))
    above = paths.withColumn("block", F.col("place")).groupBy("tree", "block")
    return _blocks(leaves).cogroup(above).applyInArrow(_proofs, PROOF)


def delivered_rows(documents: DataFrame, delivered: str) -> DataFrame:
    """``prove_rows`` with ``verified``: whether the delivered text leads to the root of the originals."""
    return prove_rows(documents, delivered).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
