"""Connected components of a graph given as links between integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.sinks.tables import stage


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link a node's neighbours to the smallest node among them and itself.

    With ``larger_only`` all neighbours count but only the larger ones are re-linked; without it, only
    smaller neighbours take part.  The minimum is a partial aggregate, so a node with many neighbours
    does not gather them in one task.
    """
    if larger_only:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    linked = links.join(smallest, "a")
    if larger_only:
        linked = linked.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            smallest.select("a", F.col("root").alias("b")))
    return linked.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates the two star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), until the links form stars.  Each step is written to shared storage, so a lost executor
    costs one step at most.
    """
    links = stage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stage(_toward_smallest(_toward_smallest(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
