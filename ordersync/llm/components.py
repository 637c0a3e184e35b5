"""Connected components of link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersync.llm.storage import Scratch


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them: the larger ones, or the node and the smaller ones."""
    if large:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = edges.join(smallest, "a")
    if large:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    own = smallest.select("a", F.col("low").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(own).where("a > b").distinct()


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component_id) for every id in `links` (a, b): the smallest id that links lead to.

    Alternates large and small stars until the links stop changing; each round
    halves the distance to the smallest id.  A node's minimum is a partial
    aggregate, so a node with very many links doesn't fill one task.
    """
    names = iter(range(1_000_000))
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before, last = scratch.keep(pairs, "links"), None, "links"
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, name = state, f"stars{next(names)}"
        edges = scratch.keep(_stars(_stars(edges, True), False), name)
        scratch.release(last)
        last = name
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionAll(
        roots.select("id", F.col("id").alias("component_id"))
    )
