"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.llm.store import store


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node it knows."""
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.filter("b > a").join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them (a > b in every row)."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest.hint("merge"), "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(lowest.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (a, b long) to the smallest node it is linked with.

    Returns (node, component). Null ends and loops are ignored; an empty table
    gives an empty result. Every step is a grouped minimum, combined before the
    shuffle, and a join of edges with one row per node, so a node with very many
    links is split like any skewed join. No table of nodes is broadcast, as that would
    gather it in the driver. Steps are stored in the shared folder.
    """
    now = edges.filter("a IS NOT NULL AND b IS NOT NULL AND a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    now, before = store(now.distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        now = store(_small_star(_large_star(now)).distinct(), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
