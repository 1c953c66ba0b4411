"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruletag.llm.tables import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours (u, v) of every u to the smallest of them; ``larger``: those above u, else those below and u."""
    if larger:
        edges = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    linked = edges.join(least, "u")
    if larger:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return linked.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, name: str) -> DataFrame:
    """(u, v): every node but the smallest of its component, and that smallest node.

    ``edges`` has integer columns ``u`` and ``v``. Rounds of star contraction, each kept as a
    table, run until nothing changes; their number grows with the logarithm of the graph's size.
    """
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges, before = stored(edges, name), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        edges = stored(_stars(_stars(edges, larger=True), larger=False), name)
