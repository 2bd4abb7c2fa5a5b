"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; component is its smallest node.

    ``links`` has two columns of one orderable type, in any order and with repeats.
    Nodes linked only to themselves are left out; so are links with a null end.

    Alternates two steps until nothing changes: every node's larger neighbours are
    relinked to the smallest node next to it, then its smaller neighbours are.  Each
    round keeps the components and never adds links, and the rounds needed grow with
    the logarithm of the longest path.  Minimums are taken by partial aggregation and
    joined back; adaptive execution splits the join where a node has very many links.
    """
    a, b = links.columns
    edges = links.dropna().select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    edges = edges.where("hi != lo").distinct()
    edges = materialise(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct()
            )
        before = state
        edges = materialise(_relink_smaller(_relink_larger(edges)), "links")


def _relink_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("lo", "hi")).toDF("node", "next")
    least = both.groupBy("node").agg(F.min("next").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    larger = edges.select(F.col("lo").alias("node"), F.col("hi").alias("next"))
    return larger.join(least, "node").select(F.col("next").alias("hi"), F.col("least").alias("lo"))


def _relink_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least).where("hi != lo").distinct()
