"""Connected components of a large graph, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links``.

    ``links`` has columns ``a`` and ``b`` of one ordered type, in any
    direction and possibly repeated. Each round hangs the larger neighbours
    of a node, then the smaller ones, on the smallest node in reach, until
    every node hangs on its component's smallest. Each round is stored, so a
    lost executor costs one round at most.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = larger.distinct()
        least = smaller.groupBy("a").agg(F.min("b").alias("least"))
        hung = smaller.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))).filter("a != b").distinct()
        hung = stored(hung, "links")
        # Done when each node hangs on one node and that one hangs on none.
        rows, nodes = hung.agg(F.count("*"), F.count_distinct("a")).first()
        if rows == nodes and hung.join(hung.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
        edges = hung
    roots = hung.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return hung.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
