"""Connected components of a link table, in rounds that grow with the logarithm of its size.

Each round does two local rewrites of the links, both built from a partial aggregation
and a join:

* every larger neighbour of a node is linked to the node's smallest neighbour instead;
* every smaller neighbour of a node is linked to the smallest of them.

Both keep the components as they are and pull the links towards the smallest node. When a
round changes nothing, every node links straight to the smallest node of its component.
The links are checkpointed after each round, so a lost executor repeats one round at most.

The smallest node of a large component ends up with a link to every other. Such hot nodes, with more
than one in ``HOT_SHARE`` of all links, are joined without a shuffle: there are at most twice as many as
``HOT_SHARE``, so they can go to every task. All other nodes are small next to a task's share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root

HOT_SHARE = 5_000


def _fingerprint(edges: DataFrame) -> tuple:
    """Number and combined hash of the links, to see whether a round changed any."""
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first())


def _with_smallest(edges: DataFrame, smallest: DataFrame, end: str, links: int) -> DataFrame:
    """``edges`` with ``low`` from ``smallest`` (``end``, low, n), which has a row for each node at that end.

    ``n`` is the number of the node's links, out of ``links`` in all.
    """
    is_hot = F.col("n") * HOT_SHARE > links
    hot = F.broadcast(smallest.where(is_hot).select(end, F.col("low").alias("hot_low")))
    marked = edges.join(hot, end, "left")
    others = marked.where("hot_low is null").drop("hot_low").join(smallest.where(~is_hot).drop("n"), end)
    return marked.where("hot_low is not null").withColumnRenamed("hot_low", "low").unionByName(others)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst).

    ``component`` is the smallest node reachable. Links of a node with itself and links
    with a NULL end are ignored, and so are nodes that have no other links; repeated and
    reversed links count once.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .where("src is not null and dst is not null and hi != lo")
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(edges)
    while before[0]:
        ends = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
            edges.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
        )
        nearest = ends.groupBy("node").agg(F.min("other").alias("low"), F.count(F.lit(1)).alias("n")).select(
            F.col("node").alias("lo"), F.least("node", "low").alias("low"), "n"
        )
        pulled = _with_smallest(edges, nearest, "lo", before[0]).select("hi", F.col("low").alias("lo")).distinct()
        smallest = pulled.groupBy("hi").agg(F.min("lo").alias("low"), F.count(F.lit(1)).alias("n"))
        joined = _with_smallest(pulled, smallest, "hi", before[0])
        edges = (
            joined.select("hi", F.col("low").alias("lo"))
            .unionByName(joined.where("lo != low").select(F.col("lo").alias("hi"), F.col("low").alias("lo")))
            .distinct()
            .checkpoint()
        )
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("lo").alias("node")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
