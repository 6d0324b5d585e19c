"""Connected components over links that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.session import ensure_checkpoint_dir


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as columns ``node`` and ``root``.

    ``links`` has the columns ``a`` and ``b``, in any direction and with any
    repeats.  Nodes hook onto the smallest neighbour, in turns over all links
    and over links to smaller nodes only, until nothing changes; the number
    of links never grows.  Each round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.unionAll(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).where("a <> b")
        edges = small.unionAll(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(cast(xxhash64(b, a) as decimal(38,0)))")).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now


def component_minimum(nodes: DataFrame, links: DataFrame, key: str, value: str) -> DataFrame:
    """``nodes`` with ``value`` replaced by its minimum over everything each node is linked to."""
    roots = component_roots(links)
    rooted = nodes.join(roots, nodes[key] == roots["node"], "left").select(key, F.coalesce("root", key).alias("root"), value)
    least = rooted.groupBy("root").agg(F.min(value).alias(value))
    return rooted.drop(value).join(least, "root").select(key, value)
