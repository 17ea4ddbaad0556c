"""Connected components of a link table, in a number of steps that grows with the logarithm of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.numbers import kept


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); nodes of one component share a root.

    Every step maps each node to the least node among itself and its neighbours, and replaces the
    links by those between the nodes that are left.  Node ids must be spread like hashes: the
    number of nodes then falls by a constant factor each time, even along chains.
    """
    links = kept(links.select("a", "b"), "steps")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while links.take(1):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = kept(least.select(F.col("a").alias("old"), F.least("a", "least").alias("new")), "steps")
        moved = links.join(least, links["a"] == least["old"]).select(F.col("new").alias("a"), "b")
        moved = moved.join(least, moved["b"] == least["old"]).select("a", F.col("new").alias("b"))
        links = kept(moved.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "steps")
        labels = labels.join(least, labels["root"] == least["old"], "left")
        labels = kept(labels.select("node", F.coalesce("new", "root").alias("root")), "steps")
    return labels
