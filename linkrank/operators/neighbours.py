"""How densely the neighbours of a node link to each other, and how far pages lie from a start page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import host_of
from linkrank.operators.joins import attach
from linkrank.operators.numbers import NodeNumbers
from linkrank.operators.rank import cache_partitioned
from linkrank.session import shuffle_partitions


def triangles(edges: DataFrame) -> DataFrame:
    """(node, neighbours, triangles, clustering) of every endpoint; direction, repeats and self-links do not count.

    Every pair of neighbours is directed to the node with more neighbours.  A node then has few successors
    even if it has very many neighbours: their number is at most the square root of twice the number of
    pairs.  Each triangle is found once, at its node with the fewest neighbours.
    """
    nodes = NodeNumbers(edges)
    edges = nodes.edges
    pairs = edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    degrees = ends.groupBy("node").agg(F.count(F.lit(1)).alias("neighbours")).checkpoint()

    def known(column: str) -> DataFrame:
        return degrees.select(F.col("node").alias(column), F.col("neighbours").alias(f"n_{column}"))

    sized = attach(attach(pairs, known("a"), "a", "n_a"), known("b"), "b", "n_b")
    ends_in_order = F.array_sort(F.array(*[F.struct(F.col(f"n_{c}").alias("n"), F.col(c).alias("node")) for c in ("a", "b")]))
    directed = sized.select(ends_in_order.alias("e")).select(
        F.col("e")[0]["node"].alias("low"), F.col("e")[1]["node"].alias("high"), F.col("e")[1].alias("place")
    ).checkpoint()
    other = directed.select("low", F.col("high").alias("top"), F.col("place").alias("top_place"))
    open_ones = directed.join(other, "low").where("place < top_place").select("low", F.col("high").alias("mid"), "top")
    closing = directed.select(F.col("low").alias("mid"), F.col("high").alias("top"))
    found = open_ones.join(closing, ["mid", "top"]).select(F.explode(F.array("low", "mid", "top")).alias("node"))
    counts = found.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    everyone = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    n, t = F.coalesce("neighbours", F.lit(0)), F.coalesce("triangles", F.lit(0))
    return nodes.named(everyone.join(degrees, "node", "left").join(counts, "node", "left").select(
        "node", n.alias("neighbours"), t.alias("triangles"), F.when(n > 1, t / (n * (n - 1) / 2)).otherwise(0.0).alias("clustering")
    ))


def is_home(node: Column) -> Column:
    """True for an address with nothing, or only '/', after its host."""
    return F.regexp_extract(node, r"(?s)://[^/?]*(.*)$", 1).isin("", "/")


def click_depths(edges: DataFrame) -> DataFrame:
    """(host, node, clicks, via) for every page of a site, a host that links come from.

    ``clicks`` is the length of the shortest way from a home page of the site along links within it, and
    ``via`` the smallest page before the last click.  Both are null for pages that no way leads to.
    All sites are walked through together, one click at a time; a click shuffles only the pages just reached.
    """
    hosted = edges.select("src", "dst", host_of(F.col("src")).alias("host"), host_of(F.col("dst")).alias("to_host")).distinct().checkpoint()
    sites = hosted.where("host <> ''").select("host").distinct()
    pages = hosted.select("host", F.col("src").alias("node")).unionAll(hosted.select("to_host", "dst")).distinct()
    pages = pages.join(sites, "host").checkpoint()
    inside = hosted.where("host = to_host and src <> dst").select("src", "dst")
    links = cache_partitioned(inside, shuffle_partitions(edges.sparkSession), ["src"])
    reached = pages.where(is_home(F.col("node"))).select("node", F.lit(0).alias("clicks"), F.lit(None).cast("string").alias("via")).checkpoint()
    last, clicks = reached, 0
    while last.take(1):
        clicks += 1
        offers = links.join(last.select(F.col("node").alias("src")), "src").groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("via"))
        last = offers.join(reached, "node", "left_anti").select("node", F.lit(clicks).alias("clicks"), "via").checkpoint()
        reached = reached.unionByName(last)
        if clicks % 16 == 0:
            reached = reached.checkpoint()
    links.unpersist()
    return pages.join(reached, "node", "left").select("host", "node", "clicks", "via")
