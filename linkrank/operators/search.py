"""An index from the words of link texts to the pages that the links lead to.

The index is sorted by term and place, and every stretch of it is a folder (``slice``).  A small table
tells which terms a slice holds, so that a lookup reads only the folders with its term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.joins import attach
from linkrank.operators.numbers import kept
from linkrank.operators.ordering import add_places, add_positions, rank_order
from linkrank.session import short_lived_shuffles


def link_terms(links: DataFrame) -> DataFrame:
    """(term, node, links): for every word of an ``anchor`` and target ``dst``, the links with that word.

    Words are lower-cased and lie between characters up to U+0020.  A word counts once per link.
    """
    words = F.array_distinct(F.split(F.lower("anchor"), r"[\x00-\x20]+"))
    found = links.select(F.explode(words).alias("term"), F.col("dst").alias("node")).where("term <> ''")
    return found.groupBy("term", "node").agg(F.count(F.lit(1)).alias("links"))


def write_index(terms: DataFrame, ranks: DataFrame, path: str) -> None:
    """Store (term, node, links) with every node's rank and its place among the nodes of the term.

    ``ranks`` (node, rank) may have a column ``number``; ``terms`` then holds numbers of nodes instead of names.
    Nodes are put in order once.  Terms are sorted by a node's position in it, and get its name at the end.
    """
    key = "number" if "number" in ranks.columns else "node"
    terms = kept(terms.withColumnRenamed("node", "_key"), "terms")
    sizes = terms.groupBy("_key").agg(F.count(F.lit(1)).alias("_terms"))
    nodes = add_positions(ranks.select(F.col(key).alias("_key"), "node", "rank"), rank_order(), "_at_node")
    nodes = kept(nodes.join(sizes, "_key"), "nodes")
    found = attach(terms, nodes.select("_key", "_at_node", "_terms"), "_key", "_terms").select("term", "links", "_at_node")
    placed = kept(add_places(found, "term", [F.col("_at_node").asc()], part="slice"), "terms")
    named = attach(placed, nodes.drop("_key"), "_at_node", "_terms").select("term", "node", "links", "rank", "place", "slice")
    with short_lived_shuffles(terms.sparkSession):
        named.repartition("slice").sortWithinPartitions("slice", "term", "place").write.partitionBy("slice").parquet(f"{path}/terms")
    stored = terms.sparkSession.read.parquet(f"{path}/terms")
    stored.groupBy("slice").agg(F.min("term").alias("first"), F.max("term").alias("last")).write.parquet(f"{path}/slices")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole index: term, node, place, links, rank."""
    return spark.read.parquet(f"{path}/terms").select("term", "node", F.col("place").cast("long").alias("place"), "links", "rank")


def look_up(spark: SparkSession, path: str, term: str) -> DataFrame:
    """The pages of one term, best first; only slices that hold the term are read."""
    slices = spark.read.parquet(f"{path}/slices").where(F.lit(term.lower()).between(F.col("first"), F.col("last")))
    places = [r["slice"] for r in slices.select("slice").collect()]
    index = spark.read.parquet(f"{path}/terms").where(F.col("slice").isin(places) & (F.col("term") == term.lower()))
    return index.select("term", "node", "place", "links", "rank").orderBy("place")
