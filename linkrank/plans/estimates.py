"""Approximate reports and trap detection over the crawler link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import host_of
from linkrank.operators import approx as A
from linkrank.operators.numbers import kept
from linkrank.operators.rank import RankGraph, folded_links
from linkrank.operators.traps import rank_traps as find_traps
from linkrank.operators.traps import trap_members
from linkrank.plans.common import link_table_edges, link_table_nodes
from linkrank.plans.ranking import ROUNDS, final_ranks, stack_rounds
from linkrank.session import scratch_dir
from linkrank.sources.links import clean_links
from linkrank.sources.tables import read_table


def rank_traps(spark: SparkSession, base: str) -> DataFrame:
    return find_traps(link_table_nodes(spark, base))


def approx_node_count(spark: SparkSession, base: str) -> DataFrame:
    edges = link_table_edges(spark, base)
    ends = edges.select(F.col("src").alias("n")).unionByName(edges.select(F.col("dst").alias("n")))
    nodes = ends.agg(A.approx_distinct(F.col("n")).alias("nodes"))
    pairs = edges.agg(A.approx_distinct(F.struct("src", "dst")).alias("edges"))
    both = nodes.select("nodes", F.lit(None).cast("long").alias("edges")).unionByName(
        pairs.select(F.lit(None).cast("long").alias("nodes"), "edges")
    )
    return both.agg(F.max("nodes").alias("nodes"), F.max("edges").alias("edges"))


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_rank_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_quantiles(final_ranks(link_table_edges(spark, base)), "rank", QUANTILES)


def approx_top_in_degree(spark: SparkSession, base: str) -> DataFrame:
    """Pages with at least 0.1% of all link rows as targets (none below 0.05% reported)."""
    edges = link_table_edges(spark, base).select(F.col("dst").alias("node"))
    return A.heavy_hitters(edges, "node", min_share=0.001, report_share=0.00075)


def approx_host_count(spark: SparkSession, base: str) -> DataFrame:
    links = clean_links(read_table(spark, base, "link_edges"))
    day = F.window("seen_at", "1 day").start.alias("day_start")
    hosts = links.select(day, F.array(host_of(F.col("src")), host_of(F.col("dst"))).alias("_h"))
    exploded = hosts.select("day_start", F.explode("_h").alias("host")).where(F.col("host").isNotNull())
    return exploded.groupBy("day_start").agg(A.approx_distinct(F.col("host")).alias("hosts"))


def approx_link_share(spark: SparkSession, base: str, fraction: float = 0.01) -> DataFrame:
    """Each source host's share of link rows, estimated from a 1% sample of delivery ids."""
    links = clean_links(read_table(spark, base, "link_edges"))
    sample = A.bernoulli_sample(links, "edge_id", fraction).select(host_of(F.col("src")).alias("host"))
    sampled = sample.count()
    per_host = sample.where(F.col("host").isNotNull()).groupBy("host").agg(F.count(F.lit(1)).alias("_n"))
    return per_host.select("host", (F.col("_n") / F.lit(max(sampled, 1))).alias("share"))


def sampled_rank_estimate(spark: SparkSession, base: str, walkers_per_link: float = 0.1, rounds: int = 10) -> DataFrame:
    """Preview of the ten-round ranks from random walks: (node, rank, walkers).

    There are far fewer walkers than links, so a preview costs a fraction of one round.  If there are fewer
    walkers than sources, a hash picks the sources that get one, and each stands for several.
    """
    from linkrank.operators.walks import walk_estimate

    links = clean_links(read_table(spark, base, "link_edges")).select("edge_id", "src", "dst").checkpoint()
    rows, sources = links.agg(F.count(F.lit(1)), F.countDistinct("src")).first()
    each = walkers_per_link * rows / max(sources, 1)
    return walk_estimate(links, "edge_id", rounds, 0.85, max(1, int(each)), source_fraction=min(1.0, each) or 1.0)


def incremental_rank_update(spark: SparkSession, base: str, cutoff: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Bring a stored rank history up to date with the links that arrived since: (node, rank) after round ten.

    ``out_dir`` holds the history, and the next call goes on from it.  If there is none yet, it starts with a
    run over the links that arrived before ``cutoff``, by default the last day (UTC) of arrivals.
    """
    from linkrank.operators.updates import covered_until, start_history, stored_history, update_history

    path = out_dir or scratch_dir(spark, "incremental_rank_update")
    links = clean_links(read_table(spark, base, "link_edges")).select("src", "dst", "ingested_at").checkpoint()
    arrived = F.col("ingested_at")
    if covered_until(spark, path) is None:
        last_day = F.timestamp_seconds(F.floor(F.unix_micros(F.max(arrived)) / 86_400_000_000) * 86_400)
        start = links.select(F.to_timestamp(F.lit(cutoff)) if cutoff else last_day).first()
        first = start[0] if start else None
        start_history(links.where(arrived < F.lit(first)), path, first, ROUNDS)
    _, since = covered_until(spark, path)
    new = links.where(arrived >= F.lit(since)) if since else links
    # The microsecond after the last arrival: a later call takes up what comes then.
    until = new.agg(F.max(arrived + F.expr("interval 1 microsecond"))).first()[0]
    if until is not None:
        update_history(links.select("src", "dst"), new, path, until)
    return stored_history(spark, path).where(F.col("iteration") == ROUNDS).select("node", "rank")


def trap_rank_share(spark: SparkSession, base: str, rounds: int = 10) -> DataFrame:
    """Rank held by each trap after every round, and its share of all rank.

    (iteration, trap, size, trap_rank, share): under the no-teleport rule a trap
    only gains rank, so its share grows while the rest of the graph leaks.
    """
    nodes = link_table_nodes(spark, base)
    links = kept(folded_links(nodes.edges), "links")
    members = trap_members(links)
    graph = RankGraph(links)
    held = []

    def add_up(i: int, ranks: DataFrame) -> None:
        """One row for each trap, and one for the nodes outside traps, whose ``node`` is null."""
        each = ranks.join(members, "node", "left").groupBy(F.col("trap").alias("node")).agg(F.sum("rank").alias("rank"))
        held.append(kept(each, "traps"))

    graph.run(None, rounds, 0.85, add_up)
    graph.release()
    history = stack_rounds(held).withColumnRenamed("node", "_trap")
    totals = history.groupBy("iteration").agg(F.sum("rank").alias("_total"))
    names = nodes.named(members).groupBy(F.col("trap").alias("_trap")).agg(F.min("node").alias("trap"), F.count(F.lit(1)).alias("size"))
    return history.join(names, "_trap").join(totals, "iteration").select(
        "iteration", "trap", "size", F.col("rank").alias("trap_rank"), (F.col("rank") / F.col("_total")).alias("share")
    )
