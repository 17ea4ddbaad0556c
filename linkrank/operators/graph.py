"""Structural operators on an edge table (src, dst) whose rows are link rows.

Counts that combine several views of the graph are built by tagging rows and
aggregating a union, so each report needs one shuffle on its key instead of a
join between per-role aggregates.  Map-side partial aggregation absorbs hot
keys (a page with a large share of all links) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import host_of
from linkrank.operators.joins import attach
from linkrank.operators.numbers import kept


def weighted_edges(edges: DataFrame) -> DataFrame:
    """(src, dst, rows): parallel link rows folded into a count."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("rows"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_rows"))


def seed_ranks(edges: DataFrame) -> DataFrame:
    """Round-0 vector: 1.0 for every distinct source; pure targets get no row."""
    return edges.select(F.col("src").alias("node")).distinct().select("node", F.lit(1.0).alias("rank"))


def transition_probabilities(edges: DataFrame) -> DataFrame:
    """One row per link row with prob = 1 / out-degree of its source."""
    deg = out_degrees(edges).checkpoint()
    return attach(edges, deg, "src", "out_rows").select("src", "dst", (F.lit(1.0) / F.col("out_rows")).alias("prob"))


def adjacency_list(edges: DataFrame) -> DataFrame:
    """One row per source with all its targets (repeats kept, sorted by code point).

    This is an exchange format: a source's whole list becomes one row.  The rank
    rounds never build it.
    """
    return edges.groupBy("src").agg(
        F.sort_array(F.collect_list("dst")).alias("dsts"), F.count(F.lit(1)).alias("out_degree")
    )


def delivered_adjacency(deliveries: DataFrame) -> DataFrame:
    """(src, dsts) as in ``adjacency_list`` from records (delivery, src, dst), of which some may be copies."""
    records = F.sort_array(F.collect_set(F.struct("dst", "delivery")))
    return deliveries.groupBy("src").agg(records["dst"].alias("dsts"))


def reverse_adjacency(edges: DataFrame) -> DataFrame:
    """Backlinks: one row per target with its sources, repeats kept, sorted by code point."""
    return edges.groupBy(F.col("dst").alias("node")).agg(F.sort_array(F.collect_list("src")).alias("srcs"))


def _roles(edges: DataFrame) -> DataFrame:
    """(node, is_src, is_dst, out_rows, in_rows) per node, from one tagged union."""
    out = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("n"))
    inn = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("n"))
    tagged = out.select("node", F.col("n").alias("out_rows"), F.lit(0).cast("long").alias("in_rows")).unionByName(
        inn.select("node", F.lit(0).cast("long").alias("out_rows"), F.col("n").alias("in_rows"))
    )
    agg = tagged.groupBy("node").agg(F.sum("out_rows").alias("out_rows"), F.sum("in_rows").alias("in_rows"))
    return agg.select(
        "node",
        (F.col("out_rows") > 0).alias("is_src"),
        (F.col("in_rows") > 0).alias("is_dst"),
        "out_rows",
        "in_rows",
    )


def node_universe(edges: DataFrame) -> DataFrame:
    return _roles(edges).select("node", "is_src", "is_dst")


def dead_end_nodes(edges: DataFrame) -> DataFrame:
    """Targets that never link out, with their incoming link rows."""
    return _roles(edges).where(~F.col("is_src")).select("node", "in_rows")


def unlinked_sources(edges: DataFrame) -> DataFrame:
    """Sources that nothing links to, with their outgoing link rows."""
    return _roles(edges).where(~F.col("is_dst")).select("node", "out_rows")


def self_loop_edges(edges: DataFrame) -> DataFrame:
    loops = edges.where(F.col("src") == F.col("dst"))
    return loops.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("loops"))


def node_degrees(edges: DataFrame) -> DataFrame:
    """Link-row and distinct-neighbour degrees in both directions for every endpoint."""
    w = weighted_edges(edges)
    zero = F.lit(0).cast("long")
    tagged = w.select(
        F.col("src").alias("node"),
        F.col("rows").alias("out_rows"),
        zero.alias("in_rows"),
        F.lit(1).cast("long").alias("out_distinct"),
        zero.alias("in_distinct"),
    ).unionByName(
        w.select(
            F.col("dst").alias("node"),
            zero.alias("out_rows"),
            F.col("rows").alias("in_rows"),
            zero.alias("out_distinct"),
            F.lit(1).cast("long").alias("in_distinct"),
        )
    )
    return tagged.groupBy("node").agg(
        *[F.sum(c).alias(c) for c in ["out_rows", "in_rows", "out_distinct", "in_distinct"]]
    )


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """Rows per distinct (src, dst) and their share of the source's out-degree."""
    w = kept(weighted_edges(edges), "pairs")
    out = w.groupBy("src").agg(F.sum("rows").alias("_out"), F.count(F.lit(1)).alias("_targets")).checkpoint()
    return attach(w, out, "src", "_targets").select("src", "dst", "rows", (F.col("rows") / F.col("_out")).alias("share"))


def host_link_graph(edges: DataFrame) -> DataFrame:
    """Host-to-host links: link rows and distinct source pages per host pair."""
    h = edges.select(host_of(F.col("src")).alias("src_host"), host_of(F.col("dst")).alias("dst_host"), "src")
    h = h.where(F.col("src_host").isNotNull() & F.col("dst_host").isNotNull())
    return h.groupBy("src_host", "dst_host").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("src").alias("pages")
    )


def host_edges(edges: DataFrame) -> DataFrame:
    """One host link row per page link row whose ends both have a host."""
    h = edges.select(host_of(F.col("src")).alias("src"), host_of(F.col("dst")).alias("dst"))
    return h.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def graph_profile(records: DataFrame) -> DataFrame:
    """One-row structural summary of a crawler link table (raw records, copies included)."""
    from linkrank.sources.links import valid_link

    per_id = records.groupBy("edge_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("src").alias("src"), F.first("dst").alias("dst")
    )
    ok = valid_link(per_id)
    record_part = per_id.agg(
        F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("edge_rows"),
        F.sum(F.when(ok & (F.col("src") == F.col("dst")), 1).otherwise(0)).cast("long").alias("self_loop_rows"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("long").alias("dropped_rows"),
        F.sum(F.col("_copies") - 1).cast("long").alias("redelivered_rows"),
    )
    edges = per_id.where(ok).select("src", "dst")
    distinct_part = edges.distinct().agg(F.count(F.lit(1)).alias("distinct_edges"))
    roles = _roles(edges)
    node_part = roles.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum(F.when(~F.col("is_src"), 1).otherwise(0)).cast("long").alias("dead_ends"),
        F.sum(F.when(~F.col("is_dst"), 1).otherwise(0)).cast("long").alias("no_in_links"),
    )
    cols = [
        "edge_rows", "distinct_edges", "nodes", "dead_ends", "no_in_links",
        "self_loop_rows", "dropped_rows", "redelivered_rows",
    ]

    def widen(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast("long").alias(c) for c in cols])

    parts = widen(record_part).unionByName(widen(distinct_part)).unionByName(widen(node_part))
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])
