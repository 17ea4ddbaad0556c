"""Ranks of several versions of a growing graph, worked out together.

Every link carries the version in which it appears, and a version holds all links of earlier ones.
The links are folded and shuffled once.  A row keeps a weight for each version, a node a rank for each
version, and one round moves the ranks of all versions at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numeric import Damping, round6
from linkrank.operators.numbers import NodeNumbers
from linkrank.operators.rank import RankGraph

# Versions that are ranked in one run, so that rows and plans stay small however many there are.
VERSIONS_AT_ONCE = 16


def rank_versions(edges: DataFrame, version: str, rounds: int, damping: Damping | float = 0.85) -> DataFrame:
    """(version, node, rank) after ``rounds`` rounds for every version that links appear in.

    ``edges`` has columns src, dst and ``version``, whose values are in order of time.  Each version is
    ranked by itself, starting from 1.0 for its own sources, as ``RankGraph.run`` does for one graph.
    """
    nodes = NodeNumbers(edges)
    edges = nodes.edges
    found = [r[0] for r in edges.select(version).distinct().orderBy(version).collect()]
    parts = [_ranked(edges, version, found[i : i + VERSIONS_AT_ONCE], rounds, Damping.of(damping)) for i in range(0, len(found), VERSIONS_AT_ONCE)]
    if not parts:
        return nodes.named(edges.select(version, F.col("src").alias("node"), F.lit(0.0).alias("rank")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return nodes.named(out)


def _ranked(edges: DataFrame, version: str, versions: list, rounds: int, dmp: Damping) -> DataFrame:
    names = tuple(f"w{i}" for i in range(len(versions)))
    counts = [F.sum(F.when(F.col(version) <= F.lit(v), F.lit(1))).cast("long").alias(w) for v, w in zip(versions, names)]
    known = edges.where(F.col(version) <= F.lit(versions[-1]))
    graph = RankGraph(known.groupBy("src", "dst").agg(*counts), weights=names)
    # A null weight or rank: the link or node does not exist yet.
    ranks = graph.sources.select(F.col("src").alias("node"), *[F.when(F.col(f"out_{w}").isNotNull(), 1.0).alias(w) for w in names])
    renamed = {w: f"r_{w}" for w in names}
    for _ in range(rounds):
        sent = graph.transitions.join(graph.salted(ranks.withColumnsRenamed(renamed)), ["src", "salt"], "left")
        masses = [
            (F.col(w) * ((F.col(f"share_{w}") * F.coalesce(F.col(f"r_{w}"), F.lit(0.0))) * F.lit(dmp.factor))).alias(w) for w in names
        ]
        kept = ranks.select("node", *[(F.col(w) * F.lit(dmp.keep)).alias(w) for w in names])
        both = sent.select(F.col("dst").alias("node"), *masses).unionByName(kept)
        ranks = both.groupBy("node").agg(*[round6(F.sum(w)).alias(w) for w in names]).checkpoint()
    graph.release()
    each = F.array(*[F.struct(F.lit(v).alias(version), F.col(w).alias("rank")) for v, w in zip(versions, names)])
    return ranks.select("node", F.inline(each)).where("rank is not null").select(version, "node", "rank")
