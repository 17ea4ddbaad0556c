"""A stored rank history that follows a growing graph.

The history holds the ranks of every round.  It is a folder of batches: the first comes from a full run,
and each later one holds only the (round, node) rows that new links changed.  A batch counts once its
line in ``covers`` is written, so an update that stops midway changes nothing.

When links are added, a node's rank after round k can only change if a link reaches it from a source that
got new links or whose rank changed in the round before, or if its own rank did.  Only these nodes are
worked out again, from all their in-links; all others keep their stored rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.numeric import Damping, round6
from linkrank.operators.numbers import NodeNumbers
from linkrank.operators.rank import RankGraph, cache_partitioned
from linkrank.streaming.storage import read_batches, write_batch

_HISTORY = "iteration int, node string, rank double"
_COVERS = "until timestamp"
# The in-links of a node are spread over this many buckets, so that no task holds all those of a popular page.
TARGET_BUCKETS = 16


def covered_until(spark: SparkSession, path: str) -> tuple[int, object] | None:
    """(batch, time before which links had arrived) of the last complete batch; None if there is no history."""
    last = read_batches(spark, f"{path}/covers", _COVERS).orderBy(F.desc("batch")).first()
    return (last["batch"], last["until"]) if last else None


def stored_history(spark: SparkSession, path: str) -> DataFrame:
    """The history as of the last complete batch: (iteration, node, rank)."""
    last = covered_until(spark, path)
    rows = read_batches(spark, f"{path}/history", _HISTORY, before=last[0] + 1 if last else 0)
    return rows.groupBy("iteration", "node").agg(F.max_by("rank", "batch").alias("rank"))


def _store(changes: list[DataFrame], nodes: NodeNumbers, path: str, batch: int, until: object) -> None:
    rows = changes[0]
    for part in changes[1:]:
        rows = rows.unionByName(part)
    write_batch(nodes.named(rows), f"{path}/history", batch)
    spark = rows.sparkSession
    write_batch(spark.range(1).select(F.lit(until).cast("timestamp").alias("until")), f"{path}/covers", batch)


def _at(iteration: int, ranks: DataFrame) -> DataFrame:
    return ranks.select(F.lit(iteration).cast("int").alias("iteration"), "node", "rank")


def start_history(edges: DataFrame, path: str, until: object, rounds: int, damping: Damping | float = 0.85) -> None:
    """Store the history of a full run over ``edges``, the links that arrived before ``until``."""
    kept: list[DataFrame] = []
    nodes = NodeNumbers(edges)
    graph = RankGraph.from_edges(nodes.edges)
    graph.run(None, rounds, damping, lambda i, r: kept.append(_at(i, r)))
    graph.release()
    _store(kept, nodes, path, 0, until)


def update_history(edges: DataFrame, new_edges: DataFrame, path: str, until: object, damping: Damping | float = 0.85) -> None:
    """Turn the stored history into that of a run over ``edges``, which include the ``new_edges``.

    ``damping`` must be that of the stored run, whose rounds are kept up.
    """
    spark = edges.sparkSession
    dmp = Damping.of(damping)
    batch, _ = covered_until(spark, path)
    # Read for every round: one folder per round.
    stored = stored_history(spark, path)
    nodes = NodeNumbers(edges, stored)
    history = nodes.numbered(stored).checkpoint()
    rounds = history.agg(F.max("iteration")).first()[0] or 0
    graph = RankGraph.from_edges(nodes.edges)
    bucket = F.pmod(F.xxhash64("src"), F.lit(TARGET_BUCKETS)).cast("int")
    by_target = cache_partitioned(
        graph.transitions.select("dst", bucket.alias("bucket"), "src", "share", "w"), graph.partitions, ["dst", "bucket"]
    )
    touched = nodes.numbered(new_edges.select(F.col("src").alias("node"))).distinct().checkpoint()
    before = history.where("iteration = 0").select("node", "rank")
    changed = touched.join(before, "node", "left_anti").select("node", F.lit(1.0).alias("rank")).checkpoint()
    changes = [_at(0, changed)]
    for k in range(1, rounds + 1):
        previous = changed.unionByName(before.join(changed, "node", "left_anti"))
        senders = touched.unionByName(changed.select("node")).distinct()
        reached = graph.transitions.join(graph.salted(senders), ["src", "salt"]).select(F.col("dst").alias("node"))
        affected = reached.unionByName(changed.select("node")).distinct().checkpoint()
        spread = affected.select(F.col("node").alias("dst"), F.explode(F.sequence(F.lit(0), F.lit(TARGET_BUCKETS - 1))).alias("bucket"))
        links = by_target.join(spread, ["dst", "bucket"])
        sent = links.join(previous.select(F.col("node").alias("src"), "rank"), "src", "left").select(
            F.col("dst").alias("node"),
            (F.col("w") * ((F.col("share") * F.coalesce("rank", F.lit(0.0))) * F.lit(dmp.factor))).alias("mass"),
        )
        kept = previous.join(affected, "node").select("node", (F.col("rank") * F.lit(dmp.keep)).alias("mass"))
        fresh = sent.unionByName(kept).groupBy("node").agg(round6(F.sum("mass")).alias("rank"))
        before = history.where(F.col("iteration") == k).select("node", "rank")
        same = before.select("node", F.col("rank").alias("_was"))
        changed = fresh.join(same, "node", "left").where("not rank <=> _was").select("node", "rank").checkpoint()
        changes.append(_at(k, changed))
    graph.release()
    by_target.unpersist()
    _store(changes, nodes, path, batch + 1, until)
