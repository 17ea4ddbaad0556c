"""Rank traps: closed groups of pages that no link leaves.

Under the no-teleport rule such a group keeps all rank that enters it.  A trap
is a strongly connected set with at least one link inside it and no link
leaving it, i.e. a sink component of the link graph other than a lone dead end.

1. Pages that reach a dead end are in no trap.  On the web these are most pages, and most are a few
   links away from one, so a few steps back from the dead ends leave a small graph.
2. Pages that link to each other are in the same set, so they are merged.
3. ``low(v)`` = the smallest node that v reaches (v included).
4. ``leaky`` nodes reach a node with a different ``low`` or one that was left out in step 1.  A node m
   with ``low(m) = m`` that is not leaky reaches only nodes that reach it back.
5. The trap of m is what m reaches.

Labels pass along many links at a time: a task follows the links that it holds, block by block, before
labels are exchanged.  A label is a node that can be reached, so what that node reaches can be reached
too: labels skip ahead, and long ways do not take a step for each link.

Nodes are numbers in all steps.  The trap id is the smallest name of the set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import host_of
from linkrank.operators.components import connected_components
from linkrank.operators.numbers import NodeNumbers, kept
from linkrank.operators.rank import cache_partitioned
from linkrank.session import short_lived_shuffles, shuffle_partitions

# Exchanges of labels on the way back from dead ends; pages farther away are found out in step 4.
_STEPS_BACK = 8
# The label of marked nodes, smaller than all numbers of nodes.
_MARK = -(1 << 63)
# Links that a task follows together, and how far at a time.
_BLOCK = 1_000_000
_HOPS = 200


def _cut(df: DataFrame) -> DataFrame:
    with short_lived_shuffles(df.sparkSession):
        return df.checkpoint(eager=True)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= _BLOCK:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, low): smaller labels for nodes of (near, far, low) links, where ``low`` is the label of ``far`` or null."""
    none = np.iinfo(np.int64).max
    for block in _blocks(batches):
        ends = np.concatenate([block[c].to_numpy() for c in ("near", "far")])
        nodes, place = np.unique(ends, return_inverse=True)
        near, far = np.split(place, 2)
        start = np.full(len(nodes), none)
        start[far] = block["low"].fill_null(none).to_numpy()
        low = start.copy()
        for _ in range(_HOPS):
            before = low.copy()
            np.minimum.at(low, near, before[far])
            if np.array_equal(low, before):
                break
        better = low < start
        yield pa.record_batch([pa.array(nodes[better]), pa.array(low[better])], names=["node", "low"])


def least_labels(links: DataFrame, labels: DataFrame, forwards: bool = True, steps: int | None = None) -> DataFrame:
    """(node, low): the smallest label among the nodes that each node reaches, or that reach it if not ``forwards``.

    ``labels`` (node, low) holds every node, with its own number, with the smallest number if it is marked, or
    with null.  After ``steps`` exchanges, labels may not have come all the way.
    """
    near, far = ("src", "dst") if forwards else ("dst", "src")
    links = links.select(F.col(near).alias("near"), F.col(far).alias("far"))
    parts = 1 if links.count() <= _BLOCK else shuffle_partitions(links.sparkSession)
    links = cache_partitioned(links, parts, ["far"])
    labels = kept(labels.select("node", "low", F.col("low").isNotNull().alias("moved")), "steps")
    while steps != 0 and not labels.where("moved").isEmpty():
        moved = labels.where("moved").select(F.col("node").alias("far"), "low")
        offers = links.join(moved, "far", "left").select("near", "far", "low").mapInArrow(_followed, "node long, low long")
        further = labels.where("low < node").select(F.col("node").alias("low"), F.col("low").alias("next"))
        ahead = labels.where(F.col("low") > _MARK).join(further, "low").select("node", F.col("next").alias("low"))
        best = offers.unionByName(ahead).groupBy("node").agg(F.min("low").alias("best"))
        better = F.col("best").isNotNull() & (F.col("low").isNull() | (F.col("best") < F.col("low")))
        labels = kept(labels.join(best, "node", "left").select("node", F.least("low", "best").alias("low"), better.alias("moved")), "steps")
        steps = steps and steps - 1
    links.unpersist()
    return labels.select("node", "low")


def _marked(nodes: DataFrame, marks: DataFrame) -> DataFrame:
    """Labels of ``nodes``: the mark for those in ``marks``, else their own numbers."""
    found = nodes.select("node").join(marks.select("node", F.lit(_MARK).alias("mark")).distinct(), "node", "left")
    return found.select("node", F.coalesce("mark", "node").alias("low"))


def trap_members(links: DataFrame) -> DataFrame:
    """(node, trap) for every node inside a trap; ``trap`` is one of its nodes.

    ``links`` are numbered and hold each pair once.  They are read more than once, so pass a stored table.
    """
    links = links.select("src", "dst")
    ends = links.select(F.col("src").alias("node"), F.lit(True).alias("links_out")).unionByName(links.select(F.col("dst").alias("node"), F.lit(False).alias("links_out")))
    dead_ends = ends.groupBy("node").agg(F.when(~F.max("links_out"), _MARK).alias("low"))
    dropped = least_labels(links, dead_ends, steps=_STEPS_BACK).where("low is not null")
    left = links.join(dropped.select(F.col("node").alias("src")), "src", "left_anti")
    left = kept(left.join(dropped.select(F.col("node").alias("dst"), F.lit(True).alias("out")), "dst", "left"), "links")

    inside = left.where("out is null").select("src", "dst")
    back = inside.where("src > dst").select(F.col("dst").alias("a"), F.col("src").alias("b"))
    merged = connected_components(inside.where("src < dst").select(F.col("src").alias("a"), F.col("dst").alias("b")).join(back, ["a", "b"]))
    for end in ("src", "dst"):
        left = left.join(merged.select(F.col("node").alias(end), "root"), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    left = kept(left.distinct(), "links")
    inside = left.where("out is null and src <> dst").select("src", "dst")
    nodes = left.select(F.col("src").alias("node")).distinct()

    low = least_labels(inside, nodes.withColumn("low", F.col("node")))
    ends = inside.join(low.withColumnsRenamed({"node": "src", "low": "low_src"}), "src").join(low.withColumnsRenamed({"node": "dst", "low": "low_dst"}), "dst")
    leaks = ends.where("low_src <> low_dst").select("src").unionByName(left.where("out").select("src")).withColumnRenamed("src", "node")
    tight = least_labels(inside, _marked(nodes, leaks)).where(F.col("low") > _MARK)
    closed = kept(low.join(tight.select("node"), "node"), "steps")
    within = inside.join(closed.select(F.col("node").alias("src")), "src")
    reached = least_labels(within, _marked(closed, closed.where("node = low")), forwards=False).where(F.col("low") == _MARK)
    members = closed.join(reached.select("node"), "node").select(F.col("node").alias("root"), F.col("low").alias("trap"))
    return kept(members.join(merged, "root", "left").select(F.coalesce("node", "root").alias("node"), "trap"), "traps")


def rank_traps(edges: DataFrame | NodeNumbers) -> DataFrame:
    """(node, trap, size) for every node inside a trap."""
    nodes = edges if isinstance(edges, NodeNumbers) else NodeNumbers(edges.select("src", "dst"))
    members = kept(nodes.named(trap_members(kept(nodes.edges.select("src", "dst").distinct(), "links"))).withColumnRenamed("trap", "low"), "traps")
    sizes = members.groupBy("low").agg(F.min("node").alias("trap"), F.count(F.lit(1)).alias("size"))
    return _cut(members.join(sizes, "low").select("node", "trap", "size"))


def host_traps(edges: DataFrame, traps: DataFrame) -> DataFrame:
    """Traps (node, trap) collapsed to hosts: trap, host, pages, host_pages, trap_hosts, closed.

    ``pages`` are the trap's nodes on the host, ``host_pages`` all endpoints of ``edges`` on it, and
    ``trap_hosts`` the hosts of the trap.  A trap is ``closed`` if every link from any page of its hosts,
    in the trap or not, leads to a page of these hosts.  Nodes without a host are no pages of a host.

    Hosts that link to more hosts than the trap has settle the matter without a look at where they lead.
    """
    ends = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    sizes = ends.select(host_of(F.col("node")).alias("host")).where("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("host_pages")
    )
    on_host = traps.select("trap", host_of(F.col("node")).alias("host")).where("host is not null")
    members = _cut(on_host.groupBy("trap", "host").agg(F.count(F.lit(1)).alias("pages")))
    widths = members.groupBy("trap").agg(F.count(F.lit(1)).alias("trap_hosts"))
    # Links between hosts; a target without a host is one more host that no trap has.
    links = _cut(
        edges.select(host_of(F.col("src")).alias("host"), host_of(F.col("dst")).alias("to_host")).where("host is not null").distinct()
    )
    reach = links.groupBy("host").agg(F.count(F.lit(1)).alias("_to"))
    rows = _cut(members.join(widths, "trap").join(sizes, "host").join(reach, "host"))
    wide = rows.where("_to > trap_hosts").select("trap").distinct()
    narrow = rows.join(wide, "trap", "left_anti").select("trap", "host").join(links, "host")
    inside = members.select("trap", F.col("host").alias("to_host"))
    leaving = narrow.join(inside, ["trap", "to_host"], "left_anti").select("trap").distinct()
    open_traps = wide.unionByName(leaving).distinct().withColumn("_open", F.lit(True))
    return rows.join(open_traps, "trap", "left").select(
        "trap", "host", "pages", "host_pages", "trap_hosts", F.col("_open").isNull().alias("closed")
    )
