"""Rank estimates from random walks.

Every source starts ``walkers`` walkers.  In each round a walker
stays with probability 1 - d or, with probability d, follows one of its node's
link rows chosen uniformly; at a node without out-links a moving walker leaves
the graph.  The expected number of walkers at v after k rounds, divided by
``walkers``, is the unrounded rank r_k(v) of the round rule, so the estimate
costs (walkers x sources x rounds) row operations instead of (links x rounds).
A walker picks its link by an equi-join on (src, link index); link indexes are
numbered inside the salt buckets of a source, so a hot source stays split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions.numeric import Damping
from linkrank.operators.joins import attach
from linkrank.operators.rank import DEFAULT_SALT_ROWS


def indexed_links(edges: DataFrame, row_id: str, salt_rows: int = DEFAULT_SALT_ROWS) -> DataFrame:
    """(src, idx, dst) with idx = 0 .. out(src) - 1 over the link rows of each source."""
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out")).checkpoint()
    n_salt = F.greatest(F.lit(1), F.ceil(F.col("out") / F.lit(salt_rows))).cast("int")
    salted = attach(edges, out, "src", "out", hot_rows=salt_rows).select(
        "src", "dst", row_id, "out", F.pmod(F.xxhash64(F.col(row_id)), n_salt).cast("int").alias("salt")
    )
    in_bucket = Window.partitionBy("src", "salt").orderBy(row_id)
    numbered = salted.withColumn("_rn", F.row_number().over(in_bucket) - 1)
    sizes = salted.groupBy("src", "salt").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("src").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("src", "salt", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    return numbered.join(offsets, ["src", "salt"]).select("src", (F.col("_off") + F.col("_rn")).alias("idx"), "dst")


def walk_estimate(
    edges: DataFrame,
    row_id: str,
    rounds: int,
    damping: float = 0.85,
    walkers: int = 64,
    seed: int = 7,
    source_fraction: float = 1.0,
) -> DataFrame:
    """(node, rank, walkers): Monte Carlo estimate of r_rounds for every node a walker ends on.

    With ``source_fraction`` < 1 only a seeded hash sample of the sources start
    walkers, each weighted by 1 / fraction, which bounds the cost of a preview
    on a very large graph and keeps the estimate unbiased.
    """
    if not 0.0 < source_fraction <= 1.0:
        raise ValueError(f"source_fraction must lie in (0, 1], got {source_fraction}")
    from linkrank.operators.rank import cache_partitioned
    from linkrank.session import shuffle_partitions

    dmp = Damping.of(damping)
    parts = shuffle_partitions(edges.sparkSession)
    # Links and degrees stay cached in the layout of the walker joins; each step moves walkers only.
    links = cache_partitioned(indexed_links(edges, row_id).checkpoint(eager=True), parts, ["src", "idx"])
    counted = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out"))
    degree = cache_partitioned(counted.checkpoint(eager=True), parts, ["node"])
    starts = degree
    if source_fraction < 1.0:
        scale = 1 << 40
        u = F.pmod(F.xxhash64(F.lit(seed), F.col("node")), F.lit(scale))
        starts = degree.where(u < F.lit(int(source_fraction * scale)))
    pos = starts.select("node", F.explode(F.sequence(F.lit(1), F.lit(walkers))).alias("walker"))
    pos = pos.checkpoint(eager=True)
    for k in range(rounds):
        w = pos.join(degree, "node", "left")
        move = F.rand(seed * 1000 + 2 * k) < F.lit(dmp.factor)
        pick = F.floor(F.rand(seed * 1000 + 2 * k + 1) * F.col("out")).cast("long")
        # A walker that stays has no link to follow; one that moves from a dead end finds none and leaves.
        w = w.select("walker", "node", move.alias("_move"), F.when(move, pick).alias("idx"))
        after = w.join(links.withColumnRenamed("src", "node"), ["node", "idx"], "left")
        place = F.when(F.col("_move"), F.col("dst")).otherwise(F.col("node"))
        pos = after.select("walker", place.alias("node")).where("node is not null").checkpoint(eager=True)
    counts = pos.groupBy("node").agg(F.count(F.lit(1)).alias("walkers"))
    weight = 1.0 / (walkers * source_fraction)
    result = counts.select("node", (F.col("walkers") * F.lit(weight)).alias("rank"), "walkers").checkpoint(eager=True)
    links.unpersist()
    degree.unpersist()
    return result
