"""The rank round and the iterated run.

One round from ranks ``r`` with damping constants ``d`` and ``keep = 1 - d``:

    contributions  (dst, w * ((share * r(src)) * d))   for every transition row
    retained       (node, r(node) * keep)               for every ranked node
    next(v)        round6(sum of both parts for v)

``share`` is 1/out-degree for edge lists and 1/items for adjacency lines; ``w``
counts the identical link rows that were folded into one transition row.  A
source without a rank contributes 0, so its targets still get a row.

Plan shape at scale (see ``RankGraph``):

* transition rows are aggregated once per (src, dst, share), so repeated
  copies of a link are one row with a weight;
* sources with very many distinct targets are split into ``salt`` buckets of at
  most ``salt_rows`` rows, and the rank row of such a source is replicated to
  each bucket, so no task holds a hot source's whole neighbour list, neither in
  a round nor while degrees are joined to the links;
* the transition table is cached hash-partitioned and sorted by
  (src, salt), so each round shuffles only the rank side (V rows) and the
  partial sums, never the links;
* every round's ranks are checkpointed, which keeps the plan size constant and
  makes the run survive executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.numeric import Damping, round6
from linkrank.operators.joins import attach
from linkrank.operators.ordering import add_positions, rank_order
from linkrank.session import checkpoint_dir, short_lived_shuffles, shuffle_partitions

# Largest number of distinct transition rows of one source kept in one bucket.
DEFAULT_SALT_ROWS = 200_000

RoundCallback = Callable[[int, DataFrame], None]


def folded_links(edges: DataFrame) -> DataFrame:
    """(src, dst, w): parallel link rows as one row with their number; rows with a ``share`` are parallel if it is equal too."""
    keys = [c for c in ("src", "dst", "share") if c in edges.columns]
    return edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("w"))


def line_items(lines: DataFrame) -> DataFrame:
    """(src, dst, share) for every item of adjacency lines: a line's items share its rank by the item count."""
    return lines.select(
        "src",
        F.explode("dsts").alias("dst"),
        (F.lit(1.0) / F.size("dsts")).alias("share"),
    )


def cache_partitioned(reliable: DataFrame, partitions: int, keys: list[str]) -> DataFrame:
    """Hash-partition and sort a frame by ``keys`` and keep it cached.

    The cache advertises its partitioning, so joins on ``keys`` shuffle only the
    other side.  Lost cache blocks are rebuilt from the checkpoints below the frame.
    """
    cached = (
        reliable.repartition(partitions, *keys)
        .sortWithinPartitions(*keys)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cached.count()
    return cached


class RankGraph:
    """A transition table prepared once and reused by every round.

    ``rows`` has columns (src, dst, w) and, where a row's share of its source's rank is not
    1/out-degree, ``share``.  ``transitions`` has columns (src, salt, dst, share, w).  Construction
    checkpoints the rows and the table of sources; call ``release`` when the run is done.

    With ``weights`` the rows have several weight columns, one for each version of the graph, and
    ``transitions`` has these and a column ``share_<weight>`` for each.
    """

    def __init__(
        self,
        rows: DataFrame,
        salt_rows: int = DEFAULT_SALT_ROWS,
        partitions: int | None = None,
        salt_columns: tuple[str, ...] = ("dst",),
        weights: tuple[str, ...] = ("w",),
    ):
        spark = rows.sparkSession
        checkpoint_dir(spark)
        self.spark: SparkSession = spark
        self.partitions = partitions or shuffle_partitions(spark)
        # Everything else reads these two copies.
        with short_lived_shuffles(spark):
            rows = rows.checkpoint(eager=True)
        n_salt = F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(salt_rows))).cast("int")
        self.sources = (
            rows.groupBy("src")
            .agg(*[F.sum(w).alias(f"out_{w}") for w in weights], F.count(F.lit(1)).alias("_rows"), n_salt.alias("n_salt"))
            .checkpoint(eager=True)
        )
        self.max_salt = self.sources.agg(F.max("n_salt")).first()[0] or 1
        if "share" in rows.columns:
            shares = [F.col("share")]
        else:
            shares = [(F.lit(1.0) / F.col(f"out_{w}")).alias("share" if weights == ("w",) else f"share_{w}") for w in weights]
        salted = attach(rows, self.sources, "src", "_rows", hot_rows=salt_rows).select(
            "src", F.pmod(F.xxhash64(*salt_columns), F.col("n_salt")).cast("int").alias("salt"), "dst", *shares, *weights
        )
        # With one bucket only, joins on (src, salt) are planned as joins on src, as the salt is a constant.
        self.transitions = cache_partitioned(salted, self.partitions, ["src"] if self.max_salt == 1 else ["src", "salt"])

    @classmethod
    def from_edges(cls, edges: DataFrame, **kw) -> "RankGraph":
        return cls(folded_links(edges), **kw)

    @classmethod
    def from_adjacency(cls, lines: DataFrame, **kw) -> "RankGraph":
        return cls(folded_links(line_items(lines)), **kw)

    @classmethod
    def per_row(cls, edges: DataFrame, row_id: str, **kw) -> "RankGraph":
        """One transition row per link row (w = 1), for jobs that store every row's mass."""
        rows = edges.select("src", "dst", F.lit(1).cast("long").alias("w"), row_id)
        return cls(rows, salt_columns=("dst", row_id), **kw)

    def seed(self) -> DataFrame:
        """Round 0: rank 1.0 for each distinct source."""
        return self.sources.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))

    def endpoints(self) -> DataFrame:
        """Every node that is a source or a target."""
        return (
            self.transitions.select(F.col("src").alias("node"))
            .unionByName(self.transitions.select(F.col("dst").alias("node")))
            .distinct()
        )

    def salted(self, values: DataFrame) -> DataFrame:
        """Rows (node, ...) keyed by (src, salt) like the transitions; replicated only for split sources."""
        others = [c for c in values.columns if c != "node"]
        r = values.select(F.col("node").alias("src"), *others)
        if self.max_salt == 1:
            return r.select("src", F.lit(0).alias("salt"), *others)
        buckets = F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)).alias("salt")
        return r.join(self.sources.select("src", "n_salt"), "src").select("src", buckets, *others)

    def contributions(self, ranks: DataFrame, damping: Damping | float = 0.85) -> DataFrame:
        """Mass per transition row: (src, node = dst, mass), left-outer on unranked sources."""
        dmp = Damping.of(damping)
        t = self.transitions
        joined = t.join(self.salted(ranks.select("node", "rank")), ["src", "salt"], "left")
        mass = F.col("w") * ((F.col("share") * F.coalesce(F.col("rank"), F.lit(0.0))) * F.lit(dmp.factor))
        return joined.select("src", F.col("dst").alias("node"), mass.alias("mass"))

    def step(self, ranks: DataFrame, damping: Damping | float = 0.85) -> DataFrame:
        """One round from any rank vector (node, rank); lazy."""
        return self.sum_round(self.contributions(ranks, damping), ranks, damping)

    @staticmethod
    def sum_round(contributions: DataFrame, ranks: DataFrame, damping: Damping | float = 0.85) -> DataFrame:
        """Contributions plus retained rank, summed per node and rounded to six decimals."""
        dmp = Damping.of(damping)
        contrib = contributions.select("node", "mass")
        retained = ranks.select("node", (F.col("rank") * F.lit(dmp.keep)).alias("mass"))
        total = contrib.unionByName(retained).groupBy("node").agg(F.sum("mass").alias("_sum"))
        return total.select("node", round6(F.col("_sum")).alias("rank"))

    def run(
        self,
        ranks: DataFrame | None,
        rounds: int,
        damping: Damping | float = 0.85,
        on_round: RoundCallback | None = None,
    ) -> DataFrame:
        """Run exactly ``rounds`` rounds; ``on_round(i, ranks_i)`` sees every round, 0 included."""
        if rounds < 0:
            raise ValueError(f"rounds must be >= 0, got {rounds}")
        dmp = Damping.of(damping)
        current = (self.seed() if ranks is None else ranks).checkpoint(eager=True)
        if on_round:
            on_round(0, current)
        for i in range(1, rounds + 1):
            with short_lived_shuffles(self.spark):
                current = self.step(current, dmp).checkpoint(eager=True)
            if on_round:
                on_round(i, current)
        return current

    def run_each(self, rounds: int, dampings: Sequence[Damping | float]) -> DataFrame:
        """(damping int, node, rank) after ``rounds`` rounds from the seed; ``damping`` is a place in ``dampings``.

        All runs share their rounds, so a link sends its target's number once for all of them.
        """
        each = {f"r{i}": Damping.of(d) for i, d in enumerate(dampings)}
        ranks = self.sources.select(F.col("src").alias("node"), *[F.lit(1.0).alias(r) for r in each])
        for _ in range(rounds):
            joined = self.transitions.join(self.salted(ranks), ["src", "salt"], "left")
            masses = [(F.col("w") * ((F.col("share") * F.coalesce(F.col(r), F.lit(0.0))) * F.lit(d.factor))).alias(r) for r, d in each.items()]
            kept = ranks.select("node", *[(F.col(r) * F.lit(d.keep)).alias(r) for r, d in each.items()])
            both = joined.select(F.col("dst").alias("node"), *masses).unionByName(kept)
            with short_lived_shuffles(self.spark):
                ranks = both.groupBy("node").agg(*[round6(F.sum(r)).alias(r) for r in each]).checkpoint(eager=True)
        return ranks.select("node", F.posexplode(F.array(*each)).alias("damping", "rank")).select("damping", "node", "rank")

    def release(self) -> None:
        self.transitions.unpersist()


def rank_links_history(
    edges: DataFrame, iterations: int, damping: float = 0.85, **kw
) -> DataFrame:
    """Ranks of every round 0..iterations: (iteration int, node, rank)."""
    graph = RankGraph.from_edges(edges, **kw)
    parts: list[DataFrame] = []
    graph.run(None, iterations, damping, lambda i, r: parts.append(r.select(F.lit(i).alias("iteration"), "node", "rank")))
    graph.release()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rank_links_step(
    transitions: RankGraph, ranks: DataFrame, damping: float = 0.85
) -> DataFrame:
    """One round from any rank vector over a prepared graph (resume from a snapshot)."""
    return transitions.step(ranks, damping)


def rank_links(edges: DataFrame, iterations: int, damping: float = 0.85, **kw) -> DataFrame:
    """Final ranking after ``iterations`` rounds: (pos, node, rank), descending rank."""
    graph = RankGraph.from_edges(edges, **kw)
    final = graph.run(None, iterations, damping)
    graph.release()
    return add_positions(final, rank_order())
