"""Ranking jobs over the crawler link table and over graphs derived from other tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions.numeric import DEFAULT_DAMPING, Damping
from linkrank.functions.text import host_of
from linkrank.operators.graph import host_edges
from linkrank.operators.numbers import NodeNumbers
from linkrank.operators.ordering import add_positions, rank_order, top_k, top_per_group
from linkrank.operators.rank import RankGraph
from linkrank.plans.common import fresh_output, link_table_edges, link_table_nodes
from linkrank.session import short_lived_shuffles
from linkrank.sources.links import journey_edges, page_links, purchase_edges
from linkrank.sources.tables import read_table
from linkrank.sources.text_io import value_node_line, write_ranking

ROUNDS = 10


def exact_sum(rank):
    """Sum of six-decimal ranks without rounding error, so the total does not depend on order."""
    return F.sum(rank.cast("decimal(38,6)")).cast("double")


def ordered(ranks: DataFrame, node: str = "node") -> DataFrame:
    """(pos, node, rank) in descending rank, ties by node."""
    return add_positions(ranks.select(node, "rank"), rank_order("rank", node)).select("pos", node, "rank")


def final_ranks(edges: DataFrame | NodeNumbers, rounds: int = ROUNDS, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Ranks after ``rounds`` rounds; the result is checkpointed, so the graph cache is released."""
    nodes = edges if isinstance(edges, NodeNumbers) else NodeNumbers(edges)
    graph = RankGraph.from_edges(nodes.edges)
    final = graph.run(None, rounds, damping)
    graph.release()
    return nodes.named(final)


def history_of(graph: RankGraph, rounds: int, damping, start: DataFrame | None = None) -> tuple[DataFrame, list[DataFrame]]:
    """Run and keep every round: returns (final ranks, [ranks_0, ..., ranks_n])."""
    kept: list[DataFrame] = []
    final = graph.run(start, rounds, damping, lambda i, r: kept.append(r))
    return final, kept


def stack_rounds(rounds: Sequence[DataFrame]) -> DataFrame:
    """One (iteration, node, rank) table from per-round rank frames."""
    parts = [r.select(F.lit(i).cast("int").alias("iteration"), "node", "rank") for i, r in enumerate(rounds)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_history(history: DataFrame, path: str) -> None:
    """Store a history partitioned by iteration, replacing only the rounds it holds."""
    (
        history.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("iteration")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    h = spark.read.parquet(path)
    return h.select(F.col("iteration").cast("int").alias("iteration"), "node", "rank")


def write_ranking_text(ranking: DataFrame, path: str) -> None:
    """'rank<TAB>node' lines whose part-file name order is the global order; other nodes go to the table ``<path>_refused``."""
    write_ranking(ranking, path).write.parquet(f"{path}_refused")


# --- link-table runs -------------------------------------------------------


def rank_link_table(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Full run over the link table: history partitioned by round, ordered ranking as text."""
    out = fresh_output(spark, out_dir, "rank_link_table")
    nodes = link_table_nodes(spark, base)
    graph = RankGraph.from_edges(nodes.edges)
    final, rounds = history_of(graph, ROUNDS, DEFAULT_DAMPING)
    graph.release()
    write_history(nodes.named(stack_rounds(rounds)), f"{out}/history")
    ranking = ordered(nodes.named(final))
    write_ranking_text(ranking, f"{out}/ranking")
    return ranking


def rank_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Ranks of rounds 0..10 as one table partitioned by round."""
    out = out_dir or fresh_output(spark, None, "rank_history")
    nodes = link_table_nodes(spark, base)
    graph = RankGraph.from_edges(nodes.edges)
    _, rounds = history_of(graph, ROUNDS, DEFAULT_DAMPING)
    graph.release()
    write_history(nodes.named(stack_rounds(rounds)), f"{out}/history")
    return read_history(spark, f"{out}/history")


def export_history_table(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Rounds 0..3 stored as a columnar table partitioned by round."""
    out = out_dir or fresh_output(spark, None, "export_history_table")
    nodes = link_table_nodes(spark, base)
    graph = RankGraph.from_edges(nodes.edges)
    _, rounds = history_of(graph, 3, DEFAULT_DAMPING)
    graph.release()
    write_history(nodes.named(stack_rounds(rounds)), f"{out}/history")
    return read_history(spark, f"{out}/history")


def export_ranking_text(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Final ordering as globally sorted 'rank<TAB>node' text: (pos, line)."""
    out = fresh_output(spark, out_dir, "export_ranking_text")
    ranking = ordered(final_ranks(link_table_nodes(spark, base)))
    lines = ranking.select("pos", value_node_line(F.col("rank"), F.col("node")).alias("line"))
    write_ranking_text(ranking, f"{out}/ranking")
    return lines


def top_k_ranked(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k highest-ranked pages after ten rounds."""
    ranks = final_ranks(link_table_nodes(spark, base))
    return top_k(ranks, rank_order(), k).select("pos", "node", "rank")


def top_pages_per_host(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    ranks = final_ranks(link_table_nodes(spark, base))
    hosted = ranks.select(host_of(F.col("node")).alias("host"), "node", "rank").where(F.col("host").isNotNull())
    best = top_per_group(hosted, ["host"], rank_order(), k)
    return best.select("host", F.col("place").cast("int").alias("place"), "node", "rank")


def host_rank_totals(spark: SparkSession, base: str) -> DataFrame:
    ranks = final_ranks(link_table_nodes(spark, base))
    hosted = ranks.select(host_of(F.col("node")).alias("host"), "rank").where(F.col("host").isNotNull())
    return hosted.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), exact_sum(F.col("rank")).alias("total_rank"), F.max("rank").alias("max_rank")
    )


def host_rank(spark: SparkSession, base: str) -> DataFrame:
    """Run the round rule on the host graph (same-host links become self-links)."""
    ranks = final_ranks(host_edges(link_table_edges(spark, base)))
    return ordered(ranks).select("pos", F.col("node").alias("host"), "rank")


def compare_damping(spark: SparkSession, base: str, a: float = 0.85, b: float = 0.5) -> DataFrame:
    """Ranks and positions at two damping values side by side, per page."""
    nodes = link_table_nodes(spark, base)
    graph = RankGraph.from_edges(nodes.edges)
    ranks = nodes.named(graph.run_each(ROUNDS, (a, b))).checkpoint()
    ra = ordered(ranks.where("damping = 0")).select("node", F.col("rank").alias("rank_a"), F.col("pos").alias("pos_a"))
    rb = ordered(ranks.where("damping = 1")).select("node", F.col("rank").alias("rank_b"), F.col("pos").alias("pos_b"))
    graph.release()
    return ra.join(rb, "node", "full").select("node", "rank_a", "pos_a", "rank_b", "pos_b")


SWEEP = (0.1, 0.5, 0.85, 0.95, 1.0)


def damping_sweep(spark: SparkSession, base: str, values: Sequence[float] = SWEEP) -> DataFrame:
    """Ranks after ten rounds for each damping value; the transitions are prepared once."""
    nodes = link_table_nodes(spark, base)
    graph = RankGraph.from_edges(nodes.edges)
    ranks = nodes.named(graph.run_each(ROUNDS, values))
    graph.release()
    value = F.array(*[F.lit(float(v)) for v in values])[F.col("damping")]
    return ranks.select(value.alias("damping"), "node", "rank")


# --- convergence and mass reports -------------------------------------------


def rank_mass_balance(spark: SparkSession, base: str) -> DataFrame:
    """Total rank per round and the part held by pages without out-links."""
    nodes = link_table_nodes(spark, base)
    graph = RankGraph.from_edges(nodes.edges)
    _, rounds = history_of(graph, ROUNDS, DEFAULT_DAMPING)
    history = stack_rounds(rounds)
    sources = graph.sources.select(F.col("src").alias("node"), F.lit(True).alias("_src"))
    flagged = history.join(sources, "node", "left")
    dead = F.when(F.col("_src").isNull(), F.col("rank")).otherwise(F.lit(0.0))
    return flagged.groupBy("iteration").agg(
        exact_sum(F.col("rank")).alias("total"), exact_sum(dead).alias("dead_end_mass"), F.count(F.lit(1)).alias("nodes")
    )


def _deltas(cur: DataFrame, prev: DataFrame) -> DataFrame:
    p = prev.select("node", F.col("rank").alias("_prev"))
    j = cur.join(p, "node", "left")
    return j.select("node", "rank", F.abs(F.col("rank") - F.coalesce(F.col("_prev"), F.lit(0.0))).alias("delta"))


def round_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Per round: the largest and total rank movement and how many ranks changed."""
    nodes = link_table_nodes(spark, base)
    graph = RankGraph.from_edges(nodes.edges)
    _, rounds = history_of(graph, ROUNDS, DEFAULT_DAMPING)
    parts = []
    for k in range(1, len(rounds)):
        d = _deltas(rounds[k], rounds[k - 1])
        parts.append(
            d.agg(
                F.max("delta").alias("max_abs_delta"),
                F.sum("delta").alias("sum_abs_delta"),
                F.sum(F.when(F.col("delta") != 0, 1).otherwise(0)).cast("long").alias("changed"),
            ).select(F.lit(k).cast("int").alias("iteration"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rounds_until_stable(
    spark: SparkSession, base: str, tolerance: float = 1e-6, max_rounds: int = 100
) -> DataFrame:
    """Iterate until no rank moves by more than ``tolerance`` (at least one round, at most ``max_rounds``)."""
    nodes = link_table_nodes(spark, base)
    graph = RankGraph.from_edges(nodes.edges)
    dmp = Damping.of(DEFAULT_DAMPING)
    prev = graph.seed().checkpoint(eager=True)
    k = 0
    while True:
        k += 1
        with short_lived_shuffles(spark):
            cur = graph.step(prev, dmp).checkpoint(eager=True)
            moved = _deltas(cur, prev).where(F.col("delta") > F.lit(tolerance)).limit(1).count()
        prev = cur
        if moved == 0 or k >= max_rounds:
            break
    return nodes.named(prev).select("node", "rank", F.lit(k).cast("int").alias("rounds"))


def zero_rank_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Pages at exactly 0.0 after round ten, with the round from which they stayed at zero."""
    nodes = link_table_nodes(spark, base)
    graph = RankGraph.from_edges(nodes.edges)
    _, rounds = history_of(graph, ROUNDS, DEFAULT_DAMPING)
    history = stack_rounds(rounds)
    per_node = history.groupBy("node").agg(
        F.min("iteration").alias("_first"),
        F.max(F.when(F.col("rank") != 0.0, F.col("iteration"))).alias("_last_nonzero"),
        F.max_by("rank", "iteration").alias("_final"),
        F.max("iteration").alias("_last"),
    )
    zero = per_node.where((F.col("_last") == ROUNDS) & (F.col("_final") == 0.0))
    since = F.greatest(F.col("_first"), F.coalesce(F.col("_last_nonzero") + 1, F.col("_first")))
    return nodes.named(zero.select("node", since.cast("int").alias("since")))


def top_contributors(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """For every page, the sources that sent it the most mass in the last round."""
    nodes = link_table_nodes(spark, base)
    graph = RankGraph.from_edges(nodes.edges)
    _, rounds = history_of(graph, ROUNDS - 1, DEFAULT_DAMPING)
    sent = graph.contributions(rounds[-1], DEFAULT_DAMPING)
    # Sources with equal mass are told apart by name, so those in question get theirs first.
    place = F.rank().over(Window.partitionBy("node").orderBy(F.col("mass").desc()))
    largest = nodes.named(sent.withColumn("_place", place).where(F.col("_place") <= k).drop("_place"), "src")
    best = nodes.named(top_per_group(largest, ["node"], [F.col("mass").desc(), F.col("src").asc()], k))
    return best.select("node", F.col("place").cast("int").alias("place"), "src", "mass")


# --- graphs derived from other tables ---------------------------------------


def purchase_graph_rank(spark: SparkSession, base: str) -> DataFrame:
    """Customers link to the parts they bought; ten rounds at 0.85."""
    edges = purchase_edges(read_table(spark, base, "orders"), read_table(spark, base, "lineitem"))
    return ordered(final_ranks(edges))


def journey_graph_rank(spark: SparkSession, base: str) -> DataFrame:
    """Event types ranked by how users move from one to the next."""
    return ordered(final_ranks(journey_edges(read_table(spark, base, "events"))))


def page_link_extract(spark: SparkSession, base: str) -> DataFrame:
    """One link row per href attribute of the raw pages."""
    return page_links(read_table(spark, base, "pages")).select("page_id", "src", "dst")


def page_link_rank(spark: SparkSession, base: str) -> DataFrame:
    """Pages ranked by their extracted links, two rounds."""
    edges = page_links(read_table(spark, base, "pages")).select("src", "dst")
    return ordered(final_ranks(edges, rounds=2))


# --- SQL statements of the same results, for checking the jobs on DuckDB -----------

# Edge rows of the crawler link table: one per distinct delivery id with two non-empty ends.
LINK_EDGES_SQL = (
    "SELECT src, dst FROM (SELECT DISTINCT edge_id, src, dst FROM link_edges) "
    "WHERE src IS NOT NULL AND src <> '' AND dst IS NOT NULL AND dst <> ''"
)

PURCHASE_EDGES_SQL = (
    "SELECT CAST(o_custkey AS VARCHAR) AS src, CAST(l_partkey + 20 AS VARCHAR) AS dst "
    "FROM orders JOIN lineitem ON o_orderkey = l_orderkey "
    "WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL"
)

JOURNEY_EDGES_SQL = (
    "SELECT src, dst FROM (SELECT event_type AS src, lead(event_type) OVER (PARTITION BY user_id "
    "ORDER BY ts ASC NULLS LAST, event_id ASC NULLS LAST, event_type ASC NULLS LAST) AS dst "
    "FROM events WHERE user_id IS NOT NULL) WHERE src IS NOT NULL AND dst IS NOT NULL"
)

PAGE_LINKS_SQL = (
    "SELECT page_id, src, dst FROM (SELECT page_id, url AS src, "
    "unnest(regexp_extract_all(html, 'href=\"([^\"]*)\"', 1)) AS dst FROM pages "
    "WHERE url IS NOT NULL AND html IS NOT NULL) WHERE dst <> ''"
)


def rank_rounds_sql(edges_sql: str, rounds: int, damping: float = DEFAULT_DAMPING) -> str:
    """Recursive SQL of the round rule from the default seed; yields r(iteration, node, rank)."""
    d = repr(float(damping))
    return f"""WITH RECURSIVE edges AS ({edges_sql}),
trans AS MATERIALIZED (
  SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS prob FROM edges
), r(iteration, node, rank) AS (
  SELECT DISTINCT 0, src, 1.0::DOUBLE FROM edges
  UNION ALL
  SELECT iteration + 1, node, printf('%.6f', sum(mass))::DOUBLE
  FROM (
    SELECT r.iteration, t.dst AS node, t.prob * r.rank * {d}::FLOAT::DOUBLE AS mass
    FROM trans t JOIN r ON t.src = r.node
    UNION ALL
    SELECT iteration, node, rank * (1::FLOAT - {d}::FLOAT)::DOUBLE FROM r
  )
  WHERE iteration < {rounds}
  GROUP BY iteration, node
)"""


def ranking_sql(edges_sql: str, rounds: int = ROUNDS) -> str:
    return (
        rank_rounds_sql(edges_sql, rounds)
        + f"\nSELECT row_number() OVER (ORDER BY rank DESC, node) AS pos, node, rank FROM r WHERE iteration = {rounds}"
    )


PURCHASE_RANKING_SQL = ranking_sql(PURCHASE_EDGES_SQL)
JOURNEY_RANKING_SQL = ranking_sql(JOURNEY_EDGES_SQL)
PAGE_LINK_RANKING_SQL = ranking_sql("SELECT src, dst FROM (" + PAGE_LINKS_SQL + ")", 2)
LINK_TABLE_RANKING_SQL = ranking_sql(LINK_EDGES_SQL)
LINK_TABLE_HISTORY_SQL = rank_rounds_sql(LINK_EDGES_SQL, ROUNDS) + "\nSELECT iteration, node, rank FROM r"
LINK_TABLE_HISTORY_3_SQL = rank_rounds_sql(LINK_EDGES_SQL, 3) + "\nSELECT iteration, node, rank FROM r"
TOP_100_SQL = LINK_TABLE_RANKING_SQL.replace(
    "AS pos, node, rank FROM r WHERE iteration = 10", "AS pos, node, rank FROM r WHERE iteration = 10 ORDER BY pos LIMIT 100"
)
MASS_BALANCE_SQL = rank_rounds_sql(LINK_EDGES_SQL, ROUNDS) + """
SELECT iteration, sum(rank) AS total,
       coalesce(sum(rank) FILTER (WHERE node NOT IN (SELECT src FROM edges)), 0.0) AS dead_end_mass,
       count(*) AS nodes
FROM r GROUP BY iteration"""

_HOST_SQL = "CASE WHEN instr({c}, '://') > 0 THEN lower(regexp_extract({c}, '://([^/?]*)', 1)) END"
_FINAL_10 = rank_rounds_sql(LINK_EDGES_SQL, ROUNDS) + ", f AS (SELECT node, rank FROM r WHERE iteration = 10)\n"

ZERO_RANK_NODES_SQL = rank_rounds_sql(LINK_EDGES_SQL, ROUNDS) + """
SELECT node, greatest(min(iteration), coalesce(max(iteration) FILTER (WHERE rank <> 0.0) + 1, min(iteration))) AS since
FROM r GROUP BY node HAVING max(iteration) = 10 AND arg_max(rank, iteration) = 0.0"""

ROUND_DELTAS_SQL = rank_rounds_sql(LINK_EDGES_SQL, ROUNDS) + """
SELECT c.iteration, max(abs(c.rank - coalesce(p.rank, 0.0))) AS max_abs_delta,
  sum(abs(c.rank - coalesce(p.rank, 0.0))) AS sum_abs_delta,
  count(*) FILTER (WHERE c.rank <> coalesce(p.rank, 0.0)) AS changed
FROM r c LEFT JOIN r p ON p.node = c.node AND p.iteration = c.iteration - 1
WHERE c.iteration >= 1 GROUP BY c.iteration"""

HOST_RANK_TOTALS_SQL = _FINAL_10 + f"""SELECT host, count(*) AS pages, sum(rank) AS total_rank, max(rank) AS max_rank
FROM (SELECT {_HOST_SQL.format(c='node')} AS host, rank FROM f) WHERE host IS NOT NULL GROUP BY host"""

TOP_PAGES_PER_HOST_SQL = _FINAL_10 + f"""SELECT host, place, node, rank FROM (
  SELECT host, node, rank, row_number() OVER (PARTITION BY host ORDER BY rank DESC, node) AS place
  FROM (SELECT {_HOST_SQL.format(c='node')} AS host, node, rank FROM f) WHERE host IS NOT NULL) WHERE place <= 3"""

HOST_EDGES_SQL = (
    f"SELECT src, dst FROM (SELECT {_HOST_SQL.format(c='src')} AS src, {_HOST_SQL.format(c='dst')} AS dst "
    f"FROM ({LINK_EDGES_SQL})) WHERE src IS NOT NULL AND dst IS NOT NULL"
)
HOST_RANK_SQL = ranking_sql(HOST_EDGES_SQL).replace("AS pos, node, rank FROM r", "AS pos, node AS host, rank FROM r")

COMPARE_DAMPING_SQL = (
    rank_rounds_sql(LINK_EDGES_SQL, ROUNDS, 0.85)
    + ", a AS (SELECT node, rank AS rank_a, row_number() OVER (ORDER BY rank DESC, node) AS pos_a FROM r WHERE iteration = 10)"
    + ", b AS (SELECT node, rank_b, pos_b FROM ("
    + rank_rounds_sql(LINK_EDGES_SQL, ROUNDS, 0.5).replace("WITH RECURSIVE ", "WITH RECURSIVE ", 1)
    + " SELECT node, rank AS rank_b, row_number() OVER (ORDER BY rank DESC, node) AS pos_b FROM r WHERE iteration = 10))"
    + "\nSELECT node, rank_a, pos_a, rank_b, pos_b FROM a FULL JOIN b USING (node)"
)

DAMPING_SWEEP_SQL = "\nUNION ALL\n".join(
    f"SELECT {v!r}::DOUBLE AS damping, node, rank FROM ({rank_rounds_sql(LINK_EDGES_SQL, ROUNDS, v)}\n"
    f"SELECT node, rank FROM r WHERE iteration = {ROUNDS})"
    for v in SWEEP
)

TOP_CONTRIBUTORS_SQL = rank_rounds_sql(LINK_EDGES_SQL, ROUNDS - 1) + f""",
s AS (SELECT t.dst AS node, t.src, sum((t.prob * coalesce(p.rank, 0.0)) * 0.85::FLOAT::DOUBLE) AS mass
      FROM trans t LEFT JOIN (SELECT node, rank FROM r WHERE iteration = {ROUNDS - 1}) p ON p.node = t.src
      GROUP BY t.dst, t.src)
SELECT node, place, src, mass FROM (
  SELECT node, src, mass, row_number() OVER (PARTITION BY node ORDER BY mass DESC, src) AS place FROM s)
WHERE place <= 3"""

ROUNDS_UNTIL_STABLE_SQL = rank_rounds_sql(LINK_EDGES_SQL, 100) + """,
d AS (SELECT c.iteration, max(abs(c.rank - coalesce(p.rank, 0.0))) AS moved
      FROM r c LEFT JOIN r p ON p.node = c.node AND p.iteration = c.iteration - 1
      WHERE c.iteration >= 1 GROUP BY c.iteration),
k AS (SELECT coalesce(min(iteration) FILTER (WHERE moved <= 1e-6::DOUBLE), 100) AS stop FROM d)
SELECT node, rank, CAST(stop AS INTEGER) AS rounds FROM r JOIN k ON r.iteration = k.stop"""
