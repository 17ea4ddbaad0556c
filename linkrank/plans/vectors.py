"""Jobs that start from caller-supplied rank vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.numeric import DEFAULT_DAMPING, Damping
from linkrank.operators import vectors as V
from linkrank.operators.graph import seed_ranks
from linkrank.operators.rank import RankGraph
from linkrank.plans.common import fresh_output, link_table_edges, link_table_nodes
from linkrank.plans.ranking import ROUNDS, ordered
from linkrank.sources.tables import read_table
from linkrank.sources.text_io import line_rejected, node_value_line, read_lines, write_lines

VECTOR = 1


def supplied_vector(spark: SparkSession, base: str, vector_id: int = VECTOR) -> DataFrame:
    return V.accepted_vector(read_table(spark, base, "rank_vectors"), vector_id)


def validate_rank_vector(spark: SparkSession, base: str) -> DataFrame:
    checked = V.vector_rejections(read_table(spark, base, "rank_vectors"))
    return checked.where(F.col("reason").isNotNull()).select("entry_id", "vector_id", "node", "reason")


def rank_ordering(spark: SparkSession, base: str) -> DataFrame:
    return ordered(supplied_vector(spark, base))


def retained_rank(spark: SparkSession, base: str) -> DataFrame:
    return V.retained_rank(supplied_vector(spark, base), DEFAULT_DAMPING)


def rank_contributions(spark: SparkSession, base: str) -> DataFrame:
    edges = link_table_edges(spark, base)
    return V.rank_contributions(edges, supplied_vector(spark, base)).select("node", "mass")


def sum_contributions(spark: SparkSession, base: str) -> DataFrame:
    ranks = supplied_vector(spark, base)
    contrib = V.rank_contributions(link_table_edges(spark, base), ranks)
    return V.sum_contributions(contrib, V.retained_rank(ranks))


def step_from_vector(spark: SparkSession, base: str) -> DataFrame:
    """One full round from vector 1; every endpoint and every vector node gets a row."""
    graph = RankGraph.from_edges(link_table_edges(spark, base))
    dmp = Damping.of(DEFAULT_DAMPING)
    ranks = supplied_vector(spark, base)
    nxt = graph.step(ranks, dmp)
    missing = graph.sources.select(F.col("src").alias("node")).join(nxt, "node", "left_anti")
    return nxt.unionByName(missing.select("node", F.lit(0.0).alias("rank")))


def rank_from_vector(spark: SparkSession, base: str) -> DataFrame:
    """Ten rounds over the link table starting from vector 1."""
    vector = supplied_vector(spark, base)
    nodes = link_table_nodes(spark, base, vector)
    graph = RankGraph.from_edges(nodes.edges)
    return ordered(nodes.named(graph.run(nodes.numbered(vector), ROUNDS, DEFAULT_DAMPING)))


def export_rank_text(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Vector 1 as 'node<TAB>rank' text; nodes the format cannot hold are left out."""
    out = fresh_output(spark, out_dir, "export_rank_text")
    ranks = supplied_vector(spark, base).where(~line_rejected(F.col("node")))
    lines = ranks.select("node", node_value_line(F.col("node"), F.col("rank")).alias("line"))
    write_lines(lines, f"{out}/rank")
    return lines


def export_contribution_text(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Round-0 contributions of every link row as 'node<TAB>mass' text, unrounded."""
    out = fresh_output(spark, out_dir, "export_contribution_text")
    nodes = link_table_nodes(spark, base)
    contrib = nodes.named(V.rank_contributions(nodes.edges, seed_ranks(nodes.edges)).select("node", "mass"))
    write_lines(contrib.where(~line_rejected(F.col("node"))).select(node_value_line(F.col("node"), F.col("mass")).alias("line")), f"{out}/unit0")
    # The text holds every mass exactly, so nothing is worked out twice.
    parts = F.split("value", "\t")
    return read_lines(spark, f"{out}/unit0").select(parts[0].alias("node"), parts[1].cast("double").alias("mass"), F.col("value").alias("line"))


# --- SQL statements of the same results, for checking the jobs on DuckDB -----------

VECTOR_REJECTIONS_SQL = """SELECT entry_id, vector_id, node, reason FROM (
  SELECT entry_id, vector_id, node,
    CASE WHEN rank IS NULL THEN 'null' WHEN isnan(rank) OR isinf(rank) THEN 'not_finite'
         WHEN rank < 0 THEN 'negative' WHEN n > 1 THEN 'duplicate' END AS reason
  FROM (SELECT *, count(*) OVER (PARTITION BY vector_id, node) AS n FROM rank_vectors))
WHERE reason IS NOT NULL"""

_VECTOR_1 = """WITH v AS (SELECT node, rank FROM (
  SELECT *, count(*) OVER (PARTITION BY vector_id, node) AS n FROM rank_vectors WHERE vector_id = 1)
  WHERE n = 1 AND rank IS NOT NULL AND NOT isnan(rank) AND NOT isinf(rank) AND rank >= 0),
e AS (SELECT src, dst FROM (SELECT DISTINCT edge_id, src, dst FROM link_edges)
      WHERE src IS NOT NULL AND src <> '' AND dst IS NOT NULL AND dst <> ''),
c AS (SELECT t.dst AS node, (t.prob * coalesce(v.rank, 0.0)) * 0.85::FLOAT::DOUBLE AS mass
      FROM (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS prob FROM e) t
      LEFT JOIN v ON t.src = v.node),
k AS (SELECT node, rank * (1::FLOAT - 0.85::FLOAT)::DOUBLE AS mass FROM v)
"""
RANK_ORDERING_SQL = _VECTOR_1 + "SELECT row_number() OVER (ORDER BY rank DESC, node) AS pos, node, rank FROM v"
RETAINED_RANK_SQL = _VECTOR_1 + "SELECT node, mass FROM k"
RANK_CONTRIBUTIONS_SQL = _VECTOR_1 + "SELECT node, mass FROM c"
SUM_CONTRIBUTIONS_SQL = _VECTOR_1 + (
    "SELECT node, printf('%.6f', sum(mass))::DOUBLE AS rank FROM (SELECT * FROM c UNION ALL SELECT * FROM k) GROUP BY node"
)

STEP_FROM_VECTOR_SQL = _VECTOR_1 + (
    "SELECT node, printf('%.6f', sum(mass))::DOUBLE AS rank FROM "
    "(SELECT * FROM c UNION ALL SELECT * FROM k UNION ALL SELECT src, 0.0 FROM e) GROUP BY node"
)

RANK_FROM_VECTOR_SQL = """WITH RECURSIVE v AS (SELECT node, rank FROM (
  SELECT *, count(*) OVER (PARTITION BY vector_id, node) AS n FROM rank_vectors WHERE vector_id = 1)
  WHERE n = 1 AND rank IS NOT NULL AND NOT isnan(rank) AND NOT isinf(rank) AND rank >= 0),
e AS (SELECT src, dst FROM (SELECT DISTINCT edge_id, src, dst FROM link_edges)
      WHERE src IS NOT NULL AND src <> '' AND dst IS NOT NULL AND dst <> ''),
trans AS MATERIALIZED (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS prob FROM e),
r(iteration, node, rank) AS (
  SELECT 0, node, rank FROM v
  UNION ALL
  SELECT it + 1, node, printf('%.6f', sum(mass))::DOUBLE FROM (
    SELECT (SELECT max(iteration) FROM r) AS it, t.dst AS node,
           (t.prob * coalesce(r.rank, 0.0)) * 0.85::FLOAT::DOUBLE AS mass
    FROM trans t LEFT JOIN r ON t.src = r.node
    UNION ALL
    SELECT iteration, node, rank * (1::FLOAT - 0.85::FLOAT)::DOUBLE FROM r)
  WHERE it < 10 GROUP BY it, node)
SELECT row_number() OVER (ORDER BY rank DESC, node) AS pos, node, rank FROM r WHERE iteration = 10"""
