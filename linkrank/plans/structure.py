"""Structural reports and cleaned inputs for the crawler link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.plans.common import link_table_edges, link_table_nodes
from linkrank.session import scratch_dir
from linkrank.sources.lines import edges_from_text
from linkrank.sources.links import clean_links, rejected_links
from linkrank.sources.tables import read_table


def adjacency_list(spark: SparkSession, base: str) -> DataFrame:
    return G.adjacency_list(link_table_edges(spark, base))


def seed_ranks(spark: SparkSession, base: str) -> DataFrame:
    return G.seed_ranks(link_table_edges(spark, base))


def transition_probabilities(spark: SparkSession, base: str) -> DataFrame:
    return G.transition_probabilities(link_table_edges(spark, base))


def graph_profile(spark: SparkSession, base: str) -> DataFrame:
    return G.graph_profile(read_table(spark, base, "link_edges"))


def node_degrees(spark: SparkSession, base: str) -> DataFrame:
    return G.node_degrees(link_table_edges(spark, base))


def dead_end_nodes(spark: SparkSession, base: str) -> DataFrame:
    return G.dead_end_nodes(link_table_edges(spark, base))


def unlinked_sources(spark: SparkSession, base: str) -> DataFrame:
    return G.unlinked_sources(link_table_edges(spark, base))


def self_loop_edges(spark: SparkSession, base: str) -> DataFrame:
    return G.self_loop_edges(link_table_edges(spark, base))


def edge_multiplicity(spark: SparkSession, base: str) -> DataFrame:
    nodes = link_table_nodes(spark, base)
    return nodes.named(nodes.named(G.edge_multiplicity(nodes.edges), "src"), "dst")


def reverse_adjacency(spark: SparkSession, base: str) -> DataFrame:
    return G.reverse_adjacency(link_table_edges(spark, base))


def node_universe(spark: SparkSession, base: str) -> DataFrame:
    return G.node_universe(link_table_edges(spark, base))


def host_link_graph(spark: SparkSession, base: str) -> DataFrame:
    return G.host_link_graph(link_table_edges(spark, base))


def clean_link_edges(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the validated, de-duplicated link table and the quarantined records.

    Both folders are overwritten as a whole, so a rerun leaves the same content.
    """
    out = out_dir or scratch_dir(spark, "clean_link_edges")
    records = read_table(spark, base, "link_edges")
    clean_links(records).write.mode("overwrite").parquet(f"{out}/clean")
    rejected_links(records).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean")


def edge_source_diff(spark: SparkSession, base: str) -> DataFrame:
    """Links whose row counts differ between the edge files and the link table."""
    files = edges_from_text(read_table(spark, base, "edge_lines")).select(
        "src", "dst", F.lit(1).cast("long").alias("f"), F.lit(0).cast("long").alias("t")
    )
    table = link_table_edges(spark, base).select(
        "src", "dst", F.lit(0).cast("long").alias("f"), F.lit(1).cast("long").alias("t")
    )
    counts = files.unionByName(table).groupBy("src", "dst").agg(
        F.sum("f").alias("file_rows"), F.sum("t").alias("table_rows")
    )
    return counts.where(F.col("file_rows") != F.col("table_rows"))


# --- SQL statements of the same results, for checking the jobs on DuckDB -----------

_EDGES = (
    "WITH e AS (SELECT src, dst FROM (SELECT DISTINCT edge_id, src, dst FROM link_edges) "
    "WHERE src IS NOT NULL AND src <> '' AND dst IS NOT NULL AND dst <> '') "
)

SEED_RANKS_SQL = _EDGES + "SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM e"
ADJACENCY_LIST_SQL = _EDGES + "SELECT src, list_sort(list(dst)) AS dsts, count(*) AS out_degree FROM e GROUP BY src"
REVERSE_ADJACENCY_SQL = _EDGES + "SELECT dst AS node, list_sort(list(src)) AS srcs FROM e GROUP BY dst"
TRANSITION_PROBABILITIES_SQL = _EDGES + "SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS prob FROM e"
NODE_DEGREES_SQL = _EDGES + """, ends AS (SELECT src AS node FROM e UNION SELECT dst FROM e)
SELECT n.node,
  (SELECT count(*) FROM e WHERE e.src = n.node) AS out_rows,
  (SELECT count(*) FROM e WHERE e.dst = n.node) AS in_rows,
  (SELECT count(DISTINCT dst) FROM e WHERE e.src = n.node) AS out_distinct,
  (SELECT count(DISTINCT src) FROM e WHERE e.dst = n.node) AS in_distinct
FROM ends n"""
DEAD_END_NODES_SQL = _EDGES + (
    "SELECT dst AS node, count(*) AS in_rows FROM e WHERE dst NOT IN (SELECT src FROM e) GROUP BY dst"
)
UNLINKED_SOURCES_SQL = _EDGES + (
    "SELECT src AS node, count(*) AS out_rows FROM e WHERE src NOT IN (SELECT dst FROM e) GROUP BY src"
)
SELF_LOOP_EDGES_SQL = _EDGES + "SELECT src AS node, count(*) AS loops FROM e WHERE src = dst GROUP BY src"
EDGE_MULTIPLICITY_SQL = _EDGES + """SELECT src, dst, count(*) AS rows,
  count(*) / sum(count(*)) OVER (PARTITION BY src) AS share FROM e GROUP BY src, dst"""
NODE_UNIVERSE_SQL = _EDGES + """SELECT node, bool_or(s) AS is_src, bool_or(d) AS is_dst FROM
  (SELECT src AS node, true AS s, false AS d FROM e UNION ALL SELECT dst, false, true FROM e) GROUP BY node"""
_HOST = "CASE WHEN instr({c}, '://') > 0 THEN lower(regexp_extract({c}, '://([^/?]*)', 1)) END"
HOST_LINK_GRAPH_SQL = _EDGES + f"""SELECT src_host, dst_host, count(*) AS rows, count(DISTINCT src) AS pages FROM
  (SELECT {_HOST.format(c='src')} AS src_host, {_HOST.format(c='dst')} AS dst_host, src FROM e)
  WHERE src_host IS NOT NULL AND dst_host IS NOT NULL GROUP BY src_host, dst_host"""
GRAPH_PROFILE_SQL = """WITH d AS (SELECT DISTINCT edge_id, src, dst FROM link_edges),
e AS (SELECT src, dst FROM d WHERE src IS NOT NULL AND src <> '' AND dst IS NOT NULL AND dst <> ''),
ends AS (SELECT src AS node FROM e UNION SELECT dst FROM e)
SELECT (SELECT count(*) FROM e) AS edge_rows,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS distinct_edges,
  (SELECT count(*) FROM ends) AS nodes,
  (SELECT count(*) FROM ends WHERE node NOT IN (SELECT src FROM e)) AS dead_ends,
  (SELECT count(*) FROM ends WHERE node NOT IN (SELECT dst FROM e)) AS no_in_links,
  (SELECT count(*) FROM e WHERE src = dst) AS self_loop_rows,
  (SELECT count(*) FROM d) - (SELECT count(*) FROM e) AS dropped_rows,
  (SELECT count(*) FROM link_edges) - (SELECT count(*) FROM d) AS redelivered_rows"""
CLEAN_LINK_EDGES_SQL = """SELECT DISTINCT edge_id, src, dst, seen_at, ingested_at FROM link_edges
WHERE src IS NOT NULL AND src <> '' AND dst IS NOT NULL AND dst <> ''"""
_EDGE_LINE_FIELDS = """WITH l AS (SELECT line_id, file_path, line_no, value,
  regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS s FROM edge_lines WHERE NOT starts_with(value, '#')),
f AS (SELECT *, string_split(s, chr(9)) AS parts FROM l WHERE s <> '')"""
EDGE_LINES_SQL = _EDGE_LINE_FIELDS + """
SELECT line_id, parts[1] AS src, parts[2] AS dst FROM f WHERE len(parts) >= 2 AND parts[1] <> '' AND parts[2] <> ''"""
EDGE_LINE_QUARANTINE_SQL = _EDGE_LINE_FIELDS + """
SELECT line_id, file_path, line_no, value, CASE WHEN len(parts) < 2 THEN 'one_field' ELSE 'empty_field' END AS reason
FROM f WHERE len(parts) < 2 OR parts[1] = '' OR parts[2] = ''"""
EDGE_SOURCE_DIFF_SQL = f"""{_EDGE_LINE_FIELDS},
fl AS (SELECT parts[1] AS src, parts[2] AS dst FROM f WHERE len(parts) >= 2 AND parts[1] <> '' AND parts[2] <> ''),
t AS (SELECT src, dst FROM (SELECT DISTINCT edge_id, src, dst FROM link_edges)
      WHERE src IS NOT NULL AND src <> '' AND dst IS NOT NULL AND dst <> ''),
c AS (SELECT src, dst, sum(a) AS file_rows, sum(b) AS table_rows FROM
      (SELECT src, dst, 1 AS a, 0 AS b FROM fl UNION ALL SELECT src, dst, 0, 1 FROM t) GROUP BY src, dst)
SELECT * FROM c WHERE file_rows <> table_rows"""
