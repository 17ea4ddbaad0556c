"""Reports on the crawled web graph: other rankings of it, a search index, and closed groups of sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions.numeric import DEFAULT_DAMPING
from linkrank.operators import search
from linkrank.operators.joins import attach
from linkrank.operators.neighbours import click_depths, triangles
from linkrank.operators.ordering import add_places, add_positions, rank_order
from linkrank.operators.numbers import NodeNumbers, kept
from linkrank.operators.rank import RankGraph
from linkrank.operators.surfer import random_surfer_ranks
from linkrank.operators.traps import host_traps, rank_traps
from linkrank.operators.versions import rank_versions
from linkrank.plans.common import fresh_output, link_table_edges, link_table_nodes
from linkrank.plans.ranking import LINK_EDGES_SQL, ROUNDS, final_ranks, ordered, rank_rounds_sql, ranking_sql
from linkrank.sources.aliases import merge_aliases
from linkrank.sources.links import clean_links, distinct_deliveries, valid_link
from linkrank.sources.tables import read_table
from linkrank.sources.text_io import write_lines


def random_surfer_rank(spark: SparkSession, base: str) -> DataFrame:
    """Pages ranked by the random-surfer rule, which neither loses rank nor lets traps keep it."""
    return random_surfer_ranks(link_table_edges(spark, base), DEFAULT_DAMPING)


def anchor_search_index(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """For every word of link texts, the pages that such links lead to, best-ranked first.

    The index is stored in the output folder; ``operators.search.look_up`` reads one word from it.
    """
    out = fresh_output(spark, out_dir, "anchor_search_index")
    records = read_table(spark, base, "link_edges")
    nodes = link_table_nodes(spark, base)
    anchored = records.where(valid_link(records) & F.col("anchor").isNotNull())
    links = distinct_deliveries(anchored.select("edge_id", nodes.number(F.col("dst")).alias("dst"), "anchor"))
    ranks = final_ranks(nodes).withColumn("number", nodes.number(F.col("node")))
    search.write_index(search.link_terms(links), ranks, out)
    return search.read_index(spark, out)


def week_of(time: F.Column) -> F.Column:
    """The Monday (UTC) of a timestamp's week."""
    day = F.floor(F.unix_micros(time) / F.lit(86_400_000_000))
    return F.date_from_unix_date((F.floor((day + 3) / 7) * 7 - 3).cast("int"))


def weekly_rank_trend(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The ranking at the end of every crawl week, with each page's position in the week before.

    Each week's ranking is stored as a folder of the output.
    """
    out = fresh_output(spark, out_dir, "weekly_rank_trend")
    links = clean_links(read_table(spark, base, "link_edges")).select("src", "dst", week_of(F.col("seen_at")).alias("week"))
    ranks = rank_versions(links.checkpoint(), "week", ROUNDS, DEFAULT_DAMPING)
    placed = add_places(ranks, "week", rank_order(), place="pos")
    earlier = F.lag("pos").over(Window.partitionBy("node").orderBy("week"))
    placed.withColumn("previous_pos", earlier).write.partitionBy("week").parquet(f"{out}/weeks")
    stored = spark.read.parquet(f"{out}/weeks")
    return stored.select(F.col("week").cast("date").alias("week"), "node", "rank", "pos", "previous_pos")


def whole_web_edges(spark: SparkSession, base: str) -> DataFrame:
    """Links of the crawler table and of the crawls of whole sites, each pair of pages once."""
    records, sites = (read_table(spark, base, name) for name in ("link_edges", "site_links"))
    links = records.where(valid_link(records)).select("src", "dst").unionByName(sites.where(valid_link(sites)).select("src", "dst"))
    return kept(links.distinct(), "links")


def host_trap_report(spark: SparkSession, base: str) -> DataFrame:
    """Closed groups of pages as groups of hosts, over the links of the crawler and of whole-site crawls."""
    edges = whole_web_edges(spark, base)
    return host_traps(edges, rank_traps(edges))


def page_link_triangles(spark: SparkSession, base: str) -> DataFrame:
    """How densely every page's neighbours link to each other, which shows link farms."""
    return triangles(whole_web_edges(spark, base))


def site_click_depth(spark: SparkSession, base: str) -> DataFrame:
    """How many clicks every page lies from its site's home page, and the way there."""
    links = read_table(spark, base, "site_links")
    return click_depths(links.where(valid_link(links)).select("src", "dst"))


def numbered_graph_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The link graph with numbers for page ids: (edge_id, source, target).

    The numbered edges are stored as the text folder ``edges``, the ids by number as the table ``nodes``.
    """
    out = fresh_output(spark, out_dir, "numbered_graph_export")
    links = clean_links(read_table(spark, base, "link_edges")).select("edge_id", "src", "dst").checkpoint()
    ends = links.select("src", F.lit(1).alias("s"), F.lit(0).alias("t")).unionAll(links.select("dst", F.lit(0), F.lit(1)))
    nodes = ends.groupBy(F.col("src").alias("node")).agg(F.sum("s").alias("out_rows"), F.sum("t").alias("in_rows"))
    numbered = add_positions(nodes, [F.col("node").asc()]).withColumn("number", F.col("pos") - 1)
    numbered.select("number", "node", "out_rows", "in_rows").write.parquet(f"{out}/nodes")
    known = spark.read.parquet(f"{out}/nodes")
    sources = known.where("out_rows > 0").select(F.col("node").alias("src"), F.col("number").alias("source"), "out_rows")
    targets = known.where("in_rows > 0").select(F.col("node").alias("dst"), F.col("number").alias("target"), "in_rows")
    edges = attach(attach(links, sources, "src", "out_rows"), targets, "dst", "in_rows").select("edge_id", "source", "target").checkpoint()
    write_lines(edges.select(F.concat_ws("\t", "source", "target").alias("line")), f"{out}/edges")
    return edges


def rank_merged_aliases(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Rank pages after merging ids that spell one address differently; the map of ids is stored."""
    out = fresh_output(spark, out_dir, "rank_merged_aliases")
    merged, aliases = merge_aliases(link_table_edges(spark, base))
    aliases.write.parquet(f"{out}/pages_of_ids")
    names = spark.read.parquet(f"{out}/pages_of_ids").groupBy("page").agg(F.count(F.lit(1)).alias("ids"))
    nodes = NodeNumbers(merged)
    graph = RankGraph(nodes.edges)
    ranking = ordered(nodes.named(graph.run(None, ROUNDS, DEFAULT_DAMPING)))
    graph.release()
    return ranking.withColumnRenamed("node", "page").join(names, "page").select("pos", "page", "ids", "rank")


# --- SQL statements of the same results, for checking the jobs on DuckDB -----------

ANCHOR_SEARCH_INDEX_SQL = rank_rounds_sql(LINK_EDGES_SQL, ROUNDS) + f""",
words AS (SELECT dst, unnest(list_distinct(regexp_split_to_array(lower(anchor), '[\\x00-\\x20]+'))) AS term
          FROM (SELECT DISTINCT edge_id, src, dst, anchor FROM link_edges) WHERE src <> '' AND dst <> ''),
found AS (SELECT term, dst AS node, count(*) AS links FROM words WHERE term <> '' GROUP BY ALL)
SELECT term, node, row_number() OVER (PARTITION BY term ORDER BY rank DESC, node) AS place, links, rank
FROM found JOIN r USING (node) WHERE iteration = {ROUNDS}"""

_PAGE_SQL = "(SELECT regexp_extract(t, '(?s)^.*?://[^/?]*') AS head, t FROM (SELECT nfc_normalize(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS t))"
_PAGES_SQL = (
    "SELECT e.src AS a, e.dst AS b, "
    + ", ".join(f"(SELECT lower(head) || substr(t, length(head) + 1) FROM {_PAGE_SQL.format(c=f'e.{c}')}) AS {c}" for c in ("src", "dst"))
    + f" FROM ({LINK_EDGES_SQL}) e"
)
MERGED_EDGES_SQL = f"SELECT * FROM ({_PAGES_SQL}) WHERE src <> '' AND dst <> ''"
RANK_MERGED_ALIASES_SQL = f"""WITH ids AS (SELECT page, count(DISTINCT id) AS ids FROM (
  SELECT a AS id, src AS page FROM ({MERGED_EDGES_SQL}) UNION ALL SELECT b, dst FROM ({MERGED_EDGES_SQL})) GROUP BY page)
SELECT pos, node AS page, ids, rank FROM ({ranking_sql(f'SELECT src, dst FROM ({MERGED_EDGES_SQL})')}) JOIN ids ON page = node"""
