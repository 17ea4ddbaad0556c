"""Streaming jobs over the tables of a dataset folder: each table is read as a
file stream and drained, and the job's result table is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import scratch_dir
from linkrank.sources.tables import read_table
from linkrank.streaming import jobs as J


def _table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_edge_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_dir(spark, "stream_edge_ingest")
    return J.ingest_links_stream(spark, _table_path(base, "link_edges"), out)


def stream_out_degree(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_dir(spark, "stream_out_degree")
    return J.out_degree_stream(spark, _table_path(base, "link_edges"), out)


def stream_first_seen_nodes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_dir(spark, "stream_first_seen_nodes")
    return J.first_seen_stream(spark, _table_path(base, "link_edges"), out)


def stream_edge_file_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_dir(spark, "stream_edge_file_ingest")
    return J.ingest_edge_files_stream(spark, _table_path(base, "edge_lines"), out)


def stream_run_status(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_dir(spark, "stream_run_status")
    return J.run_status_stream(spark, _table_path(base, "run_log"), read_table(spark, base, "rank_runs"), out)


def _windowed(spark: SparkSession, base: str, out_dir: str | None, name: str, spec) -> dict[str, DataFrame]:
    out = out_dir or scratch_dir(spark, name)
    specs = () if spec is None else (spec,)
    return J.windowed_links_stream(spark, _table_path(base, "link_edges"), out, specs)


def stream_hourly_new_links(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    res = _windowed(spark, base, out_dir, "stream_hourly_new_links", J.hourly_new_links_spec())
    return res["hourly_new_links"].select("window_start", "links", "pages")


def stream_in_degree_window(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    res = _windowed(spark, base, out_dir, "stream_in_degree_window", J.daily_in_links_spec())
    return res["daily_in_links"].select(F.col("window_start").alias("day_start"), "node", "links")


def stream_hub_alerts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    res = _windowed(spark, base, out_dir, "stream_hub_alerts", J.hub_alerts_spec())
    return res["hub_alerts"].select("src", "window_start", "links")


def stream_late_edges(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    res = _windowed(spark, base, out_dir, "stream_late_edges", None)
    return res["late"]


def stream_rank_refresh(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_dir(spark, "stream_rank_refresh")
    return J.rank_refresh_stream(spark, _table_path(base, "link_edges"), out)


# --- SQL statements of the final results, for checking the jobs on DuckDB ----------

_VALID = "src IS NOT NULL AND src <> '' AND dst IS NOT NULL AND dst <> ''"

OUT_DEGREE_SQL = f"""SELECT src, count(*) AS out_rows, max(seen_at) AS last_seen
FROM (SELECT DISTINCT edge_id, src, dst, seen_at FROM link_edges WHERE {_VALID}) GROUP BY src"""

FIRST_SEEN_SQL = f"""SELECT node, min(seen_at) AS first_seen, min(ingested_at) AS first_ingested FROM (
  SELECT src AS node, seen_at, ingested_at FROM link_edges WHERE {_VALID}
  UNION ALL SELECT dst, seen_at, ingested_at FROM link_edges WHERE {_VALID}) GROUP BY node"""

EDGE_FILE_INGEST_SQL = """WITH l AS (SELECT line_id, file_path,
  regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS s FROM edge_lines WHERE NOT starts_with(value, '#')),
f AS (SELECT line_id, file_path, string_split(s, chr(9)) AS parts FROM l WHERE s <> '')
SELECT line_id, file_path, parts[1] AS src, parts[2] AS dst FROM f
WHERE len(parts) >= 2 AND parts[1] <> '' AND parts[2] <> ''"""

# Lateness: a record is late when its crawl time is more than two hours before the
# largest crawl time of all records that arrived strictly earlier.
_MARKED = """WITH g AS (SELECT ingested_at, max(seen_at) AS gmax FROM link_edges GROUP BY ingested_at),
m AS (SELECT ingested_at,
        max(gmax) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM g),
r AS (SELECT DISTINCT edge_id, src, dst, seen_at, ingested_at FROM link_edges),
x AS (SELECT r.*, m.mark, coalesce(epoch_us(m.mark) - epoch_us(r.seen_at) > 7200000000, false) AS late
      FROM r JOIN m USING (ingested_at))
"""

LATE_EDGES_SQL = _MARKED + """SELECT edge_id, seen_at, ingested_at,
  (epoch_us(mark) - epoch_us(seen_at)) / 1e6 AS lateness_seconds FROM x WHERE late"""

_ON_TIME = f"x WHERE NOT late AND {_VALID}"

HOURLY_NEW_LINKS_SQL = _MARKED + f"""SELECT to_timestamp(floor(epoch(seen_at) / 3600) * 3600) AS window_start,
  count(*) AS links, count(DISTINCT src) AS pages FROM {_ON_TIME} GROUP BY 1"""

DAILY_IN_LINKS_SQL = _MARKED + f"""SELECT to_timestamp(floor(epoch(seen_at) / 86400) * 86400) AS day_start,
  dst AS node, count(*) AS links FROM {_ON_TIME} GROUP BY 1, 2"""

HUB_ALERTS_SQL = _MARKED + f"""SELECT src, to_timestamp(floor(epoch(seen_at) / 3600) * 3600) AS window_start,
  count(*) AS links FROM {_ON_TIME} GROUP BY 1, 2 HAVING count(*) >= 500"""
