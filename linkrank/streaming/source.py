"""Stream sources: link records, edge-list lines and step-log events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.session import fs_path

LINK_SCHEMA = (
    "edge_id bigint, src string, dst string, anchor string, seen_at timestamp, ingested_at timestamp"
)
LINE_SCHEMA = "line_id bigint, file_path string, line_no int, value string"
LOG_SCHEMA = "event_id bigint, run_id bigint, step string, folder string, state string, at timestamp"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can list: the folder itself, or a glob matching exactly one file."""
    fs, hpath = fs_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def file_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))
