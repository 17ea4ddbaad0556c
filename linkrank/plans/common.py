"""Inputs and output folders shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.numbers import NodeNumbers
from linkrank.session import require_absent, scratch_dir
from linkrank.sources.links import link_deliveries, link_edges
from linkrank.sources.tables import read_table


def link_table_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edge rows of the crawler link table: one per distinct valid edge_id."""
    return link_edges(read_table(spark, base, "link_edges"))


def link_table_nodes(spark: SparkSession, base: str, more: DataFrame | None = None) -> NodeNumbers:
    """The same edge rows with numbers for addresses; ``more`` are further (node) rows to be numbered."""
    return NodeNumbers(link_deliveries(read_table(spark, base, "link_edges")), more, delivery="delivery")


def fresh_output(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """The job's output folder; refuses one that already exists."""
    out = out_dir or scratch_dir(spark, name)
    require_absent(spark, out)
    return out
