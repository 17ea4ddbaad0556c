"""Text sinks and folder readers for the exchange formats.

Writers use Spark's default save mode, so an existing folder is an error.
Ids that a format cannot hold (a tab, line break, or for adjacency lists a
comma) are refused instead of being written as corrupt lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.numeric import java_double_text
from linkrank.functions.text import unsafe_for_adjacency, unsafe_for_line


def adjacency_line(src: Column, dsts: Column) -> Column:
    return F.concat(src, F.lit("\t"), F.array_join(dsts, ","))


def adjacency_rejected(src: Column, dsts: Column) -> Column:
    """True when the source or any destination cannot be written as adjacency text."""
    return unsafe_for_adjacency(src) | F.exists(dsts, lambda d: unsafe_for_adjacency(d))


def node_value_line(node: Column, value: Column) -> Column:
    """``node<TAB>number`` with Java-style number text."""
    return F.concat(node, F.lit("\t"), java_double_text(value))


def value_node_line(value: Column, node: Column) -> Column:
    """``number<TAB>node``, the layout of an ordered ranking."""
    return F.concat(java_double_text(value), F.lit("\t"), node)


def line_rejected(node: Column) -> Column:
    return unsafe_for_line(node)


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists", codec: str = "none") -> None:
    """Write one text line per row; partition order gives file-name order.

    ``codec`` packs the files, for example with ``gzip``; all readers of text folders unpack them.
    """
    df.select(F.col(column).alias("value")).write.mode(mode).text(path, compression=codec)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder as (file_name, value) rows; only a line feed ends a line."""
    return spark.read.text(path, lineSep="\n").select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"), "value"
    )


# --- folder readers and writers of the exchange formats ---------------------------


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Edges (file_name, line_no, src, dst) of a tab-separated edge-list file or folder.

    Raises ValueError quoting the first malformed line; use the line parsers for a
    quarantine instead of an error.
    """
    from linkrank.sources.lines import parse_edge_text

    parsed = parse_edge_text(numbered_lines(spark, path))
    bad = parsed.where(F.col("kind") == "malformed").select("file_name", "line_no", "value").limit(1).collect()
    if bad:
        b = bad[0]
        raise ValueError(f"malformed edge line {b['file_name']}:{b['line_no']}: {b['value']!r}")
    return parsed.where(F.col("kind") == "edge").select("file_name", "line_no", "src", "dst")


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Adjacency lists (src, dsts) of a stored transition folder."""
    from linkrank.sources.lines import parse_adjacency_text

    return parse_adjacency_text(read_lines(spark, path)).select("src", "dsts")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines (file_path, file_name, line_no, value) with their 1-based number within the file.

    A file is read in blocks, each by one task.  A line's number follows from its place in the block and
    from the number of lines in earlier blocks, so no task sees a whole file.
    """
    from pyspark.sql.window import Window

    raw = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id"), "value",
    )
    blocks = raw.groupBy("file_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_path", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_off"))
    return raw.join(offsets, ["file_path", "_block"]).select(
        "file_path", "file_name", (F.col("_id") + F.col("_off")).cast("int").alias("line_no"), "value"
    )


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """A stored rank vector (node, rank).

    Raises ValueError quoting an unreadable line; use the line parsers for a quarantine instead.
    """
    from linkrank.sources.lines import parse_rank_text

    parsed = parse_rank_text(read_lines(spark, path))
    bad = parsed.where(~F.coalesce(F.col("valid"), F.lit(False))).select("file_name", "value").first()
    if bad:
        raise ValueError(f"unreadable rank line in {bad['file_name']}: {bad['value']!r}")
    return parsed.select("node", F.col("number").alias("rank"))


def read_contributions(spark: SparkSession, path: str) -> DataFrame:
    """Stored per-link contributions (node, mass); nodes repeat by design."""
    return read_ranks(spark, path).select("node", F.col("rank").alias("mass"))


def write_adjacency(adjacency: DataFrame, path: str, codec: str = "none") -> DataFrame:
    """Store (src, dsts) as 'src<TAB>d1,d2,...'; returns the sources the format cannot hold."""
    flagged = adjacency.withColumn("_bad", adjacency_rejected(F.col("src"), F.col("dsts")))
    write_lines(flagged.where(~F.col("_bad")).select(adjacency_line(F.col("src"), F.col("dsts")).alias("line")), path, codec=codec)
    return flagged.where(F.col("_bad")).select("src")


def write_ranks(ranks: DataFrame, path: str, codec: str = "none") -> DataFrame:
    """Store (node, rank) as 'node<TAB>rank'; returns the nodes the format cannot hold."""
    flagged = ranks.withColumn("_bad", line_rejected(F.col("node")))
    write_lines(flagged.where(~F.col("_bad")).select(node_value_line(F.col("node"), F.col("rank")).alias("line")), path, codec=codec)
    return flagged.where(F.col("_bad")).select("node")


def write_contributions(contributions: DataFrame, path: str) -> DataFrame:
    """Store (node, mass) as 'node<TAB>mass', one line per contribution."""
    return write_ranks(contributions.select("node", F.col("mass").alias("rank")), path)


def write_ranking(ranking: DataFrame, path: str, codec: str = "none") -> DataFrame:
    """Store an ordered ranking as 'rank<TAB>node'; part-file name order is rank order.

    ``ranking`` must already be globally sorted, as ``add_positions`` leaves it.  Returns the nodes
    that the format cannot hold; they are left out.
    """
    good = ranking.where(~line_rejected(F.col("node")))
    write_lines(good.select(value_node_line(F.col("rank"), F.col("node")).alias("line")), path, codec=codec)
    return ranking.where(line_rejected(F.col("node"))).select("node")
