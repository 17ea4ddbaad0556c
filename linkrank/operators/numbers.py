"""Numbers in place of node names, for jobs that pass over a graph many times.

Names are addresses of 50 bytes and more, and every round of a ranking sends one for each link.  A
number takes 8 bytes.  It is a hash of the name, so links get their numbers without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import cache_partitioned
from linkrank.session import scratch_dir, short_lived_shuffles, shuffle_partitions


class NodeNumbers:
    """The rows of ``edges`` with numbers for ``src`` and ``dst``, and the way back to the names.

    ``more`` are (node) rows with names that may not occur in the edges.  If two names have the same
    hash, all are hashed anew in another way, so that numbers always stand for one name.

    ``delivery`` is a column that tells records apart from copies of them, if ``edges`` may hold such.
    Copies are dropped once the names are numbers, as finding them sends every row.
    """

    def __init__(self, edges: DataFrame, more: DataFrame | None = None, delivery: str | None = None):
        spark = edges.sparkSession
        links = edges if delivery else kept(edges, "links")
        ends = links.select(F.explode(F.array("src", "dst")).alias("node"))
        if more is not None:
            ends = ends.unionByName(more.select("node"))
        names = kept(ends.distinct(), "names")
        self._seed = 0
        with short_lived_shuffles(spark):
            total = names.count()
            while names.select(self.number(F.col("node"))).distinct().count() < total:
                self._seed += 1
        self._names = names.select(self.number(F.col("node")).alias("_number"), F.col("node").alias("_name"))
        self.edges = links.withColumns({c: self.number(F.col(c)) for c in ("src", "dst")})
        if delivery:
            self.edges = kept(self.edges.distinct().drop(delivery), "links")

    def number(self, name: Column) -> Column:
        """The number of a name; the smallest 64-bit number stands for none."""
        return F.greatest(F.xxhash64(F.lit(self._seed), name), F.lit(1 - (1 << 63)))

    def numbered(self, rows: DataFrame) -> DataFrame:
        """``rows`` with numbers in the column ``node``."""
        return rows.withColumn("node", self.number(F.col("node")))

    def named(self, rows: DataFrame, column: str = "node") -> DataFrame:
        """``rows`` with names in place of the numbers in ``column``."""
        found = rows.join(self._names, F.col(column) == F.col("_number"))
        return found.select(*[F.col("_name").alias(c) if c == column else F.col(c) for c in rows.columns])

    def hold_names(self) -> None:
        """Cache the names by number, for jobs that name rows again and again; only these rows are sent then."""
        self._names = cache_partitioned(self._names, shuffle_partitions(self._names.sparkSession), ["_number"])

    def release(self) -> None:
        self._names.unpersist()


def kept(frame: DataFrame, name: str) -> DataFrame:
    """A frame stored as a table, which takes far less room than a checkpoint where values repeat."""
    spark = frame.sparkSession
    path = scratch_dir(spark, name)
    with short_lived_shuffles(spark):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
