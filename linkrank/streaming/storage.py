"""Batch-keyed tables that make ``foreachBatch`` output idempotent.

A table is a folder with one ``batch=<id>`` sub-folder per micro-batch.  Writing
batch ``id`` overwrites only that sub-folder, so a replayed batch replaces its
earlier attempt.  An upsert table stores changed rows per batch and is merged
on read: for every key the row of the latest batch wins, which is the same as
merging each batch into the table as it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import path_exists


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows of a batch-keyed table (optionally only batches < ``before``), with column ``batch``."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], f"{schema}, batch long")
    df = spark.read.schema(f"{schema}, batch long").parquet(table)
    return df if before is None else df.where(F.col("batch") < F.lit(before))


def read_upserts(spark: SparkSession, table: str, schema: str, key: list[str]) -> DataFrame:
    """The merged view of an upsert table: the latest batch's row per key."""
    rows = read_batches(spark, table, schema)
    values = [c for c in rows.columns if c not in key and c != "batch"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])
