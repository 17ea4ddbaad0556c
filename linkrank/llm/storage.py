"""Intermediate results on shared storage."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame

from linkrank.session import scratch_dir, short_lived_shuffles


def settled(frame: DataFrame) -> DataFrame:
    """Write a frame to the checkpoint folder and let go of the shuffle files behind it."""
    with short_lived_shuffles(frame.sparkSession):
        return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Write a frame as a table beside the checkpoints and read it back, for plans that join results again and again.

    A checkpoint hands on the size that the optimizer guessed, and each join multiplies the guesses: in
    a loop they grow to numbers that fill the driver's memory.  A table has its real size.
    """
    spark = frame.sparkSession
    path = scratch_dir(spark, "steps")
    with short_lived_shuffles(spark):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path`` and the path on it, for tasks that read or write parts of files."""
    local = re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a://", "s3://", local))
