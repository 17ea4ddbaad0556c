"""Session-level helpers: reliable checkpoints, output folders and file-system checks.

Long iterative plans are cut with ``DataFrame.checkpoint()``, which writes to the
folder named by ``spark.checkpoint.dir`` on shared storage and therefore survives
the loss of an executor.  The folder is read from the session; only a local
session without one gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-checkpoints-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "iterative rank jobs checkpoint every round"
        )
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder beside the checkpoints, for job outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/linkrank-out/{name}-{uuid.uuid4().hex[:12]}"


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_path(spark, path)
    return bool(fs.exists(hpath))


def require_absent(spark: SparkSession, path: str) -> None:
    """Refuse to run into an output folder that already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty if it does not exist)."""
    fs, hpath = fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete a query's shuffle files as soon as the query ends.

    Otherwise they stay until the driver's JVM happens to collect the objects that stand for them,
    and the executors' disks fill up meanwhile.  For queries whose result is stored or collected.
    """
    return _setting(spark, _CLEAN_UP, "true")


def small_batches(spark: SparkSession, rows: int = 1000) -> AbstractContextManager[None]:
    """Hand at most ``rows`` rows at once to Python functions, for queries that run now and whose rows hold whole texts.

    Both the executor's JVM and the Python process hold a whole batch, the latter several times over.
    """
    now = int(spark.conf.get(_BATCH_ROWS, "0"))
    return _setting(spark, _BATCH_ROWS, str(now if 0 < now < rows else rows))
