"""Session conventions shared by the jobs.

* Timestamps are rendered and truncated in UTC, so jobs set the session time
  zone to UTC.
* Anything a job writes (histories, landed batches, gold tables, streaming
  checkpoints) lives under the shared folder that the cluster names in
  ``spark.checkpoint.dir``; jobs never fall back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Layout version of stored derived tables; changed whenever their meaning
# changes, so tables written under other rules are never read back.
STORAGE_FORMAT = "1"


def use_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Give an SQL setting another value for the statements inside."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job that loses an executor must be
    able to read back what it wrote, so a local fallback would be wrong.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's durable output under the shared root."""
    return "/".join([shared_root(spark), "civicledger", *parts])


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one invocation (streaming checkpoints, landed copies)."""
    return job_folder(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame ``checkpoint()`` at the shared root if not yet set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/civicledger/_rdd_checkpoints")


def dataset_folder(spark: SparkSession, source_root: str, *parts: str) -> str:
    """A durable folder for results derived from the landed tables at ``source_root``.

    Results of different source folders never mix, and a rerun over the same
    folder finds and replaces its own earlier output.
    """
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return job_folder(spark, "datasets", f"format-{STORAGE_FORMAT}", tag, *parts)


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` to a new folder and read it back.

    The result has no lineage to recompute: when an executor is lost, its tasks
    read the files again. So the shuffle files behind it are deleted at once, not
    when the driver next collects its garbage.
    """
    with setting(table.sparkSession, SHUFFLE_CLEANUP, "true"):
        table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def store(table: DataFrame, *parts: str) -> DataFrame:
    """Write an intermediate table of one run to the shared folder and read it back."""
    return write_table(table, run_folder(table.sparkSession, *parts))


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
