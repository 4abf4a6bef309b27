"""Which files a stored table was built from, to notice when they change."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.session import setting

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Landed bytes per shuffle partition. Rows take many times their compressed size
# while they are sorted.
PARTITION_BYTES = 8 << 20
# Adaptive execution merges small shuffle partitions up to this size. Its default
# of 64 MB joins them again until they no longer fit in memory.
MERGED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MERGED_BYTES = 8 << 20


def input_mark(spark: SparkSession, paths: list[str]) -> str:
    """A fingerprint of all files under ``paths`` by name, size and modification time.

    Only lists the files, so it costs no pass over the data.
    """
    found = []
    for path in paths:
        root = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


@contextmanager
def sized_shuffles(spark: SparkSession, paths: list[str]) -> Iterator[None]:
    """Shuffle into at least as many partitions as the files under ``paths`` need to be sorted in memory."""
    size = 0
    for path in paths:
        root = spark._jvm.org.apache.hadoop.fs.Path(path)
        size += root.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(root).getLength()
    count = max(int(spark.conf.get(SHUFFLE_PARTITIONS)), size // PARTITION_BYTES)
    with setting(spark, SHUFFLE_PARTITIONS, count), setting(spark, MERGED, MERGED_BYTES):
        yield


def input_files(table: DataFrame, date: Column) -> DataFrame:
    """``(file, size, modified, first_date, last_date)`` for each file of ``table``; reads the date columns only."""
    about = table.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").cast("string").alias("modified"),
        date.alias("date"),
    )
    return about.groupBy("file", "size", "modified").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def first_change(before: DataFrame, now: DataFrame) -> str | None:
    """The earliest date held by a file that was added, removed or changed."""
    key = ["file", "size", "modified"]
    changed = before.join(now, key, "left_anti").unionByName(now.join(before, key, "left_anti"))
    return changed.agg(F.min("first_date")).first()[0]
