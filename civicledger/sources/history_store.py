"""Versioned storage of a derived table on plain Parquet.

Plain Parquet has no ``MERGE`` and cannot overwrite a table that the same
plan reads, so each run writes a whole new *generation* of the table into a
fresh folder and then appends one line to a manifest. A run that dies before the
manifest line is never seen. Generations are named by what they cover (the last
ingestion date, or a streaming epoch). One that is written again, because its
input changed, replaces the earlier write: manifest lines carry the time of
writing, and readers take the latest line of a generation.

A table format with transactions could take over the write without changing
the callers.
"""

from __future__ import annotations

import time
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("generation", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("written", T.LongType()),
        T.StructField("inputs", T.StringType()),
        T.StructField("files", T.StringType()),
    ]
)


class Write(NamedTuple):
    """One manifest line. ``inputs`` identifies what was read, ``files`` is the folder that lists it."""

    generation: str
    path: str
    written: int
    inputs: str | None = None
    files: str | None = None


class HistoryStore:
    """Generations of one table under ``root``, published through a manifest."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._known: dict[str, Write] | None = None

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_MANIFEST_SCHEMA).json(self.manifest_path)
        except AnalysisException:
            return None

    def generations(self) -> dict[str, Write]:
        """The latest write of each published generation (one small row per generation).

        The manifest is read once per store object; the object's own publishes
        are added as they happen, which is exact for a single writer.
        """
        if self._known is None:
            m = self.manifest()
            latest = F.max(F.struct("written", "path", "inputs", "files")).alias("w")
            rows = [] if m is None else m.groupBy("generation").agg(latest).collect()
            self._known = {r["generation"]: Write(r["generation"], **r["w"].asDict()) for r in rows}
        return dict(self._known)

    def latest_generation(self, before: str | None = None) -> str | None:
        """Name of the newest published generation, or the newest one below ``before``."""
        names = [g for g in self.generations() if before is None or g < before]
        return max(names) if names else None

    def has_generation(self, generation: str) -> bool:
        return generation in self.generations()

    def path_of(self, generation: str) -> str:
        """Folder holding a published generation."""
        return self.generations()[generation].path

    def newest_write(self) -> Write | None:
        """The write published last, whatever it covers."""
        return max(self.generations().values(), key=lambda w: w.written, default=None)

    def read(self, generation: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path_of(generation))

    def latest(self) -> DataFrame | None:
        g = self.latest_generation()
        return None if g is None else self.read(g)

    def everything(self, before: str | None = None) -> DataFrame:
        """All published generations (those below ``before``) together, for tables that only grow."""
        paths = [w.path for g, w in self.generations().items() if before is None or g < before]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def publish(
        self, table: DataFrame, generation: str, inputs: str | None = None, files: str | None = None
    ) -> DataFrame:
        """Write ``table`` as ``generation``, then list it in the manifest.

        Returns the written generation read back, which also cuts the lineage
        of whatever computed it.
        """
        path = f"{self.root}/generation={generation}/write={uuid.uuid4().hex}"
        table.select([f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(path)
        before = self.newest_write()
        written = max(time.time_ns(), before.written + 1 if before else 0)
        line = Write(generation, path, written, inputs, files)
        self.spark.createDataFrame([tuple(line)], _MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(
            self.manifest_path
        )
        self.generations()
        self._known[generation] = line
        return self.spark.read.schema(self.schema).parquet(path)
