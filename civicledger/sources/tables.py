"""Scans of the landed warehouse tables.

Every scan declares its schema, so no file is sampled for inference and the
column types never drift with the data. Parquet scans push filters and column
pruning down to the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicledger import schemas
from civicledger.session import use_utc

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "roster_batches": schemas.ROSTER,
    "claim_batches": schemas.CLAIMS,
    "deputy_history": schemas.DEPUTY_HISTORY,
    "api_responses": schemas.RESPONSES,
    "api_next_pages": schemas.RESPONSES,
    "request_log": schemas.REQUEST_LOG,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table of the folder ``root``, with its declared schema.

    Jobs render and truncate timestamps in UTC, so reading a table also pins
    the session time zone to UTC.
    """
    use_utc(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def roster_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "roster_batches")


def claim_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "claim_batches")


def deputy_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deputy_history")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def api_next_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_next_pages")
