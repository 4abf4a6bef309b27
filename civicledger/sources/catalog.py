"""Publishing models into layer namespaces of the catalog.

Each environment has one namespace per layer, ``{env}_{layer}`` (for example
``dev_gold``). Tables are rebuilt whole on each run; views are stored SQL over
published tables. Namespace folders live under the shared folder, so the data
outlives the session and any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from civicledger.session import job_folder


def namespace(env: str, layer: str | None) -> str:
    """``{env}_{layer}``, or the environment's default namespace without a layer."""
    return f"{env}_{layer}" if layer else env


def namespace_location(spark: SparkSession, ns: str) -> str:
    return job_folder(spark, "catalog", f"{ns}.db")


def ensure_namespace(spark: SparkSession, env: str, layer: str | None) -> str:
    ns = namespace(env, layer)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION '{namespace_location(spark, ns)}'")
    return ns


def publish_table(
    spark: SparkSession, df: DataFrame, env: str, layer: str | None, name: str
) -> DataFrame:
    """Replace table ``{env}_{layer}.{name}`` with ``df`` and return it read back.

    The rows are written to a fresh folder first; only a complete write is
    then swapped in by pointing the table at that folder. A failure part-way
    leaves the previous table untouched, and readers never see a half-written
    table. Earlier folders stay in place as the table's past versions.
    """
    ns = ensure_namespace(spark, env, layer)
    path = f"{namespace_location(spark, ns)}/{name}/write={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return register_table(spark, env, layer, name, path)


def register_table(spark: SparkSession, env: str, layer: str | None, name: str, path: str) -> DataFrame:
    """Point table ``{env}_{layer}.{name}`` at Parquet files already written at ``path``.

    Used for tables kept elsewhere as complete, immutable generations: the
    catalog entry is swapped, no data is copied.
    """
    ns = ensure_namespace(spark, env, layer)
    table = f"`{ns}`.`{name}`"
    written = spark.read.parquet(path)
    if spark.catalog.tableExists(f"{ns}.{name}") and spark.table(table).schema == written.schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{ns}.{name}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.table(table)


def publish_view(spark: SparkSession, env: str, layer: str | None, name: str, select_sql: str) -> DataFrame:
    """Create or replace view ``{env}_{layer}.{name}`` as ``select_sql``.

    A stored view can only read stored tables, so ``select_sql`` names
    published tables, never temporary views.
    """
    ns = ensure_namespace(spark, env, layer)
    view = f"`{ns}`.`{name}`"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {select_sql}")
    return spark.table(view)
