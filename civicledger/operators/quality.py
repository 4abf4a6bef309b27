"""Key checks: each returns the failing values, and no rows means the check passes."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ["model", "column", "test", "value", "failures"]


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key"))
        .agg(F.count(F.lit(1)).alias("failures"))
        .where(F.col("failures") > 1)
        .select(F.col("key").cast("string").alias("value"), "failures")
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """One row with the number of NULL keys, if there are any."""
    return (
        df.where(F.col(column).isNull())
        .agg(F.count(F.lit(1)).alias("failures"))
        .where(F.col("failures") > 0)
        .select(F.lit(None).cast("string").alias("value"), "failures")
    )


def key_checks(models: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """Unique and not-null checks on the key column of each (name, model, column).

    One aggregation per model answers both checks: the NULL key forms its own
    group, whose count is the not-null failure, and every other group counted
    more than once is a unique failure.
    """
    parts = []
    for name, df, column in models:
        counts = df.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("failures"))
        test = F.when(F.col("key").isNull(), "not_null").when(F.col("failures") > 1, "unique")
        parts.append(
            counts.select(
                F.lit(name).alias("model"),
                F.lit(column).alias("column"),
                test.alias("test"),
                F.col("key").cast("string").alias("value"),
                "failures",
            ).where(F.col("test").isNotNull())
        )
    return reduce(DataFrame.unionByName, parts)
