"""Queries served from the gold table: the party ranking and a party's total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.functions import upper_arg


def party_ranking(agg: DataFrame, limit: int = 10) -> DataFrame:
    """The top ``limit`` party-state-month rows of the gold table by total.

    Ties go to party, state, year and month ascending, NULLs last. Rows of every
    year and month compete, so a party can appear more than once. Spark plans
    the sort and limit as one ``TakeOrderedAndProject``: each task keeps its
    top ``limit`` rows and only those reach the final merge.
    """
    ordered = agg.orderBy(
        F.col("total_amount").desc_nulls_last(),
        F.col("party_initials").asc_nulls_last(),
        F.col("state_initials").asc_nulls_last(),
        F.col("year").asc_nulls_last(),
        F.col("month").asc_nulls_last(),
    ).limit(limit)
    return ordered.select(
        "party_initials",
        "state_initials",
        F.col("total_amount").cast("double").alias("total_amount"),
        "total_deputies",
        "avg_amount_per_deputy",
    )


def party_total(agg: DataFrame, party: str) -> DataFrame:
    """One party's total over all states and months; 0 when nothing matches.

    The argument is upper-cased and compared exactly, so a party stored in
    mixed case always totals 0. The argument is echoed as given.
    """
    matched = agg.where(F.col("party_initials") == upper_arg(party))
    return matched.agg(
        F.lit(party).alias("party"),
        F.coalesce(F.sum("total_amount").cast("double"), F.lit(0.0)).alias("total_amount"),
    )
