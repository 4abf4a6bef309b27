"""Gold layer: the party aggregate and the wide BI view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.functions import reference_month

# Type of a sum of claim amounts, as one aggregate over decimal(18,2) gives it.
TOTAL = "decimal(28,2)"

AGG_PARTY_EXPENSES = [
    "party_initials",
    "state_initials",
    "month",
    "year",
    "total_amount",
    "total_deputies",
    "avg_amount_per_deputy",
]

WIDE_EXPENSE_VIEW = [
    "expense_key",
    "year",
    "month",
    "expense_date",
    "expense_type",
    "gross_amount",
    "supplier_name",
    "deputy_name",
    "party_initials",
    "state_initials",
    "deputy_photo_url",
    "reference_month",
]


def deputy_attributes(dim: DataFrame) -> DataFrame:
    """The dimension columns the gold models read, renamed to avoid clashes."""
    return dim.select(
        F.col("id").alias("dim_id"),
        F.col("full_name").alias("deputy_name"),
        "party_initials",
        "state_initials",
        F.col("photo_url").alias("deputy_photo_url"),
    )


def agg_party_expenses(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Total, distinct deputies and average per deputy by party, state, month, year.

    Each fact takes its deputy's current party and state; facts without a
    matching deputy are left out. Facts are first summed per (deputy, year,
    month) with a map-side partial aggregate, so a deputy holding a large share
    of the claims reaches the join as a few rows, and the join carries one row
    per deputy-month instead of one per claim. Because the dimension has one
    row per id, each pre-aggregated row is one distinct deputy of its group,
    and the distinct count becomes a plain count.
    """
    per_deputy_month = fact.where(F.col("deputy_id").isNotNull()).groupBy(
        "deputy_id", "year", "month"
    ).agg(F.sum("gross_amount").alias("deputy_total"))
    joined = per_deputy_month.join(
        deputy_attributes(dim), F.col("deputy_id") == F.col("dim_id"), "inner"
    )
    grouped = joined.groupBy("party_initials", "state_initials", "month", "year").agg(
        F.sum("deputy_total").cast(TOTAL).alias("total_amount"),
        F.count(F.lit(1)).alias("total_deputies"),
    )
    return grouped.withColumn(
        "avg_amount_per_deputy",
        F.col("total_amount").cast("double") / F.col("total_deputies"),
    ).select(*AGG_PARTY_EXPENSES)


def wide_expense_view(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every fact with its deputy's name, party, state and photo.

    Facts without a matching deputy stay, with NULL deputy columns.
    """
    joined = fact.join(deputy_attributes(dim), F.col("deputy_id") == F.col("dim_id"), "left")
    return joined.withColumn(
        "reference_month", reference_month(F.col("year"), F.col("month"))
    ).select(*WIDE_EXPENSE_VIEW)
