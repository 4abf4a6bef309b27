"""Skewed input stays evenly spread where the heavy jobs shuffle.

The claims below are made up for the test: one deputy holds a third of all
claims and one supplier a tenth.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civicledger import schemas
from civicledger.plans import gold, models, snapshots


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i in range(30_000):
        deputy = "1" if i % 3 == 0 else str(100 + i % 200)
        supplier = "40718263000155" if i % 10 == 0 else f"{i % 997:014d}"
        rows.append(
            (deputy, 2025, 1 + i % 12, "FUEL", None, None, None, dt.datetime(2025, 1, 1 + i % 28),
             f"D{i}", Decimal(10 + i % 50), None, "S", supplier, Decimal(10 + i % 50), None, None,
             None, None, "2025", "03", "03")
        )
    return spark.createDataFrame(rows, schemas.CLAIMS)


def test_history_shuffle_is_balanced_despite_a_hot_deputy(spark, skewed):
    # Small test data would be coalesced into one partition; look at the
    # shuffle as a large input would see it.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        daily = snapshots.claim_daily_source(skewed)
        sizes = [r["count"] for r in daily.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(key, previous)
    assert len(sizes) == 8
    assert max(sizes) <= 1.3 * (sum(sizes) / len(sizes))


def test_gold_join_sees_one_row_per_deputy_month(spark, skewed):
    history = snapshots.build_claim_history(skewed)
    fact = models.fct_expenses(models.stg_expenses(history))
    per_deputy_month = fact.groupBy("deputy_id", "year", "month").count()
    hot = per_deputy_month.where("deputy_id = 1").count()
    assert hot <= 12
    dim = spark.createDataFrame(
        [(d, "n", "P", "UF", None, None, None, None) for d in [1] + list(range(100, 300))],
        models.DIM_SCHEMA,
    )
    agg = gold.agg_party_expenses(fact, dim)
    assert agg.agg(F.sum("total_amount")).first()[0] == fact.agg(F.sum("gross_amount")).first()[0]
