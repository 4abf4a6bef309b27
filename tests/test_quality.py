"""Key checks on dirty input, and the nightly build's gate on them."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from civicledger import schemas
from civicledger.operators.quality import check_not_null, check_unique, key_checks
from civicledger.plans import layers


def test_checks_report_duplicates_and_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert sorted(tuple(r) for r in check_unique(df, "k").collect()) == [("a", 2)]
    assert [tuple(r) for r in check_not_null(df, "k").collect()] == [(None, 2)]
    clean = spark.createDataFrame([("a",), ("b",)], "k string")
    assert key_checks([("m", clean, "k")]).count() == 0


def _dirty_root(spark):
    """Made-up landed tables where two text ids ('7' and '007') cast to one id."""
    root = tempfile.mkdtemp(prefix="dirty-")
    roster = [
        ("7", "u/7", "Ana", "AAA", None, "SP", None, "f/7", None, "2024", "01", "30"),
        ("007", "u/007", "Ana", "AAA", None, "SP", None, "f/7", None, "2024", "01", "30"),
    ]
    spark.createDataFrame(roster, schemas.ROSTER).write.parquet(f"{root}/roster_batches.parquet")
    claims = [
        ("7", 2024, 1, "FUEL", None, None, None, dt.datetime(2024, 1, 10), "A1", Decimal("10.00"),
         None, "S1", None, None, None, None, None, None, "2024", "01", "30"),
    ]
    spark.createDataFrame(claims, schemas.CLAIMS).write.parquet(f"{root}/claim_batches.parquet")
    spark.createDataFrame([], schemas.DEPUTY_HISTORY).write.parquet(f"{root}/deputy_history.parquet")
    spark.createDataFrame([], schemas.RESPONSES).write.parquet(f"{root}/api_responses.parquet")
    return root


def test_model_checks_find_the_duplicate_id(spark):
    rows = layers.model_quality_checks(spark, _dirty_root(spark)).collect()
    failing = {(r["model"], r["test"], r["value"]) for r in rows}
    assert ("stg_deputies", "unique", "7") in failing


def test_nightly_build_stops_before_gold(spark, small):
    gold = layers.nightly_build(spark, small)
    before = sorted(tuple(r) for r in gold.collect())
    with pytest.raises(layers.KeyCheckFailed):
        layers.nightly_build(spark, _dirty_root(spark))
    after = sorted(tuple(r) for r in spark.table("dev_gold.agg_party_expenses").collect())
    assert after == before
    view = spark.table("dev_gold.wide_expense_view")
    assert view.count() > 0
