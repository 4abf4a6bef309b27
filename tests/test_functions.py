"""Column functions: key text, hashed keys, safe casts and dates."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from civicledger.functions import (
    amount_text,
    reference_month,
    run_ts_of,
    safe_bigint,
    surrogate_key,
    timestamp_text,
)


def test_key_text_formats(spark):
    df = spark.createDataFrame(
        [(Decimal("-20.00"), dt.datetime(2024, 1, 10)), (Decimal("0.50"), None)],
        "amount decimal(18,2), ts timestamp_ntz",
    )
    got = [tuple(r) for r in df.select(amount_text(F.col("amount")), timestamp_text(F.col("ts"))).collect()]
    assert got == [("-20.00", "2024-01-10 00:00:00"), ("0.50", None)]


def test_surrogate_key_nulls_and_unescaped_separator(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), (None, "c"), ("", "c")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("x"), F.col("y"))).collect()]
    assert keys[0] == keys[1]
    assert keys[2] != keys[3]
    assert keys[0] == spark.range(1).select(F.md5(F.lit("a-b-c"))).first()[0]
    assert keys[2] == spark.range(1).select(F.md5(F.lit("_dbt_utils_surrogate_key_null_-c"))).first()[0]


def test_safe_bigint(spark):
    df = spark.createDataFrame([("104272",), ("1.5",), ("x",), ("99999999999999999999",), (None,)], "s string")
    assert [r[0] for r in df.select(safe_bigint(F.col("s"))).collect()] == [104272, None, None, None, None]


def test_reference_month_and_run_ts(spark):
    df = spark.createDataFrame([(2025, 3), (2025, 13), (None, 1)], "y bigint, m bigint")
    got = [r[0] for r in df.select(reference_month(F.col("y"), F.col("m"))).collect()]
    assert got == [dt.date(2025, 3, 1), None, None]
    ts = spark.range(1).select(run_ts_of(F.lit("2025"), F.lit("03"), F.lit("07")).alias("t"))
    assert ts.select(F.date_format("t", "yyyy-MM-dd HH:mm:ss")).first()[0] == "2025-03-07 00:00:00"
