"""Casts and date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_bigint(c: Column) -> Column:
    """Text to a 64-bit integer; NULL when the text is not an integer in range."""
    return c.try_cast("bigint")


def run_ts_of(year: Column, month: Column, day: Column) -> Column:
    """Midnight UTC of an ingestion date given as zero-padded text parts."""
    return F.make_timestamp(
        year.cast("int"), month.cast("int"), day.cast("int"), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def date_parts_of(date_text: Column) -> dict[str, Column]:
    """Zero-padded ``year``, ``month``, ``day`` of a ``yyyy-MM-dd`` run date."""
    d = F.to_date(date_text, "yyyy-MM-dd")
    return {
        "year": F.date_format(d, "yyyy"),
        "month": F.date_format(d, "MM"),
        "day": F.date_format(d, "dd"),
    }


def reference_month(year: Column, month: Column) -> Column:
    """First day of an accounting month; NULL when either part is NULL or out of range."""
    return F.when(month.between(1, 12), F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def upper_arg(value: str) -> Column:
    """An upper-cased literal argument, as the serving queries bind it."""
    return F.upper(F.lit(value))
