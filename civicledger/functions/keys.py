"""Hashed surrogate keys.

A key is the lowercase hex MD5 of its fields rendered as text, joined by
``-``, with each NULL replaced by a fixed marker. The separator is not
escaped, so ("a-b", "c") and ("a", "b-c") hash alike; ``surrogate_key_collisions``
reports such cases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a NULL field inside a hashed key.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def timestamp_text(c: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def amount_text(c: Column) -> Column:
    """Render an amount with exactly two decimals (``-20.00``)."""
    return c.cast(T.DecimalType(18, 2)).cast("string")


def key_text(c: Column, dtype: T.DataType) -> Column:
    """Text form of one key field, by its type."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c)
    if isinstance(dtype, T.DecimalType):
        return amount_text(c)
    return c.cast("string")


def surrogate_key(*fields: Column) -> Column:
    """MD5 of the fields (already text) joined by ``-``, NULLs replaced.

    ``concat_ws`` skips NULLs, so each field is coalesced to the marker first.
    """
    parts = [F.coalesce(f, F.lit(NULL_MARKER)) for f in fields]
    return F.md5(F.concat_ws(SEPARATOR, *parts))
