"""Keep one row per key.

``row_number() = 1`` over a key window. Spark plans a ``WindowGroupLimit``
on each side of the shuffle, so only one candidate per key and map task is
shuffled, even for a key that carries a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[Column]
) -> DataFrame:
    """The first row of each key group under ``order``; NULL keys group together."""
    w = Window.partitionBy(*[_col(k) for k in keys]).orderBy(*order)
    rn = "__rank_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def latest_per_key(df: DataFrame, key: ColumnOrName, ts: str) -> DataFrame:
    """The row with the newest ``ts`` per key; remaining ties are left open."""
    return first_per_key(df, [key], [F.col(ts).desc()])
