"""Exact stratified sampling without replacement.

Each row gets a seeded 64-bit hash of its key: a pseudo-random, uniformly
distributed value that does not depend on partitioning, so the same seed
always draws the same rows. A stratum keeps the ``k`` rows with the smallest
hashes (compared as unsigned numbers), ``k`` given per stratum.

Finding each stratum's k-th smallest hash is a radix selection: count rows
per (stratum, top 16 bits), pick the bucket where the k-th row falls, then do
the same on the next 16 bits inside that bucket. Both rounds are partial
aggregates, so a stratum holding a large share of the rows is counted
map-side and never gathered into one task; only the few rows sharing the
chosen 32-bit prefix (about ``n / 2**32`` of a stratum) are ranked one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicledger.session import ensure_checkpoint_dir


def join_on_strata(frame: DataFrame, table: DataFrame, strata: Sequence[str]) -> DataFrame:
    """``frame`` joined NULL-safely with a per-stratum ``table`` (broadcast).

    ``table`` has one row per stratum, so its size is bounded by the number of
    strata, not by the data.
    """
    renamed = table.select(
        *(F.col(s).alias(f"_t_{s}") for s in strata), *(c for c in table.columns if c not in strata)
    )
    on = [frame[s].eqNullSafe(renamed[f"_t_{s}"]) for s in strata]
    return frame.join(F.broadcast(renamed), on).drop(*(f"_t_{s}" for s in strata))


def _choose_bucket(counts: DataFrame, strata: Sequence[str], digit: str, need: str, out: str) -> DataFrame:
    """Per stratum: the bucket holding the ``need``-th row and the rank left inside it."""
    w = Window.partitionBy(*strata).orderBy(digit).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("n").over(w))
    before = F.col("_cum") - F.col("n")
    return cum.where((F.col("_cum") >= F.col(need)) & (before < F.col(need))).select(
        *strata, F.col(digit).alias(f"{digit}_cut"), (F.col(need) - before).alias(out)
    )


def smallest_per_stratum(
    df: DataFrame, strata: Sequence[str], key: str, take: DataFrame, seed: int
) -> DataFrame:
    """The rows of ``df`` with the ``k`` smallest seeded key hashes per stratum.

    ``take`` has the ``strata`` columns and ``k``, one row per stratum. Keys
    are assumed distinct; rows sharing a hash are ordered by the key itself.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    rows = df.withColumns(
        {
            "_hi": F.shiftrightunsigned(h, 48),
            "_mid": F.shiftrightunsigned(h, 32).bitwiseAND(0xFFFF),
            "_low": h.bitwiseAND(0xFFFFFFFF),
        }
    )
    count = F.count(F.lit(1)).alias("n")

    # The cut tables hold one row per stratum. Checkpointing them to the shared
    # folder lets the later passes over the rows read them instead of
    # recomputing them from the rows.
    ensure_checkpoint_dir(df.sparkSession)
    round1 = join_on_strata(rows.groupBy(*strata, "_hi").agg(count), take, strata)
    cut1 = _choose_bucket(round1, strata, "_hi", "k", "need1").checkpoint()

    inside = join_on_strata(rows, cut1, strata).where(F.col("_hi") == F.col("_hi_cut"))
    round2 = join_on_strata(inside.groupBy(*strata, "_mid").agg(count), cut1, strata)
    cut2 = _choose_bucket(round2, strata, "_mid", "need1", "need2")

    bounds = join_on_strata(cut1.select(*strata, "_hi_cut"), cut2, strata).checkpoint()
    marked = join_on_strata(rows, bounds, strata)
    on_hi = F.col("_hi") == F.col("_hi_cut")
    below = marked.where((F.col("_hi") < F.col("_hi_cut")) | (on_hi & (F.col("_mid") < F.col("_mid_cut"))))
    edge = marked.where(on_hi & (F.col("_mid") == F.col("_mid_cut")))
    rank = F.row_number().over(Window.partitionBy(*strata).orderBy("_low", key))
    edge_taken = edge.withColumn("_r", rank).where(F.col("_r") <= F.col("need2")).drop("_r")
    helper = ["_hi", "_mid", "_low", "_hi_cut", "_mid_cut", "need2"]
    return below.unionByName(edge_taken).drop(*helper)
