"""Approximate and statistical reports: quantiles, distinct counts, heavy
hitters, audit samples, spending profiles and outlier scores.

The approximate reports use mergeable sketches that Spark aggregates
map-side (quantile summaries, HyperLogLog, frequent items), so each task
ships a fixed-size sketch instead of rows and one pass over the data
suffices.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicledger.operators.sampling import smallest_per_stratum
from civicledger.plans.gold import TOTAL
from civicledger.plans.spending import deputy_lookup
from civicledger.plans.warehouse import Warehouse
from civicledger.session import store
from civicledger.sources import tables

# Relative rank error of the quantile summaries is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# HyperLogLog with 2**16 registers: about 0.4% relative standard error.
HLL_LG_K = 16
# Items the frequent-items sketch tracks; its count error is about 3.5 / this of N.
HEAVY_HITTER_MAP = 65_536


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of fact amounts per expense type."""
    fact = Warehouse(spark, root).fct_expenses
    q = F.percentile_approx("gross_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = fact.groupBy("expense_type").agg(F.count(F.lit(1)).alias("claims"), q.alias("_q"))
    return agg.select(
        "expense_type",
        "claims",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_distinct_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct suppliers paid by each current party's deputies, per year.

    A HyperLogLog sketch is built per (deputy, year) over the facts, the
    sketches are joined to the dimension, and unioned per (party, year): the
    join moves one sketch per deputy-year instead of every fact.
    """
    w = Warehouse(spark, root)
    sketches = (
        w.fct_expenses.where(F.col("supplier_tax_id").isNotNull())
        .groupBy("deputy_id", "year")
        .agg(F.hll_sketch_agg("supplier_tax_id", HLL_LG_K).alias("sketch"))
    )
    joined = sketches.join(
        deputy_lookup(w.dim_deputies, "party_initials"), F.col("deputy_id") == F.col("dim_id"), "inner"
    )
    return joined.groupBy("party_initials", "year").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("suppliers")
    )


def approx_supplier_heavy_hitters(
    spark: SparkSession, root: str, support: float = 0.01
) -> DataFrame:
    """Tax ids on at least ``support`` of all landed claim rows, in one pass.

    A frequent-items sketch with ``HEAVY_HITTER_MAP`` counters estimates each
    count within about 0.00005 N. At most ``1 / support`` items can reach the
    support, so the sketch's top ``2 / support`` items contain them all, and
    the cut at three quarters of the support keeps every item at or above the
    support and drops every item below half of it.
    """
    claims = tables.claim_batches(spark, root).where(F.col("cnpjCpfFornecedor").isNotNull())
    top = int(math.ceil(2 / support))
    sketch = claims.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(cnpjCpfFornecedor, {top}, {HEAVY_HITTER_MAP})").alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("n") * (0.75 * support)).select(
        F.col("t.item").alias("supplier_tax_id"), F.col("t.count").cast("bigint").alias("est_rows")
    )


def sampled_claim_audit(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20250307
) -> DataFrame:
    """A uniform sample of ``ceil(fraction * n)`` facts of each expense type."""
    fact = Warehouse(spark, root).fct_expenses.select(
        "expense_key", "expense_type", "deputy_id", "gross_amount"
    )
    take = fact.groupBy("expense_type").agg(
        F.ceil(F.count(F.lit(1)) * F.lit(fraction)).cast("bigint").alias("k")
    )
    return smallest_per_stratum(fact, ["expense_type"], "expense_key", take, seed)


def deputy_spending_clusters(
    spark: SparkSession, root: str, profiles: int = 4, seed: int = 7
) -> DataFrame:
    """Spending profiles: k-means over each deputy's shares by expense type.

    Features are the deputy's share of total per expense type (one numbered
    column per type, a small fixed set), so profiles compare how deputies spend,
    not how much. Clustering runs in Spark ML on the per-deputy rows.
    """
    w = Warehouse(spark, root)
    per_type = (
        w.fct_expenses.where(F.col("deputy_id").isNotNull())
        .groupBy("deputy_id", "expense_type")
        .agg(F.sum("gross_amount").alias("amount"))
    )
    total = F.sum("amount").over(Window.partitionBy("deputy_id"))
    shares = per_type.withColumn("share", F.col("amount").cast("double") / total.cast("double"))
    wide = shares.groupBy("deputy_id").pivot("expense_type").agg(F.first("share"))
    features = [f"share_{i}" for i in range(len(wide.columns) - 1)]
    wide = wide.toDF("deputy_id", *features).na.fill(0.0)
    # k-means passes over the one row per deputy in every iteration.
    assembled = store(VectorAssembler(inputCols=features, outputCol="features").transform(wide), "spending_shares")
    kmeans = KMeans(k=profiles, seed=seed, maxIter=10, featuresCol="features", predictionCol="profile")
    labelled = kmeans.fit(assembled).transform(assembled).select("deputy_id", "profile")
    top = shares.withColumn(
        "_r",
        F.row_number().over(
            Window.partitionBy("deputy_id").orderBy(
                F.col("share").desc(), F.col("expense_type").asc_nulls_last()
            )
        ),
    ).where("_r = 1")
    totals = per_type.groupBy("deputy_id").agg(F.sum("amount").cast(TOTAL).alias("total_amount"))
    return (
        labelled.join(totals, "deputy_id")
        .join(
            top.select(
                "deputy_id",
                F.col("expense_type").alias("main_expense_type"),
                F.col("share").alias("main_share"),
            ),
            "deputy_id",
        )
        .select("deputy_id", "profile", "total_amount", "main_expense_type", "main_share")
    )


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where NULL matches NULL; keeps the left key columns."""
    r = right.select(*(F.col(k).alias(f"_r_{k}") for k in keys), *(c for c in right.columns if c not in keys))
    on = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, on, "left").drop(*(f"_r_{k}" for k in keys))


def claim_outlier_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each fact by how unusual it is for its deputy and expense type.

    Three parts are added up:

    * amount: the distance ``z`` of log(amount) from the group's mean, in standard
      deviations, as ``z / (1 + z)``, which keeps growing however extreme a claim is;
    * supplier: one minus the supplier's share of the group's facts, so a
      supplier the deputy rarely uses for that type scores high;
    * timing: 1 when the claim was first recorded more than 90 days after its
      document date, plus 0.5 when the document is dated on a weekend.

    Facts are counted and summed per group and supplier. The group's figures
    come from that table, so the facts are joined once, with unique keys.
    """
    fact = Warehouse(spark, root).fct_expenses
    keys = ["deputy_id", "expense_type"]
    logged = fact.withColumn("_log", F.log(F.col("gross_amount").cast("double")))
    suppliers = logged.groupBy(*keys, "supplier_tax_id").agg(
        F.count(F.lit(1)).alias("_m"), F.sum("_log").alias("_sum"), F.sum(F.col("_log") * F.col("_log")).alias("_squares")
    )
    group = Window.partitionBy(*keys)
    n = F.sum("_m").over(group)
    mean = F.sum("_sum").over(group) / n
    spread = F.greatest(F.sum("_squares").over(group) / n - mean * mean, F.lit(0.0))
    figures = suppliers.select(*keys, "supplier_tax_id", "_m", n.alias("_n"), mean.alias("_mean"), F.sqrt(spread).alias("_sd"))
    joined = _join_null_safe(logged, figures, [*keys, "supplier_tax_id"])
    z = F.when(F.col("_sd") > 1e-6, F.abs(F.col("_log") - F.col("_mean")) / F.col("_sd")).otherwise(0.0)
    lag = F.datediff(F.to_date("processed_at"), F.to_date("expense_date"))
    amount_part = z / (1 + z)
    supplier_part = 1.0 - F.coalesce(F.col("_m") / F.col("_n"), F.lit(0.0))
    timing_part = F.when(lag > 90, 1.0).otherwise(0.0) + F.when(
        F.dayofweek("expense_date").isin(1, 7), 0.5
    ).otherwise(0.0)
    return joined.select(
        "expense_key",
        "deputy_id",
        "expense_type",
        "gross_amount",
        z.alias("amount_z"),
        (F.col("_m") / F.col("_n")).alias("supplier_share"),
        lag.alias("lag_days"),
        (amount_part + supplier_part + timing_part).alias("score"),
    )
