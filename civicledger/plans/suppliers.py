"""Supplier reports.

One airline's tax id can carry a large share of all claim rows, so every
report here combines rows per supplier map-side (partial aggregates) before
any shuffle, and no report gathers a supplier's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.functions import has_digit, normalize_names
from civicledger.functions.taxids import tax_id_problem
from civicledger.operators.graph import connected_components
from civicledger.plans.gold import TOTAL
from civicledger.plans.spending import deputy_lookup
from civicledger.plans.warehouse import Warehouse
from civicledger.session import store
from civicledger.sources import tables

# Theta sketches hold up to 2 ** SKETCH_LG values.
SKETCH_LG = 14


def _count() -> Column:
    return F.count(F.lit(1))


def _with_tax_id(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("supplier_tax_id").isNotNull())


def top_suppliers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` suppliers receiving the most, with claims, deputies and main name.

    The main name is the most frequent non-NULL name among the supplier's
    facts, ties to the smallest by code point.
    """
    fact = _with_tax_id(Warehouse(spark, root).fct_expenses)
    per_deputy = fact.groupBy("supplier_tax_id", "deputy_id").agg(
        F.sum("gross_amount").alias("amount"), _count().alias("claims")
    )
    totals = per_deputy.groupBy("supplier_tax_id").agg(
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.sum("claims").alias("claims"),
        F.count("deputy_id").alias("deputies"),
    )
    ranked = totals.orderBy(F.col("total_amount").desc(), F.col("supplier_tax_id").asc()).limit(k)
    # Names are counted for these few suppliers only.
    names = (
        fact.join(F.broadcast(ranked.select("supplier_tax_id")), "supplier_tax_id")
        .where(F.col("supplier_name").isNotNull())
        .groupBy("supplier_tax_id", "supplier_name")
        .agg(_count().alias("uses"))
        .groupBy("supplier_tax_id")
        .agg(
            F.min_by("supplier_name", F.struct(-F.col("uses"), F.col("supplier_name"))).alias(
                "supplier_name"
            )
        )
    )
    return ranked.join(names, "supplier_tax_id", "left").select(
        "supplier_tax_id", "supplier_name", "total_amount", "claims", "deputies"
    )


def supplier_share_per_deputy(spark: SparkSession, root: str) -> DataFrame:
    """Each deputy's total, supplier count, top supplier and its share."""
    fact = Warehouse(spark, root).fct_expenses.where(F.col("deputy_id").isNotNull())
    per_supplier = fact.groupBy("deputy_id", "supplier_tax_id").agg(
        F.sum("gross_amount").alias("amount")
    )
    tax = F.col("supplier_tax_id")
    rank = F.when(tax.isNotNull(), F.struct(-F.col("amount"), tax))
    agg = per_supplier.groupBy("deputy_id").agg(
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.count("supplier_tax_id").alias("suppliers"),
        F.min_by(F.struct(tax.alias("t"), F.col("amount").alias("a")), rank).alias("_top"),
    )
    return agg.select(
        "deputy_id",
        "total_amount",
        "suppliers",
        F.col("_top.t").alias("top_supplier_tax_id"),
        (F.col("_top.a").cast("double") / F.col("total_amount").cast("double")).alias(
            "top_supplier_share"
        ),
    )


def supplier_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: deputies, current parties and states paid through, and total."""
    w = Warehouse(spark, root)
    per_deputy = _with_tax_id(w.fct_expenses).groupBy("supplier_tax_id", "deputy_id").agg(
        F.sum("gross_amount").alias("amount")
    )
    joined = per_deputy.join(
        deputy_lookup(w.dim_deputies, "party_initials", "state_initials"),
        F.col("deputy_id") == F.col("dim_id"),
        "inner",
    )
    return joined.groupBy("supplier_tax_id").agg(
        _count().alias("deputies"),
        F.count_distinct("party_initials").alias("parties"),
        F.count_distinct("state_initials").alias("states"),
        F.sum("amount").cast(TOTAL).alias("total_amount"),
    )


def _names_per_tax_id(claims: DataFrame) -> DataFrame:
    """Per tax id: its distinct raw names and their normalized forms.

    Repeats are dropped first, spread by tax id and name, so that even a tax id
    under which very many suppliers are entered brings each name only once.
    """
    pairs = claims.where(F.col("cnpjCpfFornecedor").isNotNull() & F.col("nomeFornecedor").isNotNull())
    grouped = (
        pairs.select("cnpjCpfFornecedor", "nomeFornecedor").distinct()
        .groupBy(F.col("cnpjCpfFornecedor").alias("supplier_tax_id"))
        .agg(F.collect_set("nomeFornecedor").alias("raw_names"))
    )
    return grouped.withColumn("normalized", F.array_distinct(normalize_names(F.col("raw_names"))))


def supplier_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Per tax id: raw name spellings, normalized spellings and the normalized names."""
    names = _names_per_tax_id(tables.claim_batches(spark, root))
    return names.select(
        "supplier_tax_id",
        F.size("raw_names").cast("bigint").alias("raw_variants"),
        F.size("normalized").cast("bigint").alias("normalized_variants"),
        F.array_sort("normalized").alias("names"),
    )


def supplier_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Tax ids linked through shared normalized names, grouped into clusters.

    The graph is bipartite, tax ids on one side and normalized names on the
    other, so a name shared by many tax ids adds one edge per tax id rather
    than an edge per pair of them. Tax-id nodes sort before name nodes, so
    each component's smallest node is its smallest tax id.
    """
    names = _names_per_tax_id(tables.claim_batches(spark, root)).where(
        F.col("supplier_tax_id") != ""
    )
    edges = names.select(
        F.concat(F.lit("0"), "supplier_tax_id").alias("src"),
        F.explode(F.transform("normalized", lambda n: F.concat(F.lit("1"), n))).alias("dst"),
    )
    components = connected_components(edges)
    tax_nodes = components.where(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias("supplier_tax_id"),
        F.expr("substring(component, 2)").alias("cluster_id"),
    )
    sizes = tax_nodes.groupBy("cluster_id").agg(_count().alias("cluster_size"))
    return tax_nodes.join(sizes, "cluster_id").select("supplier_tax_id", "cluster_id", "cluster_size")


def shared_documents(spark: SparkSession, root: str) -> DataFrame:
    """Supplier documents claimed by two or more deputies."""
    fact = Warehouse(spark, root).fct_expenses
    docs = fact.where(
        F.col("deputy_id").isNotNull()
        & F.col("supplier_tax_id").isNotNull()
        & has_digit(F.col("document_number"))
    ).withColumn("document_number", F.trim("document_number"))
    per_deputy = docs.groupBy("supplier_tax_id", "document_number", "deputy_id").agg(
        _count().alias("claims"), F.sum("gross_amount").alias("amount")
    )
    return (
        per_deputy.groupBy("supplier_tax_id", "document_number")
        .agg(
            _count().alias("deputies"),
            F.sum("claims").alias("claims"),
            F.sum("amount").cast(TOTAL).alias("total_amount"),
        )
        .where(F.col("deputies") >= 2)
    )


def supplier_tax_id_validity(spark: SparkSession, root: str) -> DataFrame:
    """Facts whose supplier tax id is not a valid CNPJ or CPF, per deputy and tax id.

    The check runs once per distinct (deputy, tax id) pair after a partial
    aggregate, so the hot airline tax id is validated once, not per row.
    """
    fact = Warehouse(spark, root).fct_expenses.where(
        F.col("supplier_tax_id").isNotNull() & (F.col("supplier_tax_id") != "")
    )
    per_pair = fact.groupBy("deputy_id", "supplier_tax_id").agg(
        _count().alias("claims"), F.sum("gross_amount").cast(TOTAL).alias("total_amount")
    )
    checked = per_pair.withColumn("reason", tax_id_problem(F.col("supplier_tax_id")))
    return checked.where(F.col("reason").isNotNull()).select(
        "deputy_id", "supplier_tax_id", "reason", "claims", "total_amount"
    )


def supplier_sketches(w: Warehouse) -> DataFrame:
    """One theta sketch of supplier tax ids per accounting year and party; unlike other sketches these can be intersected."""
    # A sketch passes over empty text, so every id gets a first letter.
    one = F.theta_sketch_agg(F.concat(F.lit("t"), "supplier_tax_id"), SKETCH_LG).alias("sketch")
    deputies = _with_tax_id(w.fct_expenses).groupBy("deputy_id", "year").agg(one)
    named = deputies.join(deputy_lookup(w.dim_deputies, "party_initials"), F.col("deputy_id") == F.col("dim_id")).where("party_initials is not null")
    return named.groupBy("year", "party_initials").agg(F.theta_union_agg("sketch", SKETCH_LG).alias("sketch"))


def party_supplier_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many suppliers every two parties have in common per year, estimated from stored sketches alone.

    Counts are exact up to ``2 ** SKETCH_LG`` suppliers of a party and year; beyond, the
    error is about 0.8% of the suppliers of both.
    """
    stored = store(supplier_sketches(Warehouse(spark, root)), "supplier_sketches")
    one, other = (stored.select("year", F.col("party_initials").alias(f"party_{x}"), F.col("sketch").alias(f"_{x}")) for x in "ab")
    pairs = one.join(other, one.year.eqNullSafe(other.year) & (F.col("party_a") < F.col("party_b"))).drop(other.year)
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    return pairs.select(
        "year", "party_a", "party_b", size("_a").alias("suppliers_a"), size("_b").alias("suppliers_b"),
        size(F.theta_intersection("_a", "_b")).alias("shared"), size(F.theta_union("_a", "_b", SKETCH_LG)).alias("either"),
    )
