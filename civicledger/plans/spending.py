"""Spending reports over the fact table and the deputy dimension.

Most reports follow one pattern to stay cheap at scale and immune to skewed
deputies: facts are first summed per deputy (and whatever else the report
groups by) with map-side partial aggregation, and only those small per-deputy
rows are joined to the dimension. Because the dimension holds one row per
deputy id, a count of pre-aggregated rows is a count of distinct deputies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicledger.plans.gold import TOTAL
from civicledger.plans.warehouse import Warehouse


def _zero() -> Column:
    return F.lit(0).cast(TOTAL)


def _count() -> Column:
    return F.count(F.lit(1))


def deputy_lookup(dim: DataFrame, *cols: str) -> DataFrame:
    """Dimension columns keyed by ``dim_id`` for joining pre-aggregated facts."""
    return dim.select(F.col("id").alias("dim_id"), *cols)


def per_deputy(fact: DataFrame, *keys: str) -> DataFrame:
    """Facts summed per deputy and ``keys``: ``amount`` and ``claims``."""
    return fact.groupBy("deputy_id", *keys).agg(
        F.sum("gross_amount").alias("amount"), _count().alias("claims")
    )


def matched(pre: DataFrame, dim: DataFrame, *cols: str) -> DataFrame:
    """Pre-aggregated facts with their deputy's current attributes; unmatched dropped."""
    return pre.join(deputy_lookup(dim, *cols), F.col("deputy_id") == F.col("dim_id"), "inner")


def orphan_claims(spark: SparkSession, root: str) -> DataFrame:
    """Facts whose deputy is missing from the dimension, summed per deputy id."""
    w = Warehouse(spark, root)
    pre = w.fct_expenses.groupBy("deputy_id").agg(
        _count().alias("claims"),
        F.sum("gross_amount").alias("total_amount"),
        F.min("expense_date").alias("first_date"),
        F.max("expense_date").alias("last_date"),
    )
    ids = w.dim_deputies.select(F.col("id").alias("dim_id"))
    return pre.join(ids, F.col("deputy_id") == F.col("dim_id"), "left_anti").select(
        "deputy_id", "claims", "total_amount", "first_date", "last_date"
    )


def late_claims(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Current claims first recorded more than ``days`` after their document date."""
    stg = Warehouse(spark, root).stg_expenses
    lag = F.datediff(F.to_date("processed_at"), F.to_date("expense_date"))
    return (
        stg.where(F.col("expense_date").isNotNull())
        .select("id", "deputy_id", "expense_date", "processed_at", lag.alias("lag_days"))
        .where(F.col("lag_days") > days)
    )


def claims_outside_period(spark: SparkSession, root: str) -> DataFrame:
    """Current claims whose accounting month differs from their document's month."""
    stg = Warehouse(spark, root).stg_expenses
    apart = (F.col("year") * 12 + F.col("month")) - (
        F.year("expense_date") * 12 + F.month("expense_date")
    )
    return (
        stg.where(
            F.col("expense_date").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
        )
        .select(
            "id", "deputy_id", "year", "month", "expense_date", apart.cast("bigint").alias("months_apart")
        )
        .where(F.col("months_apart") != 0)
    )


def dropped_claims_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current claims left out of the facts for a missing, zero or negative amount."""
    stg = Warehouse(spark, root).stg_expenses
    reason = (
        F.when(F.col("gross_amount").isNull(), "null")
        .when(F.col("gross_amount") == 0, "zero")
        .when(F.col("gross_amount") < 0, "negative")
    )
    return (
        stg.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("deputy_id", "reason")
        .agg(_count().alias("claims"), F.sum("gross_amount").alias("total_amount"))
    )


def as_of_party_spend(spark: SparkSession, root: str) -> DataFrame:
    """Totals per party and year, with each fact under the party its deputy had
    when the claim was first recorded.

    Facts are summed per (deputy, first-recorded time, year) first: there are
    at most one first-recorded time per landed day, so the interval join runs on
    a few rows per deputy and day instead of one per claim.
    """
    w = Warehouse(spark, root)
    pre = (
        w.fct_expenses.where(F.col("deputy_id").isNotNull())
        .groupBy("deputy_id", "processed_at", "year")
        .agg(F.sum("gross_amount").alias("amount"), _count().alias("claims"))
    )
    versions = w.deputy_history.select(
        F.col("id").try_cast("bigint").alias("hist_id"), "siglaPartido", "valid_from", "valid_to"
    )
    cond = (
        (F.col("deputy_id") == F.col("hist_id"))
        & (F.col("valid_from") <= F.col("processed_at"))
        & (F.col("valid_to").isNull() | (F.col("processed_at") < F.col("valid_to")))
    )
    joined = pre.join(versions, cond, "left")
    return joined.groupBy(F.col("siglaPartido").alias("party_initials"), "year").agg(
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.sum("claims").alias("claims"),
    )


def deputy_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per dimension row: attributes, claim count, total, suppliers,
    date range and the expense type with the largest total."""
    w = Warehouse(spark, root)
    fact = w.fct_expenses
    by_type = fact.groupBy("deputy_id", "expense_type").agg(
        F.sum("gross_amount").alias("amount"),
        _count().alias("claims"),
        F.min("expense_date").alias("first_date"),
        F.max("expense_date").alias("last_date"),
    )
    # Largest total first, ties to the smallest type, a NULL type last.
    rank = F.struct(-F.col("amount"), F.col("expense_type").isNull(), F.col("expense_type"))
    per_dep = by_type.groupBy("deputy_id").agg(
        F.sum("claims").alias("claims"),
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min_by("expense_type", rank).alias("top_expense_type"),
    )
    suppliers = (
        fact.where(F.col("supplier_tax_id").isNotNull())
        .select("deputy_id", "supplier_tax_id")
        .distinct()
        .groupBy("deputy_id")
        .agg(_count().alias("suppliers"))
    )
    stats = per_dep.join(suppliers, "deputy_id", "left")
    dim = w.dim_deputies.select("id", "full_name", "party_initials", "state_initials")
    out = dim.join(stats, F.col("id") == F.col("deputy_id"), "left")
    return out.select(
        "id",
        "full_name",
        "party_initials",
        "state_initials",
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce("total_amount", _zero()).alias("total_amount"),
        F.coalesce("suppliers", F.lit(0)).cast("bigint").alias("suppliers"),
        "first_date",
        "last_date",
        "top_expense_type",
    )


def net_vs_gross_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per deputy and accounting year: gross, net, the gap and reduced claims."""
    stg = Warehouse(spark, root).stg_expenses
    reduced = (
        F.col("gross_amount").isNotNull()
        & F.col("net_amount").isNotNull()
        & (F.col("net_amount") < F.col("gross_amount"))
    )
    agg = stg.groupBy("deputy_id", "year").agg(
        F.sum("gross_amount").alias("gross_total"),
        F.sum("net_amount").alias("net_total"),
        F.sum(reduced.cast("int")).cast("bigint").alias("reduced_claims"),
    )
    return agg.select(
        "deputy_id",
        "year",
        "gross_total",
        "net_total",
        (F.col("gross_total") - F.col("net_total")).alias("gap"),
        "reduced_claims",
    )


def deputies_without_claims(spark: SparkSession, root: str) -> DataFrame:
    """Current deputies with no fact at all."""
    w = Warehouse(spark, root)
    with_facts = w.fct_expenses.select("deputy_id").distinct()
    return w.dim_deputies.join(
        with_facts, F.col("id") == F.col("deputy_id"), "left_anti"
    ).select("id", "full_name", "party_initials", "state_initials")


def deputy_inactive_months(spark: SparkSession, root: str) -> DataFrame:
    """Months of the fact table's span in which a deputy with facts filed none.

    Each deputy's active months (at most twelve per year of span) are gathered
    and subtracted from the span's month sequence, so no deputy-by-month grid
    is joined.
    """
    fact = Warehouse(spark, root).fct_expenses
    valid = fact.where(
        F.col("deputy_id").isNotNull() & F.col("year").isNotNull() & F.col("month").between(1, 12)
    ).select("deputy_id", (F.col("year") * 12 + F.col("month") - 1).alias("m"))
    span = valid.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    lo = span.select("lo").scalar()
    hi = span.select("hi").scalar()
    active = valid.groupBy("deputy_id").agg(F.collect_set("m").alias("active"))
    idle = active.select(
        "deputy_id", F.explode(F.array_except(F.sequence(lo, hi), F.col("active"))).alias("m")
    )
    return idle.select(
        "deputy_id",
        F.floor(F.col("m") / 12).cast("bigint").alias("year"),
        (F.col("m") % 12 + 1).cast("bigint").alias("month"),
    )


def party_spend_by_expense_type(spark: SparkSession, root: str) -> DataFrame:
    """Total, claims and deputies per current party, expense type and year."""
    w = Warehouse(spark, root)
    pre = per_deputy(w.fct_expenses, "expense_type", "year")
    joined = matched(pre, w.dim_deputies, "party_initials")
    return joined.groupBy("party_initials", "expense_type", "year").agg(
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.sum("claims").alias("claims"),
        _count().alias("deputies"),
    )


def monthly_spend(fact: DataFrame) -> DataFrame:
    """Per deputy and accounting month: total, claims and distinct suppliers.

    Summed per supplier first, so a supplier carrying many rows is combined
    map-side and the distinct count needs no expansion.
    """
    per_supplier = fact.groupBy("deputy_id", "year", "month", "supplier_tax_id").agg(
        F.sum("gross_amount").alias("amount"), _count().alias("claims")
    )
    return per_supplier.groupBy("deputy_id", "year", "month").agg(
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.sum("claims").alias("claims"),
        F.count("supplier_tax_id").alias("suppliers"),
    )


def deputy_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    return monthly_spend(Warehouse(spark, root).fct_expenses)


def deputy_spend_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Each deputy-month total next to the previous calendar month's total."""
    monthly = monthly_spend(Warehouse(spark, root).fct_expenses).where(
        F.col("deputy_id").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    idx = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("deputy_id").orderBy(idx)
    prev_total = F.when(F.lag(idx).over(w) == idx - 1, F.lag("total_amount").over(w))
    with_prev = monthly.withColumn("previous_total", prev_total)
    change = F.col("total_amount") - F.col("previous_total")
    return with_prev.select(
        "deputy_id",
        "year",
        "month",
        "total_amount",
        "previous_total",
        change.alias("change"),
        F.when(
            F.col("previous_total") != 0,
            change.cast("double") / F.col("previous_total").cast("double"),
        ).alias("pct_change"),
    )


def expense_type_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Chamber-wide total, claims, deputies and mean claim per type and month."""
    fact = Warehouse(spark, root).fct_expenses
    pre = per_deputy(fact, "expense_type", "year", "month")
    agg = pre.groupBy("expense_type", "year", "month").agg(
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.sum("claims").alias("claims"),
        F.count("deputy_id").alias("deputies"),
    )
    return agg.withColumn("mean_claim", F.col("total_amount").cast("double") / F.col("claims"))


def spend_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Totals by party, state and year with subtotals and a grand total.

    ``level`` counts the rolled-up columns, so a NULL party or state in the
    data is told apart from a subtotal.
    """
    w = Warehouse(spark, root)
    pre = per_deputy(w.fct_expenses, "year")
    joined = matched(pre, w.dim_deputies, "party_initials", "state_initials")
    level = F.grouping("party_initials") + F.grouping("state_initials") + F.grouping("year")
    return joined.rollup("party_initials", "state_initials", "year").agg(
        level.cast("int").alias("level"),
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.sum("claims").alias("claims"),
    ).select("level", "party_initials", "state_initials", "year", "total_amount", "claims")


def party_state_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Total claimed with one row per current party and one column per state.

    Pivot columns are the distinct states (a small, bounded set); a party with
    no spending in a state has NULL there.
    """
    w = Warehouse(spark, root)
    joined = matched(per_deputy(w.fct_expenses), w.dim_deputies, "party_initials", "state_initials")
    return (
        joined.groupBy("party_initials")
        .pivot("state_initials")
        .agg(F.sum("amount").cast(TOTAL))
    )


def _deputy_totals(w: Warehouse, *cols: str) -> DataFrame:
    pre = per_deputy(w.fct_expenses)
    return matched(pre, w.dim_deputies, *cols).select(
        "deputy_id", *cols, F.col("amount").cast(TOTAL).alias("total_amount")
    )


def deputy_rank_within_party(spark: SparkSession, root: str) -> DataFrame:
    """Rank each deputy with facts within their current party by total."""
    totals = _deputy_totals(Warehouse(spark, root), "full_name", "party_initials")
    party = Window.partitionBy("party_initials")
    return totals.select(
        "deputy_id",
        "full_name",
        "party_initials",
        "total_amount",
        F.rank().over(party.orderBy(F.col("total_amount").desc())).alias("party_rank"),
        F.count(F.lit(1)).over(party).alias("party_deputies"),
    )


def cumulative_spend_by_deputy(spark: SparkSession, root: str) -> DataFrame:
    """Each deputy's running total through the calendar year, date by date.

    Facts are summed per (deputy, date) first, so the running window holds at
    most one row per day of the year for each deputy.
    """
    fact = Warehouse(spark, root).fct_expenses
    daily = (
        fact.where(F.col("deputy_id").isNotNull() & F.col("expense_date").isNotNull())
        .groupBy("deputy_id", "expense_date")
        .agg(F.sum("gross_amount").cast(TOTAL).alias("day_total"))
        .withColumn("calendar_year", F.year("expense_date"))
    )
    w = (
        Window.partitionBy("deputy_id", "calendar_year")
        .orderBy("expense_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "deputy_id",
        "calendar_year",
        "expense_date",
        "day_total",
        F.sum("day_total").over(w).alias("running_total"),
    )


def deputy_vs_party_average(spark: SparkSession, root: str) -> DataFrame:
    """Each deputy's total against the average per deputy of their party."""
    totals = _deputy_totals(Warehouse(spark, root), "party_initials")
    party = Window.partitionBy("party_initials")
    avg = F.sum(F.col("total_amount").cast("double")).over(party) / F.count(F.lit(1)).over(party)
    return totals.withColumn("party_average", avg).withColumn(
        "ratio", F.col("total_amount").cast("double") / F.col("party_average")
    ).select("deputy_id", "party_initials", "total_amount", "party_average", "ratio")


def party_ranking_for_year(
    spark: SparkSession, root: str, year: int = 2025, limit: int = 10
) -> DataFrame:
    """Parties ranked by total claimed within one accounting year.

    The ranking window has one row per party, a small set, so ordering it in a
    single partition is cheap.
    """
    w = Warehouse(spark, root)
    pre = per_deputy(w.fct_expenses.where(F.col("year") == year))
    per_party = matched(pre, w.dim_deputies, "party_initials").groupBy("party_initials").agg(
        F.sum("amount").cast(TOTAL).alias("total_amount"), _count().alias("total_deputies")
    )
    order = Window.orderBy(
        F.col("total_amount").desc(), F.col("party_initials").asc_nulls_last()
    )
    return per_party.withColumn("position", F.row_number().over(order)).where(
        F.col("position") <= limit
    )


def top_expense_types_per_party(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """The three expense types with the largest totals in each current party."""
    w = Warehouse(spark, root)
    pre = per_deputy(w.fct_expenses, "expense_type")
    per_type = matched(pre, w.dim_deputies, "party_initials").groupBy(
        "party_initials", "expense_type"
    ).agg(F.sum("amount").cast(TOTAL).alias("total_amount"))
    order = Window.partitionBy("party_initials").orderBy(
        F.col("total_amount").desc(), F.col("expense_type").asc_nulls_last()
    )
    return per_type.withColumn("type_rank", F.row_number().over(order)).where(
        F.col("type_rank") <= top
    )


def expense_type_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Each expense type's share of the total claimed by a state's deputies."""
    w = Warehouse(spark, root)
    pre = per_deputy(w.fct_expenses, "expense_type")
    per_type = matched(pre, w.dim_deputies, "state_initials").groupBy(
        "state_initials", "expense_type"
    ).agg(F.sum("amount").cast(TOTAL).alias("total_amount"))
    state_total = F.sum(F.col("total_amount").cast("double")).over(
        Window.partitionBy("state_initials")
    )
    return per_type.withColumn("share", F.col("total_amount").cast("double") / state_total)


def repeated_amount_claims(spark: SparkSession, root: str) -> DataFrame:
    """Sets of a deputy's facts sharing supplier, date and amount."""
    fact = Warehouse(spark, root).fct_expenses
    keys = ["deputy_id", "supplier_tax_id", "expense_date", "gross_amount"]
    return (
        fact.where(
            F.col("deputy_id").isNotNull()
            & F.col("supplier_tax_id").isNotNull()
            & F.col("expense_date").isNotNull()
        )
        .groupBy(*keys)
        .agg(_count().alias("claims"), F.array_sort(F.collect_list("expense_key")).alias("expense_keys"))
        .where(F.col("claims") >= 2)
    )


def weekend_claims(spark: SparkSession, root: str) -> DataFrame:
    """Facts dated on a Saturday or Sunday, counted and summed per deputy and type."""
    fact = Warehouse(spark, root).fct_expenses
    return (
        fact.where(F.dayofweek("expense_date").isin(1, 7))
        .groupBy("deputy_id", "expense_type")
        .agg(_count().alias("claims"), F.sum("gross_amount").alias("total_amount"))
    )


def gold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per accounting month: wide-view total minus orphan total minus gold total.

    The law is a zero difference on every row. The view and orphan totals come
    from one pass over facts summed per deputy and month, split by whether the
    deputy is in the dimension.
    """
    w = Warehouse(spark, root)
    pre = w.fct_expenses.groupBy("deputy_id", "year", "month").agg(
        F.sum("gross_amount").alias("amount")
    )
    ids = w.dim_deputies.select(F.col("id").alias("dim_id")).where(F.col("dim_id").isNotNull()).distinct()
    flagged = pre.join(ids, F.col("deputy_id") == F.col("dim_id"), "left")
    view = flagged.groupBy("year", "month").agg(
        F.sum("amount").cast(TOTAL).alias("view_total"),
        F.sum(F.when(F.col("dim_id").isNull(), F.col("amount"))).cast(TOTAL).alias("orphan_total"),
    )
    agg = w.agg_party_expenses.groupBy("year", "month").agg(
        F.sum("total_amount").cast("decimal(38,2)").alias("agg_total")
    )
    out = view.join(agg, ["year", "month"], "left")
    orphan = F.coalesce("orphan_total", _zero())
    agg_total = F.coalesce("agg_total", F.lit(0).cast("decimal(38,2)"))
    return out.select(
        "year",
        "month",
        "view_total",
        orphan.alias("orphan_total"),
        agg_total.alias("agg_total"),
        (F.col("view_total") - orphan - agg_total).cast("decimal(38,2)").alias("difference"),
    )

