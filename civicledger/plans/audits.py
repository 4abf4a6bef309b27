"""Audits of the landed batches and of the histories.

They show what the history jobs absorb (repeated lines, claims that collapse
under the five-field key, hash collisions), how batches change from day to
day, and whether a stored history is well formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicledger import schemas
from civicledger.operators.dedup import ascending_nulls_last, first_per_key
from civicledger.plans import snapshots
from civicledger.plans.warehouse import Warehouse
from civicledger.sources import tables

KEY = schemas.CLAIM_KEY_FIELDS
CLAIM_REST = [
    c for c in schemas.names(schemas.CLAIMS) if c not in (*KEY, *schemas.DATE_PARTS)
]
FAR_FUTURE = "9999-12-31 00:00:00"


def latest_raw_claims_of(claims: DataFrame) -> DataFrame:
    """One raw row per claim key: the one from the latest ingestion date.

    Ties within that date go to the first row by the remaining columns
    ascending, NULLs last. The window is partitioned by the key fields, so NULL
    key fields group together.
    """
    order = [F.col(c).desc() for c in schemas.DATE_PARTS] + ascending_nulls_last(CLAIM_REST)
    return first_per_key(claims, KEY, order)


def latest_raw_claims(spark: SparkSession, root: str) -> DataFrame:
    return latest_raw_claims_of(tables.claim_batches(spark, root))


def roster_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Roster lines sent more than once within one batch, with their copy count."""
    roster = tables.roster_batches(spark, root)
    cols = schemas.names(schemas.ROSTER)
    return (
        roster.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def raw_claim_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, claim-key groups of several rows, exact repeats told apart.

    One shuffle: a window counts the rows of each (batch, key) group, which
    hash-partitions the rows by those columns; the groups of one row are
    dropped, and the two aggregations that follow (identical full rows, then
    the group) group by supersets of the same columns, so Spark reuses the
    partitioning instead of shuffling again. Groups are small (one claim key
    in one batch), so the window never gathers a hot deputy or supplier.
    """
    claims = tables.claim_batches(spark, root)
    group = [*schemas.DATE_PARTS, *KEY]
    counted = claims.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*group)))
    repeated = counted.where(F.col("_rows") > 1)
    full = repeated.groupBy(*schemas.names(schemas.CLAIMS)).agg(F.max("_rows").alias("_rows"))
    return full.groupBy(*group).agg(
        F.max("_rows").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )


def supplier_collapse_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Claim keys landed with two or more (tax id, supplier name) pairs.

    The distinct pairs of a key are gathered with ``collect_set``, which
    deduplicates map-side (each claim is re-sent every day), so the claims
    are shuffled once, and a key holds only a handful of pairs.
    """
    claims = tables.claim_batches(spark, root)
    pair = F.struct(F.col("cnpjCpfFornecedor").alias("t"), F.col("nomeFornecedor").alias("n"))
    grouped = claims.groupBy(*KEY).agg(F.collect_set(pair).alias("_pairs"))
    tax_ids = F.array_sort(
        F.array_distinct(F.filter(F.transform("_pairs", lambda p: p["t"]), lambda t: t.isNotNull()))
    )
    return grouped.where(F.size("_pairs") >= 2).select(
        *KEY, F.size("_pairs").cast("bigint").alias("suppliers"), tax_ids.alias("tax_ids")
    )


def surrogate_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Claim ids that two or more distinct key tuples hash to.

    Distinct tuples per id are gathered map-side with ``collect_set`` (one
    tuple per id unless the separator collides), so the claims shuffle once.
    """
    claims = tables.claim_batches(spark, root).withColumn("id", snapshots.claim_id())
    grouped = claims.groupBy("id").agg(F.collect_set(F.struct(*KEY)).alias("_tuples"))
    return grouped.where(F.size("_tuples") > 1).select(
        "id", F.size("_tuples").cast("bigint").alias("tuples")
    )


def _landed_dates(batches: DataFrame) -> DataFrame:
    """Each landed date with the preceding and following landed date.

    Read from the raw batches' date columns only. One row per ingestion date:
    small however many rows a batch holds, so the window without partitioning
    runs on a few hundred rows at most.
    """
    dates = batches.select(*schemas.DATE_PARTS).distinct()
    w = Window.orderBy(*schemas.DATE_PARTS)
    d = F.concat_ws("-", *schemas.DATE_PARTS)
    return dates.select(
        *schemas.DATE_PARTS,
        d.alias("date"),
        F.lag(d).over(w).alias("prev_landed"),
        F.lead(d).over(w).alias("next_landed"),
    )


def _day_over_day(
    presence: DataFrame, dates: DataFrame, key: str, value: str | None = None
) -> DataFrame:
    """Day-over-day events of keys, counted per landed date in one aggregation.

    ``presence`` has one row per key and date. Each row learns its key's own
    previous and next dates (a window on the key) and the landed dates around
    it (a broadcast of the one-row-per-date table). It then emits one event
    for its own date (present; joined when the key was not on the preceding
    landed date; returned when it had been seen before that; changed when
    ``value`` differs from the preceding date's) and one for the following
    landed date when the key is missing there (removed). A single
    aggregation per date counts them all.
    """
    w = Window.partitionBy(key).orderBy("date")
    rows = presence.withColumn("date", F.concat_ws("-", *schemas.DATE_PARTS))
    rows = rows.withColumn("own_prev", F.lag("date").over(w)).withColumn(
        "own_next", F.lead("date").over(w)
    )
    changed = F.lit(False)
    if value is not None:
        changed = ~F.lag(value).over(w).eqNullSafe(F.col(value))
    rows = rows.withColumn("_changed", changed)
    # One row per landed date: a bounded table, so broadcasting it is safe.
    flagged = rows.join(F.broadcast(dates.select("date", "prev_landed", "next_landed")), "date")
    on_prev = F.col("prev_landed").isNotNull() & F.col("own_prev").eqNullSafe(F.col("prev_landed"))
    gone = F.col("next_landed").isNotNull() & ~F.col("own_next").eqNullSafe(F.col("next_landed"))

    def event(day, present, joined, returned, changed_, removed):
        return F.struct(
            day.alias("date"),
            present.cast("int").alias("present"),
            joined.cast("int").alias("joined"),
            returned.cast("int").alias("returned"),
            changed_.cast("int").alias("changed"),
            removed.cast("int").alias("removed"),
        )

    events = flagged.select(
        F.explode(
            F.array(
                event(
                    F.col("date"),
                    F.lit(True),
                    ~on_prev,
                    ~on_prev & F.col("own_prev").isNotNull(),
                    on_prev & F.col("_changed"),
                    F.lit(False),
                ),
                event(F.col("next_landed"), F.lit(False), F.lit(False), F.lit(False), F.lit(False), gone),
            )
        ).alias("e")
    ).where(F.col("e.date").isNotNull())
    return events.groupBy(F.col("e.date").alias("date")).agg(
        *(F.sum(f"e.{c}").cast("bigint").alias(c) for c in ("present", "joined", "returned", "changed", "removed"))
    )


def batch_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per ingestion date: rows, claims, and claims added, removed and corrected."""
    claims = tables.claim_batches(spark, root)
    dates = _landed_dates(claims)
    daily = snapshots.claim_daily_source(claims).select("id", *schemas.DATE_PARTS, "valorLiquido")
    per_day = _day_over_day(daily, dates, "id", "valorLiquido")
    raw_rows = claims.groupBy(F.concat_ws("-", *schemas.DATE_PARTS).alias("date")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    out = dates.join(raw_rows, "date", "left").join(per_day, "date", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *schemas.DATE_PARTS,
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("present", zero).alias("claims"),
        F.coalesce("joined", zero).alias("added"),
        F.coalesce("removed", zero).alias("removed"),
        F.coalesce("changed", zero).alias("changed"),
    )


def roster_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per ingestion date: deputies present, joining, leaving and returning."""
    roster = tables.roster_batches(spark, root)
    dates = _landed_dates(roster)
    presence = roster.where(F.col("id").isNotNull()).select("id", *schemas.DATE_PARTS).distinct()
    per_day = _day_over_day(presence, dates, "id")
    out = dates.join(per_day, "date", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *schemas.DATE_PARTS,
        F.coalesce("present", zero).alias("present"),
        F.coalesce("joined", zero).alias("joined"),
        F.coalesce("removed", zero).alias("left"),
        F.coalesce("returned", zero).alias("returned"),
    )


def interval_violations(history: DataFrame, key: str = "id") -> DataFrame:
    """Problems of a type-2 history, one row per (key, problem).

    ``many_open``: more than one open version; ``empty_interval``: a version
    whose ``valid_to`` is not after its ``valid_from``; ``overlap``: two
    versions with intersecting ``[valid_from, valid_to)``; ``duplicate_start``:
    two versions sharing ``valid_from``. Versions are sorted by start within
    the key, and a non-empty version overlaps an earlier one exactly when it
    starts before the largest end seen so far (an open end counts as
    infinite).
    """
    end = F.coalesce(F.col("valid_to"), F.lit(FAR_FUTURE).cast("timestamp"))
    empty = F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))
    by_start = Window.partitionBy(key).orderBy("valid_from").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_key = Window.partitionBy(key)
    marked = (
        history.withColumn("_empty", empty)
        .withColumn("_max_end", F.max(F.when(~F.col("_empty"), end)).over(by_start))
        .withColumn("_overlap", ~F.col("_empty") & (F.col("valid_from") < F.col("_max_end")))
        .withColumn(
            "_dup_start", F.count(F.lit(1)).over(Window.partitionBy(key, "valid_from")) > 1
        )
        .withColumn("versions", F.count(F.lit(1)).over(per_key))
    )
    summary = marked.groupBy(key).agg(
        F.max("versions").alias("versions"),
        F.sum(F.col("valid_to").isNull().cast("int")).alias("open"),
        F.max(F.col("_empty").cast("int")).alias("empty_interval"),
        F.max(F.coalesce(F.col("_overlap"), F.lit(False)).cast("int")).alias("overlap"),
        F.max(F.col("_dup_start").cast("int")).alias("duplicate_start"),
    )
    problems = F.array(
        F.when(F.col("open") > 1, F.lit("many_open")),
        F.when(F.col("empty_interval") == 1, F.lit("empty_interval")),
        F.when(F.col("overlap") == 1, F.lit("overlap")),
        F.when(F.col("duplicate_start") == 1, F.lit("duplicate_start")),
    )
    return (
        summary.select(key, F.explode(problems).alias("problem"), "versions")
        .where(F.col("problem").isNotNull())
        .select(key, "problem", F.col("versions").cast("bigint"))
    )


def history_interval_violations(spark: SparkSession, root: str) -> DataFrame:
    return interval_violations(tables.deputy_history(spark, root))


def party_switches(spark: SparkSession, root: str) -> DataFrame:
    """Every change of party between consecutive versions of a deputy."""
    history = Warehouse(spark, root).deputy_history
    w = Window.partitionBy("id").orderBy("valid_from")
    return (
        history.select(
            "id",
            F.lag("siglaPartido").over(w).alias("from_party"),
            F.col("siglaPartido").alias("to_party"),
            F.col("valid_from").alias("changed_at"),
            F.lag("valid_from").over(w).alias("_prev_start"),
        )
        .where(F.col("_prev_start").isNotNull() & ~F.col("from_party").eqNullSafe(F.col("to_party")))
        .drop("_prev_start")
    )


def claim_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Claims with two or more versions: first and latest net amounts."""
    history = Warehouse(spark, root).claim_history
    per_claim = history.groupBy("id").agg(
        F.min_by("idDeputado", "valid_from").alias("idDeputado"),
        F.count(F.lit(1)).alias("versions"),
        F.min_by("valorLiquido", "valid_from").alias("first_net"),
        F.max_by("valorLiquido", "valid_from").alias("last_net"),
        F.min("valid_from").alias("first_seen"),
        F.max("valid_from").alias("last_changed"),
    )
    return per_claim.where(F.col("versions") >= 2).select(
        "id",
        "idDeputado",
        "versions",
        "first_net",
        "last_net",
        (F.col("last_net") - F.col("first_net")).alias("net_change"),
        "first_seen",
        "last_changed",
    )


def gross_correction_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Claims standing twice among current claims after a gross or type fix.

    Grouped by deputy, document number and date; amounts are gathered inside
    a struct so NULL amounts are kept (a bare ``collect_list`` drops them).
    """
    stg = Warehouse(spark, root).stg_expenses
    keys = ["deputy_id", "document_number", "expense_date"]
    grouped = (
        stg.where(
            F.col("deputy_id").isNotNull()
            & F.col("document_number").isNotNull()
            & F.col("expense_date").isNotNull()
        )
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.collect_list(F.struct("gross_amount")).alias("_amounts"),
            F.array_sort(F.collect_set("expense_type")).alias("expense_types"),
        )
        .where(F.col("claims") >= 2)
    )
    return grouped.select(
        *keys,
        "claims",
        F.array_sort(F.transform("_amounts", lambda s: s["gross_amount"])).alias("gross_amounts"),
        "expense_types",
    )


def deputy_party_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Each deputy's stints in a party, from the deputy history.

    Consecutive versions with the same party (exact text, NULL a party of its
    own) form one stint: a gaps-and-islands pass numbers the stints with a
    running count of party changes per deputy. ``ended_at`` is NULL for the
    current stint, and so is ``days``.
    """
    history = Warehouse(spark, root).deputy_history
    w = Window.partitionBy("id").orderBy("valid_from")
    change = F.lag("siglaPartido").over(w).eqNullSafe(F.col("siglaPartido"))
    first = F.lag("valid_from").over(w).isNull()
    marked = history.withColumn("_new", (first | ~change).cast("int"))
    numbered = marked.withColumn(
        "_stint", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    stints = numbered.groupBy("id", "_stint").agg(
        F.first("siglaPartido").alias("party_initials"),
        F.min("valid_from").alias("started_at"),
        F.max_by("valid_to", "valid_from").alias("ended_at"),
        F.count(F.lit(1)).alias("versions"),
    )
    return stints.select(
        "id",
        "party_initials",
        "started_at",
        "ended_at",
        "versions",
        F.datediff("ended_at", "started_at").alias("days"),
    )


def disallowance_by_expense_type(spark: SparkSession, root: str) -> DataFrame:
    """Per expense type and accounting year, how much of the claimed amount was
    disallowed, from the current version of every claim.

    ``disallowed_share`` is the disallowed total over the gross total, NULL
    when the gross total is NULL or zero.
    """
    current = Warehouse(spark, root).claim_history.where(F.col("valid_to").isNull())
    agg = current.groupBy(
        F.col("tipoDespesa").alias("expense_type"), F.col("ano").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("valorDocumento").alias("gross_total"),
        F.sum("valorGlosa").alias("disallowed_total"),
    )
    return agg.withColumn(
        "disallowed_share",
        F.when(
            F.col("gross_total") != 0,
            F.col("disallowed_total").cast("double") / F.col("gross_total").cast("double"),
        ),
    )
