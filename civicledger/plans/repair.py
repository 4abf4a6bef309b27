"""Changes to what has landed already: late batches, repeated fetches, corrected totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicledger import schemas
from civicledger.plans import snapshots, upkeep
from civicledger.plans.gold import TOTAL, deputy_attributes
from civicledger.plans.warehouse import Warehouse
from civicledger.session import run_folder, use_utc, write_table
from civicledger.sources import tables
from civicledger.sources.history_store import HistoryStore

CLAIM_FIELDS = schemas.record_fields(schemas.CLAIMS)


def version_changes(stored: DataFrame, mended: DataFrame) -> DataFrame:
    """Versions that only one of two histories has, or that end at another time."""
    version = ["id", "valid_from"]
    # One row per version and history, so the versions meet in an aggregate instead of a join.
    sides = [h.select(*version, "valid_to", F.lit(side).alias("side")) for h, side in ((stored, "old"), (mended, "new"))]
    held = lambda side: F.count(F.when(F.col("side") == side, 1))
    end = lambda side: F.max(F.when(F.col("side") == side, F.col("valid_to")))
    both = sides[0].unionByName(sides[1]).groupBy(*version).agg(
        held("old").alias("old"), held("new").alias("new"), end("old").alias("old_valid_to"), end("new").alias("new_valid_to")
    )
    change = F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "removed").when(~F.col("old_valid_to").eqNullSafe(F.col("new_valid_to")), "changed")
    return both.select(*version, change.alias("change"), "old_valid_to", "new_valid_to").where("change is not null")


def take_in_late_batch(store: HistoryStore, batches: DataFrame, late: str) -> DataFrame:
    """Mend the stored claims history for a batch of date ``late`` that landed after later ones; list what changes.

    ``batches`` are all landed ones. The history is cut back to before the late date
    and only batches from there on are folded in again. The result replaces the
    stored history, so the next run goes on from it, and a repetition finds nothing to change.
    """
    newest = store.latest_generation()
    stored = store.read(newest)
    date = snapshots.batch_date(batches)
    last = max(newest, late)
    todo = batches.where((date >= late) & (date <= last))
    mended = store.publish(snapshots.fold_claim_history(snapshots.history_before(stored, late), todo), last)
    return version_changes(stored, mended)


def _days(batches: DataFrame) -> DataFrame:
    """Ingestion dates with their place in time order: one row per landed date."""
    day = F.to_date(snapshots.batch_date(batches)).alias("day")
    return batches.select(day).distinct().withColumn("place", F.row_number().over(Window.orderBy("day")))


def compact_batches(batches: DataFrame) -> DataFrame:
    """Each distinct claim row once per span of successive batches that carry it equally often.

    Rows are dealt by a hash of their fields once, which serves the counting and the search for spans.
    """
    dated = batches.select(*CLAIM_FIELDS, F.to_date(snapshots.batch_date(batches)).alias("day"))
    dealt = dated.withColumn("_row", F.xxhash64(*CLAIM_FIELDS)).repartition("_row")
    counted = dealt.groupBy("_row", *CLAIM_FIELDS, "day").agg(F.count(F.lit(1)).alias("copies"))
    placed = counted.join(F.broadcast(_days(batches)), "day")
    alike = Window.partitionBy("_row", *CLAIM_FIELDS, "copies").orderBy("place")
    spans = placed.withColumn("_span", F.col("place") - F.row_number().over(alike))
    ends = [F.min("day").alias("first_day"), F.max("day").alias("last_day")]
    return spans.groupBy("_row", *CLAIM_FIELDS, "copies", "_span").agg(*ends).select(*CLAIM_FIELDS, "first_day", "last_day", "copies")


def restored_batches(compact: DataFrame, days: DataFrame) -> DataFrame:
    """The landed batches that a compact table stands for; ``days(day)`` are their dates."""
    spread = compact.join(F.broadcast(days.select("day")), F.col("day").between(F.col("first_day"), F.col("last_day")))
    copied = spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    parts = {"year": F.date_format("day", "yyyy"), "month": F.date_format("day", "MM"), "day": F.date_format("day", "dd")}
    return copied.select(*CLAIM_FIELDS, *(part.alias(name) for name, part in parts.items()))


def _fingerprint(batches: DataFrame) -> set[tuple]:
    """Per date, the number of rows and the sum of their hashes, whatever their order."""
    row = F.xxhash64(*CLAIM_FIELDS).cast("decimal(20,0)")
    found = batches.groupBy(*schemas.DATE_PARTS).agg(F.count(F.lit(1)), F.sum(row))
    return {tuple(r) for r in found.collect()}


def compact_claim_batches(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily full re-fetches without their repetition, after checking that they can be restored."""
    use_utc(spark)
    batches = tables.claim_batches(spark, root)
    compact = write_table(compact_batches(batches), run_folder(spark, "compact_claims"))
    if _fingerprint(restored_batches(compact, _days(batches))) != _fingerprint(batches):
        raise RuntimeError("the compact table does not restore the landed batches")
    return compact


def restated_party_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Gold totals as the source states them now: without withdrawn claims, with those that share one claim id.

    The history keeps a claim that the source no longer sends, and counts claims
    that differ only in their supplier as one.
    """
    w = Warehouse(spark, root)
    withdrawn = upkeep.withdrawn_claims(spark, root).select("id", F.lit(True).alias("gone"))
    sent = w.claim_batches.select(snapshots.claim_id().alias("id"), snapshots.batch_date(w.claim_batches).alias("day"), "cnpjCpfFornecedor")
    # All three groupings share one shuffle by claim id.
    suppliers = sent.repartition("id").groupBy("id", "day", "cnpjCpfFornecedor").agg(F.lit(1)).groupBy("id", "day").agg(F.count(F.lit(1)).alias("n"))
    latest = suppliers.groupBy("id").agg(F.max_by("n", "day").alias("n"))
    facts = w.fct_expenses.where("deputy_id is not null").join(withdrawn, "id", "left").join(latest, "id")
    part = lambda condition, value: F.sum(F.when(condition, value).otherwise(0))
    months = facts.groupBy("deputy_id", "year", "month").agg(
        F.sum("gross_amount").alias("total_amount"), part(F.col("gone").isNotNull(), F.col("gross_amount")).alias("withdrawn"),
        part(F.col("gone").isNull(), F.col("gross_amount") * (F.col("n") - 1)).alias("collapsed"),
    )
    joined = months.join(deputy_attributes(w.dim_deputies), F.col("deputy_id") == F.col("dim_id"))
    sums = [F.sum(c).cast(TOTAL).alias(c) for c in ("total_amount", "withdrawn", "collapsed")]
    restated = (F.col("total_amount") - F.col("withdrawn") + F.col("collapsed")).cast(TOTAL)
    return joined.groupBy("party_initials", "state_initials", "month", "year").agg(*sums).withColumn("restated_amount", restated)
