"""Upkeep of the gold party totals by what each landed date changed.

A claim version adds its amount to its deputy's accounting month on the date it
opens and takes it back on the date it closes. A deputy's month counts for the
party and state that the deputy has on that date, so a change of party moves all
months of that deputy. Two logs are kept, and only ever appended to:

* deputy months, with claims and their total after each date that changed them;
* gold rows, with total and deputies before and after each date that changed them.

The latest row per key gives the gold table after any date. Applying new dates reads
the claim versions that opened or closed since, and the months of the deputies they
or a change of party touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicledger.functions import safe_bigint
from civicledger.operators.dedup import first_per_key
from civicledger.plans import gold, snapshots
from civicledger.session import dataset_folder, use_utc
from civicledger.sources import tables
from civicledger.sources.history_store import HistoryStore
from civicledger.sources.inputs import input_mark, sized_shuffles

_SUM, _LONG, _TEXT = T.DecimalType(28, 2), T.LongType(), T.StringType()


def _schema(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


MONTH_LOG = _schema(changed_on=T.DateType(), deputy_id=_LONG, year=_LONG, month=_LONG, amount=_SUM, claims=_LONG)
GOLD_LOG = _schema(
    changed_on=T.DateType(), party_initials=_TEXT, state_initials=_TEXT, month=_LONG, year=_LONG, total_before=_SUM,
    total_after=_SUM, deputies_before=_LONG, deputies_after=_LONG, new_claims=_SUM, moved=_SUM,
)
MONTH = ["deputy_id", "year", "month"]
GOLD_ROW = ["party_initials", "state_initials", "month", "year"]


def claim_changes(history: DataFrame, after: F.Column) -> DataFrame:
    """Per date later than ``after`` and deputy month: change in amount and claims, and the amount of new claims."""
    facts = history.where("valorDocumento > 0").where((F.col("valid_from") > after) | (F.col("valid_to") > after))
    event = lambda ts, sign: F.struct(F.to_date(ts).alias("changed_on"), F.lit(sign).alias("sign"))
    events = facts.select(
        "id", safe_bigint(F.col("idDeputado")).alias("deputy_id"), F.col("ano").alias("year"), F.col("mes").alias("month"),
        F.col("valorDocumento").alias("gross"), F.inline(F.array(event("valid_from", 1), event("valid_to", -1))),
    ).where(F.col("changed_on") > F.to_date(after))
    # A version that isn't a claim's first one opens when the one before closes.
    replaced = F.min("sign").over(Window.partitionBy("id", "changed_on")) < 0
    signed = events.withColumn("new", F.when(~replaced, F.col("gross")).otherwise(0)).where("deputy_id is not null")
    return signed.groupBy("changed_on", *MONTH).agg(
        F.sum(F.col("gross") * F.col("sign")).cast(_SUM).alias("amount"), F.sum("sign").alias("claims"), F.sum("new").cast(_SUM).alias("new_claims")
    )


def party_changes(history: DataFrame, dates: DataFrame) -> DataFrame:
    """Party and state of every deputy on each date and on the one before, from ``dates(changed_on, before)``."""
    known = history.withColumn("processed_at", F.min("valid_from").over(Window.partitionBy("id"))).withColumn("deputy_id", safe_bigint(F.col("id")))

    def on(day: str, name: str) -> DataFrame:
        moment = F.col(day).cast("timestamp")
        valid = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
        # One row per pending date.
        held = known.where("deputy_id is not null").join(F.broadcast(dates), valid)
        one = first_per_key(held, ["changed_on", "deputy_id"], [F.col("processed_at").desc()])
        return one.select("changed_on", "deputy_id", F.struct("siglaPartido", "siglaUf").alias(name))

    return on("changed_on", "now").join(on("before", "earlier"), ["changed_on", "deputy_id"], "full")


def apply_dates(spark: SparkSession, claims: DataFrame, deputies: DataFrame, dates: list[str], folder: str) -> DataFrame:
    """Bring the logs in ``folder`` up to date with both histories; return the log of gold rows.

    ``dates`` are all ingestion dates so far. Those up to the last one applied are
    skipped, so a rerun changes nothing. Histories must only have changed after that
    date; use a new folder where older batches were replaced.
    """
    months = HistoryStore(spark, f"{folder}/deputy_months", MONTH_LOG)
    rows = HistoryStore(spark, f"{folder}/gold_rows", GOLD_LOG)
    applied = rows.latest_generation()
    pending = sorted(d for d in set(dates) if applied is None or d > applied)
    if not pending:
        return rows.everything()
    steps = spark.createDataFrame(list(zip(pending, [applied, *pending])), "changed_on string, before string")
    steps = steps.select(F.col("changed_on").cast("date"), F.col("before").cast("date"))
    parties = party_changes(deputies, steps)
    changes = claim_changes(claims, F.lit(applied or "0001-01-01").cast("timestamp"))
    switches = parties.where(~F.col("now").eqNullSafe(F.col("earlier"))).select("changed_on", "deputy_id")

    earlier = months.everything().where(F.col("changed_on") <= F.lit(applied).cast("date"))
    touched = changes.select("deputy_id").unionByName(switches.select("deputy_id")).distinct()
    last = F.max_by(F.struct("amount", "claims"), "changed_on").alias("last")
    stored = earlier.join(touched, "deputy_id", "left_semi").groupBy(*MONTH).agg(last).select(
        F.lit(None).cast("date").alias("changed_on"), *MONTH, "last.*", F.lit(0).cast(_SUM).alias("new_claims")
    )
    known = changes.unionByName(stored)
    moved = switches.join(known.select(*MONTH).distinct(), "deputy_id").select(
        "changed_on", *MONTH, *(F.lit(0).alias(n) for n in ("amount", "claims", "new_claims"))
    )
    # The stored state has no date and so comes first.
    measures = ["amount", "claims", "new_claims"]
    points = known.unionByName(moved).groupBy("changed_on", *MONTH).agg(*(F.sum(m).alias(m) for m in measures))
    so_far = Window.partitionBy(*MONTH).orderBy("changed_on").rowsBetween(Window.unboundedPreceding, 0)
    points = points.withColumns({"amount_after": F.sum("amount").over(so_far), "claims_after": F.sum("claims").over(so_far)}).where("changed_on is not null")
    changed_months = points.where("amount <> 0 or claims <> 0").select(
        "changed_on", *MONTH, F.col("amount_after").cast(_SUM).alias("amount"), F.col("claims_after").alias("claims")
    )
    months.publish(changed_months, pending[-1])

    def part(party: str, sign: int, amount, claims, new) -> F.Column:
        counted = F.when(claims > 0, sign).otherwise(0)
        return F.struct(F.col(party).alias("party"), (sign * amount).alias("total"), counted.alias("deputies"), new.alias("new_claims"))

    before = part("earlier", -1, F.col("amount_after") - F.col("amount"), F.col("claims_after") - F.col("claims"), F.col("new_claims") * 0)
    after = part("now", 1, F.col("amount_after"), F.col("claims_after"), F.col("new_claims"))
    shifts = points.join(parties, ["changed_on", "deputy_id"]).select("changed_on", "year", "month", F.inline(F.array(before, after)))
    named = shifts.where("party is not null").select(
        "changed_on", F.col("party.siglaPartido").alias("party_initials"), F.col("party.siglaUf").alias("state_initials"),
        "month", "year", "total", "deputies", "new_claims",
    )
    standing = gold_after(rows.everything()).select(
        F.lit(None).cast("date").alias("changed_on"), *GOLD_ROW, F.col("total_amount").alias("total"),
        F.col("total_deputies").alias("deputies"), F.lit(0).alias("new_claims"),
    )
    steps_of = named.unionByName(standing).groupBy("changed_on", *GOLD_ROW).agg(*(F.sum(m).alias(m) for m in ("total", "deputies", "new_claims")))
    so_far = Window.partitionBy(*GOLD_ROW).orderBy("changed_on").rowsBetween(Window.unboundedPreceding, 0)
    logged = steps_of.withColumns({"total_after": F.sum("total").over(so_far), "deputies_after": F.sum("deputies").over(so_far)})
    logged = logged.where("changed_on is not null and (total <> 0 or deputies <> 0)").withColumns(
        {"total_before": F.col("total_after") - F.col("total"), "deputies_before": F.col("deputies_after") - F.col("deputies"), "moved": F.col("total") - F.col("new_claims")}
    )
    rows.publish(logged.select(*(F.col(f.name).cast(f.dataType) for f in GOLD_LOG)), pending[-1])
    return rows.everything()


def gold_after(log: DataFrame, date: str | None = None) -> DataFrame:
    """The gold table as it stood after ``date`` (default: the last one applied)."""
    seen = log if date is None else log.where(F.col("changed_on") <= F.lit(date).cast("date"))
    last = F.max_by(F.struct(F.col("total_after").alias("total_amount"), F.col("deputies_after").alias("total_deputies")), "changed_on")
    rows = seen.groupBy(*GOLD_ROW).agg(last.alias("last")).select(*GOLD_ROW, "last.*").where("total_deputies > 0")
    average = F.col("total_amount").cast("double") / F.col("total_deputies")
    return rows.withColumn("avg_amount_per_deputy", average).select(*gold.AGG_PARTY_EXPENSES)


def gold_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a gold row, by date: how far new claims and moving deputies caused it.

    The logs are kept for the landed files as they are; other files start new ones.
    """
    use_utc(spark)
    names = ("roster_batches", "claim_batches", "deputy_history")
    paths = [tables.table_path(root, n) for n in names]
    folder = dataset_folder(spark, root, "gold_upkeep", input_mark(spark, paths))
    landed = [tables.read_table(spark, root, n) for n in names[:2]]
    dates = landed[0].select(snapshots.batch_date(landed[0]).alias("d")).union(landed[1].select(snapshots.batch_date(landed[1])))
    days = [r.d for r in dates.distinct().collect()]
    claims, deputies = snapshots.stored_claim_history(spark, root), snapshots.stored_deputy_history(spark, root)
    with sized_shuffles(spark, paths):
        return apply_dates(spark, claims, deputies, days, folder)
