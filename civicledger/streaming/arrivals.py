"""Streams over feeds that don't arrive in step.

``claims_with_deputies`` matches claims with their deputies although the two
feeds land independently. ``late_batches`` counts new claims while batches
arrive out of order.

Both keep their state in tables that only grow: a trigger writes the claims,
deputies and decisions that are new in it, and nothing it wrote before. Tables
are published under the trigger's epoch and the result comes last, so a trigger
that was cut off is worked out again from the state before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicledger import schemas
from civicledger.plans import snapshots
from civicledger.sources.history_store import HistoryStore
from civicledger.streaming.monitors import LateBatchError, _epoch_name, landed_feed, run_feed

DAYS_TO_WAIT = 3
DAYS_LATE = 2

CLAIM_ARRIVALS = T.StructType().add("id", "string").add("idDeputado", "string").add("landed", "date")
DEPUTY_ARRIVALS = T.StructType().add("idDeputado", "string").add("deputy_landed", "date")
DECISIONS = T.StructType(CLAIM_ARRIVALS.fields + [T.StructField("deputy_landed", T.DateType()), T.StructField("outcome", T.StringType())])
FEED_DATES = T.StructType().add("feed", "string").add("newest", "date")

SEEN_IDS = T.StructType().add("id", "string")
LATE_ROWS = T.StructType(schemas.CLAIMS.fields + SEEN_IDS.fields)
ARRIVAL_COUNTS = (
    T.StructType().add("year", "string").add("month", "string").add("day", "string")
    .add("too_late", "boolean").add("rows", "long").add("new_claims", "long")
)


def _landed_on(df: DataFrame) -> F.Column:
    return F.to_date(snapshots.batch_date(df))


def claims_with_deputies(
    spark: SparkSession,
    claims: str,
    roster: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``(id, idDeputado, landed, deputy_landed, outcome)``: every claim whose deputy is decided.

    A claim is ``matched`` if its deputy was on the roster at most ``DAYS_TO_WAIT``
    days after the claim first landed. It is an ``orphan`` once both feeds are
    past that limit. Until then it waits, over restarts too. A decision is final.
    Each of the landing folders ``claims`` and ``roster`` fills in date order.
    """
    store = {
        name: HistoryStore(spark, f"{state_root}/{name}", schema)
        for name, schema in (
            ("arrived", CLAIM_ARRIVALS), ("deputies", DEPUTY_ARRIVALS), ("dates", FEED_DATES),
            ("waiting", CLAIM_ARRIVALS), ("decided", DECISIONS),
        )
    }
    claim_rows = landed_feed(spark, claims, schemas.CLAIMS, max_files_per_trigger)
    roster_rows = landed_feed(spark, roster, schemas.ROSTER, max_files_per_trigger)
    # Every batch sends all claims again, so ids are most of what is shuffled: as bytes they take half of their text.
    feed = claim_rows.select(
        F.lit("claims").alias("feed"), F.unhex(snapshots.claim_id()).alias("id"), "idDeputado", _landed_on(claim_rows).alias("landed")
    ).unionByName(
        roster_rows.select(
            F.lit("roster").alias("feed"), F.lit(None).cast("binary").alias("id"), F.col("id").alias("idDeputado"), _landed_on(roster_rows).alias("landed")
        )
    )

    def update(epoch: int, batch: DataFrame) -> None:
        name = _epoch_name(epoch)
        if batch.isEmpty() or store["decided"].has_generation(name):
            return
        before = store["decided"].latest_generation(before=name)
        earlier = {} if before is None else {r["feed"]: r["newest"] for r in store["dates"].read(before).collect()}
        newest = dict(earlier)
        for r in batch.groupBy("feed").agg(F.min("landed").alias("first"), F.max("landed").alias("last")).collect():
            if r["feed"] in earlier and r["first"] < earlier[r["feed"]]:
                raise LateBatchError(f"{r['feed']} of {r['first']} arrived after {earlier[r['feed']]}")
            newest[r["feed"]] = r["last"]
        store["dates"].publish(spark.createDataFrame(list(newest.items()), FEED_DATES).coalesce(1), name)

        deputies = batch.where("feed = 'roster'").groupBy("idDeputado").agg(F.min("landed").alias("deputy_landed"))
        known = store["deputies"].everything(before=name)
        known = known.unionByName(store["deputies"].publish(deputies.join(known, "idDeputado", "left_anti"), name))
        sent = batch.where("feed = 'claims'").groupBy("id").agg(F.min("idDeputado").alias("idDeputado"), F.min("landed").alias("landed"))
        arrived = store["arrived"].everything(before=name).select(F.unhex("id").alias("id"))
        new = sent.join(arrived, "id", "left_anti").withColumn("id", F.lower(F.hex("id")))
        waiting = store["arrived"].publish(new, name)
        if before is not None:
            waiting = waiting.unionByName(store["waiting"].read(before))

        limit = F.date_add("landed", DAYS_TO_WAIT)
        both_past = limit < F.lit(min(newest.values())) if len(newest) == 2 else F.lit(False)
        in_time = F.coalesce(F.col("deputy_landed") <= limit, F.lit(False))
        # One row per deputy is small, while one deputy may have many of the claims.
        judged = waiting.join(F.broadcast(known), "idDeputado", "left").select(
            *CLAIM_ARRIVALS.names,
            F.when(in_time, F.col("deputy_landed")).alias("deputy_landed"),
            F.when(in_time, "matched").when(both_past, "orphan").alias("outcome"),
        )
        store["waiting"].publish(judged.where("outcome is null"), name)
        store["decided"].publish(judged.where("outcome is not null"), name)

    run_feed(feed, store["decided"], checkpoint, update, [claims, roster])
    return store["decided"].everything()


def late_batches(
    spark: SparkSession,
    source: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``(year, month, day, too_late, rows, new_claims)``: what each landed date brought when it arrived.

    Dates arrive in the order in which their files were written (at the same
    moment: in date order). One that is more than ``DAYS_LATE`` days older than a
    date ahead of it is too late: its rows go to a table of their own
    (``too_late_rows``) and its claims don't count as seen. ``new_claims`` are the
    distinct claims in no timely batch that arrived ahead.
    """
    seen = HistoryStore(spark, f"{state_root}/seen", SEEN_IDS)
    late = HistoryStore(spark, f"{state_root}/too_late", LATE_ROWS)
    counts = HistoryStore(spark, f"{state_root}/counts", ARRIVAL_COUNTS)
    parts = schemas.DATE_PARTS
    feed = landed_feed(spark, source, schemas.CLAIMS, max_files_per_trigger)
    feed = feed.select("*", F.col("_metadata.file_modification_time").alias("_written"), snapshots.claim_id().alias("id"))

    def update(epoch: int, batch: DataFrame) -> None:
        name = _epoch_name(epoch)
        if batch.isEmpty() or counts.has_generation(name):
            return
        earlier = counts.everything(before=name)
        newest = earlier.select(F.max(_landed_on(earlier))).first()[0]
        # One row per landed date: the window over all of them is small.
        dates = batch.groupBy(*parts).agg(F.min("_written").alias("_written"))
        place = F.struct("_written", *parts)
        ahead = F.max(_landed_on(dates)).over(Window.orderBy(place).rowsBetween(Window.unboundedPreceding, -1))
        dates = dates.withColumn("_ahead", F.greatest(ahead, F.lit(newest).cast("date")))
        # A date that began in an earlier trigger stays what it was then.
        begun = earlier.groupBy(*parts).agg(F.max("too_late").alias("_was"))
        dates = dates.join(begun, list(parts), "left").select(
            *parts, place.alias("place"),
            F.coalesce("_was", F.date_add(_landed_on(dates), DAYS_LATE) < F.col("_ahead"), F.lit(False)).alias("too_late"),
        )
        per_claim = batch.groupBy(*parts, "id").agg(F.count(F.lit(1)).alias("rows")).join(F.broadcast(dates), list(parts))
        first = F.min(F.when(~F.col("too_late"), F.col("place"))).over(Window.partitionBy("id"))
        per_claim = per_claim.withColumn("new", F.coalesce(first >= F.col("place"), F.lit(True)))
        known = seen.everything(before=name).withColumn("_seen", F.lit(True))
        part_of_late = late.everything(before=name).select(*parts, "id").distinct().withColumn("_again", F.lit(True))
        per_claim = per_claim.join(known, "id", "left").join(part_of_late, [*parts, "id"], "left").withColumn(
            "new", F.col("new") & F.col("_seen").isNull() & F.col("_again").isNull()
        ).persist()
        try:
            late.publish(batch.join(F.broadcast(dates.where("too_late")), list(parts), "left_semi"), name)
            seen.publish(per_claim.where("new and not too_late"), name)
            totals = per_claim.groupBy(*parts, "too_late").agg(F.sum("rows").alias("rows"), F.count_if("new").alias("new_claims"))
            counts.publish(totals, name)
        finally:
            per_claim.unpersist()

    run_feed(feed, counts, checkpoint, update, [source])
    return counts.everything().groupBy(*parts, "too_late").agg(F.sum("rows").alias("rows"), F.sum("new_claims").alias("new_claims"))


def too_late_rows(spark: SparkSession, state_root: str) -> DataFrame:
    """The landed rows that ``late_batches`` set aside because their date came too late."""
    return HistoryStore(spark, f"{state_root}/too_late", LATE_ROWS).everything().select(*schemas.names(schemas.CLAIMS))
