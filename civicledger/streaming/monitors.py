"""Streaming monitors over landed claim batches.

Each monitor keeps its state as a table versioned per micro-batch: epoch
``n`` reads the state published by the newest epoch before ``n``, folds its
rows in with DataFrame operations and publishes the result as epoch ``n``.
The file source's checkpoint records which files each epoch took, so after a
restart a replayed epoch recomputes the same state from the same inputs,
and an epoch already published is skipped: no batch is lost or counted
twice, whatever the grouping of dates into triggers.

State generations are named by epoch, so a state folder belongs to one
checkpoint folder: reuse both together, or start both afresh.

Batches arrive in date order, and a date may be split over several
micro-batches. Only the newest date can still grow, so per-date distinct
counts keep the keys of that one date only, and a date older than one
already seen stops the monitor rather than give a wrong count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicledger import schemas
from civicledger.operators.dedup import ascending_nulls_last, first_per_key
from civicledger.plans import snapshots
from civicledger.plans.gold import TOTAL
from civicledger.session import setting
from civicledger.sources.history_store import HistoryStore
from civicledger.sources.inputs import PARTITION_BYTES, sized_shuffles

FIRST_SEEN = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("idDeputado", T.StringType()),
        T.StructField("first_seen", T.DateType()),
        T.StructField("last_seen", T.DateType()),
        T.StructField("batches", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)

DAILY_COUNTS = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("deputies", T.LongType()),
        T.StructField("claims", T.LongType()),
        T.StructField("gross_sum", T.DecimalType(28, 2)),
    ]
)

OPEN_DATE_KEYS = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("key", T.StringType()),
    ]
)

LATEST_CLAIMS = T.StructType(schemas.CLAIMS.fields + [T.StructField("id", T.StringType())])

# Columns that counting claims takes.
COUNTED = [*schemas.CLAIM_KEY_FIELDS, *schemas.DATE_PARTS]

CLAIM_REST = [
    c
    for c in schemas.names(schemas.CLAIMS)
    if c not in (*schemas.CLAIM_KEY_FIELDS, *schemas.DATE_PARTS)
]


class LateBatchError(RuntimeError):
    """A landed date arrived after a later date had been applied."""


def _epoch_name(epoch: int) -> str:
    return f"{epoch:012d}"


def _max_date(df: DataFrame) -> str | None:
    return df.select(F.max(snapshots.batch_date(df))).first()[0]


def _check_order(state_max: str | None, batch: DataFrame) -> None:
    """Stop on a date older than the newest date already folded in."""
    if state_max is None:
        return
    oldest = batch.select(F.min(snapshots.batch_date(batch))).first()[0]
    if oldest is not None and oldest < state_max:
        raise LateBatchError(f"batch {oldest} arrived after {state_max}")


class CheckpointMismatch(RuntimeError):
    """A state folder was opened with another checkpoint than its own."""


def _pair_state_with_checkpoint(spark: SparkSession, state_root: str, checkpoint: str) -> None:
    """Record the checkpoint a state folder belongs to, or check it is the same.

    Epoch numbers restart with a new checkpoint, so state named by epoch must
    never be read with another checkpoint's epochs.
    """
    marker = state_root.rstrip("/") + "/_checkpoint"
    schema = "checkpoint string"
    try:
        row = spark.read.schema(schema).json(marker).first()
    except AnalysisException:
        row = None
    if row is None:
        spark.createDataFrame([(checkpoint,)], schema).coalesce(1).write.mode("errorifexists").json(marker)
    elif row["checkpoint"] != checkpoint:
        raise CheckpointMismatch(f"{state_root} belongs to {row['checkpoint']}, not {checkpoint}")


def run_stateful_stream(
    spark: SparkSession,
    source: str,
    store: HistoryStore,
    checkpoint: str,
    update: Callable[[int, DataFrame], None],
    max_files_per_trigger: int | None = None,
    columns: list[str] | None = None,
) -> None:
    """Run ``update(epoch, batch)`` on every micro-batch of claims landed so far, then stop.

    ``columns`` are those that the update reads (default: all).
    """
    feed = landed_feed(spark, source, schemas.CLAIMS, max_files_per_trigger)
    run_feed(feed.select(*(columns or ["*"])), store, checkpoint, update, [source])


def landed_feed(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The stream of batches landed under ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(source)


def run_feed(
    feed: DataFrame, store: HistoryStore, checkpoint: str, update: Callable[[int, DataFrame], None], sources: list[str]
) -> None:
    """Run ``update(epoch, batch)`` on every micro-batch that ``feed`` has now, then stop.

    ``sources`` are the landing folders behind the feed.
    """
    _pair_state_with_checkpoint(feed.sparkSession, store.root, checkpoint)

    def process(batch: DataFrame, epoch: int) -> None:
        # The update reads its micro-batch several times; parse the files once.
        batch = batch.persist()
        try:
            # The stream has a session of its own; plans that start from stored state run in the store's.
            with sized_shuffles(batch.sparkSession, sources), sized_shuffles(store.spark, sources):
                update(epoch, batch)
        finally:
            batch.unpersist()

    # Updates sort rows in the task that read them, so a task must not read more than it can sort in memory.
    with setting(feed.sparkSession, "spark.sql.files.maxPartitionBytes", PARTITION_BYTES):
        query = (
            feed.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def fold_first_seen(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Per claim id: first and last ingestion date, dates holding it, rows."""
    rows = batch.withColumn("id", snapshots.claim_id()).withColumn(
        "d", F.to_date(snapshots.batch_date(batch))
    )
    per_date = rows.groupBy("id", "d").agg(
        F.min("idDeputado").alias("idDeputado"), F.count(F.lit(1)).alias("n")
    )
    per_id = per_date.groupBy("id").agg(
        F.min("idDeputado").alias("b_dep"),
        F.min("d").alias("b_first"),
        F.max("d").alias("b_last"),
        F.count(F.lit(1)).alias("b_dates"),
        F.sum("n").alias("b_rows"),
    )
    if state is None:
        return per_id.select(
            "id",
            F.col("b_dep").alias("idDeputado"),
            F.col("b_first").alias("first_seen"),
            F.col("b_last").alias("last_seen"),
            F.col("b_dates").alias("batches"),
            F.col("b_rows").alias("rows"),
        )
    merged = state.join(per_id, "id", "full_outer")
    # Dates arrive in order, so a date already counted for an id can only be
    # its last seen date, split over two micro-batches.
    repeat = F.when(F.col("last_seen") == F.col("b_first"), 1).otherwise(0)
    return merged.select(
        "id",
        F.coalesce("idDeputado", "b_dep").alias("idDeputado"),
        F.least("first_seen", "b_first").alias("first_seen"),
        F.greatest("last_seen", "b_last").alias("last_seen"),
        (F.coalesce("batches", F.lit(0)) + F.coalesce("b_dates", F.lit(0)) - repeat)
        .cast("bigint")
        .alias("batches"),
        (F.coalesce("rows", F.lit(0)) + F.coalesce("b_rows", F.lit(0))).cast("bigint").alias("rows"),
    )


def first_seen_claims(
    spark: SparkSession,
    source: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Track when each claim id was first and last sent and how often."""
    store = HistoryStore(spark, state_root, FIRST_SEEN)

    def update(epoch: int, batch: DataFrame) -> None:
        name = _epoch_name(epoch)
        if batch.isEmpty() or store.has_generation(name):
            return
        previous = store.latest_generation(before=name)
        state = store.read(previous) if previous is not None else None
        if state is not None:
            newest = state.select(F.max("last_seen")).first()[0]
            _check_order(None if newest is None else newest.isoformat(), batch)
        store.publish(fold_first_seen(state, batch), name)

    run_stateful_stream(spark, source, store, checkpoint, update, max_files_per_trigger, COUNTED)
    return store.latest()


def fold_daily_counts(
    counts: DataFrame | None, keys: DataFrame | None, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """New per-date counters and the distinct keys of the newest date."""
    dated = batch.withColumn("id", snapshots.claim_id())
    parts = schemas.DATE_PARTS
    plain = dated.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("valorDocumento").cast(TOTAL).alias("gross_sum")
    )
    batch_keys = (
        dated.select(*parts, F.lit("deputy").alias("kind"), F.col("idDeputado").alias("key"))
        .unionByName(dated.select(*parts, F.lit("claim").alias("kind"), F.col("id").alias("key")))
        .where(F.col("key").isNotNull())
        .distinct()
    )
    fresh = batch_keys if keys is None else batch_keys.join(keys, [*parts, "kind", "key"], "left_anti")
    distinct_new = fresh.groupBy(*parts).agg(
        F.sum(F.when(F.col("kind") == "deputy", 1).otherwise(0)).cast("bigint").alias("deputies"),
        F.sum(F.when(F.col("kind") == "claim", 1).otherwise(0)).cast("bigint").alias("claims"),
    )
    delta = plain.join(distinct_new, parts, "left").select(
        *parts,
        "rows",
        F.coalesce("deputies", F.lit(0)).cast("bigint").alias("deputies"),
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        "gross_sum",
    )
    if counts is None:
        new_counts = delta
    else:
        d = delta.select(
            *parts,
            *(F.col(c).alias(f"d_{c}") for c in ("rows", "deputies", "claims", "gross_sum")),
        )
        joined = counts.join(d, parts, "full_outer")

        def add(c: str) -> F.Column:
            return F.when(F.col(c).isNull(), F.col(f"d_{c}")).when(
                F.col(f"d_{c}").isNull(), F.col(c)
            ).otherwise(F.col(c) + F.col(f"d_{c}"))

        new_counts = joined.select(
            *parts,
            add("rows").cast("bigint").alias("rows"),
            add("deputies").cast("bigint").alias("deputies"),
            add("claims").cast("bigint").alias("claims"),
            add("gross_sum").cast(TOTAL).alias("gross_sum"),
        )
    # Dates arrive in order, so only the batch's newest date can grow later.
    top = batch.select(F.max(snapshots.batch_date(batch))).first()[0]
    newest = F.concat_ws("-", *parts) == F.lit(top)
    kept = fresh.where(newest)
    if keys is not None:
        kept = keys.where(newest).unionByName(kept)
    return new_counts, kept


def daily_landing_counts(
    spark: SparkSession,
    source: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per landed date: rows, distinct deputies, distinct claims, gross sent."""
    counts_store = HistoryStore(spark, state_root + "/counts", DAILY_COUNTS)
    keys_store = HistoryStore(spark, state_root + "/open_date_keys", OPEN_DATE_KEYS)

    def update(epoch: int, batch: DataFrame) -> None:
        name = _epoch_name(epoch)
        if batch.isEmpty() or counts_store.has_generation(name):
            return
        previous = counts_store.latest_generation(before=name)
        counts = counts_store.read(previous) if previous is not None else None
        keys = keys_store.read(previous) if previous is not None else None
        if counts is not None:
            _check_order(_max_date(counts), batch)
        new_counts, new_keys = fold_daily_counts(counts, keys, batch)
        # Keys first: the counts generation is the commit of the epoch.
        keys_store.publish(new_keys, name)
        counts_store.publish(new_counts, name)

    run_stateful_stream(spark, source, counts_store, checkpoint, update, max_files_per_trigger, COUNTED)
    return counts_store.latest()


def fold_latest_claims(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Latest raw row per claim id: newest date, then the snapshot's tie rule."""
    rows = batch.withColumn("id", snapshots.claim_id()).select(*schemas.names(LATEST_CLAIMS))
    if state is not None:
        rows = state.unionByName(rows)
    order = [F.col(c).desc() for c in schemas.DATE_PARTS] + ascending_nulls_last(CLAIM_REST)
    return first_per_key(rows, ["id"], order)


def deputy_totals(latest: DataFrame) -> DataFrame:
    """Per deputy: distinct claims and the sums of their current amounts."""
    return latest.groupBy("idDeputado").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("valorDocumento").cast(TOTAL).alias("gross_total"),
        F.sum("valorLiquido").cast(TOTAL).alias("net_total"),
    )


def deputy_claim_totals(
    spark: SparkSession,
    source: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-deputy totals over the latest state of each claim, upserted per batch."""
    store = HistoryStore(spark, state_root, LATEST_CLAIMS)

    def update(epoch: int, batch: DataFrame) -> None:
        name = _epoch_name(epoch)
        if batch.isEmpty() or store.has_generation(name):
            return
        previous = store.latest_generation(before=name)
        state = store.read(previous) if previous is not None else None
        if state is not None:
            _check_order(_max_date(state), batch)
        store.publish(fold_latest_claims(state, batch), name)

    run_stateful_stream(spark, source, store, checkpoint, update, max_files_per_trigger)
    latest = store.latest()
    return deputy_totals(latest)
