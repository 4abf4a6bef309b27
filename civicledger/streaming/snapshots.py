"""Keeping the type-2 histories current from a stream of landed batches.

The stream is the landing folder of one entity (``year=/month=/day=``
partitions). Spark's file source reads only files it has not seen, and its
checkpoint records which files each micro-batch took. ``foreachBatch`` folds a
micro-batch into the stored history and publishes the result once, named by its
last date. The history after any earlier date is that result cut back to it.

A micro-batch may bring further files of a date already applied, an older date,
or, after a restart, files it has applied before. The history is then cut back
to before the earliest of these dates, and the landing folder's batches from
there on are folded in again. So the result depends on what has landed, not on
how it was grouped into triggers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicledger import schemas
from civicledger.plans import snapshots
from civicledger.sources.history_store import HistoryStore
from civicledger.sources.inputs import sized_shuffles

Fold = Callable[[DataFrame | None, DataFrame], DataFrame]


def batch_dates(batch: DataFrame) -> list[str]:
    """Distinct ingestion dates of one micro-batch, ascending (a handful of values)."""
    rows = batch.select(snapshots.batch_date(batch).alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows)


def apply_batch(
    batch: DataFrame,
    landed: Callable[[], DataFrame],
    store: HistoryStore,
    fold: Fold,
    initial: DataFrame | None = None,
) -> None:
    """Bring the stored history up to date with one micro-batch.

    Dates that ``initial`` covers are skipped. ``landed`` reads the whole landing folder.
    """
    keep = (lambda df: df) if initial is None else (lambda df: snapshots.later_than(df, initial))
    rows = keep(batch)
    dates = batch_dates(rows)
    if not dates:
        return
    newest = store.latest_generation()
    state = initial if newest is None else store.read(newest)
    if newest is not None and dates[0] <= newest:
        state = snapshots.history_before(state, dates[0])
        rows = keep(landed())
        rows = rows.where(snapshots.batch_date(rows).between(dates[0], max(newest, dates[-1])))
    store.publish(fold(state, rows), max(newest or "", dates[-1]))


def run_fold_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    store: HistoryStore,
    checkpoint: str,
    fold: Fold,
    initial: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every batch landed under ``source`` so far, then stop.

    ``trigger(availableNow=True)`` takes what has landed, in micro-batches of
    at most ``max_files_per_trigger`` files, and ends; a scheduler reruns it
    after each landing. Progress lives in ``checkpoint``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.json(source)

    def process(batch: DataFrame, _epoch: int) -> None:
        with sized_shuffles(batch.sparkSession, [source]), sized_shuffles(spark, [source]):
            apply_batch(batch, lambda: spark.read.schema(schema).json(source), store, fold, initial)

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def claims_history_stream(
    spark: SparkSession,
    source: str,
    history_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold landed claim batches into the claims history; return the final history."""
    store = HistoryStore(spark, history_root, schemas.CLAIM_HISTORY)
    run_fold_stream(
        spark,
        source,
        schemas.CLAIMS,
        store,
        checkpoint,
        snapshots.fold_claim_history,
        None,
        max_files_per_trigger,
    )
    return store.latest()


def deputy_history_stream(
    spark: SparkSession,
    source: str,
    initial: DataFrame,
    history_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold landed roster batches into a stored deputy history, starting from
    ``initial``; return the final history."""
    store = HistoryStore(spark, history_root, schemas.DEPUTY_HISTORY)
    run_fold_stream(
        spark,
        source,
        schemas.ROSTER,
        store,
        checkpoint,
        snapshots.fold_deputy_history,
        initial,
        max_files_per_trigger,
    )
    latest = store.latest()
    return initial if latest is None else latest

