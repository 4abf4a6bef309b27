"""Type-2 histories of deputies and expense claims.

Deputies are keyed by their text id and tracked on name, party, state and
photo. Claims are keyed by a hash of five claim fields and tracked on gross
amount, net amount and type; since two of those are also key fields, only a
net-amount change makes a new version, while a corrected gross amount or type
makes a new claim id and the old one stays open.

Each landed batch is a full re-fetch. Ingestion dates are applied in
ascending order with ``run_ts`` at midnight UTC of the date, and a date's
source holds one row per key: the first by the other columns ascending,
NULLs last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger import schemas
from civicledger.functions import key_text, run_ts_of, surrogate_key
from civicledger.operators import scd2
from civicledger.operators.dedup import ascending_nulls_last, first_per_key
from civicledger.session import dataset_folder, use_utc, write_table
from civicledger.sources import tables
from civicledger.sources.history_store import HistoryStore
from civicledger.sources.inputs import first_change, input_files, input_mark, sized_shuffles

ROSTER_COLUMNS = schemas.names(schemas.ROSTER)
CLAIM_COLUMNS = schemas.names(schemas.CLAIMS)
CLAIM_HISTORY_COLUMNS = CLAIM_COLUMNS + ["id"]


def batch_date(df: DataFrame) -> Column:
    """Ingestion date of a landed row as ``yyyy-MM-dd`` text."""
    return F.concat_ws("-", "year", "month", "day")


def with_run_ts(df: DataFrame) -> DataFrame:
    return df.withColumn(scd2.RUN_TS, run_ts_of(F.col("year"), F.col("month"), F.col("day")))


def claim_id() -> Column:
    """Hashed claim id over the five claim key fields of a landed claims row."""
    return surrogate_key(
        *(key_text(F.col(c), schemas.CLAIMS[c].dataType) for c in schemas.CLAIM_KEY_FIELDS)
    )


def deputy_daily_source(roster: DataFrame) -> DataFrame:
    """One roster row per (id, ingestion date) with its ``_run_ts``.

    Hash-partitioning on the id once serves both the per-date dedup window and
    the history window, and ordering the dedup by run time first leaves the
    rows sorted as the history window needs: one shuffle and one sort.
    """
    others = [c for c in ROSTER_COLUMNS if c not in ("id", *schemas.DATE_PARTS)]
    keyed = with_run_ts(roster.where(F.col("id").isNotNull())).repartition("id")
    return first_per_key(keyed, ["id", scd2.RUN_TS], ascending_nulls_last(others))


def claim_daily_source(claims: DataFrame) -> DataFrame:
    """One claims row per (claim id, ingestion date) with its ``_run_ts``.

    Claim ids are MD5 hashes, so partitioning on them spreads even a deputy or
    supplier that carries a large share of the rows evenly over the tasks.
    """
    others = [c for c in CLAIM_COLUMNS if c not in (*schemas.CLAIM_KEY_FIELDS, *schemas.DATE_PARTS)]
    keyed = with_run_ts(claims.withColumn("id", claim_id())).repartition("id")
    return first_per_key(keyed, ["id", scd2.RUN_TS], ascending_nulls_last(others))


def build_deputy_history(roster: DataFrame) -> DataFrame:
    """Deputy history from all landed roster batches, from scratch."""
    return scd2.fold(
        None, deputy_daily_source(roster), "id", schemas.DEPUTY_TRACKED, ROSTER_COLUMNS
    )


def resume_deputy_history(history: DataFrame, roster: DataFrame) -> DataFrame:
    """Fold the roster batches landed after ``history`` into it.

    Only dates later than every ``valid_from`` and ``valid_to`` of the history
    are applied, so applying the same batches twice gives the same history.
    """
    return scd2.fold(
        history,
        deputy_daily_source(later_than(roster, history)),
        "id",
        schemas.DEPUTY_TRACKED,
        ROSTER_COLUMNS,
    )


def build_claim_history(claims: DataFrame) -> DataFrame:
    """Claims history from all landed claim batches, from scratch."""
    return scd2.fold(
        None, claim_daily_source(claims), "id", schemas.CLAIM_TRACKED, CLAIM_HISTORY_COLUMNS
    )


def fold_claim_history(history: DataFrame | None, claims: DataFrame) -> DataFrame:
    """Fold claim batches later than ``history`` into it (all batches if None)."""
    if history is None:
        return build_claim_history(claims)
    return scd2.fold(
        history, claim_daily_source(claims), "id", schemas.CLAIM_TRACKED, CLAIM_HISTORY_COLUMNS
    )


def fold_deputy_history(history: DataFrame | None, roster: DataFrame) -> DataFrame:
    """Fold roster batches later than ``history`` into it (all batches if None)."""
    if history is None:
        return build_deputy_history(roster)
    return scd2.fold(
        history, deputy_daily_source(roster), "id", schemas.DEPUTY_TRACKED, ROSTER_COLUMNS
    )


def later_than(batches: DataFrame, history: DataFrame) -> DataFrame:
    """Batches of dates after every ``valid_from`` and ``valid_to`` of ``history``."""
    last = history.select(F.coalesce(scd2.last_applied(history), scd2.epoch_start())).scalar()
    return with_run_ts(batches).where(F.col(scd2.RUN_TS) > last).drop(scd2.RUN_TS)


def history_before(history: DataFrame, date: str) -> DataFrame:
    """The history as the last run before ``date`` left it."""
    run = F.lit(date).cast("timestamp")
    return scd2.history_as_of(history, run - F.expr("interval 1 microsecond"))


def current_history(
    store: HistoryStore, root: str, batches: DataFrame, fold, initial: DataFrame | None = None, names: tuple[str, ...] = ()
) -> DataFrame:
    """The stored history, brought up to date with its input.

    ``names`` are the tables under ``root`` that the history derives from. If
    none of their files changed since the last write, that is read back. If some
    did, the history is cut back to before the earliest date they hold, and the
    batches from there on are folded in again. A change to ``initial``, the
    history to start from, rebuilds everything.
    """
    spark = store.spark
    paths = [tables.table_path(root, n) for n in names]
    inputs = input_mark(spark, paths)
    known = store.newest_write()
    if known is not None and known.inputs == inputs:
        return store.read(known.generation)
    files = input_files(batches, batch_date(batches))
    if initial is not None:
        files = files.unionByName(input_files(initial, F.lit("")))
    files_path = f"{store.root}/inputs/{uuid.uuid4().hex}"
    files = write_table(files, files_path)
    newest = files.agg(F.max("last_date")).first()[0] or ""
    state, todo = initial, batches if initial is None else later_than(batches, initial)
    if known is not None and known.files is not None:
        changed = first_change(spark.read.schema(files.schema).parquet(known.files), files)
        covered = initial is not None and later_than(batches, initial).where(batch_date(batches) < (changed or "")).isEmpty()
        if changed and not covered:
            state = history_before(store.read(known.generation), changed)
            todo = todo.where(batch_date(todo) >= changed)
    with sized_shuffles(spark, paths):
        return store.publish(fold(state, todo), newest, inputs, files_path)


def deputy_store(spark: SparkSession, root: str, name: str = "deputy_history") -> HistoryStore:
    return HistoryStore(spark, dataset_folder(spark, root, name), schemas.DEPUTY_HISTORY)


def claim_store(spark: SparkSession, root: str, name: str = "claim_history") -> HistoryStore:
    return HistoryStore(spark, dataset_folder(spark, root, name), schemas.CLAIM_HISTORY)


def stored_deputy_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored deputy history continued with every roster batch landed since."""
    return current_history(
        deputy_store(spark, root),
        root,
        tables.roster_batches(spark, root),
        fold_deputy_history,
        tables.deputy_history(spark, root),
        ("roster_batches", "deputy_history"),
    )


def stored_claim_history(spark: SparkSession, root: str) -> DataFrame:
    """The claims history over every landed claims batch."""
    return current_history(
        claim_store(spark, root), root, tables.claim_batches(spark, root), fold_claim_history, names=("claim_batches",)
    )


def snapshot_deputies(spark: SparkSession, root: str) -> DataFrame:
    """Build the deputy history from every landed roster batch and store it."""
    use_utc(spark)
    return current_history(
        deputy_store(spark, root, "deputy_history_rebuilt"),
        root,
        tables.roster_batches(spark, root),
        fold_deputy_history,
        names=("roster_batches",),
    )


def snapshot_deputies_resume(spark: SparkSession, root: str) -> DataFrame:
    """Continue the stored deputy history with the roster batches landed since."""
    use_utc(spark)
    return stored_deputy_history(spark, root)


def snapshot_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Build the claims history from every landed claims batch and store it."""
    use_utc(spark)
    return stored_claim_history(spark, root)
