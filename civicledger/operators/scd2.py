"""Type-2 slowly changing dimension history with the *check* strategy.

A history holds every version of a keyed record, with ``valid_from`` and
``valid_to`` (NULL on the open version). Each run at ``run_ts`` compares the
source row of a key with the key's open version:

* new key: insert ``[run_ts, NULL)``;
* any tracked column differs (NULL against a value counts, NULL equals NULL):
  close the open version at ``run_ts`` and insert the whole source row;
* otherwise nothing changes and untracked columns keep their old values;
* a key absent from the run stays open.

``fold`` applies any number of runs in one pass. Within a key, the open
version after a run always carries the tracked values of the latest source
row seen, so a source row starts a version exactly when its tracked values
differ from the previous row of that key. The fold is therefore one window
ordered by run time per key: one shuffle on the key for all runs together,
instead of a join and a full rewrite per run. With a single run it is the
classic merge, which the streaming job uses date by date.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
RUN_TS = "_run_ts"
_ORIGIN = "_origin"
_STATE, _SOURCE = 0, 1



def epoch_start() -> Column:
    """Earlier than any run: the last applied time of an empty history."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


def _changed(tracked: Sequence[str], w: Window) -> Column:
    first = F.lag(F.col(RUN_TS)).over(w).isNull()
    diffs = [~F.lag(F.col(c)).over(w).eqNullSafe(F.col(c)) for c in tracked]
    return reduce(lambda a, b: a | b, diffs, first)


def fold(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    tracked: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Fold daily source rows into a history.

    ``source`` holds at most one row per (key, ``_run_ts``), with every run
    later than every ``valid_from`` and ``valid_to`` of ``history``. Rows with a
    NULL key can never match a version and are rejected. Returns the whole new
    history: closed versions unchanged, open versions closed where a run
    changed them, and one row per inserted version, with ``columns`` followed
    by ``valid_from`` and ``valid_to``.
    """
    cols = list(columns)
    incoming = source.where(F.col(key).isNotNull()).select(
        *cols, F.col(RUN_TS), F.lit(_SOURCE).alias(_ORIGIN)
    )
    closed = None
    if history is not None:
        closed = history.where(F.col(VALID_TO).isNotNull()).select(*cols, VALID_FROM, VALID_TO)
        state = history.where(F.col(VALID_TO).isNull()).select(
            *cols, F.col(VALID_FROM).alias(RUN_TS), F.lit(_STATE).alias(_ORIGIN)
        )
        incoming = state.unionByName(incoming)

    w = Window.partitionBy(key).orderBy(RUN_TS)
    starts = incoming.withColumn("_starts", _changed(tracked, w)).where(
        (F.col(_ORIGIN) == _STATE) | F.col("_starts")
    )
    versions = starts.select(
        *cols,
        F.col(RUN_TS).alias(VALID_FROM),
        F.lead(F.col(RUN_TS)).over(w).alias(VALID_TO),
    )
    return versions if closed is None else closed.unionByName(versions)


def last_applied(history: DataFrame) -> Column:
    """The latest ``valid_from`` or ``valid_to`` of a history, as an aggregate."""
    return F.greatest(F.max(VALID_FROM), F.max(VALID_TO))


def open_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col(VALID_TO).isNull())


def versions_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """The versions valid at ``as_of``: ``valid_from <= as_of < valid_to``."""
    return history.where(
        (F.col(VALID_FROM) <= as_of) & (F.col(VALID_TO).isNull() | (as_of < F.col(VALID_TO)))
    )


def history_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """The history as it stood at ``as_of``.

    Versions started later are removed, and a version still valid at
    ``as_of`` is open again, so the current versions of the result are
    exactly ``versions_as_of``.
    """
    return history.where(F.col(VALID_FROM) <= as_of).withColumn(
        VALID_TO, F.when(F.col(VALID_TO) <= as_of, F.col(VALID_TO))
    )


def with_audit_columns(history: DataFrame, key: str) -> DataFrame:
    """Current versions with ``processed_at`` and ``modified_at``.

    ``processed_at`` is the key's earliest ``valid_from`` over all versions,
    closed ones included; ``modified_at`` is the open version's ``valid_from``
    when later than that, else NULL. The window runs before the open-version
    filter; filtering first would make ``modified_at`` always NULL.
    """
    w = Window.partitionBy(key)
    marked = history.withColumn("processed_at", F.min(VALID_FROM).over(w))
    return marked.where(F.col(VALID_TO).isNull()).withColumn(
        "modified_at",
        F.when(F.col(VALID_FROM) > F.col("processed_at"), F.col(VALID_FROM)),
    )
