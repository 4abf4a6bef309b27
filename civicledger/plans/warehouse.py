"""The model chain over one folder of landed tables.

``Warehouse`` wires the histories, staging, silver and gold models together.
By default the two histories and the silver tables are *stored*: computed once
for the files they derive from, published under the shared folder, and read
back by every later report over the same folder, so a report scans the compact
fact table instead of re-deriving the history from every raw batch. When a
landed file is added or changed, the next report brings them up to date. With
``stored=False`` everything stays a lazy plan over the raw batches.

The deputy history is the stored ``deputy_history`` continued with the
roster batches landed since; the claims history covers every landed claims
batch.

Given ``as_of``, both histories are cut back to how they stood at that moment
and every model is computed from the versions valid then.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.operators import scd2
from civicledger.plans import gold, models, snapshots
from civicledger.session import dataset_folder, use_utc
from civicledger.sources import tables
from civicledger.sources.history_store import HistoryStore
from civicledger.sources.inputs import input_mark, sized_shuffles
from civicledger.sources.tables import read_table

FCT_STORE = "fct_expenses"
DIM_STORE = "dim_deputies"


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: dt.datetime | None = None,
        stored: bool = True,
    ):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.stored = stored
        # Folders of the silver tables read from the store, by table name.
        self.stored_paths: dict[str, str] = {}

    def _at(self, history: DataFrame) -> DataFrame:
        if self.as_of is None:
            return history
        return scd2.history_as_of(history, F.lit(self.as_of).cast("timestamp"))

    @cached_property
    def roster_batches(self) -> DataFrame:
        return tables.roster_batches(self.spark, self.root)

    @cached_property
    def claim_batches(self) -> DataFrame:
        return tables.claim_batches(self.spark, self.root)

    @cached_property
    def deputy_history(self) -> DataFrame:
        if self.stored:
            return self._at(snapshots.stored_deputy_history(self.spark, self.root))
        stored = read_table(self.spark, self.root, "deputy_history")
        return self._at(snapshots.resume_deputy_history(stored, self.roster_batches))

    @cached_property
    def claim_history(self) -> DataFrame:
        if self.stored:
            return self._at(snapshots.stored_claim_history(self.spark, self.root))
        return self._at(snapshots.build_claim_history(self.claim_batches))

    @cached_property
    def stg_deputies(self) -> DataFrame:
        return models.stg_deputies(self.deputy_history)

    @cached_property
    def stg_expenses(self) -> DataFrame:
        return models.stg_expenses(self.claim_history)

    def _silver(self, name: str, schema, inputs: list[str], compute) -> DataFrame:
        """A silver table, stored for the state of the landed tables it derives from."""
        if not self.stored or self.as_of is not None:
            return compute()
        store = HistoryStore(self.spark, dataset_folder(self.spark, self.root, name), schema)
        paths = [tables.table_path(self.root, n) for n in inputs]
        generation = input_mark(self.spark, paths)
        if not store.has_generation(generation):
            with sized_shuffles(self.spark, paths):
                store.publish(compute(), generation)
        self.stored_paths[name] = store.path_of(generation)
        return store.read(generation)

    @cached_property
    def dim_deputies(self) -> DataFrame:
        return self._silver(
            DIM_STORE,
            models.DIM_SCHEMA,
            ["roster_batches", "deputy_history"],
            lambda: models.dim_deputies(self.stg_deputies),
        )

    @cached_property
    def fct_expenses(self) -> DataFrame:
        return self._silver(
            FCT_STORE,
            models.FCT_SCHEMA,
            ["claim_batches"],
            lambda: models.fct_expenses(self.stg_expenses),
        )

    @cached_property
    def agg_party_expenses(self) -> DataFrame:
        return gold.agg_party_expenses(self.fct_expenses, self.dim_deputies)

    @cached_property
    def wide_expense_view(self) -> DataFrame:
        return gold.wide_expense_view(self.fct_expenses, self.dim_deputies)

