"""Stored tables follow their input: a date landed again, an older date landed late, another initial history."""

import pytest

from civicledger.plans import snapshots
from civicledger.plans.warehouse import Warehouse
from civicledger.session import run_folder
from civicledger.sources import tables

TABLES = ("roster_batches", "claim_batches", "deputy_history", "api_responses")


def _rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def _add(df, root, name):
    df.coalesce(1).write.mode("append").parquet(tables.table_path(root, name))


@pytest.fixture
def landed(spark, tiny):
    """A folder with the first four days of both feeds, and the rest of the claims to land later."""
    root = run_folder(spark, "refresh")
    claims = tables.claim_batches(spark, tiny)
    days = sorted(r[0] for r in claims.select(snapshots.batch_date(claims)).distinct().collect())
    for name in TABLES:
        table = tables.read_table(spark, tiny, name)
        if name == "claim_batches":
            for day in (days[0], days[2]):
                _add(table.where(snapshots.batch_date(table) == day), root, name)
        else:
            _add(table, root, name)
    return root, claims, days


def _check(spark, root):
    kept, fresh = Warehouse(spark, root), Warehouse(spark, root, stored=False)
    for name in ("claim_history", "deputy_history", "fct_expenses", "agg_party_expenses"):
        assert _rows(getattr(kept, name)) == _rows(getattr(fresh, name)), name


def test_stored_tables_follow_their_input(spark, landed):
    root, claims, days = landed
    _check(spark, root)
    late = claims.where(snapshots.batch_date(claims) == days[1])
    _add(late, root, "claim_batches")
    _check(spark, root)
    again = claims.where(snapshots.batch_date(claims) == days[2]).limit(20)
    _add(again.withColumn("numDocumento", again.idDeputado), root, "claim_batches")
    _check(spark, root)
    history = tables.deputy_history(spark, root)
    _add(history.limit(1).selectExpr("concat(id, '0') as id", *[c for c in history.columns if c != "id"]), root, "deputy_history")
    _check(spark, root)


def test_unchanged_input_is_not_computed_again(spark, landed):
    root, _, _ = landed
    first, second = (snapshots.stored_claim_history(spark, root).inputFiles() for _ in range(2))
    assert first == second
