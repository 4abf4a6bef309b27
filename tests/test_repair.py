"""A late batch taken into the stored claims history."""

import pytest

from civicledger import schemas
from civicledger.plans import repair, snapshots
from civicledger.session import run_folder
from civicledger.sources import tables
from civicledger.sources.history_store import HistoryStore
from tests.conftest import data_dir


@pytest.mark.parametrize("scale,late", [("sf0.01", "2025-03-07"), ("odd", "2025-03-07"), ("sf0.001", "2025-03-12"), ("sf0.001", "2025-03-03")])
def test_mended_history_equals_a_full_build(spark, scale, late):
    claims = tables.claim_batches(spark, data_dir(scale))
    others = claims.where(snapshots.batch_date(claims) != late)
    store = HistoryStore(spark, run_folder(spark, "test-late"), schemas.CLAIM_HISTORY)
    newest = max(r.d for r in others.select(snapshots.batch_date(others).alias("d")).distinct().collect())
    before = {(r.id, r.valid_from): r.valid_to for r in store.publish(snapshots.build_claim_history(others), newest).collect()}
    changes = {(r.id, r.valid_from): r[2:] for r in repair.take_in_late_batch(store, claims, late).collect()}
    after = {(r.id, r.valid_from): r.valid_to for r in snapshots.build_claim_history(claims).collect()}
    assert {(r.id, r.valid_from): r.valid_to for r in store.latest().collect()} == after
    want = {k: ("added", None, after[k]) for k in after.keys() - before.keys()}
    want |= {k: ("removed", before[k], None) for k in before.keys() - after.keys()}
    want |= {k: ("changed", before[k], after[k]) for k in before.keys() & after.keys() if before[k] != after[k]}
    assert changes == want and want
    assert repair.take_in_late_batch(store, claims, late).isEmpty()
