"""Gold totals kept by changes against full rebuilds."""

import pytest

from civicledger.operators import scd2
from civicledger.plans import gold_upkeep, layers, snapshots
from civicledger.session import run_folder
from civicledger.sources import inputs
from tests.conftest import data_dir
from tests.support import assert_same_rows


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_log_and_final_table(spark, scale):
    root = data_dir(scale)
    log = gold_upkeep.gold_upkeep(spark, root)
    assert_same_rows(log, root, name="gold_upkeep")
    assert rows(gold_upkeep.gold_after(log)) == rows(layers.agg_party_expenses(spark, root))
    assert rows(gold_upkeep.gold_after(log, "2025-03-07")) == rows(layers.agg_party_expenses_as_of(spark, root))


def test_dates_in_several_runs_give_the_same_log(spark, small):
    log = gold_upkeep.gold_upkeep(spark, small)
    claims, deputies = snapshots.stored_claim_history(spark, small), snapshots.stored_deputy_history(spark, small)
    days = [f"2025-03-{n:02d}" for n in range(3, 13)]
    folder = run_folder(spark, "test-gold")
    for n in (4, 4, 5, 10):
        then = [snapshots.F.lit(days[n - 1]).cast("timestamp")]
        so_far = [scd2.history_as_of(h, then[0]) for h in (claims, deputies)]
        found = gold_upkeep.apply_dates(spark, *so_far, days[:n], folder)
    assert rows(found) == rows(log)


def test_changes_are_shuffled_into_more_partitions_for_more_bytes(spark, tiny, monkeypatch):
    name, seen = "spark.sql.shuffle.partitions", []
    before = int(spark.conf.get(name))
    monkeypatch.setattr(inputs, "PARTITION_BYTES", 1 << 10)
    monkeypatch.setattr(gold_upkeep, "apply_dates", lambda *args: seen.append(int(spark.conf.get(name))))
    gold_upkeep.gold_upkeep(spark, tiny)
    assert seen[0] > before == int(spark.conf.get(name))
